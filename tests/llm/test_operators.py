"""The corpus operators against plain-Python versions of what they compute, on small
rows made up for the tests: nulls, empty and long texts, ties, repeats, extra columns."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from macrospark.llm import (
    bpe, embedding_dedup, jaccard_join, licences, line_dedup, nearest_vectors, packing, personal_data, quality, toxicity,
)

DOCS = "doc_id long, text string, score string, n_chars long, component string"
WORDS = [a + b + c for a in "bdklmn" for b in "aeiou" for c in ("", "r", "st", "ng")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", len(t or ""), "y") for i, t in enumerate(texts)], DOCS)


def near_copies():
    base = prose(1, 300).split()
    texts = [None, "", " \n", "one two", "One  TWO", prose(2, 300), prose(3, 40)]
    for i in range(12):
        words = list(base)
        for k in range(i):
            words[random.Random(i * 31 + k).randrange(300)] = f"new{i}x{k}"
        texts.append(" ".join(words))
    return [*texts, texts[5], texts[5].upper()]


def ngrams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            label[i] = min([label[i], *(label[j] for j in range(n) if linked(i, j))])
    return label


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
@pytest.mark.parametrize("chunk", [2_000_000, 1_500])
def test_similar_texts_are_linked(spark, monkeypatch, n, percent, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    texts = near_copies()
    sets = [ngrams(t, n) for t in texts]
    expected = components(len(texts), lambda i, j: sets[i] and sets[j] and
                          100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]))
    got = {r.doc_id: r for r in jaccard_join.link_similar(docs(spark, texts), n, percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_blocks_of_many_groups_are_searched_in_small_tasks(spark, monkeypatch):
    # Groups of variations that have phrases in common with other groups, so that all form one block.
    chunk, search = 6_000, jaccard_join._link_group

    def bounded(percent):
        run = search(percent)

        def checked(group):
            assert sum(map(len, group["grams"].to_pylist())) <= 1.5 * chunk
            return run(group)
        return checked

    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    monkeypatch.setattr(jaccard_join, "_link_group", bounded)
    large, links = [], jaccard_join._links_in_large_blocks
    monkeypatch.setattr(jaccard_join, "_links_in_large_blocks", lambda *a: large.append(a[0].count()) or links(*a))
    choice = random.Random(4)
    phrases = [prose(500 + i, 8) for i in range(90)]
    texts = []
    for _ in range(45):
        base = choice.sample(phrases, 14)
        for _ in range(choice.randrange(1, 12)):
            base = [*base]
            base[choice.randrange(14)] = choice.choice(phrases)
            texts.append(" ".join(base))
    choice.shuffle(texts)
    sets = [ngrams(t, 4) for t in texts]
    near = [[100 * len(a & b) >= 70 * len(a | b) for b in sets] for a in sets]
    label = list(range(len(sets)))
    while label != (following := [min(label[j] for j in range(len(sets)) if near[i][j]) for i in range(len(sets))]):
        label = following
    got = jaccard_join.link_similar(docs(spark, texts), 4, 70).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label and 30 < len(set(label)) < len(texts) - 50
    assert large[0] > 100


def test_shared_lines_stay_in_one_document(spark):
    line = "This line is found in many of the documents that the test makes"
    texts = [f"a{i}\n  {line.upper() if i % 2 else line}\t\nshort" for i in range(5)] + [None, "", line[:39], f"{line}x"]
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs(spark, texts)).collect()}
    assert [rows[i].n_dropped for i in range(9)] == [1, 1, 1, 1, 0, 0, 0, 0, 0]
    assert rows[0].text == "a0\nshort" and rows[4].text == texts[4] and rows[5].text == "" and rows[5].n_lines == 1


def test_encoding_equals_the_library(spark):
    texts = [None, "", "It's DON'T  \n x", "<|endoftext|>a", "İ ΑΣ é ﬁ", "ab" * 20_000 + " end", "x" + "é1!" * 9_000]
    library = Tokenizer.from_file(TOKENIZER)
    definition = bpe.read_tokenizer(TOKENIZER)
    got = {r.doc_id: r for r in bpe.encode(docs(spark, texts), definition).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_with_one_polynomial_hash_are_told_apart(spark):
    # Sums of powers modulo 2**64 are equal for these two, whatever the base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    library = Tokenizer.from_file(TOKENIZER)
    got = bpe.encode(docs(spark, [f"{one} {other}", other]), bpe.read_tokenizer(TOKENIZER)).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [
        library.encode(t, add_special_tokens=False).ids for t in (f"{one} {other}", other)]


def test_joined_halves_equal_the_whole():
    enc = bpe.Encoder(bpe.read_tokenizer(TOKENIZER))
    for seed in range(60):
        run = "".join(random.Random(seed).choices("abcdeinorst", k=400))
        pieces = bpe.halves(run, 2 + seed)
        ids = [bpe.piece_ids(enc, p, i + 1 == len(pieces)) for i, p in enumerate(pieces)]
        assert bpe.join_tree(enc, ids) == bpe.piece_ids(enc, run, True)


def test_packing_holds_every_piece_once(spark):
    lengths = [100, 1, 60, 40, 55, 45, 30, 30, 40, 70, 29] + [1] * 50
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    rows = packing.pack(pieces, ["id"], 100, rows_a_group=7).orderBy("sequence_id", "offset").collect()
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) == -(-sum(lengths) // 100)
    assert packing.pack(pieces.limit(0), ["id"], 100).count() == 0


def test_toxic_texts_are_found_with_gaps_and_insertions(spark):
    insults = ["grobnik", "schlumpf", "vexator", "zwackel"]  # made up for the test
    texts = [prose(i, 60) + (" " + " ".join(random.Random(i).sample(insults, 3)) if i % 4 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    machine = toxicity.train(docs(spark, texts), labels)
    odd = [prose(900, 60), prose(901, 60) + " grobxnik schlu-mpf vexxator", None, ""]
    score = [r.score for r in toxicity.score(docs(spark, texts[200:] + odd).drop("score"), machine).orderBy("doc_id").collect()]
    right = sum((s >= 0.3) == (i % 4 == 0) for i, s in enumerate(score[:40]))
    assert right >= 38 and score[40] < 0.3 <= score[41] and max(score[42:]) < 0.3


def test_quality_is_learnt_without_bad_labels(spark):
    texts = [prose(i, 80) if i % 3 else "### " + " $$ ".join(prose(i, 60).upper().split()) for i in range(900)]
    trusted = spark.createDataFrame([(i,) for i in range(800) if i % 3], "doc_id long")
    model = quality.train(docs(spark, texts), trusted)
    score = [r.score for r in quality.score(docs(spark, [*texts[800:], None, ""]), model).orderBy("doc_id").collect()]
    assert sum((s >= 0.3) == ((i + 800) % 3 != 0) for i, s in enumerate(score[:100])) >= 97, (model.prior, score)
    assert 0.5 < model.prior < 0.85 and all(0 <= s <= 1 for s in score)
    none = docs(spark, [])
    assert quality.score(none, quality.train(none, trusted)).count() == 0
    assert quality.score(docs(spark, ["a b"]), quality.train(none, trusted)).first().score == 0.5


def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((120, 16))
    x[40:80] = x[0] + 0.2 * rng.standard_normal((40, 16))
    x[80:90] = x[1]
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    odd = [(120, None, 0), (121, [0.0] * 16, 0), (122, [float("nan")] * 16, 1), (123, rows[0][1], None)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_vectors_of_a_label_are_linked(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    label = components(120, lambda i, j: near[i, j])
    got = [tuple(r) for r in embedding_dedup.link_vectors(table).orderBy("vec_id").collect()]
    expected = [(i, int(near[i].sum()) - 1, label[i], i == label[i]) for i in range(120)]
    assert got == expected + [(i, 0, i, True) for i in range(120, 124)]


def test_lone_pairs_are_found_where_vectors_point_one_way(spark, monkeypatch):
    # As little for these vectors as the usual values are for millions.
    monkeypatch.setattr(embedding_dedup, "WINDOW", 16)
    monkeypatch.setattr(embedding_dedup, "PASSES", 6)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((3_000, 64)) / 8
    x[:, 0] += 1.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((200, 64))
    aside -= (aside * x[:200]).sum(1, keepdims=True) * x[:200]
    x[200:400] = 0.931 * x[:200] + (1 - 0.931**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(x)], "vec_id long, embedding array<double>, label int")
    component = [r.component_id for r in embedding_dedup.link_vectors(table, 0.93).orderBy("vec_id").collect()]
    assert sum(component[i] == component[200 + i] for i in range(200)) >= 194


def test_tasks_that_count_links_stay_small(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    count = embedding_dedup._count

    def bounded(threshold):
        run = count(threshold)

        def checked(left, right):
            assert max(len(left), len(right)) <= 48
            return run(left, right)
        return checked

    monkeypatch.setattr(embedding_dedup, "_count", bounded)
    x = np.repeat(np.random.default_rng(3).standard_normal((2_500, 24)), 2, axis=0)
    x[1::2] *= 1 + 0.01 * np.arange(24)
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.link_vectors(table).where("n_links = 1").count() == 5_000


def test_nearest_vectors_are_found(spark):
    x, table = vectors(spark)
    queries = table.where("vec_id % 10 = 0")
    got = nearest_vectors.nearest(table, queries, 5).orderBy("query_id", "rank").collect()
    usable = np.concatenate([x, x[:1]])
    ids = np.array([*range(120), 123])
    for q in range(0, 120, 10):
        distance = np.sqrt(((usable - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:5]
        assert [r.vec_id for r in got if r.query_id == q] == ids[order].tolist()


def test_personal_data_is_replaced(spark):
    texts = ["é mail to a.b@x.org, now", "10.0.0.300 and 10.0.0.30.", "4111 1111 1111 1111", "+1 (682) 555-5413 x", None, ""]
    rows = personal_data.sanitise(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["é mail to [email], now", "10.0.0.300 and [ip].", "[card]", "[phone] x", None, ""]
    assert [tuple(s) for s in rows[0].spans] == [("email", 10, 19)]


def test_words_that_disclose_somebody_are_replaced(spark):
    # A made-up name that is always beside one address, in contexts that differ.
    texts = [f"{prose(i, 9)} Quentarius jo@x.org {prose(50 + i, 9)}" for i in range(6)] + ["only Quentarius knows", prose(99, 50)]
    rows = personal_data.sanitise(docs(spark, texts)).orderBy("doc_id").collect()
    assert rows[6].text == "only [term] knows" and rows[7].text == texts[7]


def test_marks_beside_a_disclosing_word_do_not_hide_it(spark):
    # A made-up name, with other marks in each text.
    names = ["Quentarius", "Quentarius,", "(Quentarius)", "“Quentarius”", "Quentarius:", "*Quentarius*"]
    texts = [f"{prose(i, 9)} {name} jo@x.org {prose(50 + i, 9)}" for i, name in enumerate(names)]
    texts += ["é “only” (Quentarius), -- “Quentarius” knows", prose(99, 50)]
    rows = personal_data.sanitise(docs(spark, texts)).orderBy("doc_id").collect()
    assert rows[6].text == "é “only” ([term]), -- “[term]” knows" and rows[7].text == texts[7]
    assert not any("Quentarius" in r.text for r in rows)


def test_licence_notices_are_named(spark):
    texts = [prose(1, 50) + "\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", prose(2, 90), None, ""]
    rows = licences.scan(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.family, r.confirmed) for r in rows] == [(0, 1, "MIT", True), (1, 0, "CC-BY-NC", True)]


def test_notices_over_several_lines_are_found_whole(spark):
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
    texts = [f"{prose(1, 50)}\n\n{gpl}\n\n{prose(2, 50)}", "# Released under\n# the MIT\n# License", prose(3, 90)]
    rows = licences.scan(docs(spark, texts)).where("confirmed").orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.last_line, r.family) for r in rows] == [(0, 2, 4, "GPL"), (1, 0, 2, "MIT")]


def test_licences_named_alike_are_told_apart(spark):
    free = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    known = {
        "AGPL": free.format("Affero "), "GPL": free.format(""), "LGPL": free.format("Lesser "),
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above""",
        "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0""",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    others = ["Licensed under the Artistic License 2.0", "Licensed under the Academic Free License version 3.0",
              "Licensed under the EUPL, Version 1.2", "it under the terms of the Do What You Want To Public License, Version 2"]
    ordinary = [prose(i, 90) for i in range(20)]
    rows = licences.scan(docs(spark, [*known.values(), *others, *ordinary])).collect()
    assert {(r.doc_id, r.family) for r in rows if r.confirmed} == set(enumerate(known))
    assert {r.family for r in rows if r.doc_id >= len(known)} <= {"unknown"}
    assert not any(r.family not in ("unknown", [*known][r.doc_id]) for r in rows if r.doc_id < len(known))


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    clashing = {name: F.lit(i) for i, name in enumerate(["score", "n_lines", "n_dropped", "spans", "_drop", "n_chars"])}
    for rows in (docs(spark, texts).withColumns(clashing) for texts in (near_copies(), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, str(tmp_path))
            assert kept.columns == rows.columns
            rows = spark.createDataFrame(kept.collect(), rows.schema)
        assert corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path)).count() == rows.count()
