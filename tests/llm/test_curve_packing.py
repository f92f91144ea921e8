"""Packing along a curve: exact round trips, no padding, and likes beside likes."""

import itertools
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from macrospark.llm import curve_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_the_curve_visits_every_cell_and_moves_by_one(spark):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = curve_packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_ids_equal_those_of_the_library():
    library = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = curve_packing.Encoder(file.read())
    rng = random.Random(5)
    for _ in range(3_000):
        text = "".join(rng.choices(["a", "It", "'s", "7", " ", " ", "\n", "\t", "\xa0", " ", "\x1c", "é", "!", "<|endoftext|>"], k=12))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_token_lies_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(curve_packing, "RANGE_TOKENS", 2_000)
    texts = [None, "", "word " * 5_000, "x" * 3_000, *(f"text {i} says {i * i}\n" * (i % 9) for i in range(200)), "word", "word"]
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, place string, n long")
    rows = curve_packing.pack_along_curve(docs, definition, 256, end=1).collect()

    library = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())  # full ones are powers of two as well
    assert curve_packing.pack_along_curve(docs.limit(0), definition).count() == 0


def test_like_documents_share_sequences(spark):
    kinds = [["river", "stone", "water", "fish"], ["tax", "court", "law", "judge"], ["goal", "match", "team", "score"]]
    texts = [" ".join(random.Random(i).choices(kinds[i % 3], k=60)) for i in range(300)]
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    together = {}
    for r in curve_packing.pack_along_curve(docs, definition, 512).collect():
        together.setdefault(r.sequence_id, set()).add(r.doc_id % 3)
    assert sum(map(len, together.values())) / len(together) < 1.5
