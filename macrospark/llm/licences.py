"""Finds licence notices in texts and names their family.

Every paragraph (line) is classified by a logistic regression on its words and
word pairs, trained on variations of the families' usual notices, on paragraphs
of the corpus, and on notices whose licence is of no known family. A family is
reported when its probability, set on varied notices kept out of training, is high
enough, and confirmed when the paragraph holds most of one of its templates.
Neighbouring lines that hold most of a template together are classified as one.
Other notices are reported as unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import text_slices
from macrospark.llm.words import mixed, split_words

#: Usual short notices of each family.
TEMPLATES = {
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Released under the BSD License", "Use of this source code is governed by a BSD-style license"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Licensed under CC BY-SA 4.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the Eclipse Public License 2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Notices of licences that belong to none of the families; a made-up name takes the place of the braces.
OTHER = ["Licensed under the {} License", "Released under the {} License, version 2", "This work is licensed under the {} terms",
         "All rights reserved. Use is subject to the {} license agreement", "Distributed under the {} Public License",
         "Licensed under the {} License 2.0", "Licensed under the {} Public License, Version 2.0", "Licensed under the {} License version 3.0"]

#: Documents whose paragraphs stand for ordinary text in training, at most.
ORDINARY_TEXTS = 500
VARIATIONS, STEPS = 60, 300
#: Share of a template's words and word pairs that confirms a family, and that it takes to name one.
CONFIRMED, NAMED = 0.7, 0.5

_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_PLAIN = bytes.maketrans(_MARKS, b" " * len(_MARKS))
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of all lines, and the number of the line,
    counted through all texts, that each is in. Marks count as white space."""
    words = split_words([t.translate(_PLAIN) for t in texts])
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10)
    line = np.searchsorted(ends, words.starts)
    pair = mixed(words.hashes[:-1] * _PAIR + words.hashes[1:])
    same = line[1:] == line[:-1]
    return np.concatenate([words.hashes, pair[same]]), np.concatenate([line, line[1:][same]])


@dataclass
class Scanner:
    families: list[str]
    vocabulary: np.ndarray  # sorted hashes
    weights: np.ndarray  # a row for each of them, then one for a constant; a column for each class
    templates: list[tuple[int, np.ndarray]]  # family and places in the vocabulary
    least: float

    def rows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the lines that hold anything of the vocabulary, and what they hold."""
        gram, line = grams(texts)
        at = np.minimum(np.searchsorted(self.vocabulary, gram), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == gram
        lines, row = np.unique(line[known], return_inverse=True)
        few = np.bincount(row, minlength=len(lines)) >= 3  # the shortest notices hold more
        place = np.cumsum(few) - 1
        x = np.zeros((int(few.sum()), len(self.vocabulary)), np.float32)
        x[place[row[few[row]]], at[known][few[row]]] = 1
        return lines[few], x

    def wrapped(self, texts: list[bytes]) -> list[tuple[int, int]]:
        """First and last lines, numbered as in ``rows``, of notices that run over several lines."""
        words = split_words([t.translate(_PLAIN) for t in texts])
        if len(words.hashes) < 2:
            return []
        line = np.searchsorted(np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10), words.starts)
        text = np.searchsorted(words.first, np.arange(len(line)), side="right")
        apart = (np.diff(line) > 1) | (np.diff(text) > 0)
        paragraph = np.concatenate([[0], np.cumsum(apart)])
        # A pair counts for the line that it ends in.
        pair = mixed(words.hashes[:-1] * _PAIR + words.hashes[1:])[~apart]
        line, paragraph = line[1:][~apart], paragraph[1:][~apart]
        at = np.minimum(np.searchsorted(self.vocabulary, pair), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == pair
        at, line, paragraph = at[known], line[known], paragraph[known]
        distinct = np.unique(paragraph * len(self.vocabulary) + at)
        found = set()
        for _, template in self.templates:
            held = np.isin(np.arange(len(self.vocabulary)), template)
            # Half of a template are words; so many pairs are needed even if all of these are there.
            least = max(1, int(CONFIRMED * len(template)) - (len(template) + 1) // 2)
            count = np.bincount(distinct[held[distinct % len(self.vocabulary)]] // len(self.vocabulary))
            hit = np.flatnonzero(held[at])
            hit = hit[count[paragraph[hit]] >= least]
            run: list[tuple[int, set[int]]] = []
            by_line: dict[int, set[int]] = {}
            of = dict(zip(line[hit].tolist(), paragraph[hit].tolist(), strict=True))
            for number, gram in zip(line[hit].tolist(), at[hit].tolist(), strict=True):
                by_line.setdefault(number, set()).add(gram)
            for number, grams_here in [*by_line.items(), (-1, set())]:
                before = set().union(*(g for _, g in run))
                if run and (number != run[-1][0] + 1 or of[number] != of[run[-1][0]] or grams_here <= before):
                    while len(run) > 1 and run[0][1] <= set().union(*(g for _, g in run[1:])):
                        run = run[1:]
                    if len(run) > 1 and len(before) >= least:
                        found.add((run[0][0], run[-1][0]))
                    run = []
                run.append((number, grams_here))
        return sorted(found)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
        z = (x / size) @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def train(ordinary: list[bytes], seed: int = 11) -> Scanner:
    """Trains on varied notices: words dropped, and ordinary words set around them."""
    rng = np.random.default_rng(seed)
    families = sorted(TEMPLATES)
    none, unknown = len(families), len(families) + 1
    lines = [line for text in ordinary for line in text.split(b"\n") if line.strip()] or [b"-"]
    plain = b" ".join(lines).split()

    def varied(text: str) -> bytes:
        words = [w for w in text.encode().split() if rng.random() > 0.08]
        around = [plain[i] for i in rng.integers(0, len(plain), rng.integers(0, 12))]
        cut = rng.integers(0, len(around) + 1)
        return b" ".join([*around[:cut], *words, *around[cut:]])

    names = [plain[i].decode("utf-8", "replace") for i in rng.integers(0, len(plain), VARIATIONS)]
    examples = [(varied(t), i) for i, f in enumerate(families) for t in TEMPLATES[f] for _ in range(VARIATIONS)]
    examples += [(varied(t.format(name)), unknown) for t in OTHER for name in names]
    vocabulary = np.unique(grams([t.encode() for f in families for t in TEMPLATES[f]] + [t.encode() for t in OTHER])[0])
    scanner = Scanner(families, vocabulary, np.zeros((len(vocabulary) + 1, len(families) + 2)), [], 0.0)
    for i, family in enumerate(families):
        for template in TEMPLATES[family]:
            scanner.templates.append((i, np.searchsorted(vocabulary, np.unique(grams([template.encode()])[0]))))

    held, x_plain = scanner.rows(lines)
    # Notices that the corpus itself holds are no ordinary text.
    overlap = np.stack([x_plain[:, t].mean(1) for _, t in scanner.templates], 1).max(1, initial=0) if len(held) else np.zeros(0)
    x_plain = x_plain[overlap < 0.5][:4_000]
    at, x = scanner.rows([t for t, _ in examples])
    x = np.concatenate([x, x_plain, np.zeros((50, len(vocabulary)), np.float32)])
    y = np.concatenate([np.array([c for _, c in examples])[at], np.full(len(x_plain) + 50, none)])
    train_rows = rng.random(len(y)) < 0.8
    size = np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    a = np.column_stack([x / size, np.ones(len(x))])[train_rows]
    target = np.eye(len(families) + 2)[y[train_rows]]
    momentum = np.zeros_like(scanner.weights)
    for _ in range(STEPS):
        z = a @ scanner.weights
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        momentum = 0.9 * momentum + a.T @ (p - target) / len(a)
        scanner.weights = scanner.weights - 3.0 * momentum
    # The least probability at which at most one in a hundred kept-out predictions is wrong.
    p = scanner.probabilities(x[~train_rows])
    best, right = p.max(1), p.argmax(1) == y[~train_rows]
    order = np.argsort(-best)
    wrong = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    scanner.least = float(max(0.4, best[order][np.flatnonzero(wrong <= 0.01).max(initial=0)]))
    return scanner


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, last_line, family, probability, template_share, confirmed)``: a row
    for each licence notice with its first and last line, counted from 0.

    ``family`` is "unknown" where the notice is of no known family, or not surely of one,
    or more like a template of another.
    Null and empty texts have none. Rows that repeat a doc_id are each reported.
    """
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(ORDINARY_TEXTS)
    sample = (docs.join(F.broadcast(chosen), "doc_id", "leftsemi").select(F.substring("text", 1, 20_000).alias("text"))
              .limit(ORDINARY_TEXTS))  # for training only
    scanner = train(sorted(row.text.encode() for row in sample.collect()))
    none = len(scanner.families)

    def judge(low: np.ndarray, high: np.ndarray, x: np.ndarray, first: np.ndarray) -> list[tuple]:
        p = scanner.probabilities(x)
        out = []
        for i in np.flatnonzero((p.argmax(1) != none) & (p[:, none] < 0.5)).tolist():
            text = int(np.searchsorted(first, low[i], side="right")) - 1
            family = int(p[i, :none].argmax())
            shares = [(float(x[i, t].mean()), f == family) for f, t in scanner.templates]
            share = max(s for s, own in shares if own)
            sure = p[i].argmax() == family and p[i, family] >= scanner.least or share == 1.0
            # Licences are named after each other: the family's own template must be the one most like the notice.
            sure = sure and share >= max(NAMED, *(s for s, _ in shares))
            out.append((text, int(low[i] - first[text]), int(high[i] - first[text]), scanner.families[family] if sure else "unknown",
                        float(p[i, family] if sure else p[i, -1]), share, bool(sure and share >= CONFIRMED)))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            lines, x = scanner.rows(texts)
            first = np.cumsum([0, *(t.count(b"\n") + 1 for t in texts)])
            out = judge(lines, lines, x, first)
            spans = scanner.wrapped(texts)
            if spans:
                every = b"\n".join(texts).split(b"\n")
                at, x = scanner.rows([b" ".join(every[a:b + 1]) for a, b in spans])
                low, high = np.array(spans)[at].T
                # Of notices that overlap the one most like its template is reported.
                whole = sorted((n for n in judge(low, high, x, first) if n[-1]), key=lambda n: (-n[5], n[2] - n[1], n[:2]))
                by_text: dict[int, list[tuple]] = {}
                for n in out:
                    by_text.setdefault(n[0], []).append(n)
                for n in whole:
                    notices = by_text.get(n[0], [])
                    inside = [o for o in notices if o[1] <= n[2] and n[1] <= o[2]]
                    if not any(o[-1] and o[5] >= n[5] for o in inside):
                        by_text[n[0]] = [o for o in notices if o not in inside] + [n]
                out = sorted(n for notices in by_text.values() for n in notices)
            columns = list(zip(*out, strict=True)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(arrays[0]), *arrays[1:]],
                                             ["doc_id", "line", "last_line", "family", "probability", "template_share", "confirmed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, line int, last_line int, family string, probability double, "
             "template_share double, confirmed boolean")
