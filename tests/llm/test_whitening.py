"""Whitening against a plain NumPy version."""

import math

import numpy as np

from macrospark.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x")
                                  for i, v in enumerate(vectors)], VECTORS)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    good = np.round(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [0, 5, -900, 0, 0, 1e6], 2).astype(np.float32)
    good[7] = 0
    good[8] = good[9]
    odd = [None, [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]]]
    rows = whitening.whitened_components(table(spark, [*good, *odd]), k=4).collect()

    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    deviations = ((n * x - sums).astype(object) ** 2).sum(1)
    assert len(rows) == 4 * n
    signs = {}
    for r in rows:
        want = expected[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))  # one for all rows
        assert abs(sign * r.whitened - want) < 1e-6 and int(r.deviation) == deviations[r.vec_id] and r.n == n
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-6 and r.identity_error < 1e-6


def test_vectors_that_do_not_vary_and_empty_tables(spark):
    rows = whitening.whitened_components(table(spark, [[1, 2, 3], [1, 2, 5], [1, 2, 5]]), k=2).collect()
    assert {r.vec_id: round(abs(r.whitened), 6) for r in rows if r.component == 1} == {
        0: round(math.sqrt(2), 6), 1: round(math.sqrt(0.5), 6), 2: round(math.sqrt(0.5), 6)}
    assert all(r.whitened is None for r in rows if r.component == 2)
    alone = whitening.whitened_components(table(spark, [[1, 2, 3]]), k=2).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(0, None, None, None)] * 2
    assert whitening.whitened_components(table(spark, [None]), k=2).count() == 0
