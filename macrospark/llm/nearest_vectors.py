"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector belongs to one leaf. A
query visits leaves best bin first: a priority queue holds the branches seen so
far, and the one whose centre is nearest is opened next. How many leaves a query
visits is calibrated: exact neighbours of some queries are found among all
vectors, and the visits are widened until enough of these lie in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrospark.llm.common import staged
from macrospark.llm.vectors import matrix, usable

#: Vectors that the tree is fitted on and queries that calibrate it, at most.
SAMPLE, CALIBRATION = 20_000, 128
BRANCHES, LEAF_ROWS, RECALL = 8, 1_000, 0.97
#: Vectors of a leaf that one task compares with its queries.
TASK_ROWS = 20_000


@dataclass
class Node:
    centres: np.ndarray
    children: list[Node | int] = field(default_factory=list)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances, up to rounding."""
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ y.T + (y ** 2).sum(1), 0)


def _k_means(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(12):
        nearest = _distances(x, centres).argmin(1)
        centres = np.stack([x[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return centres


class Tree:
    """Leaves are numbered from 0; ``rows`` is how many vectors the sample stands for."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.leaves = 0
        self.root = self._grow(sample, rows / max(1, len(sample)))

    def _grow(self, x: np.ndarray, weight: float) -> Node | int:
        if len(x) * weight > LEAF_ROWS and len(x) >= 4 * BRANCHES:
            centres = _k_means(x, BRANCHES, len(x))
            nearest = _distances(x, centres).argmin(1)
            parts = [x[nearest == i] for i in range(BRANCHES)]
            if max(map(len, parts)) < len(x):  # copies of one vector can't be told apart
                return Node(centres, [self._grow(part, weight) for part in parts])
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int32)
        stack = [(self.root, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                out[rows] = node
            elif len(rows):
                nearest = _distances(x[rows], node.centres).argmin(1)
                stack += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first leaves that a query comes to, best bin first."""
        queue, order, out = [(0.0, 0, self.root)], 0, []
        while queue and len(out) < most:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                out.append(node)
                continue
            for distance, child in zip(((node.centres - query) ** 2).sum(1).tolist(), node.children, strict=True):
                order += 1
                heapq.heappush(queue, (distance, order, child))
        return out


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    """Of each query its k nearest rows other than itself, ties to the smaller id."""
    found = []
    for at in range(0, len(queries), 256):
        near = _distances(queries[at:at + 256], x)
        near[query_ids[at:at + 256, None] == ids] = np.inf
        last = np.partition(near, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(near), np.inf)
        for i, row in enumerate(near):
            # Rounding may misplace what lies about as far as the last one.
            rows = np.flatnonzero((row <= last[i] * (1 + 1e-9) + 1e-9 * (1 + (queries[at + i] ** 2).sum())) & np.isfinite(row))
            exact = np.sqrt(((x[rows] - queries[at + i]) ** 2).sum(1))
            best = np.lexsort((ids[rows], exact))[:k]
            found.append((np.full(len(best), query_ids[at + i]), ids[rows][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
    return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
                     "score": pa.array(columns[2].astype(float))})


_FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrated_visits(tree: Tree, vectors: DataFrame, queries: DataFrame, k: int) -> int:
    """Leaves to visit so that a share of ``RECALL`` of the true neighbours of some
    queries is found; those are compared with all vectors."""
    some = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION).toArrow()
    if not len(some):
        return tree.leaves
    x, ids = matrix(some["embedding"]), some["vec_id"].to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from nearest_of(x, ids, matrix(b.column("embedding")), b.column("vec_id").to_numpy(), k).to_batches()

    true = (_best(vectors.select("vec_id", "embedding").mapInArrow(scan, _FOUND), k)
            .join(vectors.select("vec_id", "embedding"), "vec_id").select("query_id", "embedding").toArrow())
    if not len(true):
        return tree.leaves
    place = {i: {leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for i, q in zip(ids.tolist(), x, strict=True)}
    needed = sorted(place[q][leaf] for q, leaf in zip(
        true["query_id"].to_pylist(), tree.leaf_of(matrix(true["embedding"])).tolist(), strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` its ``k``
    nearest rows of ``vectors`` by Euclidean distance, nearest first.

    Both have vec_id (unique) and embedding; a query never finds its own vec_id. Ties
    go to the smaller vec_id. Vectors that are null, zero or not finite take no part.
    With ``k`` candidates or fewer, all that were found are returned.
    """
    vectors = staged(usable(vectors.select("vec_id", "embedding")), "vectors")
    queries = usable(queries.select("vec_id", "embedding"))
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(SAMPLE).toArrow()
    tree = Tree(matrix(sample["embedding"]), rows)
    most = calibrated_visits(tree, vectors, queries, k)
    kind = dict(vectors.dtypes)["embedding"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = tree.leaf_of(matrix(b.column("embedding")))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], ["vec_id", "embedding", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaves = [tree.visits(q, most) for q in matrix(b.column("embedding"))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                             ["vec_id", "embedding", "leaves"])

    def compare(some: pa.Table, members: pa.Table) -> pa.Table:
        if not len(some) or not len(members):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return nearest_of(matrix(some["embedding"]), some["vec_id"].to_numpy(),
                          matrix(members["embedding"]), members["vec_id"].to_numpy(), k)

    members = staged(vectors.mapInArrow(assign, f"vec_id long, embedding {kind}, leaf int"), "leaf-vectors")
    sizes = members.groupBy("leaf").count().collect()  # a row for each leaf, and the sample bounds their number
    parts = lambda: F.broadcast(vectors.sparkSession.createDataFrame(
        [(row.leaf, -(-row["count"] // TASK_ROWS)) for row in sizes], "leaf int, parts int"))
    members = members.join(parts(), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    asked = (queries.mapInArrow(visit, f"vec_id long, embedding {kind}, leaves array<int>")
             .select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(parts(), "leaf")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = asked.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part")).applyInArrow(compare, _FOUND)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
