"""Finds near-duplicate vectors by sorted projection passes.

Each pass orders the vectors of a label lexicographically by a string of random
hash bits, so that similar vectors tend to lie close together, and compares every
vector with a bounded window of its neighbours in that order. Bits tell on which side
of a plane through the label's centre a vector lies, as vectors of a label often point
roughly one way. Probes, made just similar enough to vectors of the table, go through
the same passes; passes are added until nearly all probes have met their vector.
Verified pairs of all passes are united into groups. Within a group every vector is then compared
with all others, block by block, so that link counts are whole and no pair of a
large group is written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import connected_components, staged
from macrospark.llm.vectors import matrix, unit, usable

#: Orders tried at once; hash bits of each; neighbours that a vector is compared with on each side, at least.
PASSES, BITS, WINDOW = 24, 48, 512
#: Probes, and the share of them that must meet the vector they were made from.
PROBES, RECALL = 2_000, 0.99
#: Vectors of a group that are compared with each other at once.
BLOCK = 2_048


def _planes(run: int, width: int) -> np.ndarray:
    return np.random.default_rng(7_000 + run).standard_normal((width, BITS))


def _centres(vectors: DataFrame) -> DataFrame:
    """``(label, centre)``: the mean of each label's vectors, scaled to length one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            labels = b.column("label").dictionary_encode()
            order = np.argsort(labels.indices.to_numpy(), kind="stable")
            counts = np.bincount(labels.indices.to_numpy())
            sums = np.add.reduceat(unit(matrix(b.column("embedding")))[order], np.cumsum(counts) - counts)
            yield pa.RecordBatch.from_arrays([labels.dictionary, pa.array(counts), pa.array(list(sums), pa.list_(pa.float64()))],
                                             ["label", "n", "sums"])

    sums = vectors.select("label", "embedding").mapInArrow(
        run, f"label {dict(vectors.dtypes)['label']}, n long, sums array<double>")
    means = (sums.select("label", "n", F.posexplode("sums").alias("at", "part")).groupBy("label", "at")
             .agg((F.sum("part") / F.sum("n")).alias("mean")))
    return means.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("at", "mean")))["mean"].alias("centre"))


def _probes(vectors: DataFrame, threshold: float) -> DataFrame:
    """For some vectors another with a cosine of ``threshold``, under the same vec_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = []
            for i, vec_id in enumerate(b.column("vec_id").to_pylist()):
                x = unit(matrix(b.column("embedding").slice(i, 1)))[0]
                aside = np.random.default_rng(vec_id % 2**63).standard_normal(len(x))
                aside -= (aside @ x) * x
                aside /= max(np.linalg.norm(aside), 1e-9)
                made.append(threshold * x + np.sqrt(max(0.0, 1 - threshold**2)) * aside)
            column = pa.array(made, pa.list_(pa.float64())).cast(b.column("embedding").type)
            yield b.set_column(b.schema.get_field_index("embedding"), "embedding", column)

    some = vectors.orderBy(F.xxhash64("vec_id")).limit(PROBES)
    return some.mapInArrow(run, some.schema)


def _keys(vectors: DataFrame, start: int) -> DataFrame:
    """Each vector once for every pass from ``start`` on, with its hash bits as one number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = unit(matrix(b.column("embedding"))) - matrix(b.column("centre"))
            for k in range(start, start + PASSES):
                key = ((x @ _planes(k, x.shape[1]) > 0) @ (1 << np.arange(BITS)[::-1])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(b), k, np.int32)), b.column("label"), pa.array(key), b.column("vec_id"),
                     b.column("probe"), b.column("embedding")], ["pass", "label", "key", "vec_id", "probe", "embedding"])

    kind = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "probe", "embedding", "centre").mapInArrow(
        run, f"pass int, label {kind['label']}, key long, vec_id long, probe boolean, embedding {kind['embedding']}")


def _windows(keys: DataFrame) -> DataFrame:
    """Sorted rows with the number of the stretch of ``WINDOW`` rows that they lie in;
    each row is also given to the stretch that follows."""
    order = ["pass", "label", "key", "vec_id"]
    ordered = staged(keys.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("part", F.spark_partition_id())
                     .withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "projections")
    counts = ordered.groupBy("part").count().orderBy("part").collect()  # a row for each partition
    before = np.cumsum([0, *(row["count"] for row in counts)]).tolist()
    offsets = keys.sparkSession.createDataFrame(
        [(row.part, first) for row, first in zip(counts, before, strict=False)], "part int, first long")
    stretch = F.floor((F.col("first") + F.col("at")) / WINDOW)
    return (ordered.join(F.broadcast(offsets), "part")
            .withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).drop("part", "at", "first"))


def _pairs(threshold: float):
    def run(group: pa.Table) -> pa.Table:
        probes, group = group.filter(group["probe"]), group.filter(pc.invert(group["probe"]))
        met = probes.select(["pass", "vec_id"]).join(group.select(["pass", "vec_id"]), ["pass", "vec_id"], join_type="left semi")
        met = pa.table({"a": met["vec_id"], "b": met["vec_id"], "met": pa.array(np.ones(len(met), bool))})
        if not len(group):
            return met
        group = group.sort_by([("pass", "ascending"), ("label", "ascending"), ("key", "ascending"), ("vec_id", "ascending")])
        x, ids = unit(matrix(group["embedding"])), group["vec_id"].to_numpy()
        of = group["pass"].to_numpy(), group["label"].to_numpy()
        near = x @ x.T >= threshold
        near |= np.eye(len(x), dtype=bool)
        near &= (of[0][:, None] == of[0]) & (of[1][:, None] == of[1])
        label = np.arange(len(x))
        while True:  # each vector takes the smallest label near it, until none changes
            lower = np.where(near, label, len(x)).min(1)
            if (lower == label).all():
                return pa.concat_tables([met, pa.table({"a": ids, "b": ids[label], "met": np.zeros(len(ids), bool)})])
            label = lower
    return run


def _found(classes: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that join the similar vectors, from as many passes as the probes need."""
    probes = staged(_probes(classes, threshold), "probes")
    rows = (classes.withColumn("probe", F.lit(False)).unionByName(probes.withColumn("probe", F.lit(True)))
            .join(staged(_centres(classes), "centres"), "label"))
    least, start, found = RECALL * probes.count(), 0, None
    while True:
        more = staged(_windows(_keys(rows, start)).groupBy("stretch")
                      .applyInArrow(_pairs(threshold), "a long, b long, met boolean").where("met or a <> b").distinct(),
                      "vector-links")
        found = more if found is None else found.unionByName(more)
        if found.where("met").select("a").distinct().count() >= least:
            return found.where("not met").select("a", "b")
        start += PASSES


def _count(threshold: float):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"vec_id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
        left, right = left.sort_by("component"), right.sort_by("component")
        x, y = unit(matrix(left["embedding"])), unit(matrix(right["embedding"]))
        a, b, copies = left["component"].to_numpy(), right["component"].to_numpy(), right["copies"].to_numpy()
        counts = np.zeros(len(x), np.int64)
        at = 0
        while at < len(x):  # stretches of whole components, or parts of a large one
            to = min(len(x), at + BLOCK)
            low, high = np.searchsorted(b, a[at], "left"), np.searchsorted(b, a[to - 1], "right")
            near = (x[at:to] @ y[low:high].T >= threshold) & (a[at:to, None] == b[low:high])
            counts[at:to] = near @ copies[low:high]
            at = to
        return pa.table({"vec_id": left["vec_id"], "n_links": pa.array(counts)})
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors of one label are linked from a cosine of ``threshold`` on. ``n_links``
    counts the other vectors linked directly; ``component_id`` is the smallest vec_id
    that links lead to, the row's own included; ``kept`` is true for that one. Null
    labels, and vectors that are null, zero or not finite, link with nothing. In large
    labels a pair that is just similar enough, and linked with no others, is found with a
    chance of about ``RECALL``. vec_id is unique. Vectors of one label have the same number of components.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    good = usable(vectors.where("label is not null"))
    # Equal vectors are compared once and counted by their number.
    classes = staged(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                     "vector-classes")
    groups = staged(connected_components(_found(classes, threshold)), "vector-groups")

    grouped = classes.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("n"))
    # Small groups share a task, of about BLOCK vectors; a large one is cut into parts, each compared with each.
    tasks = F.lit(max(64, math.ceil(grouped.count() / BLOCK)))
    parts = F.ceil(F.col("n") / (4 * BLOCK)).cast("int")
    dealt = staged(grouped.join(sizes, "component").withColumn("parts", parts)
                   .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
                   .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), tasks))
                               .otherwise(F.col("component") + tasks)), "vector-parts")
    columns = ["vec_id", "embedding", "component", "copies", "task"]
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.withColumn("other", others).select(*columns, "part", "other")
    right = dealt.withColumn("mine", others).select(*columns, F.col("mine").alias("part"), F.col("part").alias("other"))
    by = ["task", "part", "other"]
    counts = (left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(_count(threshold), "vec_id long, n_links long")
              .groupBy("vec_id").agg(F.sum("n_links").alias("near")))
    result = (classes.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
              .select("label", "embedding", (F.coalesce("near", "copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    members = (good.join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id"))
    return (vectors.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
