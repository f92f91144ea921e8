"""Helpers shared by the corpus operators: durable intermediate tables, Arrow
batches cut to a bounded size, fixed-size membership filters and components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrospark.storage import new_folder

SLICE_BYTES = 2 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    This cuts the lineage, so that lost executors cost no recomputation of what
    came before, and lets several later steps read one result.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``size`` bytes at most, each
    with its texts as UTF-8 (null: empty). A longer text is a slice of its own."""
    for batch in batches:
        texts = batch.column(column)
        texts = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


def membership_filter(df: DataFrame, column: str, bits: int = 23) -> bytes:
    """A bitmap of 2**bits bits that has the bit of every value of ``column`` (a
    64-bit hash) set. Its size is fixed, so it may be broadcast; it can let a
    foreign value pass, never miss one, and an exact join must follow."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    blocks = (df.select((slot + 1).alias("slot"))
              .groupBy(F.expr("bitmap_bucket_number(slot)").alias("block"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap")))
    out = bytearray(1 << max(0, bits - 3))
    for row in blocks.toLocalIterator():
        at = (row.block - 1) * 4096
        out[at:at + 4096] = row.bitmap[:len(out) - at]
    return bytes(out)


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether its bit of a ``membership_filter`` is set."""
    bits = int(len(bitmap)).bit_length() + 2
    slot = values >> np.uint64(64 - bits)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component
    is named by its smallest node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node near it. Each step
    is a grouped minimum and a join, so a node with very many links is spread
    over tasks, and the number of rounds grows with the logarithm of the size.
    """
    pairs = staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(near, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        large = staged(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        following = staged(small, "links")
        # Done once every node links to just one smaller node, which links to none.
        centres = following.select(F.col("b").alias("a")).distinct()
        unsettled = (following.groupBy("a").agg(F.count("*").alias("n"))
                     .join(centres.withColumn("centre", F.lit(True)), "a", "left").where("n > 1 or centre"))
        if unsettled.isEmpty():
            nodes = following.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(centres.select(F.col("a").alias("node"), F.col("a").alias("component")))
        pairs = following
