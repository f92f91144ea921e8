"""Small generic operators reused across the package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark import storage


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Expressed as an aggregation (``max_by`` over a struct) rather than a
    ranking window, so Spark combines rows map-side before the shuffle and a
    hot key costs no more than its partial aggregates.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload]))


def unique_lookup(dim: DataFrame, key: str, value: str, what: str) -> DataFrame:
    """``dim`` reduced to (key, value), failing the job if a key repeats.

    Repeated lookup keys would multiply the rows joined to them, so they are an
    error rather than a silent fan-out.
    """
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_v"))
            .select(key, F.when(F.col("_n") > 1,
                                F.raise_error(F.concat(F.lit(f"repeated {what}: "), F.col(key).cast("string"))))
                    .otherwise(F.col("_v")).alias(value)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for a costly result that is read more than once."""
    path = storage.new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_labels(df: DataFrame, label_col: str, count_col: str, labels: Sequence[str]) -> DataFrame:
    """Counts per label with every label in ``labels`` present (0 when absent).

    ``df`` holds (label, count) rows, possibly several per label.
    """
    spark = df.sparkSession
    zeros = spark.createDataFrame([(lab, 0) for lab in labels], f"{label_col} string, {count_col} long")
    return (df.select(label_col, F.col(count_col).cast("long").alias(count_col))
            .unionByName(zeros)
            .groupBy(label_col).agg(F.sum(count_col).alias(count_col)))


def numbered(df: DataFrame, order: Sequence[Column], name: str, start: int = 0) -> DataFrame:
    """``df`` with consecutive numbers from ``start`` in the given order, which must be total.

    Rows are sorted in ranges and written with their place in the range. What the ranges
    before it hold then gives each range its first number, so no task sees all rows.
    """
    spark, bits = df.sparkSession, 33  # monotonically_increasing_id keeps the place in that many bits
    path = storage.new_folder(spark, "numbered")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    rows = (spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_id", T.LongType())])).parquet(path)
            .withColumn("_range", F.shiftright("_id", bits)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    firsts = (rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    return rows.join(firsts, "_range").select(
        *df.columns, (F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << bits) - 1)) + start).alias(name))
