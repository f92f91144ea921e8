"""Read the warehouse's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrospark import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its explicit schema.

    Declaring the schema avoids a footer-inference pass over every file at scale
    and makes a changed column type an error at read time.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, f).countries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
