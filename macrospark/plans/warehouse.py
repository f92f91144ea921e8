"""Star schema: dimensions, key resolution, fact upsert and the stored tables.

Tables live as Parquet folders under one warehouse location:
``dim_countries``, ``dim_time``, ``fact_macro_indicators`` (partitioned by
``time_key``) and ``quarantined_responses``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark import schemas, storage
from macrospark.operators.common import latest_per_key, numbered, unique_lookup


# ---------------------------------------------------------------- dimensions

def entity_dimension(countries: DataFrame, start: int = schemas.COUNTRY_KEY_START) -> DataFrame:
    """Consecutive keys from ``start`` in registry order (ascending ordinal),
    without gaps even where ordinals have them."""
    keyed = numbered(countries, [F.col("ordinal").asc_nulls_last(), F.col("country_code").asc()], "country_key", start)
    return keyed.select(F.col("country_key").cast("int"), "country_name", "currency_code",
                        F.col("region_name").alias("region"))


def generated_years(spark: SparkSession, first: int = schemas.DEFAULT_START_YEAR,
                    last: int = schemas.LAST_YEAR, start: int = schemas.TIME_KEY_START) -> DataFrame:
    return spark.range(first, last + 1).select(
        (F.col("id") - first + start).cast("long").alias("time_key"), F.col("id").cast("int").alias("year"))


def row_count(df: DataFrame) -> DataFrame:
    """Every row counted, NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def is_empty(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) == 0


def time_dimension(spark: SparkSession, stored_countries: DataFrame, stored_years: DataFrame,
                   first: int = schemas.DEFAULT_START_YEAR, last: int = schemas.LAST_YEAR,
                   start: int = schemas.TIME_KEY_START) -> DataFrame:
    """Generated years when the country dimension is empty, else the stored years."""
    if is_empty(stored_countries):
        return generated_years(spark, first, last, start)
    return stored_years.select(F.col("time_key").cast("long"), "year")


# ------------------------------------------------------------ key resolution

def resolve_keys(aligned: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Map staged rows to surrogate keys by exact country name and year.

    Rows missing from either dimension are dropped; this is the only year
    range filter. A name or year repeated in a dimension fails the job.
    """
    names = unique_lookup(dim_countries, "country_name", "country_key", "country_name")
    years = unique_lookup(dim_time, "year", "time_key", "year")
    return (aligned.join(names, "country_name").join(years, "year")
            .select(F.col("country_key").cast("long"), F.col("time_key").cast("long"),
                    "fx_rate", F.col("gdp").alias("gdp_growth_pct"),
                    F.col("inflation").alias("inflation_rate_pct"),
                    *[c for c in schemas.LINEAGE.fieldNames() if c in aligned.columns]))


def unmapped_staged_rows(aligned: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The staged rows key resolution drops, with reason country, year or both."""
    names = dim_countries.select("country_name").distinct().withColumn("_c", F.lit(True))
    years = dim_time.select("year").distinct().withColumn("_y", F.lit(True))
    flagged = aligned.join(names, "country_name", "left").join(years, "year", "left")
    no_c, no_y = F.col("_c").isNull(), F.col("_y").isNull()
    return (flagged.where(no_c | no_y)
            .select("country_code", "country_name", "year",
                    F.when(no_c & no_y, "both").when(no_c, "country").otherwise("year").alias("reason")))


# ------------------------------------------------------------------ upsert

def dedup_batch(batch: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per key: the last by ``order_by``, or a failed job if a key
    repeats and no ordering was given."""
    keys = list(keys)
    if order_by is not None:
        return latest_per_key(batch, keys, [order_by]).drop(order_by).select(
            *[c for c in batch.columns if c != order_by])
    others = [c for c in batch.columns if c not in keys]
    agg = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
    first, rest = others[0], others[1:]
    guarded = F.when(F.col("_n") > 1, F.raise_error(F.lit("repeated key in upsert batch"))).otherwise(F.col(first))
    return agg.select(*keys, guarded.alias(first), *rest).select(*batch.columns)


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str] = tuple(schemas.FACT_KEYS),
           order_by: str | None = None) -> DataFrame:
    """Existing rows whose key is not in the batch, unchanged, plus every batch
    row: whole-row replacement, so a NULL in the batch replaces a stored value.
    Applying the same batch twice gives the same rows."""
    keys = list(keys)
    batch = dedup_batch(batch, keys, order_by)
    kept = existing.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def star_join(fact: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Facts with both dimensions; facts with orphan keys drop."""
    return (fact.join(dim_countries.select("country_key", "country_name", "currency_code", "region"), "country_key")
            .join(dim_time.select("time_key", "year"), "time_key")
            .select("country_key", "country_name", "currency_code", "region", "year",
                    "fx_rate", "gdp_growth_pct", "inflation_rate_pct"))


# ----------------------------------------------------------- stored tables

class Warehouse:
    """The star tables under one location.

    Facts are stored with the origin of their measures. A load writes only the years it
    touches, and a stopped load leaves the table as it was, so rerunning it completes it.
    """

    COUNTRIES, YEARS, FACTS, QUARANTINE = ("dim_countries", "dim_time", "fact_macro_indicators",
                                           "quarantined_responses")

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.fact_table = storage.ManifestTable(
            spark, self.path(self.FACTS), T.StructType(schemas.WH_FACTS.fields + schemas.LINEAGE.fields), "time_key")
        self.quarantine_table = storage.ManifestTable(spark, self.path(self.QUARANTINE), schemas.QUARANTINE, "source")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _schema(self, name: str):
        return {self.COUNTRIES: schemas.WH_COUNTRIES, self.YEARS: schemas.WH_YEARS,
                self.FACTS: schemas.WH_FACTS}[name]

    def exists(self, name: str) -> bool:
        """Whether the table has files. Success markers say nothing: Spark may be set
        not to write them. A table without files is empty, and may be created again."""
        return storage.has_data(self.spark, self.path(name))

    def countries(self) -> DataFrame:
        return self._dimension(self.COUNTRIES)

    def years(self) -> DataFrame:
        return self._dimension(self.YEARS)

    def _dimension(self, name: str) -> DataFrame:
        schema = self._schema(name)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def facts(self) -> DataFrame:
        """The facts as they are now; later loads do not change what this returns."""
        return self.fact_table.read(self.fact_table.latest().folders).select(*schemas.WH_FACTS.fieldNames())

    def lineage(self) -> DataFrame:
        """Where the measures of each fact came from: the columns of ``schemas.LINEAGE`` by key.
        Origins are 'stored' where no load has recorded any."""
        facts = self.fact_table.read(self.fact_table.latest().folders)
        return facts.select(*schemas.FACT_KEYS, *[
            F.coalesce(c, F.lit("stored")).alias(c) if c.endswith("origin") else c for c in schemas.LINEAGE.fieldNames()])

    def _write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self._schema(name).fields])
        if name == self.FACTS:
            start = self.fact_table.latest()
            self.fact_table.write(out, start, start.folders)
        else:
            out.write.mode(mode).parquet(self.path(name))

    def create_if_absent(self) -> None:
        for name in (self.COUNTRIES, self.YEARS, self.FACTS):
            if not self.exists(name):
                self._write(name, self.spark.createDataFrame([], self._schema(name)), mode="append")

    def restore(self, dim_countries: DataFrame, dim_time: DataFrame, facts: DataFrame) -> "Warehouse":
        """Write given stored tables (a previous load's state) into this location."""
        self._write(self.COUNTRIES, dim_countries)
        self._write(self.YEARS, dim_time)
        self._write(self.FACTS, facts)
        return self

    def init(self, countries: DataFrame, first: int = schemas.DEFAULT_START_YEAR,
             last: int = schemas.LAST_YEAR) -> bool:
        """Create absent tables; seed both dimensions only when the country
        dimension is empty. Existing keys never change. True if it seeded."""
        self.create_if_absent()
        if not is_empty(self.countries()):
            return False
        # Countries come last: as long as they are missing, a rerun seeds both again.
        self._write(self.YEARS, generated_years(self.spark, first, last))
        self._write(self.COUNTRIES, entity_dimension(countries))
        self._dimensions_changed()
        return True

    def add_countries(self, countries: DataFrame) -> None:
        """Appends entities, whose keys must be new, to the country dimension."""
        self._write(self.COUNTRIES, countries, mode="append")
        self._dimensions_changed()

    def upsert_facts(self, batch: DataFrame, order_by: str | None = None) -> DataFrame:
        """Replaces or adds the facts of ``batch``, which may have the columns of
        ``schemas.LINEAGE`` too, and returns all facts."""
        keys = list(schemas.FACT_KEYS)
        start = self.fact_table.latest()
        schema = self.fact_table.schema
        batch = batch.select(*[(F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in schema.fields], *([order_by] if order_by else []))
        # Stage the batch once: it is read several times below, and its plan (parsing
        # and aligning responses) is the expensive part of a load.
        batch_path = storage.new_folder(self.spark, "fact-batch")
        dedup_batch(batch, keys, order_by).write.parquet(batch_path)
        batch = self.spark.read.schema(schema).parquet(batch_path)
        touched = self.fact_table.holding(start, [r.time_key for r in batch.select("time_key").distinct().collect()])
        self.fact_table.write(upsert(self.fact_table.read(touched), batch, keys), start, touched)
        storage.remove(self.spark, batch_path)
        return self.facts()

    def quarantine(self) -> DataFrame:
        """Every unusable response that a load has met, with its reason."""
        return self.quarantine_table.read(self.quarantine_table.latest().folders)

    def version(self) -> int:
        """A number that grows with every change of the facts or dimensions."""
        return self.fact_table.latest().version

    def _dimensions_changed(self) -> None:
        start = self.fact_table.latest()
        self.fact_table.name(start.folders, start)
