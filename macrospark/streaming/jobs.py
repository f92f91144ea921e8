"""Streaming landing, status windows, quote history and fact loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from macrospark import schemas, storage
from macrospark.operators.common import latest_per_key
from macrospark.operators.history import latest_quotes, response_order, response_quotes
from macrospark.operators.series import align_series, override_cleanup, response_rates, series_override
from macrospark.plans.warehouse import resolve_keys, upsert
from macrospark.sources.parsing import drop_missing, indicator_items
from macrospark.sources.responses import (
    RESPONSE_ORDER, chosen, entity_indicator_pairs, gathered_responses, with_indicator_checks, with_rate_checks)


def response_stream(spark: SparkSession, landing: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ landing table

def landing_rows(rate_stream: DataFrame, indicator_stream: DataFrame) -> DataFrame:
    """Both feeds as (source, response_id, run_id, subject, requested_at,
    landed_at, status), first deliveries only.

    Deduplication keeps every seen (source, response_id) in the state store,
    since a redelivery may arrive arbitrarily late; the state grows with the
    number of distinct responses, which suits a RocksDB state store.
    """
    cols = ["source", "response_id", "run_id", "subject", "requested_at", "landed_at", "status"]
    rates = rate_stream.select(F.lit("rate").alias("source"), "response_id", "run_id",
                               F.col("currency_code").alias("subject"), "requested_at", "landed_at", "status")
    inds = indicator_stream.select(F.lit("indicator").alias("source"), "response_id", "run_id",
                                   F.col("source_code").alias("subject"), "requested_at", "landed_at", "status")
    return rates.select(*cols).unionByName(inds.select(*cols)).dropDuplicates(["source", "response_id"])


def start_landing(rate_stream: DataFrame, indicator_stream: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append first deliveries to a Parquet landing table (exactly once)."""
    writer = (landing_rows(rate_stream, indicator_stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append").option("path", output))
    return _run(writer, available_now)


# ----------------------------------------------------------- status windows

def status_class(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s.isNull(), "transport")
            .when((s >= 200) & (s < 300), "2xx")
            .when((s >= 400) & (s < 500), "4xx")
            .when((s >= 500) & (s < 600), "5xx")
            .otherwise(F.concat((s / 100).cast("int").cast("string"), F.lit("xx"))))


STATUS_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("source", T.StringType()),
    T.StructField("status_class", T.StringType()), T.StructField("responses", T.LongType()),
])
WINDOW_KEYS = STATUS_WINDOWS.fieldNames()[:3]
LANDED_TO = T.StructType([T.StructField("source", T.StringType()), T.StructField("landed_to", T.TimestampType())])


class StatusWindows:
    """Responses per tumbling hour of requested_at, source and status class.

    A response counts if it landed within ``lateness_seconds`` of its request. A window is
    emitted when it closes: once a response of its source has landed that long after its end.
    Which rows count does not depend on the order in which they arrive, as a watermark would
    make it, so a row may still come for a closed window, which is then emitted anew.

    Under ``output`` lie the open windows, how far each source has landed, and all emissions;
    the last one of a window counts. Each is written under the number of its micro-batch, so
    one that is run again after a stop replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, output: str, lateness_seconds: int = 3600, window_seconds: int = 3600):
        self.lateness, self.window = lateness_seconds, window_seconds
        self.open = storage.SnapshotTable(spark, f"{output}/open", STATUS_WINDOWS)
        self.landed = storage.SnapshotTable(spark, f"{output}/landed", LANDED_TO)
        self.arrived = storage.SnapshotTable(spark, f"{output}/arrived", T.StructType([*STATUS_WINDOWS, LANDED_TO["landed_to"]]))
        self.emitted = storage.SnapshotTable(spark, f"{output}/emitted", STATUS_WINDOWS)

    def add(self, batch: DataFrame, number: int) -> None:
        """Counts a micro-batch of ``landing_rows``."""
        lag = F.unix_micros("landed_at") - F.unix_micros("requested_at")
        counted = (lag <= self.lateness * 1_000_000).cast("long")
        rows = self.arrived.write(
            batch.groupBy(F.window("requested_at", f"{self.window} seconds")["start"].alias("window_start"), "source",
                          status_class("status").alias("status_class"))
            .agg(F.coalesce(F.sum(counted), F.lit(0)).alias("responses"), F.max("landed_at").alias("landed_to")), number)
        landed = rows.select("source", "landed_to")
        before = self.landed.read_before(number)
        landed = self.landed.write((landed if before is None else landed.unionByName(before))
                                   .groupBy("source").agg(F.max("landed_to").alias("landed_to")), number)

        new = rows.where("responses > 0").select(*STATUS_WINDOWS.fieldNames())
        still_open = self.open.read_before(number)
        still_open = new.limit(0) if still_open is None else still_open
        corrected = (self.last_emissions(2 * number).join(new.select(*WINDOW_KEYS), WINDOW_KEYS, "left_semi")
                     .join(still_open.select(*WINDOW_KEYS), WINDOW_KEYS, "left_anti"))
        counts = (still_open.unionByName(corrected).unionByName(new)
                  .groupBy(*WINDOW_KEYS).agg(F.sum("responses").alias("responses")).join(landed, "source"))
        closed = F.unix_seconds("window_start") + self.window + self.lateness <= F.unix_seconds("landed_to")
        self.emit(counts.where(closed), 2 * number)
        self.open.write(counts.where(~F.coalesce(closed, F.lit(False))), number)

    def emit(self, counts: DataFrame, number: int) -> None:
        """Writes windows out, if there are any."""
        if not counts.isEmpty():
            self.emitted.write(counts, number)

    def last_emissions(self, before: int | None = None) -> DataFrame:
        """The last emission of each window, of those numbered lower than ``before``."""
        versions = [v for v in self.emitted.versions() if before is None or v < before]
        if not versions:
            return self.emitted.spark.createDataFrame([], STATUS_WINDOWS)
        rows = (self.emitted.spark.read.schema(STATUS_WINDOWS).option("basePath", self.emitted.path)
                .parquet(*[f"{self.emitted.path}/v={v}" for v in versions]))
        return latest_per_key(rows, WINDOW_KEYS, ["v"]).select(*STATUS_WINDOWS.fieldNames())

    def finish(self) -> DataFrame:
        """Emits the windows still open, as no more input comes, and returns all windows. Should
        the stream go on after all, later emissions replace these."""
        last = self.open.latest_version()
        if last is not None:
            self.emit(self.open.read(last), 2 * last + 1)
        return self.last_emissions()


def start_status_windows(rate_stream: DataFrame, indicator_stream: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Emits ``StatusWindows`` as responses land; a repeated response counts once."""
    windows = StatusWindows(rate_stream.sparkSession, output)
    writer = (landing_rows(rate_stream, indicator_stream).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(windows.add))
    return _run(writer, available_now)


# ------------------------------------------------------------ quote history

QUOTE_HISTORY = T.StructType([
    T.StructField("currency_code", T.StringType()), T.StructField("quote_date", T.DateType()),
    T.StructField("fx_rate", T.DoubleType()), T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])


def quote_candidates(responses: DataFrame) -> DataFrame:
    """Per (currency, date), the latest quote among ``responses``."""
    return response_quotes(with_rate_checks(gathered_responses(responses)))


def merge_quotes(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Keep per key the quote of the later (requested_at, response_id); a
    redelivered or older response changes nothing."""
    cols = QUOTE_HISTORY.fieldNames()
    both = candidates.select(*cols) if current is None else current.select(*cols).unionByName(candidates.select(*cols))
    return latest_quotes(both.withColumn("_order", response_order())).select(*cols)


def start_quote_history(rate_stream: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    spark = rate_stream.sparkSession
    table = storage.SnapshotTable(spark, output, QUOTE_HISTORY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_quotes(table.read_before(batch_id), quote_candidates(batch)), batch_id)

    writer = rate_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


# ---------------------------------------------------------------- fact load

SERIES_STATE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("k1", T.StringType()),
    T.StructField("k2", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def response_series(rate_batch: DataFrame | None, indicator_batch: DataFrame | None,
                    indicator_specs: DataFrame) -> DataFrame:
    """Annual rows of the latest response in the batch for each entity, and each source and
    indicator: rate means or the fallback, indicator values. Each of these responses also
    gets a marker row (NULL year), so an unusable latest response still displaces an older one.

    They are chosen from metadata; the others could never count, and are not parsed.
    """
    parts = []
    if rate_batch is not None:
        latest = latest_per_key(rate_batch.select("country_code", *RESPONSE_ORDER), ["country_code"], RESPONSE_ORDER)
        values = response_rates(with_rate_checks(chosen(rate_batch, latest))).withColumnRenamed("fx_rate", "value")
        parts.append(series_rows("rate", latest, values, F.col("country_code"), F.lit("")))
    if indicator_batch is not None:
        subject = ["source_code", "indicator_code"]
        latest = latest_per_key(indicator_batch.select(*subject, *RESPONSE_ORDER), subject, RESPONSE_ORDER)
        items = drop_missing(indicator_items(with_indicator_checks(chosen(indicator_batch, latest)), indicator_specs))
        values = items.groupBy("response_id", "year").agg(F.max_by("value", "pos").alias("value"))
        parts.append(series_rows("indicator", latest, values, *map(F.col, subject)))
    return reduce(DataFrame.unionByName, parts)


def series_rows(kind: str, latest: DataFrame, values: DataFrame, k1: Column, k2: Column) -> DataFrame:
    """The annual ``values`` of the ``latest`` responses and their marker rows, as ``SERIES_STATE``."""
    markers = latest.select("response_id", F.lit(None).cast("int").alias("year"), F.lit(None).cast("double").alias("value"))
    rows = values.select("response_id", "year", "value").unionByName(markers).join(latest, "response_id")
    return rows.select(F.lit(kind).alias("kind"), k1.alias("k1"), k2.alias("k2"), "requested_at", "response_id", "year", "value")


def merge_series_state(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Keep, per entity and measure, only the rows of its latest response."""
    both = new_rows if current is None else current.unionByName(new_rows)
    pointers = latest_per_key(both.select("kind", "k1", "k2", "requested_at", "response_id").distinct(),
                              ["kind", "k1", "k2"], RESPONSE_ORDER)
    return (both.join(pointers.select("kind", "k1", "k2", "response_id"), ["kind", "k1", "k2", "response_id"],
                      "left_semi")
            .dropDuplicates(["kind", "k1", "k2", "response_id", "year"]))


def facts_from_state(state: DataFrame, countries: DataFrame, indicator_specs: DataFrame,
                     rate_overrides: DataFrame, dim_countries: DataFrame, dim_time: DataFrame,
                     base_facts: DataFrame) -> DataFrame:
    """The fact table a batch load over the same latest responses produces."""
    cleaned = override_cleanup(rate_overrides)
    fetched = countries.join(cleaned.select("currency_code").distinct(), "currency_code", "left_anti")
    rate_rows = (state.where((F.col("kind") == "rate") & F.col("year").isNotNull())
                 .select(F.col("k1").alias("country_code"), "year", F.col("value").alias("fx_rate"))
                 .join(fetched.select("country_code"), "country_code", "left_semi"))
    rates = series_override(countries, cleaned).unionByName(rate_rows)
    pairs = entity_indicator_pairs(countries, indicator_specs)
    inds = (state.where((F.col("kind") == "indicator") & F.col("year").isNotNull())
            .select(F.col("k1").alias("source_code"), F.col("k2").alias("indicator_code"), "year", "value")
            .join(pairs, ["source_code", "indicator_code"])
            .select("country_code", "measure", "year", "value"))
    batch = resolve_keys(align_series(countries, rates, inds), dim_countries, dim_time)
    return upsert(base_facts, batch)


def unified_feed(rate_stream: DataFrame, indicator_stream: DataFrame) -> DataFrame:
    """Both response feeds in one stream, keyed columns renamed to k1/k2."""
    tail = ["url", "requested_at", "landed_at", "status", "body", "error"]
    rates = rate_stream.select(F.lit("rate").alias("source"), "response_id", "run_id",
                               F.col("country_code").alias("k1"), F.col("currency_code").alias("k2"), *tail)
    inds = indicator_stream.select(F.lit("indicator").alias("source"), "response_id", "run_id",
                                   F.col("source_code").alias("k1"), F.col("indicator_code").alias("k2"), *tail)
    return rates.unionByName(inds)


def split_feed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    tail = ["url", "requested_at", "landed_at", "status", "body", "error"]
    rates = batch.where(F.col("source") == "rate").select(
        "response_id", "run_id", F.col("k1").alias("country_code"), F.col("k2").alias("currency_code"), *tail)
    inds = batch.where(F.col("source") == "indicator").select(
        "response_id", "run_id", F.col("k1").alias("source_code"), F.col("k2").alias("indicator_code"), *tail)
    return rates, inds


def start_fact_load(rate_stream: DataFrame, indicator_stream: DataFrame, countries: DataFrame,
                    indicator_specs: DataFrame, rate_overrides: DataFrame, dim_countries: DataFrame,
                    dim_time: DataFrame, base_facts: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the fact table current as both feeds land.

    Each micro-batch updates the per-entity latest-response state; the facts
    are then rebuilt from that state as an upsert over the facts stored when
    the stream started, which is what a batch load over all responses landed
    so far writes. Work per micro-batch is bounded by entities x years.
    """
    spark = rate_stream.sparkSession
    state = storage.SnapshotTable(spark, f"{output}/state", SERIES_STATE)
    facts = storage.SnapshotTable(spark, f"{output}/facts", schemas.WH_FACTS)
    base = f"{output}/base"
    if not storage.path_exists(spark, f"{base}/_SUCCESS"):
        base_facts.write.mode("overwrite").parquet(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rates, inds = split_feed(batch)
        rows = response_series(rates, inds, indicator_specs)
        merged = state.write(merge_series_state(state.read_before(batch_id), rows), batch_id)
        stored = spark.read.schema(schemas.WH_FACTS).parquet(base)
        facts.write(facts_from_state(merged, countries, indicator_specs, rate_overrides,
                                     dim_countries, dim_time, stored), batch_id)

    writer = (unified_feed(rate_stream, indicator_stream).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return _run(writer, available_now)
