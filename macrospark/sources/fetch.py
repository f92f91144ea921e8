"""Ask the sources and keep what they answer.

A source is a function that takes a table of different URLs and returns one answer for each:
``http_source`` sends requests from executors, ``recorded_source`` answers from a table of
earlier answers. ``land_answers`` asks for every URL once and keeps the answers in a folder, so
a run that was stopped goes on with the URLs that have none yet. Everything later reads the
landed answers: Spark may evaluate a plan more than once, and requests must not repeat.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark import schemas, storage
from macrospark.operators.common import numbered
from macrospark.sources.requests import indicator_requests, rate_requests

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]
Source = Callable[[DataFrame], DataFrame]

ANSWERS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])
#: URLs asked for between two writes of answers.
WAVE = 10_000


def http_get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url``: (status, body, None), or (None, None, error text) when the
    transport fails. Error statuses keep their body."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as res:
            return res.status, res.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body, None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def http_source(transport: Transport = http_get, timeout: float = 10.0, tasks: int = 8) -> Source:
    """Sends requests from ``tasks`` tasks, each one by one and without retries, so their number
    bounds the load on the sources. A failed request is an answer with its error."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                requested = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body, error = transport(url, timeout)
                except Exception as e:
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                answer = pd.DataFrame([(url, requested, dt.datetime.now(dt.timezone.utc), status, body, error)],
                                      columns=ANSWERS.fieldNames())
                yield answer.astype({"status": "Int32"})

    return lambda urls: urls.select("url").repartition(tasks).mapInPandas(ask, ANSWERS)


def recorded_source(answers: DataFrame) -> Source:
    """Answers from a table ``(url, status, body, error)`` with one row for each URL; for
    any other URL the transport fails."""
    known = answers.select("url", "status", "body", "error", F.lit(True).alias("_known"))
    return lambda urls: urls.select("url").join(known, "url", "left").select(
        "url", F.current_timestamp().alias("requested_at"), F.current_timestamp().alias("landed_at"), "status", "body",
        F.when(F.col("_known"), F.col("error")).otherwise(F.lit("ConnectionError: no recorded answer")).alias("error"))


def land_answers(requests: DataFrame, source: Source, path: str, wave: int = WAVE) -> DataFrame:
    """One answer for each different ``url`` of the requests, kept in the folder ``path``.

    URLs that have an answer there are not asked for again. Answers are written after every
    ``wave`` URLs; only a task or a run lost in between repeats the requests it had sent.
    """
    spark = requests.sparkSession
    landed = lambda: spark.read.schema(ANSWERS).parquet(path)
    missing = requests.select("url").distinct()
    if storage.has_data(spark, path):
        missing = missing.join(landed().select("url"), "url", "left_anti")
    waves = -(-missing.count() // wave)
    for i in range(waves):
        source(missing.where(F.pmod(F.xxhash64("url"), F.lit(waves)) == i)).write.mode("append").parquet(path)
    return landed() if storage.has_data(spark, path) else spark.createDataFrame([], ANSWERS)


def land_responses(countries: DataFrame, indicator_specs: DataFrame, override_currencies: DataFrame, source: Source,
                   location: str, run_id: int, start_year: int = schemas.DEFAULT_START_YEAR) -> tuple[DataFrame, DataFrame]:
    """Makes all requests of a run and lands the answers under ``location``, in the form of the
    rate and the indicator response tables. A location belongs to one run: called again with
    it, this returns what has landed."""
    spark = countries.sparkSession
    rates = rate_requests(countries, override_currencies, start_year)
    indicators = indicator_requests(countries, indicator_specs, start_year).drop("country_code", "measure").distinct()
    answers = land_answers(rates.select("url").unionByName(indicators.select("url")), source, f"{location}/answers")

    def land(name: str, requests: DataFrame, schema: T.StructType) -> DataFrame:
        path = f"{location}/{name}"
        if not storage.has_data(spark, path):
            rows = numbered(requests.join(answers, "url").withColumn("run_id", F.lit(run_id).cast("long")),
                            [F.col(c).asc() for c in requests.columns], "response_id", 1)
            unfinished = f"{location}/_{name}-{uuid.uuid4().hex}"
            rows.select(*schema.fieldNames()).write.parquet(unfinished)
            storage.rename(spark, unfinished, path)
        return spark.read.schema(schema).parquet(path)

    return (land("rate_responses", rates, schemas.RATE_RESPONSES),
            land("indicator_responses", indicators, schemas.INDICATOR_RESPONSES))
