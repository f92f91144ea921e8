"""The request list of a load run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark import schemas
from macrospark.sources.responses import entity_indicator_pairs


def rate_requests(countries: DataFrame, override_currencies: DataFrame,
                  start_year: int = schemas.DEFAULT_START_YEAR) -> DataFrame:
    """(country_code, currency_code, url): one request per entity with a currency that has no
    overrides. The base currency is requested like any other."""
    pre, post = schemas.RATE_URL.replace("{start}", str(int(start_year))).split("{currency}")
    return (countries.where(F.col("currency_code").isNotNull())
            .join(override_currencies.select("currency_code").distinct(), "currency_code", "left_anti")
            .select("country_code", "currency_code", F.concat(F.lit(pre), "currency_code", F.lit(post)).alias("url")))


def indicator_requests(countries: DataFrame, indicator_specs: DataFrame,
                       start_year: int = schemas.DEFAULT_START_YEAR) -> DataFrame:
    """(country_code, source_code, indicator_code, measure, url): one request per entity with
    a source code and indicator."""
    head, rest = schemas.INDICATOR_URL.replace("{start}", str(int(start_year))).split("{source}")
    middle, tail = rest.split("{indicator}")
    return entity_indicator_pairs(countries, indicator_specs).select(
        "country_code", "source_code", "indicator_code", "measure",
        F.concat(F.lit(head), "source_code", F.lit(middle), "indicator_code", F.lit(tail)).alias("url"))


def source_requests(countries: DataFrame, indicator_specs: DataFrame, override_currencies: DataFrame,
                    start_year: int = schemas.DEFAULT_START_YEAR) -> DataFrame:
    """All requests of a run as (kind, country_code, subject, measure, url).

    Entities sharing a currency each get their own request. ``override_currencies``
    holds cleaned codes.
    """
    rates = rate_requests(countries, override_currencies, start_year).select(
        F.lit("rate").alias("kind"), "country_code", F.col("currency_code").alias("subject"),
        F.lit("fx_rate").alias("measure"), "url")
    indicators = indicator_requests(countries, indicator_specs, start_year).select(
        F.lit("indicator").alias("kind"), "country_code", F.col("source_code").alias("subject"), "measure", "url")
    return rates.unionByName(indicators)
