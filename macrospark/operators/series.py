"""Annual series per entity: overrides, annual means, fallbacks, alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark import schemas
from macrospark.functions.columns import nan_to_null, url_start_year, year_of_key
from macrospark.sources.parsing import drop_missing, indicator_items, member_quote
from macrospark.sources.responses import (
    QUOTES, chosen, distinct_responses, latest_indicator_responses, latest_rate_responses, with_indicator_checks, with_rate_checks)


def clean_currency(c) -> F.Column:
    """Hand-entered codes: surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def override_cleanup(rate_overrides: DataFrame) -> DataFrame:
    """One rate per (cleaned currency, year): the latest entry wins; on a tie of
    entered_at the greater non-NULL rate wins, NULL only if all are NULL."""
    latest = (rate_overrides
              .select(clean_currency(F.col("currency_code")).alias("currency_code"), "year",
                      F.struct("entered_at", "fx_rate").alias("_e"))
              .groupBy("currency_code", "year").agg(F.max("_e").alias("_e")))
    return latest.select("currency_code", "year", F.col("_e.fx_rate").alias("fx_rate"),
                         F.col("_e.entered_at").alias("entered_at"))


def series_override(countries: DataFrame, overrides_clean: DataFrame) -> DataFrame:
    """The override series of every entity whose currency has overrides; it
    replaces anything fetched, with no interpolation and no start year."""
    return (countries.select("country_code", "currency_code")
            .join(overrides_clean.select("currency_code", "year", "fx_rate"), "currency_code")
            .select("country_code", "year", "fx_rate"))


def annual_mean(quotes: DataFrame, *carried: str) -> DataFrame:
    """Unweighted mean of each response's non-NULL quotes per calendar year;
    NULL when a year's quotes are all NULL. ``carried`` columns of the response stay."""
    return (quotes.groupBy("response_id", "currency_code", *carried, "year")
            .agg(F.avg("fx_rate").alias("fx_rate"), F.count("fx_rate").alias("n_quotes")))


def requested_years(url, last_year: int = schemas.LAST_YEAR) -> Column:
    """The years a rate request asks for, NULL if there are none."""
    start = url_start_year(url)
    return F.when(start <= last_year, F.sequence(start, F.lit(last_year)))


def constant_fallback(rate_checked: DataFrame, value: float = schemas.FALLBACK_RATE,
                      last_year: int = schemas.LAST_YEAR) -> DataFrame:
    """Every unusable rate response gives ``value`` for each year of its
    requested range (start year in the URL to ``last_year``), once if it was redelivered."""
    failed = rate_checked.where(~F.col("usable")).select("response_id", "country_code", "url")
    return (distinct_responses(failed)
            .select("response_id", "country_code", F.explode(requested_years("url", last_year)).alias("year"))
            .withColumn("fx_rate", F.lit(float(value))))


def empty_fallback(indicator_checked: DataFrame) -> DataFrame:
    """Only usable indicator responses; a failed one leaves its measure empty."""
    return indicator_checked.where(F.col("usable")).select("response_id", "source_code", "indicator_code")


def rate_annual_series(countries: DataFrame, rate_overrides: DataFrame, rate_responses: DataFrame) -> DataFrame:
    """(country_code, year, fx_rate, origin) as ``traced_rate_series`` gives them."""
    return traced_rate_series(countries, rate_overrides, rate_responses).drop("response_id")


def traced_rate_series(countries: DataFrame, rate_overrides: DataFrame, rate_responses: DataFrame) -> DataFrame:
    """(country_code, year, fx_rate, origin, response_id) per entity from landed rate responses,
    redeliveries included.

    Entities with overridden currencies take the override series ('override').
    Others take their latest rate response only: its annual means when usable
    ('source'), else the constant fallback over its range ('fallback'). The
    latest response is chosen from metadata, so only chosen bodies are shuffled
    and parsed, once for both outcomes.
    """
    cleaned = override_cleanup(rate_overrides)
    overridden = (series_override(countries, cleaned).withColumn("origin", F.lit("override"))
                  .withColumn("response_id", F.lit(None).cast("long")))
    fetched_entities = countries.join(cleaned.select("currency_code").distinct(), "currency_code", "left_anti")
    latest = (latest_rate_responses(countries, rate_responses)
              .join(fetched_entities.select("country_code"), "country_code", "left_semi")
              .select("country_code", "response_id"))
    fetched = response_rates(with_rate_checks(chosen(rate_responses, latest)))
    return overridden.unionByName(fetched)


def response_rates(rate_checked: DataFrame) -> DataFrame:
    """(response_id, country_code, year, fx_rate, origin): the annual means of each
    usable response, and the constant fallback of every other, from one parse."""
    # A failed response has its requested years in place of dates.
    requested = F.transform(requested_years("url"), lambda y: F.struct(
        y.cast("string").alias("key"), F.lit(None).cast(QUOTES).alias("value")))
    observed = rate_checked.select("response_id", "country_code", "currency_code", "usable", F.explode(
        F.when(F.col("usable"), F.map_entries("rates")).otherwise(requested)).alias("_entry"))
    return (observed.select(
        "response_id", "country_code", F.when(F.col("usable"), "source").otherwise("fallback").alias("origin"),
        year_of_key("_entry.key").alias("year"),
        F.when(F.col("usable"), member_quote("_entry.value", "currency_code"))
        .otherwise(schemas.FALLBACK_RATE).alias("fx_rate"))
        .groupBy("response_id", "country_code", "year", "origin").agg(F.avg("fx_rate").alias("fx_rate")))


def indicator_annual_series(countries: DataFrame, indicator_specs: DataFrame,
                            indicator_responses: DataFrame) -> DataFrame:
    """(country_code, measure, year, value) as ``traced_indicator_series`` gives them."""
    return traced_indicator_series(countries, indicator_specs, indicator_responses).drop("response_id")


def traced_indicator_series(countries: DataFrame, indicator_specs: DataFrame,
                            indicator_responses: DataFrame) -> DataFrame:
    """(country_code, measure, year, value, response_id) from each entity's latest indicator
    response per indicator when it is usable; a year listed twice takes the
    later item. Only the chosen bodies are shuffled and parsed."""
    latest = (latest_indicator_responses(countries, indicator_specs, indicator_responses)
              .select("country_code", "response_id"))
    checked = with_indicator_checks(chosen(indicator_responses, latest))
    values = drop_missing(indicator_items(checked, indicator_specs))
    return (values.join(latest, "response_id")
            .groupBy("country_code", "measure", "year")
            .agg(F.max_by("value", "pos").alias("value"), F.max("response_id").alias("response_id")))


def align_series(countries: DataFrame, rate_series: DataFrame, indicator_series: DataFrame,
                 traced: bool = False) -> DataFrame:
    """Full outer alignment of the rate, gdp and inflation series on
    (country_code, year): every year any series has, NULL where one lacks it.

    Written as one union and one grouping instead of two chained full outer
    joins, so the series are shuffled once by (country_code, year). ``traced``
    series bring their origins along, as the columns of ``schemas.LINEAGE``.
    """
    trace = ["origin", "response_id"] if traced else []
    if traced:
        indicator_series = indicator_series.withColumn("origin", F.lit("source"))
    long = (rate_series.select("country_code", "year", F.lit("fx_rate").alias("measure"),
                               F.col("fx_rate").alias("value"), *trace)
            .unionByName(indicator_series.select("country_code", "year", "measure", "value", *trace)))
    of = lambda measure, column: F.max(F.when(F.col("measure") == measure, F.col(column)))
    names = {"fx": "fx_rate", "gdp": "gdp", "inflation": "inflation"}
    wide = long.groupBy("country_code", "year").agg(
        *[of(m, "value").alias(m) for m in names.values()],
        *[of(m, t).alias(f"{short}_{t}") for short, m in names.items() for t in trace])
    return (wide.join(countries.select("country_code", "country_name"), "country_code", "left")
            .select("country_code", "country_name", "year", *[nan_to_null(m).alias(m) for m in names.values()],
                    *[F.coalesce(f"{short}_{t}", F.lit("none")).alias(f"{short}_{t}") if t == "origin" else f"{short}_{t}"
                      for short in names for t in trace]))


def normalize_measures(df: DataFrame, measures=tuple(schemas.MEASURES)) -> DataFrame:
    """NaN becomes NULL in each measure; everything else is unchanged."""
    return df.select(*[nan_to_null(c).alias(c) if c in measures else F.col(c) for c in df.columns])
