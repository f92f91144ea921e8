"""Audits of the landed responses and the stored warehouse.

All of them are aggregations or anti/outer joins keyed by run, entity or
surrogate key; none collects rows to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.functions.columns import url_start_year, utc_date
from macrospark.operators.common import ensure_labels, latest_per_key
from macrospark.operators.series import override_cleanup
from macrospark.sources.responses import RESPONSE_ORDER, chosen, latest_rate_responses, with_rate_checks


def last_attempts(checked: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the response with the greatest (requested_at, response_id)."""
    meta = checked.select(*keys, "response_id", "requested_at", "usable", "status")
    return latest_per_key(meta, keys, RESPONSE_ORDER)


def run_health(rate_checked: DataFrame, indicator_checked: DataFrame) -> DataFrame:
    """Per run: request span, attempts, entities, fallbacks and indicator failures.

    Each source contributes partial per-run rows that are unioned and summed,
    instead of full outer joins between per-source summaries.
    """
    zero = F.lit(0).cast("long")
    rate_runs = rate_checked.groupBy("run_id").agg(
        F.min("requested_at").alias("first_requested_at"), F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("rate_attempts"))
    rate_last = last_attempts(rate_checked, ["run_id", "country_code"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rate_entities"),
        F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("rate_fallbacks"))
    ind_runs = indicator_checked.groupBy("run_id").agg(
        F.min("requested_at").alias("first_requested_at"), F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("indicator_attempts"))
    ind_last = last_attempts(indicator_checked, ["run_id", "source_code", "indicator_code"]).groupBy("run_id").agg(
        F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("indicator_failures"))
    counts = ["rate_attempts", "rate_entities", "rate_fallbacks", "indicator_attempts", "indicator_failures"]
    parts = [rate_runs, rate_last, ind_runs, ind_last]
    allcols = ["first_requested_at", "last_requested_at", *counts]

    def widen(df):
        return df.select("run_id", *[F.col(c) if c in df.columns else
                                     (F.lit(None).cast("timestamp") if c.endswith("_at") else zero).alias(c)
                                     for c in allcols])
    unioned = widen(parts[0])
    for p in parts[1:]:
        unioned = unioned.unionByName(widen(p))
    return unioned.groupBy("run_id").agg(
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
        *[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in counts])


def retry_stats(rate_checked: DataFrame) -> DataFrame:
    """(run, entity) requests answered more than once, with first and last outcome."""
    order = F.struct(*RESPONSE_ORDER)
    return (rate_checked.groupBy("run_id", "country_code")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min_by("status", order).alias("first_status"),
                 F.max_by("status", order).alias("last_status"),
                 F.max_by("usable", order).alias("last_usable"))
            .where(F.col("attempts") > 1))


def late_landings(rate_responses: DataFrame, indicator_responses: DataFrame,
                  late_after_seconds: int = 3600) -> DataFrame:
    """Responses, late responses and the greatest lag per source and UTC
    request date; late means landed more than ``late_after_seconds`` after
    the request."""
    def per_source(df, source):
        lag_us = F.unix_micros("landed_at") - F.unix_micros("requested_at")
        return df.select(F.lit(source).alias("source"), utc_date("requested_at").alias("request_date"),
                         lag_us.alias("_lag_us"))
    both = per_source(rate_responses, "rate").unionByName(per_source(indicator_responses, "indicator"))
    return (both.groupBy("source", "request_date")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum(F.when(F.col("_lag_us") > late_after_seconds * 1_000_000, 1).otherwise(0))
                 .cast("long").alias("late_responses"),
                 F.max(F.expr("_lag_us div 1000000")).alias("max_lag_seconds")))


def shared_currency_conflicts(rate_checked: DataFrame) -> DataFrame:
    """Runs in which entities sharing a currency ended with different outcomes."""
    last = latest_per_key(rate_checked.select("run_id", "country_code", "currency_code", "response_id",
                                              "requested_at", "usable"),
                          ["run_id", "country_code"], RESPONSE_ORDER)
    return (last.groupBy("run_id", "currency_code")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.sum(F.when(F.col("usable"), 1).otherwise(0)).cast("long").alias("usable_entities"),
                 F.sum(F.when(~F.col("usable"), 1).otherwise(0)).cast("long").alias("fallback_entities"))
            .where((F.col("entities") >= 2) & (F.col("usable_entities") > 0) & (F.col("fallback_entities") > 0)))


def fallback_exposure(countries: DataFrame, rate_overrides: DataFrame, rate_responses: DataFrame,
                      dim_countries: DataFrame, dim_time: DataFrame, facts: DataFrame,
                      last_year: int = 2026) -> DataFrame:
    """Stored rates the next load would overwrite with the constant fallback. Only the
    responses that this load would use are parsed."""
    overridden = override_cleanup(rate_overrides).select("currency_code").distinct()
    fetched = countries.join(overridden, "currency_code", "left_anti")
    latest = latest_rate_responses(fetched, rate_responses)
    failing = (with_rate_checks(chosen(rate_responses, latest))
               .where(~F.col("usable"))
               .select("country_code", "reason", url_start_year("url").alias("_start")))
    years = failing.select("country_code", "reason",
                           F.explode(F.when(F.col("_start") <= last_year,
                                            F.sequence("_start", F.lit(last_year)))).alias("year"))
    keyed = (years.join(dim_time.select("year", "time_key"), "year")
             .join(fetched.select("country_code", "country_name"), "country_code")
             .join(dim_countries.select("country_name", "country_key"), "country_name", "left"))
    stored = facts.select("country_key", "time_key", F.col("fx_rate").alias("stored_fx_rate"))
    return (keyed.join(stored, ["country_key", "time_key"], "left")
            .select("country_code", "year", "reason", "stored_fx_rate"))


def rate_reconciliation(star_rows: DataFrame, annual_history: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Stored yearly rates next to the annual mean of the merged quote history."""
    hist = annual_history.select("currency_code", "year", F.col("fx_rate").alias("history_fx_rate"))
    joined = (star_rows.where(F.col("fx_rate").isNotNull())
              .select(F.col("country_name").alias("country"), "year", "currency_code",
                      F.col("fx_rate").alias("stored_fx_rate"))
              .join(hist, ["currency_code", "year"]))
    rel = F.try_divide(F.abs(F.col("stored_fx_rate") - F.col("history_fx_rate")), F.col("history_fx_rate"))
    return joined.select("country", "year", "currency_code", "stored_fx_rate", "history_fx_rate",
                         rel.alias("rel_diff"),
                         F.coalesce(rel > threshold, F.lit(False)).alias("flagged"))


def override_drift(overrides_clean: DataFrame, annual_history: DataFrame) -> DataFrame:
    """Override rates next to the annual mean of the quotes actually landed."""
    hist = annual_history.select("currency_code", "year", F.col("fx_rate").alias("history_fx_rate"), "quote_days")
    joined = (overrides_clean.where(F.col("fx_rate").isNotNull())
              .select("currency_code", "year", F.col("fx_rate").alias("override_fx_rate"))
              .join(hist, ["currency_code", "year"]))
    rel = F.try_divide(F.abs(F.col("override_fx_rate") - F.col("history_fx_rate")), F.col("history_fx_rate"))
    return joined.select("currency_code", "year", "override_fx_rate", "history_fx_rate", "quote_days",
                         rel.alias("rel_diff"))


def dimension_drift(countries: DataFrame, dim_countries: DataFrame) -> DataFrame:
    """Registry entities without a stored key, stored names no longer in the
    registry, and matched names whose currency differs."""
    reg = countries.select("country_name", "currency_code")
    stored = dim_countries.select("country_name", "country_key", F.col("currency_code").alias("_stored_cur"))
    unkeyed = (reg.join(stored, "country_name", "left_anti")
               .select(F.lit("unkeyed").alias("issue"), "country_name", F.lit(None).cast("long").alias("country_key")))
    stale = (stored.join(reg, "country_name", "left_anti")
             .select(F.lit("stale").alias("issue"), "country_name", "country_key"))
    currency = (reg.join(stored, "country_name")
                .where(~F.col("currency_code").eqNullSafe(F.col("_stored_cur")))
                .select(F.lit("currency").alias("issue"), "country_name", "country_key"))
    return unkeyed.unionByName(stale).unionByName(currency)


def fact_integrity_check(facts: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Counts of fact rows with orphan keys, repeated keys and NaN measures;
    all four checks always reported."""
    nan_row = F.isnan("fx_rate") | F.isnan("gdp_growth_pct") | F.isnan("inflation_rate_pct")
    per_key = (facts.groupBy("country_key", "time_key")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(F.when(F.coalesce(nan_row, F.lit(False)), 1).otherwise(0)).alias("_nan")))
    flagged = (per_key
               .join(dim_countries.select("country_key").distinct().withColumn("_c", F.lit(1)), "country_key", "left")
               .join(dim_time.select("time_key").distinct().withColumn("_t", F.lit(1)), "time_key", "left"))
    totals = flagged.agg(
        F.sum(F.when(F.col("_c").isNull(), F.col("_n")).otherwise(0)).alias("orphan_country"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("orphan_time"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_key"),
        F.sum("_nan").alias("nan_measure"))
    long = totals.unpivot([], ["orphan_country", "orphan_time", "duplicate_key", "nan_measure"],
                          "check_name", "failing_rows")
    return ensure_labels(long.fillna(0, ["failing_rows"]), "check_name", "failing_rows",
                         ["orphan_country", "orphan_time", "duplicate_key", "nan_measure"])


def upsert_change_summary(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """What an upsert of ``batch`` would do: insert, replace_changed,
    replace_same and untouched key counts, all four always present."""
    keys = ["country_key", "time_key"]
    measures = ["fx_rate", "gdp_growth_pct", "inflation_rate_pct"]
    b = batch.select(*keys, *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(True).alias("_in_b"))
    s = facts.select(*keys, *[F.col(m).alias(f"s_{m}") for m in measures], F.lit(True).alias("_in_s"))
    joined = b.join(s, keys, "full")
    same = None
    for m in measures:
        eq = F.col(f"b_{m}").eqNullSafe(F.col(f"s_{m}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_b").isNull(), "untouched")
              .when(F.col("_in_s").isNull(), "insert")
              .when(same, "replace_same")
              .otherwise("replace_changed"))
    counted = joined.groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("rows"))
    return ensure_labels(counted, "change", "rows", ["insert", "replace_changed", "replace_same", "untouched"])


def indicator_coverage(pairs: DataFrame, indicator_series: DataFrame, latest_indicators: DataFrame) -> DataFrame:
    """Per entity and measure: years with a value, first and last year, and
    whether the latest response is usable (NULL without any response)."""
    covered = (indicator_series.groupBy("country_code", "measure")
               .agg(F.count("value").alias("years"), F.min("year").alias("first_year"),
                    F.max("year").alias("last_year")))
    latest = latest_indicators.select("country_code", "measure", F.col("usable").alias("latest_usable"))
    return (pairs.select("country_code", "measure")
            .join(covered, ["country_code", "measure"], "left")
            .join(latest, ["country_code", "measure"], "left")
            .select("country_code", "measure", F.coalesce("years", F.lit(0)).cast("long").alias("years"),
                    "first_year", "last_year", "latest_usable"))
