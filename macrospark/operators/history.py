"""Histories merged across responses, and revisions between responses.

Every landed response re-fetches a whole range, so later responses revise
provisional quotes and recent indicator values. The merges keep, per
(currency, date) or (source, measure, year), the value of the response with
the greatest requested_at (ties to the greater response_id). They are
aggregations, so each partition collapses to its distinct keys before the
shuffle and a currency holding a large share of quotes does not make a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrospark.operators.common import latest_per_key, stored
from macrospark.operators.series import annual_mean
from macrospark.sources.parsing import drop_missing, indicator_items, rate_quotes

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # no line break behind it, as $ would allow
ORDER = ["requested_at", "response_id"]


def iso_date(text) -> F.Column:
    """A YYYY-MM-DD calendar date, NULL for anything else or an invalid day."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def response_order() -> Column:
    """(requested_at, response_id) as one number that sorts alike.

    Spark replaces numbers in place in a hash table, so the latest quote of each day costs no
    sort; ordered by a struct, all quotes would be sorted first.
    """
    number = lambda n: F.lit(str(n)).cast("decimal(20, 0)")
    micros = F.coalesce(F.unix_micros("requested_at"), F.lit(-(2**62))).cast("decimal(19, 0)")
    return (micros * number(2**64) + F.col("response_id")).cast("decimal(38, 0)")


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per (currency_code, quote_date) the quote of the latest response; ``_order`` is its
    ``response_order``."""
    return quotes.groupBy("currency_code", "quote_date").agg(
        *[F.max_by(c, "_order").alias(c) for c in ("fx_rate", "response_id", "requested_at")])


def response_quotes(rate_checked: DataFrame) -> DataFrame:
    """One quote per (currency_code, quote_date) from the latest usable response quoting it,
    with the time of its request. Redeliveries change nothing.

    Quotes are merged by the text of their date, which is read as a date only then: once for
    each day of a currency instead of once for each quote. The date comes out of a generator,
    as Spark would move a filter on it below the merge.
    """
    ordered = rate_checked.withColumn("_order", response_order())
    quotes = rate_quotes(ordered, "requested_at", "_order").where(F.col("fx_rate").isNotNull())
    merged = latest_quotes(quotes)
    return (merged.select(*[F.explode(F.array(iso_date(c))).alias(c) if c == "quote_date" else c for c in merged.columns])
            .where(F.col("quote_date").isNotNull()))


def quote_history_merge(rate_checked: DataFrame) -> DataFrame:
    """One quote per (currency_code, quote_date) from the latest usable
    response quoting it; NULL quotes and missing dates never erase one."""
    return response_quotes(rate_checked).select("currency_code", "quote_date", "fx_rate", "response_id")


def currency_annual_history(history: DataFrame) -> DataFrame:
    """Unweighted annual mean of the merged daily history per currency."""
    return (history.groupBy("currency_code", F.year("quote_date").alias("year"))
            .agg(F.avg("fx_rate").alias("fx_rate"), F.count(F.lit(1)).alias("quote_days")))


def quote_coverage(history: DataFrame) -> DataFrame:
    """Quote days per currency and year with the first and last quoted date."""
    return (history.groupBy("currency_code", F.year("quote_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("quote_days"), F.min("quote_date").alias("first_date"),
                 F.max("quote_date").alias("last_date")))


def _with_previous_quote(history: DataFrame) -> DataFrame:
    """The merged history with each currency's nearest earlier quote. A currency has
    one row a day at most, however many responses landed."""
    w = Window.partitionBy("currency_code").orderBy("quote_date")
    return history.select("currency_code", "quote_date", "fx_rate", F.lag("quote_date").over(w).alias("prev_date"),
                          F.lag("fx_rate").over(w).alias("prev_rate"))


def currency_history_gaps(history: DataFrame) -> DataFrame:
    """Neighbouring quote dates of a currency with business days between them: Monday
    to Friday, but for 1 January and 25 December. Such days were lost, while a year
    that merely starts late or ends early shows no gap."""
    between = F.sequence(F.date_add("prev_date", 1), F.date_sub("quote_date", 1))
    business = F.filter(between, lambda d: (F.weekday(d) < 5) & ~F.date_format(d, "MM-dd").isin("01-01", "12-25"))
    return (_with_previous_quote(history)
            .where(F.datediff("quote_date", "prev_date") > 1)
            .select("currency_code", "prev_date", F.col("quote_date").alias("next_date"),
                    F.size(business).cast("long").alias("missing_days"))
            .where("missing_days > 0"))


def daily_changes(history: DataFrame) -> DataFrame:
    """(currency_code, quote_date, prev_date, change): percentage changes from the nearest
    earlier quote; there is none from a quote of zero."""
    change = F.try_divide(F.col("fx_rate") - F.col("prev_rate"), F.col("prev_rate")) * 100
    return (_with_previous_quote(history).select("currency_code", "quote_date", "prev_date", change.alias("change"))
            .where("change is not null"))


def currency_comovement(history: DataFrame) -> DataFrame:
    """Pearson correlation of the daily changes of every two currencies, over the dates on
    which both changed from the same earlier date; NULL where one always changed alike.

    A day joins each currency once with each other, however many responses landed, and
    the co-moments of a pair are merged before the shuffle.
    """
    changes = stored(daily_changes(history), "daily-changes")  # read for both sides of the join
    a, b = (changes.select("quote_date", "prev_date", F.col("currency_code").alias(f"currency_{x}"),
                             F.col("change").alias(x)) for x in "ab")
    days = ["quote_date", "prev_date"]
    alike = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # corr fails on constants
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (a.join(b, days).where("currency_a < currency_b").groupBy("currency_a", "currency_b")
            .agg(F.count(F.lit(1)).alias("shared_changes"),
                 F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), alike))).alias("correlation"))
            .where("shared_changes > 1"))


def currency_volatility(history: DataFrame) -> DataFrame:
    """Sample standard deviation and extremes of each currency's daily percentage
    changes by year, measured from a quote of the year before if need be."""
    return (daily_changes(history).groupBy("currency_code", F.year("quote_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("changes"), F.stddev_samp("change").alias("volatility_pct"),
                 F.min("change").alias("min_change_pct"), F.max("change").alias("max_change_pct")))


def approx_quote_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of daily quotes per currency and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregation; its rank error is about 1/``accuracy`` of the
    group size and every result is an actual quote.
    """
    q = F.percentile_approx("fx_rate", [0.1, 0.5, 0.9], accuracy)
    return (history.groupBy("currency_code", F.year("quote_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
            .select("currency_code", "year", "quotes", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def response_values(indicator_checked: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    """(response_id, source_code, measure, year, value, requested_at) for every
    value of a usable response; a year listed twice takes the later item."""
    items = drop_missing(indicator_items(indicator_checked, indicator_specs))
    per_year = (items.groupBy("response_id", "source_code", "measure", "year")
                .agg(F.max_by("value", "pos").alias("value")))
    return per_year.join(indicator_checked.select("response_id", "requested_at"), "response_id")


def indicator_history_merge(indicator_checked: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    """One current value per (source_code, measure, year), latest response wins."""
    values = response_values(indicator_checked, indicator_specs)
    latest = latest_per_key(values, ["source_code", "measure", "year"], ORDER)
    return latest.select("source_code", "measure", "year", "value", "response_id")


def previous_response(responses: DataFrame, partition: list[str]) -> DataFrame:
    """Each response with the id of the one before it in the same partition
    by (requested_at, response_id); response metadata only, one row each.

    Each day is ordered by itself, so that no task holds all responses of a busy
    partition; the first of a day follows the last of the day before it that has any.
    """
    daily = responses.withColumn("_day", F.to_date("requested_at"))
    last = daily.groupBy(*partition, "_day").agg(F.max_by("response_id", F.struct(*ORDER)).alias("_last"))
    days = Window.partitionBy(*partition).orderBy("_day")
    before = last.select(*partition, "_day", F.lag("_last").over(days).alias("_before"))
    within = F.lag("response_id").over(Window.partitionBy(*partition, "_day").orderBy(*ORDER))
    return (daily.withColumn("_within", within).join(before, [*partition, "_day"])
            .select(*responses.columns, F.coalesce("_within", "_before").alias("previous_response_id")))


def rate_revisions(rate_checked: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Annual means that changed between consecutive usable responses of a
    currency, beyond a relative ``tolerance``.

    The means are stored first: each is compared with the one before it and the one after it,
    and the order of the responses comes from them too, so that bodies are parsed once.
    """
    # A usable response has a row for each year, if only with a NULL mean.
    yearly = stored(annual_mean(rate_quotes(rate_checked, "requested_at"), "requested_at"), "annual-means")
    chain = previous_response(yearly.select("response_id", "currency_code", "requested_at").distinct(), ["currency_code"])
    means = yearly.where(F.col("fx_rate").isNotNull()).select("response_id", "year", "fx_rate")
    prev = means.select(F.col("response_id").alias("previous_response_id"), "year",
                        F.col("fx_rate").alias("previous_fx_rate"))
    joined = (chain.where(F.col("previous_response_id").isNotNull())
              .join(means, "response_id").join(prev, ["previous_response_id", "year"]))
    change = F.col("fx_rate") - F.col("previous_fx_rate")
    return (joined.where(F.abs(change) > F.lit(tolerance) * F.abs(F.col("previous_fx_rate")))
            .select("response_id", "previous_response_id", "currency_code", "year", "fx_rate",
                    "previous_fx_rate", change.alias("change")))


def indicator_revisions(indicator_checked: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    """Values that changed between consecutive usable responses of a
    (source_code, measure); a year appearing or turning NULL is no revision."""
    usable = indicator_checked.where(F.col("usable"))
    values = response_values(usable, indicator_specs)
    meta = (usable.select("response_id", "source_code", "indicator_code", "requested_at")
            .join(indicator_specs.select("indicator_code", "measure"), "indicator_code"))
    chain = previous_response(meta.select("response_id", "source_code", "measure", "requested_at"),
                              ["source_code", "measure"])
    cur = values.select("response_id", "year", "value")
    prev = values.select(F.col("response_id").alias("previous_response_id"), "year",
                         F.col("value").alias("previous_value"))
    joined = (chain.where(F.col("previous_response_id").isNotNull())
              .join(cur, "response_id").join(prev, ["previous_response_id", "year"]))
    return (joined.where(F.col("value") != F.col("previous_value"))
            .select("response_id", "previous_response_id", "source_code", "measure", "year",
                    "value", "previous_value"))
