"""Flatten usable response documents into rows.

Rate documents become one quote row per (response, date key); indicator
documents one row per item of element 1, position kept so that a year listed
twice resolves to the later item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.functions.columns import integer_numeral, year_of_key
from macrospark.sources.responses import (
    JSON_OPTIONS, RATE_DOC, distinct_responses, indicator_measures, with_indicator_checks,
    with_rate_checks)


def date_keys(rate_responses: DataFrame) -> DataFrame:
    """Every distinct member name of ``rates`` in bodies that parse as an object
    with an object-valued ``rates``, whatever the status, with its year."""
    rates = F.from_json("body", RATE_DOC, JSON_OPTIONS)["rates"]
    return (rate_responses.select(F.explode(rates).alias("date_key", "_v"))
            .select("date_key").distinct()
            .select("date_key", year_of_key("date_key").alias("year")))


def member_quote(member: str, currency: str) -> Column:
    """The quote of ``currency`` among one date's quotes."""
    quotes = F.col(member)
    # A currency that stands twice counts as its last entry says, a lookup would find the first.
    from_end = F.array_position(F.reverse(F.map_keys(quotes)), F.col(currency)).cast("int")
    last = F.when(from_end > 0, F.try_element_at(F.map_values(quotes), -from_end))
    return F.when(F.size(quotes) > 1, last).otherwise(F.try_element_at(quotes, F.col(currency)))


def rate_quotes(rate_checked: DataFrame, *carried: str) -> DataFrame:
    """One row per usable response and date key with the requested currency's
    quote (NULL when the date does not name it or names it with null), and the
    ``carried`` columns of the response."""
    exploded = rate_checked.select(
        "response_id", "currency_code", *carried,
        F.explode(F.when(F.col("usable"), F.col("rates"))).alias("quote_date", "_member"))
    return exploded.select("response_id", "currency_code", "quote_date",
                           year_of_key("quote_date").alias("year"),
                           member_quote("_member", "currency_code").alias("fx_rate"), *carried)


def rate_json_explode(rate_responses: DataFrame) -> DataFrame:
    return rate_quotes(with_rate_checks(distinct_responses(rate_responses)))


def indicator_items(indicator_checked: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    """One row per item of element 1 of each usable indicator response."""
    exploded = indicator_checked.select(
        "response_id", "source_code", "indicator_code",
        F.posexplode(F.when(F.col("usable"), F.col("items"))).alias("pos", "_item"))
    return (exploded.join(indicator_measures(indicator_specs), "indicator_code", "left")
            .select("response_id", "source_code", "measure", "pos",
                    F.col("_item.date").alias("date_text"),
                    integer_numeral(F.col("_item.date")).alias("year"),
                    F.col("_item.value").try_cast("double").alias("value")))


def indicator_json_explode(indicator_responses: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    items = indicator_items(with_indicator_checks(distinct_responses(indicator_responses)), indicator_specs)
    return items.drop("pos")


def drop_missing(observations: DataFrame, column: str = "value") -> DataFrame:
    """Drop observations with no value; zero and negative values stay."""
    return observations.where(F.col(column).isNotNull())
