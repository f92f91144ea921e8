"""Landed responses: redelivery dedup, usability checks, latest responses and
the quarantine of unusable ones.

A landed response is usable only if the whole document is: rate documents need
status 200, a JSON object whose ``rates`` member is a non-empty object, and
every member of it an object keyed by a name whose text before the first '-' is
an integer. Indicator documents need status 200, a JSON array of at least two
elements whose element 1 is an array, and an integer date on every item that
carries a value. Unusable responses carry the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.functions.columns import integer_numeral, year_text
from macrospark.operators.common import latest_per_key, unique_lookup

# Strict JSON as a standard parser reads it: double-quoted names and strings.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

RATE_DOC = "struct<rates: map<string, string>>"
QUOTES = "map<string, double>"
TYPED_RATE_DOC = f"struct<rates: map<string, {QUOTES}>, _mistyped: string>"
INDICATOR_ITEMS = "array<struct<date: string, value: string>>"
RESPONSE_ORDER = ["requested_at", "response_id"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id. Rows sharing an id are identical redeliveries;
    different ids are never merged, since retries are separate responses."""
    return responses.dropDuplicates(["response_id"])


def spread_responses(responses: DataFrame) -> DataFrame:
    """The responses with their redeliveries, dealt out by response_id.

    Bodies are many times smaller in files than in memory, so that few tasks would read and
    parse them all. Dropping redeliveries here would sort the bodies; it costs little behind
    the parsing, on what is left of each response.
    """
    return responses.repartition("response_id")


def gathered_responses(responses: DataFrame) -> DataFrame:
    """The responses with their redeliveries, those of a currency together.

    They mostly quote the same days, so that a task merges nearly all of its quotes before
    they are shuffled. Dealt out by a hash of the currency, a task need not hold all of it:
    adaptive execution splits a currency with very many responses.
    """
    return responses.withColumn("_hash", F.xxhash64("currency_code")).hint("rebalance", "_hash").drop("_hash")


def has_string(body: str, opening: str) -> Column:
    """Whether some string of the JSON text begins with ``opening``, a single character."""
    code = opening.encode().hex()
    return (F.contains(body, F.lit('"' + opening)) | F.contains(body, F.lit('"\\u00' + code))
            | F.contains(body, F.lit('"\\u00' + code.upper())))


def marked_strings(body: str, before: str) -> Column:
    """``body`` with a space at the start of each string behind one of the characters ``before``.

    Parsed as text, a string that holds an object or an array looks like one, but for this
    space. One that falls behind a closing quote changes nothing.
    """
    return F.regexp_replace(body, rf'([{before}]\s*")', "$1 ")


def last_members(members: Column) -> Column:
    """The map of a parsed object with one entry for each name: the last one counts, as
    JSON parsers usually read repeated names. ``from_json`` keeps them all."""
    names = F.map_keys(members)
    placed = F.transform(names, lambda name, i: F.struct(name.alias("key"), i.alias("at")))
    # The outer transform only gives the sorted entries a name, so that they are sorted once.
    last = F.transform(F.array(F.sort_array(placed)), lambda sorted_: F.filter(
        sorted_, lambda e, i: (i == F.size(sorted_) - 1) | (F.get(sorted_, i + 1)["key"] != e["key"])))[0]
    entries = F.transform(last, lambda e: F.struct(
        e["key"].alias("key"), F.get(F.map_values(members), e["at"]).alias("value")))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), F.map_from_entries(entries)).otherwise(members)


def mixed_rates(body: str) -> Column:
    """The quotes by date of a body in which some value has another type than it should: a
    member that is no object is NULL, and a quote that is no number is NULL by itself."""
    text = F.when(has_string(body, "{"), marked_strings(body, ":")).otherwise(F.col(body))
    quotes = lambda member: F.transform_values(
        F.from_json(member, "map<string, string>", JSON_OPTIONS), lambda _, quote: quote.try_cast("double"))
    return F.transform_values(F.from_json(text, RATE_DOC, JSON_OPTIONS)["rates"], lambda _, member: F.when(
        member.startswith("{") & F.json_object_keys(member).isNotNull(), quotes(member)))


def with_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` and ``usable``.

    The reason comes out of a generator, so that a filter on it is not moved below the
    parsing: there, Spark would parse the body again for each use of it in the condition.
    """
    return (parsed.select(*[c for c in parsed.columns if c != "reason"], F.explode(F.array(reason)).alias("reason"))
            .withColumn("usable", F.col("reason").isNull()))


def with_rate_checks(responses: DataFrame) -> DataFrame:
    """Add ``rates`` (member name -> quotes by currency), ``usable`` and ``reason``.

    The body is parsed once, straight into numbers. Only where a value has another type are
    the members read as text, so that one malformed value cannot null the whole map. Only such
    bodies and those without rates are looked at again, to tell whether they are JSON at all.
    """
    typed = F.from_json("body", TYPED_RATE_DOC, JSON_OPTIONS | {
        "columnNameOfCorruptRecord": "_mistyped", "allowNonNumericNumbers": "false"})  # a bare NaN is no JSON
    parsed = (responses.withColumn("_doc", F.when(F.col("status") == 200, typed))
              .withColumn("_typed", F.col("_doc._mistyped").isNull())
              .withColumn("rates", F.when(F.col("_typed"), F.col("_doc.rates"))
                          .otherwise(mixed_rates("body")))
              .withColumn("rates", last_members(F.col("rates"))).drop("_doc"))
    rates = F.col("rates")
    years = F.array_distinct(F.transform(F.map_keys(rates), year_text))  # far fewer than dates
    members_ok = (F.forall(years, lambda year: integer_numeral(year).isNotNull())
                  & F.forall(F.map_values(rates), lambda v: v.isNotNull()))
    reason = (F.when(F.col("status").isNull(), "transport")
              .when(F.col("status") != 200, "status")
              .when((~F.col("_typed") | rates.isNull()) & F.json_object_keys("body").isNull(), "not_json")
              .when(rates.isNull() | (F.size(rates) == 0), "no_rates")
              .when(~members_ok, "bad_key"))
    return with_reason(parsed, reason).drop("_typed")


def with_indicator_checks(responses: DataFrame) -> DataFrame:
    """Add ``items`` (element 1 as date/value structs), ``usable`` and ``reason``."""
    parsed = (responses
              .withColumn("_elements", F.when(F.col("status") == 200,
                                              F.from_json("body", "array<string>", JSON_OPTIONS)))
              .withColumn("items", F.from_json(F.try_element_at("_elements", F.lit(2)),
                                               INDICATOR_ITEMS, JSON_OPTIONS)))
    elements, items = F.col("_elements"), F.col("items")
    marked = F.from_json(marked_strings("body", "\\[,"), "array<string>", JSON_OPTIONS)
    second = F.try_element_at(F.when(has_string("body", "["), marked).otherwise(elements), F.lit(2))
    bad_date = F.exists(items, lambda i: i["value"].isNotNull() & integer_numeral(i["date"]).isNull())
    reason = (F.when(F.col("status").isNull(), "transport")
              .when(F.col("status") != 200, "status")
              .when(F.col("body").isNull()
                    | (elements.isNull() & F.get_json_object("body", "$").isNull()), "not_json")
              .when(elements.isNull() | (F.size(elements) < 2) | items.isNull()
                    | ~second.startswith("["), "no_items")
              .when(bad_date, "bad_date"))
    return with_reason(parsed, reason).drop("_elements")


def rate_response_validation(rate_responses: DataFrame) -> DataFrame:
    checked = with_rate_checks(distinct_responses(rate_responses))
    return checked.select("response_id", "run_id", "country_code", "currency_code", "usable", "reason")


def indicator_response_validation(indicator_responses: DataFrame) -> DataFrame:
    checked = with_indicator_checks(distinct_responses(indicator_responses))
    return checked.select("response_id", "run_id", "source_code", "indicator_code", "usable", "reason")


def indicator_measures(indicator_specs: DataFrame) -> DataFrame:
    """indicator_code -> measure, failing on a code listed twice."""
    return unique_lookup(indicator_specs, "indicator_code", "measure", "indicator_code")


def entity_indicator_pairs(countries: DataFrame, indicator_specs: DataFrame) -> DataFrame:
    """(country_code, source_code, indicator_code, measure) for every registry
    entity with a source code and every configured indicator: all of these
    pairs are requests to make, so they are the result and not a step to it."""
    return (countries.where(F.col("source_code").isNotNull()).select("country_code", "source_code")
            .crossJoin(indicator_specs.select("indicator_code", "measure")))


def latest_rate_responses(countries: DataFrame, rate_responses: DataFrame) -> DataFrame:
    """Per registry entity, its latest rate response by requested_at (ties to
    the greater response_id); landing time and usability play no part, so the
    choice needs only response metadata and no body is parsed for it."""
    meta = rate_responses.select("country_code", "response_id", "run_id", "requested_at")
    latest = latest_per_key(meta, ["country_code"], RESPONSE_ORDER)
    return (latest.join(countries.select("country_code").distinct(), "country_code")
            .withColumn("measure", F.lit("fx_rate")))


def latest_indicator_responses(countries: DataFrame, indicator_specs: DataFrame,
                               indicator_responses: DataFrame) -> DataFrame:
    """Per registry entity and indicator, the latest indicator response."""
    meta = indicator_responses.select("source_code", "indicator_code", "response_id", "run_id", "requested_at")
    latest = latest_per_key(meta, ["source_code", "indicator_code"], RESPONSE_ORDER)
    return (latest.join(indicator_specs.select("indicator_code", "measure"), "indicator_code")
            .join(countries.select("country_code", "source_code"), "source_code")
            .select("source_code", "indicator_code", "country_code", "measure", "response_id", "run_id", "requested_at"))


def chosen(responses: DataFrame, latest: DataFrame) -> DataFrame:
    """The chosen responses, each once. Redeliveries are dropped after the choice,
    so no other body is shuffled."""
    return distinct_responses(responses.join(latest.select("response_id"), "response_id", "left_semi"))


def latest_responses(countries: DataFrame, indicator_specs: DataFrame,
                     rate_responses: DataFrame, indicator_responses: DataFrame) -> DataFrame:
    """The response a load uses per entity and measure, with its usability;
    only the chosen bodies are parsed."""
    cols = ["country_code", "measure", "response_id", "run_id", "requested_at", "usable"]
    rates = latest_rate_responses(countries, rate_responses)
    rate_ok = with_rate_checks(chosen(rate_responses, rates)).select("response_id", "usable")
    inds = latest_indicator_responses(countries, indicator_specs, indicator_responses)
    ind_ok = with_indicator_checks(chosen(indicator_responses, inds)).select("response_id", "usable")
    return (rates.join(rate_ok, "response_id").select(*cols)
            .unionByName(inds.join(ind_ok, "response_id").select(*cols)))


def quarantine(rate_checked: DataFrame, indicator_checked: DataFrame,
               indicator_specs: DataFrame) -> DataFrame:
    """Every unusable response of both sources with its reason and raw body. Redeliveries of
    rate responses may be among ``rate_checked``; each response comes once."""
    cols = ["source", "response_id", "run_id", "subject", "measure", "status", "reason", "body", "error"]
    rates = (distinct_responses(rate_checked.where(~F.col("usable")).drop("rates"))
             .select(F.lit("rate").alias("source"), "response_id", "run_id",
                     F.col("currency_code").alias("subject"), F.lit("fx_rate").alias("measure"),
                     "status", "reason", "body", "error"))
    inds = (indicator_checked.where(~F.col("usable"))
            .join(indicator_measures(indicator_specs), "indicator_code", "left")
            .select(F.lit("indicator").alias("source"), "response_id", "run_id",
                    F.col("source_code").alias("subject"), "measure",
                    "status", "reason", "body", "error"))
    return rates.select(*cols).unionByName(inds.select(*cols))


def response_quarantine(rate_responses: DataFrame, indicator_responses: DataFrame,
                        indicator_specs: DataFrame) -> DataFrame:
    return quarantine(with_rate_checks(spread_responses(rate_responses)),
                      with_indicator_checks(distinct_responses(indicator_responses)),
                      indicator_specs)
