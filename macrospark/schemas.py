"""Explicit schemas, fixed values and display labels.

Every input table is read with a declared schema so that a drifting source file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

COUNTRIES = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("source_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

INDICATOR_SPECS = T.StructType([
    T.StructField("indicator_code", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("description", T.StringType()),
])

RATE_OVERRIDES = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("entered_by", T.StringType()),
])

_RESPONSE_TAIL = [
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]

RATE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    *_RESPONSE_TAIL,
])

INDICATOR_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source_code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    *_RESPONSE_TAIL,
])

WH_COUNTRIES = T.StructType([
    T.StructField("country_key", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("region", T.StringType()),
])

WH_YEARS = T.StructType([
    T.StructField("time_key", T.LongType()),
    T.StructField("year", T.IntegerType()),
])

WH_FACTS = T.StructType([
    T.StructField("country_key", T.LongType()),
    T.StructField("time_key", T.LongType()),
    T.StructField("fx_rate", T.DoubleType()),
    T.StructField("gdp_growth_pct", T.DoubleType()),
    T.StructField("inflation_rate_pct", T.DoubleType()),
])

#: Where each measure of a stored fact came from: 'source', 'override' or 'fallback', 'none' if the
#: load had no value, and the response that gave it.
LINEAGE = T.StructType([T.StructField(f"{m}_{name}", kind) for m in ("fx", "gdp", "inflation")
                        for name, kind in (("origin", T.StringType()), ("response_id", T.LongType()))])

SOURCE_ANSWERS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()), T.StructField("subject", T.StringType()),
    T.StructField("measure", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "countries": COUNTRIES,
    "indicator_specs": INDICATOR_SPECS,
    "rate_overrides": RATE_OVERRIDES,
    "rate_responses": RATE_RESPONSES,
    "indicator_responses": INDICATOR_RESPONSES,
    "wh_countries": WH_COUNTRIES,
    "wh_years": WH_YEARS,
    "wh_facts": WH_FACTS,
    "source_answers": SOURCE_ANSWERS,
}

MEASURES = ["fx_rate", "gdp_growth_pct", "inflation_rate_pct"]
FACT_KEYS = ["country_key", "time_key"]

# Source endpoints and the request window: rates are asked from 1 January of
# the start year to the last day of LAST_YEAR, quoted per US dollar; indicators
# for years start..LAST_YEAR, first page of up to 1,000 items.
RATE_URL = "https://fxq.example.invalid/{start}-01-01..2026-12-31?from=USD&to={currency}"
INDICATOR_URL = ("https://devdata.example.invalid/v2/country/{source}/indicator/{indicator}"
                 "?date={start}:2026&format=json&per_page=1000")
BASE_CURRENCY = "USD"
DEFAULT_START_YEAR = 2020
LAST_YEAR = 2026

# Rate used for every requested year when a rate response is unusable.
FALLBACK_RATE = 1.0

# Surrogate keys: countries from 100 in registry order, years from 200.
COUNTRY_KEY_START = 100
TIME_KEY_START = 200

# Column name -> (display name, display label) of the country ledger, in order.
LEDGER_COLUMNS = [
    ("year", "reporting_year", "Reporting Year"),
    ("fx_rate", "exchange_rate_base_usd", "Exchange Rate (Base USD)"),
    ("fx_net_change", "net_currency_change", "Net Currency Change"),
    ("fx_yoy_volatility_pct", "yoy_volatility_pct", "YoY Volatility (%)"),
    ("gdp_growth_pct", "gdp_growth_rate_pct", "GDP Growth Rate (%)"),
    ("inflation_rate_pct", "cpi_inflation_rate_pct", "CPI Inflation Rate (%)"),
]

REPORT_COLUMNS = ["country", "year", "fx_rate", "fx_net_change", "fx_yoy_volatility_pct",
                  "gdp_growth_pct", "inflation_rate_pct"]
