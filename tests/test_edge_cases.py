"""Edge cases on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from macrospark import schemas
from macrospark.operators.changes import with_changes
from macrospark.operators.series import annual_mean, constant_fallback, override_cleanup
from macrospark.plans import reports
from macrospark.plans.warehouse import Warehouse, upsert
from macrospark.sources.parsing import indicator_items, rate_quotes
from macrospark.sources.responses import with_indicator_checks, with_rate_checks

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
URL = "https://fxq.example.invalid/2021-01-01..2026-12-31?from=USD&to=AAA"


def rate_rows(spark, bodies, status=200):
    rows = [(i, 1, "AA", "AAA", URL, T0, T0, status, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RATE_RESPONSES)


def reasons(df):
    return [r["reason"] for r in df.orderBy("response_id").collect()]


def test_rate_document_cases(spark):
    good = '{"rates":{"2021-01-04":{"AAA":2.0},"2021-01-05":{"AAA":4}}}'
    other = '{"rates":{"2021-01-04":{"AAA":2.0},"2021-01-05":{"AAA":4},"2021-01-06":{"BBB":9}}}'
    bad_key = '{"rates":{"2021-01-04":{"AAA":2.0},"bad":{"AAA":1}}}'
    null_member = '{"rates":{"2021-01-04":{"AAA":2.0},"2021-01-05":null}}'
    df = rate_rows(spark, [good, other, bad_key, null_member, '{"rates":{}}', "{}", "<html>oops</html>",
                           '{"rates":{"2021-01-04":{"AAA":2', '{"rates":[]}'])
    checked = with_rate_checks(df)
    assert reasons(checked) == [None, None, "bad_key", "bad_key", "no_rates", "no_rates", "not_json",
                                "not_json", "no_rates"]
    means = {r["response_id"]: (r["year"], r["fx_rate"], r["n_quotes"])
             for r in annual_mean(rate_quotes(checked)).collect()}
    assert means == {0: (2021, 3.0, 2), 1: (2021, 3.0, 2)}
    fallback = constant_fallback(checked).where(F.col("response_id") == 2).orderBy("year").collect()
    assert [(r["year"], r["fx_rate"]) for r in fallback] == [(y, 1.0) for y in range(2021, 2027)]


def test_rate_transport_and_status(spark):
    df = rate_rows(spark, [None], status=None).unionByName(rate_rows(spark, ["{}"], status=500))
    assert sorted(reasons(with_rate_checks(df)), key=str) == ["status", "transport"]


def test_indicator_document_cases(spark):
    good = '[{},[{"date":"2021","value":-2.5},{"date":"2022","value":null},{"date":"2023","value":0}]]'
    quarter_value = '[{},[{"date":"2021","value":1.0},{"date":"2021Q1","value":1.5}]]'
    quarter_null = '[{},[{"date":"2021","value":1.0},{"date":"2021Q1","value":null}]]'
    bodies = [good, '[{"message":"x"}]', "[{},null]", "not json", quarter_value, quarter_null, "[{},[]]"]
    rows = [(i, 1, "AAA", "GDP", "u", T0, T0, 200, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, schemas.INDICATOR_RESPONSES)
    checked = with_indicator_checks(df)
    assert reasons(checked) == [None, "no_items", "no_items", "not_json", "bad_date", None, None]
    specs = spark.createDataFrame([("GDP", "gdp", "growth")], schemas.INDICATOR_SPECS)
    values = {(r["response_id"], r["year"]): r["value"]
              for r in indicator_items(checked, specs).where(F.col("value").isNotNull()).collect()}
    assert values == {(0, 2021): -2.5, (0, 2023): 0.0, (5, 2021): 1.0}


def test_override_cleanup_latest_entry_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(" abc", 2021, 1.0, t1, "a"), ("ABC", 2021, 2.0, t2, "b"), ("ABC", 2021, 3.0, t2, "c"),
            ("ABC", 2022, None, t2, "d"), ("ABC", 2022, 5.0, t1, "e")]
    out = override_cleanup(spark.createDataFrame(rows, schemas.RATE_OVERRIDES))
    got = {(r["currency_code"], r["year"]): r["fx_rate"] for r in out.collect()}
    assert got == {("ABC", 2021): 3.0, ("ABC", 2022): None}


def test_changes_are_positional(spark):
    rows = [("A", 2020, 2.0), ("A", 2022, 3.0), ("B", 2020, 2.0), ("B", 2021, None), ("B", 2022, 3.0),
            ("C", 2020, 0.0), ("C", 2021, 3.0)]
    df = with_changes(spark.createDataFrame(rows, "country string, year int, fx_rate double"))
    got = {(r["country"], r["year"]): (r["fx_net_change"], r["fx_yoy_volatility_pct"]) for r in df.collect()}
    assert got[("A", 2022)] == (1.0, 50.0)
    assert got[("B", 2021)] == (None, None) and got[("B", 2022)] == (None, None)
    assert got[("C", 2021)] == (3.0, None)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = "country_key long, time_key long, fx_rate double, gdp_growth_pct double, inflation_rate_pct double"
    stored = spark.createDataFrame([(1, 1, 1.5, 2.0, 3.0), (1, 2, 9.0, 9.0, 9.0)], schema)
    batch = spark.createDataFrame([(1, 1, 1.6, None, 3.0)], schema)
    once = upsert(stored, batch)
    twice = upsert(once, batch)
    expected = [(1, 1, 1.6, None, 3.0), (1, 2, 9.0, 9.0, 9.0)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_upsert_rejects_repeated_batch_keys_without_order(spark):
    schema = "country_key long, time_key long, fx_rate double, gdp_growth_pct double, inflation_rate_pct double"
    stored = spark.createDataFrame([], schema)
    batch = spark.createDataFrame([(1, 1, 1.0, None, None), (1, 1, 2.0, None, None)], schema)
    with pytest.raises(Exception):
        upsert(stored, batch).collect()
    ordered = spark.createDataFrame([(1, 1, 1.0, None, None, 1), (1, 1, 2.0, None, None, 2)], schema + ", seq int")
    assert [r["fx_rate"] for r in upsert(stored, ordered, order_by="seq").collect()] == [2.0]


def test_labels(spark):
    rows = [("A", 2024, 2.675, 0.0005, 2.5, 2.675, None), ("B", 2024, None, None, None, 1234.5, -0.001)]
    df = spark.createDataFrame(rows, "country string, year int, fx_rate double, fx_net_change double, "
                                     "fx_yoy_volatility_pct double, gdp_growth_pct double, inflation_rate_pct double")
    got = {r["country"]: r for r in reports.kpi_labels(df).collect()}
    assert got["A"]["rate_label"] == f"{2.675:.2f}"
    assert got["A"]["direction"] == "inverse" and got["B"]["direction"] == "normal"
    assert got["B"]["delta_label"] == "nan (nan% YoY)"
    assert got["A"]["gdp_label"] == "2.67%" and got["B"]["gdp_label"] == "1234.50%"
    assert got["A"]["inflation_label"] == "N/A" and got["B"]["inflation_label"] == "-0.00%"
