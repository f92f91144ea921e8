"""Bodies are not sorted to drop redeliveries, and a redelivered response still counts once."""

import datetime as dt

import pytest

from macrospark import jobs, schemas
from macrospark.operators.history import quote_history_merge
from macrospark.operators.series import constant_fallback
from macrospark.sources.responses import gathered_responses, response_quarantine, spread_responses, with_rate_checks


def responses(spark, *bodies):
    """Made-up responses to one rate request, each delivered twice."""
    at = dt.datetime(2024, 5, 1)
    rows = [(i, 1, "A", "AAA", "https://rates.invalid/2025-01-01..2026-12-31", at, at, 200, body, None)
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows * 2, schemas.RATE_RESPONSES)


def checked(spark, *bodies):
    return with_rate_checks(spread_responses(responses(spark, *bodies)))


def sorts_before_parsing(df) -> bool:
    """Whether rate bodies, which the plan names first, are sorted below their parsing."""
    rates = df._jdf.queryExecution().executedPlan().toString().split("FileScan")[0]
    return "Sort" in rates[rates.rindex("from_json"):]


@pytest.mark.parametrize("job", [
    jobs.quote_history_merge, jobs.constant_fallback, jobs.response_quarantine,
    jobs.currency_annual_history,
    jobs.currency_volatility,
    jobs.approx_quote_quantiles,
])
def test_bodies_are_not_sorted(spark, odd, job):
    assert not sorts_before_parsing(job(spark, odd))


@pytest.mark.parametrize("job", [
    jobs.rate_reconciliation,
    jobs.override_drift,
    jobs.currency_annual_history,
    jobs.currency_volatility,
    jobs.approx_quote_quantiles,
])
def test_no_date_is_read_before_merging(spark, odd, job):
    text = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE(quote_date" in text and "RLIKE(quote_date" not in text[text.index("partial_max_by(fx_rate"):]


@pytest.mark.parametrize("job", [
    jobs.override_drift,
    jobs.currency_annual_history,
    jobs.currency_volatility,
    jobs.approx_quote_quantiles,
])
def test_quotes_of_a_currency_are_merged_together(spark, odd, job):
    text = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    below = text[text.index("partial_max_by(fx_rate"):]
    assert "REBALANCE_PARTITIONS_BY_COL" in below[:below.index("FileScan")]


def test_the_latest_quote_wins_wherever_its_response_lies(spark):
    quotes = [f'{{"rates":{{"2024-01-02":{{"AAA":{i}.0}},"2024-01-{10 + i}":{{"AAA":1.0}}}}}}' for i in range(9)]
    merged = quote_history_merge(with_rate_checks(gathered_responses(responses(spark, *quotes)))).collect()
    assert len(merged) == 10
    assert [(r.fx_rate, r.response_id) for r in merged if str(r.quote_date) == "2024-01-02"] == [(8.0, 8)]


def test_a_failed_response_falls_back_once(spark):
    rows = constant_fallback(checked(spark, '{"rates":{}}')).collect()
    assert sorted((r.response_id, r.year, r.fx_rate) for r in rows) == [(0, 2025, 1.0), (0, 2026, 1.0)]


def test_a_failed_response_is_set_aside_once(spark, odd):
    specs, indicators = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("indicator_specs", "indicator_responses"))
    rates = checked(spark, "[]", '{"rates":{"2024-01-02":{"AAA":1.0}}}').select(*schemas.RATE_RESPONSES.fieldNames())
    found = response_quarantine(rates, indicators.limit(0), specs).collect()
    assert [(r.response_id, r.reason, r.body) for r in found] == [(0, "not_json", "[]")]


def test_dates_are_read_after_merging(spark):
    merged = quote_history_merge(checked(
        spark, '{"rates":{"2024-01-02":{"AAA":1.0},"2024-01-03\\n":{"AAA":5.0},"2024-02-30":{"AAA":5.0}}}',
        '{"rates":{"2024-01-02":{"BBB":9.0,"AAA":2.0,"AAA":3.0},"2024-01-03":{"AAA":4.0}}}')).collect()
    assert {(str(r.quote_date), r.fx_rate, r.response_id) for r in merged} == {("2024-01-02", 3.0, 1), ("2024-01-03", 4.0, 1)}
    assert len(merged) == 2


def test_no_rates_count_from_a_body_that_is_no_json(spark):
    # The second of two rates members is broken off, a bare NaN is no JSON number.
    rows = checked(spark, '{"rates":{"2024-01-02":{"AAA":1}},"rates":{"2024-01-0{"AAA":2}}}',
                   '{"rates":{"2024-01-02":{"AAA":NaN}}}').select("response_id", "reason").distinct().collect()
    assert sorted(tuple(r) for r in rows) == [(0, "not_json"), (1, "not_json")]
