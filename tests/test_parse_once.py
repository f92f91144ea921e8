"""Bodies are parsed once, and only those that count; quotes and changes are merged without sorting."""

import datetime as dt
import re

import pytest

from macrospark import jobs, schemas
from macrospark.operators.history import quote_history_merge
from macrospark.sources.responses import with_indicator_checks, with_rate_checks
from macrospark.streaming.jobs import response_series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rate_rows(spark, *rows):
    """Made-up rate responses of (id, country, hour of the request, status, body)."""
    return spark.createDataFrame([
        (i, 1, country, "AAA", "https://rates.invalid/2024-01-01..2024-12-31", dt.datetime(2024, 5, 1, hour),
         dt.datetime(2024, 5, 1, hour), status, body, None) for i, country, hour, status, body in rows],
        schemas.RATE_RESPONSES)


@pytest.mark.parametrize("checks, table", [(with_rate_checks, "rate_responses"),
                                           (with_indicator_checks, "indicator_responses")])
def test_a_filter_on_usability_does_not_parse_again(spark, odd, checks, table):
    unusable = checks(spark.read.parquet(f"{odd}/{table}.parquet")).where("not usable")
    assert not re.search(r"Filter .*from_json", plan(unusable))


def test_years_and_not_all_dates_are_checked(spark, odd):
    assert "RLIKE(substring_index" not in plan(jobs.response_quarantine(spark, odd))


def test_one_bad_year_among_many_dates_is_found(spark):
    rows = with_rate_checks(rate_rows(
        spark, (1, "A", 1, 200, '{"rates":{"2024-01-02":{"AAA":1},"2024-01-03":{"AAA":1}," 2025 -x":{"AAA":1}}}'),
        (2, "A", 1, 200, '{"rates":{"2024-01-02":{"AAA":1},"2024-01-03":{"AAA":1},"99999999999-01-01":{"AAA":1}}}'),
        (3, "A", 1, 200, '{"rates":{"2024-01-02":{"AAA":1},"-2024":{"AAA":1}}}')))
    assert {r.response_id: r.reason for r in rows.collect()} == {1: None, 2: "bad_key", 3: "bad_key"}


@pytest.mark.parametrize("job", [jobs.rate_revisions, jobs.currency_comovement])
def test_rows_compared_with_each_other_are_stored_first(spark, odd, job):
    assert "from_json" not in plan(job(spark, odd))


def test_the_latest_quotes_are_found_without_a_sort(spark):
    merged = quote_history_merge(with_rate_checks(rate_rows(
        spark, (1, "A", 3, 200, '{"rates":{"2024-01-02":{"AAA":1.0},"2024-01-03":{"AAA":9.0}}}'),
        (2, "A", 3, 200, '{"rates":{"2024-01-02":{"AAA":2.0},"2024-01-03":{"AAA":null}}}'),
        (3, "A", 2, 200, '{"rates":{"2024-01-02":{"AAA":3.0}}}'))))
    assert "Sort" not in plan(merged)
    assert {(str(r.quote_date), r.fx_rate, r.response_id) for r in merged.collect()} == {
        ("2024-01-02", 2.0, 2), ("2024-01-03", 9.0, 1)}


def test_a_micro_batch_gives_only_the_latest_response_of_an_entity(spark, odd):
    specs = spark.read.parquet(f"{odd}/indicator_specs.parquet")
    rows = response_series(rate_rows(
        spark, (1, "A", 1, 200, '{"rates":{"2024-01-02":{"AAA":1.0}}}'), (2, "A", 2, 500, None),
        (3, "B", 1, 200, '{"rates":{"2024-01-02":{"AAA":4.0}}}')), None, specs).collect()
    assert {(r.k1, r.response_id, r.year, r.value) for r in rows} == {
        ("A", 2, None, None), ("A", 2, 2024, 1.0), ("A", 2, 2025, 1.0), ("A", 2, 2026, 1.0),
        ("B", 3, None, None), ("B", 3, 2024, 4.0)}


def test_fact_history_sorts_no_rate_bodies(spark, odd):
    sorts = re.findall(r"SortAggregate\(.*", plan(jobs.fact_history(spark, odd)))
    assert not [s for s in sorts if "first(body" in s and "first(country_code" in s]


def test_exposure_parses_only_what_the_next_load_uses(spark, odd):
    text = plan(jobs.fallback_exposure(spark, odd))
    assert text.index("from_json") < text.index("LeftSemi")
