"""The load and its building blocks against a plain-Python statement of them."""

import pytest

from macrospark import jobs, storage
from macrospark.plans import load
from macrospark.sources.tables import Tables

from . import brute_force
from .compare import assert_same_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_resolve_keys_matches_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    actual = [tuple(r) for r in jobs.resolve_keys(spark, folder).collect()]
    assert_same_rows(actual, brute_force.load_batch(folder))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_etl_load_matches_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    actual = [tuple(r) for r in jobs.etl_load(spark, folder).collect()]
    assert_same_rows(actual, brute_force.etl_load(folder))


def test_fact_upsert_equals_load(spark, sf001):
    a = sorted(tuple(r) for r in jobs.fact_upsert(spark, sf001).collect())
    assert_same_rows(a, brute_force.etl_load(sf001))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_replay_equals_one_load_after_the_other(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    actual = [tuple(r) for r in jobs.replay_run_history(spark, folder).collect()]
    assert_same_rows(actual, brute_force.replay(folder))


def test_replay_goes_on_where_it_stopped(spark, sf001):
    t = Tables(spark, sf001)
    location = storage.new_folder(spark, "replay-test")
    ends = sorted(r.end for r in load.run_ends(t.rate_responses, t.indicator_responses).collect())
    landed = lambda df: df.where(df.requested_at <= ends[len(ends) // 2])
    first = load.LoadInputs(t.countries, t.indicator_specs, t.rate_overrides, landed(t.rate_responses),
                            landed(t.indicator_responses))
    load.replay_run_history(spark, first, t.wh_countries, t.wh_years, t.wh_facts, location)
    actual = [tuple(r) for r in jobs.replay_run_history(spark, sf001, location).collect()]
    assert_same_rows(actual, brute_force.replay(sf001))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_history_matches_one_load_after_the_other(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    actual = [tuple(r) for r in jobs.fact_history(spark, folder).collect()]
    assert_same_rows(actual, brute_force.history(folder))
