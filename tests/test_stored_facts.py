"""Loads write only what they touch, and keep the origin of every figure."""

import pytest
from pyspark.sql import functions as F

from macrospark import storage
from macrospark.plans import load
from macrospark.plans.warehouse import Warehouse
from macrospark.sources.tables import Tables

from . import brute_force
from .compare import assert_same_rows


@pytest.fixture
def stored(spark, odd):
    t = Tables(spark, odd)
    inputs = load.LoadInputs(t.countries, t.indicator_specs, t.rate_overrides, t.rate_responses, t.indicator_responses)
    wh = Warehouse(spark, storage.new_folder(spark, "stored-facts"))
    return wh.restore(t.wh_countries, t.wh_years, t.wh_facts), inputs


def test_a_load_of_one_year_writes_one_folder(spark, stored):
    wh, _ = stored
    before, facts = wh.fact_table.latest(), wh.facts()
    rows = facts.count()
    wh.upsert_facts(facts.where("time_key = 205").limit(5).withColumn("fx_rate", F.lit(7.25)))
    after = wh.fact_table.latest()
    assert len(set(after.folders) - set(before.folders)) == 1 and len(after.folders) == len(before.folders)
    assert wh.facts().where("fx_rate = 7.25").count() == 5 and wh.facts().count() == rows
    # Readers of the version before still have it.
    assert facts.where("fx_rate = 7.25").isEmpty() and facts.count() == rows


def test_of_two_writers_the_later_one_fails(spark, stored):
    wh, _ = stored
    start = wh.fact_table.latest()
    wh.upsert_facts(wh.facts().limit(1))
    with pytest.raises(OSError):
        wh.fact_table.write(wh.fact_table.read(start.folders), start, start.folders)


def test_a_second_load_checks_only_new_responses(spark, stored, odd):
    wh, inputs = stored
    cut = inputs.rate_responses.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = lambda df: df.where(F.unix_micros("landed_at") <= cut)
    first = load.LoadInputs(inputs.countries, inputs.indicator_specs, inputs.rate_overrides,
                            early(inputs.rate_responses), early(inputs.indicator_responses))
    load.etl_load(wh, first)
    folders, noted = wh.quarantine_table.latest().folders, wh.quarantine_table.latest().notes["rate"]
    again = load.landed_since(inputs.rate_responses, noted).where("landed_at is not null")
    assert again.where(F.unix_micros("landed_at") < noted).isEmpty() and again.count() < inputs.rate_responses.count()
    load.etl_load(wh, inputs)
    assert set(folders) <= set(wh.quarantine_table.latest().folders)
    load.etl_load(wh, inputs)
    found = wh.quarantine().select("source", "response_id").collect()
    expected = set()
    for source, check in (("rate", brute_force.rate_check), ("indicator", brute_force.indicator_check)):
        expected |= {(source, r.response_id) for r in brute_force.table(odd, f"{source}_responses").itertuples(index=False)
                     if not check(r)[0]}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_lineage_matches_plain_python(spark, stored, odd):
    wh, inputs = stored
    load.etl_load(wh, inputs)
    expected = brute_force.lineage(odd)
    assert_same_rows([tuple(r) for r in wh.lineage().collect()], expected)
    # A later load of one row leaves the origins of all others alone.
    wh.upsert_facts(wh.facts().where("time_key = 205").limit(1))
    assert len({tuple(r) for r in wh.lineage().collect()} - set(expected)) <= 1
