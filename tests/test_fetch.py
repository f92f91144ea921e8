"""From requests to stored facts: each request is sent once, whatever happens in between."""

import json
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from macrospark import jobs, storage
from macrospark.operators.common import numbered
from macrospark.plans import load
from macrospark.plans.warehouse import Warehouse
from macrospark.sources import fetch
from macrospark.sources.tables import Tables

from . import brute_force
from .compare import assert_same_rows


def counting_transport(folder):
    """Notes each request in a file of its own; every third one fails. The answers are made up."""
    def get(url, timeout):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as file:
            file.write(json.dumps([url, timeout]))
        if len(url) % 3 == 0:
            raise TimeoutError("no answer")
        return 200, "{}", None
    return get


def test_a_restarted_fetch_asks_only_for_what_is_missing(spark, odd, tmp_path):
    source = fetch.http_source(counting_transport(str(tmp_path)), tasks=3)
    wanted, path = jobs.source_requests(spark, odd), storage.new_folder(spark, "fetch-test")
    half = wanted.where("crc32(url) % 2 = 0")
    fetch.land_answers(half, source, path, wave=50)
    answers = fetch.land_answers(wanted, source, path, wave=50)
    answers.collect()
    fetch.land_answers(wanted, source, path)
    sent = Counter(tuple(json.loads((tmp_path / name).read_text())) for name in os.listdir(tmp_path))
    assert set(sent.values()) == {1} and {t for _, t in sent} == {10.0}
    assert {u for u, _ in sent} == {r.url for r in wanted.collect()} == {r.url for r in answers.collect()}
    failed = answers.where("status is null")
    assert failed.count() == sum(len(u) % 3 == 0 for u, _ in sent) and {r.error for r in failed.collect()} == {"TimeoutError: no answer"}


def test_fetch_and_load_matches_plain_python(spark, odd):
    t = Tables(spark, odd)
    wh = Warehouse(spark, storage.new_folder(spark, "fetch-test")).restore(t.wh_countries, t.wh_years, t.wh_facts)
    location = storage.new_folder(spark, "run-test")
    expected = brute_force.etl_load(odd, brute_force.fetched(odd))
    for source in (fetch.recorded_source(t.source_answers), None):  # the second time nothing is asked for
        got = load.fetch_and_load(wh, t.countries, t.indicator_specs, t.rate_overrides, source, location)
        assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_new_entities_get_the_next_keys_and_their_facts(spark, odd):
    t = Tables(spark, odd)
    wh = Warehouse(spark, storage.new_folder(spark, "onboard-test")).restore(t.wh_countries, t.wh_years, t.wh_facts)
    before = {tuple(r) for r in wh.facts().collect()}
    inputs = load.LoadInputs(t.countries, t.indicator_specs, t.rate_overrides, t.rate_responses, t.indicator_responses)
    added = load.onboard_entities(wh, inputs).collect()

    known = {r.country_name for r in t.wh_countries.collect()}
    last = max(r.country_key for df in (t.wh_countries, t.wh_facts) for r in df.collect())
    new = [r.country_name for r in sorted(t.countries.collect(), key=lambda r: r.ordinal) if r.country_name not in known]
    keys = {name: last + 1 + i for i, name in enumerate(new)}
    stored = {r.country_name: r.country_key for r in wh.countries().collect()}
    assert new and keys.items() <= stored.items() and len(stored) == len(known) + len(new)
    names = {r.country_code: r.country_name for r in t.countries.collect()}
    years = {r.year: r.time_key for r in t.wh_years.collect()}
    expected = [(keys[names[r.country_code]], names[r.country_code], years[r.year], r.fx_rate, r.gdp, r.inflation)
                for r in jobs.align_series(spark, odd).collect() if names[r.country_code] in keys and r.year in years]
    assert_same_rows([tuple(r) for r in added], expected)
    assert before <= {tuple(r) for r in wh.facts().collect()}
    assert load.onboard_entities(wh, inputs).count() == 0


def test_numbers_are_consecutive_over_ranges(spark):
    rows = spark.range(0, 10_000, 1, 16).select((F.col("id") * 7919 % 10_007).alias("x"))
    got = sorted((r.x, r.n) for r in numbered(rows, [F.col("x").asc()], "n", 5).collect())
    assert [n for _, n in got] == list(range(5, 10_005))
