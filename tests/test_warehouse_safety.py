"""Stored tables survive missing markers and stopped writes; labels and documents
are read strictly."""

import random

import pytest
from pyspark.sql import functions as F

from macrospark import schemas, storage
from macrospark.functions.columns import fixed_point
from macrospark.plans.warehouse import Warehouse
from macrospark.sources.parsing import rate_json_explode
from macrospark.sources.responses import indicator_response_validation, rate_response_validation
from macrospark.sources.tables import Tables


def landed_rates(spark, bodies):
    rows = [(i, 1, "AA", "AAA", "u", None, None, 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RATE_RESPONSES)


def stored(spark, folder):
    t = Tables(spark, folder)
    wh = Warehouse(spark, storage.new_folder(spark, "safety"))
    return t, wh.restore(t.wh_countries, t.wh_years, t.wh_facts)


def test_init_keeps_tables_without_success_markers(spark, sf001):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        t, wh = stored(spark, sf001)
        assert not storage.path_exists(spark, wh.path(wh.COUNTRIES) + "/_SUCCESS")
        assert not wh.init(t.countries)
        assert wh.facts().count() == t.wh_facts.count()
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_init_completes_after_a_stop_between_the_seeds(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    wh = Warehouse(spark, storage.new_folder(spark, "safety"))
    write = wh._write

    def stop(name, df, mode="overwrite"):
        if name == wh.COUNTRIES and mode == "overwrite":
            raise RuntimeError("stopped")
        write(name, df, mode)

    monkeypatch.setattr(wh, "_write", stop)
    with pytest.raises(RuntimeError):
        wh.init(t.countries)
    monkeypatch.undo()
    assert wh.init(t.countries)
    assert wh.years().count() > 0 and wh.countries().count() == t.countries.count()


def test_a_stopped_fact_write_changes_nothing(spark, sf001, monkeypatch):
    t, wh = stored(spark, sf001)
    batch = t.wh_facts.limit(10).withColumn("fx_rate", F.lit(7.25))
    monkeypatch.setattr(storage, "rename", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        wh.upsert_facts(batch)
    monkeypatch.undo()
    assert wh.facts().exceptAll(t.wh_facts).isEmpty()
    assert wh.upsert_facts(batch).where("fx_rate = 7.25").count() == 10


def test_labels_round_the_exact_double(spark):
    values = [0.0005, -0.0005, 0.0015, 2.675, 1e15, None, float("nan"), float("inf"), -0.0, 0.9995, 0.99951, 0.0625, 0.1875,
              4503599627370497.5, 9007199254740993.0, -1e-9, 5e-324, 123456.0005, 1.0005, 8.5e18]
    rng = random.Random(1)
    values += [round(rng.uniform(-9, 9), 4) for _ in range(3_000)] + [rng.randrange(10**6) / 16 for _ in range(500)]
    values += [rng.randrange(10**7) * 0.0005 for _ in range(3_000)] + [rng.lognormvariate(0, 9) for _ in range(500)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(fixed_point("v", 3)).collect()
    assert [r[0] for r in got] == ["nan" if v is None or v != v else f"{v:.3f}" for v in values]


def test_rate_documents_are_read_strictly(spark):
    # Made-up bodies: another currency's bad value, and a text that only begins like an object.
    bodies = ['{"rates":{"2024-01-02":{"AAA":2.0,"BBB":"n/a"}}}', '{"rates":{"2024-01-02":"{oops"}}']
    df = landed_rates(spark, bodies)
    assert [r.fx_rate for r in rate_json_explode(df).collect()] == [2.0]
    assert {r.response_id: r.reason for r in rate_response_validation(df).collect()} == {0: None, 1: "bad_key"}


def test_the_last_of_repeated_names_counts(spark):
    # Made-up bodies that name a date, a currency or the rates twice.
    df = landed_rates(spark, [
        '{"rates":{"2024-01-02":{"AAA":1.0},"2024-01-03":{"AAA":5.0},"2024-01-02":{"AAA":2.0}}}',
        '{"rates":{"2024-01-02":{"AAA":1.0},"2024-01-02":{"AAA":null}}}',
        '{"rates":{"2024-01-02":{"AAA":1.0,"BBB":7,"AAA":3.0}}}',
        '{"rates":{"2024-01-02":{"AAA":1.0}},"rates":{"2024-01-02":{"AAA":4.0}}}'])
    got = {(r.response_id, r.quote_date): r.fx_rate for r in rate_json_explode(df).collect()}
    assert rate_json_explode(df).count() == len(got)
    assert got == {(0, "2024-01-02"): 2.0, (0, "2024-01-03"): 5.0, (1, "2024-01-02"): None, (2, "2024-01-02"): 3.0,
                   (3, "2024-01-02"): 4.0}


def test_strings_do_not_pass_for_objects_or_lists(spark):
    # Made-up bodies whose strings hold JSON.
    rates = ['{"rates":{"2024-01-02":"{\\"AAA\\":1.0}"}}', '{"rates": {"2024-01-02": "\\u007b\\"AAA\\":1.0}"}}',
             '{"rates":"{}"}', '{"note":"{","rates":{"2024-01-02":{"AAA":"1.5"}}}']
    df = landed_rates(spark, rates)
    assert {r.response_id: r.reason for r in rate_response_validation(df).collect()} == {
        0: "bad_key", 1: "bad_key", 2: "no_rates", 3: None}
    assert [r.fx_rate for r in rate_json_explode(df).collect()] == [1.5]
    items = ['[{},"[{\\"date\\":\\"2020\\",\\"value\\":1}]"]', '["[",[{"date":"2020","value":1}]]', '[1, "\\u005b]"]']
    df = landed_rates(spark, items).withColumnsRenamed({"country_code": "source_code", "currency_code": "indicator_code"})
    assert {r.response_id: r.reason for r in indicator_response_validation(df).collect()} == {
        0: "no_items", 1: None, 2: "no_items"}
