"""Jobs that use everything that ever landed, against plain Python."""

import math
from collections import defaultdict

from macrospark import jobs, storage
from macrospark.operators.history import currency_comovement
from macrospark.plans import load, repair
from macrospark.plans.warehouse import Warehouse
from macrospark.sources.tables import Tables

from .compare import assert_same_rows


def correlation(pairs):
    if len({a for a, _ in pairs}) == 1 or len({b for _, b in pairs}) == 1:
        return None
    a, b = ([p[i] - math.fsum(q[i] for q in pairs) / len(pairs) for p in pairs] for i in (0, 1))
    return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a) * math.fsum(y * y for y in b))


def test_comovement_matches_plain_python(spark, odd):
    # A few currencies of the table, and made-up ones: pegged, with gaps, and with a single change.
    history = jobs.quote_history_merge(spark, odd).where("quote_date >= '2024-01-01'")
    chosen = sorted(r.currency_code for r in history.select("currency_code").distinct().collect())[:6]
    rows = history.where(history.currency_code.isin(chosen)).select("currency_code", "quote_date", "fx_rate").collect()
    days = sorted({r.quote_date for r in rows})
    rows = [tuple(r) for r in rows] + [("Peg", d, 2.0) for d in days] + [("One", d, 1.0 + i) for i, d in enumerate(days[:2])]
    rows += [("Gap", d, 1.0 + i % 5) for i, d in enumerate(days) if i % 3] + [("Zero", d, float(i % 2)) for i, d in enumerate(days)]
    changes = defaultdict(dict)
    for currency in {r[0] for r in rows}:
        quotes = sorted(r[1:] for r in rows if r[0] == currency)
        for (before, old), (day, new) in zip(quotes, quotes[1:]):
            if old:
                changes[currency][before, day] = (new - old) / old * 100
    expected = []
    for a in changes:
        for b in changes:
            shared = changes[a].keys() & changes[b].keys()
            if a < b and len(shared) > 1:
                expected.append((a, b, len(shared), correlation([(changes[a][d], changes[b][d]) for d in shared])))
    got = currency_comovement(spark.createDataFrame(rows, "currency_code string, quote_date date, fx_rate double"))
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert any(r[3] is None for r in expected) and len(expected) > 10


def test_repair_matches_plain_python(spark, odd):
    t = Tables(spark, odd)
    wh = Warehouse(spark, storage.new_folder(spark, "repair-test")).restore(t.wh_countries, t.wh_years, t.wh_facts)
    inputs = load.LoadInputs(t.countries, t.indicator_specs, t.rate_overrides, t.rate_responses, t.indicator_responses)
    clean = lambda v: None if v is None or v != v else v
    overrides = {(r.currency_code, r.year): r.fx_rate for r in jobs.override_cleanup(spark, odd).collect()}
    means = {(r.currency_code, r.year): r.fx_rate for r in jobs.currency_annual_history(spark, odd).collect()}
    values = {(r.source_code, r.measure, r.year): r.value for r in jobs.indicator_history_merge(spark, odd).collect()}
    keys = {r.country_name: r.country_key for r in t.wh_countries.collect()}
    expected = {(r.country_key, r.time_key): tuple(r[2:]) for r in t.wh_facts.collect()}
    for c in t.countries.collect():
        for y in t.wh_years.collect() if c.country_name in keys else []:
            if c.currency_code in {currency for currency, _ in overrides}:
                rate = overrides.get((c.currency_code, y.year))
            else:
                rate = 1.0 if c.currency_code == "USD" else means.get((c.currency_code, y.year))
            new = [clean(v) for v in (rate, values.get((c.source_code, "gdp", y.year)), values.get((c.source_code, "inflation", y.year)))]
            if any(v is not None for v in new):
                key = (keys[c.country_name], y.time_key)
                old = expected.get(key, (None, None, None))
                expected[key] = tuple(o if n is None else n for n, o in zip(new, old))
    for _ in range(2):  # repairing again changes nothing
        assert_same_rows([tuple(r) for r in repair.repair_facts(wh, inputs).collect()], [(*k, *v) for k, v in expected.items()])
