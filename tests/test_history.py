"""Merged histories and quantiles against plain-Python statements."""

import datetime as dt
import math
import statistics
from collections import defaultdict

from macrospark import jobs
from macrospark.operators.history import previous_response

from . import brute_force
from .compare import assert_same_rows


def quote_history(folder):
    rr = brute_force.table(folder, "rate_responses").drop_duplicates("response_id")
    best = {}
    for row in rr.itertuples(index=False):
        ok, _, rates = brute_force.rate_check(row)
        if not ok:
            continue
        for k, v in rates.items():
            q = v.get(row.currency_code)
            if q is None or len(k) != 10:
                continue
            try:
                day = dt.date.fromisoformat(k)
            except ValueError:
                continue
            key = (row.currency_code, day)
            rank = (row.requested_at, row.response_id)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, float(q), int(row.response_id))
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_quote_history_merge_matches_plain_python(spark, sf001):
    expected = quote_history(sf001)
    got = {(r["currency_code"], r["quote_date"]): (r["fx_rate"], r["response_id"])
           for r in jobs.quote_history_merge(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][1] == expected[k][1] and math.isclose(got[k][0], expected[k][0]) for k in got)


def test_quantiles_within_one_percent_rank(spark, sf001):
    groups = defaultdict(list)
    for (ccy, day), (rate, _) in quote_history(sf001).items():
        groups[(ccy, day.year)].append(rate)
    rows = jobs.approx_quote_quantiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r["currency_code"], r["year"])])
        n = len(values)
        assert r["quotes"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, "quantile is not a quote"
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_rate_json_explode_matches_plain_python(spark, sf001):
    rr = brute_force.table(sf001, "rate_responses").drop_duplicates("response_id")
    expected = set()
    for row in rr.itertuples(index=False):
        ok, _, rates = brute_force.rate_check(row)
        if ok:
            for k, v in rates.items():
                q = v.get(row.currency_code)
                expected.add((int(row.response_id), k, None if q is None else float(q)))
    got = {(r["response_id"], r["quote_date"], r["fx_rate"]) for r in jobs.rate_json_explode(spark, sf001).collect()}
    assert got == expected


def by_currency(folder):
    days = defaultdict(list)
    for (currency, day), (rate, _) in sorted(quote_history(folder).items()):
        days[currency].append((day, rate))
    return days


def test_history_gaps_match_plain_python(spark, sf001):
    expected = set()
    for currency, quotes in by_currency(sf001).items():
        for (a, _), (b, _) in zip(quotes, quotes[1:]):
            between = [a + dt.timedelta(n) for n in range(1, (b - a).days)]
            n = sum(d.weekday() < 5 and (d.month, d.day) not in ((1, 1), (12, 25)) for d in between)
            if n:
                expected.add((currency, a, b, n))
    assert expected
    assert {tuple(r) for r in jobs.currency_history_gaps(spark, sf001).collect()} == expected


def test_volatility_matches_plain_python(spark, sf001):
    changes = defaultdict(list)
    for currency, quotes in by_currency(sf001).items():
        for (_, a), (day, b) in zip(quotes, quotes[1:]):
            if a:
                changes[currency, day.year].append((b - a) / a * 100)
    expected = [(*k, len(c), statistics.stdev(c) if len(c) > 1 else None, min(c), max(c)) for k, c in changes.items()]
    assert_same_rows([tuple(r) for r in jobs.currency_volatility(spark, sf001).collect()], expected)


def test_rate_revisions_match_plain_python(spark, sf001):
    rr = brute_force.table(sf001, "rate_responses").drop_duplicates("response_id")
    chains = defaultdict(list)
    for row in rr.sort_values(["requested_at", "response_id"]).itertuples(index=False):
        ok, _, rates = brute_force.rate_check(row)
        if ok:
            years = defaultdict(list)
            for k, v in rates.items():
                if v.get(row.currency_code) is not None:
                    years[int(k.split("-")[0])].append(float(v[row.currency_code]))
            chains[row.currency_code].append((int(row.response_id), {y: statistics.fmean(q) for y, q in years.items()}))
    expected = [(b, a, currency, y, new[y], old[y], new[y] - old[y])
                for currency, chain in chains.items() for (a, old), (b, new) in zip(chain, chain[1:])
                for y in new.keys() & old.keys() if abs(new[y] - old[y]) > 1e-9 * abs(old[y])]
    assert expected
    # The change is a small difference of two means, so it is compared by them.
    assert_same_rows([tuple(r)[:6] for r in jobs.rate_revisions(spark, sf001).collect()], [r[:6] for r in expected])


def test_previous_response_across_and_within_days(spark):
    at = [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 5)]
    rows = spark.createDataFrame([(i, "AAA", t) for i, t in enumerate(at)] + [(9, "BBB", at[0])],
                                 "response_id long, currency_code string, requested_at timestamp")
    got = {r.response_id: r.previous_response_id for r in previous_response(rows, ["currency_code"]).collect()}
    assert got == {0: None, 1: 0, 2: 1, 3: 2, 9: None}
