"""A plain-Python statement of the load, for checking the Spark plans.

It reads the tables with pandas and parses bodies with the standard json
module, one response at a time, so it shares no code with the library.
"""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd

_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, name + ".parquet"))


def as_int(text):
    return int(text) if isinstance(text, str) and _INT.match(text) else None


def rate_check(row):
    if row.status is None or pd.isna(row.status):
        return False, "transport", None
    if int(row.status) != 200:
        return False, "status", None
    try:
        doc = json.loads(row.body) if row.body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return False, "not_json", None
    rates = doc.get("rates")
    if not isinstance(rates, dict) or not rates:
        return False, "no_rates", None
    for k, v in rates.items():
        if as_int(k.split("-")[0]) is None or not isinstance(v, dict):
            return False, "bad_key", None
    return True, None, rates


def indicator_check(row):
    if row.status is None or pd.isna(row.status):
        return False, "transport", None
    if int(row.status) != 200:
        return False, "status", None
    try:
        doc = json.loads(row.body) if row.body is not None else None
    except ValueError:
        return False, "not_json", None
    if row.body is None:
        return False, "not_json", None
    if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
        return False, "no_items", None
    for item in doc[1]:
        if isinstance(item, dict) and item.get("value") is not None and as_int(str(item.get("date"))) is None:
            return False, "bad_date", None
    return True, None, doc[1]


def latest(df, keys):
    df = df.sort_values(["requested_at", "response_id"])
    return df.groupby(keys, dropna=False).tail(1)


def load_batch(folder, end=None, origins=None, landed=None):
    """Rows (country_key, time_key, fx, gdp, inflation) a load writes that sees the
    responses requested up to ``end``. ``origins`` takes (origin, response_id) for each
    (country_key, time_key) and measure."""
    traced = {}
    countries = table(folder, "countries")
    specs = table(folder, "indicator_specs")
    ovr = table(folder, "rate_overrides")
    rr = table(folder, "rate_responses").drop_duplicates("response_id")
    ir = table(folder, "indicator_responses").drop_duplicates("response_id")
    if landed is not None:
        rr, ir = landed
    if end is not None:
        rr, ir = rr[rr.requested_at <= end], ir[ir.requested_at <= end]
    whc = table(folder, "wh_countries")
    why = table(folder, "wh_years")

    ovr = ovr.assign(currency_code=ovr.currency_code.str.strip().str.upper())
    ovr = ovr.assign(_r=ovr.fx_rate.fillna(-math.inf)).sort_values(["entered_at", "_r"])
    ovr = ovr.groupby(["currency_code", "year"]).tail(1)
    override_ccy = set(ovr.currency_code)

    series = {}  # (country_code, year) -> [fx, gdp, inflation]
    for c in countries.itertuples(index=False):
        if c.currency_code in override_ccy:
            for o in ovr[ovr.currency_code == c.currency_code].itertuples(index=False):
                series.setdefault((c.country_code, int(o.year)), [None, None, None])[0] = o.fx_rate
                traced[c.country_code, int(o.year), 0] = ("override", None)
            continue
        mine = rr[rr.country_code == c.country_code]
        if mine.empty:
            continue
        resp = latest(mine, ["country_code"]).iloc[0]
        ok, _, rates = rate_check(resp)
        if ok:
            by_year = {}
            for k, v in rates.items():
                by_year.setdefault(int(k.split("-")[0]), []).append(v.get(resp.currency_code))
            for y, vals in by_year.items():
                vals = [float(v) for v in vals if v is not None]
                series.setdefault((c.country_code, y), [None, None, None])[0] = (
                    sum(vals) / len(vals) if vals else None)
                traced[c.country_code, y, 0] = ("source", int(resp.response_id))
        else:
            start = int(resp.url.rsplit("/", 1)[1].split("-")[0])
            for y in range(start, 2027):
                series.setdefault((c.country_code, y), [None, None, None])[0] = 1.0
                traced[c.country_code, y, 0] = ("fallback", int(resp.response_id))
    for c in countries.itertuples(index=False):
        if c.source_code is None:
            continue
        for s in specs.itertuples(index=False):
            slot = 1 if s.measure == "gdp" else 2
            mine = ir[(ir.source_code == c.source_code) & (ir.indicator_code == s.indicator_code)]
            if mine.empty:
                continue
            resp = latest(mine, ["source_code"]).iloc[0]
            ok, _, items = indicator_check(resp)
            if not ok:
                continue
            for item in items:
                if isinstance(item, dict) and item.get("value") is not None:
                    series.setdefault((c.country_code, int(item["date"])), [None, None, None])[slot] = float(item["value"])
                    traced[c.country_code, int(item["date"]), slot] = ("source", int(resp.response_id))

    names = dict(zip(countries.country_code, countries.country_name))
    ckey = dict(zip(whc.country_name, whc.country_key))
    tkey = dict(zip(why.year, why.time_key))
    out = []
    for (code, year), vals in series.items():
        name = names[code]
        if name in ckey and year in tkey:
            clean = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in vals]
            out.append((int(ckey[name]), int(tkey[year]), *clean))
            if origins is not None:
                origins[out[-1][:2]] = [traced.get((code, year, slot), ("none", None)) for slot in range(3)]
    return out


def fetched(folder):
    """Response tables as one run lands them that gets the answers of ``source_answers``."""
    answers = {a.url: a for a in table(folder, "source_answers").itertuples(index=False)}
    specs, rates, indicators = table(folder, "indicator_specs"), [], []

    def land(rows, url, **columns):
        a = answers.get(url)
        rows.append({**columns, "response_id": len(rows), "url": url, "requested_at": 0,
                     "status": a and a.status, "body": a and a.body})

    for c in table(folder, "countries").itertuples(index=False):
        if c.currency_code is not None:
            land(rates, f"https://fxq.example.invalid/2020-01-01..2026-12-31?from=USD&to={c.currency_code}",
                 country_code=c.country_code, currency_code=c.currency_code)
        for s in specs.itertuples(index=False):
            if c.source_code is not None:
                land(indicators, f"https://devdata.example.invalid/v2/country/{c.source_code}/indicator/{s.indicator_code}"
                                 "?date=2020:2026&format=json&per_page=1000",
                     source_code=c.source_code, indicator_code=s.indicator_code)
    return pd.DataFrame(rates), pd.DataFrame(indicators)


def etl_load(folder, landed=None):
    batch = load_batch(folder, landed=landed)
    keys = {(r[0], r[1]) for r in batch}
    facts = table(folder, "wh_facts")
    kept = [tuple(None if pd.isna(v) else v for v in r) for r in facts.itertuples(index=False)
            if (r.country_key, r.time_key) not in keys]
    return [(int(r[0]), int(r[1]), *r[2:]) for r in kept] + batch


def replay(folder, until=None):
    """The facts after one load for each run in order of its end, up to ``until``."""
    both = pd.concat([table(folder, n)[["run_id", "requested_at"]] for n in ("rate_responses", "indicator_responses")])
    facts = {(int(r[0]), int(r[1])): tuple(None if pd.isna(v) else v for v in r[2:])
             for r in table(folder, "wh_facts").itertuples(index=False)}
    for end in sorted(set(both.groupby("run_id").requested_at.max())):
        if until is None or end <= until:
            facts.update({r[:2]: r[2:] for r in load_batch(folder, end)})
    return [(*k, *v) for k, v in facts.items()]


def lineage(folder):
    """Rows (country_key, time_key, then origin and response_id of each measure) after a load."""
    origins = {(int(r[0]), int(r[1])): [("stored", None)] * 3 for r in table(folder, "wh_facts").itertuples(index=False)}
    load_batch(folder, origins=origins)
    return [(*key, *(x for pair in pairs for x in pair)) for key, pairs in origins.items()]


def history(folder):
    """Rows (country_key, time_key, run_id, valid_from, valid_to, then the measures): each
    value a fact has held, from one load after the other."""
    both = pd.concat([table(folder, n)[["run_id", "requested_at"]] for n in ("rate_responses", "indicator_responses")])
    versions = {(int(r[0]), int(r[1])): [(None, None, tuple(None if pd.isna(v) else v for v in r[2:]))]
                for r in table(folder, "wh_facts").itertuples(index=False)}
    same = lambda a, b: a == b or None not in (a, b) and abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    for end, run in sorted((end, run) for run, end in both.groupby("run_id").requested_at.max().items()):
        for row in load_batch(folder, end):
            held = versions.setdefault(row[:2], [])
            if not held or not all(map(same, held[-1][2], row[2:])):
                held.append((int(run), end, row[2:]))
    return [(*key, run, start, held[i + 1][1] if i + 1 < len(held) else None, *values)
            for key, held in versions.items() for i, (run, start, values) in enumerate(held)]
