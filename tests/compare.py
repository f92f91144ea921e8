"""Row-set comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["countries", "indicator_specs", "rate_overrides", "rate_responses", "indicator_responses",
          "wh_countries", "wh_years", "wh_facts"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return close(float(a), float(b), rel)
    return a == b


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    actual = [tuple(norm(v) for v in r) for r in actual]
    expected = [tuple(norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            assert close(x, y), f"row {i}: {a} != {e}"
