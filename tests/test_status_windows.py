"""Counts of responses by hour do not depend on the order in which they arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macrospark import schemas, storage
from macrospark.sources.tables import Tables
from macrospark.streaming import jobs as streaming

from . import brute_force

HOUR = dt.timedelta(hours=1)


def expected(folder):
    counts = {}
    for source in ("rate", "indicator"):
        for r in brute_force.table(folder, f"{source}_responses").drop_duplicates("response_id").itertuples(index=False):
            if r.landed_at - r.requested_at <= HOUR:
                kind = "transport" if r.status is None or r.status != r.status else f"{int(r.status) // 100}xx"
                key = (r.requested_at.to_pydatetime().replace(minute=0, second=0, microsecond=0, tzinfo=None), source, kind)
                counts[key] = counts.get(key, 0) + 1
    return counts


@pytest.mark.parametrize("later_half_first", [False, True])
def test_windows_in_any_order_of_arrival(spark, sf001, later_half_first):
    t = Tables(spark, sf001)
    landing, output, checkpoint = (storage.new_folder(spark, n) for n in ("landing", "windows", "checkpoint"))
    middle = t.rate_responses.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    late = F.unix_micros("landed_at") > middle
    for part in (late, ~late) if later_half_first else (~late, late):
        # No body is read for the counts.
        t.rate_responses.where(part).withColumn("body", F.lit("")).write.mode("append").parquet(f"{landing}/rate")
        t.indicator_responses.where(part).withColumn("body", F.lit("")).write.mode("append").parquet(f"{landing}/indicator")
        streaming.start_status_windows(
            streaming.response_stream(spark, f"{landing}/rate", schemas.RATE_RESPONSES),
            streaming.response_stream(spark, f"{landing}/indicator", schemas.INDICATOR_RESPONSES),
            output, checkpoint).awaitTermination()
    windows = streaming.StatusWindows(spark, output)
    closed = windows.last_emissions().count()
    got = windows.finish().collect()
    assert {(r.window_start, r.source, r.status_class): r.responses for r in got} == expected(sf001)
    assert len(got) == len(expected(sf001)) and 0 < closed < len(got)


def test_a_window_is_emitted_when_it_closes_and_corrected_later(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 5, 1, hour, minute)
    row = lambda i, requested, landed: ("rate", i, 1, "AAA", requested, landed, 200)
    columns = ("source string, response_id long, run_id long, subject string, requested_at timestamp, "
               "landed_at timestamp, status int")
    windows = streaming.StatusWindows(spark, storage.new_folder(spark, "windows"))
    emitted = lambda: {(r.window_start.hour, r.responses) for r in windows.last_emissions().collect()}
    add = lambda number, *rows: windows.add(spark.createDataFrame(list(rows), columns), number)
    add(0, row(1, at(8, 10), at(8, 11)), row(2, at(9, 50), at(9, 59)))
    assert emitted() == set()
    add(1, row(3, at(6), at(10)))  # too late to count, but it shows how far the source has landed
    assert emitted() == {(8, 1)}
    for _ in range(2):  # the second time as after a stop
        add(2, row(4, at(8, 20), at(8, 21)))
        assert emitted() == {(8, 2)}
    assert {(r.window_start.hour, r.responses) for r in windows.finish().collect()} == {(8, 2), (9, 1)}
    add(3, row(5, at(9, 55), at(9, 56)), row(6, at(12), at(12)))
    assert emitted() == {(8, 2), (9, 2)}
