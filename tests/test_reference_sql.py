"""Each query with reference SQL returns what the SQL returns on DuckDB."""

import pytest

from macrospark import jobs
from macrospark.reference import reference_sql, reference_sql_files

from .compare import assert_same_rows, duck_rows

ORDERED = {"yoy_report", "report_preview", "country_ledger", "distinct_entities", "drop_empty_periods",
           "trend_long"}


@pytest.mark.parametrize("name", sorted(reference_sql_files()))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(folder, reference_sql(name))
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
