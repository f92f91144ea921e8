"""Year-over-year change of a value within each entity.

Changes are positional: the previous row is the entity's previous stored
period, so a missing year is spanned rather than filled, and a NULL value
blanks its own and the next row's change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(value: str, entity: str, period: str, *tiebreak: str) -> Column:
    w = Window.partitionBy(entity).orderBy(F.col(period).asc_nulls_first(), *tiebreak)
    return F.lag(value, 1).over(w)


def with_changes(df: DataFrame, value: str = "fx_rate", entity: str = "country", period: str = "year",
                 net: str = "fx_net_change", pct: str = "fx_yoy_volatility_pct", *tiebreak: str) -> DataFrame:
    """Add ``net`` = value - previous and ``pct`` = (value - previous) / previous * 100.

    The previous value is computed once as a column, so the plan holds a single
    window; a previous value of zero gives a NULL percentage.
    """
    prev = "_prev"
    out = df.withColumn(prev, previous_value(value, entity, period, *tiebreak))
    diff = F.col(value) - F.col(prev)
    return (out.withColumn(net, diff)
            .withColumn(pct, F.try_divide(diff, F.col(prev)) * 100)
            .drop(prev))
