"""Reports over the stored star schema.

``report_rows`` is the one analytical plan: facts joined to both dimensions,
then the year-over-year change per country by a single window. Every view
(ordered report, slices, KPI labels, ledgers, trend tables, movers) reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrospark import schemas
from macrospark.functions.columns import fixed_point
from macrospark.operators.changes import with_changes
from macrospark.operators.reshape import checked_cells, drop_all_null, pivot_wide, years_with_change
from macrospark.plans.warehouse import star_join


def report_rows(fact: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Star-join rows with ``country`` and both changes, unordered, region kept."""
    joined = star_join(fact, dim_countries, dim_time).withColumnRenamed("country_name", "country")
    return with_changes(joined, "fx_rate", "country", "year", "fx_net_change", "fx_yoy_volatility_pct",
                        "country_key")


def order_report(report: DataFrame) -> DataFrame:
    """Country ascending by code point, then year descending, NULLs last."""
    return report.orderBy(F.col("country").asc_nulls_last(), F.col("year").desc_nulls_last())


def yoy_report(fact: DataFrame, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The seven-column report, ordered."""
    return order_report(report_rows(fact, dim_countries, dim_time).select(*schemas.REPORT_COLUMNS))


def preview(report: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows of the ordered report (planned as a top-k, not a sort)."""
    return order_report(report).limit(n)


def slice_report(report: DataFrame, year: int | None = 2024, country: str | None = None) -> DataFrame:
    """Rows of one year and/or one country, after the changes are computed."""
    out = report
    if year is not None:
        out = out.where(F.col("year") == F.lit(year))
    if country is not None:
        out = out.where(F.col("country") == F.lit(country))
    return out


def relabel(report: DataFrame) -> DataFrame:
    """Display columns in ledger order with their labels as column metadata;
    the country column is dropped."""
    return report.select(*[F.col(src).alias(name, metadata={"label": label})
                           for src, name, label in schemas.LEDGER_COLUMNS])


def entities_in(report: DataFrame) -> DataFrame:
    """Distinct countries of the report, ascending by code point."""
    return report.select("country").distinct().orderBy(F.col("country").asc_nulls_last())


def ledger(report: DataFrame, country: str | None = None) -> DataFrame:
    """One country's rows, newest year first, relabelled. Without a country the
    first in code-point order is taken, found by an aggregate join rather than
    a driver round trip."""
    if country is None:
        chosen = report.agg(F.min("country").alias("country"))
        rows = report.join(chosen, "country", "left_semi")
    else:
        rows = report.where(F.col("country") == F.lit(country))
    return relabel(rows.orderBy(F.col("year").desc_nulls_last()))


def kpi_labels(report: DataFrame) -> DataFrame:
    """Display labels per report row: rate to 2 decimals, delta as
    '<net 3 dp> (<pct 2 dp>% YoY)', growth and inflation with '%' or 'N/A',
    and direction 'inverse' only for a percentage change above zero."""
    pct = F.col("fx_yoy_volatility_pct")
    def pct_label(c):
        return F.when(F.col(c).isNull() | F.isnan(c), F.lit("N/A")).otherwise(
            F.concat(fixed_point(c, 2), F.lit("%")))
    return report.select(
        "country", "year",
        fixed_point("fx_rate", 2).alias("rate_label"),
        F.concat(fixed_point("fx_net_change", 3), F.lit(" ("), fixed_point(pct, 2), F.lit("% YoY)")).alias("delta_label"),
        F.when(pct.isNotNull() & ~F.isnan(pct) & (pct > 0), "inverse").otherwise("normal").alias("direction"),
        pct_label("gdp_growth_pct").alias("gdp_label"),
        pct_label("inflation_rate_pct").alias("inflation_label"))


def kpi_snapshot(report: DataFrame, year: int = 2024) -> DataFrame:
    return kpi_labels(slice_report(report, year=year))


def trend_matrix(report: DataFrame, countries: list | None = None) -> DataFrame:
    """Percentage change with one row per year and one column per country;
    years with no change anywhere dropped, years ascending."""
    wide = pivot_wide(report, "year", "country", "fx_yoy_volatility_pct", countries)
    value_cols = [c for c in wide.columns if c != "year"]
    return drop_all_null(wide, value_cols).orderBy("year")


def trend_long(report: DataFrame) -> DataFrame:
    """The trend matrix in long form: for each kept year, every country of the
    report with its change or NULL."""
    change = "fx_yoy_volatility_pct"
    # Every kept year with every country is the result itself.
    grid = years_with_change(report).crossJoin(report.where("country is not null").select("country").distinct())
    cells = checked_cells(report, "year", "country", change)
    return grid.join(cells, ["year", "country"], "left").select("year", "country", change).orderBy("year", "country")


def drop_empty_periods(report: DataFrame) -> DataFrame:
    return years_with_change(report)


def net_change(report: DataFrame) -> DataFrame:
    return report.select("country", "year", "fx_net_change")


def pct_change(report: DataFrame) -> DataFrame:
    return report.select("country", "year", "fx_yoy_volatility_pct")


def region_yoy_summary(rows: DataFrame) -> DataFrame:
    """Per (region, year): report rows, rows with a change, and the mean,
    minimum and maximum change over those."""
    pct = F.col("fx_yoy_volatility_pct")
    return (rows.groupBy("region", "year")
            .agg(F.count(F.lit(1)).alias("countries"), F.count(pct).alias("with_change"),
                 F.avg(pct).alias("mean_pct"), F.min(pct).alias("min_pct"), F.max(pct).alias("max_pct")))


def top_movers(report: DataFrame, n: int = 5) -> DataFrame:
    """Per year, the ``n`` countries with the largest absolute change."""
    pct = F.col("fx_yoy_volatility_pct")
    w = Window.partitionBy("year").orderBy(F.abs(pct).desc(), F.col("country").asc())
    return (report.where(pct.isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("year", F.col("rank").cast("int"), "country", "fx_yoy_volatility_pct"))


def series_gaps(rows: DataFrame) -> DataFrame:
    """Years missing strictly inside each country's stored history, with the
    nearest stored years around each gap."""
    w = Window.partitionBy("country").orderBy("year")
    years = rows.select("country", "year").where(F.col("year").isNotNull()).distinct()
    spans = (years.withColumn("next_year", F.lead("year").over(w))
             .where(F.col("next_year") - F.col("year") > 1))
    return spans.select("country", F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("missing_year"),
                        F.col("year").alias("prev_year"), "next_year")
