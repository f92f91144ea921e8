"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that write
(loads, extracts, streams) put their output under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrospark import schemas, storage
from macrospark.operators import audits, history, series
from macrospark.operators.reshape import pivot_wide as _pivot_wide
from macrospark.plans import load, repair, reports, sinks, warehouse
from macrospark.plans.cache import Dashboard, StoredReport
from macrospark.plans.warehouse import star_join as _star_join
from macrospark.sources import fetch, parsing, requests, responses
from macrospark.sources.tables import Tables


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.report_rows(t.wh_facts, t.wh_countries, t.wh_years)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return _report_rows(spark, folder).select(*schemas.REPORT_COLUMNS)


# ------------------------------------------------------------------ reports

def yoy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's stored yearly rate with its change from the previous
    stored year, plus growth and inflation; country ascending, year descending."""
    t = Tables(spark, folder)
    return reports.yoy_report(t.wh_facts, t.wh_countries, t.wh_years)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts joined to both dimensions on their surrogate keys."""
    t = Tables(spark, folder)
    return _star_join(t.wh_facts, t.wh_countries, t.wh_years)


def net_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rate minus the same country's previous stored rate."""
    return reports.net_change(_report(spark, folder))


def pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Signed percentage change from the previous stored rate."""
    return reports.pct_change(_report(spark, folder))


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """The report sorted by country ascending and year descending."""
    return reports.order_report(_report(spark, folder))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the ordered report."""
    return reports.preview(_report(spark, folder), 10)


def report_slice(spark: SparkSession, folder: str, year: int = 2024, country: str | None = None) -> DataFrame:
    """Report rows of one year (and optionally one country)."""
    return reports.slice_report(_report(spark, folder), year, country)


def relabel_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows in the ledger's display columns, country dropped."""
    return reports.relabel(_report(spark, folder))


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Countries occurring in the report."""
    return reports.entities_in(_report(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted labels for every report row."""
    return reports.kpi_labels(_report(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Formatted KPI labels per country for one reporting year."""
    return reports.kpi_snapshot(_report(spark, folder), year)


def country_ledger(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    """One country's history, newest first, in display columns."""
    return reports.ledger(_report(spark, folder), country)


def trend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change by year (rows) and country (columns)."""
    return reports.trend_matrix(_report(spark, folder))


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Report percentage changes reshaped to year x country without aggregating."""
    return _pivot_wide(_report(spark, folder), "year", "country", "fx_yoy_volatility_pct")


def trend_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the trend matrix."""
    return reports.trend_long(_report(spark, folder))


def drop_empty_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which some country has a percentage change."""
    return reports.drop_empty_periods(_report(spark, folder))


def region_yoy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly currency movement summarised by region."""
    return reports.region_yoy_summary(_report_rows(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the five countries with the largest absolute change."""
    return reports.top_movers(_report(spark, folder), 5)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing years inside each country's stored history."""
    t = Tables(spark, folder)
    rows = _star_join(t.wh_facts, t.wh_countries, t.wh_years).withColumnRenamed("country_name", "country")
    return reports.series_gaps(rows)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored country dimension: the seeding guard."""
    return warehouse.row_count(Tables(spark, folder).wh_countries)


# ---------------------------------------------------------------- responses

def _inputs(spark: SparkSession, folder: str) -> load.LoadInputs:
    t = Tables(spark, folder)
    return load.LoadInputs(t.countries, t.indicator_specs, t.rate_overrides, t.rate_responses,
                           t.indicator_responses)


def _rates_checked(spark: SparkSession, folder: str) -> DataFrame:
    return responses.with_rate_checks(responses.distinct_responses(Tables(spark, folder).rate_responses))


def _rate_deliveries_checked(spark: SparkSession, folder: str) -> DataFrame:
    """As ``_rates_checked``, redeliveries included."""
    return responses.with_rate_checks(responses.spread_responses(Tables(spark, folder).rate_responses))


def _indicators_checked(spark: SparkSession, folder: str) -> DataFrame:
    return responses.with_indicator_checks(
        responses.distinct_responses(Tables(spark, folder).indicator_responses))


def source_requests(spark: SparkSession, folder: str, start_year: int = schemas.DEFAULT_START_YEAR) -> DataFrame:
    """The requests a load run makes: rates per entity, indicators per entity
    and indicator; currencies with overrides are not requested."""
    t = Tables(spark, folder)
    return requests.source_requests(t.countries, t.indicator_specs,
                                    series.override_cleanup(t.rate_overrides), start_year)


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The answer to every source request, asked for once for each URL and landed.
    ``source_answers`` holds what the sources answer."""
    wanted = source_requests(spark, folder)
    answers = fetch.land_answers(wanted, fetch.recorded_source(Tables(spark, folder).source_answers),
                                 storage.new_folder(spark, "answers"))
    return wanted.join(answers, "url").select(*wanted.columns, *fetch.ANSWERS.fieldNames()[1:])


def response_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed rate response exactly once."""
    return responses.distinct_responses(Tables(spark, folder).rate_responses)


def rate_response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each rate response is usable, and why not."""
    return responses.rate_response_validation(Tables(spark, folder).rate_responses)


def indicator_response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each indicator response is usable, and why not."""
    return responses.indicator_response_validation(Tables(spark, folder).indicator_responses)


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable responses of both sources with their reasons."""
    t = Tables(spark, folder)
    return responses.response_quarantine(t.rate_responses, t.indicator_responses, t.indicator_specs)


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The response a load uses per entity and measure."""
    t = Tables(spark, folder)
    return responses.latest_responses(t.countries, t.indicator_specs, t.rate_responses, t.indicator_responses)


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate date key with the year a load reads from it."""
    return parsing.date_keys(Tables(spark, folder).rate_responses)


def rate_json_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One quote row per usable rate response and date."""
    return parsing.rate_json_explode(Tables(spark, folder).rate_responses)


def indicator_json_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of each usable indicator response."""
    t = Tables(spark, folder)
    return parsing.indicator_json_explode(t.indicator_responses, t.indicator_specs)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator observations that carry a value."""
    return parsing.drop_missing(indicator_json_explode(spark, folder))


# ------------------------------------------------------------------- series

def override_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """One override rate per currency and year, latest entry winning."""
    return series.override_cleanup(Tables(spark, folder).rate_overrides)


def series_override(spark: SparkSession, folder: str) -> DataFrame:
    """The override series of every entity whose currency has overrides."""
    t = Tables(spark, folder)
    return series.series_override(t.countries, series.override_cleanup(t.rate_overrides))


def annual_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Annual mean of each usable rate response's quotes."""
    return series.annual_mean(parsing.rate_json_explode(Tables(spark, folder).rate_responses))


def constant_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Rate 1.0 for each requested year of every unusable rate response."""
    return series.constant_fallback(_rate_deliveries_checked(spark, folder))


def empty_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The usable indicator responses."""
    return series.empty_fallback(_indicators_checked(spark, folder))


def rate_annual_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's annual rate series with its origin."""
    t = Tables(spark, folder)
    return series.rate_annual_series(t.countries, t.rate_overrides, t.rate_responses)


def indicator_annual_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's annual growth and inflation series."""
    t = Tables(spark, folder)
    return series.indicator_annual_series(t.countries, t.indicator_specs, t.indicator_responses)


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rate, growth and inflation aligned by entity and year."""
    return load.aligned_series(_inputs(spark, folder))


def normalize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts with NaN measures turned into NULL."""
    return series.normalize_measures(Tables(spark, folder).wh_facts)


# ------------------------------------------------------------------ history

def quote_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One daily quote per currency and date, latest response winning."""
    gathered = responses.gathered_responses(Tables(spark, folder).rate_responses)
    return history.quote_history_merge(responses.with_rate_checks(gathered))


def currency_annual_history(spark: SparkSession, folder: str) -> DataFrame:
    """Annual mean per currency over every quote ever landed."""
    return history.currency_annual_history(quote_history_merge(spark, folder))


def quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Quote days per currency and year."""
    return history.quote_coverage(quote_history_merge(spark, folder))


def approx_quote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily quotes."""
    return history.approx_quote_quantiles(quote_history_merge(spark, folder))


def currency_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Business days missing inside each currency's merged quote history."""
    return history.currency_history_gaps(quote_history_merge(spark, folder))


def currency_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each currency's daily changes within each year."""
    return history.currency_volatility(quote_history_merge(spark, folder))


def currency_comovement(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the daily changes of every two currencies are."""
    return history.currency_comovement(quote_history_merge(spark, folder))


def indicator_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current indicator value per source, measure and year."""
    return history.indicator_history_merge(_indicators_checked(spark, folder),
                                           Tables(spark, folder).indicator_specs)


def rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Annual rates revised between consecutive usable responses."""
    return history.rate_revisions(_rates_checked(spark, folder))


def indicator_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator values revised between consecutive usable responses."""
    return history.indicator_revisions(_indicators_checked(spark, folder), Tables(spark, folder).indicator_specs)


# ------------------------------------------------------------------- audits

def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: span, attempts, fallbacks and indicator failures."""
    return audits.run_health(_rates_checked(spark, folder), _indicators_checked(spark, folder))


def retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Entity requests retried within a run."""
    return audits.retry_stats(_rates_checked(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lateness per source and request date."""
    t = Tables(spark, folder)
    return audits.late_landings(responses.distinct_responses(t.rate_responses),
                                responses.distinct_responses(t.indicator_responses))


def shared_currency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs where entities sharing a currency ended differently."""
    return audits.shared_currency_conflicts(_rates_checked(spark, folder))


def fallback_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rates the next load would overwrite with the fallback."""
    t = Tables(spark, folder)
    return audits.fallback_exposure(t.countries, t.rate_overrides, t.rate_responses,
                                    t.wh_countries, t.wh_years, t.wh_facts)


def rate_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rates against annual means of the merged quote history."""
    t = Tables(spark, folder)
    return audits.rate_reconciliation(_star_join(t.wh_facts, t.wh_countries, t.wh_years),
                                      currency_annual_history(spark, folder))


def override_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Override rates against annual means of landed quotes."""
    t = Tables(spark, folder)
    return audits.override_drift(series.override_cleanup(t.rate_overrides), currency_annual_history(spark, folder))


def dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between the stored country dimension and the registry."""
    t = Tables(spark, folder)
    return audits.dimension_drift(t.countries, t.wh_countries)


def fact_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys, repeated keys and NaN measures in the stored facts."""
    t = Tables(spark, folder)
    return audits.fact_integrity_check(t.wh_facts, t.wh_countries, t.wh_years)


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What the next load's upsert would do to the stored facts."""
    t = Tables(spark, folder)
    return audits.upsert_change_summary(load.load_batch(_inputs(spark, folder), t.wh_countries, t.wh_years),
                                        t.wh_facts)


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years covered by the latest indicator data per entity and measure."""
    t = Tables(spark, folder)
    inds = t.indicator_responses
    latest = responses.latest_indicator_responses(t.countries, t.indicator_specs, inds)
    usable = responses.with_indicator_checks(responses.chosen(inds, latest)).select("response_id", "usable")
    return audits.indicator_coverage(
        responses.entity_indicator_pairs(t.countries, t.indicator_specs),
        series.indicator_annual_series(t.countries, t.indicator_specs, inds),
        latest.join(usable, "response_id"))


def unmapped_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that key resolution drops, with the reason."""
    t = Tables(spark, folder)
    return warehouse.unmapped_staged_rows(load.aligned_series(_inputs(spark, folder)), t.wh_countries, t.wh_years)


# ---------------------------------------------------------------- warehouse

def entity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys from 100 in registry order."""
    return warehouse.entity_dimension(Tables(spark, folder).countries)


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly time dimension: generated when the country dimension is
    empty, otherwise as stored."""
    t = Tables(spark, folder)
    return warehouse.time_dimension(spark, t.wh_countries, t.wh_years)


def _restored(spark: SparkSession, folder: str, name: str) -> warehouse.Warehouse:
    """A warehouse in a fresh folder holding the stored tables of ``folder``."""
    t = Tables(spark, folder)
    wh = warehouse.Warehouse(spark, storage.new_folder(spark, name))
    return wh.restore(t.wh_countries, t.wh_years, t.wh_facts)


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise the star tables (seeding only an empty country dimension)
    and return the country dimension."""
    wh = _restored(spark, folder, "init")
    wh.init(Tables(spark, folder).countries)
    return wh.countries()


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned series mapped to stored surrogate keys."""
    t = Tables(spark, folder)
    return load.load_batch(_inputs(spark, folder), t.wh_countries, t.wh_years)


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts after upserting the load batch, rewritten on disk."""
    wh = _restored(spark, folder, "upsert")
    batch = load.load_batch(_inputs(spark, folder), wh.countries(), wh.years())
    return wh.upsert_facts(batch)


def etl_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after loading the latest landed responses."""
    wh = _restored(spark, folder, "load")
    return load.etl_load(wh, _inputs(spark, folder))


def fetch_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after one run from source requests to stored facts, with
    ``source_answers`` for the answers of the sources."""
    t = Tables(spark, folder)
    return load.fetch_and_load(_restored(spark, folder, "fetched"), t.countries, t.indicator_specs, t.rate_overrides,
                               fetch.recorded_source(t.source_answers), storage.new_folder(spark, "run"))


def onboard_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and facts of registry entities that the stored dimension lacks."""
    return load.onboard_entities(_restored(spark, folder, "onboard"), _inputs(spark, folder))


def repair_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after restoring what outages overwrote, from all landed responses."""
    return repair.repair_facts(_restored(spark, folder, "repair"), _inputs(spark, folder))


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Which response, override or fallback gave each measure of the facts after a load."""
    wh = _restored(spark, folder, "lineage")
    load.etl_load(wh, _inputs(spark, folder))
    return wh.lineage()


def replay_run_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The fact table as every landed run's load in order leaves it. With a ``location``
    to keep, a later call applies only the runs since."""
    t = Tables(spark, folder)
    return load.replay_run_history(spark, _inputs(spark, folder), t.wh_countries, t.wh_years, t.wh_facts,
                                   location)


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each fact has held over all landed runs, and from when to when."""
    t = Tables(spark, folder)
    return load.fact_history(_inputs(spark, folder), t.wh_countries, t.wh_years, t.wh_facts)


def report_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The report stored once for the views that read it."""
    return StoredReport(_restored(spark, folder, "report")).get()


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed responses, then builds the report once and writes every view from
    that copy, which is returned."""
    wh = _restored(spark, folder, "dashboard")
    load.etl_load(wh, _inputs(spark, folder))
    dashboard = Dashboard(wh)
    dashboard.publish(wh.path("views"))
    return dashboard.report()


# -------------------------------------------------------------------- sinks

def csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The full report written as a CSV extract and read back."""
    path = storage.new_folder(spark, "extract")
    sinks.export_csv(reports.order_report(_report(spark, folder)), path)
    return sinks.read_csv(spark, path, sinks.REPORT_SCHEMA)


def ledger_export_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every country's ledger written to its own folder and read back."""
    path = storage.new_folder(spark, "ledgers")
    sinks.export_ledgers(_report(spark, folder), path)
    return sinks.read_ledgers(spark, path)
