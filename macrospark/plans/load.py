"""The warehouse load: landed responses -> annual series -> facts.

One lazy plan covers every entity: responses are deduplicated and validated,
the latest response per entity and measure picks the series, the series are
aligned by (country, year), keyed against the stored dimensions and upserted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrospark import schemas, storage
from macrospark.functions.columns import nan_to_null
from macrospark.operators.common import latest_per_key, unique_lookup
from macrospark.operators.history import previous_response, response_values
from macrospark.operators.series import (
    align_series, override_cleanup, response_rates, series_override, traced_indicator_series, traced_rate_series)
from macrospark.plans.warehouse import Warehouse, entity_dimension, resolve_keys, upsert
from macrospark.sources.fetch import Source, land_responses
from macrospark.sources.responses import (
    RESPONSE_ORDER, chosen, distinct_responses, quarantine, spread_responses, with_indicator_checks, with_rate_checks)


@dataclass
class LoadInputs:
    """Registry, configuration and landed responses a load reads."""
    countries: DataFrame
    indicator_specs: DataFrame
    rate_overrides: DataFrame
    rate_responses: DataFrame
    indicator_responses: DataFrame


def aligned_series(inputs: LoadInputs, traced: bool = False) -> DataFrame:
    """The series of a load; ``traced`` adds the columns of ``schemas.LINEAGE``."""
    rates = traced_rate_series(inputs.countries, inputs.rate_overrides, inputs.rate_responses)
    inds = traced_indicator_series(inputs.countries, inputs.indicator_specs, inputs.indicator_responses)
    return align_series(inputs.countries, rates, inds, traced)


def load_batch(inputs: LoadInputs, dim_countries: DataFrame, dim_time: DataFrame, traced: bool = False) -> DataFrame:
    """The fact rows one load writes, keyed against the stored dimensions."""
    return resolve_keys(aligned_series(inputs, traced), dim_countries, dim_time)


def landed_since(responses: DataFrame, micros: int | None) -> DataFrame:
    """Responses landed at a time or later, and those without a landing time."""
    if micros is None:
        return responses
    return responses.where(F.col("landed_at").isNull() | (F.col("landed_at") >= F.timestamp_micros(F.lit(micros))))


def quarantine_new(warehouse: Warehouse, inputs: LoadInputs) -> None:
    """Adds unusable responses to the quarantine table. Only those landed since the last
    call are checked; its latest landing time is noted with the table for each source."""
    table = warehouse.quarantine_table
    start = table.latest()
    landed = {"rate": inputs.rate_responses, "indicator": inputs.indicator_responses}
    new = {source: landed_since(df, start.notes.get(source)) for source, df in landed.items()}
    latest = {source: df.agg(F.unix_micros(F.max("landed_at"))).first()[0] for source, df in new.items()}
    found = quarantine(with_rate_checks(spread_responses(new["rate"])),
                       with_indicator_checks(distinct_responses(new["indicator"])), inputs.indicator_specs)
    # Responses landed at the very time noted may have been there already.
    known = table.read(start.folders).select("source", "response_id")
    table.write(found.join(known, ["source", "response_id"], "left_anti"), start, [],
                {source: micros for source, micros in latest.items() if micros is not None})


def etl_load(warehouse: Warehouse, inputs: LoadInputs) -> DataFrame:
    """Run one load into ``warehouse`` and return the fact table after it.

    Steps: create tables if absent and seed dimensions only if empty; check newly
    landed responses and write unusable ones to the quarantine table; build the batch
    from usable responses; upsert it in one write, each measure with its origin. A
    stored report is out of date from then on.
    """
    warehouse.init(inputs.countries)
    quarantine_new(warehouse, inputs)
    return warehouse.upsert_facts(load_batch(inputs, warehouse.countries(), warehouse.years(), traced=True))


def fetch_and_load(warehouse: Warehouse, countries: DataFrame, indicator_specs: DataFrame, rate_overrides: DataFrame,
                   source: Source, location: str, run_id: int = 1) -> DataFrame:
    """One run from requests to stored facts: asks ``source`` for everything, lands the answers
    under ``location`` and loads them. Run again after a stop, it asks only for what is missing."""
    rates, indicators = land_responses(countries, indicator_specs, override_cleanup(rate_overrides), source, location, run_id)
    return etl_load(warehouse, LoadInputs(countries, indicator_specs, rate_overrides, rates, indicators))


def onboard_entities(warehouse: Warehouse, inputs: LoadInputs) -> DataFrame:
    """Gives registry entities that the stored dimension does not name the next keys, and
    loads their facts: (country_key, country_name, time_key and the measures) of each.

    Stored keys and facts stay. Keys start above those of all facts, so that no fact without
    an entity becomes theirs. Entities are stored before their facts: were it stopped in
    between, the next load would bring the facts.
    """
    stored, facts = warehouse.countries(), warehouse.facts()
    names = stored.select(F.col("country_name").alias("_stored"))
    new = inputs.countries.join(names, F.col("country_name").eqNullSafe(F.col("_stored")), "left_anti")
    last = stored.select("country_key").unionByName(facts.select("country_key")).agg(F.max("country_key")).first()[0]
    keyed = entity_dimension(new, schemas.COUNTRY_KEY_START if last is None else last + 1)
    warehouse.add_countries(keyed)
    batch = load_batch(replace(inputs, countries=new), keyed, warehouse.years(), traced=True)
    added = warehouse.upsert_facts(batch).join(keyed.select(F.col("country_key").cast("long"), "country_name"), "country_key")
    return added.select("country_key", "country_name", "time_key", *schemas.MEASURES)


def run_ends(rate_responses: DataFrame, indicator_responses: DataFrame) -> DataFrame:
    """(run_id, end): each run's greatest requested_at over both sources."""
    both = (rate_responses.select("run_id", "requested_at")
            .unionByName(indicator_responses.select("run_id", "requested_at")))
    return both.groupBy("run_id").agg(F.max("requested_at").alias("end"))


def applied_spans(responses: DataFrame, subject: list[str], ends: DataFrame, last_end) -> DataFrame:
    """(response_id, since, last_run): the run ends from ``since`` to ``last_run`` saw
    the response as the latest of its ``subject``. Responses that no run saw so, as
    they were retried within theirs, are left out. Only metadata is read."""
    meta = responses.select("response_id", "requested_at", *subject).distinct()
    replaced = (previous_response(meta, subject).where("previous_response_id is not null")
                .select(F.col("previous_response_id").alias("response_id"), F.col("requested_at").alias("at")))
    spans = meta.select("response_id", F.col("requested_at").alias("since")).join(replaced, "response_id", "left")

    # The last run end before each replacement: first within its day, then from earlier days.
    points = (spans.where("at is not null").withColumn("end", F.lit(None).cast("timestamp"))
              .unionByName(ends.select("end", F.col("end").alias("at")), allowMissingColumns=True)
              .withColumn("_day", F.to_date("at")))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    carried = (points.groupBy("_day").agg(F.max("end").alias("_end"))
               .select("_day", F.max("_end").over(earlier).alias("_carried")))
    within = Window.partitionBy("_day").orderBy("at", F.col("end").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    past = (points.withColumn("_within", F.max("end").over(within)).where("response_id is not null")
            .join(carried, "_day")
            .select("response_id", "since", F.coalesce("_within", "_carried").alias("last_run")))
    current = spans.where("at is null").select("response_id", "since", F.lit(last_end).alias("last_run"))
    return past.where("last_run >= since").unionByName(current)


def replay_run_history(spark: SparkSession, inputs: LoadInputs, dim_countries: DataFrame, dim_time: DataFrame,
                       stored_facts: DataFrame, location: str | None = None) -> DataFrame:
    """The facts as they are after every landed run's load in order of its end (ties by
    run_id), each seeing only responses requested up to that end.

    A fact keeps what the last load that had its key wrote, so no load is repeated: each
    response counts for the runs that saw it as the latest, each key takes its last run,
    and every measure is read as of that run. The result is written to ``location``
    under the last run's end; a later call there applies only the runs since.
    """
    table = storage.SnapshotTable(spark, location or storage.new_folder(spark, "replay"), schemas.WH_FACTS)
    ends = run_ends(inputs.rate_responses, inputs.indicator_responses).select("end").distinct()
    last = ends.agg(F.max("end").alias("end"), F.unix_micros(F.max("end")).alias("version")).first()
    applied = table.latest_version()
    facts = stored_facts if applied is None else table.read(applied)
    if last.end is None or applied is not None and applied >= last.version:
        return facts

    def seen(responses: DataFrame, subject: list[str]) -> DataFrame:
        spans = applied_spans(responses, subject, ends, last.end)
        return spans if applied is None else spans.where(F.unix_micros("last_run") > applied)

    overrides = override_cleanup(inputs.rate_overrides)
    fetched = inputs.countries.join(overrides, "currency_code", "left_anti").select("country_code")
    rate_spans = seen(inputs.rate_responses.join(fetched, "country_code", "left_semi"), ["country_code"])
    rates = response_rates(with_rate_checks(chosen(inputs.rate_responses, rate_spans))).join(rate_spans, "response_id")
    item_spans = seen(inputs.indicator_responses, ["source_code", "indicator_code"])
    items = (response_values(with_indicator_checks(chosen(inputs.indicator_responses, item_spans)), inputs.indicator_specs)
             .join(item_spans, "response_id").join(inputs.countries.select("country_code", "source_code"), "source_code"))
    columns = ["country_code", "year", "measure", "value", "last_run"]
    fixed = series_override(inputs.countries, overrides).select(
        "country_code", "year", F.lit("fx_rate").alias("measure"), F.col("fx_rate").alias("value"),
        F.lit(last.end).alias("last_run"))
    values = (fixed.unionByName(rates.select("*", F.lit("fx_rate").alias("measure"), F.col("fx_rate").alias("value"))
                                .select(*columns))
              .unionByName(items.select(*columns)))
    path = storage.new_folder(spark, "replay-values")  # read twice below
    values.write.parquet(path)
    values = spark.read.schema(values.schema).parquet(path)

    keys = values.groupBy("country_code", "year").agg(F.max("last_run").alias("_run"))
    # No run after the key's last one saw any of its measures, so those it saw end with it.
    as_of = values.join(keys, ["country_code", "year"]).where(F.col("last_run") == F.col("_run"))
    is_rate = F.col("measure") == "fx_rate"
    aligned = align_series(inputs.countries, as_of.where(is_rate).withColumnRenamed("value", "fx_rate"), as_of.where(~is_rate))
    result = table.write(upsert(facts, resolve_keys(aligned, dim_countries, dim_time)), last.version)
    storage.remove(spark, path)
    return result


def first_runs(responses: DataFrame, ends: DataFrame) -> DataFrame:
    """``responses`` with ``end``, the first run end at which a load could see them.

    The next end is looked for within the day of the request, else it is the first of the
    next day that has any, so no task holds all responses. Only metadata is read.
    """
    points = (responses.withColumn("_at", F.col("requested_at")).withColumn("end", F.lit(None).cast("timestamp"))
              .unionByName(ends.select("end", F.col("end").alias("_at")), allowMissingColumns=True)
              .withColumn("_day", F.to_date("_at")))
    later = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)  # a row for each day
    following = (points.groupBy("_day").agg(F.min("end").alias("_end"))
                 .select("_day", F.min("_end").over(later).alias("_following")))
    within = Window.partitionBy("_day").orderBy("_at", F.col("end").asc_nulls_first()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    return (points.withColumn("_within", F.min("end").over(within)).where("response_id is not null")
            .join(following, "_day").select(*responses.columns, F.coalesce("_within", "_following").alias("end")))


def applied_responses(responses: DataFrame, subject: list[str], ends: DataFrame) -> DataFrame:
    """(response_id, since, until): the loads from the run end ``since`` on, up to but without
    ``until``, used the response for its ``subject``. Others were replaced before any load."""
    meta = responses.select("response_id", "requested_at", *subject).distinct()
    used = latest_per_key(first_runs(meta, ends), [*subject, "end"], RESPONSE_ORDER)
    replaced = (previous_response(used, subject).where("previous_response_id is not null")
                .select(F.col("previous_response_id").alias("response_id"), F.col("end").alias("until")))
    return used.select("response_id", F.col("end").alias("since")).join(replaced, "response_id", "left")


def fact_history(inputs: LoadInputs, dim_countries: DataFrame, dim_time: DataFrame, stored_facts: DataFrame,
                 tolerance: float = 1e-9) -> DataFrame:
    """(country_key, time_key, run_id, valid_from, valid_to, then the measures): every value that
    each fact has held, if one load had followed each landed run.

    No load is repeated. Each response gives its values from the first load that used it to the
    first that did not, so a fact can only change at these loads, and only those are compared. A
    load that wrote the same figures, but for ``tolerance`` of the larger, starts no version.
    Stored facts are first versions, without run and start; of runs with one end the first counts.
    """
    runs = run_ends(inputs.rate_responses, inputs.indicator_responses).groupBy("end").agg(F.min("run_id").alias("run_id"))
    ends = runs.select("end").where("end is not null")
    overrides = override_cleanup(inputs.rate_overrides)
    fetched = inputs.countries.join(overrides, "currency_code", "left_anti").select("country_code")
    rate_spans = applied_responses(inputs.rate_responses.join(fetched, "country_code", "left_semi"), ["country_code"], ends)
    item_spans = applied_responses(inputs.indicator_responses, ["source_code", "indicator_code"], ends)
    columns = ["country_code", "year", "measure", "value", "since", "until"]
    fixed = series_override(inputs.countries, overrides).select(
        "country_code", "year", F.lit("fx_rate").alias("measure"), F.col("fx_rate").alias("value"),
        F.lit(ends.agg(F.min("end")).first()[0]).cast("timestamp").alias("since"),
        F.lit(None).cast("timestamp").alias("until"))
    # Copies of a response have one mean, so they are not dropped before: that would sort the bodies, as would a merge join.
    used = inputs.rate_responses.join(rate_spans.select("response_id").hint("shuffle_hash"), "response_id", "left_semi")
    rates = response_rates(with_rate_checks(used)).join(rate_spans, "response_id")
    items = (response_values(with_indicator_checks(chosen(inputs.indicator_responses, item_spans)), inputs.indicator_specs)
             .join(item_spans, "response_id").join(inputs.countries.select("country_code", "source_code"), "source_code"))
    values = (fixed.unionByName(rates.select("*", F.lit("fx_rate").alias("measure"), F.col("fx_rate").alias("value"))
                                .select(*columns)).unionByName(items.select(*columns)))

    # What becomes of a measure at a load: a value, or none. A value wins where one response follows another.
    # Both are largest by themselves there, which Spark finds in a hash table; for structs it would sort all changes.
    state = lambda held, value: F.struct(F.lit(held).alias("held"), value.alias("value"))
    largest = lambda measure, part: F.max(F.when(F.col("measure") == measure, F.col(f"c.state.{part}")))
    changes = values.select("country_code", "year", "measure", F.explode(F.array(
        F.struct(F.col("since").alias("end"), state(True, nan_to_null("value")).alias("state")),
        F.struct(F.col("until").alias("end"), state(False, F.lit(None).cast("double")).alias("state")))).alias("c"))
    names = {"fx_rate": "fx_rate", "gdp": "gdp_growth_pct", "inflation": "inflation_rate_pct"}
    at_loads = (changes.where("c.end is not null")
                .join(unique_lookup(inputs.countries, "country_code", "country_name", "country_code"), "country_code")
                .join(unique_lookup(dim_countries, "country_name", "country_key", "country_name"), "country_name")
                .join(unique_lookup(dim_time, "year", "time_key", "year"), "year")
                .groupBy("country_key", "time_key", F.col("c.end").alias("end"))
                .agg(*[largest(m, part).alias(f"{name}_{part}") for m, name in names.items() for part in ("held", "value")])
                .select("country_key", "time_key", "end", *[F.when(F.col(f"{name}_held").isNotNull(), F.struct(
                    F.col(f"{name}_held").alias("held"), F.col(f"{name}_value").alias("value"))).alias(name)
                    for name in names.values()]))
    key = Window.partitionBy("country_key", "time_key").orderBy(F.col("end").asc_nulls_first())
    so_far = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    batches = (at_loads.select("country_key", "time_key", "end", *[F.last(m, ignorenulls=True).over(so_far).alias(m)
                                                                  for m in schemas.MEASURES])
               .where(" or ".join(f"{m}.held" for m in schemas.MEASURES))
               .select("country_key", "time_key", "end", *[F.col(f"{m}.value").alias(m) for m in schemas.MEASURES]))
    stored = stored_facts.select(*schemas.FACT_KEYS, F.lit(None).cast("timestamp").alias("end"), *schemas.MEASURES)

    def differs(measure: str) -> Column:
        new, old = nan_to_null(measure), nan_to_null(F.lag(measure).over(key))
        return F.coalesce((new != old) & (F.abs(new - old) > tolerance * F.greatest(F.abs(new), F.abs(old))),
                          new.isNull() != old.isNull())

    first = F.row_number().over(key) == 1
    starts = (stored.unionByName(batches)
              .withColumn("_new", first | differs("fx_rate") | differs("gdp_growth_pct") | differs("inflation_rate_pct"))
              .where("_new"))
    return (starts.withColumn("valid_to", F.lead("end").over(key)).join(runs, "end", "left")
            .select(*schemas.FACT_KEYS, "run_id", F.col("end").alias("valid_from"), "valid_to", *schemas.MEASURES))
