"""Restores stored figures from everything that ever landed.

A load uses the latest response only, so an outage writes the constant fallback over good rates
and leaves growth and inflation empty. The merged histories still hold the figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark import schemas
from macrospark.operators.history import currency_annual_history, indicator_history_merge, quote_history_merge
from macrospark.operators.series import align_series, override_cleanup
from macrospark.plans.load import LoadInputs
from macrospark.plans.warehouse import Warehouse, resolve_keys
from macrospark.sources.responses import distinct_responses, gathered_responses, with_indicator_checks, with_rate_checks


def best_known(inputs: LoadInputs, dim_countries: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The fact rows that all landed responses together give, where there is any value.

    Overridden currencies take their overrides only, and the base currency has the rate 1.
    """
    overrides = override_cleanup(inputs.rate_overrides).select("currency_code", "year", "fx_rate")
    quoted = currency_annual_history(quote_history_merge(with_rate_checks(gathered_responses(inputs.rate_responses))))
    base = dim_time.select(F.lit(schemas.BASE_CURRENCY).alias("currency_code"), "year", F.lit(1.0).alias("fx_rate"))
    others = (quoted.where(F.col("currency_code") != schemas.BASE_CURRENCY).select("currency_code", "year", "fx_rate")
              .unionByName(base).join(overrides.select("currency_code").distinct(), "currency_code", "left_anti"))
    rates = overrides.unionByName(others).join(inputs.countries.select("country_code", "currency_code"), "currency_code")
    indicators = indicator_history_merge(with_indicator_checks(distinct_responses(inputs.indicator_responses)),
                                         inputs.indicator_specs)
    indicators = indicators.join(inputs.countries.select("country_code", "source_code"), "source_code")
    rows = resolve_keys(align_series(inputs.countries, rates, indicators), dim_countries, dim_time)
    return rows.where(F.coalesce(*schemas.MEASURES).isNotNull())


def repair_facts(warehouse: Warehouse, inputs: LoadInputs) -> DataFrame:
    """Writes the best known figures over stored ones and returns all facts. Where nothing is
    known the stored figure stays. Repairing again changes nothing."""
    known = best_known(inputs, warehouse.countries(), warehouse.years())
    stored = warehouse.facts().select(*schemas.FACT_KEYS, *[F.col(m).alias(f"_{m}") for m in schemas.MEASURES])
    return warehouse.upsert_facts(known.join(stored, schemas.FACT_KEYS, "left").select(
        *schemas.FACT_KEYS, *[F.coalesce(m, f"_{m}").alias(m) for m in schemas.MEASURES]))
