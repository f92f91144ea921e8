"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns
a DataFrame that is written as Parquet and read again as the next one's ``docs``.
All but the last return the columns of ``docs``; n_chars follows the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrospark.llm import bpe, jaccard_join, line_dedup, personal_data, queries, toxicity
from macrospark.llm.common import staged, table


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of ``docs``, with the same columns. All but doc_id and text go
    through it under names that no operator uses."""
    names = docs.columns
    plain = [n if n in ("doc_id", "text") else f"column_{i}" for i, n in enumerate(names)]
    return change(docs.toDF(*plain)).select(*plain).toDF(*names)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, as long as the text is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier not toxic than toxic."""
    machine = toxicity.train(docs, table(spark, folder, "labels"))
    return _apart(docs, lambda named: toxicity.score(named, machine).where("score < 0.5"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that five or more of them hold."""
    return _measured(_apart(docs, line_dedup.drop_shared_lines))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    doc_id; documents without words all stay."""
    groups = jaccard_join.link_similar(docs)
    kept = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "leftsemi")


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(_apart(docs, personal_data.sanitise))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few training sequences as possible."""
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    return queries.pack_documents(docs, definition)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
