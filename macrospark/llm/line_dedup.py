"""Drops lines that many documents share, and keeps one copy of each.

Lines are normalised, hashed and exploded; documents are counted per hash; and
each document is put together again, by position, from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import staged, text_slices

_BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line without white space at its ends and with A-Z lower-cased;
    None if fewer than ``min_chars`` code points are left."""
    line = line.strip(_BLANK).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(doc_id, drop)``: for each document the hashes of the lines that it loses."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids, found = [], []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, rows.schema.field("doc_id").type),
                                              pa.array(found, pa.binary())], ["doc_id", "line"])

    lines = staged(docs.select("doc_id", "text").mapInArrow(keys, f"doc_id {dict(docs.dtypes)['doc_id']}, line binary"),
                   "lines")
    shared = (lines.groupBy("line").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs))
    return (lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id").agg(F.collect_set("line").alias("drop")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``text`` cleaned and two new last columns, ``n_lines`` (before)
    and ``n_dropped``; ``docs`` needs doc_id and text and neither of these.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the document with the largest doc_id among them,
    there in all its places. Texts are split at newlines; a null or empty text is
    one empty line and comes back empty. Rows that share a doc_id count as one
    document; rows without doc_id do not count, but lose shared lines too.
    """
    names = docs.columns
    drops = shared_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "_doc").withColumnRenamed("drop", "_drop")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out, n_lines, n_dropped = [], [], []
            for text, drop in zip(texts, rows.column("_drop").to_pylist(), strict=True):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [line for line in lines if line_key(line, min_chars) not in drop]
                    text = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                out.append(text)
            texts = pa.array(out, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(texts if c == "text" else rows.column(c) for c in names),
                 pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.join(drops, docs.doc_id.eqNullSafe(drops["_doc"]), "left").select(*names, "_drop")
            .mapInArrow(rebuild, f"{fields}, n_lines long, n_dropped long"))
