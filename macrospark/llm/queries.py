"""Named corpus jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds ``documents``, ``labels``, ``embeddings`` and ``conversations``
as ``<name>.parquet``. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrospark.llm import (
    bpe, conversation_trie, curve_packing, embedding_dedup, jaccard_join, licences, line_dedup, nearest_vectors,
    packing, personal_data, quality, toxicity, whitening,
)
from macrospark.llm.common import staged, table, text_slices

TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_TEXT = 4096, 1
#: Conversations whose ids lie in one stretch of this length may open with the same turns ...
BRANCHES = 5
#: ... of which there are fewer than this.
OPENING_TURNS = 9


def _tokenizer(name: str = TOKENIZER) -> str:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their 4-word runs, by group: ``(doc_id, n_shingles, component_id)``."""
    return jaccard_join.link_similar(table(spark, folder, "documents"), n=4, percent=85)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because five or more documents hold them,
    and a digest of what stays: ``(doc_id, n_lines, n_dropped, kept_sha256)``."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text they
    decode to: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``."""
    ids = bpe.encode(table(spark, folder, "documents"), _tokenizer())
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents as token ids with an
    end token, cut where they are longer than ``capacity``. Null texts count as empty."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder(definition)
        for rows, texts in text_slices(batches):
            out = []
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.texts(texts), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, at // (4 * capacity), at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Where each piece of each document lies in as few training sequences as possible."""
    pieces = staged(token_pieces(docs, definition), "token-pieces")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens: ``(doc_id, piece, start,
    length, ids_crc32, sequence_id, offset)``."""
    return pack_documents(table(spark, folder, "documents"), _tokenizer())


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: ``(doc_id, held_out, score, predicted)``. A quarter
    of the labels is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    machine = toxicity.train(docs, labels.where(~_held_out(4, 2)))
    return _predictions(toxicity.score(docs.select("doc_id", "text"), machine), _held_out(4, 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document: ``(doc_id, held_out, score, predicted)``. Only good
    labels are used, and a fifth of all is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~_held_out(5, 0)).where("quality = 1"))
    return _predictions(quality.score(docs, model), _held_out(5, 0))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, by group:
    ``(vec_id, n_links, component_id, kept)``."""
    return embedding_dedup.link_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: ``(query_id, rank, vec_id, score)``."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents: ``(doc_id, line, last_line, family,
    probability, template_share, confirmed)``."""
    return licences.scan(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: ``(doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans)``. ``base_sha256`` digests the spans of these four kinds;
    ``spans`` also has the terms that disclose somebody."""
    found = personal_data.sanitise(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def documents_along_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens with their likes: ``(doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset)``."""
    return curve_packing.pack_along_curve(table(spark, folder, "documents"), _tokenizer(BYTE_TOKENIZER), 2048, END_OF_TEXT)


def branched(convs: DataFrame) -> DataFrame:
    """Conversations that branch off a common one: of every five ids, all open with turns
    of the first, and go on with their own. How many turns are taken over depends on the id."""
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENING_TURNS
    first = F.col("conv_id") - F.col("conv_id") % BRANCHES
    heads = (convs.where(F.col("conv_id") % BRANCHES == 0)
             .select(F.col("conv_id").alias("first"), F.slice("turns", 1, OPENING_TURNS - 1).alias("head")))
    own = convs.select("conv_id", first.alias("first"), opening.cast("int").alias("n"), "turns")
    none = F.array().cast("array<string>")
    return own.join(heads, "first", "left").select("conv_id", F.concat(
        F.slice(F.coalesce("head", none), F.lit(1), F.col("n")),
        F.slice("turns", F.col("n") + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """All openings of the branched conversations as a trie: ``(conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``."""
    convs = staged(conversation_trie.conversations(table(spark, folder, "conversations")), "conversations")
    return conversation_trie.shared_openings(branched(convs))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all vectors on the eight strongest components: ``(vec_id, component, n,
    deviation, whitened, explained, identity_error, exact_deviation)``. ``deviation`` is null
    where it exceeds a long; ``exact_deviation`` has more digits."""
    rows = whitening.whitened_components(table(spark, folder, "embeddings"), k=8)
    return rows.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
