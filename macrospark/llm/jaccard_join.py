"""Joins near-duplicate texts: all pairs whose sets of word n-grams are alike.

T-occurrence search: texts that are similar enough share at least T n-grams, so
a text's partners are those that occur at least T times in the inverted lists of
its n-grams. Three exact steps leave few texts to search:

1. Texts with equal sets form one class, and only one of a class goes on.
2. Of each text only the n-grams with the smallest hashes are looked at, a fixed
   share of its set. A partner must share a known part of these; a text that has
   fewer in common with all others together has no partner.
3. Of the rest all n-grams are counted. A text with too many of its own has no
   partner. The rarest others say which texts can meet at all: blocks.

Each block is searched by itself, large ones in parts of a bounded size. A few
texts are compared with all others first, which joins groups of copies at once. Then
only texts outside the largest group are looked up: DivideSkip merges their short
lists, and probes the long ones just for the candidates that this leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import connected_components, may_hold, membership_filter, staged, text_slices
from macrospark.llm.words import Words, mixed, split_words

#: Texts that are no more similar than asked share this much more of their sketches than nothing.
SLACK = 0.05
#: N-grams that one task searches, about; texts that are compared with all others first.
CHUNK, PIVOTS = 2_000_000, 8


def shingles(words: Words, n: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of n words; a shorter
    text has one, of all its words, and a text without words none."""
    h = words.hashes
    odd = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for i in range(n):
        runs += h[i:i + len(runs)] * odd[i]
    runs = mixed(runs)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        elif b > a:
            out.append(mixed((h[a:b] * odd[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(h[:0])
    return out


def sketch_share(percent: int) -> float:
    """Share of a set, by smallest hash, whose n-grams are counted first."""
    return 1 - percent / 100 + SLACK


def ngram_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, low, high, doc_hash, sketch)``: equal sets have equal (low, high)."""
    share = sketch_share(percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = shingles(split_words(texts), n)
            low = np.array([s.sum(dtype=np.uint64) for s in found], np.uint64)
            high = np.array([mixed(s).sum(dtype=np.uint64) for s in found], np.uint64)
            sketches = [s[:math.floor(share * len(s)) + 1].view(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array(low.view(np.int64)),
                 pa.array(high.view(np.int64)), pa.array(doc_hashes(rows).view(np.int64)),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "doc_hash", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sets, "doc_id long, n_shingles long, low long, high long, doc_hash long, sketch array<long>")


def doc_hashes(rows: pa.RecordBatch) -> np.ndarray:
    return mixed(rows.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def similar(size_a: int, size_b: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size_a + size_b - common)


# ------------------------------------------------------------ search in one chunk

class Groups:
    """Texts that are known to be linked, directly or by way of others."""

    def __init__(self, nodes: np.ndarray):
        _, first, node = np.unique(nodes, return_index=True, return_inverse=True)
        self.of = first[node]

    def join(self, a: int, others: np.ndarray) -> None:
        merged = np.unique(np.append(self.of[others], self.of[a]))
        if len(merged) > 1:
            self.of[np.isin(self.of, merged)] = merged[0]


def link_chunk(sets: list[np.ndarray], nodes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest index of a set that it is linked with, directly or
    by way of others. Sets of one node are known to be linked."""
    sizes = np.array([len(s) for s in sets])
    groups = Groups(nodes)
    grams, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    own = lambda i: where[bounds[i]:bounds[i + 1]]
    # The inverted lists: texts of each n-gram, ascending.
    lists = owner[np.argsort(where, kind="stable")]
    heads = np.concatenate([[0], np.cumsum(np.bincount(where, minlength=len(grams)))])

    def link(i: int, texts: np.ndarray, common: np.ndarray) -> None:
        groups.join(i, texts[similar(sizes[i], sizes[texts], common, percent)])

    # A few texts against all others: one scan each finds whole groups of copies.
    for k in range(PIVOTS):
        label, count = np.unique(groups.of, return_counts=True)
        largest = np.flatnonzero(groups.of == label[np.argmax(count)])
        if len(label) == 1 or k == len(largest):
            break
        pivot = int(largest[k])
        marked = np.zeros(len(grams), bool)
        marked[own(pivot)] = True
        link(pivot, np.arange(len(sets)), np.bincount(owner, weights=marked[where], minlength=len(sets)))
    label, count = np.unique(groups.of, return_counts=True)
    largest = label[np.argmax(count)]
    # A link between two groups has an end outside the largest one.
    for i in np.flatnonzero(groups.of != largest).tolist():
        needed = max(1, -(-percent * sizes[i] // 100))
        mine = own(i)
        mine = mine[np.argsort(heads[mine + 1] - heads[mine], kind="stable")]
        n_long = min(needed - 1, len(mine) - 1)
        short, long = mine[:len(mine) - n_long], mine[len(mine) - n_long:]
        # Sorting ascending runs merges them.
        merged = np.sort(np.concatenate([lists[heads[g]:heads[g + 1]] for g in short.tolist()]), kind="stable")
        texts, common = np.unique(merged, return_counts=True)
        fits = (common >= needed - n_long) & (groups.of[texts] != groups.of[i])
        texts, common = texts[fits], common[fits]
        for k, g in enumerate(long.tolist()):
            keep = common + (n_long - k) >= needed
            texts, common = texts[keep], common[keep]
            if not len(texts):
                break
            entries = lists[heads[g]:heads[g + 1]]
            at = np.minimum(np.searchsorted(entries, texts), len(entries) - 1)
            common = common + (entries[at] == texts)
        if len(texts):
            link(i, texts, common)
    return groups.of


def _link_group(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        grams = group["grams"].combine_chunks()
        ends = np.cumsum(pc.list_value_length(grams).to_numpy())
        sets = np.split(grams.flatten().to_numpy().view(np.uint64), ends[:-1])
        nodes = group["node"].to_numpy()
        links = np.unique(np.stack([nodes, nodes[link_chunk(sets, nodes, percent)]]), axis=1)
        return pa.table({"a": pa.array(links[0]), "b": pa.array(links[1])})
    return run


# --------------------------------------------------------------------- whole tables

def _shared(sets: DataFrame) -> DataFrame:
    """``(doc_id, shared)``: n-grams of each sketch that the sketches of other sets hold too."""
    grams = sets.select("doc_id", F.explode("sketch").alias("gram"))
    common = (sets.select("low", F.explode("sketch").alias("gram")).groupBy("gram")
              .agg(F.min("low").alias("a"), F.max("low").alias("b")).where("a <> b").select("gram"))
    return grams.join(common, "gram").groupBy("doc_id").agg(F.count("*").alias("shared"))


def least_shared(percent: int) -> float:
    """Share of a set that two similar sets have in common within their sketches, at least.

    For sizes 1 and r their overlap is at least t / (1 + t) * (1 + r). All of it but
    what lies outside the sketch that ends first is common to both sketches.
    """
    t = percent / 100
    return min(t / (1 + t) * (1 + r) - (1 - sketch_share(percent)) * max(1, r) for r in (t, 1, 1 / t))


def link_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Texts are linked when their sets of n-word runs have a Jaccard similarity of
    at least ``percent`` percent (60 or more); words are split at ASCII white space
    and compared without regard to the case of A-Z. ``component_id`` is the smallest
    doc_id that links lead to, the row's own included. Null and empty texts have no
    n-grams and link with nothing. Where different texts share a doc_id, one of
    them is compared; a row without doc_id gets no component.
    """
    sets = staged(ngram_sets(docs, n, percent), "ngram-sets")
    classes = staged(sets.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "low", "high")
                     .agg(F.min("doc_id").alias("doc_id")), "ngram-classes")
    least = F.greatest(F.lit(1), F.floor(least_shared(percent) * F.col("n_shingles")))
    hashes = sets.select("doc_id", "doc_hash").distinct()
    suspects = staged(classes.join(_shared(sets), "doc_id").where(F.col("shared") >= least)
                      .select("doc_id").distinct().join(hashes, "doc_id"), "ngram-suspects")
    links = _links(docs, suspects, classes, n, percent)
    labels = connected_components(links)
    component = (classes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .select("n_shingles", "low", "high", F.coalesce("component", "doc_id").alias("component_id")))
    return (sets.join(component, ["n_shingles", "low", "high"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _links(docs: DataFrame, suspects: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    bitmap = membership_filter(suspects, "doc_hash")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(held, doc_hashes(batch))))
            for rows, texts in text_slices([batch]):
                found = shingles(split_words(texts), n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in found], pa.int64()),
                     pa.array(np.array([s.sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "low", "grams"])

    found = docs.select("doc_id", "text").mapInArrow(full_sets, "doc_id long, n_shingles long, low long, grams array<long>")
    found = staged(found.join(suspects.select("doc_id"), "doc_id", "leftsemi")
                   .join(classes.select("doc_id", "n_shingles", "low"), ["doc_id", "n_shingles", "low"], "leftsemi")
                   .dropDuplicates(["doc_id"]), "suspect-sets")

    # Ordered by how many texts hold them, the first few n-grams of partners have one in common.
    grams = found.select("doc_id", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    keys = (grams.join(counts, "gram").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
            .join(found.select("doc_id", "n_shingles"), "doc_id")
            .withColumn("first", prefix - (F.col("n_shingles") - F.size("grams"))).where("first > 0")
            .select("doc_id", F.explode(F.slice("grams", 1, F.col("first").cast("int"))).alias("g"))
            .select("doc_id", "g.gram"))
    keys = staged(keys, "ngram-keys")
    near = keys.join(keys.groupBy("gram").agg(F.min("doc_id").alias("b")), "gram").select(F.col("doc_id").alias("a"), "b")
    blocks = connected_components(near).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "block")
    members = staged(found.join(blocks, "doc_id").select("doc_id", "block", "n_shingles", "grams"), "ngram-blocks")

    weights = members.groupBy("block").agg(F.sum("n_shingles").alias("weight"))
    dealt = members.join(weights, "block").withColumn("node", F.col("doc_id"))
    small = _search(dealt.where(F.col("weight") <= CHUNK), ["block"], percent)
    large = dealt.where(F.col("weight") > CHUNK).drop("block", "weight")
    return small if large.isEmpty() else small.unionByName(_links_in_large_blocks(large, keys, percent))


def _search(rows: DataFrame, task: list[str], percent: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of texts that are in one task."""
    return (rows.select(*task, "doc_id", "node", "grams").groupBy(*task)
            .applyInArrow(_link_group(percent), "a long, b long").where("a <> b"))


def _links_in_large_blocks(members: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Links of blocks that one task can't hold, from tasks of about ``CHUNK`` n-grams.

    First, texts are searched with those that have the same smallest key: copies mostly
    do, so this joins most groups. A text can then have links that are still unknown only if
    one of its keys is found in several groups. Such texts form new blocks, cut into parts,
    and every two parts are searched together, but for two parts of a block's largest group.
    """
    keys = keys.join(members.select("doc_id", "n_shingles"), "doc_id")
    near = keys.groupBy("doc_id", "n_shingles").agg(F.min("gram").alias("key"))
    weights = near.groupBy("key").agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("chunks"))
    near = near.join(weights, "key").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    # A few texts of a key with several chunks are in all of them, and join what these find.
    pivots = (near.where("chunks > 1").select("key", "chunks", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(PIVOTS))).alias("k"))
              .groupBy("key", "chunks", "k").agg(F.min_by("doc_id", F.xxhash64("doc_id", "k")).alias("doc_id"))
              .select("key", "doc_id", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")))
    near = near.select("key", "doc_id", "chunk").unionByName(pivots).distinct()
    first = staged(_search(near.join(members, "doc_id"), ["key", "chunk"], percent), "ngram-links")

    groups = connected_components(first).withColumnRenamed("node", "doc_id")
    placed = staged(keys.join(groups, "doc_id", "left")
                    .select("doc_id", "n_shingles", "gram", F.coalesce("component", "doc_id").alias("node")), "ngram-groups")
    open_keys = (placed.groupBy("gram").agg(F.min("doc_id").alias("b"), F.min("node").alias("low"), F.max("node").alias("high"))
                 .where("low < high").select("gram", "b"))
    rest = staged(placed.join(open_keys, "gram").select("doc_id", "n_shingles", "node", "b").distinct(), "ngram-rest")
    blocks = connected_components(rest.select(F.col("doc_id").alias("a"), "b"))
    rest = (rest.select("doc_id", "n_shingles", "node").distinct()
            .join(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "doc_id"))
    parts = lambda weight: F.ceil(weight / (CHUNK / 2)).cast("int")
    sizes = (rest.groupBy("block", "node").agg(F.sum("n_shingles").alias("weight"))
             .groupBy("block").agg(F.max_by("node", F.struct("weight", "node")).alias("largest"),
                                   F.max("weight").alias("most"), F.sum("weight").alias("weight"))
             .select("block", "largest", parts(F.col("most")).alias("inner"), parts(F.col("weight") - F.col("most")).alias("outer")))
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    is_inner = F.col("node") == F.col("largest")
    tasks = (rest.join(sizes, "block")
             .withColumn("part", F.when(is_inner, F.col("outer") + spread(F.col("inner"))).otherwise(spread(F.col("outer"))))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(is_inner, 0).otherwise(F.col("inner")))))
             .where("part <> other")
             .select("doc_id", "node", "block", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))
    return first.unionByName(_search(tasks.join(members.drop("node"), "doc_id"), ["block", "one", "two"], percent))
