"""Finds and removes personal data, and the words that give it away.

Addresses, numbers and the like have a form of their own and are matched by it.
Other words have none but still disclose somebody: those that hardly occur except
beside one person's data. Co-occurrence in the whole corpus measures this. A term
discloses an entity if, of the texts that hold the term, a large share has it beside
that entity, in contexts that differ. How much they differ is an entropy, so that
copies of one passage, however many, do not turn its ordinary words into such terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import may_hold, membership_filter, staged, text_slices
from macrospark.llm.words import Words, split_words

KINDS = ["email", "ip", "card", "phone", "term"]
#: Words on each side of an entity that count as beside it.
BESIDE = 4
#: A term is taken out if this share of its texts has it beside one entity, in
#: contexts as varied as this many equally frequent ones.
DISCLOSURE, CONTEXTS = 0.5, 3.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits that failed from its start; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_MARKS = np.zeros(256, bool)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_BREAKS = np.zeros(256, bool)
_BREAKS[[0x20, *range(0x09, 0x0E)]] = True

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, 0, end
        at = text.find("@", max(end, at + 1))


def find(text: str) -> list[Span]:
    """Spans of personal data with a form of its own, by start and kind; of each kind
    leftmost ones that do not overlap. Ends are exclusive."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def bare_words(texts: list[bytes]) -> Words:
    """The words of UTF-8 texts without the marks at their ends; those within a word stay."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8).copy()
    mark = _MARKS[raw]
    # Quotes, dashes and dots beyond ASCII: U+2010 to U+203F, and those of U+00A1 to U+00BF.
    at = np.flatnonzero(raw == 0xE2)
    at = at[(raw[np.minimum(at + 1, len(raw) - 1)] == 0x80) & (raw[np.minimum(at + 2, len(raw) - 1)] >= 0x90)]
    mark[at] = mark[at + 1] = mark[at + 2] = True
    at = np.flatnonzero(raw == 0xC2)
    at = at[np.isin(raw[np.minimum(at + 1, len(raw) - 1)], [0xA1, 0xAB, 0xBB, 0xBF])]
    mark[at] = mark[at + 1] = True
    change = np.flatnonzero(mark[1:] != mark[:-1]) + 1
    starts, ends = change[0::2], change[1::2]
    outer = _BREAKS[raw[starts - 1]] | _BREAKS[raw[ends]]
    step = np.zeros(len(raw), np.int8)
    step[starts[outer]] = 1
    step[ends[outer]] = -1
    raw[np.cumsum(step, dtype=np.int8) > 0] = 0x20
    data = raw[1:].tobytes()
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)]).tolist()
    return split_words([data[a:b - 1] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``(text_hash, terms)``: for each text the places of the terms that disclose an
    entity, as (start, end) in code points."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out = []
            for text_hash, raw in zip(rows.column("text_hash").to_pylist(), texts, strict=True):
                text = raw.decode("utf-8", "replace")
                for start, _, end in find(text):
                    entity = xxhash.xxh3_64_intdigest(text[start:end]) >> 1
                    # A few hundred letters hold the words next to it.
                    left = text[max(0, start - 200):start].rpartition("\n")[2]
                    right = text[end:end + 200].partition("\n")[0]
                    found = bare_words([left.encode(), right.encode()])
                    middle = int(found.first[1])
                    words = found.hashes[max(0, middle - BESIDE):middle + BESIDE]
                    for i, h in enumerate(words):
                        others = np.delete(words, i)
                        # The least hash names the context: passages with most words in common share it.
                        out.append((text_hash, entity, int(h.view(np.int64)), int(others.min() >> np.uint64(1)) if len(others) else 0))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["text_hash", "entity", "term", "context"])

    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_hash"))
    beside = staged(texts.mapInArrow(contexts, "text_hash long, entity long, term long, context long").distinct(), "contexts")
    each = beside.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    varied = (each.groupBy("entity", "term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
              .where(F.exp(F.log("n") - F.col("nlogn") / F.col("n")) >= CONTEXTS - 1e-9))
    # Words that are beside many entities can't disclose one, however often they occur elsewhere.
    anywhere = beside.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("texts"))
    terms = staged(varied.join(beside.select("entity", "term", "text_hash").distinct(), ["entity", "term"])
                   .groupBy("entity", "term").agg(F.count("*").alias("texts_beside"))
                   .groupBy("term").agg(F.max("texts_beside").alias("texts_beside"))
                   .join(anywhere, "term").where(F.col("texts_beside") >= DISCLOSURE * F.col("texts"))
                   .select("term", "texts_beside"), "terms")
    empty = "text_hash long, terms array<struct<start:int,end:int>>"
    if terms.isEmpty():
        return docs.sparkSession.createDataFrame([], empty)
    bitmap = membership_filter(terms, "term")

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(bitmap, np.uint8)
        for rows, texts in text_slices(batches):
            words = bare_words(texts)
            hits = np.flatnonzero(may_hold(held, words.hashes))
            of = np.searchsorted(words.first, hits, side="right") - 1
            # Code points before each byte: all bytes but those that continue one.
            data = b"\n".join(texts) + b"\n"
            points = np.cumsum(np.append(0, (np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
            base = points[words.text_starts[of]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("text_hash").take(pa.array(of)), pa.array(words.hashes[hits].view(np.int64)),
                 pa.array((points[words.starts[hits]] - base).astype(np.int32)),
                 pa.array((points[words.ends[hits]] - base).astype(np.int32))], ["text_hash", "term", "start", "end"])

    found = staged(texts.mapInArrow(mentions, "text_hash long, term long, start int, end int").distinct(), "mentions")
    known = (found.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("texts"))
             .join(terms, "term").where(F.col("texts_beside") >= DISCLOSURE * F.col("texts")).select("term"))
    return staged(found.join(known, "term").groupBy("text_hash")
                  .agg(F.collect_set(F.struct("start", "end")).alias("terms")), "term-places")


def _covered(spans: list[Span]) -> Iterator[Span]:
    """Spans united where they overlap; the first names the kind."""
    last: Span | None = None
    for span in spans:
        if last and span[0] < last[2]:
            last = (last[0], last[1], max(last[2], span[2]))
            continue
        if last:
            yield last
        last = span
    if last:
        yield last


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` sanitised and a new last column ``spans``, an array of
    (kind, start, end) by start and kind, in code points of the old text.

    Each span becomes its kind in brackets; overlapping ones become one. ``docs`` needs
    the column text and no column spans. Null texts stay null and have no spans.
    """
    names = docs.columns
    places = disclosing_terms(docs)
    joined = (docs.withColumn("_hash", F.xxhash64("text"))
              .join(places.withColumnRenamed("text_hash", "_hash").withColumnRenamed("terms", "_terms"), "_hash", "left")
              .select(*names, "_terms"))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            new, found = [], []
            valid = rows.column("text").is_valid().to_pylist()
            for raw, ok, terms in zip(texts, valid, rows.column("_terms").to_pylist(), strict=True):
                text = raw.decode("utf-8", "replace")
                spans = find(text)
                if terms:
                    taken = list(_covered(spans))
                    spans = sorted(spans + [(t["start"], 4, t["end"]) for t in terms
                                            if not any(a < t["end"] and t["start"] < b for a, _, b in taken)])
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
                parts, at = [], 0
                for a, k, b in _covered(spans):
                    parts += [text[at:a], f"[{KINDS[k]}]"]
                    at = b
                new.append("".join([*parts, text[at:]]) if ok else None)
            columns = [pa.array(new, pa.string()) if c == "text" else rows.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(kind))], [*names, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(run, f"{fields}, spans array<struct<kind:string,start:int,end:int>>")
