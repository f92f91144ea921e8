"""Byte-pair encoding of whole corpora to packed token ids, and back.

Texts are encoded exactly as the ``tokenizers`` library encodes them. No token
spans ASCII white space, so a text is the concatenation of its words, and each
distinct word is encoded once per task. A run without white space can be as long
as a text; one of over ``LONG_RUN`` characters is cut into halves, again and
again, whose pieces are encoded as rows of their own on all executors. Two
neighbours are then joined by re-encoding a growing window around the cut until
its first and last token agree with what both sides had there: a sequence of
byte-pair tokens is the encoding of its text exactly if each adjacent pair of
tokens is, so nothing outside an agreeing window can change.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrospark.llm.common import staged, text_slices
from macrospark.llm.words import split_words

#: Characters without white space from which a run is encoded in pieces, and of each piece.
LONG_RUN, PIECE = 16_384, 4_096
#: Distinct words whose ids a task remembers; it starts anew beyond that.
REMEMBERED = 400_000

#: The split pattern of tokenizers for which plain words take the short way below.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Printable ASCII and the Latin-1 letters; these are their own NFC and lower-case letter by letter.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once where the job is written and sent along."""
    return Path(path).read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to ids as bytes: little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.short_way = (steps[0].get("pattern") == {"Regex": _WORD_SPLIT}
                          and "Lowercase" in json.dumps(spec.get("normalizer")))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.has_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)").search
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        spec["model"]["end_of_word_suffix"] = None
        self.inner_spec = spec
        self.known: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @property
    def inner(self):
        """The model for text that goes on behind its last letter."""
        if isinstance(self.inner_spec, dict):
            self.inner_spec = Tokenizer.from_str(json.dumps(self.inner_spec)).model
        return self.inner_spec

    def part(self, part: str) -> bytes:
        """Ids of one unit of the split pattern."""
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = packed([t.id for t in self.model.tokenize(letters)])
        return ids

    def word(self, word: str) -> bytes:
        """Ids of text without white space."""
        if self.short_way:
            if word.isascii() and word.isalpha():
                return self.part(word.lower())
            if _PLAIN.fullmatch(word) and not self.has_special(word):
                return b"".join(map(self.part, _PARTS.findall(word.lower())))
        return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def texts(self, texts: list[bytes]) -> list[bytes]:
        words = split_words(texts, fold_case=False)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known, self.parts = {}, {}
        known, found = self.known, []
        for h, i in zip(distinct.tolist(), first.tolist(), strict=True):
            ids = known.get(h)
            if ids is None:
                ids = known[h] = self.word(words.data[words.starts[i]:words.ends[i]].decode("utf-8", "replace"))
            found.append(ids)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), "<u4")
        n = size[which]
        ends = np.cumsum(n)
        shift = (np.cumsum(size) - size)[which] - (ends - n)
        ids = pool[np.repeat(shift, n) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        cut = np.concatenate([[0], ends])[words.first] * 4
        return [ids[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(definition)


def encode(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, decoded)``: each text's ids, packed as little-endian unsigned
    32-bit integers, and the text that the ids decode to.

    One row per input row, repeated keys included. A null text counts as empty and
    has no ids. Ids of a row with a long unsplit run equal those of any other way.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long_run = F.coalesce(F.col("text").rlike(rf"[^\x20\x09-\x0D]{{{LONG_RUN}}}"), F.lit(False))
    schema = f"key {dict(rows.dtypes)['key']}, ids binary, decoded string"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, dec = encoder(definition), decoder(definition)
        for rows, texts in text_slices(batches):
            ids = enc.texts(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(ids, pa.binary()), pa.array([dec.text(x) for x in ids], pa.string())],
                ["key", "ids", "decoded"])

    return (rows.where(~long_run).mapInArrow(whole, schema)
            .unionByName(_encode_in_pieces(rows.where(long_run), definition, schema))
            .withColumnRenamed("key", key))


# ------------------------------------------------------------- long unsplit runs

def halves(text: str, size: int = PIECE) -> list[str]:
    """The text cut in the middle again and again, down to ``size`` characters."""
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], size) + halves(text[middle:], size)


def letters_of(enc: Encoder, run: str) -> list[tuple[str, bool]]:
    """The units of text without white space, as the model's letters; true marks a
    special token, which is its own unit."""
    out: list[tuple[str, bool]] = []
    special = re.compile("(" + "|".join(map(re.escape, enc.special)) + ")") if enc.special else re.compile("(?!)()")
    for i, stretch in enumerate(special.split(run)):
        if i % 2:
            out.append((stretch, True))
        elif stretch:
            normal = enc.tokenizer.normalizer.normalize_str(stretch) if enc.tokenizer.normalizer else stretch
            out += [(unit, False) for unit, _ in enc.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
    return out


def piece_ids(enc: Encoder, letters: str, last: bool) -> list[int]:
    return [t.id for t in (enc.model if last else enc.inner).tokenize(letters)]


def join_ids(enc: Encoder, left: list[int], right: list[int], last: bool) -> list[int]:
    """The encoding of two neighbouring pieces' text from the pieces' encodings."""
    size = 4
    while True:
        a, b = left[-size:], right[:size]
        ends = last and len(b) == len(right)
        text = "".join(map(enc.model.id_to_token, a + b))
        text = text.removesuffix(enc.suffix) if ends and enc.suffix else text
        window = piece_ids(enc, text, ends)
        if ((len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1])
                and len(window) > 1 or len(a) + len(b) == len(left) + len(right)):
            return left[:len(left) - len(a)] + window + right[len(b):]
        size *= 2


def join_tree(enc: Encoder, pieces: list[list[int]], last: bool = True) -> list[int]:
    """Joins the pieces pairwise, halves first."""
    while len(pieces) > 1:
        pairs = [join_ids(enc, pieces[i], pieces[i + 1], last and i + 2 == len(pieces))
                 for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pieces) - len(pieces) % 2:]
    return pieces[0]


def _encode_in_pieces(rows: DataFrame, definition: str, schema: str) -> DataFrame:
    """Encodes texts with long unsplit runs: their pieces are rows, dealt to all tasks."""
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "long-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition)
        for part, texts in text_slices(batches):
            out = []
            for row, text in zip(part.column("row").to_pylist(), texts, strict=True):
                unit = 0
                short: list[bytes] = []

                def flush() -> None:
                    nonlocal unit
                    if short:
                        out.append((row, unit, 0, True, None, b"".join(short)))
                        short.clear()
                        unit += 1

                for run in text.decode("utf-8", "replace").encode().split():
                    if len(run) < PIECE:
                        short.append(enc.word(run.decode()))
                        continue
                    for letters, special in letters_of(enc, run.decode()):
                        if special:
                            short.append(packed([enc.tokenizer.token_to_id(letters)]))
                        elif len(letters) <= PIECE:
                            short.append(packed(piece_ids(enc, letters, True)))
                        else:
                            flush()
                            pieces = halves(letters)
                            out += [(row, unit, i, i + 1 == len(pieces), x, None) for i, x in enumerate(pieces)]
                            unit += 1
                flush()
            names = ["row", "unit", "piece", "last", "letters", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.binary()]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition)
        for b in batches:
            ids = [done if letters is None else packed(piece_ids(enc, letters, last))
                   for letters, last, done in zip(*(b.column(c).to_pylist() for c in ("letters", "last", "ids")),
                                                  strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), b.column("unit"), b.column("piece"), pa.array(ids, pa.binary())],
                ["row", "unit", "piece", "ids"])

    def join_row(group: pa.Table) -> pa.Table:
        enc, dec = encoder(definition), decoder(definition)
        units: dict[int, list[list[int]]] = {}
        for r in group.sort_by([("unit", "ascending"), ("piece", "ascending")]).to_pylist():
            units.setdefault(r["unit"], []).append(np.frombuffer(r["ids"], "<u4").tolist())
        ids = packed([t for pieces in units.values() for t in join_tree(enc, pieces)])
        return pa.table({"row": group["row"][:1], "ids": pa.array([ids], pa.binary()),
                         "decoded": pa.array([dec.text(ids)], pa.string())})

    pieces = (rows.select("row", "text")
              .mapInArrow(cut, "row long, unit int, piece int, last boolean, letters string, ids binary")
              .repartition("row", "unit", "piece")
              .mapInArrow(encode_pieces, "row long, unit int, piece int, ids binary"))
    joined = pieces.groupBy("row").applyInArrow(join_row, "row long, ids binary, decoded string")
    return rows.select("key", "row").join(joined, "row").select("key", "ids", "decoded")


# ------------------------------------------------------------------------ decoding

class Decoder:
    """Turns packed ids back into text, special tokens included."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.plain = json.loads(definition).get("decoder") is None
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token

    def text(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4").tolist()
        if self.plain:  # without a decoder of its own, the library sets a space between tokens
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def decoder(definition: str) -> Decoder:
    """One decoder for all tasks that a worker process runs."""
    return Decoder(definition)
