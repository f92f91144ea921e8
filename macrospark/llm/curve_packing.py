"""Packs documents into training sequences so that like documents lie together.

Each document's tokens are hashed to a short vector, whose direction says what the text
is like. A Hilbert curve through the space of directions puts the documents in an order in
which neighbours are alike. The order is cut into ranges, which are packed independently:
documents follow each other along the curve and are cut where a sequence is full. What is
left at the end of a range goes to sequences whose lengths are powers of two, so no place
is padded.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrospark.llm.bpe import byte_letters
from macrospark.llm.common import staged, text_slices

#: Dimensions of a hashed vector, and bits of each that the curve tells apart.
DIMENSIONS, BITS = 4, 12
#: Tokens of a range, about.
RANGE_TOKENS = 8_000_000


# ------------------------------------------------------------------------ tokens

#: How byte-level tokenizers usually split a text into units before merging bytes.
_UNITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class Encoder:
    """Encodes texts to the ids that the ``tokenizers`` library gives them.

    Plain byte-level tokenizers whose merges make tokens in the order of their ids are read
    by ``tiktoken``, which takes half the time for the same ids; all others by the library.
    """

    def __init__(self, definition: str):
        steps = json.loads(definition)
        split, model = steps.get("pre_tokenizer") or {}, steps["model"]
        special = {token["content"]: token["id"] for token in steps.get("added_tokens", [])}
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and steps.get("normalizer") is None and model.get("type") == "BPE" and not model.get("ignore_merges")
                 and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"))
                 and not any(token.get(k) for token in steps.get("added_tokens", []) for k in ("lstrip", "rstrip", "single_word")))
        made = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model.get("merges", [])]
        if plain and len(made) + 256 == len(model["vocab"].keys() - special.keys()) and made == sorted(made):
            byte = {letter: value for value, letter in byte_letters().items()}
            ranks = {bytes(map(byte.get, token)): i for token, i in model["vocab"].items() if token not in special}
            known = tiktoken.Encoding("plain", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens=special)
            self.encode = lambda text: known.encode_to_numpy(text, allowed_special="all")
        else:
            library = Tokenizer.from_str(definition)
            library.no_padding()
            library.no_truncation()
            self.encode = lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(definition)


# ------------------------------------------------------------------------- curve

def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row: whole coordinates of ``bits`` bits.

    Skilling's method: undo the turns of the curve from the largest cells to the
    smallest, then read the coordinates' bits in turn.
    """
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit) & 1
    return key


@lru_cache(maxsize=1)
def _hashed(size: int) -> np.ndarray:
    """A random vector for each token. Later tokens of a vocabulary are rarer and say more."""
    weight = np.log1p(np.arange(size, dtype=np.float32))[:, None]
    return np.random.default_rng(7).choice(np.float32([-1, 1]), (size, DIMENSIONS)) * weight


def curve_keys(documents: list[np.ndarray], size: int) -> np.ndarray:
    """Where documents, given by their token ids, lie along the curve."""
    table = _hashed(size)
    v = np.array([table[ids].sum(0, dtype=np.float64) for ids in documents]).reshape(-1, DIMENSIONS)
    v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.minimum((v + 1) * 2 ** (BITS - 1), 2**BITS - 1), BITS)


# ----------------------------------------------------------------------- packing

def _parts(documents: Iterable[tuple], sizes: Iterator[int]) -> Iterator[tuple]:
    """(sequence, offset, document, start, ids, total): the documents one after the other,
    cut into sequences of the given sizes. A document is (document, start, ids, total)."""
    sequence, offset, size = 0, 0, next(sizes)
    for doc, start, ids, total in documents:
        at = 0
        while at < len(ids):
            if offset == size:
                sequence, offset, size = sequence + 1, 0, next(sizes)
            part = ids[at:at + size - offset]
            yield sequence, offset, doc, start + at, part, total
            at, offset = at + len(part), offset + len(part)


def powers(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def sequences(documents: Iterable[tuple[int, np.ndarray]], capacity: int) -> Iterator[tuple]:
    """``_parts`` of a whole range: full sequences, then some whose lengths are powers of two."""
    waiting: list[tuple] = []
    for part in _parts(((doc, 0, ids, len(ids)) for doc, ids in documents), iter(lambda: capacity, None)):
        if waiting and part[0] != waiting[0][0]:
            yield from waiting
            waiting = []
        waiting.append(part)
    if waiting:
        first = waiting[0][0]
        rest = powers(sum(len(p[4]) for p in waiting))
        for part in _parts((p[2:] for p in waiting), iter(rest)):
            yield (first + part[0], *part[1:])


def pack_along_curve(docs: DataFrame, definition: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``: a row for each
    piece of each document.

    ``definition`` is a tokenizer's JSON; each document ends with the token ``end``. Null texts
    count as empty, and rows that repeat a doc_id are packed like any others.
    """
    size = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    kind = np.dtype("<u2" if max(size, end + 1) <= 2**16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition)
        for rows, texts in text_slices(batches):
            ids = [known.encode(t.decode("utf-8", "replace")) for t in texts]
            packed = [np.append(x, np.uint32(end)).astype(kind).tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(curve_keys(ids, size)), pa.array([len(x) + 1 for x in ids], pa.int64()),
                 pa.array(packed, pa.binary())], ["doc_id", "place", "n", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    encoded = staged(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, place long, n long, ids binary"),
                     "curve-documents")
    tokens = encoded.agg(F.sum("n").alias("n")).first().n or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        documents = ((doc, np.frombuffer(ids, kind)) for b in batches
                     for doc, ids in zip(b.column("doc_id").to_pylist(), b.column("ids"), strict=True)
                     for ids in [ids.as_buffer()])
        for sequence, offset, doc, start, ids, total in sequences(documents, capacity):
            out.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4")), total, first + sequence, offset))
            if len(out) == 50_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)

    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([("doc_id", pa.int64() if doc_id == "bigint" else pa.int32() if doc_id == "int" else pa.string()),
                        *((name, pa.int64()) for name in names)])
    # Copies lie at one place of the curve, so the order goes on by a hash of the doc_id.
    tie = F.xxhash64("doc_id")
    return (encoded.withColumn("tie", tie).repartitionByRange(tokens // RANGE_TOKENS + 1, "place", "tie")
            .sortWithinPartitions("place", "tie").select("doc_id", "ids")
            .mapInArrow(pack, f"doc_id {doc_id}, " + ", ".join(f"`{name}` long" for name in names)))
