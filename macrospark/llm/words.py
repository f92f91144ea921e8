"""Words of many texts at once, as 64-bit hashes, without an object per word."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19
#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 64


def _codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_EXACT, _FOLDED = _codes(False), _codes(True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 2**64), _SEGMENT)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of the texts joined in ``data``: where each lies, its hash, and for
    each text the index of its first word (one more entry than texts)."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def split_words(texts: list[bytes], fold_case: bool = True) -> Words:
    """Splits UTF-8 texts at ASCII white space and hashes each word; with
    ``fold_case``, A-Z counts as a-z. Time and memory are linear in the bytes."""
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    white = _WHITE[raw]
    change = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        change = np.concatenate([[0], change])
    starts, ends = change[0::2], change[1::2]
    codes = _FOLDED if fold_case else _EXACT
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        n = int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if n <= _SEGMENT else (_powers(_BASE, n), _DOWN)
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(codes[raw[low:low + n]] * up[:n], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    hashes = mixed(hashes)
    # Long words may differ and yet have one polynomial hash, whatever its base.
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[i]:ends[i]]
        hashes[i] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)
