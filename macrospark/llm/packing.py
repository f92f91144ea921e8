"""Packs token sequences into as few fixed-size training sequences as it can.

How well sequences can be filled depends only on how many pieces there are of
each length, and there are at most as many lengths as tokens in a sequence. So
the search for good fillings runs on that small table, however large the corpus
is, and its plan is then dealt out to the pieces by their rank within a length.

The plan is found by bin completion: the longest piece left is completed with an
undominated filling (one that no other filling could replace without loss), as
many times as the pieces allow. Best-fit decreasing gives the first incumbent.
Branch and bound then follows fillings in order of their waste, and leaves a
branch once its waste rules out fewer sequences than the incumbent has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A filling: how many sequences get it, and (length, pieces of it in each sequence).
Filling = tuple[int, list[tuple[int, int]]]


def _take(counts: np.ndarray, items: list[tuple[int, int]]) -> int:
    """How often the filling can be repeated with the pieces left; takes them."""
    times = min(int(counts[length]) // n for length, n in items)
    for length, n in items:
        counts[length] -= times * n
    return times


def _best_below(counts: np.ndarray) -> np.ndarray:
    """For each gap the longest available length that fits it (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _greedy(counts: np.ndarray, gap: int, items: dict[int, int]) -> dict[int, int]:
    """Fills the gap with the longest piece that fits, again and again."""
    items = dict(items)
    below = _best_below(counts)
    at = gap
    while gap and (at := int(below[min(gap, at)])):
        n = min(int(counts[at]) - items.get(at, 0), gap // at)
        if n > 0:
            items[at] = items.get(at, 0) + n
            gap -= n * at
        at -= 1
    return items


def completions(counts: np.ndarray, capacity: int, width: int) -> list[list[tuple[int, int]]]:
    """Undominated fillings around the longest piece left, least waste first.

    Considers every first companion a with the best second one b for it. Of two
    such pairs, one that is at least as long in both places dominates the other.
    What then is still free goes to the longest pieces that fit.
    """
    longest = int(np.flatnonzero(counts)[-1])
    own = counts.copy()
    own[longest] -= 1
    gap = capacity - longest
    below = _best_below(own[:gap + 1])
    a = np.flatnonzero(own[:gap + 1] > 0)[::-1]
    if not len(a):
        return [[(longest, 1)]]
    b = below[np.minimum(gap - a, a)]
    b = np.where((b == a) & (own[a] < 2), below[np.maximum(np.minimum(gap - a, a) - 1, 0)], b)
    undominated = b > np.concatenate([[-1], np.maximum.accumulate(b)[:-1]])
    a, b = a[undominated], b[undominated]
    order = np.argsort(gap - a - b, kind="stable")[:width]
    out = []
    for x, y in zip(a[order].tolist(), b[order].tolist(), strict=True):
        items = {longest: 1}
        for length in (x, y):
            if length:
                items[length] = items.get(length, 0) + 1
        out.append(sorted(_greedy(counts, capacity - longest - x - y, items).items(), reverse=True))
    return sorted(out, key=lambda items: capacity - sum(length * n for length, n in items))


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[Filling]:
    """The longest piece left, completed with the longest that fit."""
    counts, plan = counts.copy(), []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        items = list(_greedy(counts, capacity - longest, {longest: 1}).items())
        plan.append((_take(counts, items), items))
    return plan


def plan_fillings(counts: np.ndarray, capacity: int, width: int = 4, steps: int = 8_000) -> list[Filling]:
    """Fillings that together use every piece; ``counts[n]``: pieces of length n.

    ``width`` fillings are tried at each step, in at most ``steps`` steps: packing
    is NP-hard, so the search may end with a plan that is not proven best. Every
    plan holds all pieces.
    """
    total = int((counts * np.arange(len(counts))).sum())
    large = int(counts[capacity // 2 + 1:].sum())  # no two of these share a sequence
    bound = max(-(-total // capacity), large)
    best = best_fit_decreasing(counts, capacity)
    incumbent = sum(times for times, _ in best)
    stack = [(counts.copy(), None, 0)]
    while stack and incumbent > bound and steps > 0:
        counts, plan, waste = stack.pop()
        steps -= 1
        # Waste so far plus all that is left, in whole sequences, can't beat the incumbent.
        if -(-(total + waste) // capacity) >= incumbent:
            continue
        if not counts.any():
            best = []
            while plan:
                plan, times, items = plan
                best.append((times, items))
            incumbent = sum(times for times, _ in best)
            continue
        options = []
        for items in completions(counts, capacity, width):
            left = counts.copy()
            times = _take(left, items)
            lost = times * (capacity - sum(length * k for length, k in items))
            options.append((left, (plan, times, items), waste + lost))
        stack += options[::-1]
    return best


@dataclass
class Slots:
    """For each length, where its pieces go: ranks from ``start`` on fill places of
    ``per`` pieces a sequence, from sequence ``sequence`` and offset ``offset`` on."""

    length: np.ndarray
    start: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[Filling]) -> Slots:
        rows, given, sequence = [], {}, 0
        for times, items in plan:
            offset = 0
            for length, n in items:
                rows.append((length, given.get(length, 0), n, sequence, offset))
                given[length] = given.get(length, 0) + times * n
                offset += length * n
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        span = int(max(self.start.max(initial=0), rank.max(initial=0))) + 1
        at = np.searchsorted(self.length * span + self.start, length * span + rank, side="right") - 1
        n = rank - self.start[at]
        return self.sequence[at] + n // self.per[at], self.offset[at] + n % self.per[at] * length


def pack(pieces: DataFrame, keys: list[str], capacity: int, length: str = "length",
         rows_a_group: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in the packed sequences.

    ``keys`` tell the rows apart; rows alike in them and in length are
    interchangeable. Lengths lie between 1 and ``capacity``. ``pieces`` is read
    three times, so pass a stored table. An empty table stays empty. A length that
    very many pieces have is ranked in groups of about ``rows_a_group`` rows.
    """
    per_length = pieces.groupBy(length).agg(F.count("*").alias("n")).collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_length:
        counts[row[length]] = row.n
    slots = Slots.of(plan_fillings(counts, capacity))

    groups = int(counts.max(initial=0)) // rows_a_group + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy(length, "_group").agg(F.count("*").alias("_n"))
    before = sizes.select(length, "_group", (F.sum("_n").over(
        Window.partitionBy(length).orderBy("_group")) - F.col("_n")).alias("_before"))
    ranked = (dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_group").orderBy(*keys)) - 1)
              .join(before, [length, "_group"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank")))

    def place(batches):
        for b in batches:
            sequence, offset = slots.place(b.column(length).to_numpy(zero_copy_only=False).astype(np.int64),
                                           b.column("_rank").to_numpy(zero_copy_only=False).astype(np.int64))
            kept = [c for c in b.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
