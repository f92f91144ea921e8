"""Finds the openings that conversations share, as a trie of their turns.

Each turn is known by a digest of its role and text, so a conversation is a short row of
digests, its path. Paths are sorted and cut into ranges, which may end anywhere, even among
like paths. A range's turns are numbered by their order, and its paths go into a ternary
search tree, the middle one first, which keeps the tree balanced. Nodes along the first and
the last path of a range may lie in other ranges too; what the ranges know about them is
merged at the end. All other nodes are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import staged

#: Turns of a range, about. A longer conversation is a range of its own.
RANGE_TURNS = 200_000
#: Bytes of a turn in a path: its digest, then the length of its text.
DIGEST, SIZE = 16, 4
TURN = DIGEST + SIZE


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the digests of each conversation's turns, in hexadecimal.

    Takes ``(conv_id, turn, role, text)``. A null turn number comes first, and turns with
    equal numbers are ordered by their digests; repeated rows are turns like any others. A null role or
    text counts as empty. Rows without conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    key = F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.lower(F.hex(F.octet_length(text))), 2 * SIZE, "0"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", key.alias("key")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))


class Tree:
    """A ternary search tree: nodes with the same parent form a binary tree by turn number.

    Node 0 is the root, 0 as a link means none, and parents stand before their children.
    """

    def __init__(self) -> None:
        self.turn, self.parent = [-1], [-1]
        self.lower, self.higher, self.child = [0], [0], [0]

    def insert(self, turns: list[int]) -> int:
        """Adds a path and returns the node at its end."""
        at = 0
        for turn in turns:
            parent, links, at = at, self.child, at
            while node := links[at]:
                at = node
                if turn == self.turn[node]:
                    break
                links = self.lower if turn < self.turn[node] else self.higher
            else:
                links[at] = at = len(self.turn)
                self.turn.append(turn)
                self.parent.append(parent)
                for link in (self.lower, self.higher, self.child):
                    link.append(0)
        return at

    def up(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        out = []
        while node >= 0:
            out.append(node)
            node = self.parent[node]
        return out[::-1]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(middle + 1, high), (low, middle)]


NODES = pa.schema([
    ("range", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends_sha256", pa.string()),
    # Only for nodes that may lie in other ranges too, but for parent_key, which their children have as well.
    ("key", pa.binary()), ("parent_key", pa.binary()), ("on_first", pa.bool_()), ("on_last", pa.bool_()),
    ("is_last", pa.bool_()), ("bytes", pa.int64()), ("bytes_to_here", pa.int64()), ("ends", pa.list_(pa.int64()))])


def range_nodes(number: int, paths: list[bytes], members: list[list[int]]) -> pa.RecordBatch:
    """The nodes of one range, given its different paths in order and who has each."""
    turns, numbered = np.unique(np.frombuffer(b"".join(paths), f"S{TURN}"), return_inverse=True)
    numbered, stops = numbered.tolist(), np.cumsum([len(p) // TURN for p in paths]).tolist()
    tree, end = Tree(), [0] * len(paths)
    for i in middle_first(len(paths)):
        end[i] = tree.insert(numbered[stops[i] - len(paths[i]) // TURN:stops[i]])

    n = len(tree.turn)
    sizes = np.frombuffer(turns.tobytes(), np.dtype([("digest", f"V{DIGEST}"), ("size", ">u4")]))["size"].astype(np.int64)
    size = np.append(sizes, 0)[tree.turn].tolist()  # the root's turn is -1: nothing
    convs, children, leaves, saved, depth = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    first = [2**63 - 1] * n
    ends: dict[int, list[int]] = dict(zip(end, members, strict=True))
    for node, ids in ends.items():
        convs[node], first[node] = len(ids), min(ids)
    for node in range(n - 1, -1, -1):
        leaves[node] += not children[node]
        saved[node] += (convs[node] - 1) * size[node]
        parent = tree.parent[node]
        if parent >= 0:
            convs[parent] += convs[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            first[parent] = min(first[parent], first[node])
    for node in range(1, n):
        depth[node] = depth[tree.parent[node]] + 1

    keys: dict[int, bytes] = {}
    to_here: dict[int, int] = {}
    on_first, on_last = tree.up(end[0]), tree.up(end[-1])
    for path, nodes in ((paths[0], on_first), (paths[-1], on_last)):
        digest, total = hashlib.sha256(), 0
        for i, node in enumerate(nodes):
            digest.update(path[(i - 1) * TURN:i * TURN] if i else b"")
            total += size[node]
            keys[node], to_here[node] = digest.digest(), total
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    nobody, on_first, on_last = sha([]), set(on_first), set(on_last)
    edge = lambda values: [values(node) if node in keys else None for node in range(n)]
    parents = tree.parent
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([
        [number] * n, first, depth, [first[p] if p >= 0 else None for p in parents], convs, children, leaves, saved,
        [None if i in keys else sha(ends[i]) if i in ends else nobody for i in range(n)],
        edge(keys.get), [keys.get(p) for p in parents], edge(on_first.__contains__), edge(on_last.__contains__),
        edge(lambda node: node == end[-1]), edge(size.__getitem__), edge(to_here.get), edge(ends.get),
    ], NODES.types, strict=True)], schema=NODES)


def ranges(rows: Iterable[tuple[int, bytes]], size: int) -> Iterator[tuple[list[bytes], list[list[int]]]]:
    """Cuts sorted ``(conv_id, path)`` into stretches of about ``size`` turns: different
    paths, and who has each."""
    paths: list[bytes] = []
    members: list[list[int]] = []
    held = 0
    for conv, path in rows:
        cost = len(path) // TURN + 1
        if held and held + cost > size:
            yield paths, members
            paths, members, held = [], [], 0
        held += cost
        if paths and paths[-1] == path:
            members[-1].append(conv)
        else:
            paths.append(path)
            members.append([conv])
    if paths:
        yield paths, members


def _merged(nodes: DataFrame) -> DataFrame:
    """One row for each node that may lie in several ranges.

    What ranges say about such a node adds up, but for what two neighbouring ranges have in
    common: the nodes down to where the last path of one and the first of the next part.
    """
    edge = nodes.where("key is not null")
    spans = edge.groupBy("key").agg(F.min("range").alias("from_range"), F.max("range").alias("to_range"))
    edge = edge.join(spans, "key")
    met = F.expr("on_first and from_range < range")
    common = edge.groupBy("range").agg(
        F.max(F.when(met, F.col("depth"))).alias("met_depth"), F.max(F.when(met, F.col("bytes_to_here"))).alias("met_bytes"),
        F.max(F.expr("is_last and to_range > range")).alias("goes_on"))
    one_if = lambda condition: f"if(coalesce({condition}, false), 1, 0)"
    return (edge.join(common, "range").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"),
        F.expr(f"sum(n_children - {one_if('on_first and depth < met_depth')})").alias("n_children"),
        F.expr(f"sum(n_leaves - {one_if('on_last and goes_on')})").alias("n_leaves"),
        F.expr("sum(saved_tokens + if(coalesce(on_first and depth <= met_depth, false), met_bytes - bytes_to_here + bytes, 0))")
        .alias("saved_tokens")))


def _ends(nodes: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of the conversations that end at nodes of several ranges. A
    digest is made in one go, from a sorted stream that is never held as a whole."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
        key = digest = None
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            for following, conv in zip(keys, ids, strict=True):
                if following == key:
                    digest.update(b",%d" % conv)
                    continue
                if digest:
                    yield one()
                key, digest = following, hashlib.sha256(b"%d" % conv)
        if digest:
            yield one()

    rows = nodes.where("ends is not null").select("key", F.explode("ends").alias("conv_id"))
    return rows.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digests, "key binary, ends_sha256 string")


def shared_openings(convs: DataFrame) -> DataFrame:
    """``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256)``: a row for each different opening of the conversations.

    Takes ``(conv_id, turns)`` as ``conversations`` gives them, one row for each conv_id. A
    node is the first ``depth`` turns of its members, ``n_convs`` conversations of which
    ``conv_id`` is the smallest; the root has no turn and no parent. ``saved_tokens`` are
    the bytes of text in and below the node that need not be kept again for every member,
    and ``ends_sha256`` digests who ends here. Without conversations there are no nodes.
    """
    paths = staged(convs.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path")), "conversation-paths")
    turns = paths.agg(F.sum(F.octet_length("path") / TURN + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows = (row for b in batches for row in zip(b.column("conv_id").to_pylist(), b.column("path").to_pylist(), strict=True))
        for i, (different, members) in enumerate(ranges(rows, RANGE_TURNS)):
            yield range_nodes(first + i, different, members)

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean",
             pa.list_(pa.int64()): "array<long>"}
    nodes = staged(
        paths.repartitionByRange(int(turns) // RANGE_TURNS + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(build, ", ".join(f"`{f.name}` {kinds[f.type]}" for f in NODES)), "trie-nodes")
    merged = staged(_merged(nodes), "trie-edges")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    # A parent may have very many children, but only so many in one range.
    in_range = nodes.where("key is not null").select("range", F.col("key").alias("parent_key")).join(names, "parent_key")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(in_range, ["range", "parent_key"])
    edge = (merged.join(names, "parent_key", "left").join(_ends(nodes), "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))
    return (inner.where("parent_key is null").select(columns)
            .unionByName(below.select(columns)).unionByName(edge.select(columns)))
