"""Prefix tree of conversations: how many share each opening, and what storing it once would save.

Every distinct opening (the first d turns) is a node.  Conversations are sorted by their turns and
cut into range shards.  Each shard numbers its turns in sorted order and inserts its conversations,
the middle one first, into a ternary search tree: at every node a balanced search tree of next
turns.  One pass from the newest node to the oldest adds up members, leaves and savings.  Only
openings of a shard's first or last conversation can go on in another shard.  Their rows are added
up in Spark, together with a correction for what two neighbouring shards both counted.

Equal conversations arrive as rows of up to 512 ids, so a crowd of copies is never held whole.  One
conversation's turns (20 bytes each, without texts) stay together like any other row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alpenglow.runtime import cut_lineage

ID_SPAN = 512
SHARD_PATHS = 10_000
NODE_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *NODE_SUMS, "ends_sha256"]
SHARD_ROWS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    *[(name, pa.int64()) for name in NODE_SUMS], ("ends_sha256", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int64()), ("opens", pa.bool_()),
    ("closes", pa.bool_()), ("is_end", pa.bool_()), ("above", pa.int64()), ("size", pa.int64())])
SHARD_TYPES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, key binary, parent_key binary, shard long, "
               "opens boolean, closes boolean, is_end boolean, above long, size long")


class Path(NamedTuple):
    """One distinct conversation: its turns as (code, bytes), and the ids of its copies summed up."""

    turns: tuple[tuple[bytes, int], ...]
    copies: int
    first: int
    digest: str


class Tree:
    """Ternary search tree of a shard; node 0 is the empty opening, and 0 also means "no node"."""

    def __init__(self, paths: list[Path]) -> None:
        self.turn, self.size, self.depth, self.up = [-1], [0], [0], [0]
        self.low, self.high, self.down = [0], [0], [0]
        self.copies, self.first, self.digest = [0], [None], [None]
        codes = sorted({code for path in paths for code, _ in path.turns})
        self.number = {code: i for i, code in enumerate(codes)}
        spans = [(0, len(paths))]
        while spans:
            low, high = spans.pop()
            if low < high:
                middle = (low + high) // 2
                path = paths[middle]
                end = self.walk(path)[-1]
                self.copies[end], self.first[end], self.digest[end] = path.copies, path.first, path.digest
                spans += [(low, middle), (middle + 1, high)]
        self.add_up()

    def new(self, turn: int, size: int, up: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.depth, self.depth[up] + 1),
                              (self.up, up), (self.low, 0), (self.high, 0), (self.down, 0),
                              (self.copies, 0), (self.first, None), (self.digest, None)):
            column.append(value)
        return len(self.turn) - 1

    def find(self, at: int, turn: int, size: int) -> int:
        """The node behind ``at`` for a turn, made if there is none."""
        links, node = self.down, at
        while links[node]:
            node = links[node]
            if self.turn[node] == turn:
                return node
            links = self.low if turn < self.turn[node] else self.high
        links[node] = self.new(turn, size, at)
        return links[node]

    def walk(self, path: Path) -> list[int]:
        """The nodes of a conversation's openings, the empty one first."""
        nodes = [0]
        for code, size in path.turns:
            nodes.append(self.find(nodes[-1], self.number[code], size))
        return nodes

    def add_up(self) -> None:
        """Sum over subtrees; a node is always newer than the one before it in a conversation."""
        n = len(self.turn)
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        for node in range(n - 1, -1, -1):
            self.leaves[node] += not self.children[node]
            self.saved[node] += (self.copies[node] - 1) * self.size[node]
            if node:
                up = self.up[node]
                self.children[up] += 1
                self.copies[up] += self.copies[node]
                self.leaves[up] += self.leaves[node]
                self.saved[up] += self.saved[node]
                known = self.first[up]
                self.first[up] = self.first[node] if known is None else min(known, self.first[node])


def distinct_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    """Sum up sorted rows ``turns, ids, copies, first`` of equal conversations, row by row."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for turns, copies in groupby(rows, key=lambda row: row[0]):
        digest, total, first = sha256(), 0, None
        for _, ids, count, least in copies:
            digest.update((b"," if total else b"") + ids.encode())
            total += count
            first = least if first is None else min(first, least)
        yield Path(tuple((t["code"], t["size"]) for t in turns), total, first, digest.hexdigest())


def shard_nodes(paths: list[Path], shard: int) -> pa.RecordBatch:
    """Rows of all nodes of one shard; those that other shards may share carry a key."""
    tree = Tree(paths)
    keys: dict[int, bytes] = {}
    above, sides = {0: 0}, []
    for path in (paths[0], paths[-1]):
        nodes, digest = tree.walk(path), sha256()
        for node, code in zip(nodes, [b"", *(code for code, _ in path.turns)]):
            digest.update(code)
            keys[node] = digest.digest()
            above[node] = above[tree.up[node]] + tree.size[tree.up[node]] if node else 0
        sides.append(set(nodes))
    end = nodes[-1]
    rows = range(len(tree.turn))
    up = [tree.up[node] if node else None for node in rows]
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip([
        tree.first, tree.depth, [None if u is None or u in keys else tree.first[u] for u in up], tree.copies,
        tree.children, tree.leaves, tree.saved, tree.digest, [keys.get(node) for node in rows],
        [keys.get(u) for u in up], [shard] * len(rows), [node in sides[0] for node in rows],
        [node in sides[1] for node in rows], [node == end for node in rows],
        [above.get(node) for node in rows], tree.size], SHARD_ROWS)], schema=SHARD_ROWS)


def grow_shards(batches: Iterator[pa.RecordBatch], shard_paths: int) -> Iterator[pa.RecordBatch]:
    """One tree per ``shard_paths`` distinct conversations of a sorted partition."""
    paths, shard = distinct_paths(batches), TaskContext.get().partitionId() << 32
    while part := list(islice(paths, shard_paths)):
        yield shard_nodes(part, shard)
        shard += 1


def overlaps(edges: DataFrame) -> DataFrame:
    """Corrections for openings that end one shard and begin the next, as rows to add to both."""
    order = edges.filter("depth = 0").select(
        "shard", F.lag("shard").over(Window.orderBy("shard")).alias("previous"))  # one row per shard
    begins = edges.filter("opens").join(order, "shard")
    ends = edges.filter("closes").select("key", F.col("shard").alias("previous"),
                                         F.col("is_end").alias("_end"))
    both = Window.partitionBy("shard")
    return begins.join(ends, ["key", "previous"]).select(
        "key", "parent_key", "conv_id", "depth", F.lit(0).alias("n_convs"),
        F.when(F.col("depth") < F.max("depth").over(both), -1).otherwise(0).alias("n_children"),
        F.when(F.max("_end").over(both), -1).otherwise(0).alias("n_leaves"),
        (F.max(F.col("above") + F.col("size")).over(both) - F.col("above")).alias("saved_tokens"),
        F.lit(None).cast("string").alias("ends_sha256"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (code, size) in turn order.

    ``turns`` has ``conv_id, turn, role, text``.  A code is a 128-bit digest of role and text; null
    role or text is empty, a null turn comes first, and equal turns are ordered by role and code.
    Rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    code = F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
                                 .cast("binary"), 256), F.lit(32)))
    coded = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), code.alias("code"), F.octet_length(text).alias("size")).alias("_turn"))
    ordered = F.sort_array(F.collect_list("_turn"))
    return coded.groupBy("conv_id").agg(F.transform(
        ordered, lambda t: F.struct(t["code"].alias("code"), t["size"].alias("size"))).alias("turns"))


def prefix_tree(paths: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """All nodes of the prefix tree of conversations ``conv_id, turns`` (see conversation_paths).

    Returns per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text that all
    members but one repeat, over the node's subtree) and ``ends_sha256`` (digest of the ids of the
    conversations that end here).  An empty table has no nodes.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    copies = paths.groupBy("turns", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids"),
        F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("first"))
    ranges = copies.repartitionByRange("turns").sortWithinPartitions("turns", "span")
    rows = cut_lineage(ranges.select("turns", "ids", "copies", "first").mapInArrow(
        partial(grow_shards, shard_paths=shard_paths), SHARD_TYPES))
    edges = rows.filter("key is not null")
    columns = ["key", "parent_key", "conv_id", "depth", *NODE_SUMS, "ends_sha256"]
    merged = cut_lineage(edges.select(columns).unionByName(overlaps(edges)).groupBy("key", "parent_key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in NODE_SUMS], F.max("ends_sha256").alias("ends_sha256")))
    nodes = rows.filter("key is null").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *NODE_SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
