"""The prefix trie of conversations: which beginnings they share, and what a shared beginning saves.

A conversation is a path of turns, each known by a digest.  In the order of
their paths, two neighbours share a beginning of a certain depth.  Joining
neighbours with union-find, the deepest shared beginnings first, makes every
component one subtree, and every join a node where conversations part.

Spark sorts the paths into parts and each part builds its own forest, told only
the paths just before and after it.  All figures of a node are sums over its
conversations, so the nodes that reach over the edge of a part are merged by
adding up what each part knows of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.common import words_of
from mercato.session import scratch_folder

# Characters of a turn's digest in a path.
WIDTH = 32
# Turns in one part of the sorted paths; a longer conversation is a part of its own.
PART_TURNS = 250_000
NODES = "node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def shared_depth(a: str | None, b: str | None) -> int:
    """Number of turns that two paths share from the start; -1 where one is missing."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // WIDTH
    if a[: most * WIDTH] == b[: most * WIDTH]:
        return most
    low, high = 0, most  # the first `low` turns agree, the first `high` don't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low * WIDTH : middle * WIDTH] == b[low * WIDTH : middle * WIDTH] else (low, middle)
    return low


class Forest:
    """The trie over one part of the sorted paths."""

    def __init__(self, paths: list[str], ids: list[int], words: list[list[int]], before: str | None, after: str | None) -> None:
        self.paths, self.ids = paths, ids
        # Depth shared with the path before each one, and at last that shared with the path after the part.
        self.shared = [shared_depth(a, b) for a, b in zip([before, *paths], [*paths, after])]
        self.words = [np.concatenate(([0], np.cumsum(w, dtype=np.int64))) for w in words]
        depths = [len(p) // WIDTH for p in paths]
        # A path is a leaf unless the next one repeats or extends it.
        self.leaves = np.concatenate(([0], np.cumsum([s < d for s, d in zip(self.shared[1:], depths)], dtype=np.int64)))
        self.saved = np.concatenate(([0], np.cumsum([w[max(s, 0)] for s, w in zip(self.shared, self.words)], dtype=np.int64)))
        # Union-find over positions: a root knows its range of positions, least id, depth and number of children.
        self.above = list(range(len(paths)))
        self.last, self.least = list(range(len(paths))), list(ids)
        self.depth, self.children = depths, [0] * len(paths)
        self.names: dict[int, list[str]] = {}
        self.rows: list[tuple] = []

    def find(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def _name(self, first: int, depth: int) -> str:
        if first not in self.names:
            digest, path = hashlib.md5(), self.paths[first]
            names = self.names[first] = [digest.hexdigest()]
            for at in range(0, len(path), WIDTH):
                digest.update(path[at : at + WIDTH].encode())
                names.append(digest.hexdigest())
        return self.names[first][depth]

    def _starts_here(self, first: int, depth: int) -> int:
        """1 if the child below ``depth`` of the path at ``first`` is new in this part."""
        return int(first > 0 or self.shared[0] <= depth)

    def rise(self, first: int, depth: int) -> None:
        """Write down the nodes of a component below ``depth`` and make it a node of that depth."""
        last, words = self.last[first], self.words[first]
        for d in range(self.depth[first], depth, -1):
            before = words[max(d - 1, 0)]
            saved = self.saved[last + 1] - self.saved[first + 1] - (last - first) * before
            if first == 0 and self.shared[0] >= d:
                saved += words[self.shared[0]] - before
            parent = self._name(first, d - 1) if d else None
            leaves = self.leaves[last + 1] - self.leaves[first]
            self.rows.append((self._name(first, d), parent, d, self.least[first], last - first + 1, self.children[first], int(leaves), int(saved)))
            self.children[first] = self._starts_here(first, d - 1)
        self.depth[first] = min(self.depth[first], depth)

    def nodes(self) -> list[tuple]:
        """All nodes of the part, as columns of ``NODES``."""
        for right in sorted(range(1, len(self.paths)), key=lambda i: -self.shared[i]):
            left = self.find(right - 1)
            for first in (left, right):
                self.rise(first, self.shared[right])
            self.above[right] = left
            self.last[left] = self.last[right]
            self.least[left] = min(self.least[left], self.least[right])
            self.children[left] += self.children[right]
        if self.paths:
            self.rise(0, -1)
        return self.rows


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path, the digest of its conversations' ids; rows come sorted, so an id is read once and not kept."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if node == current:
                digest.update(f",{conv}".encode())
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(str(conv).encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*done) if done else ([], []))], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its path, and the number of words in each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", name.alias("name"), F.size(words_of(text)).alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.array_join("t.name", "").alias("path"), F.col("t.words").alias("words"))


def build_trie(turns: DataFrame, members: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per node: each distinct sequence of first turns (role and text) of the conversations.

    ``turns`` has conv_id (integer), turn, role and text; turns stand in order
    of ``turn``, null first.  Null roles and texts count as empty, repeated
    rows as repeated turns, and rows without conv_id belong to no conversation.
    ``members`` may name conversations without turns, which end at the root.
    Other columns play no part; without conversations there are no nodes.

    Columns: conv_id, the node's smallest conversation; depth; parent_conv_id,
    that of its parent; n_convs; n_children; n_leaves, childless nodes at or
    below it; saved_tokens, the words at or below it that need not be read
    again; ends_sha256, a digest of the conversations that end at it.  A
    conversation's turns meet in one task as digests, never as texts.
    """
    spark, folder = turns.sparkSession, scratch_folder(turns.sparkSession, "trie")
    conversation_paths(turns, members).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    parts = 1 + (paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // part_turns
    paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/parts")
    sorted_paths = spark.read.parquet(f"{folder}/parts")
    edges = sorted_paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")  # one row a part
    edges = edges.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def forest(rows: pa.Table, edge: pa.Table) -> pa.Table:
        rows, edge = rows.sort_by("path"), edge.to_pylist()[0]
        built = Forest(*(rows[c].to_pylist() for c in ("path", "conv_id", "words")), edge["before"], edge["after"]).nodes()
        names = [column.split()[0] for column in NODES.split(", ")]
        return pa.table({n: pa.array(v, pa.string() if n in ("node", "parent") else pa.int64()) for n, v in zip(names, zip(*built))})

    known = sorted_paths.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(forest, NODES)
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = known.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures])
    merged.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    ends = paths.select(F.md5("path").alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    digests = ends.mapInArrow(_end_digests, "node string, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(digests, "node", "left")
        .join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
