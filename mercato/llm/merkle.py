"""A Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it is in it.

The rows of a group, in order of their key, are the leaves of a tree in which
every two neighbours have a parent; the groups' roots are the leaves of one
more tree.  A tree is cut into aligned blocks of ``2 ** BLOCK_HEIGHT`` leaves,
which Spark builds in parallel; the roots of the blocks are the leaves of the
next tier, and so on until one is left.  So no task ever holds a whole group.

A block keeps its nodes in van Emde Boas order: the subtree of its upper half,
then the subtrees below that, each stored likewise.  A way from a leaf to the
root then touches few stretches of memory, whatever the size of a cache line.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import scratch_folder

BLOCK_HEIGHT = 12
# A proof's step is the digest beside a node, marked by the side it stands on, or ALONE for a node without one.
LEFT, RIGHT, ALONE = "<", ">", ""


def digest(*parts: str) -> str:
    """SHA-256 of the texts put together, as lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(*columns: str | Column) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and the value, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes ``index`` at ``depth`` of a complete tree with so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    below = depth - upper
    subtree, within = index >> below, index & ((1 << below) - 1)
    return (1 << upper) - 1 + subtree * ((1 << (levels - upper)) - 1) + address(levels - upper, below, within)


def block_height(size: int, full: int) -> int:
    """Height of the blocks of a tier with ``size`` nodes: ``full``, or that of the whole tree where one block is enough."""
    return min(full, (size - 1).bit_length())


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """All digests of a block in van Emde Boas order; places without a node stay empty."""
    cells = np.zeros((2 << height) - 1, "S64")
    level = leaves
    for depth in range(height, -1, -1):
        cells[address(height + 1, depth, np.arange(len(level)))] = level
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return cells


def block_proofs(cells: np.ndarray, height: int, leaves: np.ndarray) -> list[list[str]]:
    """Per leaf of a block, the steps of its proof up to the block's root."""
    steps = []
    for depth in range(height, 0, -1):
        beside = (leaves >> (height - depth)) ^ 1
        found = np.char.decode(cells[address(height + 1, depth, beside)], "ascii").tolist()
        steps.append([(RIGHT if at & 1 else LEFT) + d if d else ALONE for at, d in zip(beside.tolist(), found)])
    return [list(way) for way in zip(*steps)] if steps else [[] for _ in leaves]


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = digest(leaf) if step == ALONE else digest(step[1:], leaf) if step[0] == LEFT else digest(leaf, step[1:])
    return leaf


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder: later steps reread it instead of computing it again."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``position``, from 0 within a group in the given order, and ``size``, the group's number of rows.

    Rows are sorted over all tasks; only the number of rows a task has of a
    group passes through a window.
    """
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = _written(ordered.withColumn("__at", F.monotonically_increasing_id()), "numbered").withColumn("__part", F.shiftright("__at", 33))
    runs = rows.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)
    before = F.sum("__rows").over(whole.orderBy("__part")) - F.col("__rows")
    starts = runs.select(group, "__part", (before - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias("size"))
    return rows.join(starts, [group, "__part"]).withColumn("position", F.col("__at") + F.col("__shift")).drop("__at", "__part", "__shift")


def _blocks(nodes: DataFrame, full: int) -> DataFrame:
    """The blocks (tree, size, block, cells) of a tier of nodes (tree, size, position, leaf)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        cells = build_block(rows.sort_values("position")["leaf"].tolist(), block_height(int(rows["size"].iloc[0]), full))
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "size": rows["size"].iloc[0], "block": rows["block"].iloc[0], "cells": [cells.tobytes()]})

    keyed = nodes.select("tree", "size", "position", "leaf", F.shiftright("position", full).alias("block"))
    return keyed.groupBy("tree", "block").applyInPandas(build, "tree string, size long, block long, cells binary")


def _roots(blocks: DataFrame, full: int) -> DataFrame:
    """The roots of a tier's blocks as nodes of the next tier; a root is the first cell of its block."""
    return blocks.select(
        "tree",
        F.shiftright(F.col("size") + ((1 << full) - 1), full).alias("size"),
        F.col("block").alias("position"),
        F.substring("cells", 1, 64).cast("string").alias("leaf"),
    )


def _tiers(nodes: DataFrame, full: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier, lowest first, and one root (tree, leaf) per tree."""
    tiers = []
    while True:
        tiers.append(_written(_blocks(nodes, full), "merkle"))
        nodes = _roots(tiers[-1], full)
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return tiers, nodes.select("tree", "leaf")


def _with_proofs(nodes: DataFrame, blocks: DataFrame, above: DataFrame, full: int) -> DataFrame:
    """Add to nodes their ``proof``, ``subroot`` and ``root``, given those of the roots of their blocks."""
    names = nodes.columns

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        proofs, tops = [], {"subroot": None, "root": None}
        if len(rows):
            own = block.slice(0, 1).to_pylist()[0]
            tops = {name: own[name] for name in tops}
            leaves = rows["position"].to_numpy() & ((1 << full) - 1)
            steps = block_proofs(np.frombuffer(own["cells"], "S64"), block_height(own["size"], full), leaves)
            proofs = [way + own["proof"] for way in steps]
        out = rows.select(names).append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name, value in tops.items():
            out = out.append_column(name, pa.array([value] * len(rows), pa.string()))
        return out

    known = blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    keyed = nodes.withColumn("block", F.shiftright("position", full))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    return (
        keyed.groupBy("tree", "block")
        .cogroup(known.groupBy("tree", "block"))
        .applyInArrow(prove, f"{schema}, proof array<string>, subroot string, root string")
    )


def _descend(nodes: DataFrame, tiers: list[DataFrame], above: DataFrame, full: int) -> DataFrame:
    """Carry the proofs of the trees' roots (tree, position, proof, subroot, root) down to the nodes of the lowest tier."""
    for lower, blocks in zip(reversed(tiers[:-1]), reversed(tiers[1:])):
        above = _with_proofs(_roots(lower, full).select("tree", "position"), blocks, above, full)
    return _with_proofs(nodes, tiers[0], above, full)


def prove_rows(
    df: DataFrame, key: str, group: str, fields: list[str], keep: tuple[str, ...] = (), full: int = BLOCK_HEIGHT
) -> DataFrame:
    """One row per row of ``df``: key, ``leaf``, ``subroot`` (of its group), ``root`` (of all), ``proof`` and the columns ``keep``.

    ``fields`` name what a leaf covers.  Leaves stand in order of ``key``, with
    nulls first and rows of one key in order of their digests, so repeated rows
    are leaves of their own.  Groups stand in order of their name, null first.
    A text of any length is one value of a row; an empty table has no rows and
    no root.  Other columns of ``df`` play no part.  ``full`` is the height of a
    block; only speed depends on it.
    """
    # A group's name after a mark, so that null is a group of its own and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = df.select(F.col(key).alias("key"), tree.alias("tree"), record_digest(*fields).alias("leaf"), *[F.col(c).alias(f"__{c}") for c in keep])
    leaves = _written(leaves, "leaves")
    leaves = _written(number_rows(leaves, "tree", "key", "leaf"), "leaves")
    tiers, subroots = _tiers(leaves, full)

    groups = number_rows(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "leaf"), "tree", "group")
    group_tiers, top = _tiers(groups, full)
    start = top.select("tree", F.lit(0).cast("long").alias("position"), F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    above = _descend(groups, group_tiers, start, full).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("leaf").alias("subroot"), "root")
    return _descend(leaves, tiers, above, full).select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", *[F.col(f"__{c}").alias(c) for c in keep])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; it differs from the manifest's if the row has changed."""

    @F.pandas_udf("string")
    def folded(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
        return pd.Series([fold(a, p) for a, p in zip(leaves, proofs)], dtype=object)

    return folded(leaf, proof)


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
