"""Near-duplicate documents by a chosen-path similarity join of word shingles.

Documents with equal shingle sets are taken together first.  Each of the others
walks down several independent trees: at a node, a hash function that the path
so far selects gives the document's minwise token, and documents with the same
token go on together.  Similar sets tend to stay together, different ones part.
Very large nodes branch further, every document by several tokens, so that
similar ones hardly ever part for good.  Where paths end, all documents of a
node are compared, block by block.  Links join documents into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import RollingHash, shingle_hashes
from mercato.llm.components import connected_components
from mercato.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
# A pair of similarity s shares a node at the first depth with probability 1 - (1 - s ** FIRST_DEPTH) ** TREES:
# all but about one in 10 ** 8 of pairs at 0.85, and one in 10 ** 6 at 0.8.
TREES, FIRST_DEPTH, LAST_DEPTH = 20, 3, 7
FUNCTIONS = 64
# Nodes of more documents branch, down to the last depth.  With two tokens for each document, a pair at 0.85
# that shares a node ends a path together with probability 0.97 in every tree, at any depth.
WHOLE_NODE, BRANCHES = 2000, 2
# Every two blocks of about so many documents of a node are compared.
BLOCK = 500
# The share of equal minwise tokens from which two documents are compared in full: so many standard deviations
# below what pairs at the least similarity have.  About one in 10 ** 8 of them has fewer.
MARGIN = 6.4
# Up to so many document ids are broadcast to find their texts; beyond, texts are joined by a shuffle.
BROADCAST_IDS = 500_000

_random = np.random.RandomState(9)
_FACTORS = _random.randint(0, 1 << 62, FUNCTIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.randint(0, 1 << 62, FUNCTIONS).astype(np.uint64)


def _set_id(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set."""
    return b"".join(int(x).to_bytes(8, "big") for x in (shingles.sum(dtype=np.uint64), (shingles * (shingles >> np.uint64(7))).sum(dtype=np.uint64)))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under every function, cut to 32 bits."""
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(text: Column) -> Column:
    @F.pandas_udf("n int, set_id binary, minwise array<int>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash()
        for batch in batches:
            sets = [shingle_hashes(value, SHINGLE_WORDS, rolling) for value in batch]
            yield pd.DataFrame(
                {"n": [len(s) for s in sets], "set_id": [_set_id(s) for s in sets], "minwise": [_minwise(s) for s in sets]},
                columns=["n", "set_id", "minwise"],
            )

    return signed(text)


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (node, id, size) as smaller nodes (node, id), one for every two blocks of a node."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.col("other")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda block: (block != own) | (blocks == 1))
    return rows.select("node", "id", own.alias("own"), F.explode(others).alias("other")).select(
        F.xxhash64("node", F.least("own", other), F.greatest("own", other)).alias("node"), "id"
    )


def _nodes(sets: DataFrame) -> DataFrame:
    """Rows (node, id) of all nodes to compare, of at most about two blocks each."""

    def token(function: Column) -> Column:
        return F.get("minwise", function.cast("int"))

    first = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda tree: F.xxhash64(tree, *(token(tree * FIRST_DEPTH + k) for k in range(FIRST_DEPTH))),
    )
    rows = sets.select(F.explode(first).alias("node"), "id")
    found = []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        sizes = (
            rows.groupBy("node")
            .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
            .where("size > 1")
            .checkpoint()
        )
        ends = (F.col("size") <= WHOLE_NODE) | F.lit(depth == LAST_DEPTH)
        # Trees often lead the same documents together; one such node is enough.
        whole = sizes.where(ends).groupBy("size", "members").agg(F.min("node").alias("node"))
        found.append(_blocks(rows.join(whole, "node")))
        large = sizes.where(~ends)
        if large.isEmpty():
            break
        function = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(FUNCTIONS))
        children = F.array(*(F.xxhash64("node", F.lit(k), token((function + k) % FUNCTIONS)) for k in range(BRANCHES)))
        rest = rows.join(large.select("node"), "node").join(sets.select("id", "minwise"), "id")
        rows = rest.select(F.explode(children).alias("node"), "id").checkpoint()
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def _promising(percent: int):
    """A function that keeps the rows of a node whose minwise tokens allow a link with another of its rows."""
    share = percent / 100
    least = FUNCTIONS * share - MARGIN * (FUNCTIONS * share * (1 - share)) ** 0.5

    def keep(node: pd.DataFrame) -> pd.DataFrame:
        tokens = np.stack(node["minwise"])
        equal = np.zeros((len(tokens), len(tokens)), np.int32)
        for column in tokens.T:
            equal += column[:, None] == column[None, :]
        np.fill_diagonal(equal, 0)
        return node.loc[equal.max(axis=1) >= least, ["node", "id"]]

    return keep


def _links(percent: int):
    """A function from the sets of one node to the links between them, as many as hold the linked together."""

    def compare(node: pd.DataFrame) -> pd.DataFrame:
        ids, sets = node["id"].to_numpy(), list(node["shingles"])
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(count > 1)
        place = np.full(len(tokens), -1)
        place[shared] = np.arange(len(shared))
        column = place[column]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(shared), 8192):
            inside = (column >= start) & (column < start + 8192)
            block = np.zeros((len(sets), min(8192, len(shared) - start)), np.float32)
            block[owner[inside], column[inside] - start] = 1
            common += block @ block.T
        linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
        pairs, seen = [], np.zeros(len(sets), bool)
        for root in range(len(sets)):
            reached = [] if seen[root] else [root]
            seen[root] = True
            while reached:
                at = reached.pop()
                fresh = np.flatnonzero(linked[at] & ~seen)
                seen[fresh] = True
                reached.extend(fresh)
                pairs.extend((ids[at], ids[other]) for other in fresh)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return compare


def group_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Per input row: ``key``, n_shingles, component_id and kept.

    A text's set holds its distinct runs of five words, with A-Z as a-z; a
    shorter text has its whole sequence as one run.  Texts whose sets have at
    least ``percent`` of their union in common are linked, and component_id is
    the smallest key (a long) that links lead to.  kept marks the row that
    stands for its component.  Null, empty and blank texts link with nothing.
    Rows with a null key have a null component.  Rows that repeat a key count as
    one document with the links of all, and are kept or dropped alike.  No other columns are returned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key_column = F.col(key).cast("long")
    rows = df.select(key_column.alias("id"), _signatures(F.col(text)).alias("s")).select("id", "s.*").checkpoint()
    # One row stands for all texts with the same set, however many.
    sets = rows.where("n > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.first("minwise").alias("minwise")).checkpoint()
    members = _nodes(sets).join(sets.select("id", "minwise"), "id")
    nodes = members.groupBy("node").applyInPandas(_promising(percent), "node long, id long").checkpoint()

    ids = nodes.select("id").distinct()
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    full_set = F.pandas_udf(_full_sets, "array<long>")
    texts = df.select(key_column.alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    members = nodes.join(texts.select("id", full_set("text").alias("shingles")), "id")
    links = members.groupBy("node").applyInPandas(_links(percent), "a long, b long")

    groups = connected_components(links)
    named = sets.select("set_id", F.col("id").alias("first_id")).join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id"))
    return (
        rows.select("id", "n", "set_id")
        .join(named, "set_id", "left")
        .select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def _full_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    rolling = RollingHash()
    for batch in batches:
        yield pd.Series([shingle_hashes(value, SHINGLE_WORDS, rolling).view(np.int64) for value in batch], dtype=object)


_full_sets.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
