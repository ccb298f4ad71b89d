"""The Merkle manifest against a plain tree.  All rows here are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of the nodes, and per node the digests beside its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            if (p ^ 1) < len(nodes):
                ways[i].append(nodes[p ^ 1])
            at[i] = p // 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 8])
def test_addresses_fill_a_block_once_and_keep_subtrees_together(levels):
    places = [merkle.address(levels, depth, np.arange(1 << depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range((1 << levels) - 1))
    upper = levels // 2
    assert not upper or sorted(np.concatenate(places[:upper]).tolist()) == list(range((1 << upper) - 1))


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    groups = {None: 1, "a": 37, "é": 16, "b": 4, "": 5}
    rows = [(i * 10 + len(g or "-"), g, None if i % 5 == 2 else f"é{i}", "leaf") for g, n in groups.items() for i in range(n)]
    rows += [rows[3], rows[3], (None, "b", "x", "leaf")]
    df = spark.createDataFrame(rows, "id long, lang string, text string, leaf string").repartition(5)

    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])

    ordered = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in groups}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(r) for r in ordered[g]]) for g in names}
    root, over = climb([trees[g][0] for g in names])
    expected = [
        (r[0], leaf(r), trees[g][0], root, sha(*way, *above))
        for g, above in zip(names, over)
        for r, way in zip(ordered[g], trees[g][1])
    ]
    out = merkle.prove_rows(df, "id", "lang", ["id", "lang", "text"], keep=("text",), full=height)
    folded, changed = (merkle.folded_root(c, F.col("proof")) for c in (F.col("leaf"), F.sha2("leaf", 256)))
    got = out.select("id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), folded == F.col("root"), changed == F.col("root")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((*e, True, False)) for e in expected)
    assert sorted(str(r.text) for r in out.collect()) == sorted(str(r[2]) for r in rows)
    assert merkle.prove_rows(df.limit(0), "id", "lang", ["id"]).count() == 0
