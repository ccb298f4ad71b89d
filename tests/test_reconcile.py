"""Key reconciliation: one pass, the audit, and the cascading fixpoint against brute force.

The small tables here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators import reconcile as reconciliation
from mercato.operators.reconcile import cascade, deciding_pairs, reconcile, reconcile_audit, semi_join
from mercato.schema import KEY_PAIRS, KeyPair


def test_semi_join_keeps_multiplicity_and_ignores_null(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (3,), (None,), (1,)], "key int")
    assert sorted(r.k for r in semi_join(left, "k", right, "key").collect()) == [1, 1]
    assert [r.key for r in semi_join(right, "key", left, "k").collect()] == [1, 1]


def test_audit_counts_both_sides(spark):
    pairs = (KeyPair(1, "a", "b", "k", "k"),)
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (3,)], "k int")
    rows = {(r.pair_no, r.side): r for r in reconcile_audit({"a": a, "b": b}, pairs).collect()}
    assert (rows[(1, "left")].rows_before, rows[(1, "left")].rows_removed, rows[(1, "left")].rows_remaining) == (3, 1, 2)
    assert (rows[(1, "right")].rows_before, rows[(1, "right")].rows_removed, rows[(1, "right")].rows_remaining) == (2, 1, 1)


def test_last_pair_decides_and_absent_tables_are_skipped():
    all_tables = ["customers", "geolocation", "orders", "reviews", "payments", "products",
                  "product_categories", "sellers", "items"]
    decided = deciding_pairs(all_tables)
    assert decided["items"][1] == "sellers"
    assert decided["orders"][1] == "items"
    assert decided["geolocation"][1] == "sellers"
    without_items = deciding_pairs([t for t in all_tables if t != "items"])
    assert without_items["orders"][1] == "payments"
    assert "items" not in without_items


def test_item_of_rejected_order_stays_when_seller_is_known(spark):
    tables = {
        "orders": spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string"),
        "items": spark.createDataFrame([("o1", "s1", "p1"), ("o9", "s1", "p1")], "order_id string, seller_id string, product_id string"),
        "sellers": spark.createDataFrame([("s1", "01000")], "seller_id string, seller_zip_code_prefix string"),
    }
    final = reconcile(tables)
    assert sorted(r.order_id for r in final["items"].collect()) == ["o1", "o9"]


def _brute_force_fixpoint(tables, pairs):
    current = {k: list(v) for k, v in tables.items()}
    changed = True
    while changed:
        changed = False
        for pair in pairs:
            for table, key, other, other_key in ((pair.left, pair.left_key, pair.right, pair.right_key),
                                                 (pair.right, pair.right_key, pair.left, pair.left_key)):
                keys = {r[other_key] for r in current[other] if r[other_key] is not None}
                kept = [r for r in current[table] if r[key] in keys]
                if len(kept) != len(current[table]):
                    current[table] = kept
                    changed = True
    return current


def test_cascade_reaches_the_greatest_fixpoint(spark):
    pairs = (
        KeyPair(1, "a", "b", "x", "x"),
        KeyPair(2, "b", "c", "y", "y"),
        KeyPair(3, "c", "a", "z", "z"),
    )
    a = [{"x": i % 7, "z": i % 5} for i in range(40)] + [{"x": None, "z": 1}]
    b = [{"x": i % 9, "y": i % 4} for i in range(30)] + [{"x": 2, "y": 2}] * 3
    c = [{"y": i % 3, "z": (i * 2) % 6} for i in range(25)]
    raw = {"a": a, "b": b, "c": c}
    schemas = {"a": "x int, z int", "b": "x int, y int", "c": "y int, z int"}
    dfs = {k: spark.createDataFrame([tuple(r.values()) for r in v], schemas[k]) for k, v in raw.items()}
    consistent, rounds = cascade(spark, dfs, pairs)
    expected = _brute_force_fixpoint(raw, pairs)
    for name in raw:
        got = sorted(tuple(r) for r in consistent[name].collect())
        want = sorted(tuple(r.values()) for r in expected[name])
        assert got == want, name
    assert rounds >= 1


def test_no_round_of_the_cascade_repeats_another_tables_work(spark, monkeypatch):
    rows: dict[str, dict[str, list[int]]] = {}
    for i, pair in enumerate(KEY_PAIRS):
        # Each table lacks another key, so orphans travel from table to table.
        rows.setdefault(pair.left, {})[pair.left_key] = [k for k in range(12) if k != i]
        rows.setdefault(pair.right, {})[pair.right_key] = [k for k in range(12) if k != i + 1]
    tables = {name: spark.createDataFrame(list(zip(*keys.values())), [*keys]) for name, keys in rows.items()}
    stage, scans = reconciliation._stage_all, []

    def counted(spark, frames, folder):
        scans.extend(df._jdf.queryExecution().optimizedPlan().collectLeaves().size() for df in frames.values())
        return stage(spark, frames, folder)

    monkeypatch.setattr(reconciliation, "_stage_all", counted)
    consistent, rounds = cascade(spark, tables)
    plain = _brute_force_fixpoint({name: [r.asDict() for r in df.collect()] for name, df in tables.items()}, KEY_PAIRS)
    assert {name: df.count() for name, df in consistent.items()} == {name: len(kept) for name, kept in plain.items()}
    assert rounds > 2 and max(scans) <= 16


def test_key_pairs_cover_nine_pairs():
    assert [p.number for p in KEY_PAIRS] == list(range(1, 10))
