"""Key reconciliation between cleaned tables.

A key pair says that a row of one table should have its key among the keys
of another.  ``reconcile`` trims each table once, by the last pair that names
it, with both sides taken straight from cleaning (no cascade); rows keep their
multiplicity and null keys never match.  ``cascade`` is the opt-in mode that
repeats the trimming until every pair holds.

Each trim is a left semi join.  Adaptive execution splits a hot key of the
trimmed side only where both sides go straight from their shuffle into the
join, so the keys of the other side are taken as they are.  Only order lines,
which repeat their keys many times, are first reduced to distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schema import KEY_PAIRS, KeyPair
from mercato.session import scratch_folder

_KEY = "_match_key"
# The table that holds each of its keys many times.
REPEATING = "items"


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``, in a single column."""
    return df.select(F.col(key).alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()


def semi_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str, repeats: bool = False) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` occurs as ``right_key`` in ``right``.

    ``repeats`` says that ``right`` holds its keys many times each, so that
    they are worth reducing before the shuffle.
    """
    keys = distinct_keys(right, right_key) if repeats else right.select(F.col(right_key).alias(_KEY))
    return left.join(keys, left[left_key] == keys[_KEY], "left_semi")


def _pair_sides(pair: KeyPair):
    yield "left", pair.left, pair.left_key, pair.right, pair.right_key
    yield "right", pair.right, pair.right_key, pair.left, pair.left_key


def deciding_pairs(present: Sequence[str], pairs: Sequence[KeyPair] = KEY_PAIRS) -> dict[str, tuple]:
    """For each table, the last pair naming it whose two tables are both present."""
    decided = {}
    for pair in pairs:
        if pair.left in present and pair.right in present:
            for _, table, key, other, other_key in _pair_sides(pair):
                decided[table] = (key, other, other_key)
    return decided


def reconcile(
    cleaned: Mapping[str, DataFrame], pairs: Sequence[KeyPair] = KEY_PAIRS
) -> dict[str, DataFrame]:
    """One-pass reconciliation: each table is semi-joined once, by its last pair.

    Earlier pairs of a table are overwritten by later ones, so orphans can
    remain (an item of a rejected order survives if its seller is known).
    A table named by no present pair stays as cleaned.
    """
    decided = deciding_pairs(list(cleaned), pairs)
    final = {}
    for name, df in cleaned.items():
        if name in decided:
            key, other, other_key = decided[name]
            final[name] = semi_join(df, key, cleaned[other], other_key, other == REPEATING)
        else:
            final[name] = df
    return final


AUDIT_COLUMNS = (
    "pair_no", "side", "table_name", "rows_before", "columns_before", "rows_removed", "rows_remaining",
)


def reconcile_audit(
    cleaned: Mapping[str, DataFrame], pairs: Sequence[KeyPair] = KEY_PAIRS
) -> DataFrame:
    """Row counts before and after every pair's trim, for both sides.

    Every pair starts from the cleaned tables, so the nine pairs give 18
    independent rows, including sides whose result a later pair overwrites.
    Each table is scanned once: its key columns are left-joined to the
    distinct keys of each partner, each join adding a match flag, and one
    aggregate counts the rows and the matches of every side.  Distinct keys
    never multiply rows.
    """
    sides: dict[str, list] = {}
    for pair in pairs:
        if pair.left not in cleaned or pair.right not in cleaned:
            continue
        for side, table, key, other, other_key in _pair_sides(pair):
            sides.setdefault(table, []).append((pair.number, side, key, other, other_key))
    if not sides:
        raise ValueError("no key pair has both of its tables present")
    parts = []
    for table, entries in sides.items():
        keys_needed = sorted({key for _, _, key, _, _ in entries})
        flagged = cleaned[table].select(*keys_needed)
        for i, (_, _, key, other, other_key) in enumerate(entries):
            partner = distinct_keys(cleaned[other], other_key).select(
                F.col(_KEY).alias(f"_k{i}"), F.lit(True).alias(f"_m{i}")
            )
            flagged = flagged.join(partner, flagged[key] == partner[f"_k{i}"], "left").drop(f"_k{i}")
        counts = flagged.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"_m{i}").isNotNull()).alias(f"_kept{i}") for i in range(len(entries))],
        )
        stacked = F.array(
            *[
                F.struct(
                    F.lit(number).cast("bigint").alias("pair_no"),
                    F.lit(side).alias("side"),
                    F.col(f"_kept{i}").alias("rows_remaining"),
                )
                for i, (number, side, _, _, _) in enumerate(entries)
            ]
        )
        parts.append(
            counts.select("_rows", F.inline(stacked)).select(
                "pair_no",
                "side",
                F.lit(table).alias("table_name"),
                F.col("_rows").alias("rows_before"),
                F.lit(len(cleaned[table].columns)).cast("bigint").alias("columns_before"),
                (F.col("_rows") - F.col("rows_remaining")).alias("rows_removed"),
                "rows_remaining",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("pair_no", "side")


def _key_columns(name: str, pairs: Sequence[KeyPair]) -> list[str]:
    cols: list[str] = []
    for pair in pairs:
        for _, table, key, _, _ in _pair_sides(pair):
            if table == name and key not in cols:
                cols.append(key)
    return cols


def _filled(tables: Mapping[str, DataFrame]) -> set[str]:
    """Names of the tables that hold any row, found in a single job."""
    named = [df.select(F.lit(name).alias("_t")) for name, df in tables.items()]
    return {row["_t"] for row in reduce(DataFrame.unionByName, named).distinct().collect()}


def _stage_all(spark: SparkSession, tables: Mapping, folder: str) -> dict:
    """Write several tables as parquet under ``folder`` at once and read them back.

    A written table cuts the lineage like a checkpoint, and unlike one it
    carries its size, so later joins against it can be planned as broadcasts
    when Spark's size check allows.  Zstandard halves ids of hex digits, which
    the usual compression leaves as they are.
    """
    names = list(tables)

    def stage(i: int) -> DataFrame:
        path = f"{folder}/{i}"
        tables[names[i]].write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(zip(names, pool.map(stage, range(len(names)))))


def _having(rows: DataFrame, key: str, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is among ``values`` (a single column), or with ``left_anti`` the others."""
    return rows.join(values, rows[key] == values[_KEY], how)


def _add(tables: dict, name, rows: DataFrame) -> None:
    tables[name] = tables[name].unionByName(rows) if name in tables else rows


def cascade(
    spark: SparkSession,
    cleaned: Mapping[str, DataFrame],
    pairs: Sequence[KeyPair] = KEY_PAIRS,
) -> tuple[dict[str, DataFrame], int]:
    """Trim all pairs repeatedly until a round removes nothing.

    Whether a row survives depends only on its key columns, so the fixpoint is
    computed on these alone.  The first round trims every table by the keys of
    its partners, which removes most of what has to go.  From then on only
    changes travel: a round drops the rows that hold an orphaned key, and the
    keys that these rows were the last to hold are orphaned in the partner
    tables next.  Trimming is monotone, so the rounds descend to the greatest
    fixpoint, the largest sub-tables in which every pair holds.

    Orphaned keys and dropped rows are few, so joins with them are mostly
    broadcasts, which leave the remaining rows where they are; only tables that
    lost rows are written again.  Every step is written once to the session's
    shared checkpoint folder, so no later one repeats it, nor does a lost
    executor.  At the end every table keeps the rows whose keys survived, with
    their multiplicity.

    Returns the consistent tables and the number of rounds run.
    """
    active = [p for p in pairs if p.left in cleaned and p.right in cleaned]
    sides = [side[1:] for pair in active for side in _pair_sides(pair)]
    key_cols = {name: _key_columns(name, active) for name in cleaned}
    root = scratch_folder(spark, "cascade")
    keys = _stage_all(spark, {name: df.select(*key_cols[name]) for name, df in cleaned.items() if key_cols[name]}, f"{root}/keys")
    trimmed = dict(keys)
    for table, key, other, other_key in sides:
        trimmed[table] = semi_join(trimmed[table], key, keys[other], other_key, other == REPEATING)
    keys = _stage_all(spark, trimmed, f"{root}/round-1")
    orphaned: dict[tuple[str, str], DataFrame] = {}
    for table, key, other, other_key in sides:
        partners = keys[other].select(F.col(other_key).alias(_KEY))
        _add(orphaned, (table, key), _having(distinct_keys(keys[table], key), _KEY, partners, "left_anti"))
    rounds = 1
    while orphaned:
        rounds += 1
        folder = f"{root}/round-{rounds}"
        orphaned = _stage_all(spark, orphaned, f"{folder}/orphaned")
        dropped: dict[str, DataFrame] = {}
        left = {table: keys[table] for table, _ in orphaned}
        for (table, key), values in orphaned.items():
            _add(dropped, table, _having(left[table], key, values))
            left[table] = _having(left[table], key, values, "left_anti")
        dropped = _stage_all(spark, dropped, f"{folder}/dropped")
        changed = _filled(dropped)
        keys |= _stage_all(spark, {table: left[table] for table in changed}, f"{folder}/keys")
        orphaned = {}
        for table, key, other, other_key in sides:
            if other in changed:
                held = distinct_keys(dropped[other], other_key)
                still = distinct_keys(_having(keys[other], other_key, held), other_key)
                _add(orphaned, (table, key), _having(held, _KEY, still, "left_anti"))
    consistent = {}
    for name, df in cleaned.items():
        cols = key_cols[name]
        consistent[name] = df.join(keys[name], cols, "left_semi") if cols else df
    return consistent, rounds
