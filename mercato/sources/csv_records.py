"""The records of CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark deals a large file over tasks in blocks of lines, and a block may begin
inside a quoted field.  A first pass over the lines finds out which do: for each
block it notes how the block ends if it begins inside a field, and if not.  A few
numbers a block then tell the beginning of every block, and with it each task puts
the lines of its records together.  Only records that cross from one block into
the next, at most two a block, have to be put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import scratch_folder

# The rest of a quoted field up to its closing quote; doubled quotes belong to the field.
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
_ENDS = "file string, block long, open_after_closed boolean, open_after_open boolean, returns boolean, lone boolean"
_PIECES = "file string, block long, line long, record string, begins boolean, ends boolean, header boolean"


def open_at_end(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after a line that begins inside a quoted field or not.

    A quote opens a field only as its first character; elsewhere it is plain text.
    """
    at = 0
    if not inside and line.startswith('"'):
        inside, at = True, 1
    while True:
        if inside:
            closing = _CLOSING.match(line, at)
            if closing is None:
                return True
            at = closing.end()
        at = line.find(',"', at) + 2
        if at == 1:
            return False
        inside = True


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """The batches of each block; a task may read several blocks, one after the other."""

    def cut() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            blocks, files = batch["block"].to_numpy(), batch["file"].dictionary_encode()
            codes = files.indices.to_numpy()
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (codes[1:] != codes[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if b > a:
                    yield (files.dictionary[codes[a]].as_py(), int(blocks[a])), batch.slice(a, b - a)

    for key, group in groupby(cut(), key=lambda x: x[0]):
        yield key, (batch for _, batch in group)


def _quoted(lines: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Positions and texts of the lines that hold a quote; no other line changes anything."""
    held = pc.match_substring(lines, '"')
    return np.flatnonzero(held.to_numpy(zero_copy_only=False)), lines.filter(held).cast(pa.binary()).to_pylist()


def _block_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends if it begins outside a quoted field, and if inside; and whether its first line ends in a return or holds one."""
    rows = []
    for (file, block), group in _blocks(batches):
        outside, inside, first = False, True, None
        for batch in group:
            if first is None:
                line = batch["value"].slice(0, 1)
                first = pc.ends_with(line, "\r")[0].as_py(), pc.match_substring_regex(line, r"\r(?s:.)")[0].as_py()
            for text in _quoted(batch["value"])[1]:
                line = text.decode("utf-8", "replace")
                same = outside == inside
                outside = open_at_end(line, outside)
                inside = outside if same else open_at_end(line, inside)
        rows.append((file, block, outside, inside, *first))
    if rows:
        names = ("file", "block", "open_after_closed", "open_after_open", "returns", "lone")
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def _pieces(known: dict[tuple[str, int], tuple[bool, bool, bool]], whole: bool) -> Callable:
    """Puts lines together to records: those that lie in one block, or the pieces of the others."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in _blocks(batches):
            if key not in known:
                raise RuntimeError(f"{key[0]} changed, or was dealt over tasks in another way, while it was read")
            inside, crosses, returns = known[key]
            header, continued = key[1] == 0, inside
            lines, numbers = pa.array([], pa.string()), np.array([], "int64")

            def joined(starts: np.ndarray, stop: int, ends: bool) -> Iterator[pa.RecordBatch]:
                nonlocal header, continued
                groups = pa.ListArray.from_arrays(pa.array([*starts, stop], pa.int32()), lines.slice(0, stop))
                records = pc.binary_join(groups, "\n")
                if returns and ends:
                    records = pc.replace_substring_regex(records, r"\r\z", "")
                n = len(records)
                begins, heads = np.full(n, True), np.full(n, False)
                begins[0] = not continued
                # Empty lines between records are no records.
                keep = ~begins | (pc.binary_length(records).to_numpy() > 0) | (not ends)
                if header and keep.any():
                    heads[np.flatnonzero(keep)[0]], header = True, False
                continued = False
                keep &= (begins & ends) == whole
                if keep.any():
                    columns = [pa.array([key[0]] * n), pa.array(np.full(n, key[1])), pa.array(numbers[starts]), records]
                    columns += [pa.array(begins), pa.array(np.full(n, ends)), pa.array(heads)]
                    names = ("file", "block", "line", "record", "begins", "ends", "header")
                    yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

            for batch in group:
                at, texts = _quoted(batch["value"])
                after = []
                state = inside
                for text in texts:
                    state = open_at_end(text.decode("utf-8", "replace"), state)
                    after.append(state)
                # Each line begins as the last line with a quote before it ended.
                begun = np.array([inside, *after])[np.searchsorted(at, np.arange(batch.num_rows), "left")]
                held = len(lines)
                starts = np.flatnonzero(~begun) + held
                lines = pa.concat_arrays([lines, batch["value"]])
                numbers = np.concatenate([numbers, batch["line"].to_numpy()])
                if held or begun[0]:
                    starts = np.concatenate([[0], starts])
                inside = state
                # The last record may go on in the next batch.
                stop = int(starts[-1]) if inside else len(lines)
                starts = starts[starts < stop]
                if len(starts):
                    yield from joined(starts, stop, True)
                lines, numbers = lines.slice(stop), numbers[stop:]
            if len(lines):
                yield from joined(np.array([0]), len(lines), not crosses)

    return pieces


def csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of CSV files without their headers: ``record``, and ``place``, which sorts them as the files hold them.

    Lines end in a line feed, with or without a carriage return before it; None
    if those of some file end in a carriage return alone.
    """
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        # Both passes need the same blocks, even if executors come or go between them.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")
    )
    ends = sorted(lines.mapInArrow(_block_ends, _ENDS).collect())  # a few numbers a block
    if any(row.lone for row in ends if row.block == 0):
        return None
    known: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for _, blocks in groupby(ends, key=lambda row: row.file):
        inside, returns, last = False, None, None
        for row in blocks:
            if last:
                known[last] = (known[last][0], inside, returns)
            returns = row.returns if returns is None else returns
            last = (row.file, row.block)
            known[last] = (inside, False, returns)
            inside = row.open_after_open if inside else row.open_after_closed
    records = lines.mapInArrow(_pieces(known, True), _PIECES)
    if any(crosses for _, crosses, _ in known.values()):
        folder = scratch_folder(spark, "csv-records")
        lines.mapInArrow(_pieces(known, False), _PIECES).write.parquet(folder)
        order = Window.partitionBy("file").orderBy("block", "line")
        pieces = spark.read.parquet(folder).withColumn("number", F.count_if("begins").over(order))
        texts = F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "record"))), lambda piece: piece["record"])
        crossing = pieces.groupBy("file", "number").agg(
            F.min(F.struct("block", "line")).alias("first"), F.array_join(texts, "\n").alias("record"), F.bool_or("header").alias("header")
        )
        records = records.select("file", "block", "line", "record", "header").unionByName(
            crossing.select("file", "first.*", "record", "header")
        )
    return records.where(~F.col("header")).select("record", F.struct("file", "block", "line").alias("place"))
