"""Byte-level BPE encoding and decoding by a given table of merge ranks.

Each piece of a text (a match of the split pattern) is encoded on its own.  A
segment tree over the byte positions of the piece holds, per node, the smallest
rank of any pair of neighbouring symbols and thereby its leftmost position, so
every merge costs a logarithmic number of updates, also in pieces of many
thousand bytes.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

# The published split pattern of the rank files; \s is spelled out as the Unicode property White_Space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_PAIR = 1 << 60
# Encoded pieces that a Python worker remembers, and the most characters that one of
# them has: about 80 MB in all.  Only speed depends on these bounds.
REMEMBERED = 500_000
REMEMBERED_CHARS = 40
# Rows that go back to Spark together: ids take more memory than texts.
ROWS_AT_ONCE = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The merge ranks of a .tiktoken file (base64 token and rank per line), read with Spark from any store."""
    path = path if "://" in path else f"file://{path}"
    content = spark.read.text(path, wholetext=True).first()[0]
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the leftmost pair of least rank until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    width = 1 << (n - 1).bit_length()
    # A leaf holds rank * width + position, so the minimum is the leftmost pair of least rank.
    tree = [NO_PAIR] * (2 * width)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, n + 1))  # start of the next live symbol
    before = list(range(-1, n - 1))

    while tree[1] != NO_PAIR:
        left = tree[1] & (width - 1)
        gone = after[left]
        end = after[left] = after[gone]
        if end < n:
            before[end] = left
        # The merged symbol makes new pairs with its live neighbours, and its right half makes none.
        for at in (gone, left, before[left]):
            if at < 0:
                continue
            value = NO_PAIR
            if at != gone and after[at] < n:
                rank = rank_of(piece[at : after[after[at]]])
                if rank is not None:
                    value = rank * width + at
            node = width + at
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                beside = tree[node ^ 1]
                if beside < value:
                    value = beside
                node >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class _Encoded(dict):
    """Ids by piece, as little-endian 32-bit integers, made when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_pairs(piece.encode("utf-8"), self.ranks), "<i4").tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


# Pieces that this Python worker has encoded, by the name of the rank table; later tasks go on with them.
_known: dict[str, _Encoded] = {}


def _encoder(table: str, ranks: Broadcast) -> _Encoded:
    if table not in _known:
        _known.clear()
        _known[table] = _Encoded(ranks.value)
    return _known[table]


def _token_bytes(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: piece for piece, rank in ranks.items()}


def encode(
    df: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    ids: str = "token_ids",
    decoded: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add column ``ids`` (array of int): the tokens of the whole text.

    With ``decoded``, that column gets the bytes that the ids stand for, made in
    the same Python step, so that a round trip starts one worker a task.  Null
    and empty texts have no tokens and decode to no bytes; repeated rows are
    encoded alike and all stay; a very long text is encoded whole, in time that
    grows little faster than its length.  Columns already named ``ids`` or
    ``decoded`` are replaced, and ``keep_text=False`` leaves out the text.  The
    rank table, whose size the vocabulary fixes, is broadcast.
    """
    shared, table = df.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex
    rest = [f for f in df.schema.fields if f.name not in (ids, decoded) and (keep_text or f.name != text)]
    names = [f.name for f in rest]
    schema = StructType([*rest]).add(ids, ArrayType(IntegerType()))
    if decoded:
        schema = schema.add(decoded, "binary")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = regex.compile(SPLIT_PATTERN).findall
        known = _encoder(table, shared)
        token = _token_bytes(shared.value).__getitem__ if decoded else None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = [np.frombuffer(b"".join(map(known.__getitem__, pieces_of(v.as_py() or ""))), "<i4") for v in rows.column(text)]
                columns = [*(rows.column(n) for n in names), pa.array(found, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([b"".join(map(token, row.tolist())) for row in found], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return df.mapInArrow(encoded, schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add column ``out`` (binary): the bytes that the tokens stand for; empty for null."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _token_bytes(shared.value).__getitem__
        for batch in batches:
            yield pd.Series([b"" if row is None else b"".join(map(token, row.tolist())) for row in batch], dtype=object)

    return df.withColumn(out, decoded(F.col(ids)))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, as lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
