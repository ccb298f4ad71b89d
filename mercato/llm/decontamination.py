"""Finding benchmark passages in documents, also slightly changed ones.

A window of every benchmark item starts at each of its words, so that any passage
of a window's length and one word more holds a whole window.  By the q-gram lemma,
a text within k edits of a window of n bytes shares at least n - q + 1 - k * q of
its q-grams, and they lie on neighbouring diagonals (position in the document less
position in the item).  Shared q-grams are counted in overlapping bands of
diagonals; only windows that reach the bound are aligned, within their band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 7
WINDOW = 60
# Leaves room for a replaced letter in every second word; at this length and Q, 12 shared q-grams remain.
EDITS_PER_BYTE = 0.1
# Benchmark items are searched in blocks of about so many bytes; the index of one block is broadcast.
BLOCK_BYTES = 32 << 20
# Bytes of a document that are looked at together.
PIECE = 1 << 20
_TABLE_BITS = 20


def normalized(text: str | None) -> bytes:
    """UTF-8 with A-Z as a-z and single spaces between words."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split()) if text else b""


def _grams(data: bytes) -> np.ndarray:
    """Every run of ``Q`` bytes (eight at most) as one number."""
    if len(data) < Q:
        return np.empty(0, "<u8")
    return np.ndarray((len(data) - Q + 1,), "<u8", data + bytes(8 - Q), strides=(1,)) & np.uint64((1 << 8 * Q) - 1)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def least_edits(window: bytes, region: bytes) -> tuple[int, int]:
    """The least edit distance between ``window`` and any part of ``region``, and where that part ends."""
    text = np.frombuffer(region, np.uint8)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, byte in enumerate(window, 1):
        below = np.empty_like(row)
        below[0] = i
        below[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != byte))
        row = np.minimum.accumulate(below - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class PassageIndex:
    """The q-grams of all windows of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.windows: list[tuple[int, bytes, int]] = []  # item, bytes, edit budget
        starts, grams, places = [], [np.empty(0, "<u8")], [np.empty(0, np.int64)]
        self.length = 0  # of all items in a row, with a gap after each that no window spans
        for item, text in items:
            data = normalized(text)
            if len(data) < Q:
                continue
            last = max(0, len(data) - WINDOW)
            words = [0, *(i + 1 for i, byte in enumerate(data[:last]) if byte == 32)]
            for start in sorted({min(start, last) for start in words} | {last}):
                part = data[start : start + WINDOW]
                # No more edits than leave one shared q-gram.
                self.windows.append((item, part, min(int(EDITS_PER_BYTE * len(part)), (len(part) - Q) // Q)))
                starts.append(self.length + start)
            grams.append(_grams(data))
            places.append(self.length + np.arange(len(grams[-1])))
            self.length += len(data) + WINDOW
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.place = every[order], np.concatenate(places)[order]
        self.start = np.array(starts, np.int64)
        self.size = np.array([len(part) for _, part, _ in self.windows], np.int64)
        self.needed = np.array([len(part) - Q + 1 - edits * Q for _, part, edits in self.windows], np.int64)
        self.least = int(self.needed.min(initial=WINDOW))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_slots(self.grams)] = True
        self.band = max((edits for *_, edits in self.windows), default=0) + 1

    def find(self, data: bytes) -> dict[int, tuple[int, bytes]]:
        """Per item with a window within its budget: the fewest edits, and the passage."""
        found: dict[int, tuple[int, bytes]] = {}
        if self.windows:
            for start in range(0, max(1, len(data)), PIECE):
                self._find(data[start : start + PIECE + 2 * WINDOW], found)
        return found

    def _find(self, data: bytes, found: dict[int, tuple[int, bytes]]) -> None:
        grams = _grams(data)
        known = self.table.take(_slots(grams).view(np.int64))
        # A passage has enough known q-grams within the length of a window and its edits.
        total = np.zeros(len(known) + 1, np.int32)
        np.cumsum(known, out=total[1:])
        span = min(WINDOW + self.band, len(grams))
        dense = np.flatnonzero(total[span:] - total[: len(total) - span] >= self.least)
        if not len(dense) or not span:
            return
        inside = np.zeros(len(grams) + 1, np.int64)
        np.add.at(inside, dense, 1)
        np.add.at(inside, dense + span, -1)
        place = np.flatnonzero(known & (np.cumsum(inside)[:-1] > 0))
        first = np.searchsorted(self.grams, grams[place], "left")
        count = np.searchsorted(self.grams, grams[place], "right") - first
        entry = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        # Diagonals start at -length; bands of twice the width overlap by half, and number b starts at (b - 1) * width.
        at = self.place[entry]
        low = (np.repeat(place, count) - at + self.length) // self.band + 1
        keys = np.sort(np.concatenate([low, low - 1]) * self.length + np.concatenate([at, at]))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        # Only where enough q-grams lie within the length of a window can a window have its number.
        ahead = min(self.least - 1, len(keys))
        starts = keys[: len(keys) - ahead]
        close = starts[keys[ahead:] - starts <= WINDOW - Q]
        band, at = np.divmod(close, self.length)
        first = np.searchsorted(self.start, at - WINDOW + Q, "left")
        count = np.searchsorted(self.start, at, "right") - first
        window = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        band, window = np.divmod(np.unique(np.repeat(band, count) * len(self.windows) + window), len(self.windows))
        begin = band * self.length + self.start[window]
        shared = np.searchsorted(keys, begin + self.size[window] - Q, "right") - np.searchsorted(keys, begin, "left")
        enough = np.flatnonzero(shared >= self.needed[window])
        missing = self.size[window] - Q + 1 - shared
        for i in enough[np.argsort(missing[enough], kind="stable")]:
            item, part, edits = self.windows[window[i]]
            # Every edit costs at most Q shared q-grams.
            if -(-missing[i] // Q) >= found.get(item, (edits + 1,))[0]:
                continue
            at = int(band[i] - 1) * self.band - self.length + int(self.start[window[i]])
            region = data[max(0, at - self.band) : max(0, at + 3 * self.band + len(part))]
            distance, end = least_edits(part, region)
            if distance <= edits and distance < found.get(item, (edits + 1,))[0]:
                found[item] = (distance, region[max(0, end - len(part)) : end])


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "passages") -> DataFrame:
    """Add column ``out``: the benchmark items of which the text holds a passage.

    An entry has item_id, edits (in bytes of the normalized text) and the
    passage.  A window of 60 bytes from the start of a word, or a whole shorter
    item, counts as a passage within edits of 10 % of its length.  Items of fewer
    than seven bytes, null items and null or empty texts match nothing.  ``benchmark`` has a
    long item_id and text; repeated items count once.  A column already named
    ``out`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        parts.append(_passages(df.sparkSession.sparkContext.broadcast(PassageIndex([tuple(r) for r in rows])))(F.col(text)))
    return df.withColumn(out, F.concat(*parts))


def _passages(index):
    @F.pandas_udf("array<struct<item_id:long,edits:int,passage:string>>")
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [
                    [
                        {"item_id": item, "edits": edits, "passage": passage.decode("utf-8", "replace")}
                        for item, (edits, passage) in sorted(index.value.find(normalized(value)).items())
                    ]
                    for value in batch
                ],
                dtype=object,
            )

    return passages
