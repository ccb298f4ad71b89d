"""Word-based BPE encoding and decoding over a table of distinct words.

A corpus holds few distinct words next to all the words it has, so each is
encoded once:

1. Tasks split the texts into words and number the distinct words of each block
   of documents.
2. Every distinct word goes to its bucket, which encodes it once for all blocks.
3. The ids go back to the blocks, where the numbers of a document's words say
   which ids belong at which position.
4. To decode, ids are joined to the pieces of the vocabulary.

A common word travels once a block, not once for every time it is used, and no
task holds more than one block or one bucket's distinct words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

# The published split pattern of the vocabulary, for texts in lower case; \s is spelled out as White_Space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
# A block of documents ends when it has this many characters.
BLOCK_CHARS = 16_000_000
# Distinct words are dealt over so many buckets by a hash; one bucket's words must fit in a task.
BUCKETS = 1024
BLOCK, NUMBERS = "__block", "__numbers"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 characters for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_LETTERS = _byte_letters()


@dataclass(frozen=True)
class WordVocabulary:
    """Ids of the pieces, the order in which pairs of pieces merge, and strings that are one token wherever they stand."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    special: dict[str, int]
    word_end: str

    def pieces(self) -> np.ndarray:
        """The piece of each id."""
        both = self.ids | self.special
        out = np.full(max(both.values()) + 1, "", object)
        out[list(both.values())] = list(both)
        return out


def read_vocabulary(spark: SparkSession, path: str) -> WordVocabulary:
    """The vocabulary of a tokenizer's JSON file, read with Spark from any store."""
    path = path if "://" in path else f"file://{path}"
    content = json.loads(spark.read.text(path, wholetext=True).first()[0])
    model = content["model"]
    merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    return WordVocabulary(
        ids=model["vocab"],
        ranks={pair: rank for rank, pair in enumerate(merges)},
        special={t["content"]: t["id"] for t in content["added_tokens"]},
        word_end=model["end_of_word_suffix"],
    )


class WordSplitter:
    """Splits texts into the words that are encoded on their own."""

    def __init__(self, special: dict[str, int]) -> None:
        self.words = regex.compile(WORD_PATTERN).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def _plain(self, text: str) -> list[str]:
        # Letters are lowered one by one, so a final sigma is one like any other.
        return self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        # Every second part is a special string, which the pattern would never find: it is in its own case.
        return [w for i, part in enumerate(self.special.split(text)) for w in ([part] if i % 2 else self._plain(part))]


def merge_word(word: str, vocabulary: WordVocabulary) -> list[int]:
    """Ids of one word: of its neighbouring pieces, the leftmost pair of least rank merges until none is left."""
    if word in vocabulary.special:
        return [vocabulary.special[word]]
    pieces: list[str | None] = [BYTE_LETTERS[b] for b in word.encode("utf-8")]
    pieces[-1] += vocabulary.word_end
    after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
    rank_of = vocabulary.ranks.get
    waiting = [(rank, i, i + 1) for i in range(len(pieces) - 1) if (rank := rank_of((pieces[i], pieces[i + 1]))) is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, left, right = heapq.heappop(waiting)
        if pieces[left] is None or after[left] != right or rank_of((pieces[left], pieces[right])) != rank:
            continue  # one of the two has merged since
        pieces[left] += pieces[right]
        pieces[right] = None
        after[left] = after[right]
        if after[left] < len(pieces):
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b < len(pieces) and (rank := rank_of((pieces[a], pieces[b]))) is not None:
                heapq.heappush(waiting, (rank, a, b))
    return [vocabulary.ids[p] for p in pieces if p is not None]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def pack(numbers: np.ndarray) -> bytes:
    """Small integers, compressed: first the low bytes of all, then the next ones, which are mostly alike."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(*packed: bytes) -> np.ndarray:
    """The integers of several ``pack`` results, one after the other."""
    parts = [np.frombuffer(zlib.decompress(p), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for p in packed]
    return np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], text: str, split: WordSplitter, size: int) -> Iterator[tuple[str, pa.Table, list[str], list[bytes]]]:
    """Cuts the rows of a task into blocks: name, rows, distinct words, and per row the numbers of its words."""
    for at, batch in enumerate(batches):
        texts = batch.column(text)
        chars = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(chars // size)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            numbers, coded = _Numbers(), []
            for value in texts.slice(start, end - start):
                words = split(value.as_py())
                coded.append(pack(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
            words = list(numbers)
            seen = hashlib.blake2b("\0".join(words).encode(), digest_size=8).hexdigest()
            yield f"{TaskContext.get().partitionId()}.{at}.{start}.{seen}", pa.Table.from_batches([batch.slice(start, end - start)]), words, coded


def encode(
    df: DataFrame,
    vocabulary: WordVocabulary,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str = "decoded",
    keep_text: bool = True,
    block_chars: int = BLOCK_CHARS,
    make: Callable[[np.ndarray, str], tuple] | None = None,
    made: str = "",
) -> DataFrame:
    """Add columns ``ids`` (array of int), the tokens of the whole text, and ``decoded``, the text that these ids give.

    Null and empty texts have no tokens and decode to an empty text; repeated
    rows all stay; a very long text is a block of its own.  Columns already
    named ``ids`` or ``decoded`` are replaced.  The rows are shuffled once, without
    their texts unless ``keep_text`` asks for them back.  ``df`` is read twice and
    must give the same rows in the same order, as a table does; if it doesn't, the
    job fails instead of mixing up words.

    A caller that needs only something small of each text gives ``make``, a
    function of a text's ids and decoded text, and ``made``, the columns that it
    returns (as in "n_tokens long"): these columns then come instead of the two.
    """
    rest = [f for f in df.schema.fields if f.name not in (ids, decoded) and (keep_text or f.name != text)]
    names = [f.name for f in rest]
    new = StructType.fromDDL(made) if make else StructType().add(ids, ArrayType(IntegerType())).add(decoded, "string")
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def dealt_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, words, _ in _blocks(batches, text, WordSplitter(shared.value.special), block_chars):
            bucket = np.fromiter((zlib.crc32(w.encode()) % BUCKETS for w in words), np.int32, len(words))
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(order, starts[1:]) if len(found) else []
            columns = [found, [name] * len(found), [pack(p) for p in parts], [[words[i] for i in p] for p in parts]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.binary(), pa.list_(pa.string())))],
                ["bucket", "block", "numbers", "words"],
            )

    def encoded_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = None, {}
        for batch in batches:
            sizes, flat = [], []
            for at, words in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
                if at != bucket:
                    bucket, known = at, {}
                for word in words:
                    if word not in known:
                        known[word] = merge_word(word, shared.value)
                lists = [known[word] for word in words]
                sizes.append(pack(np.array([len(x) for x in lists])))
                flat.append(pack(np.array([i for x in lists for i in x])))
            columns = [batch.column("block"), batch.column("numbers"), pa.array(sizes, pa.binary()), pa.array(flat, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "numbers", "sizes", "ids"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows, _, coded in _blocks(batches, text, WordSplitter(shared.value.special), block_chars):
            yield from rows.select(names).append_column(BLOCK, pa.repeat(name, len(rows))).append_column(NUMBERS, pa.array(coded, pa.binary())).to_batches()

    def put_back(documents: pa.Table, known: pa.Table) -> pa.Table:
        pieces = shared.value.pieces()
        numbers, sizes, flat = (unpack(*known[c].to_pylist()) for c in ("numbers", "sizes", "ids"))
        order = np.argsort(numbers)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        out = []
        for coded in documents[NUMBERS]:
            at = unpack(coded.as_py())
            if len(at) and len(order) <= at.max():
                raise RuntimeError("the rows to encode changed between two reads")
            size = sizes[at]
            ends = np.cumsum(size)
            found = flat[np.repeat(starts[at] - (ends - size), size) + np.arange(ends[-1] if len(at) else 0)].astype(np.int32)
            text_of = " ".join(pieces[found].tolist())
            out.append(make(found, text_of) if make else (found, text_of))
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(new), to_arrow_schema(new).types)]
        return pa.table([*(documents[n] for n in names), *columns], names=[*names, *new.fieldNames()])

    dealt = df.mapInArrow(dealt_words, "bucket int, block string, numbers binary, words array<string>")
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encoded_words, "block string, numbers binary, sizes binary, ids binary")
    documents = df.mapInArrow(numbered, StructType([*rest]).add(BLOCK, "string").add(NUMBERS, "binary"))
    return documents.groupBy(BLOCK).cogroup(found.groupBy("block")).applyInArrow(put_back, StructType([*rest, *new.fields]))
