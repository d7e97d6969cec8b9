"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def keyed(rows: DataFrame, columns: str) -> StructType:
    """Schema of the rows' column ``key``, of whatever type, followed by the given columns."""
    return StructType([rows.schema["key"], *StructType.fromDDL(columns)])


def key_and_text(docs: DataFrame, key: str, text: str | None) -> DataFrame:
    """Columns ``key`` and ``text``. Without a name for the text it is the field ``text`` of a key that holds whole rows.

    Such a text goes to Python once, as part of its row; see ``text_of``.
    """
    own = docs[key].alias("key")
    return docs.select(own) if text is None else docs.select(own, docs[text].alias("text"))


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of rows that ``key_and_text`` made."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("key").field("text")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches, without copying, into runs of rows that hold about ``limit`` bytes of text each.

    A text longer than the limit stays whole, in a slice with few other rows.  Memory that the batches
    took is given back at the end, as workers stay for later tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sized = text_of(batch) if column == "text" else batch.column(column)
        sizes = pc.fill_null(pc.binary_length(sized), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset of each text plus the end."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) for x in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64; the table grows as longer texts come."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        with np.errstate(over="ignore"):
            steps = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
            steps[0] = 1
            _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


class RangeHasher:
    """64-bit hashes of any byte ranges of one buffer, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and the text each is in."""
    solid = np.ones(len(data) + 2, bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = solid[1:] & ~solid[:-1]
    last = solid[:-1] & ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    touching = inner[solid[inner] & solid[inner + 1]]  # words that meet where two texts do
    first[touching] = last[touching] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number of words of every line that has a word; lines end at line feeds."""
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.r_[starts[1:], len(data)]
    if len(data):
        ends = ends - (data[ends - 1] == 10)
    used, n_words = np.unique(np.searchsorted(starts, word_starts, side="right") - 1, return_counts=True)
    starts, ends = starts[used], ends[used]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1, n_words


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and the text of each.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    if not len(hashes):
        return hashes, text
    n = len(hashes)
    first = np.r_[True, text[1:] != text[:-1]]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, n])
    left = np.repeat(starts + lengths, lengths) - np.arange(n)  # words from here to the end of the text
    value = np.zeros(n, np.uint64)
    for i in range(size):
        here = np.flatnonzero(left > i)
        value[here] = mixed(value[here] * np.uint64(3) + hashes[here + i] + np.uint64(i + 1))
    keep = (left >= size) | first
    return value[keep], text[keep]
