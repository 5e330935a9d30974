"""Numpy views of Arrow text columns, shared by the operators that read bytes.

Texts are handled in slices of bounded size, so that the working arrays of a
task stay small whatever the Arrow batch holds; a single longer text forms a
slice of its own. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240607)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_BYTE_CODES = BYTE_CODES.copy()
LOWER_BYTE_CODES[65:91] = BYTE_CODES[97:123]
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[9, 10, 11, 12, 13, 32]] = True


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each slice holds about `limit` bytes of text.

    A struct column is measured by its first field.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch[column]
        ends = text_bytes(texts.field(0) if pa.types.is_struct(texts.type) else texts)[1][1:]
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and where each text starts (with the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and each text's first word."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE_BYTES[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class SpanHasher:
    """64-bit hashes of spans of a byte array, each in constant time.

    The hash of a span is a polynomial in its bytes' codes, so equal strings
    hash alike wherever they stand.
    """

    _tables: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        if len(self._tables[0]) <= len(data):
            size = max(len(data), SLICE_BYTES + (1 << 20))
            SpanHasher._tables = _powers(_BASE, size), _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self._tables[0][: len(data)], dtype=np.uint64, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._tables[1][starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def windows_hash(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + values[k : k + n] + np.uint64(k + 1))
    return out


def chunks(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of the texts when cut before the marked bytes.

    Returns the distinct pieces, each piece's index among them in text order,
    and each text's first piece.
    """
    cut = cut.copy()
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(bounds[:-1], offsets)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, polynomial in its bytes."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    terms = BYTE_CODES[data] * _powers(_BASE, int(lengths.max(initial=0)))[place]
    sums = np.zeros(len(words), np.uint64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        sums[filled] = np.add.reduceat(terms, offsets[filled])
    return mix(sums + lengths.astype(np.uint64))


class EncodedWords:
    """Token ids of the distinct words that a worker has met, found by the words' 64-bit hashes.

    `encode` turns words into their ids, one word after the other, and where
    each word's ids start. The memory starts anew once it holds `most` words, or
    four times as many ids.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.values, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, words: pa.Array, index: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as chunks() returns them, and where each text's ids start."""
        if len(self.keys) > self.most or len(self.values) > 4 * self.most:
            self._forget()
        keys = word_keys(words)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        known = np.append(self.keys, np.uint64(0))[at] == keys[order]
        known &= at < len(self.keys)
        new = order[~known]
        places = np.zeros(len(words), np.int32)
        places[order[known]] = self.places[at[known]]
        places[new] = len(self.starts) - 1 + np.arange(len(new))
        self.keys = np.insert(self.keys, at[~known], keys[new])
        self.places = np.insert(self.places, at[~known], places[new])
        values, starts = self.encode(words.take(pa.array(new)))
        self.starts = np.concatenate([self.starts, len(self.values) + starts[1:]])
        self.values = np.concatenate([self.values, values.astype(np.int32)])
        index = places[index]
        lengths = np.diff(self.starts)[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[gather_runs(self.starts[index], lengths)], ends[first]


def add_columns(docs: DataFrame, text: str, columns: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns that `compute` derives from slices of a text column.

    `columns` lists their names and types. Columns that already have one of the
    names are replaced; all others are carried along.
    """
    added = T.StructType.fromDDL(columns)
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    carried = [f.name for f in kept]
    source = text if text in carried else "__text"  # a text that is replaced still has to be read

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carried)], *compute(batch[source])], [*carried, *added.names])

    extra = [] if source in carried else [F.col(f"`{text}`").alias(source)]
    rows = docs.select(*[F.col(f"`{name}`") for name in carried], *extra)
    return rows.mapInArrow(run, T.StructType([*kept, *added.fields]))
