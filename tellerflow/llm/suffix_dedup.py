"""Removal of passages that occur before, found with suffix arrays.

A passage counts from LENGTH bytes on. Every string of that length is led by its
anchor, the part with the smallest hash, so equal strings have equal anchors
wherever they stand. Texts are cut into stretches of strings with a common anchor:

1. Stretches are brought together by anchor. Of equal ones only the first goes on,
   and an anchor that is left with a single stretch has no further repeats.
2. The others meet in suffix arrays, sorted in two stages: suffixes smaller than
   their successors are sorted directly, the rest follow from scans of the buckets.
   Neighbours whose common prefix reaches LENGTH are repeats.

An anchor with very many different stretches (the edge of a passage that countless
documents share) would make too large an array. Its strings are told apart one by
one instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.storage import stored
from tellerflow.llm.text import SpanHasher, add_columns, gather_runs, slices, text_bytes

LENGTH = 100
ANCHOR = 24
#: Anchors with more different stretches than this are handled string by string.
ARRAY_STRETCHES = 4000
#: A suffix array covers whole anchors, of about so many bytes together.
ARRAY_BYTES = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)
_STRETCH = "anchor long, content long, doc_id long, row long, place long"


def _anchors(data: np.ndarray, hashes: SpanHasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of the string at each byte stands, and the hash of each possible anchor."""
    ends = np.arange(ANCHOR, len(data) + 1)
    grams = hashes.spans(ends - ANCHOR, ends)
    least, span, wide = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(grams) - wide + 1], least[wide - span :])
    return (least & _LOW).astype(np.int64), grams


def _stretches(batch: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with a common anchor; place holds their start in the text and, in the low byte, their number."""
    data, offsets = text_bytes(batch["text"])
    if len(data) < length:
        return {name.split()[0]: np.zeros(0, np.int64) for name in _STRETCH.split(", ")}
    hashes = SpanHasher(data)
    anchor, grams = _anchors(data, hashes, length)
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = gather_runs(offsets[:-1], strings)
    text = np.repeat(np.arange(len(strings)), strings)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    number = np.diff(np.append(first, len(starts)))
    begin, text = starts[first], text[first]
    return {
        "anchor": grams[anchor[begin]].view(np.int64),
        "content": hashes.spans(begin, begin + number + length - 1).view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[text],
        "row": batch["row"].to_numpy()[text],
        "place": (begin - offsets[text]) * 256 + number,
    }


def _known_copies(found: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Stretches of one slice, in which those equal to an earlier one have no content and their row as anchor.

    They are copies whatever other slices hold. So they need not meet the others at
    their anchor, and a passage that very many texts share sends few rows there.
    """
    anchor, content, doc_id, row, place = found.values()
    order = np.lexsort((place, row, doc_id, content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0)
    first = np.empty_like(order)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy = (row != row[first]) | (place != place[first])
    left = pa.array(copy | (first == np.arange(len(first))))  # repeated rows are one document
    columns = {**found, "anchor": np.where(copy, row, anchor), "doc_id": np.where(copy, 0, doc_id)}
    arrays = {name: pa.array(values, pa.int64(), mask=copy if name == "content" else None) for name, values in columns.items()}
    return {name: values.filter(left) for name, values in arrays.items()}


class _Repeats:
    """Tells copies from first occurrences in rows sorted by anchor, content, doc_id, row and place.

    Rows come in batches; between them only the last first occurrence is kept, so
    a group may be of any size.
    """

    def __init__(self):
        self.held: pd.DataFrame | None = None
        self.held_shared = False

    def take(self, rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """The copies, and the first occurrences known to share their anchor with different ones."""
        if self.held is not None:
            rows = pd.concat([self.held, rows], ignore_index=True)
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        new = np.ones(len(rows), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
        row, place = rows["row"].to_numpy(), rows["place"].to_numpy()
        copies = rows[(row != row[first]) | (place != place[first])]
        firsts = np.flatnonzero(new)
        same = anchor[firsts[1:]] == anchor[firsts[:-1]]
        shared = np.append(same, False) | np.insert(same, 0, self.held_shared)
        self.held, self.held_shared = rows.iloc[firsts[-1:]], bool(shared[-1])
        return copies, rows.iloc[firsts[:-1][shared[:-1]]]

    def rest(self) -> pd.DataFrame | None:
        return self.held if self.held_shared else None


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions of `text`, ordered by their suffixes' first `depth` bytes at least.

    `text` ends with `depth` zero bytes or more, none of them wanted.
    """
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, n - 1)
    position = np.arange(n)
    other = change[np.minimum(np.searchsorted(change, position, side="right"), len(change) - 1)]
    smaller = text[other] > text  # than its successor
    # a suffix that is to follow from its successors needs them up to the first one sorted directly
    stop = np.minimum.accumulate(np.where(smaller | (text == 0), position, n)[::-1])[::-1]
    need = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(wanted)
    np.add.at(need, at, 1)
    np.add.at(need, stop[at] + 1, -1)
    need = np.cumsum(need[:-1]) > 0

    direct = np.flatnonzero(need & (smaller | (text == 0)))
    heads = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(heads).view(f"S{depth}").ravel(), kind="stable")]
    derived = np.flatnonzero(need & ~smaller & (text != 0))
    wave = other[derived] - derived  # equal bytes in a row; each waits for the one after it
    order = np.lexsort((wave, text[derived]))
    derived, wave = derived[order], wave[order]
    rank, given = np.zeros(n + 1, np.int64), 0
    cuts = np.flatnonzero((np.diff(text[derived].astype(int)) != 0) | (np.diff(wave) != 0)) + 1
    waves = np.split(derived, cuts) if len(derived) else []
    buckets = np.searchsorted(text[direct], np.arange(257))
    k = 0
    for byte in range(256):
        while k < len(waves) and text[waves[k][0]] == byte:
            group = waves[k][np.argsort(rank[waves[k] + 1], kind="stable")]
            rank[group] = given + np.arange(len(group))
            given, k = given + len(group), k + 1
        group = direct[buckets[byte] : buckets[byte + 1]]
        rank[group] = given + np.arange(len(group))
        given += len(group)
    return at[np.argsort(rank[at])]


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common, up to `length`."""
    common, live = np.full(len(a), length), np.arange(len(a))
    for k in range(0, length, 4):
        part = np.stack([text[a[live] + k + j] == text[b[live] + k + j] for j in range(min(4, length - k))])
        ended = ~part.all(axis=0)
        common[live[ended]] = k + part[:, ended].argmin(axis=0)
        live = live[~ended]
    return common


def _array_repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings of the stretches that occur in an earlier one, as places in their texts."""
    rows = rows.drop_duplicates(["row", "place"]).sort_values(["doc_id", "row", "place"], ignore_index=True)
    number = rows["place"].to_numpy() & 255
    sizes = number + length  # each stretch ends with a zero byte
    begin = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum() + length, np.uint8)
    # no UTF-8 text has the byte 255, so one can be added to all
    text[gather_runs(begin, sizes - 1)] = np.frombuffer(b"".join(rows["bytes"]), np.uint8) + 1
    wanted = np.zeros(len(text), bool)
    wanted[gather_runs(begin, number)] = True
    order = suffix_order(text, wanted, length)
    new = np.ones(len(order), bool)
    new[1:] = _common_prefix(text, order[1:], order[:-1], length) < length
    runs = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(order, runs), np.diff(np.append(runs, len(order))))
    again = np.sort(order[order != earliest])
    stretch = np.searchsorted(begin, again, side="right") - 1
    cut = np.ones(len(again), bool)
    cut[1:] = (np.diff(again) != 1) | (np.diff(stretch) != 0)
    first = np.flatnonzero(cut)
    found = rows.iloc[stretch[first]]
    start = (found["place"].to_numpy() >> 8) + again[first] - begin[stretch[first]]
    return pd.DataFrame({"row": found["row"].to_numpy(), "place": start * 256 + np.diff(np.append(first, len(again)))})


def repeated_places(docs: DataFrame, length: int) -> DataFrame:
    """Row and place of all strings of `length` bytes that start earlier too, from rows of doc_id, row and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(_known_copies(_stretches(batch, length)))

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = _Repeats()
        for batch in batches:
            known = pc.is_null(batch["content"])
            copies = batch.select(["anchor", "row", "place"]).filter(known)
            yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(np.ones(len(copies), bool))], ["anchor", "row", "place", "copy"])
            batch = batch.filter(pc.invert(known))
            if batch.num_rows:
                copies, open_ = repeats.take(batch.to_pandas())
                yield pa.RecordBatch.from_pandas(pd.concat([copies.assign(copy=True), open_.assign(copy=False)]).drop(columns=["content", "doc_id"]), preserve_index=False)
        if repeats.rest() is not None:
            yield pa.RecordBatch.from_pandas(repeats.rest().assign(copy=False).drop(columns=["content", "doc_id"]), preserve_index=False)

    order = ["anchor", "content", "doc_id", "row", "place"]
    stretches = docs.mapInArrow(cut, _STRETCH).repartition("anchor").sortWithinPartitions(*order)
    found = stored(stretches.mapInArrow(first_pass, "anchor long, row long, place long, copy boolean"), "text_stretches")
    open_ = found.where("NOT copy")
    many = open_.groupBy("anchor").count().where(F.col("count") > ARRAY_STRETCHES).select("anchor", F.lit(True).alias("many"))
    wanted = open_.join(many, "anchor", "left").groupBy("row").agg(F.collect_set(F.struct("anchor", "place", F.coalesce("many", F.lit(False)).alias("many"))).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            # repeated rows are one document; copies that other tasks hold are dropped with the arrays
            new = [row not in seen and not seen.add(row) for row in batch["row"].to_pylist()]
            batch = batch.filter(pa.array(new))
            if not batch.num_rows:
                continue
            data, offsets = text_bytes(batch["text"])
            wanted, text = batch["wanted"].flatten(), np.repeat(np.arange(batch.num_rows), np.diff(batch["wanted"].offsets.to_numpy()))
            anchor, place, many = (wanted.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            begin, number = offsets[text] + (place >> 8), place & 255
            whole, few = data.tobytes(), np.flatnonzero(~many)
            ids, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            single = gather_runs(begin[many], number[many])
            own = np.repeat(text[many], number[many])
            hashed = SpanHasher(data).spans(single, single + length).view(np.int64)
            columns = {
                "anchor": np.concatenate([anchor[few], hashed]),
                "content": np.concatenate([place[few] * 0, hashed]),
                "doc_id": np.concatenate([ids[text[few]], ids[own]]),
                "row": np.concatenate([rows[text[few]], rows[own]]),
                "place": np.concatenate([place[few], (single - offsets[own]) * 256 + 1]),
            }
            parts = [whole[b : b + n + length - 1] for b, n in zip(begin[few].tolist(), number[few].tolist())] + [None] * len(single)
            yield pa.RecordBatch.from_pydict({**{k: pa.array(v, pa.int64()) for k, v in columns.items()}, "bytes": pa.array(parts, pa.binary())})

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats, held, size = _Repeats(), [], 0
        give = lambda frame: pa.RecordBatch.from_pandas(frame[["row", "place"]], preserve_index=False)
        for batch in batches:
            rows = batch.to_pandas()
            alone = rows["bytes"].isna()
            if alone.any():
                yield give(repeats.take(rows[alone].drop(columns="bytes"))[0])
            rows = rows[~alone]
            if not len(rows):
                continue
            held.append(rows)
            size += rows["bytes"].str.len().sum()
            if size > ARRAY_BYTES:
                rows = pd.concat(held)
                last = rows["anchor"] == rows["anchor"].iloc[-1]  # may go on in the next batch
                if not last.all():
                    yield give(_array_repeats(rows[~last], length))
                held = [rows[last]]
                size = held[0]["bytes"].str.len().sum()
        if held:
            yield give(_array_repeats(pd.concat(held), length))

    pieces = docs.join(wanted, "row").select("doc_id", "row", "text", "wanted").mapInArrow(fetch, _STRETCH + ", bytes binary")
    arrays = pieces.repartition("anchor").sortWithinPartitions(*order).mapInArrow(second_pass, "row long, place long")
    return found.where("copy").select("row", "place").unionByName(arrays)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte of `text` that a string of `length` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    All columns are kept, and two are added (or replaced): removed, the removed runs
    as start and end in bytes, and kept, the bytes that are left. Strings are judged
    as the documents came, not by what is left of them. Null texts count as empty.
    Documents without a doc_id come first. Rows that repeat both doc_id and text are
    one document and get the same result; texts that share only a doc_id are not.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), row.alias("row"), "text")
    places = repeated_places(keyed, length).groupBy("row").agg(F.collect_set("place").alias("__places"))
    kept = docs.drop("removed", "kept")
    joined = kept.withColumn("__row", row).join(places.withColumnRenamed("row", "__row"), "__row", "left").drop("__row")
    packed = joined.withColumn("__both", F.struct("text", "__places")).drop("__places")
    return _cut_out(packed, length)


def _cut_out(docs: DataFrame, length: int) -> DataFrame:
    def compute(both: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(both.field(0))
        places = both.field(1).fill_null([])
        text = np.repeat(np.arange(len(both)), pc.list_value_length(places).to_numpy())
        place = places.flatten().to_numpy()
        start = offsets[text] + (place >> 8)
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + (place & 255) + length - 1, -1)
        gone = np.cumsum(cover) > 0
        gone[-1] = False
        edge = np.zeros(len(gone), bool)
        edge[offsets] = True
        before = np.concatenate([[False], gone[:-1]])
        begin, end = np.flatnonzero(gone & (~before | edge)), np.flatnonzero(before & (~gone | edge))
        own = np.searchsorted(begin, offsets)
        shift = np.repeat(offsets[:-1], np.diff(own))
        spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone[:-1])])[offsets].astype(np.int64)
        rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(both), [None, pa.py_buffer(left), pa.py_buffer(data[~gone[:-1]])])
        return [pa.ListArray.from_arrays(pa.array(own, pa.int32()), spans), rest.cast(pa.binary())]

    return add_columns(docs, "__both", "removed array<struct<start:long,end:long>>, kept binary", compute).drop("__both")
