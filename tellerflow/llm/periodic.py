"""Runs of periodic words: stretches that repeat the same few words at least four times over.

Every word of such a run occurs in it at least as often as the run repeats. So a word
that is rarer than that within a segment of the text cannot belong to a run, and splits
the segment. Splitting goes on until no segment changes; ordinary prose falls apart
within a few passes, and what survives is scanned for lags.

The scan looks at blocks of 1, 2, 4, ... words. Inside a run of period q, a block of q
to 2q words comes again first after q words exactly. Neighbouring blocks with the same
distance to their next copy therefore form a run, of all lengths up to the whole text,
in as many passes as the text's length has doublings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tellerflow.llm.text import SPACE_BYTES, add_columns, text_bytes, word_spans

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _numbered(values: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct ones."""
    return np.unique(values, return_inverse=True)[1]


def _stretches(at: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Where stretches of consecutive places with equal `same` begin in the sorted array `at`."""
    return np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(same) != 0)])) if len(at) else np.zeros(0, np.int64)


def split_by_frequency(words: np.ndarray, text: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to a run, and the segment that each is in.

    Segments that a pass leaves whole are settled and not counted again.
    """
    places, segment = np.arange(len(words)), text
    settled = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(places):
        starts = _stretches(places, segment)
        lengths = np.diff(np.append(starts, len(places)))
        segment = np.repeat(places[starts], lengths)
        wide = np.repeat(lengths >= least, lengths)
        places, segment = places[wide], segment[wide]
        if not len(places):
            break
        _, kind, counts = np.unique(segment * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        rare = counts[kind] < repeats
        broken = np.isin(segment, segment[rare])
        settled.append((places[~broken], segment[~broken]))
        places, segment = places[broken & ~rare], segment[broken & ~rare]
    places, segment = (np.concatenate(parts) for parts in zip(*settled))
    order = np.argsort(places)
    return places[order], segment[order]


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int = 4, least: int = 6) -> np.ndarray:
    """Start, length and period of every run, a row each, by start and then period.

    `words` are word numbers of all texts, one after the other, and `text` says whose each
    is. A run is as long as its period allows, with at least `least` words and `repeats`
    periods, and its period is the smallest that it has.
    """
    at, segment = split_by_frequency(words, text, repeats, least)
    found, size = [np.zeros((0, 3), np.int64)], 1
    block = _numbered(segment * (int(words.max()) + 1) + words[at]) if len(at) else at
    while len(at):
        order = np.argsort(block, kind="stable")
        same = block[order[1:]] == block[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
        near = np.flatnonzero((lag <= size) & (2 * lag > size))
        starts = _stretches(at[near], lag[near])
        period = lag[near][starts]
        length = np.diff(np.append(starts, len(near))) + size - 1 + period
        whole = length >= np.maximum(least, repeats * period)
        found.append(np.stack([at[near][starts], length, period], axis=1)[whole])
        # a block that never comes again is in no run of a longer period
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, segment, block = at[again], segment[again], block[again]
        # blocks of twice the size, where both halves are left in the segment
        ends = np.searchsorted(at, at + size)
        inside = np.flatnonzero(ends < len(at))
        inside = inside[(at[ends[inside]] == at[inside] + size) & (segment[ends[inside]] == segment[inside])]
        doubled = _numbered(block[inside] * (int(block.max()) + 1) + block[ends[inside]]) if len(inside) else inside
        at, segment, block, size = at[inside], segment[inside], doubled, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Marks the places inside any of the given stretches."""
    change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def collapse_runs(docs: DataFrame, text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """Add each text's periodic runs, and the text with one period left of each.

    `runs` lists start (a word's number from 0), length and period, by start and then
    period; `collapsed` holds the remaining words with single spaces between them. A word
    goes if it lies in any run after that run's first period. Words are runs of characters
    other than ASCII white space. Null and empty texts have no runs and give an empty text.
    Columns that already have one of the new names are replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        starts, ends, first = word_spans(data, offsets)
        lengths = ends - starts
        letters = data[~SPACE_BYTES[data]]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        words = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = find_runs(words, np.repeat(np.arange(len(column)), np.diff(first)), repeats, least)
        start, length, period = runs.T
        keep = ~_covered(start + period, start + length, len(words))

        kept_before = np.concatenate([[0], np.cumsum(keep)])
        last = np.zeros(len(words), bool)  # the last word that each text keeps has no space after it
        kept = np.flatnonzero(keep)
        last[kept[kept_before[first[1:]][np.diff(kept_before[first]) > 0] - 1]] = True
        spaced = np.insert(letters, bounds[1:], 32)
        shown = np.repeat(keep, lengths + 1)
        shown[(bounds[1:] + np.arange(len(words)))[last]] = False
        sizes = np.concatenate([[0], np.cumsum(np.where(keep, lengths + ~last, 0))])[first]
        collapsed = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(sizes), pa.py_buffer(spaced[shown]))

        own_start = start - first[np.searchsorted(first, start, side="right") - 1]
        rows = pa.StructArray.from_arrays([pa.array(v) for v in (own_start, length, period)], ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), rows), collapsed.cast(pa.string())]

    return add_columns(docs, text, f"runs {RUNS}, collapsed string", compute)
