"""Text quality from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature of a text, and some for
pairs of features. Each table is the sum of many shallow trees. They are grown in
turn, one feature after the other, with small steps, so that features which say the
same share the credit. Every table can be read as the effect of its feature.

Scoring a text means finding its bins and adding their entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.sampling import labelled_texts
from tellerflow.llm.storage import stored
from tellerflow.llm.text import SpanHasher, add_columns, mix, text_bytes, word_spans

#: Learning reads about so many labelled texts at most, chosen by hash.
TRAINING_TEXTS = 50_000
FEATURES = (
    "log_words", "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_next_word",
    "symbols", "punctuation", "exclamations", "capitals", "digits", "beyond_ascii", "signs_at_word_end",
    "lines_per_word", "repeated_lines",
)


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    marked = np.zeros(256, bool)
    for first, last in ranges:
        marked[first : last + 1] = True
    return marked


_LETTERS = _table((65, 90), (97, 122), (128, 255))
_CAPITALS, _DIGITS, _HIGH = _table((65, 90)), _table((48, 57)), _table((128, 255))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~_=+@"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?'\"()-"))


def features(column: pa.Array) -> np.ndarray:
    """The features of each text, a row each; a null or empty text has all of them 0."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    text = np.repeat(np.arange(len(column)), np.diff(first))

    def share(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]) / size

    def count(texts: np.ndarray) -> np.ndarray:
        return np.bincount(texts, minlength=len(column))

    def greatest(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
        out = np.zeros(len(column), np.int64)
        np.maximum.at(out, texts, values)
        return out

    hashes = SpanHasher(data)
    keys = hashes.spans(starts, ends)
    next_same = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
    own = mix(keys ^ mix(text.astype(np.uint64)))
    _, place, times = np.unique(own, return_index=True, return_counts=True)

    begin = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    line_text = np.searchsorted(offsets, begin, side="right") - 1
    lines = mix(hashes.spans(begin, end - (data[end - 1] == 10)) ^ mix(line_text.astype(np.uint64))) if len(begin) else begin
    n_lines, distinct_lines = count(line_text), count(line_text[np.unique(lines, return_index=True)[1]])

    signs = ~_LETTERS[data] & ~_DIGITS[data] & ~_PUNCTUATION[data]
    values = [
        np.log2(1 + np.diff(first)),
        count(np.searchsorted(offsets, np.flatnonzero((data & 0xC0 != 0x80) & (data > 32)), side="right") - 1) / words,
        np.log2(1 + greatest(ends - starts, text)),
        count(text[place]) / words,
        greatest(times, text[place]) / words,
        count(text[1:][next_same]) / words,
        share(_SYMBOLS), share(_PUNCTUATION), share(np.arange(256) == 33), share(_CAPITALS), share(_DIGITS), share(_HIGH),
        count(text[signs[ends - 1]]) / words,
        n_lines / words,
        (n_lines - distinct_lines) / np.maximum(n_lines, 1),
    ]
    return np.stack(values, axis=1).astype(np.float32)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0, ridge: float = 1.0) -> np.ndarray:
    """The step for each bin: constant on blocks, cut along one axis at a time where that helps most."""
    total, mass = gradient.sum(), weight.sum()
    best, where = total * total / (mass + ridge) + 1e-9, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = np.cumsum(gradient.sum(others))[:-1], np.cumsum(weight.sum(others))[:-1]
        gain = g * g / (w + ridge) + (total - g) ** 2 / (mass - w + ridge)
        gain[(w < least) | (mass - w < least)] = 0
        if len(gain) and gain.max() > best:
            best, where = gain.max(), (axis, int(gain.argmax()) + 1)
    if where is None:
        return np.full(gradient.shape, total / (mass + ridge))
    axis, cut = where
    halves = [shallow_tree(*parts, depth - 1, least, ridge) for parts in zip(*(np.split(a, [cut], axis) for a in (gradient, weight)))]
    return np.concatenate(halves, axis)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them in coarser bins."""

    edges: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    intercept: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> dict[tuple[int, ...], np.ndarray]:
        """For each table, the place of every row's entry in it."""
        fine = [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)]
        coarse = [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.coarse_edges)]
        return {k: fine[k[0]] if len(k) == 1 else coarse[k[0]] * (len(self.coarse_edges[k[1]]) + 1) + coarse[k[1]] for k in self.tables}

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(values), self.intercept)
        for key, at in self.bins(values).items():
            total += self.tables[key].ravel()[at]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 10, rate: float = 0.1, bins: int = 64, coarse_bins: int = 8) -> AdditiveModel:
    """Grow the tables by cyclic boosting: first those of single features, then those of the pairs that add most.

    `labels` are 0 and 1 and hold both.
    """

    def quantiles(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.arange(1, n) / n)) for column in values.T]

    share = labels.mean()
    model = AdditiveModel(quantiles(bins), quantiles(coarse_bins), float(np.log(share / (1 - share))))
    total = np.full(len(labels), model.intercept)

    def sums(at: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return (
            np.bincount(at, labels - chance, size).reshape(shape),
            np.bincount(at, chance * (1 - chance), size).reshape(shape),
        )

    def boost(keys: list[tuple[int, ...]], depth: int) -> None:
        places = model.bins(values)
        for _ in range(rounds):
            for key in keys:
                table = model.tables[key]
                step = rate * shallow_tree(*sums(places[key], table.shape), depth)
                table += step
                total[:] += step.ravel()[places[key]]

    single = [(k,) for k in range(values.shape[1])]
    model.tables = {key: np.zeros(len(model.edges[key[0]]) + 1) for key in single}
    boost(single, depth=2)

    shapes = {(a, b): (len(model.coarse_edges[a]) + 1, len(model.coarse_edges[b]) + 1) for a, b in combinations(range(values.shape[1]), 2)}
    places = AdditiveModel(model.edges, model.coarse_edges, tables=shapes).bins(values)

    def strength(key: tuple[int, int]) -> float:
        gradient, weight = sums(places[key], shapes[key])
        return float((shallow_tree(gradient, weight, depth=3) * gradient).sum())

    chosen = sorted(shapes, key=strength, reverse=True)[:pairs]
    model.tables |= {key: np.zeros(shapes[key]) for key in chosen}
    boost(chosen, depth=3)
    return model


def score_texts(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", threshold: float = 0.7, training_texts: int = TRAINING_TEXTS
) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from `threshold` on) to every document.

    Learns from `labels` (a key and a label of 0 or 1), of which about `training_texts`
    are read at most; their features are collected, and the tables grown from them are a
    few kilobytes. Null and empty texts get a score like any other. Without labels of both
    kinds every score is the share of label 1, or 0 without any label. Columns named score
    or predicted are replaced.
    """
    sample = labelled_texts(docs, labels, label, training_texts, key)

    def measure(column: pa.Array) -> list[pa.Array]:
        values = features(column)
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel()))]

    measured = stored(add_columns(sample, "text", "features array<float>", measure).select("features", F.col("label").cast("double").alias("label")), "quality_sample")
    # keys that many documents share could bring more texts than labels were picked
    learned = measured.limit(2 * training_texts).toArrow()
    target = learned["label"].to_numpy()
    if len(np.unique(target)) < 2:
        score = F.lit(float(target.mean()) if len(target) else 0.0)
        return docs.drop("score", "predicted").withColumn("score", score).withColumn("predicted", (score >= threshold).cast("int"))
    model = fit(learned["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES)), target)

    def judge(column: pa.Array) -> list[pa.Array]:
        score = model.score(features(column))
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return add_columns(docs, "text", "score double, predicted int", judge)
