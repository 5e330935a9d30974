"""Toxicity scores from gradient-boosted trees over dense features.

The lexicon is learned: word stems that labelled toxic texts have far more often
than others. The trees see densities (lexicon words, second-person words near
them, capitals, punctuation, disguised words), never the words themselves, and
isotonic regression turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.sampling import labelled_texts
from tellerflow.llm.storage import stored
from tellerflow.llm.text import LOWER_BYTE_CODES, SpanHasher, add_columns, slices, text_bytes

#: Learning reads about so many labelled texts at most, chosen by hash.
TRAINING_TEXTS = 50_000
#: Stems are the first bytes of a word, in these lengths; 32 stands for the whole word.
STEM_BYTES = (4, 5, 7, 32)
#: The lexicon keeps so many of the stems that tell toxic texts apart, the surest and most frequent first.
LEXICON_SIZE = 2000
SECOND_PERSON = ["you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "tu", "te", "ti", "tus", "toi", "ton", "ta", "vous", "votre", "usted"]
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_LETTERS = LOWER_BYTE_CODES.copy()
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 36, 64]] = True
for _sign, _letter in DISGUISES.items():
    _LETTERS[ord(_sign)] = LOWER_BYTE_CODES[ord(_letter)]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the text it stands in."""
    inside = np.concatenate([_WORD_BYTES[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The hash of each word's stem, for every stem length; shorter words are their own stems."""
    hashes = SpanHasher(data, _LETTERS)
    return [hashes.spans(starts, np.minimum(ends, starts + n)).view(np.int64) for n in STEM_BYTES]


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label", size: int = LEXICON_SIZE) -> dict[int, float]:
    """Hashes of the stems that tell toxic texts apart, with the share of toxic texts among theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, row = _words(data, offsets)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            keys = np.concatenate([np.stack([row, stem]) for stem in _stems(data, starts, ends)], axis=1)
            keys = keys[:, np.lexsort(keys)]
            keys = keys[:, np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])] if keys.size else keys
            yield pa.RecordBatch.from_arrays([pa.array(keys[1]), pa.array(toxic[keys[0]].astype(np.int64))], ["stem", "toxic"])

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("long").alias("toxic")).mapInArrow(run, "stem long, toxic long")
    share = F.sum("toxic") / (F.count("*") + 1)
    found = rows.groupBy("stem").agg(F.sum("toxic").alias("n"), share.alias("share")).where("n >= 4 AND share >= 0.5")
    return {r["stem"]: r["share"] for r in found.orderBy(F.desc(F.col("share") * F.log("n")), "stem").limit(size).collect()}


def add_features(docs: DataFrame, lexicon: dict[int, float], text: str = "text") -> DataFrame:
    """Add the array features of each text; null and empty texts have all of them 0.

    Densities of lexicon words, of the surest ones (each with its count), of lexicon words
    near a second-person word and of second-person words; shares of capitals, punctuation
    and exclamation marks; and the density of disguised words.
    """
    known = np.array(sorted(lexicon) or [0], np.int64)
    strong = np.array([lexicon.get(int(k), 0.0) >= 0.9 for k in known])
    person = np.frombuffer(" ".join(SECOND_PERSON).encode(), np.uint8)
    persons = np.sort(_stems(person, *_words(person, np.array([0, len(person)]))[:2])[-1])

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        starts, ends, row = _words(data, offsets)
        per_text = lambda rows: np.bincount(rows, minlength=len(column)).astype(float)
        of_bytes = lambda marked: per_text(np.searchsorted(offsets, np.flatnonzero(marked), side="right") - 1)
        hit, sure = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        stems = _stems(data, starts, ends)
        for stem in stems:
            at = np.minimum(np.searchsorted(known, stem), len(known) - 1)
            same = (known[at] == stem) & bool(lexicon)
            hit |= same
            sure |= same & strong[at]
        you = np.isin(stems[-1], persons)
        places = np.flatnonzero(you)
        hits = np.flatnonzero(hit)
        near = np.searchsorted(places, hits + 6) > np.searchsorted(places, hits - 5)
        digit = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58) | (data == 36) | (data == 64))])
        signs = digit[ends] - digit[starts]
        words, size = np.maximum(per_text(row), 1), np.maximum(np.diff(offsets), 1)
        values = [
            per_text(row[hit]) / words, np.minimum(per_text(row[hit]), 20), per_text(row[sure]) / words, np.minimum(per_text(row[sure]), 20),
            per_text(row[hits[near]]) / words, per_text(row[you]) / words,
            of_bytes((data >= 65) & (data < 91)) / size, of_bytes((data > 32) & ~_WORD_BYTES[data]) / size, of_bytes(data == 33) / size,
            per_text(row[(signs > 0) & (signs < ends - starts)]) / words,
        ]
        starts = np.arange(len(column) + 1) * len(values)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.stack(values, axis=1).ravel()))]

    return add_columns(docs, text, "`features` array<double>", compute)


def score_texts(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", training_texts: int = TRAINING_TEXTS, lexicon_size: int = LEXICON_SIZE
) -> DataFrame:
    """Toxicity of every document, learned from `labels` (a key and a label of 0 or 1).

    Returns the columns of `docs` but text, with score (0 to 1) and predicted (1 from
    0.5 on); columns that have one of these names are replaced. Three quarters of the
    labelled texts fit the lexicon and the trees, the rest the calibration; if the rest
    is empty, all of them do both. Repeated texts fall into the same part. Without labels
    of both kinds to fit, every score is the share of label 1 among them, or 0.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(4)) > 0
    sample = stored(labelled_texts(docs, labels, label, training_texts, key).select("text", "label", part.alias("fits")), "toxicity_sample")
    docs = docs.drop("score", "predicted")
    counts = {(r["fits"], r["label"]): r["count"] for r in sample.groupBy("fits", "label").count().collect()}
    calibrates = ~F.col("fits")
    if not {k for k in counts if not k[0]} or len({k for k in counts if k[0]}) < 2:
        sample, calibrates = sample.withColumn("fits", F.lit(True)), F.lit(True)
    toxic, total = sum(n for (_, kind), n in counts.items() if kind == 1), sum(counts.values())
    if toxic in (0, total):
        share = toxic / max(total, 1)
        return docs.drop("text").withColumn("score", F.lit(share)).withColumn("predicted", F.lit(int(share >= 0.5)))

    vector = array_to_vector("features").alias("features")
    lexicon = learn_lexicon(sample.where("fits"), size=lexicon_size)
    learned = stored(add_features(sample, lexicon).select("features", F.col("label").cast("double").alias("label"), "fits"), "toxicity_features")
    learned = learned.select(vector, "label", "fits")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(learned.where("fits"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw_score", vector_to_array("probability")[1])

    isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
    calibration = isotonic.fit(raw(learned.where(calibrates)).select("raw_score", "label"))
    # the columns of the documents travel in one of their own, where none can clash with those of the models
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")
    scored = calibration.transform(raw(add_features(carried, lexicon).select("document", vector)))
    return scored.select("document.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
