"""Quality rules for documents, led by how a public tokenizer takes their text.

Text in a vocabulary's own languages has a typical fertility. Gibberish, shouting
and symbol noise give few characters per token, binary rubbish falls back to
bytes, and copied filler repeats few tokens. Each script has its own bands, since
one vocabulary serves scripts unequally well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.pieces import load_codec
from tellerflow.llm.text import SpanHasher, add_columns, mix, text_bytes, windows_hash, word_spans

#: By script: least and most characters per token, most byte-fallback tokens (a
#: share), and the least token entropy of a long text in bits.
BANDS = {
    "latin": (1.1, 12.0, 0.15, 6.55),
    "greek": (0.7, 8.0, 0.30, 5.0),
    "cyrillic": (1.0, 10.0, 0.20, 6.0),
    "semitic": (0.6, 8.0, 0.50, 4.5),
    "indic": (0.2, 8.0, 1.0, 4.0),
    "east_asian": (0.2, 6.0, 1.0, 5.0),
    "none": (0.3, 20.0, 0.50, 4.0),
}
#: First and last lead byte in UTF-8 of the letters of each script.
SCRIPT_BYTES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "semitic": [(0xD6, 0xDD)],
    "indic": [(0xE0, 0xE1)],
    "east_asian": [(0xE3, 0xED)],
}
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, n_byte_tokens long, token_entropy double, script string"


def _marks(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked positions each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def _repeated_words(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Words of each text that stand in a window of `size` words found at least twice in it."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = windows_hash(words, size)
    inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :][: len(windows)])
    keys = mix(windows[inside] ^ mix(text[inside].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    covered[inside[again]] += 1
    covered[inside[again] + size] -= 1
    return _per_text(np.cumsum(covered[:-1]) > 0, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, hashes: SpanHasher, starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(offsets[:-1], breaks + 1)
    end = np.append(begin[1:], len(data))
    has_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[has_word], end[has_word]
    text = np.searchsorted(offsets, begin, side="right") - 1
    end = end - (data[end - 1] == 10)
    keys = mix(hashes.spans(begin, end) ^ mix(text.astype(np.uint64)))
    distinct = np.unique(keys, return_index=True)[1]
    count = lambda texts: np.bincount(texts, minlength=len(offsets) - 1)
    return count(text) - count(text[distinct])


def _token_entropy(ids: np.ndarray, starts: np.ndarray, vocabulary: int) -> np.ndarray:
    """Entropy of each text's tokens in bits."""
    lengths = np.diff(starts)
    keys = np.sort(np.repeat(np.arange(len(lengths)), lengths) * vocabulary + ids)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    spread = np.bincount(keys[first] // vocabulary, counts * np.log2(counts), len(lengths))
    return np.log2(np.maximum(lengths, 1)) - spread / np.maximum(lengths, 1)


def measure(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add the measures that the quality rules use to each document.

    Words are runs of characters other than ASCII white space. A null text has no
    words. Columns that already have a measure's name are replaced.
    """
    symbols, spaces, scripts = _marks(SYMBOLS), _marks(b"\t\n\v\f\r "), np.zeros(256, np.int64)
    for k, spans in enumerate(SCRIPT_BYTES.values()):
        for low, high in spans:
            scripts[low : high + 1] = k + 1

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        starts, ends, first = word_spans(data, offsets)
        hashes, codec = SpanHasher(data), load_codec(model_file)
        ids, tokens = codec.encode(column)
        letters = [_per_text(scripts[data] == k + 1, offsets) for k in range(len(SCRIPT_BYTES))]
        measures = [
            np.diff(first),
            _per_text((data & 0xC0 != 0x80) & ~spaces[data], offsets),
            _per_text(symbols[data], offsets),
            _repeated_lines(data, offsets, hashes, starts),
            _repeated_words(hashes.spans(starts, ends), first, 5),
            np.diff(tokens),
            _per_text(codec.is_byte[ids], tokens),
            _token_entropy(ids.astype(np.int64), tokens, len(codec.texts)),
            np.array(["none", *SCRIPT_BYTES])[np.stack([np.zeros(len(column)), *letters]).argmax(axis=0)],
        ]
        return [pa.array(m) for m in measures]

    return add_columns(docs, text, MEASURES, compute)


def base_failed() -> Column:
    """Too few words, or over a fifth of them in passages that the document repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def least_entropy(long_text: float) -> Column:
    """Least entropy for a document's length: few tokens cannot show a vocabulary's whole spread.

    The bound falls by 0.04 bits times the square of the halvings below 8192 tokens.
    """
    halvings = F.greatest(F.lit(0.0), 13 - F.log2(F.greatest(F.col("n_tokens"), F.lit(1)).cast("double")))
    return long_text - 0.04 * halvings * halvings


def in_bands(bands: dict[str, tuple[float, float, float, float]] = BANDS) -> Column:
    """Whether a document's fertility lies within the bands of its script."""
    tokens = F.greatest(F.col("n_tokens"), F.lit(1))
    fertility, fallback = F.col("word_chars") / tokens, F.col("n_byte_tokens") / tokens
    inside = F.lit(False)
    for script, (least, most, most_bytes, entropy) in bands.items():
        inside |= (F.col("script") == script) & fertility.between(least, most) & (fallback <= most_bytes) & (F.col("token_entropy") >= least_entropy(entropy))
    return inside


def judge(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add the measures, base_failed and kept to every document; nothing is dropped.

    Null, empty and very short texts fail the base rules.
    """
    return measure(docs, model_file, text).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & in_bands())
