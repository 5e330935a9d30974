"""Fill-in-the-middle examples: a text is cut twice and its middle moved to the end.

Where to cut is given as ranks: so many units (characters or words) from the start.
An indexable skip list over the bytes of the texts turns ranks into places. Its
bottom lane has a link for each byte, and each express lane above links LANE_STEP
times as far. Every link carries how many units and how many characters begin below
it, so a search that starts on the fastest lane and drops a lane whenever the next
link would pass the rank ends exactly there, and knows the place in characters too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.text import add_columns, text_bytes, word_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
#: How many links of a lane one link of the next lane spans.
LANE_STEP = 16


class SkipList:
    """Places in a byte array by rank, where `units` and `characters` mark the bytes that begin one."""

    def __init__(self, units: np.ndarray, characters: np.ndarray):
        self.size = len(units)
        self.lanes = [np.stack([units, characters]).astype(np.int64)]
        while self.lanes[-1].shape[1] > LANE_STEP:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, below.shape[1], LANE_STEP), axis=1))

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte at which the unit of each rank (from 0) begins, and the characters before it.

        The rank after the last unit leads to the end.
        """
        link, passed = np.zeros(len(ranks), np.int64), np.zeros((2, len(ranks)), np.int64)
        for lane in reversed(self.lanes):
            link *= LANE_STEP
            moving = np.arange(len(ranks))
            while len(moving := moving[link[moving] < lane.shape[1]]):
                ahead = passed[:, moving] + lane[:, link[moving]]
                on = ahead[0] <= ranks[moving]
                moving = moving[on]
                passed[:, moving] = ahead[:, on]
                link[moving] += 1
        return np.minimum(link, self.size), passed[1]


def _unit_starts(data: np.ndarray, offsets: np.ndarray, characters: np.ndarray, units: str) -> np.ndarray:
    """Marks the first byte of each unit. A word takes the white space before it; a text's last word also what follows."""
    if units == "characters":
        return characters
    starts, ends, first = word_spans(data, offsets)
    marked = np.zeros(len(data), bool)
    opens = np.zeros(len(starts), bool)
    opens[first[:-1][first[:-1] < first[1:]]] = True
    marked[ends[:-1][~opens[1:]] if len(starts) else []] = True
    begin, end = offsets[:-1], offsets[1:]
    marked[begin[begin < end]] = True
    return marked


def draws(key: str, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the key and the seed alone. A null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, suffix_first: int = 20, units: str = "characters", seed: int = 1
) -> DataFrame:
    """Add the infilling example of each text, with its form and the sizes of its parts.

    Adds n_units, form (psm, spm or plain), prefix_chars, middle_chars and example.
    `percent` of the texts are cut, and `suffix_first` percent of those have the suffix
    before the prefix (spm). The others stay as they are (plain), as do empty texts and
    texts that hold a marker; their part sizes are null. A null text counts as an empty
    one. Cuts depend on the key and the seed alone, so repeated rows give the same example.
    Columns that already have one of the new names are replaced.
    """
    if units not in ("characters", "words"):
        raise ValueError(f"no such unit: {units}")
    added = ("n_units", "form", "prefix_chars", "middle_chars", "example")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    first, second, chosen, order = draws(f"`{key}`", seed)
    plain = (F.length(whole) == 0) | whole.rlike(MARKERS) | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    drawn = docs.select(*kept, F.struct(whole.alias("text"), first.alias("first"), second.alias("second"), form.alias("form")).alias("__drawn"))

    def compute(column: pa.Array) -> list[pa.Array]:
        texts, form = column.field("text"), column.field("form")
        data, offsets = text_bytes(texts)
        characters = (data & 0xC0) != 0x80
        starts = _unit_starts(data, offsets, characters, units)
        before = np.concatenate([[0], np.cumsum(starts)])[offsets]
        n = np.diff(before)
        cuts = np.sort([column.field(c).to_numpy() % (n + 1) for c in ("first", "second")], axis=0)
        places, passed = SkipList(starts, characters).find(np.concatenate([before[:-1], *(before[:-1] + cuts)]))
        (_, low, high), (begin, to_low, to_high) = places.reshape(3, -1), passed.reshape(3, -1)
        raw, examples = data.tobytes(), []
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for kind, a, b, c, d in zip(form.to_pylist(), offsets.tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
            parts = [marks[0] + raw[a:b], marks[1] + raw[c:d], marks[2] + raw[b:c]]
            examples.append(raw[a:d] if kind == "plain" else b"".join(parts if kind == "psm" else [parts[1], parts[0], parts[2]]))
        uncut = np.array(form.to_pylist(), object) == "plain"
        sizes = [pa.array(size, mask=uncut) for size in (to_low - begin, to_high - to_low)]
        return [pa.array(n), form, *sizes, pa.array(examples, pa.binary()).cast(pa.string())]

    columns = "n_units long, form string, prefix_chars long, middle_chars long, example string"
    return add_columns(drawn, "__drawn", columns, compute).drop("__drawn")


def restore(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, MARKERS)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(example)
    )
