"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts are cut into words (a run of spaces and what follows), and each distinct
word of a slice is encoded once. Words of equal length advance together, one
character at a time: substring hashes probe the sorted keys of the vocabulary,
and a vectorised maximum over the pieces that may end at a character stores the
back-pointer.

For a vocabulary of merges, the score of a step is whether merging in order of
rank would leave the two neighbouring pieces apart. A text's encoding is the
only path on which every neighbouring pair passes, so the search finds exactly
the ids of the vocabulary's own encoder. Characters without a piece become the
pieces of their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.llm.text import EncodedWords, add_columns, chunks, gather_runs, mix, text_bytes

SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Marks a character that has no piece of its own, and the start of a word.
_UNKNOWN, _START = -1, -2
#: So many words of one length advance together; their arrays then fit the processor's cache.
BATCH_WORDS = 8192
#: Keys are looked up only if a table of their first bits says that one may exist.
_HINT_SHIFT = np.uint64(42)


def _hint(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, bool)
    table[keys >> _HINT_SHIFT] = True
    return table


class PieceCodec:
    """Vocabulary of a SentencePiece model of merges with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.is_byte = np.zeros(size, bool)
        self.is_byte[self.byte_ids] = True
        self.bytes = [t.replace(SPACE, " ").encode() for t in self.texts]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        for i in set(range(size)) - set(plain) - set(self.byte_ids.tolist()):
            self.bytes[i] = b""
        self._merges(plain, {i: model.get_score(i) for i in plain})

    def _merges(self, plain: list[int], scores: dict[int, float]) -> None:
        """Rank of each merged piece, its two parts, and every pair that merges."""
        ids = {self.texts[i]: i for i in plain}
        self.rank = np.full(len(self.texts), -1, np.int64)
        order = sorted((i for i in plain if len(self.texts[i]) > 1), key=lambda i: (-scores[i], i))
        self.rank[order] = np.arange(len(order))
        self.left, self.right = np.arange(len(self.texts)), np.arange(len(self.texts))
        pairs = {}
        for i in order:
            text = self.texts[i]
            for k in range(1, len(text)):
                if text[:k] in ids and text[k:] in ids:
                    pairs[ids[text[:k]], ids[text[k:]]] = i
        reachable = [i for i in plain if len(self.texts[i]) == 1]
        for i in order:
            parts = [ids.get(c, _UNKNOWN) for c in self.texts[i]]
            while len(parts) > 2:
                found = min(((self.rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs), default=None)
                if found is None:
                    break
                parts[found[1] : found[1] + 2] = [pairs[parts[found[1]], parts[found[1] + 1]]]
            if len(parts) == 2 and pairs.get(tuple(parts)) == i:
                self.left[i], self.right[i] = parts
                reachable.append(i)
        keyed = sorted((a * len(self.texts) + b, self.rank[i]) for (a, b), i in pairs.items())
        self.pair_keys = np.array([k for k, _ in keyed] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([r for _, r in keyed] + [0])
        self.pair_hint = _hint(self.pair_keys[:-1].astype(np.uint64) * _STEP)
        # characters above U+07FF that some longer piece holds; any other one never merges
        self.joined = np.unique([ord(c) for i in plain if len(self.texts[i]) > 1 for c in self.texts[i] if ord(c) > 0x7FF] + [0])
        self.longest = max(len(self.texts[i]) for i in plain)
        codes = [self._hash_text(self.texts[i]) for i in reachable]
        by_key = np.argsort(np.array(codes, np.uint64))
        self.keys = np.append(np.array(codes, np.uint64)[by_key], np.uint64(2**64 - 1))
        self.key_ids = np.append(np.array(reachable)[by_key], _UNKNOWN)
        self.key_hint = _hint(self.keys[:-1])
        self.words = EncodedWords(self.encode_words)

    @staticmethod
    def _hash_text(text: str) -> int:
        value = np.zeros(1, np.uint64)
        for code in mix(np.array([ord(c) for c in text], np.uint64) + np.uint64(1)):
            value = value * _STEP + code
        return int(mix(value)[0])

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging in rank order leaves pieces a and b as neighbours.

        Undoes the merges on both sides, the latest first. The pieces would not
        have come about if their inner parts, meeting at the border, merge at an
        earlier rank than the merge just undone (or at the same rank, when that
        one lies to the right: the leftmost pair merges first).
        """
        apart = np.ones(len(a), bool)
        live = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[live], b[live], np.full(len(live), np.iinfo(np.int64).max)
        while len(live):
            key = a * len(self.texts) + b
            clash = self.pair_hint[key.astype(np.uint64) * _STEP >> _HINT_SHIFT]
            near = np.flatnonzero(clash)
            at = np.searchsorted(self.pair_keys, key[near])
            clash[near] = (self.pair_keys[at] == key[near]) & (self.pair_ranks[at] < limit[near])
            apart[live[clash]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            keep = ~clash & ((rank_a >= 0) | (rank_b >= 0))
            live, a, b, rank_a, rank_b = live[keep], a[keep], b[keep], rank_a[keep], rank_b[keep]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _encode_equal(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Words of one length, a row of characters each: the steps of the best paths, last first.

        Each step holds the rows that take it, with the piece or the character.
        """
        rows, length = codes.shape
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        last = np.full((length + 1, rows), _START)
        size = np.zeros((length + 1, rows), np.int64)
        spans: list[np.ndarray] = []
        for end in range(1, length + 1):
            # the hash of each substring that ends here grows from the one that ended a character before
            spans = [np.zeros(rows, np.uint64), *spans[: self.longest - 1]]
            spans = [s * _STEP + mixed[:, end - 1] for s in spans]
            probes = mix(np.stack(spans))
            found, row = np.nonzero(self.key_hint[probes >> _HINT_SHIFT])
            probes = probes[found, row]
            at = np.searchsorted(self.keys, probes)
            hit = self.keys[at] == probes
            found, row, piece = found[hit], row[hit], self.key_ids[at[hit]]
            passes = self._stay_apart(last[end - 1 - found, row], piece)
            score = np.zeros((len(spans), rows), np.int8)
            score[found[passes], row[passes]] = 1
            last[end] = _UNKNOWN
            last[end, row[passes]] = piece[passes]
            size[end] = score.argmax(axis=0) + 1
        steps, at = [], np.full(rows, length)
        while (row := np.flatnonzero(at > 0)).size:
            piece = last[at[row], row]
            steps.append((row, np.where(piece >= 0, piece, -1 - codes[row, at[row] - 1].astype(np.int64))))
            at[row] -= size[at[row], row]
        return steps

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one word after the other, and where each word's ids start."""
        data = np.frombuffer(SPACE.join(["", *words.to_pylist()]).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        import pyarrow.compute as pc

        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths + 1) - lengths
        at, ids, place = [], [], []
        for length in np.unique(lengths[lengths > 0]):
            same = np.flatnonzero(lengths == length)
            for part in np.array_split(same, 1 + len(same) // BATCH_WORDS):
                for k, (row, piece) in enumerate(self._encode_equal(data[starts[part][:, None] + np.arange(length)])):
                    at.append(part[row])
                    ids.append(piece)
                    place.append(np.full(len(row), -k))
        if not at:
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        at, ids, place = np.concatenate(at), np.concatenate(ids), np.concatenate(place)
        order = np.lexsort((place, at))
        at, ids = at[order], ids[order]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [chr(-1 - c).encode("utf-8", "replace") for c in ids[unknown].tolist()]
            repeat = np.ones(len(ids), np.int64)
            repeat[unknown] = [len(s) for s in spelled]
            first = (np.cumsum(repeat) - repeat)[unknown]
            at, ids = np.repeat(at, repeat), np.repeat(ids, repeat)
            ids[gather_runs(first, repeat[unknown])] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.searchsorted(at, np.arange(len(words) + 1))

    def _cut_around_single(self, data: np.ndarray, cut: np.ndarray) -> None:
        """Cut before and after characters that never merge, so that text without spaces isn't one long word.

        A space symbol in the text merges with spaces after it, so no cut stays there.
        """
        lead = np.flatnonzero(data >= 0xE0)
        if not len(lead):
            return
        size = np.where(data[lead] >= 0xF0, 4, 3)
        code = data[lead].astype(np.int64) & np.where(size == 4, 0x07, 0x0F)
        for k in range(1, 4):
            more = k < size
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        symbol = lead[code == ord(SPACE)] + 3
        cut[symbol[symbol < len(data)]] = False
        alone = ~np.isin(code, self.joined)
        after = (lead + size)[alone]
        cut[lead[alone]] = True
        cut[after[after < len(data)]] = True

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one text after the other, and where each text's ids start."""
        import pyarrow.compute as pc

        column = column.cast(pa.large_string()).fill_null("")
        # a text starts with a space of its own, as the vocabulary expects
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        column = pc.if_else(pc.equal(pc.binary_length(column), 0), empty, pc.binary_join_element_wise(space, column, empty))
        data, offsets = text_bytes(column)
        cut = data == 32
        cut[1:] &= ~cut[:-1]
        self._cut_around_single(data, cut)
        words, index, first = chunks(data, offsets, cut)
        return self.words.ids(words, index, first)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """Texts of the ids; the inverse of encode() for texts free of the space symbol."""
        spelled = np.array([len(b) for b in self.bytes])
        table = np.frombuffer(b"".join(self.bytes), np.uint8)
        data = table[gather_runs((np.cumsum(spelled) - spelled)[ids], spelled[ids])]
        ends = np.concatenate([[0], np.cumsum(spelled[ids])])[starts]
        whole = data.tobytes()
        return pa.array([whole[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.string())


@lru_cache(maxsize=2)
def load_codec(model_file: str) -> PieceCodec:
    """The codec of a model file, read once in each Python worker."""
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the SentencePiece ids of each text as an array column.

    Null and empty texts get an empty array. A column that already has the name
    of the new one is replaced. `model_file` must be readable on every executor.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        values, starts = load_codec(model_file).encode(column)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))]

    return add_columns(docs, text, f"`{ids}` array<int>", compute)


def round_trip(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add both the ids of each text and the text decoded from them, in one pass through Python."""

    def compute(column: pa.Array) -> list[pa.Array]:
        codec = load_codec(model_file)
        values, starts = codec.encode(column)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32())), codec.decode(values, starts)]

    return add_columns(docs, text, f"`{ids}` array<int>, `{decoded}` string", compute)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of SentencePiece ids stands for; a null array gives an empty text."""
    kept = [f for f in encoded.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                starts = batch["__ids"].offsets.to_numpy().astype(np.int64)
                texts = load_codec(model_file).decode(batch["__ids"].flatten().to_numpy().astype(np.int64), starts - starts[0])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], text])

    rows = encoded.select(*[F.col(f"`{f.name}`") for f in kept], F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")).alias("__ids"))
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))
