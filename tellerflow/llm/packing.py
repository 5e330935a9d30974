"""Packing of tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit.
Then its smallest piece gives way to two unpacked ones, if two exist that fill
the widened gap more tightly.

Pieces are dealt at random into groups of bounded size, and each group is packed
by itself; a group leaves at most its last sequences part empty.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.text import EncodedWords, chunks, slices, text_bytes

#: How the byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_PIECES = 30_000


class ByteTokens:
    """Byte-level tokenizer read from a file of merge ranks; each distinct word is encoded once.

    `special` gives strings that have an id of their own wherever a text holds them.
    They must not contain spaces.
    """

    def __init__(self, ranks_file: str, special: tuple[tuple[str, int], ...] = ()):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))
        self.words = EncodedWords(self._encode_words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.tokenizer.encode(w, allowed_special="all") for w in words.to_pylist()]
        starts = np.cumsum([0, *map(len, ids)])
        return np.fromiter((i for word in ids for i in word), np.int32, starts[-1]), starts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one text after the other, and where each text's ids start."""
        data, offsets = text_bytes(column)
        # No token spans a space that follows a visible character. The last byte
        # shows one if it is ASCII, or ends a two-byte character above U+00BF.
        cut = data == 32
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut[1:] &= visible[:-1]
        return self.words.ids(*chunks(data, offsets, cut))


@lru_cache(maxsize=2)
def load_tokens(ranks_file: str, special: tuple[tuple[str, int], ...] = ()) -> ByteTokens:
    """The tokenizer of a file, read once in each Python worker."""
    return ByteTokens(ranks_file, special)


def token_pieces(docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0, special: dict[str, int] | None = None, id_bytes: int = 4) -> DataFrame:
    """Tokenise each text, end it with `end_id` and cut it into pieces of at most `size` tokens.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, and ids (unsigned little-endian, of 4 bytes each, or of 2 for less disk
    and shuffle if the vocabulary has no id above 65535). Only the first piece of
    a document that is longer than `size` may be shorter than that. Null and empty
    texts give one piece that holds the end alone. Repeated rows are packed as
    often as they occur. `ranks_file` must be readable on every executor. Strings
    in `special` become the id given there; without it they are ordinary text.
    """
    own_ids = tuple((special or {}).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(ranks_file, own_ids)
        if max(tokens.tokenizer.max_token_value, end_id) >= 256**id_bytes:
            raise ValueError(f"{ranks_file} has ids that do not fit into {id_bytes} bytes")
        for batch in slices(batches):
            ids, starts = tokens.encode(batch["text"])
            ids = np.insert(ids, starts[1:], end_id).astype(f"<u{id_bytes}")
            starts = starts + np.arange(len(starts))
            total = np.diff(starts)
            n = -(-total // size)
            row = np.repeat(np.arange(len(total)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            short = total - (n - 1) * size
            start = np.where(piece == 0, 0, short[row] + (piece - 1) * size)
            length = np.where(piece == 0, short[row], size)
            cuts = np.append(starts[row] + start, starts[-1]).astype(np.int64) * id_bytes
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no length may exceed `size`.

    The lengths still unpacked are kept as the bits of one integer, and mirrored
    in another, so that the longest that fits, or a pair with a given sum, takes
    a few operations on whole integers.
    """
    order = np.argsort(lengths, kind="stable")
    by_length = {int(n): rows.tolist() for n, rows in zip(*_split(lengths[order], order))}
    there = sum(1 << n for n in by_length)
    mirrored = sum(1 << (size - n) for n in by_length)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> tuple[int, int]:
        nonlocal there, mirrored
        row = by_length[n].pop()
        if not by_length[n]:
            there ^= 1 << n
            mirrored ^= 1 << (size - n)
        return n, row

    def give_back(n: int, row: int) -> None:
        nonlocal there, mirrored
        by_length[n].append(row)
        there |= 1 << n
        mirrored |= 1 << (size - n)

    number = 0
    while there:
        packed, gap = [], size
        while fits := there & ((2 << gap) - 1):
            packed.append(take(fits.bit_length() - 1))
            gap -= packed[-1][0]
        smallest = packed[-1][0]
        for total in range(gap + smallest, smallest, -1) if gap and there else ():
            pairs = there & (mirrored >> (size - total))
            if total % 2 == 0 and pairs >> (total // 2) & 1 and len(by_length[total // 2]) < 2:
                pairs ^= 1 << (total // 2)
            if pairs:
                longer = pairs.bit_length() - 1
                out = packed.pop()
                packed += [take(longer), take(total - longer)]
                give_back(*out)
                break
        at = 0
        for n, row in packed:
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def _split(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct, first = np.unique(values, return_index=True)
    return distinct, np.split(rows, first[1:])


def pack(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces with a `length` from 1 to `size`.

    The table must be stored (a file scan or a checkpoint): rows are dealt to
    groups by their place in it. Columns named sequence_id, offset or __group are
    replaced. An empty table gives an empty result.
    """
    kept = pieces.drop("sequence_id", "offset", "__group")
    groups = -(-kept.count() // group_pieces) or 1
    dealt = kept.withColumn("__group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(group["length"].to_numpy(), size)
        return group.drop(columns="__group").assign(sequence_id=(int(group["__group"].iloc[0]) << 32) + sequence, offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return dealt.groupBy("__group").applyInPandas(run, f"{columns}, sequence_id long, offset long")


def join_sequences(packed: DataFrame, id_bytes: int = 4) -> DataFrame:
    """Each sequence's length, token ids and pieces in their order, from packed pieces with their ids.

    The pieces' ids have `id_bytes` bytes each, those of the sequences always 4.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    gathered = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    joined = gathered.select("sequence_id", "length", ids.alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                wide = [np.frombuffer(ids, f"<u{id_bytes}").astype("<u4").tobytes() for ids in rows["ids"].to_pylist()]
                yield rows.set_column(rows.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))

    return joined if id_bytes == 4 else joined.mapInArrow(widen, joined.schema)
