"""A bounded sample of labelled texts, to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 20


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Text and label of about `most` labelled keys at most, picked by a hash of the key.

    The sample is drawn from keys and labels alone, which makes it small enough to be
    sent to the texts; no text is shuffled. A key with several labels counts with the
    greatest. Keys and labels that are null are left out.
    """
    known = labels.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull())
    known = known.groupBy(F.col(f"`{key}`").alias("__key")).agg(F.max(f"`{label}`").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("__key"), F.lit(PARTS)) < int(share * PARTS))
    return docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").alias("text")).join(F.broadcast(picked), "__key")
