"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and is stored before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm import exact_dedup, fertility, jobs, packing, shingle_join, suffix_dedup
from tellerflow.llm.storage import stored
from tellerflow.sources.storage import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.judge(docs, jobs.vocabulary("piece_bpe_32k.model")).where("kept").select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.keep_new(docs, jobs.new_text_index(spark))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near-duplicates."""
    dropped = shingle_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur before. Characters that a cut has split are dropped."""
    cut = suffix_dedup.remove_repeats(docs)
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("removed") > 0, rest).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids, each with the pieces of documents that it holds.

    Only lengths are packed. The ids follow by a number of each piece's own, since
    documents may lack a doc_id or share one. Until they are joined, ids take two
    bytes each, which is enough for this vocabulary.
    """
    cut = packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"), id_bytes=2)
    pieces = stored(cut.withColumn("number", F.monotonically_increasing_id()), "token_pieces")
    placed = packing.pack(pieces.select("number", "length")).drop("length")
    return packing.join_sequences(pieces.join(placed, "number"), id_bytes=2)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near-duplicate join", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
