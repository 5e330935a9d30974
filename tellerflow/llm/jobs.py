"""The corpus operators applied to stored tables, as functions of (spark, data_dir).

Vocabulary files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm import exact_dedup, fertility, infilling, packing, periodic, pieces, quality_model, sharding, shingle_join, suffix_dedup, toxicity, url_filter
from tellerflow.llm.storage import stored
from tellerflow.sources.storage import new_run_dir, read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_codec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return fertility.judge(docs, vocabulary("piece_bpe_32k.model")).select(*columns, "n_tokens", "n_byte_tokens", "token_entropy", "script")


def best_fit_packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    cut = packing.token_pieces(docs, vocabulary("byte_bpe_50k.tiktoken"), special={"<|endoftext|>": 50256})
    sizes = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(sizes, "token_pieces"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    return toxicity.score_texts(docs, read_table(spark, data_dir, "labels").where(~held_out))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


UNWANTED_HOSTS = r"(^|[.-])(casino|bets?|pills|adult|porn|spam|ads)([.-]|$)"


def url_labels() -> Column:
    """Block for hosts with unwanted words, and allow for four fifths of the others, chosen by hash.

    The rules have no part in it, so that no top domain counts as good or bad
    because a rule names it.
    """
    return F.when(F.col("host").rlike(UNWANTED_HOSTS), "block").when(F.crc32("host") % 5 != 0, "allow")


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page. The trees learn from `url_labels`."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES, url_labels()).drop("url")


def new_text_index(spark: SparkSession) -> str:
    """An empty digest index in a fresh shared folder."""
    folder = new_run_dir(spark, "text_index")
    return exact_dedup.open_index(spark, f"text_index_{folder[-12:]}", folder)


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents compared by text, through a new digest index in the shared folder."""
    return exact_dedup.add_batch(read_table(spark, data_dir, "documents").select("doc_id", "text"), new_text_index(spark)).drop("row")


def new_slot_maps(spark: SparkSession) -> str:
    """A table for versions of the slot map, in a fresh shared folder."""
    folder = new_run_dir(spark, "slot_maps")
    return sharding.open_maps(spark, f"slot_maps_{folder[-12:]}", folder)


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 with nearly equal bytes, and its place there, by the first version of a stored slot map."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    records = stored(sized.withColumn("virtual_slot", sharding.virtual_slot("doc_id", "text_crc32")), "shard_records")
    placed = sharding.place(records, sharding.next_version(records, 24, new_slot_maps(spark)), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85 % of their 4-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def suffix_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once passages of 100 bytes that occur before are gone."""
    cut = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), 100)
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's infilling example by form, part sizes and digests, and the digest of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    rebuilt = infilling.restore(F.col("example"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each text: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic.collapse_runs(docs)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    first = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    longest = found.withColumn("longest", F.get(first, F.lit(0)))
    length = -F.col("longest.size")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def quality_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return quality_model.score_texts(docs, labels).drop("text")
