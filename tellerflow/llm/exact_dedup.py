"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is grouped by
digest, compared with the index by a sort-merge anti-join, and what is new is
appended. Only digests move between machines, never texts.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.storage import stored

KEY = "text_sha256"
INDEX_COLUMNS = f"{KEY} STRING, keep_id BIGINT, group_size BIGINT, batch STRING, row BIGINT"


def normalised(text: str | Column = "text") -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def open_index(spark: SparkSession, name: str, folder: str, buckets: int = 64) -> str:
    """Make the index in `folder` known to the session as table `name`, creating it if need be.

    `buckets` must stay the same for the life of an index; choose it so that a
    bucket of digests (about 100 bytes a text) fits one task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_COLUMNS}) USING parquet "
        f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return name


def add_batch(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Compare a batch of documents with the index, append its new texts, and judge every row.

    Returns for each row of `docs`, dropped ones too: doc_id, keep_id (the
    document that stays for its text), group_size (rows with the text in the
    batch that first brought it), kept, and text_sha256. Of equal new texts the
    row with the largest doc_id stays; of repeated rows with that doc_id, one.
    Rows without a doc_id stay only if no equal text has one. Null and empty
    texts are equal. An empty batch changes nothing.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(normalised(), 256).alias(KEY), F.monotonically_increasing_id().alias("row")), "text_digests")
    groups = rows.groupBy(KEY).agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).select(KEY).hint("merge"), KEY, "left_anti")
    new = new.select(KEY, F.col("best.doc_id").alias("keep_id"), "group_size", F.lit(batch).alias("batch"), F.col("best.row").alias("row"))
    new.repartition(buckets, KEY).write.insertInto(index)
    spark.catalog.refreshTable(index)

    entries = spark.table(index).withColumnRenamed("row", "keep_row")
    # Fewer than 1000 texts can each hold over a thousandth of the rows. They meet
    # their copies by broadcast, so that no task gets all rows of one text.
    frequent = F.broadcast(groups.where(F.col("group_size") * 1000 > rows.count()).select(KEY))
    judged = rows.join(F.broadcast(entries.join(frequent, KEY)), KEY).unionByName(rows.join(frequent, KEY, "left_anti").join(entries, KEY))
    kept = (F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))
    return judged.select("doc_id", "keep_id", "group_size", kept.alias("kept"), KEY, "row")


def keep_new(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """The documents of a batch that add_batch() keeps, with all their columns."""
    stay = add_batch(docs, index, buckets).where("kept").select(F.col(KEY).alias("__key"), F.col("doc_id").alias("__id"))
    keyed = docs.withColumn("__key", F.sha2(normalised(), 256))
    same = (keyed["__key"] == stay["__key"]) & keyed["doc_id"].eqNullSafe(stay["__id"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["__key"]).drop("__key")
