"""Joins that stay balanced when a few keys hold many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.ranking import with_global_rank


def join_counted(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Left join of ``rows`` with a table of one row per key, whose ``count`` says how many rows the key has.

    Fewer than 1000 keys can each hold over a thousandth of the rows. Those meet
    their rows by broadcast, so no task gets all rows of one key; the others are
    joined by a shuffle.
    """
    total = per_key.agg(F.sum(count)).scalar()
    frequent = F.broadcast(per_key.filter(F.col(count) * 1000 > total))
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(per_key, key, "left")
    return rows.join(frequent, key).unionByName(others)


def unpaired(rows: DataFrame, others: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """The ``rows`` left over when each is paired with one row of ``others`` equal in ``columns``.

    NULL equals NULL. Among equal rows, those first by ``order`` are paired; it must tell them apart.
    """
    placed = with_global_rank(rows.withColumn("_same", F.struct(*columns)), ["_same", order], "_place")
    pairs = others.groupBy(F.struct(*columns).alias("_same")).agg(F.count(F.lit(1)).alias("_pairs"))
    groups = placed.groupBy("_same").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    surplus = groups.join(pairs, "_same", "left").fillna(0, "_pairs").filter(F.col("_pairs") < F.col("_rows")).checkpoint()
    found = join_counted(placed, surplus, "_same", "_rows")
    return found.filter(F.col("_place") - F.col("_first") >= F.col("_pairs")).select(*rows.columns)


def possible_matches(rows: DataFrame, hashed: Column, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The ``rows`` whose hash may be one of those in the only column of ``wanted``, found without a shuffle of rows.

    Each wanted hash sets one of ``bits`` bits. They are broadcast in rows of 4 KB, 8 MB
    in all by default, whatever the data. Rows that share a bit with a wanted hash pass too.
    """
    place = F.pmod(F.col(wanted.columns[0]), F.lit(bits)) + 1
    marked = wanted.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))
    own = F.pmod(hashed, F.lit(bits)) + 1
    position = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.withColumn("__bucket", F.bitmap_bucket_number(own)).join(F.broadcast(marked), "__bucket")
    return met.where(F.getbit(byte, position % 8) == 1).select(*rows.columns)
