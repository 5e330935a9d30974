"""Shards of nearly equal bytes, through a fixed set of virtual slots.

Records are hashed into some thousands of slots. Only a slot's total is needed to
place it, so the map from slots to shards is small whatever the data. Each edit of
the map is stored as a new version; rebalancing moves as few slots as it can.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096
MAP_COLUMNS = "version INT, virtual_slot INT, shard INT, bytes BIGINT, first_place BIGINT"


def virtual_slot(*columns: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int").alias("virtual_slot")


def first_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each slot: the largest slots first, each to the lightest shard."""
    load, placed = [(0, s) for s in range(shards)], {}
    for slot in sorted(sizes, key=lambda k: (-sizes[k], k)):
        total, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (total + sizes[slot], shard))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """An edited map for new slot sizes or another number of shards.

    Slots move one at a time from the heaviest shard to the lightest, until the
    heaviest is within `tolerance` of the mean or no move helps. Slots that are
    new, or whose shard is gone, go to the lightest shard first.
    """
    placed = {slot: s for slot, s in placed.items() if s < shards and slot in sizes}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda k: (-sizes[k], k)):
        placed[slot] = load.index(min(load))
        load[placed[slot]] += sizes[slot]
    while max(load) > sum(load) / shards * (1 + tolerance):
        heavy, light = load.index(max(load)), load.index(min(load))
        fits = [slot for slot, s in placed.items() if s == heavy and 0 < sizes[slot] < load[heavy] - load[light]]
        if not fits:
            break
        half = (load[heavy] - load[light]) / 2
        slot = min(fits, key=lambda k: (abs(sizes[k] - half), k))
        placed[slot] = light
        load[heavy] -= sizes[slot]
        load[light] += sizes[slot]
    return placed


def slot_map(records: DataFrame, shards: int, earlier: DataFrame | None = None) -> DataFrame:
    """The next version of the map, for records with a virtual_slot and a size.

    Returns version, virtual_slot, shard, bytes and first_place (how many records
    of the shard stand in slots before this one): a row for each slot in use.
    `earlier` holds the versions so far, the latest of which is edited. Sizes that
    are null count as 0. Repeated rows count as often as they occur. Without records
    the version has no rows.
    """
    totals = {r["virtual_slot"]: r for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    sizes = {slot: r["bytes"] or 0 for slot, r in totals.items()}
    version, placed = 1, None
    if earlier is not None and (last := earlier.agg(F.max("version")).first()[0]) is not None:
        version = last + 1
        placed = {r["virtual_slot"]: r["shard"] for r in earlier.where(F.col("version") == last).collect()}
    placed = first_map(sizes, shards) if placed is None else rebalance(placed, sizes, shards)
    rows, seen = [], [0] * shards
    for slot in sorted(placed):
        rows.append((version, slot, placed[slot], sizes[slot], seen[placed[slot]]))
        seen[placed[slot]] += totals[slot]["n"]
    return records.sparkSession.createDataFrame(rows, MAP_COLUMNS)


def open_maps(spark: SparkSession, name: str, folder: str) -> str:
    """Make the map versions in `folder` known to the session as table `name`, creating it if need be."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({MAP_COLUMNS}) USING parquet LOCATION '{folder}'")
    return name


def next_version(records: DataFrame, shards: int, maps: str) -> DataFrame:
    """Edit the latest map in the table `maps` for these records, append the result as a new version and return it."""
    edited = slot_map(records, shards, records.sparkSession.table(maps))
    edited.coalesce(1).write.insertInto(maps)
    return edited


def place(records: DataFrame, placed: DataFrame, order: list[str]) -> DataFrame:
    """Add each record's shard and its place there, gapless from 0.

    Records are numbered within their virtual slot in the given order; the map,
    of one row for each slot, is broadcast. Columns named shard, place, first_place
    or __within are replaced. Repeated rows get places of their own, nulls come first
    in the order, and an empty table gives an empty result.
    """
    records = records.drop("shard", "place", "first_place", "__within")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    out = records.withColumn("__within", within).join(F.broadcast(placed.select("virtual_slot", "shard", "first_place")), "virtual_slot")
    return out.withColumn("place", F.col("first_place") + F.col("__within")).drop("first_place", "__within")
