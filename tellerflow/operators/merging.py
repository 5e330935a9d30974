"""Making one client of a person who is registered under several client numbers.

People are the clusters of linked client numbers. The smallest number of a cluster
survives with its key; the facts of the others move to it and keep their own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import MONEY_SUM
from tellerflow.operators.dimensions import CLIENT_VALUE_COLUMNS, DIM_CLIENT_COLUMNS
from tellerflow.operators.facts import FACT_INTERACTION_COLUMNS, INTERACTION_VALUES
from tellerflow.operators.joins import join_counted

ATTRIBUTES = CLIENT_VALUE_COLUMNS[1:]


def merged_people(dim_client: DataFrame, clusters: DataFrame) -> DataFrame:
    """A dimension row per cluster, with ``merged_clients``, its size.

    An attribute comes from the first client number, by code point, that has a value.
    """

    def first_known(column: str) -> Column:
        known = F.when(F.col(column).isNotNull(), F.struct("client_number", column))
        return F.min(known)[column].alias(column)

    values = [first_known(c) for c in ("client_key", *ATTRIBUTES)]
    people = dim_client.join(clusters, "client_number").groupBy("cluster_id")
    merged = people.agg(*values, F.count(F.lit(1)).alias("merged_clients"))
    return merged.withColumnRenamed("cluster_id", "client_number").select(*DIM_CLIENT_COLUMNS, "merged_clients")


def client_moves(dim_client: DataFrame, clusters: DataFrame, people: DataFrame) -> DataFrame:
    """What each client of a cluster became: its number and key, and those of the survivor (itself for one)."""
    survivors = people.select(F.col("client_number").alias("cluster_id"), F.col("client_key").alias("survivor_key"))
    moves = dim_client.join(clusters, "client_number").join(survivors, "cluster_id")
    return moves.select("client_number", "client_key", F.col("cluster_id").alias("survivor_number"), "survivor_key")


def merged_dimension(dim_client: DataFrame, moves: DataFrame, people: DataFrame) -> DataFrame:
    """The client dimension with one row for each person."""
    others = dim_client.join(moves.select("client_key"), "client_key", "left_anti")
    return others.select(*DIM_CLIENT_COLUMNS).unionByName(people.select(*DIM_CLIENT_COLUMNS))


def moved_facts(facts: DataFrame, moves: DataFrame) -> DataFrame:
    """Facts on the survivor's key. ``survivor_key`` stays, NULL for clients outside every cluster."""
    rows = facts.groupBy("client_key").agg(F.count(F.lit(1)).alias("_facts"))
    targets = rows.join(moves.select("client_key", "survivor_key"), "client_key", "left").checkpoint()
    moved = join_counted(facts, targets, "client_key", "_facts")
    return moved.withColumn("client_key", F.coalesce("survivor_key", "client_key")).select(*facts.columns, "survivor_key")


def merged_interactions(moved: DataFrame) -> DataFrame:
    """Interactions of survivors, equal ones as one with the smallest key and their number as ``copies``."""
    of_survivors = moved.filter(F.col("survivor_key").isNotNull())
    return of_survivors.groupBy(*INTERACTION_VALUES).agg(
        F.min("interaction_key").alias("interaction_key"), F.count(F.lit(1)).alias("copies")
    )


def all_interactions(moved: DataFrame, merged: DataFrame) -> DataFrame:
    """The whole interaction table after the merge."""
    others = moved.filter(F.col("survivor_key").isNull()).select(*FACT_INTERACTION_COLUMNS)
    return others.unionByName(merged.select(*FACT_INTERACTION_COLUMNS))


def merge_report(people: DataFrame, fact_transaction: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per survivor: its attributes after the merge, and what it holds now."""
    value = F.sum("amount").cast(MONEY_SUM).alias("total_value")
    transactions = fact_transaction.groupBy("client_key").agg(F.count(F.lit(1)).alias("transaction_count"), value)
    interactions = merged.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("interaction_count"), F.sum(F.col("copies") - 1).alias("interactions_removed")
    )
    held = people.join(transactions, "client_key", "left").join(interactions, "client_key", "left")
    measures = ("transaction_count", "total_value", "interaction_count", "interactions_removed")
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(held.schema[c].dataType)).alias(c) for c in measures}
    return held.select("client_number", "merged_clients", *ATTRIBUTES, *zero.values())
