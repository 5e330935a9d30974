"""Linking client numbers that belong to one person.

Two clients link when they share a non-NULL email, a non-NULL mobile number,
or the same upper-cased first and last name with the same birth date. People
are the connected components of these links.

The graph is bipartite: clients on one side, shared values ("groups") on the
other, so a value shared by many clients costs one edge per client instead of
one per pair. The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.components import connected_components

_SEP = "\u0001"


def identity_links(dim_client: DataFrame) -> DataFrame:
    """(client_number, group) memberships for every linking value shared by two or more clients."""
    name_key = F.concat_ws(
        _SEP, F.upper("first_name"), F.upper("last_name"), F.col("date_of_birth").cast("string")
    )
    has_name = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull()
    parts = [
        dim_client.filter(F.col("email").isNotNull()).select(
            "client_number", F.concat(F.lit("email" + _SEP), "email").alias("group")
        ),
        dim_client.filter(F.col("mobile_number").isNotNull()).select(
            "client_number", F.concat(F.lit("mobile" + _SEP), "mobile_number").alias("group")
        ),
        dim_client.filter(has_name).select("client_number", F.concat(F.lit("person" + _SEP), name_key).alias("group")),
    ]
    members = reduce(DataFrame.unionByName, parts).filter(F.col("client_number").isNotNull()).distinct()
    shared = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= 2)
    return members.join(shared.select("group"), "group", "left_semi")


def connected_labels(members: DataFrame) -> DataFrame:
    """Label every client in ``members`` with the smallest client_number of its component."""
    # every group is a node too; its prefix sorts it after all client numbers
    edges = members.select(F.concat(F.lit("0"), "client_number").alias("a"), F.concat(F.lit("1"), "group").alias("b"))
    found = connected_components(edges).filter(F.col("node").startswith("0"))
    return found.select(F.expr("substring(node, 2)").alias("client_number"), F.expr("substring(component, 2)").alias("label"))


def identity_clusters(dim_client: DataFrame) -> DataFrame:
    """Clients in clusters of two or more: client_number, cluster_id (smallest member), cluster_size."""
    labels = connected_labels(identity_links(dim_client))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("cluster_size") >= 2)
        .select("client_number", F.col("label").alias("cluster_id"), "cluster_size")
        .orderBy("cluster_id", "client_number")
    )
