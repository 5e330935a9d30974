"""Client details over time: every version of a client with the deliveries between which it held.

The client dimension keeps one state of each client. Reports on past periods need
the details as they were then, so each delivery is compared with the state before
it, and a difference in any detail starts a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.operators.dimensions import CLIENT_VALUE_COLUMNS, cleanse_clients
from tellerflow.operators.staging import stage_clients

CLIENT_DETAILS = CLIENT_VALUE_COLUMNS[1:]


def client_history(dim_client: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per client and version, with ``valid_from_batch`` and ``valid_until_batch``.

    ``dim_client`` is the state before the first delivery and counts as delivery 0.
    Deliveries apply in order; NULL equals NULL, and an incoming NULL overwrites. The
    current version of a client has no ``valid_until_batch``.

    Each delivery holds a client once after staging, so the window sees at most one
    row per client and delivery, however many events the client has.
    """
    incoming = cleanse_clients(stage_clients(deliveries, ["batch_number"]), keep=["batch_number"])
    states = dim_client.select(F.lit(0).alias("batch_number"), *CLIENT_VALUE_COLUMNS).unionByName(incoming)
    in_order = Window.partitionBy("client_number").orderBy("batch_number")
    details = F.struct(*CLIENT_DETAILS)
    versions = states.withColumn("_before", F.lag(details).over(in_order)).filter(~details.eqNullSafe(F.col("_before")))
    return versions.select(
        "client_number",
        F.row_number().over(in_order).alias("version"),
        *CLIENT_DETAILS,
        F.col("batch_number").alias("valid_from_batch"),
        F.lead("batch_number").over(in_order).alias("valid_until_batch"),
    )


def details_at(history: DataFrame, batch_number: int) -> DataFrame:
    """Each client's details as they were once ``batch_number`` had been applied."""
    valid = (F.col("valid_from_batch") <= batch_number) & (
        F.col("valid_until_batch").isNull() | (F.col("valid_until_batch") > batch_number)
    )
    return history.filter(valid).select(*CLIENT_VALUE_COLUMNS)
