"""Where tables live: reading the given tables and writing warehouse layers.

Written tables go under a shared folder. By default that is the folder the
session names in ``spark.checkpoint.dir`` (shared storage on a cluster); a
``tellerflow.warehouse.dir`` setting overrides it. Every run writes to a fresh
sub-folder, so nothing earlier is ever removed or overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "tellerflow.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts.

    Uses ``tellerflow.warehouse.dir`` when set, else the session's
    ``spark.checkpoint.dir``. Fails when neither is set: a machine-local
    temporary folder would not survive a lost executor on a cluster.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the session's shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tellerflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_layer(df: DataFrame, root: str, layer: str, table: str, mode: str = "overwrite") -> str:
    """Store a table of a layer (bronze, silver or gold) as Parquet and return its path."""
    path = layer_path(root, layer, table)
    df.write.mode(mode).parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, table))
