"""Materialising intermediate tables and choosing join strategies.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``
(or one given by the caller), never to a machine-local folder, so a lost
executor never loses a finished stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table broadcast to every task: one row per category, a few dozen
# bytes each, so a million rows stays well under the broadcast limits.
MAX_BROADCAST_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (one machine, so
    a local folder is shared by every task), a fresh temporary folder is used.
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="termselect-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor never
    recomputes the upstream stages), and Parquet keeps the intermediate table
    columnar and compressed. It is read back with the schema it was written
    with, never an inferred one. Each call writes a new folder; tables are
    not deleted by the library (the checkpoint folder's retention applies).
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/termselect-{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialized: bool = False) -> DataFrame:
    """Broadcast hint only after counting at most ``max_rows + 1`` rows.

    Unless the caller says the rows are already materialised (read from a
    checkpoint or a saved table), they are materialised first, so the count
    and the join read the same rows. Larger tables are returned as they are
    and joined by shuffle.
    """
    small = df if materialized else materialize(df)
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to the number of partitions in ``spark.termselect.text.partitions``.

    A Parquet file is split by row groups, so one large row group is read by a single
    task. Where that leaves cores idle, set the number; without it the rows stay as they
    are read and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get("spark.termselect.text.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
