"""Where jobs keep checkpoints, intermediate tables, streaming state and written reports.

Jobs write only below the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never to a machine-local temporary folder. A session on a cluster must name that folder; a
session that runs inside one machine (``local[...]``) may leave it out and then uses its SQL
warehouse folder.

Folders are left in place after a job, because the returned rows may still be read from them.
Whoever owns the checkpoint folder removes old ones, for example with a lifecycle rule or with
``spark.cleaner.referenceTracking.cleanCheckpoints`` for Spark's own checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error if a cluster session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share; this job keeps intermediate tables there")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_vigil_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` as a Parquet table in the shared checkpoint folder.

    Cuts the lineage, so later steps and retries read the table instead of computing it again,
    and tells the optimizer its real size, which decides between broadcast and shuffle joins.
    """
    path = work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, job: str, most_rows: int = 500_000) -> DataFrame:
    """``rows`` computed first and counted, for joining them to a large table.

    Up to ``most_rows`` narrow rows are broadcast, so the large table is not shuffled. More rows
    are left to the optimizer, which knows their size and splits skewed keys of a shuffle join.
    """
    table = written(rows, job)
    return F.broadcast(table) if table.count() <= most_rows else table
