"""Where jobs keep staged data, stores and stream checkpoints.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so that any executor can read what another wrote
and a lost executor costs a recomputation, not data.  Only when that
setting is absent (a local session) is a folder under the SQL warehouse
used, and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_beaconflow_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, unique across runs."""
    return f"{work_root(spark)}/beaconflow/{label}-{uuid.uuid4().hex[:12]}"
