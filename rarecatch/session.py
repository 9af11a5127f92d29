"""Session helpers: building a session for scripts and finding shared storage.

Library operators never create a session; they use the one their input
DataFrames belong to.  Intermediate tables that must survive executor loss
are written under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which must be shared storage on a real cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "rarecatch", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Extra Spark settings are passed by their full keys, e.g.
    ``build_session(**{"spark.sql.shuffle.partitions": "64"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    for k, v in {**defaults, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  When neither is set, a session with a
    local master uses a folder under its warehouse location; on a cluster
    that could be a folder of one machine only, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = os.path.join(warehouse, "_rarecatch_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    root = checkpoint_dir(spark)
    return os.path.join(root, "rarecatch", f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model fitting, repeated passes) so a lost
    executor re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
