"""Where jobs put the datasets they publish when no path is given.

Checkpoints and run outputs live under the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets
a private folder of its own (as in tests); on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure checkpoints go there."""
    sc = spark.sparkContext
    configured = _configured(spark)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="barlytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and continue from there.

    Used where a plan reads the same expensive intermediate twice (Spark
    would otherwise recompute it for each branch) and to cut long lineages;
    a checkpoint survives the loss of executors, unlike a cached copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
