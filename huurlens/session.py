"""Session helpers: sensible defaults, checkpoint directory and lineage cutting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "huurlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off).

    Used by the command line runner and by tests; on a cluster pass your own session.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Use the shared folder named by ``spark.checkpoint.dir`` for reliable checkpoints.

    The setting is read from the session.  Only when it is unset (a local run or a
    test) a fresh folder is taken, under ``fallback`` or a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            return None
        configured = fallback or tempfile.mkdtemp(prefix="huurlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Later plans start from these files: a lost executor recomputes nothing before
    this point, iterative jobs keep short plans, and readers still get column
    pruning and filter pushdown (which RDD checkpoints lose).
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's written tables inside the shared checkpoint folder.

    Jobs whose result is "what was written" (exports, merges, stream sinks) write
    here when the caller gives no path.  Each call returns a fresh sub folder.
    """
    base = ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder or pass an output path")
    base = base.replace("file:", "", 1) if base.startswith("file:") else base
    return os.path.join(base, "huurlens-out", f"{name}-{uuid.uuid4().hex[:12]}")
