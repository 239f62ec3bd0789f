"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables, checkpoints or round-trip files put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only when the
setting is absent on a local master is a fresh local folder created and set, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; creates and sets a local one only on a local master."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name a shared folder"
        )
    root = tempfile.mkdtemp(prefix="tvlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (for tools that need one, such as embedded Derby)."""
    return path[len("file:"):] if path.startswith("file:") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result's plan is a plain file scan: iterative jobs keep a constant-size plan however
    many rounds they run, and a lost executor recomputes from the written table, not from the
    start of the job.
    """
    path = new_work_dir(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
