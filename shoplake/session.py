"""Session helpers: the shared folder for outputs, state and checkpoints."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that write tables, stream state or lineage-cutting checkpoints put them under this
    folder, which every executor can reach.  It must be set by whoever starts the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """Output folder of one job under the shared folder; with ``base`` (the input folder) one
    sub-folder per input, so runs over different table folders never share outputs."""
    root = f"{shared_dir(spark)}/shoplake/{job}"
    if base is None:
        return root
    return f"{root}/{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared folder.

    Spark takes ``spark.checkpoint.dir`` into the context only at start-up; when a session names
    the folder later, it is applied here before the first checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
