"""Session helpers: the shared work folder and a local session for tools and tests."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write below it, so every executor and a
    restarted driver can see the files. It is read from the session and never guessed.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # In local mode every task runs on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinemetric-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "cinemetric") -> SparkSession:
    """A local session with the settings the library assumes: UTC, adaptive execution."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def save_table(df, path: str):
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the table back cuts the lineage: later steps, and any task retried after
    an executor is lost, start from the written files instead of recomputing.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
