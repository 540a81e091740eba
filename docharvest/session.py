"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution (partition
# coalescing and skew-join splitting at runtime) and Arrow for Python batches.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master="local[*]", shuffle_partitions=8, app="docharvest", extra=None):
    """A session for local runs and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir``; every executor must be able to read
    what is written there, so a machine-local folder is never substituted.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/docharvest/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder under the shared one that all runs of ``job`` over the tables of ``root`` have in common."""
    return f"{shared_dir(spark)}/docharvest/{job}/of-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:24]}"
