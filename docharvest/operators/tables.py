"""Keyed tables that jobs upsert into, stored as versioned Parquet folders.

A table lives under ``root`` as ``version=N`` sub-folders, each a complete
snapshot written by one Spark job (files become visible when the job
commits).  The current table is the highest version.  An upsert reads the
current version, merges the new rows by key and writes version ``N + 1``;
a replay that passes the same ``version`` overwrites that version with the
same rows, so reruns and restarted micro-batches change nothing.

With a table format such as Delta Lake on the cluster, the same merge is a
``MERGE INTO``; this layout needs nothing beyond Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose write job has committed; a half-written folder has no ``_SUCCESS`` file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    base = hadoop.Path(root)
    filesystem = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.exists(base):
        return []
    names = [status.getPath().getName() for status in filesystem.listStatus(base)]
    return sorted(
        int(name.removeprefix("version=")) for name in names
        if name.startswith("version=") and filesystem.exists(hadoop.Path(f"{root}/{name}/_SUCCESS"))
    )


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version (optionally below a bound), or None for a new table."""
    return max((v for v in committed_versions(spark, root) if below is None or v < below), default=None)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    v = current_version(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}")


def next_part(spark: SparkSession, root: str) -> str:
    """Folder for the next part of a table that only grows; the part counts once its write job has committed."""
    return f"{root.rstrip('/')}/version={max(committed_versions(spark, root), default=-1) + 1}"


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed parts of a growing table; a table without any is empty."""
    parts = [f"{root.rstrip('/')}/version={v}" for v in committed_versions(spark, root)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path`` (a shared folder) and read it back.

    Cuts lineage in one job; a lost executor later re-reads the table
    instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_latest(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct."""
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys]
    w = F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("_w")
    return rows.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys, order, version: int | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``root``; a stored row is replaced only by a greater ``order``.

    ``version`` pins the version written (a streaming batch uses its batch id,
    so a replayed batch rewrites the same version from the same base).
    Returns the new current table.
    """
    base_v = current_version(spark, root, below=version)
    target = (0 if base_v is None else base_v + 1) if version is None else version
    merged = updates
    if base_v is not None:
        merged = read_version(spark, root, base_v).unionByName(updates.select(*read_version(spark, root, base_v).columns))
    write_version(keep_latest(merged, keys, order), root, target)
    return read_version(spark, root, target)
