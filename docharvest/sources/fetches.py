"""The fetch log: successful pages, failures and the latest page per key.

``page_fetches`` holds one row per HTTP GET; the same fetch can appear more
than once (identical copies sharing a ``fetch_id``) and rows arrive out of
time order.  Every job here is written so copies and arrival order do not
change the result: winners are picked by ``(fetched_at, fetch_id)`` and
counts are distinct counts of ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.functions.columns import decode_body, is_success

PAGE_COLUMNS = ("site_id", "url", "kind", "fetch_id", "fetched_at")


def successful(fetches: DataFrame, kinds=None) -> DataFrame:
    """Fetches answered 200 with a body, optionally of the given kinds."""
    df = fetches.where(is_success())
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    return df


def latest_by(df: DataFrame, keys, columns) -> DataFrame:
    """One row per key: the row with the greatest ``(fetched_at, fetch_id)``.

    Written as a ``max_by`` aggregate so the map side keeps only the newest
    row per key before the shuffle; a URL fetched thousands of times sends
    one row per input partition, which also tames hot sites.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in columns if c not in keys]
    winner = F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id")).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def spread_for_parsing(pages: DataFrame, keys) -> DataFrame:
    """Hash-spread chosen pages over at least one partition per core before parsing.

    Parsing is CPU-bound Python, so the task count matters more than the
    bytes per task.  An explicit partition count keeps adaptive execution
    from coalescing a small shuffle into one task; on a cluster the count is
    the larger of the core count and ``spark.sql.shuffle.partitions``.  The
    spread is keyed by a hash of the keys, not the keys themselves, so the
    optimizer does not drop it as a copy of the aggregate's partitioning.
    """
    spark = pages.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [keys] if isinstance(keys, str) else list(keys)
    return pages.repartition(n, F.xxhash64(*keys))


def latest_pages(fetches: DataFrame, keys="url", kinds=None, with_text=True) -> DataFrame:
    """Latest successful fetch per key, with its body decoded to text.

    Decoding happens after the winner is chosen, so only one body per key
    is ever decoded; the winners are spread for parallel parsing.
    """
    cols = list(PAGE_COLUMNS) + (["content", "charset"] if with_text else [])
    latest = latest_by(successful(fetches, kinds).select(*cols), keys, cols)
    if with_text:
        latest = spread_for_parsing(latest, keys).withColumn("text", decode_body()).drop("content", "charset")
    return latest


def failure_reason() -> F.Column:
    """Coded reason for an unsuccessful fetch, by its status alone: an answer 200 fails only without a body."""
    return (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") == 200, F.lit("empty_body"))
        .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string")))
    )
