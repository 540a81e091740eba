"""Crawl health over the fetch log: successes, failures, current pages, changes and latency.

Copies of a fetch share a ``fetch_id``; counts are distinct counts of it and
winners are picked by ``(fetched_at, fetch_id)``, so copies and late rows do
not change any result.  Bodies are moved only where a job returns them:
everything else works on narrow columns or on a digest of the body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.functions.columns import decode_body, is_success, utc_date
from docharvest.operators.ranking import previous_within
from docharvest.operators.tables import upsert
from docharvest.session import run_dir
from docharvest.sources.fetch_log import fetch_log
from docharvest.sources.fetches import failure_reason, latest_by
from docharvest.sources.tables import read_table

FETCH_COLUMNS = ["fetch_id", "site_id", "url", "kind", "fetched_at"]


class FetchFailedError(RuntimeError):
    """Raised under the ``raise`` policy when any fetch in the log failed."""


def distinct_fetches(fetches: DataFrame, columns) -> DataFrame:
    """One row per fetch_id over the given columns (copies are identical rows)."""
    return fetches.select(*columns).dropDuplicates(["fetch_id"])


def successful_fetches(spark: SparkSession, root: str, policy="skip", quarantine_path=None) -> DataFrame:
    """Successful fetches with decoded text; the rest go to a quarantine.

    ``skip`` writes failures (fetch_id, status, error) to ``quarantine_path``
    (a fresh folder under the shared folder by default) and returns the
    successes; ``raise`` fails the job when any fetch failed.
    """
    fetches = read_table(spark, root, "page_fetches")
    failed = distinct_fetches(fetches.where(~is_success() | F.col("status").isNull()), ["fetch_id", "status", "error"])
    if policy == "raise":
        if failed.limit(1).count() > 0:
            raise FetchFailedError("the fetch log holds unsuccessful fetches")
    elif policy == "skip":
        failed.write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "quarantine"))
    else:
        raise ValueError(f"unknown failure policy {policy!r}")
    ok = distinct_fetches(fetches.where(is_success()), FETCH_COLUMNS + ["content", "charset"])
    return ok.select(
        *FETCH_COLUMNS, decode_body().alias("text"), F.length("content").cast("bigint").alias("content_bytes")
    )


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every unsuccessful fetch with a coded reason (no_response, empty_body, http_<status>)."""
    rows = fetch_log(spark, root).where("NOT ok").select(
        "fetch_id", "site_id", "url", "fetched_at", "status", "error", failure_reason().alias("reason")
    )
    return rows.dropDuplicates(["fetch_id"])


def fetch_retry_plan(spark: SparkSession, root: str, base_seconds=60, max_seconds=86400) -> DataFrame:
    """URLs whose last fetch failed for a passing reason, and when to try again.

    ``attempts`` counts the failures in a row up to the last fetch; the wait
    doubles with each, from ``base_seconds`` to at most ``max_seconds``.
    """
    passing = F.col("reason").isin("no_response", "empty_body", "http_408", "http_429") | F.col("reason").rlike("^http_5[0-9][0-9]$")
    rows = distinct_fetches(
        fetch_log(spark, root).withColumn("reason", F.when(~F.col("ok"), failure_reason())), ["fetch_id", "site_id", "url", "fetched_at", "reason"]
    ).withColumn("retry", F.coalesce(passing, F.lit(False)))
    place = F.struct("fetched_at", "fetch_id")
    last = F.max_by(F.struct("site_id", "fetch_id", "fetched_at", "reason", "retry"), place)
    # one aggregate for the newest fetch and the newest that breaks a run of failures, then a count of what follows it
    ends = rows.groupBy("url").agg(last.alias("last"), F.max(F.when(~F.col("retry"), place)).alias("broken")).where("last.retry")
    runs = rows.join(ends, "url").where(F.col("broken").isNull() | (place > F.col("broken")))
    counted = runs.groupBy("url").agg(F.any_value("last").alias("last"), F.count("*").alias("attempts"))
    wait = F.least(F.lit(base_seconds) * F.pow(F.lit(2.0), F.least(F.col("attempts") - 1, F.lit(40))), F.lit(max_seconds)).cast("bigint")
    return counted.select(
        "url", "last.site_id", "last.fetch_id", F.col("last.fetched_at").alias("failed_at"), "last.reason", "attempts",
        F.timestamp_micros(F.unix_micros("last.fetched_at") + wait * 1_000_000).alias("next_attempt_at"),
    )


def current_pages(fetches: DataFrame) -> DataFrame:
    """Per URL: the latest successful fetch, its decoded text and the number of successful fetches."""
    ok = fetches.where(is_success())
    winner = F.max_by(F.struct("site_id", "kind", "fetch_id", "fetched_at", "content", "charset"), F.struct("fetched_at", "fetch_id"))
    # counted apart from the bodies: a distinct count beside them would send every body through a shuffle
    counts = ok.groupBy("url").agg(F.count_distinct("fetch_id").alias("fetches"))
    per_url = ok.groupBy("url").agg(winner.alias("w")).join(counts, "url")
    return per_url.select(
        "url",
        "w.site_id",
        "w.kind",
        "w.fetch_id",
        "w.fetched_at",
        decode_body("w.content", "w.charset").alias("text"),
        "fetches",
    )


def latest_pages(spark: SparkSession, root: str, table_path=None) -> DataFrame:
    """Upsert the current page per URL into a URL-keyed page table and return the table.

    A stored row is replaced only by a later fetch, and rerunning on the same
    input rewrites identical rows.
    """
    path = table_path or run_dir(spark, "latest_pages")
    pages = current_pages(read_table(spark, root, "page_fetches"))
    return upsert(spark, path, pages, keys=["url"], order=["fetched_at", "fetch_id", "fetches"])


def page_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Successful fetches whose body differs from the previous successful fetch of the URL.

    Bodies are compared by SHA-256 digest and length, so narrow rows rather
    than page bodies are sorted, and a URL that is fetched very often is split over tasks.
    """
    fetches = read_table(spark, root, "page_fetches").where(is_success())
    narrow = fetches.select(
        "url", "fetch_id", "fetched_at", F.sha2("content", 256).alias("digest"), F.length("content").alias("n")
    ).dropDuplicates(["fetch_id"])
    lagged = previous_within(narrow, ["url"], ["fetched_at", "fetch_id"], ["fetch_id", "fetched_at", "digest", "n"])
    return lagged.where(F.col("prev_fetch_id").isNotNull() & ((F.col("digest") != F.col("prev_digest")) | (F.col("n") != F.col("prev_n")))).select(
        "url", "fetch_id", "fetched_at", "prev_fetch_id", "prev_fetched_at", (F.col("n") - F.col("prev_n")).cast("bigint").alias("bytes_delta")
    )


def lower_median(df: DataFrame, keys, value) -> DataFrame:
    """Exact lower median of ``value`` per key (smallest v with at least half the values <= v).

    Values are first counted per (key, value), so each group's work is
    bounded by its number of distinct values, not by its row count.
    """
    keys = list(keys)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.select(
        *keys,
        value,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    return cum.where(F.col("_cum") * 2 >= F.col("_n")).groupBy(*keys).agg(F.min(value).alias("median"))


def site_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch outcomes per site and the lower median response time."""
    rows = distinct_fetches(fetch_log(spark, root), ["fetch_id", "site_id", "fetched_at", "status", "elapsed_ms", "ok"])
    rows = rows.withColumn("day", utc_date("fetched_at"))
    status = F.col("status")
    counts = rows.groupBy("site_id", "day").agg(
        F.count("*").alias("fetches"),
        F.count_if("ok").alias("ok"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("no_response"),
    )
    median = lower_median(rows, ["site_id", "day"], "elapsed_ms").withColumnRenamed("median", "median_elapsed_ms")
    return counts.join(median, ["site_id", "day"], "left").select(
        "site_id", "day", "fetches", "ok", "client_errors", "server_errors", "no_response",
        F.col("median_elapsed_ms").cast("int").alias("median_elapsed_ms"),
    )


def fetch_latency_quantiles_approx(spark: SparkSession, root: str, accuracy=10000) -> DataFrame:
    """Approximate p50/p90/p99 response time per site (mergeable quantile sketches)."""
    fetches = read_table(spark, root, "page_fetches").where(F.col("elapsed_ms").isNotNull())
    rows = distinct_fetches(fetches, ["fetch_id", "site_id", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("site_id").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select(
        "site_id", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


# DuckDB statements stating what the jobs above return, over the raw tables
# registered as views under their own names.

FETCH_FAILURES_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, site_id, url, timezone('UTC', fetched_at) AS fetched_at, status, error,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 200 AND content IS NULL THEN 'empty_body'
            ELSE 'http_' || status END AS reason
FROM page_fetches
WHERE status IS NULL OR status <> 200 OR content IS NULL
"""

SITE_FETCH_HEALTH_SQL = """
WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, site_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         status, elapsed_ms, content IS NOT NULL AS has_body
  FROM page_fetches
), counts AS (
  SELECT site_id, day, count(*) AS fetches,
         count(*) FILTER (WHERE status = 200 AND has_body) AS ok,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
         count(*) FILTER (WHERE status IS NULL) AS no_response
  FROM f GROUP BY site_id, day
), ranked AS (
  SELECT site_id, day, elapsed_ms,
         row_number() OVER (PARTITION BY site_id, day ORDER BY elapsed_ms) AS k,
         count(*) OVER (PARTITION BY site_id, day) AS n
  FROM f WHERE elapsed_ms IS NOT NULL
), med AS (
  SELECT site_id, day, min(elapsed_ms) AS median_elapsed_ms FROM ranked WHERE 2 * k >= n GROUP BY site_id, day
)
SELECT c.site_id, c.day, fetches, ok, client_errors, server_errors, no_response,
       CAST(median_elapsed_ms AS INTEGER) AS median_elapsed_ms
FROM counts c LEFT JOIN med USING (site_id, day)
"""

PAGE_CHANGE_LOG_SQL = """
WITH ok AS (
  SELECT DISTINCT ON (fetch_id) url, fetch_id, fetched_at, content FROM page_fetches
  WHERE status = 200 AND content IS NOT NULL
), seq AS (
  SELECT url, fetch_id, fetched_at, content,
         lag(fetch_id) OVER w AS prev_fetch_id, lag(fetched_at) OVER w AS prev_fetched_at,
         lag(content) OVER w AS prev_content
  FROM ok WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, fetch_id, timezone('UTC', fetched_at) AS fetched_at, prev_fetch_id,
       timezone('UTC', prev_fetched_at) AS prev_fetched_at,
       CAST(octet_length(content) - octet_length(prev_content) AS BIGINT) AS bytes_delta
FROM seq WHERE prev_fetch_id IS NOT NULL AND content <> prev_content
"""
