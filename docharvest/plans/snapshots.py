"""Incremental page downloads into the snapshot store.

A crawl target's snapshot name is its URL's last segment plus ``.html``;
a target is downloaded only when no stored file of its site has that name.
The plan is an anti join, the download a distributed fetch, and the store
write a task per name that never overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.functions.columns import is_success, page_key, snapshot_name, utc_date
from docharvest.operators.tables import materialize, next_part, read_parts
from docharvest.session import lasting_dir, run_dir
from docharvest.sources.fetches import latest_by, successful
from docharvest.sources.http import fetch_urls
from docharvest.sources.snapshots import MANIFEST_SCHEMA, list_snapshots, write_snapshots
from docharvest.sources.tables import read_table


def snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl target's snapshot file name and page key."""
    targets = read_table(spark, root, "crawl_targets")
    name = snapshot_name("url")
    return targets.select("target_id", "site_id", "url", name.alias("file_name"), page_key(name).alias("page_key"))


def missing_targets(targets: DataFrame, stored: DataFrame, url="url") -> DataFrame:
    """Distinct (site_id, url) whose snapshot name is not stored for the site, with the first target id."""
    named = targets.select("site_id", F.col(url).alias("url"), "target_id", snapshot_name(url).alias("file_name"))
    plan = named.groupBy("site_id", "url", "file_name").agg(F.min("target_id").alias("first_target_id"))
    have = stored.select("site_id", "file_name")
    return plan.join(have, ["site_id", "file_name"], "left_anti")


def pages_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Download plan: crawl targets whose snapshot file is not stored yet for their site."""
    plan = missing_targets(read_table(spark, root, "crawl_targets"), read_table(spark, root, "snapshot_files"))
    return plan.select("site_id", "url", "file_name", "first_target_id")


def snapshot_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot names of a site reached by two or more distinct target URLs."""
    targets = read_table(spark, root, "crawl_targets")
    per_name = (
        targets.select("site_id", "url", snapshot_name("url").alias("file_name"))
        .distinct()
        .groupBy("site_id", "file_name")
        .agg(F.array_sort(F.collect_list("url")).alias("urls"))
    )
    return per_name.select("site_id", "file_name", "urls", F.size("urls").alias("n")).where(F.col("n") >= 2)


def snapshot_page_keys(spark: SparkSession, root: str) -> DataFrame:
    """The store listing with page keys and flags for hidden and empty files."""
    files = read_table(spark, root, "snapshot_files")
    return files.select(
        "path",
        "site_id",
        "file_name",
        page_key("file_name").alias("page_key"),
        (F.col("file_name").startswith(".") | F.col("file_name").startswith("_")).alias("hidden"),
        (F.col("length") == 0).alias("empty"),
        "modified_at",
    )


def refresh_plan(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stored files that need a new download: empty ones, and those whose page has other bytes now.

    A page's bytes are compared by their SHA-256, taken before any shuffle.
    """
    pages = successful(fetches).select(
        "site_id", "url", snapshot_name("url").alias("file_name"), "fetch_id", "fetched_at", F.sha2("content", 256).alias("digest")
    )
    columns = ["site_id", "url", "fetch_id", "fetched_at", "digest"]
    current = latest_by(pages, ["site_id", "url"], columns).select(
        "site_id", "url", F.col("fetch_id").alias("current_fetch_id"), F.col("digest").alias("current_digest")
    )
    files = files.select("path", "site_id", "file_name", "length", "modified_at").distinct()
    before = files.select("path", "site_id", "file_name", "modified_at").join(pages, ["site_id", "file_name"]).where("fetched_at <= modified_at")
    stored = latest_by(before, "path", columns).select("path", "url", F.col("fetch_id").alias("stored_fetch_id"), "digest")
    reason = F.when(F.col("length") == 0, "empty").when(F.col("digest") != F.col("current_digest"), "changed")
    compared = files.join(stored, "path", "left").join(current, ["site_id", "url"], "left").withColumn("reason", reason)
    return compared.where("reason is not null").select(
        "path", "site_id", "file_name", "reason", "url", "stored_fetch_id", "current_fetch_id"
    )


def snapshot_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots to download again, with the reason and the two fetches that differ."""
    return refresh_plan(read_table(spark, root, "snapshot_files"), read_table(spark, root, "page_fetches"))


def choose_downloads(plan: DataFrame, responses: DataFrame, order="first_target_id") -> DataFrame:
    """Per (site_id, file_name): the successful download of the URL with the smallest ``order``.

    ``responses`` holds one successful response per URL (url, fetch_id, content).
    """
    joined = plan.join(responses, "url")
    best = F.min_by(F.struct("url", "fetch_id", "content"), F.col(order)).alias("w")
    return joined.groupBy("site_id", "file_name").agg(best).select("site_id", "file_name", "w.url", "w.fetch_id", "w.content")


def ingest(spark: SparkSession, plan: DataFrame, responses: DataFrame, store: str, manifest_path: str, order="first_target_id", held=None) -> DataFrame:
    """Write chosen bodies into ``store`` and record a manifest; returns the stored rows.

    Names in ``held`` (site_id, file_name), by default all that ``store``
    has, are left out first.  The manifest is written once, so the writes
    happen exactly once per run whatever is done with the result afterwards.
    """
    if held is None:
        held = materialize(list_snapshots(spark, store).select("site_id", "file_name"), f"{manifest_path.rstrip('/')}-before")
    plan = plan.join(held.select("site_id", "file_name"), ["site_id", "file_name"], "left_anti")
    write_snapshots(choose_downloads(plan, responses, order), store).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    return manifest.where("stored").select("site_id", "file_name", "url", "fetch_id", "length")


def logged_downloads(fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """Latest successful fetch per URL of ``urls``, taken from the fetch log."""
    wanted = urls.select("url").distinct()
    ok = successful(fetches).join(wanted, "url", "left_semi").select("url", "fetch_id", "fetched_at", "content")
    return latest_by(ok, "url", ["url", "fetch_id", "fetched_at", "content"]).drop("fetched_at")


def snapshot_ingest(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Store bodies of newly downloaded target pages under their snapshot names; returns all that the store holds.

    The fetch log stands for the download responses.  The store and its
    manifest last between runs over the same tables, so a second run stores
    nothing.  Bodies that a stopped run had written, but not recorded, are
    found again and recorded by the next one.
    """
    base = store or lasting_dir(spark, "snapshot_ingest", root)
    held = read_parts(spark, f"{base}/manifest", MANIFEST_SCHEMA).where("stored")
    plan = missing_targets(read_table(spark, root, "crawl_targets"), read_table(spark, root, "snapshot_files"))
    responses = logged_downloads(read_table(spark, root, "page_fetches"), plan)
    ingest(spark, plan, responses, f"{base}/snapshots", next_part(spark, f"{base}/manifest"), held=held)
    everything = read_parts(spark, f"{base}/manifest", MANIFEST_SCHEMA).where("stored")
    return everything.select("site_id", "file_name", "url", "fetch_id", "length")


REQUESTS_SCHEMA = "day date, site_id bigint, url string, file_name string, fetch_id bigint, outcome string, attempt int"


def daily_requests(targets: DataFrame, fetches: DataFrame, before: DataFrame) -> DataFrame:
    """The requests of every day after the last one in ``before``, the log of earlier requests.

    Each day asks for the queued URLs whose file the site does not hold yet,
    in the order of their target ids, and a URL answers with its latest fetch
    of that day.  A file's requests therefore end with its first success,
    which one minimum over (day, target id) finds for all days at once.
    """
    due = targets.groupBy("site_id", "url").agg(F.min("target_id").alias("place"), utc_date(F.min("added_at")).alias("due"))
    due = due.withColumn("file_name", snapshot_name("url"))
    finished = before.agg(F.max("day").alias("finished"))
    newest = F.max_by(F.struct("fetch_id", is_success().alias("ok")), F.struct("fetched_at", "fetch_id"))
    answers = fetches.withColumn("day", utc_date("fetched_at")).groupBy("url", "day").agg(newest.alias("w")).select("url", "day", "w.*")
    answers = answers.join(F.broadcast(finished)).where(F.col("finished").isNull() | (F.col("day") > F.col("finished")))  # one row
    held = before.where("outcome = 'stored'").select("site_id", "file_name")
    asked = due.join(held, ["site_id", "file_name"], "left_anti").join(answers, "url").where("day >= due").withColumn("turn", F.struct("day", "place"))
    stored = asked.where("ok").groupBy("site_id", "file_name").agg(F.min("turn").alias("success"))
    asked = asked.join(stored, ["site_id", "file_name"], "left").where(F.col("success").isNull() | (F.col("turn") <= F.col("success")))
    earlier = before.groupBy("site_id", "url").agg(F.count("*").alias("earlier"))
    by_url = Window.partitionBy("site_id", "url").orderBy("day")  # at most one row a day
    return asked.join(earlier, ["site_id", "url"], "left").select(
        "day", "site_id", "url", "file_name", "fetch_id", F.when(F.col("ok"), "stored").otherwise("failed").alias("outcome"),
        (F.row_number().over(by_url) + F.coalesce("earlier", F.lit(0))).cast("int").alias("attempt"),
    )


def daily_page_download(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Replay one download run per day over the crawl history; returns the log of all requests.

    Store and log last between runs.  Finished days are not repeated: a run
    goes on after the last logged day, and stores its bodies before it logs them.
    """
    base = store or lasting_dir(spark, "daily_page_download", root)
    fetches = read_table(spark, root, "page_fetches")
    before = read_parts(spark, f"{base}/requests", REQUESTS_SCHEMA)
    requests = daily_requests(read_table(spark, root, "crawl_targets"), fetches, before)
    requests = materialize(requests, f"{run_dir(spark, 'daily_page_download')}/requests")
    stored = requests.where("outcome = 'stored'").select("site_id", "file_name", "url", "fetch_id")
    bodies = fetches.where(is_success()).select("fetch_id", "content").join(stored, "fetch_id").dropDuplicates(["site_id", "file_name"])
    write_snapshots(bodies, f"{base}/snapshots").write.parquet(f"{run_dir(spark, 'daily_page_download')}/manifest")
    requests.write.mode("overwrite").parquet(next_part(spark, f"{base}/requests"))
    return read_parts(spark, f"{base}/requests", REQUESTS_SCHEMA)


def fetch_targets(spark: SparkSession, root: str, transport=None, timeout=10.0, out=None) -> DataFrame:
    """HTTP GET of every distinct crawl-target URL: status, body bytes, charset and error per URL.

    Responses are written once to ``out`` (a fresh shared folder by default)
    and read back, so retries never repeat requests.
    """
    path = out or run_dir(spark, "fetch_targets")
    fetched = fetch_urls(read_table(spark, root, "crawl_targets"), transport=transport, timeout=timeout)
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# DuckDB statements stating what the jobs above return, over the raw tables
# registered as views under their own names.

SNAPSHOT_NAMES_SQL = """
SELECT target_id, site_id, url, regexp_extract(url, '[^/]*$') || '.html' AS file_name,
       replace(regexp_extract(url, '[^/]*$') || '.html', '.html', '') AS page_key
FROM crawl_targets
"""

PAGES_TO_FETCH_SQL = """
WITH t AS (
  SELECT site_id, url, regexp_extract(url, '[^/]*$') || '.html' AS file_name, min(target_id) AS first_target_id
  FROM crawl_targets GROUP BY ALL
)
SELECT site_id, url, file_name, first_target_id FROM t
WHERE NOT EXISTS (SELECT 1 FROM snapshot_files s WHERE s.site_id = t.site_id AND s.file_name = t.file_name)
"""

SNAPSHOT_NAME_COLLISIONS_SQL = """
WITH t AS (SELECT DISTINCT site_id, url, regexp_extract(url, '[^/]*$') || '.html' AS file_name FROM crawl_targets)
SELECT site_id, file_name, list_sort(list(url)) AS urls, CAST(count(*) AS INTEGER) AS n
FROM t GROUP BY site_id, file_name HAVING count(*) >= 2
"""

SNAPSHOT_PAGE_KEYS_SQL = """
SELECT path, site_id, file_name, replace(file_name, '.html', '') AS page_key,
       starts_with(file_name, '.') OR starts_with(file_name, '_') AS hidden, length = 0 AS empty,
       timezone('UTC', modified_at) AS modified_at
FROM snapshot_files
"""

SNAPSHOT_REFRESH_PLAN_SQL = """
WITH pages AS (
  SELECT DISTINCT site_id, url, regexp_extract(url, '[^/]*$') || '.html' AS file_name, fetch_id, fetched_at, sha256(content) AS digest
  FROM page_fetches WHERE status = 200 AND content IS NOT NULL
), files AS (SELECT DISTINCT path, site_id, file_name, length, modified_at FROM snapshot_files),
stored AS (
  SELECT f.path, p.* FROM files f JOIN pages p USING (site_id, file_name) WHERE p.fetched_at <= f.modified_at
  QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1
), newest AS (
  SELECT * FROM pages QUALIFY row_number() OVER (PARTITION BY site_id, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT f.path, f.site_id, f.file_name, CASE WHEN f.length = 0 THEN 'empty' ELSE 'changed' END AS reason,
       s.url, s.fetch_id AS stored_fetch_id, n.fetch_id AS current_fetch_id
FROM files f LEFT JOIN stored s ON s.path = f.path LEFT JOIN newest n ON n.site_id = s.site_id AND n.url = s.url
WHERE f.length = 0 OR s.digest <> n.digest
"""

DAILY_PAGE_DOWNLOAD_SQL = """
WITH due AS (
  SELECT site_id, url, min(target_id) AS place, CAST(timezone('UTC', min(added_at)) AS DATE) AS due, regexp_extract(url, '[^/]*$') || '.html' AS file_name
  FROM crawl_targets GROUP BY site_id, url
), answers AS (
  SELECT url, CAST(timezone('UTC', fetched_at) AS DATE) AS day, fetch_id, coalesce(status = 200 AND content IS NOT NULL, false) AS ok FROM page_fetches
  QUALIFY row_number() OVER (PARTITION BY url, CAST(timezone('UTC', fetched_at) AS DATE) ORDER BY fetched_at DESC, fetch_id DESC) = 1
), asked AS (
  SELECT *, coalesce(sum(CAST(ok AS INTEGER)) OVER (
    PARTITION BY site_id, file_name ORDER BY day, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS successes
  FROM due JOIN answers USING (url) WHERE day >= due
)
SELECT day, site_id, url, file_name, fetch_id, CASE WHEN ok THEN 'stored' ELSE 'failed' END AS outcome,
       CAST(row_number() OVER (PARTITION BY site_id, url ORDER BY day) AS INTEGER) AS attempt
FROM asked WHERE successes = 0
"""
