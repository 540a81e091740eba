"""Downloads whose store lasts between runs, and how requests are dealt to tasks."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from docharvest.plans import libraries, snapshots
from docharvest.sources.http import fetch_urls


def files_of(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".html")}


@pytest.mark.parametrize("job", [snapshots.snapshot_ingest, snapshots.daily_page_download, libraries.runtime_page_download])
def test_second_run_stores_nothing_and_reports_the_same(spark, scratch, job):
    first = {tuple(r) for r in job(spark, tables("sf0.01"), scratch).collect()}
    files = files_of(scratch)
    assert first and files
    assert {tuple(r) for r in job(spark, tables("sf0.01"), scratch).collect()} == first
    assert files_of(scratch) == files


def test_runs_without_a_named_store_share_one(spark):
    first = snapshots.snapshot_ingest(spark, tables("sf0.001")).count()
    assert first and snapshots.snapshot_ingest(spark, tables("sf0.001") + "/").count() == first


def test_bodies_of_a_stopped_run_are_recorded(spark, scratch):
    whole = {tuple(r) for r in snapshots.snapshot_ingest(spark, tables("sf0.001"), scratch).collect()}
    os.remove(os.path.join(scratch, "manifest", "version=0", "_SUCCESS"))  # as after a stop between storing and recording
    assert {tuple(r) for r in snapshots.snapshot_ingest(spark, tables("sf0.001"), scratch).collect()} == whole


def day(n):
    return f"timestamp'2024-01-0{n} 10:00:00'"


def test_daily_requests_go_on_after_the_last_day(spark):
    """Made-up queue: a.html has two URLs, one of them queued later; b fails until day 3."""
    targets = spark.sql(
        f"SELECT * FROM VALUES (1L, 1L, 'u/a', {day(2)}), (2L, 1L, 'v/a', {day(1)}), (3L, 1L, 'u/b', {day(1)}) AS t(target_id, site_id, url, added_at)"
    )
    visits = [("u/a", 1, 200), ("v/a", 1, 500), ("v/a", 2, 200), ("u/a", 2, 404), ("u/b", 1, 500), ("u/b", 2, None), ("u/b", 3, 200), ("u/b", 4, 200)]
    rows = ", ".join(f"({i}L, '{u}', {day(d)}, {'NULL' if s is None else s}, binary('x'))" for i, (u, d, s) in enumerate(visits))
    fetches = spark.sql(f"SELECT * FROM VALUES {rows} AS t(fetch_id, url, fetched_at, status, content)")
    none = spark.createDataFrame([], snapshots.REQUESTS_SCHEMA)

    def requests(until, before):
        found = snapshots.daily_requests(targets, fetches.where(F.dayofmonth("fetched_at") <= until), before)
        return {(r.day.day, r.url, r.outcome, r.attempt) for r in found.collect()}, found

    whole, _ = requests(9, none)
    assert whole == {
        (1, "v/a", "failed", 1), (1, "u/b", "failed", 1), (2, "u/a", "failed", 1), (2, "v/a", "stored", 2), (2, "u/b", "failed", 2), (3, "u/b", "stored", 3),
    }
    early, log = requests(2, none)
    assert early | requests(9, log)[0] == whole and not early & requests(9, log)[0]


def test_requests_use_every_task_and_few_for_each_host(spark):
    """20,000 made-up addresses of 50 hosts, one of which has a third of them."""
    host = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    urls = spark.range(20_000).select(F.concat(F.lit("https://h"), host.cast("string"), F.lit(".example/"), F.col("id")).alias("url"))

    def transport(url, headers, timeout):
        from pyspark import TaskContext

        return 200, str(TaskContext.get().partitionId()).encode(), None

    fetched = fetch_urls(urls, transport=transport, partitions=16, slots_per_host=4).selectExpr("parse_url(url, 'HOST') AS host", "string(content) AS task")
    rows = fetched.groupBy("host", "task").count().collect()
    assert sum(r["count"] for r in rows) == 20_000 and len({r.task for r in rows}) == 16
    assert all(sum(r.host == h for r in rows) <= 4 for h in {r.host for r in rows})
    # without a number of tasks there is one for every core at least
    assert fetch_urls(urls, transport=transport).select("content").distinct().count() >= spark.sparkContext.defaultParallelism
