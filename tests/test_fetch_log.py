"""The narrow fetch log that lasts between runs, on rows made up for the test."""

import os

import pytest

from conftest import tables
from docharvest.plans import crawl
from docharvest.sources.fetch_log import fetch_log
from docharvest.sources.tables import SCHEMAS

ROWS = [(1, 200, b"page"), (2, 200, None), (3, 404, b"gone"), (4, None, None), (5, 200, b"")]


def add(spark, root, rows):
    columns = ((i, 1, f"u/{i}", "notes_page", None, status, None, body, 7, None) for i, status, body in rows)
    spark.createDataFrame(list(columns), SCHEMAS["page_fetches"]).coalesce(1).write.mode("append").parquet(f"{root}/page_fetches.parquet")


def parts(store):
    return sorted(name for name in os.listdir(store) if name.startswith("version="))


def state(log):
    return sorted((r.fetch_id, r.ok) for r in log.collect())


def test_only_new_files_are_read(spark, scratch):
    store = f"{scratch}/store"
    add(spark, scratch, ROWS)
    first = [(1, True), (2, False), (3, False), (4, False), (5, True)]
    assert state(fetch_log(spark, scratch, store)) == first
    assert state(fetch_log(spark, scratch, store)) == first and parts(store) == ["version=0"]
    add(spark, scratch, [(6, 200, b"x"), (6, 200, b"x")])
    assert state(fetch_log(spark, scratch, store)) == [*first, (6, True), (6, True)]
    assert parts(store) == ["version=0", "version=1"]
    assert spark.read.parquet(f"{store}/version=1").count() == 2


def test_replaced_files_count_once(spark, scratch):
    store = f"{scratch}/store"
    add(spark, scratch, ROWS)
    fetch_log(spark, scratch, store)
    spark.createDataFrame([(9, 1, "u/9", "other", None, 200, None, b"new", 7, None)], SCHEMAS["page_fetches"]).write.mode("overwrite").parquet(
        f"{scratch}/page_fetches.parquet"
    )
    assert state(fetch_log(spark, scratch, store)) == [(9, True)]


def test_names_with_spaces_and_empty_logs(spark, scratch):
    root = f"{scratch}/a log=1 100%"
    add(spark, root, [])
    assert state(fetch_log(spark, root)) == []
    add(spark, root, ROWS)
    assert len(state(fetch_log(spark, root))) == len(ROWS) == len(state(fetch_log(spark, root)))


def body_scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans
    return [line for line in scans if "content#" in line]  # a scan names the columns that it reads


@pytest.mark.parametrize("job", [crawl.site_fetch_health, crawl.fetch_failures, crawl.fetch_retry_plan])
def test_health_jobs_read_no_bodies(spark, job):
    assert not body_scans(job(spark, tables("sf0.001")))
