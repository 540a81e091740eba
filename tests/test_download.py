"""The runtime download job, the snapshot store after failures, and what is refused or forgotten on the way."""

import os
import urllib.request

import pytest
from pyspark.sql import functions as F

from conftest import tables
from docharvest.operators import extract
from docharvest.operators.tables import current_version, read_current, upsert, write_version
from docharvest.plans import crawl, libraries
from docharvest.plans.snapshots import ingest
from docharvest.sources import http
from docharvest.sources.snapshots import list_snapshots, read_snapshots, write_snapshots

BODIES = "site_id bigint, file_name string, url string, fetch_id bigint, content binary"


def test_retried_write_reports_its_rows_and_html_is_listed(spark, scratch):
    store = os.path.join(scratch, "store")
    bodies = spark.createDataFrame([(1, ".html", "https://a.example/", 7, b"front"), (1, "b.html", "https://a.example/b", 8, b"")], BODIES)
    assert [r.stored for r in write_snapshots(bodies, store).collect()] == [True, True]
    assert [r.stored for r in write_snapshots(bodies, store).collect()] == [True, True]  # a second attempt of the same task
    changed = bodies.withColumn("content", F.lit(b"other"))
    assert [r.stored for r in write_snapshots(changed, store).collect()] == [False, False]
    assert {(r.file_name, r.length) for r in list_snapshots(spark, store).collect()} == {(".html", 5), ("b.html", 0)}
    assert {r.file_name: r.text for r in read_snapshots(spark, store).collect()} == {".html": "front", "b.html": ""}
    plan = spark.createDataFrame([(1, ".html", "https://a.example/", 1)], "site_id bigint, file_name string, url string, first_target_id bigint")
    responses = bodies.select("url", "fetch_id", "content")
    assert ingest(spark, plan, responses, store, f"{scratch}/manifest").count() == 0  # stored before this run


def test_half_written_version_is_ignored(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(i, i) for i in range(3)], "k int, v int")
    write_version(rows, table, 0)
    write_version(rows.limit(1), table, 1)
    os.remove(os.path.join(table, "version=1", "_SUCCESS"))  # as after a job that died
    assert current_version(spark, table) == 0 and read_current(spark, table).count() == 3
    merged = upsert(spark, table, spark.createDataFrame([(2, 9), (3, 3)], "k int, v int"), keys=["k"], order=["v"])
    assert {tuple(r) for r in merged.collect()} == {(0, 0), (1, 1), (2, 9), (3, 3)}
    assert read_current(spark, os.path.join(scratch, "nothing")) is None


def test_outcomes_of_linked_pages(spark):
    links = spark.createDataFrame(
        [(1, "u/a", 1, 0), (1, "v/a", 2, 0), (1, "w/a", 3, 0), (1, "u/b", 1, 1), (1, "u/c", 4, 0), (1, "u/d", 5, 0), (2, "u/b", 1, 0)],
        "site_id bigint, target_url string, row_pos int, link_pos int",
    )
    stored = spark.createDataFrame([(1, "b.html")], "site_id bigint, file_name string")
    answers = spark.createDataFrame(
        [("u/a", 1, 503, None), ("v/a", 2, 200, 5), ("w/a", 3, 200, 6), ("u/b", 4, 200, 7), ("u/c", 5, 200, None)],
        "url string, fetch_id bigint, status int, length bigint",
    )
    got = {(r.site_id, r.target_url): (r.outcome, r.fetch_id, r.reason) for r in libraries.download_outcomes(links, stored, answers).collect()}
    assert got == {
        (1, "u/a"): ("failed", 1, "http_503"), (1, "v/a"): ("stored", 2, None), (1, "w/a"): ("skipped", None, None),
        (1, "u/b"): ("skipped", None, None), (1, "u/c"): ("failed", 5, "empty_body"), (1, "u/d"): ("failed", None, "no_response"),
        (2, "u/b"): ("stored", 4, None),
    }


def test_second_download_requests_only_failures(spark, scratch):
    log = os.path.join(scratch, "requests")
    os.makedirs(log)

    def transport(url, headers, timeout):
        name = url.rsplit("/", 1)[1]
        open(os.path.join(log, str(len(os.listdir(log))) + "-" + name.replace("?", "_")), "w").close()
        return (500, b"", None) if "lts" in name else (200, b"<h3 id='bundled-python-packages'>x</h3>", None)

    store = os.path.join(scratch, "store")
    first = {r.target_url: r.outcome for r in libraries.download_runtime_pages(spark, tables("sf0.001"), store, transport).collect()}
    assert set(first.values()) >= {"stored", "failed"}
    asked = len(os.listdir(log))
    second = {r.target_url: r.outcome for r in libraries.download_runtime_pages(spark, tables("sf0.001"), store, transport).collect()}
    failed = {u for u, outcome in first.items() if outcome == "failed"}
    assert {u for u, outcome in second.items() if outcome != "skipped"} == failed
    assert len(os.listdir(log)) - asked == len(failed)


def test_stored_page_that_no_index_links_reaches_the_matrix(spark, scratch):
    page = (
        b"<h3 id='bundled-python-packages'>Libraries</h3><table><tr><th>Library</th><th>Version</th></tr><tr><td>onlystored</td><td>1.2</td></tr></table>"
    )
    store = os.path.join(scratch, "store")
    write_snapshots(spark.createDataFrame([(1, "99.9lts.html", "x", 1, page)], BODIES), store).collect()
    matrix = libraries.stored_library_matrix(spark, tables("sf0.001"), store)
    assert [(r.label, r.version) for r in matrix.where("library = 'onlystored'").collect()] == [("99.9lts", "1.2")]


def test_malformed_link_costs_one_link():
    assert extract.resolved_or_none("https://a.example/x/", "http://[bad") is None
    assert extract.resolved_or_none("https://a.example/x/", "y") == "https://a.example/x/y"


def test_credentials_stay_on_their_host_and_only_web_addresses_are_fetched():
    # made-up token for the test
    request = urllib.request.Request("https://api.example/a", headers={"Authorization": "Bearer t0ken", "Accept": "json"})
    follow = http.SafeRedirects().redirect_request
    assert follow(request, None, 302, "", {}, "https://api.example/b").get_header("Authorization")
    moved = follow(request, None, 302, "", {}, "https://other.example/b")
    assert moved.get_header("Authorization") is None and moved.get_header("Accept") == "json"
    for address in ("file:///etc/hostname", "ftp://a.example/x"):
        with pytest.raises(ValueError):
            http.checked_url(address)


def test_retry_plan_doubles_the_wait(spark, scratch):
    rows = [  # fetch_id, url, minute, status
        (1, "a", 0, 503), (2, "a", 1, 200), (3, "a", 2, 429), (4, "a", 3, None), (4, "a", 3, None), (5, "a", 4, 500),
        (6, "b", 0, 500), (7, "b", 5, 404), (8, "c", 9, 200), (9, "c", 3, 500), (10, "d", 0, 404), (11, "d", 1, 408),
    ]
    log = spark.createDataFrame(rows, "fetch_id bigint, url string, minute int, status int").selectExpr(
        "fetch_id", "1L AS site_id", "url", "'notes_page' AS kind", "timestamp'2024-01-01 10:00:00' + make_interval(0, 0, 0, 0, 0, minute, 0) AS fetched_at",
        "status", "CAST(NULL AS string) AS charset", "IF(status = 200, binary('x'), NULL) AS content", "1 AS elapsed_ms", "CAST(NULL AS string) AS error",
    )
    log.write.parquet(f"{scratch}/page_fetches.parquet")
    got = {r.url: (r.fetch_id, r.attempts, r.reason, r.next_attempt_at.minute) for r in crawl.fetch_retry_plan(spark, scratch).collect()}
    assert got == {"a": (5, 3, "http_500", 8), "d": (11, 1, "http_408", 2)}
