"""Downloads through an in-memory transport (no server): failures retried, stored names never refetched."""

import os

from docharvest.plans.snapshots import ingest, missing_targets
from docharvest.sources.http import fetch_urls
from docharvest.sources.snapshots import list_snapshots, read_snapshots


def make_transport():
    # Built inside a function so Spark ships it by value to the Python workers.
    def transport(url, headers, timeout):
        page = int(url.rsplit("/", 1)[1])
        if page % 10 == 0:
            return 404, b"missing", None
        return 200, f"<html>page {page}</html>".encode(), "utf-8"

    return transport


def targets(spark, ids):
    rows = [(i, 1, f"https://example.com/p/{i}") for i in ids]
    return spark.createDataFrame(rows, "target_id long, site_id long, url string")


def run_once(spark, store, manifest, ids):
    try:
        stored = list_snapshots(spark, store)
    except Exception:
        stored = spark.createDataFrame([], "site_id long, file_name string")
    plan = missing_targets(targets(spark, ids), stored)
    fetched = fetch_urls(plan, transport=make_transport()).where("status = 200").selectExpr(
        "url", "content", "cast(null as long) as fetch_id"
    )
    return plan.count(), ingest(spark, plan, fetched, store, manifest)


def test_second_run_fetches_only_failures(spark, scratch):
    store = os.path.join(scratch, "store")
    planned, stored = run_once(spark, store, f"{scratch}/m1", range(1, 31))
    assert planned == 30 and stored.count() == 27
    planned, stored = run_once(spark, store, f"{scratch}/m2", range(1, 31))
    assert planned == 3 and stored.count() == 0
    pages = {r.file_name: r.text for r in read_snapshots(spark, store).collect()}
    assert pages["7.html"] == "<html>page 7</html>" and "10.html" not in pages


def test_existing_snapshot_is_never_overwritten(spark, scratch):
    store = os.path.join(scratch, "store")
    os.makedirs(os.path.join(store, "1"))
    with open(os.path.join(store, "1", "3.html"), "wb") as f:
        f.write(b"kept")
    plan = missing_targets(targets(spark, [3]), spark.createDataFrame([], "site_id long, file_name string"))
    fetched = fetch_urls(plan, transport=make_transport()).selectExpr("url", "content", "cast(null as long) as fetch_id")
    assert ingest(spark, plan, fetched, store, f"{scratch}/m").count() == 0
    assert open(os.path.join(store, "1", "3.html"), "rb").read() == b"kept"


def test_fetch_errors_are_rows_and_hide_secrets(spark):
    def failing(url, headers, timeout):
        raise ConnectionError(f"refused with {headers['Authorization']}")

    df = spark.createDataFrame([("https://example.com/a",)], "url string")
    # made-up token for the test
    row = fetch_urls(df, transport=failing, headers={"Authorization": "Bearer t0ken"}, secrets=["t0ken"]).first()
    assert row.status is None and "t0ken" not in row.error and "***" in row.error
