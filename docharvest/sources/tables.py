"""Reading the crawler's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the crawler's own tables, so scans prune to what a job uses
# and streams can be declared without sampling files.
SCHEMAS = {
    "doc_sites": "site_id bigint, host string, base_url string, product string, created_at timestamp",
    "page_fetches": (
        "fetch_id bigint, site_id bigint, url string, kind string, fetched_at timestamp, "
        "status int, charset string, content binary, elapsed_ms int, error string"
    ),
    "release_responses": (
        "response_id bigint, owner string, repo string, requested_at timestamp, status int, body string"
    ),
    "usage_profiles": "profile_id bigint, account string, captured_at timestamp, tsv string",
    "crawl_targets": "target_id bigint, site_id bigint, url string, priority int, added_at timestamp",
    "snapshot_files": "path string, site_id bigint, file_name string, length bigint, modified_at timestamp",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root``; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
