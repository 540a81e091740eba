"""A narrow copy of the fetch log, kept between runs.

Whether a fetch brought a body can only be told by reading the body column,
nearly all of the log's bytes.  The copy notes it once for each file of the
log; a further run reads only files that are new or were replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.columns import is_success
from docharvest.operators.tables import next_part, read_parts
from docharvest.session import lasting_dir
from docharvest.sources.tables import SCHEMAS, table_path

NARROW = ["fetch_id", "site_id", "url", "kind", "fetched_at", "status", "elapsed_ms", "error"]
SOURCE = ["file_path", "file_size", "file_modification_time"]
LOG_SCHEMA = (
    "fetch_id bigint, site_id bigint, url string, kind string, fetched_at timestamp, status int, elapsed_ms int, error string, "
    "ok boolean, file_path string, file_size bigint, file_modification_time timestamp"
)


def fetch_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every row of ``page_fetches`` without its body; ``ok`` is true for an answer 200 with a body, and never null.

    Copies of a fetch stay copies.  Two runs at a time may both add a file;
    its rows are then further copies.  Rows of files that the log no longer has are left out.
    """
    store = store or lasting_dir(spark, "fetch-log-1", root)
    source = [F.col(f"_metadata.{c}") for c in SOURCE]
    # lists the files; their contents are not read
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(root, "page_fetches")).select("path", *source)
    known = read_parts(spark, store, LOG_SCHEMA)
    new = [r.path for r in files.join(known.select(*SOURCE).distinct(), SOURCE, "left_anti").select("path").collect()]
    if new:
        rows = spark.read.schema(SCHEMAS["page_fetches"]).parquet(*new)
        rows = rows.select(*NARROW, F.coalesce(is_success(), F.lit(False)).alias("ok"), *source)
        rows.write.mode("overwrite").parquet(next_part(spark, store))
        known = read_parts(spark, store, LOG_SCHEMA)
    return known.join(files.select(*SOURCE), SOURCE, "left_semi").drop(*SOURCE)
