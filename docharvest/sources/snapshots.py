"""The snapshot store: page bodies kept as files named after their URL.

Layout: ``<store>/<site_id>/<file_name>``, where the file name is the URL's
last segment plus ``.html``.  Files are written by executors through
``pyarrow.fs`` (local, HDFS or object stores), each name by exactly one task,
via a hidden temporary name that is moved into place.  An existing file is
never overwritten.  A retried task finds the files of its first attempt and
reports them as stored; callers leave out names that were stored before the run.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.columns import decode_body, page_key

MANIFEST_SCHEMA = "site_id bigint, file_name string, url string, fetch_id bigint, length bigint, stored boolean, error string"


def _filesystem(store: str):
    from pyarrow import fs

    if "://" in store:
        return fs.FileSystem.from_uri(store)
    return fs.LocalFileSystem(), store.removeprefix("file:")


def _writer(store: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(store)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                folder = f"{base.rstrip('/')}/{row.site_id}"
                final = f"{folder}/{row.file_name}"
                stored, error = False, None
                try:
                    here = filesystem.get_file_info(final)
                    if here.type != pafs.FileType.NotFound:
                        # the same bytes are an earlier attempt of this task
                        stored = here.size == len(row.content) and _body(filesystem, final) == row.content
                    else:
                        filesystem.create_dir(folder, recursive=True)
                        tmp = f"{folder}/.{uuid.uuid4().hex}.part"
                        with filesystem.open_output_stream(tmp) as stream:
                            stream.write(row.content)
                        if filesystem.get_file_info(final).type == pafs.FileType.NotFound:
                            filesystem.move(tmp, final)
                            stored = True
                        else:
                            filesystem.delete_file(tmp)
                except OSError as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append((row.site_id, row.file_name, row.url, row.fetch_id, len(row.content), stored, error))
            yield pd.DataFrame(out, columns=["site_id", "file_name", "url", "fetch_id", "length", "stored", "error"])

    return run


def write_snapshots(bodies: DataFrame, store: str) -> DataFrame:
    """Store ``content`` of each (site_id, file_name) row; returns a manifest row per input row.

    ``bodies`` must hold one row per (site_id, file_name) with columns
    ``site_id, file_name, url, fetch_id, content``.  The manifest is lazy:
    write it (or checkpoint it) once, because evaluating it performs the writes.
    """
    cols = bodies.select("site_id", "file_name", "url", "fetch_id", "content")
    return cols.mapInPandas(_writer(store), MANIFEST_SCHEMA)


LISTING_SCHEMA = "path string, site_id bigint, file_name string, length bigint, modified_at timestamp"


def _lister(store: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(store)
        for pdf in batches:
            for site in pdf["site"]:
                files = filesystem.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{site}"))
                rows = [
                    (f.path, int(site), f.base_name, f.size, f.mtime) for f in files
                    if f.type == pafs.FileType.File and not f.base_name.endswith(".part")
                ]
                yield pd.DataFrame(rows, columns=["path", "site_id", "file_name", "length", "modified_at"])

    return run


def list_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Files of the store (content not read): path, site_id, file_name, length, modified_at.

    Each site's folder is listed by a task.  Spark's own file scan would hide
    ``.html``, the name of every URL that ends in a slash.  A store that does not exist yet is empty.
    """
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(store)
    folders = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    sites = [(f.base_name,) for f in folders if f.type == pafs.FileType.Directory and f.base_name.lstrip("-").isdigit()]
    return spark.createDataFrame(sites, "site string").mapInPandas(_lister(store), LISTING_SCHEMA)


def _body(filesystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def _reader(store: str):
    def run(batches):
        filesystem, _ = _filesystem(store)
        for pdf in batches:
            for row in pdf.itertuples(index=False):  # one page at a time, so memory follows the largest page
                yield pd.DataFrame([(row.site_id, row.file_name, _body(filesystem, row.path))], columns=["site_id", "file_name", "content"])

    return run


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Stored pages as ``site_id, file_name, page_key, text``, each file read whole."""
    files = list_snapshots(spark, store).select("path", "site_id", "file_name")
    spread = files.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    bodies = spread.mapInPandas(_reader(store), "site_id bigint, file_name string, content binary")
    return bodies.select(
        "site_id", "file_name", page_key("file_name").alias("page_key"), decode_body("content", F.lit(None).cast("string")).alias("text")
    )
