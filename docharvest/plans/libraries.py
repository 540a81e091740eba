"""Library matrix: which version of each library ships in each runtime release.

Runtime index pages link to runtime pages; each runtime page holds library
tables under known section headings.  A page is parsed once (Arrow UDF),
its tables come back as arrays of rows, and all reshaping (dropping header
rows, unpivoting the three side-by-side pairs, labelling) is done with
native array functions while a section is still one row.  Only the final
matrix needs a shuffle, keyed by (site_id, library, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.functions.columns import decode_body, page_key, snapshot_name, version_label
from docharvest.operators import extract
from docharvest.operators.tables import committed_versions, materialize, next_part, read_parts, upsert
from docharvest.session import lasting_dir, run_dir
from docharvest.sources.fetches import PAGE_COLUMNS, latest_by, latest_pages, spread_for_parsing, successful
from docharvest.sources.http import fetch_urls
from docharvest.sources.snapshots import list_snapshots, read_snapshots, write_snapshots
from docharvest.sources.tables import read_table

# Heading ids of the library sections, in section_pos order.
LIBRARY_SECTION_IDS = ("bundled-python-packages", "python-packages-on-cpu", "python-packages-on-gpu")
CONTAINER_DIV_ID = "package-table"
GPU_MARKER = "gpu"
PAIRS_PER_ROW = 3


def runtime_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful runtime page per URL, decoded."""
    return latest_pages(read_table(spark, root, "page_fetches"), keys="url", kinds=["runtime_page"])


def index_links_of(index_pages: DataFrame, column=1) -> DataFrame:
    """Links in the given cell of each data row of each index page's first table."""
    rows = index_pages.select("site_id", "url", F.inline(extract.column_links("text", column)))
    return rows.select(
        "site_id", "url", "row_pos", "link_pos", "href",
        F.when(F.col("error").isNull(), F.concat("url", "href")).alias("target_url"),
        "error",
    )


def runtime_index_links(spark: SparkSession, root: str) -> DataFrame:
    """Release-page links from the variants column of each site's latest runtime index."""
    index = latest_pages(read_table(spark, root, "page_fetches"), keys="site_id", kinds=["runtime_index"])
    return index_links_of(index)


def section_tables(pages: DataFrame, ids=LIBRARY_SECTION_IDS) -> DataFrame:
    """One row per (page, section) with the section's table as ``rows array<array<string>>``."""
    keyed = pages.select("site_id", "url", page_key(snapshot_name("url")).alias("page_key"), "text")
    return keyed.select(
        "site_id", "url", "page_key", F.inline(extract.heading_tables("text", ids))
    )


def library_sections(spark: SparkSession, root: str) -> DataFrame:
    """Rows of trimmed cell text of each runtime page's library tables, located by heading id."""
    tables = section_tables(runtime_pages(spark, root))
    return tables.select(
        "site_id", "url", "page_key", "section", "section_pos",
        F.posexplode("rows").alias("row_pos", "cells"),
    ).withColumn("row_pos", F.col("row_pos").cast("int"))


def data_rows(rows) -> F.Column:
    """``array<struct<row_pos, cells>>`` without empty rows and without the first remaining row."""
    indexed = F.transform(rows, lambda r, i: F.struct(i.alias("row_pos"), r.alias("cells")))
    nonempty = F.filter(indexed, lambda x: F.size(x["cells"]) > 0)
    return F.slice(nonempty, 2, F.greatest(F.size(nonempty) - 1, F.lit(0)))


def row_pairs(cells) -> F.Column:
    """Up to three (library, version) pairs of one row; pair one always, others when named."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(PAIRS_PER_ROW - 1)),
        lambda k: F.struct(
            k.alias("k"), F.get(cells, k * 2).alias("library"), F.get(cells, k * 2 + 1).alias("version")
        ),
    )
    keep = F.filter(pairs, lambda p: (p["k"] == 0) | (p["library"].isNotNull() & (p["library"] != "")))
    return F.transform(keep, lambda p: F.struct(p["library"].alias("library"), p["version"].alias("version")))


def table_pairs(rows) -> F.Column:
    """All pairs of a table in row order, then pair order."""
    return F.flatten(F.transform(data_rows(rows), lambda r: row_pairs(r["cells"])))


def libraries_of(tables: DataFrame, *kept) -> DataFrame:
    """Library rows of section tables; ``kept`` names further columns to carry along."""
    exploded = tables.select(
        "site_id", "url", "page_key", *kept, "section", "section_pos",
        F.posexplode(table_pairs(F.col("rows"))).alias("pos", "p"),
    )
    return exploded.select(
        "site_id", "url", "page_key", *kept, "section", "section_pos", F.col("pos").cast("int").alias("pos"),
        F.col("p.library").alias("library"), F.col("p.version").alias("version"),
    )


# Raise when the extraction of heading tables changes, so that pages are parsed anew.
PARSED_TABLES = "parsed-tables-1"
PARSED_SCHEMA = "digest string, tables array<struct<section:string,section_pos:int,rows:array<array<string>>>>"


def runtime_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Successful runtime page fetches, copies included, each with a digest of its body and charset in place of them."""
    fetches = successful(read_table(spark, root, "page_fetches"), ["runtime_page"])
    return fetches.select(*PAGE_COLUMNS, _body_digest().alias("digest"))


def _body_digest():
    return F.sha2(F.concat(F.coalesce("charset", F.lit("")).cast("binary"), F.lit(b"\n"), "content"), 256)


def parsed_tables(spark: SparkSession, root: str, pages: DataFrame, cache=None) -> DataFrame:
    """Library tables of ``pages`` (site_id, url, digest and more columns), one row per page and section.

    Parsed tables are kept by digest between runs over the same tables, so
    every body is parsed once, however many pages, fetches and runs have it.
    """
    cache = cache or lasting_dir(spark, PARSED_TABLES, root)
    pages = materialize(pages, f"{run_dir(spark, 'parsed_tables')}/pages")
    known = read_parts(spark, cache, PARSED_SCHEMA)
    new = materialize(pages.select("digest").distinct().join(known, "digest", "left_anti"), f"{run_dir(spark, 'parsed_tables')}/new")
    if not new.isEmpty():
        fetches = successful(read_table(spark, root, "page_fetches"), ["runtime_page"]).withColumn("digest", _body_digest())
        bodies = fetches.select("digest", "content", "charset").join(new, "digest").dropDuplicates(["digest"])
        parsed = spread_for_parsing(bodies, "digest").select("digest", extract.heading_tables(decode_body(), LIBRARY_SECTION_IDS).alias("tables"))
        parsed.write.mode("overwrite").parquet(next_part(spark, cache))
        known = read_parts(spark, cache, PARSED_SCHEMA)
    # two runs at a time may both have added a body
    found = pages.join(known.dropDuplicates(["digest"]), "digest").withColumn("page_key", page_key(snapshot_name("url")))
    return found.select(*(c for c in found.columns if c not in ("digest", "tables")), F.inline("tables"))


def runtime_libraries(spark: SparkSession, root: str) -> DataFrame:
    """One row per library and version of each runtime page's library tables, in table order."""
    latest = latest_by(runtime_fetches(spark, root), "url", ["site_id", "url", "fetched_at", "fetch_id", "digest"])
    return libraries_of(parsed_tables(spark, root, latest.select("site_id", "url", "digest")))


def container_table_libraries(spark: SparkSession, root: str, div_id=CONTAINER_DIV_ID) -> DataFrame:
    """Library pairs of the first table inside ``div#div_id``; a page without one gives an error row."""
    pages = runtime_pages(spark, root).select("site_id", "url", extract.container_table("text", div_id).alias("t"))
    found = F.transform(
        table_pairs(F.col("t.rows")),
        lambda p: F.struct(p["library"].alias("library"), p["version"].alias("version"), F.lit(None).cast("string").alias("error")),
    )
    missing = F.array(F.struct(
        F.lit(None).cast("string").alias("library"), F.lit(None).cast("string").alias("version"), F.lit("not_found").alias("error")
    ))
    rows = pages.select("site_id", "url", F.posexplode(F.when(F.col("t.found"), found).otherwise(missing)).alias("pos", "r"))
    return rows.select(
        "site_id", "url", F.when(F.col("r.error").isNull(), F.col("pos")).cast("int").alias("pos"),
        "r.library", "r.version", "r.error",
    )


def label_rows(libraries: DataFrame, marker=GPU_MARKER) -> DataFrame:
    """Release label from the page key, plus a GPU suffix for GPU sections."""
    is_gpu = F.col("section").contains(marker)
    base = version_label("page_key")
    return libraries.select(
        "*", base.alias("label_base"), is_gpu.alias("is_gpu"),
        F.when(is_gpu, F.concat(base, F.lit(f"-{marker}"))).otherwise(base).alias("label"),
    )


def version_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each library row with its release label and GPU flag."""
    labelled = label_rows(runtime_libraries(spark, root))
    return labelled.select("url", "section", "pos", "page_key", "library", "version", "label_base", "is_gpu", "label")


def matrix_of(labelled: DataFrame) -> DataFrame:
    """Long-form matrix: per (site, library, label) the version of the first row in page order."""
    first = F.min_by("version", F.struct("page_key", "url", "section_pos", "pos"))
    return labelled.groupBy("site_id", "library", "label").agg(first.alias("version"))


def library_matrix(spark: SparkSession, root: str, out=None, store=None, transport=None) -> DataFrame:
    """Whole library matrix job: ingest missing runtime pages, parse, label and write the matrix.

    Ingest lists runtime pages linked from each index whose snapshot is not
    stored and downloads them into ``store`` (through ``transport``, or from
    the fetch log when none is given).  The matrix is written as a table
    under ``out`` and returned from there.
    """
    base = out or run_dir(spark, "library_matrix")
    download_runtime_pages(spark, root, store or f"{base}/snapshots", transport=transport)
    matrix_of(label_rows(runtime_libraries(spark, root))).write.mode("overwrite").parquet(f"{base}/matrix")
    return spark.read.parquet(f"{base}/matrix")


def library_matrix_wide(spark: SparkSession, root: str, labels=None) -> DataFrame:
    """One column per release label (sorted as strings), one row per (site, library), libraries ascending.

    Label values become column names; the empty label is shown as ``(none)``.
    The long matrix is checkpointed first, so the pages are parsed once: the
    label list and the pivot both read the checkpointed matrix.  Pass
    ``labels`` to fix the columns instead.
    """
    matrix = matrix_of(label_rows(runtime_libraries(spark, root))).withColumn(
        "label", F.when(F.col("label") == "", F.lit("(none)")).otherwise(F.col("label"))
    )
    if labels is None:
        matrix = matrix.checkpoint()
        labels = sorted(r.label for r in matrix.select("label").distinct().collect())
    # A (site, library) has at most one version per label, so its labels fit in
    # one small map; reading one column per label from it is several times
    # faster than pivot(), whose two-step plan does not cover string values.
    versions = matrix.groupBy("site_id", "library").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "version"))).alias("by_label")
    )
    wide = versions.select("site_id", "library", *[F.col("by_label")[label].alias(label) for label in labels])
    return wide.orderBy("site_id", "library")


def library_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per site and library, each label whose version differs from the previous label's."""
    matrix = matrix_of(label_rows(runtime_libraries(spark, root)))
    w = Window.partitionBy("site_id", "library").orderBy("label")
    lagged = matrix.select(
        "*", F.lag("label").over(w).alias("prev_label"), F.lag("version").over(w).alias("prev_version")
    )
    return lagged.where(F.col("prev_label").isNotNull() & ~F.col("version").eqNullSafe(F.col("prev_version"))).select(
        "site_id", "library", "prev_label", "prev_version", "label", "version"
    )


def gpu_cpu_version_mismatch(spark: SparkSession, root: str, marker=GPU_MARKER) -> DataFrame:
    """Libraries whose GPU-section version differs from the version under the base label.

    One pass over the matrix: every row stands as the base-label row of its
    own label and, when the label ends in the GPU suffix, also as the GPU
    row of the label without it.  Grouping by (site, library, base) then
    meets each GPU row with its base-label row, if any, without a self join.
    """
    matrix = matrix_of(label_rows(runtime_libraries(spark, root)))
    suffix = f"-{marker}"
    stripped = F.expr(f"substring(label, 1, length(label) - {len(suffix)})")
    roles = F.filter(
        F.array(
            F.struct(F.lit(False).alias("gpu"), F.col("label").alias("base")),
            F.when(F.col("label").endswith(suffix), F.struct(F.lit(True).alias("gpu"), stripped.alias("base"))),
        ),
        lambda r: r.isNotNull() & r["base"].isNotNull(),
    )
    rows = matrix.select("site_id", "library", "version", F.inline(roles))
    pairs = rows.groupBy("site_id", "library", "base").agg(
        F.count_if("gpu").alias("gpu_rows"), F.count_if(~F.col("gpu")).alias("cpu_rows"),
        F.max(F.when(F.col("gpu"), F.col("version"))).alias("gpu_version"),
        F.max(F.when(~F.col("gpu"), F.col("version"))).alias("cpu_version"),
    )
    both = (F.col("gpu_rows") > 0) & (F.col("cpu_rows") > 0)
    return pairs.where(both & ~F.col("cpu_version").eqNullSafe(F.col("gpu_version"))).select(
        "site_id", "library", "base", "cpu_version", "gpu_version"
    )


def library_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per library name: number of sites, (site, label) pairs and distinct versions."""
    matrix = matrix_of(label_rows(runtime_libraries(spark, root)))
    return matrix.groupBy("library").agg(
        F.count_distinct("site_id").alias("sites"),
        F.count_distinct("site_id", "label").alias("labels"),
        F.count_distinct("version").alias("versions"),
    )


def library_rows_top3(spark: SparkSession, root: str, n=3) -> DataFrame:
    """Preview: the first ``n`` labelled rows in label, library and GPU order (a top-k, not a sample)."""
    order = [F.col(c).asc() for c in ("label", "library", "is_gpu", "url", "section_pos", "pos")]
    top = label_rows(runtime_libraries(spark, root)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "label", "label_base", "library", "version",
    )


def distinct_libraries_approx(spark: SparkSession, root: str, rsd=0.01) -> DataFrame:
    """Approximate number of distinct library names per site and label."""
    labelled = label_rows(runtime_libraries(spark, root))
    return labelled.groupBy("site_id", "label").agg(
        F.approx_count_distinct("library", rsd).cast("bigint").alias("libraries")
    )


def library_table_issues(spark: SparkSession, root: str, ids=LIBRARY_SECTION_IDS) -> DataFrame:
    """Runtime pages without library sections, and data rows with fewer or more than six cells.

    Each page is parsed once: its sections are exploded with an outer
    explode, so a page without any section stays as one row, and every
    issue of a section is built as an array and exploded in the same pass.
    """
    pages = runtime_pages(spark, root)
    sections = pages.select("url", F.explode_outer(extract.heading_tables("text", list(ids))).alias("t"))
    issue = "struct<section:string,row_pos:int,issue:string,cells:int>"
    no_section = F.array(
        F.struct(
            F.lit(None).cast("string").alias("section"), F.lit(None).cast("int").alias("row_pos"),
            F.lit("no_section").alias("issue"), F.lit(None).cast("int").alias("cells"),
        )
    ).cast(f"array<{issue}>")
    bad_rows = F.transform(
        F.filter(data_rows(F.col("t.rows")), lambda r: F.size(r["cells"]) != 6),
        lambda r: F.struct(
            F.col("t.section").alias("section"), r["row_pos"].cast("int").alias("row_pos"),
            F.when(F.size(r["cells"]) < 6, F.lit("short_row")).otherwise(F.lit("long_row")).alias("issue"),
            F.size(r["cells"]).cast("int").alias("cells"),
        ),
    ).cast(f"array<{issue}>")
    issues = F.when(F.col("t").isNull(), no_section).otherwise(bad_rows)
    return sections.select("url", F.inline(issues)).select("url", "section", "row_pos", "issue", "cells")


def runtime_links_to_download(spark: SparkSession, root: str, store=None, transport=None) -> DataFrame:
    """Download the runtime pages linked from each index whose snapshot file is not listed for the site; returns the list of them.

    The pages go to the same lasting store as those of ``runtime_page_download``, where failed ones are reported.
    """
    runtime_page_download(spark, root, store, transport)
    links = runtime_index_links(spark, root).where(F.col("error").isNull())
    return missing_links(links, read_table(spark, root, "snapshot_files"))


def missing_links(links: DataFrame, stored: DataFrame) -> DataFrame:
    named = links.select(
        "site_id", "target_url", snapshot_name("target_url").alias("file_name"),
        (F.col("row_pos") * 1000 + F.col("link_pos")).alias("p"),
    )
    plan = named.groupBy("site_id", "target_url", "file_name").agg(F.min("p").cast("int").alias("first_pos"))
    return plan.join(stored.select("site_id", "file_name"), ["site_id", "file_name"], "left_anti").select(
        "site_id", "target_url", "file_name", "first_pos"
    )


def latest_answers(fetches: DataFrame) -> DataFrame:
    """Per URL the newest fetch, successful or not, from the narrow columns of the log."""
    newest = F.max_by(
        F.struct("fetch_id", "status", F.length("content").cast("bigint").alias("length")), F.struct("fetched_at", "fetch_id")
    )
    return fetches.groupBy("url").agg(newest.alias("w")).select("url", "w.fetch_id", "w.status", "w.length")


def download_outcomes(links: DataFrame, stored: DataFrame, answers: DataFrame) -> DataFrame:
    """What becomes of every linked page: skipped (its file is there), stored or failed, with the reason.

    ``links`` as in ``runtime_index_links`` without errors, ``stored`` the files that
    each site holds, ``answers`` one row per URL (url, fetch_id, status, length).
    URLs of a site that share a file name are taken in index order; the first success stores it.
    """
    first = F.min(F.struct("row_pos", "link_pos")).alias("first_pos")
    wanted = links.groupBy("site_id", "target_url", snapshot_name("target_url").alias("file_name")).agg(first)
    held = stored.select("site_id", "file_name").distinct().withColumn("held", F.lit(True))
    asked = wanted.join(held, ["site_id", "file_name"], "left").join(answers.withColumnRenamed("url", "target_url"), "target_url", "left")
    ok = F.coalesce((F.col("status") == 200) & F.col("length").isNotNull(), F.lit(False))
    before = Window.partitionBy("site_id", "file_name").orderBy("first_pos", "target_url").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce("held", F.max(ok).over(before), F.lit(False))
    judged = asked.withColumn("outcome", F.when(taken, "skipped").when(ok, "stored").otherwise("failed"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response")).when(F.col("status") == 200, F.lit("empty_body"))
        .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string")))
    )
    return judged.select(
        "site_id", "target_url", "file_name", "outcome",
        F.when(F.col("outcome") != "skipped", F.col("fetch_id")).alias("fetch_id"),
        F.when(F.col("outcome") == "stored", F.col("length")).alias("length"),
        F.when(F.col("outcome") == "failed", reason).alias("reason"),
    )


def download_runtime_pages(spark: SparkSession, root: str, store: str, transport=None) -> DataFrame:
    """Download the linked runtime pages that neither the file listing nor ``store`` holds; one row per page.

    With a ``transport`` only missing pages are requested over HTTP; without
    one the fetch log stands for the web.  Bodies are stored unmodified, the
    outcomes are written beside the store, and failed pages also to a table of their own.
    A second run with the same store requests only what failed.
    """
    work = run_dir(spark, "runtime_page_download")
    links = materialize(runtime_index_links(spark, root).where(F.col("error").isNull()), f"{work}/links")
    stored = read_table(spark, root, "snapshot_files").select("site_id", "file_name").union(
        list_snapshots(spark, store).select("site_id", "file_name")
    )
    stored = materialize(stored, f"{work}/stored")
    if transport is not None:
        missing = missing_links(links, stored).select(F.col("target_url").alias("url"))
        log = materialize(fetch_urls(missing, transport=transport).withColumn("fetch_id", F.lit(None).cast("bigint")), f"{work}/responses")
        answers = log.select("url", "fetch_id", "status", F.length("content").cast("bigint").alias("length"))
        bodies = log.select("url", "fetch_id", "content")
    else:
        log = read_table(spark, root, "page_fetches")
        answers = latest_answers(log)
        bodies = log.select("url", "fetch_id", "content").where(F.col("content").isNotNull())
    outcomes = materialize(download_outcomes(links, stored, answers), f"{work}/outcomes")
    outcomes.where(F.col("outcome") == "failed").write.parquet(f"{work}/failures")
    chosen = outcomes.where(F.col("outcome") == "stored").select("site_id", "file_name", F.col("target_url").alias("url"), "fetch_id")
    same = (bodies["url"] == chosen["url"]) & bodies["fetch_id"].eqNullSafe(chosen["fetch_id"])
    # copies of a fetch in the log are one file
    found = chosen.join(bodies, same).select(chosen["site_id"], chosen["file_name"], chosen["url"], chosen["fetch_id"], "content")
    write_snapshots(found.dropDuplicates(["site_id", "file_name"]), store).write.parquet(f"{work}/manifest")
    return outcomes


OUTCOME_COLUMNS = ("site_id", "target_url", "file_name", "outcome", "fetch_id", "length", "reason")


def runtime_page_download(spark: SparkSession, root: str, store=None, transport=None) -> DataFrame:
    """Download every linked runtime page that is not stored and report what became of each.

    Store and outcomes last between runs over the same tables.  A further run requests
    only the pages that failed; the others keep the outcome that they had.
    """
    base = store or lasting_dir(spark, "runtime_pages", root)
    found = download_runtime_pages(spark, root, f"{base}/snapshots", transport)
    run = max(committed_versions(spark, f"{base}/outcomes"), default=-1) + 1
    # a page whose file this store has taken in is "skipped" from then on, which replaces no earlier outcome
    asked, taken = (F.col("outcome") != "skipped").alias("asked"), (F.col("outcome") == "stored").alias("taken")
    ranked = found.select(*OUTCOME_COLUMNS, asked, taken, F.lit(run).alias("run"))
    known = upsert(spark, f"{base}/outcomes", ranked, keys=["site_id", "target_url"], order=["asked", "taken", "run"])
    return known.join(found.select("site_id", "target_url"), ["site_id", "target_url"], "left_semi").select(*OUTCOME_COLUMNS)


def stored_library_matrix(spark: SparkSession, root: str, store: str, transport=None) -> DataFrame:
    """The library matrix of a snapshot store: download missing runtime pages, then parse every stored page.

    All versions come from stored files, linked or not; the matrix is written as a table and returned from there.
    """
    download_runtime_pages(spark, root, store, transport=transport)
    pages = read_snapshots(spark, store).withColumn("url", F.col("file_name"))
    tables = pages.select("site_id", "url", "page_key", F.inline(extract.heading_tables("text", LIBRARY_SECTION_IDS)))
    return materialize(matrix_of(label_rows(libraries_of(tables))), f"{run_dir(spark, 'stored_library_matrix')}/matrix")


def library_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per site, libraries added, removed or re-versioned between each release label and the one before it."""
    matrix = matrix_of(label_rows(runtime_libraries(spark, root))).checkpoint()
    by_site = Window.partitionBy("site_id").orderBy("label")
    labels = matrix.select("site_id", "label").distinct().select("site_id", "label", F.lag("label").over(by_site).alias("prev_label"))
    labels = labels.where(F.col("prev_label").isNotNull())
    now = matrix.join(labels, ["site_id", "label"]).select("site_id", "prev_label", "label", "library", "version", F.lit(True).alias("here"))
    then = matrix.withColumnRenamed("label", "prev_label").join(labels, ["site_id", "prev_label"]).select(
        "site_id", "prev_label", "label", "library", F.col("version").alias("prev_version"), F.lit(True).alias("there")
    )
    key = ["site_id", "prev_label", "label", "library"]
    # a library without a name is one library too
    both = now.withColumn("k", F.struct("library")).join(
        then.withColumn("k", F.struct("library")).drop("library"), ["site_id", "prev_label", "label", "k"], "full"
    )
    change = (
        F.when(F.col("there").isNull(), "added").when(F.col("here").isNull(), "removed")
        .when(~F.col("version").eqNullSafe(F.col("prev_version")), "changed")
    )
    rows = both.withColumn("library", F.col("k.library")).withColumn("change", change).where(F.col("change").isNotNull())
    return rows.select(*key, "change", "prev_version", "version")
