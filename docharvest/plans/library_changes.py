"""How library versions change: over time on one page, and between two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.operators.ranking import row_number_within
from docharvest.operators.tables import materialize
from docharvest.plans.libraries import label_rows, libraries_of, matrix_of, parsed_tables, runtime_fetches, runtime_libraries
from docharvest.session import run_dir


def version_runs(fetches: DataFrame, listed: DataFrame) -> DataFrame:
    """Runs of consecutive fetches of a page that list a library under a label with one version.

    ``fetches``: url, fetch_id, site_id, fetched_at and ``place``, the number of
    the fetch among those of its page.  ``listed``: url, place, label, library and version, one row per library and label.
    """
    # while a version stays, its own numbering and the fetches' rise together
    key = ["url", "label", "library", "version"]
    numbered = row_number_within(listed, key, ["place"], name="nth").withColumn("run", F.col("place") - F.col("nth"))
    runs = numbered.groupBy(*key, "run").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("fetches"))
    starts = fetches.select("url", F.col("place").alias("first"), "site_id", F.col("fetch_id").alias("first_fetch_id"), F.col("fetched_at").alias("valid_from"))
    ends = fetches.select("url", (F.col("place") - 1).alias("last"), F.col("fetched_at").alias("valid_to"))
    dated = runs.join(starts, ["url", "first"]).join(ends, ["url", "last"], "left")
    return dated.select("site_id", "url", "label", "library", "version", "first_fetch_id", "valid_from", "valid_to", "fetches")


def library_version_history(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Which version of each library every runtime page listed at which time, written as a table.

    A row holds from ``valid_from`` until the page's next fetch after the run
    (``valid_to``); rows without an end are what the page lists now.
    """
    work = out or run_dir(spark, "library_version_history")
    fetches = runtime_fetches(spark, root).dropDuplicates(["fetch_id"])
    fetches = materialize(row_number_within(fetches, ["url"], ["fetched_at", "fetch_id"], name="place"), f"{work}/fetches")
    tables = parsed_tables(spark, root, fetches.select("site_id", "url", "place", "digest"))
    listed = label_rows(libraries_of(tables, "place"))
    first = F.min_by("version", F.struct("section_pos", "pos")).alias("version")
    listed = listed.groupBy("url", "place", "label", "library").agg(first)
    return materialize(version_runs(fetches, listed), f"{work}/history")


def comparable_version(version):
    """A version's numbers as an array that compares as they do; null unless it is numbers joined by dots.

    A number is its digits without leading zeros, preceded by how many there are, so it may have any length.
    """
    digits = F.transform(F.split(F.regexp_replace(version, r"(\.0+)+\z", ""), r"\."), lambda n: F.ltrim(n, F.lit("0")))
    return F.when(version.rlike(r"\A[0-9]+(\.[0-9]+)*\z"), F.transform(digits, lambda n: F.struct(F.length(n).alias("size"), n.alias("digits"))))


def upgrades_of(matrix: DataFrame) -> DataFrame:
    """Per site and ordered pair of its labels: what becomes of the libraries on the way from one to the other."""
    sizes = matrix.groupBy("site_id", "label").agg(F.count("*").alias("n"))
    rows = matrix.select("site_id", F.struct("library").alias("named"), "label", "version", comparable_version(F.col("version")).alias("numbers"))

    def side(df, name):
        return df.select(*(F.col(c) if c in ("site_id", "named") else F.col(c).alias(f"{name}_{c}") for c in df.columns))

    # each two labels are compared once; the way back swaps the counts.  A library without a name is one library too
    both = side(rows, "from").join(side(rows, "to"), ["site_id", "named"]).where("from_label < to_label")
    equal = F.col("from_version").eqNullSafe(F.col("to_version")) | F.coalesce(F.col("from_numbers") == F.col("to_numbers"), F.lit(False))
    change = (
        F.when(equal, "same").when(F.col("from_numbers").isNull() | F.col("to_numbers").isNull(), "unknown")
        .when(F.col("from_numbers") < F.col("to_numbers"), "upgraded").otherwise("downgraded")
    )
    kinds = ("same", "upgraded", "downgraded", "unknown")
    counted = both.withColumn("change", change).groupBy("site_id", "from_label", "to_label").agg(
        *(F.count_if(F.col("change") == kind).alias(kind) for kind in kinds)
    )
    pairs = side(sizes, "from").join(side(sizes, "to"), "site_id").where("from_label < to_label")
    pairs = pairs.join(counted, ["site_id", "from_label", "to_label"], "left").fillna(0, list(kinds))
    shared = sum((F.col(kind) for kind in kinds), F.lit(0))
    there = pairs.select(
        "site_id", "from_label", "to_label", (F.col("to_n") - shared).alias("added"), (F.col("from_n") - shared).alias("missing"), *kinds
    )
    back = there.select(
        "site_id", F.col("to_label").alias("from_label"), F.col("from_label").alias("to_label"), F.col("missing").alias("added"),
        F.col("added").alias("missing"), "same", F.col("downgraded").alias("upgraded"), F.col("upgraded").alias("downgraded"), "unknown",
    )
    return there.unionByName(back).withColumn("safe", F.col("missing") + F.col("downgraded") + F.col("unknown") == 0)


def runtime_upgrade_check(spark: SparkSession, root: str) -> DataFrame:
    """For every move between two runtime releases of a site: libraries added, missing, upgraded, downgraded or not comparable."""
    matrix = matrix_of(label_rows(runtime_libraries(spark, root)))
    return upgrades_of(materialize(matrix, f"{run_dir(spark, 'runtime_upgrade_check')}/matrix"))
