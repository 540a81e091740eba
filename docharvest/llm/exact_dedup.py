"""Exact deduplication with a two-pass Bloom filter.

The first pass builds a filter of the text hashes that occur more than once.
The second pass tests every row against it: rows that miss it are unique and
pass straight through, the few others are grouped by their SHA-256.

The map has a fixed largest size, so it can be broadcast whatever the corpus
size.  A fuller map lets more unique rows into the grouping, which costs a
shuffle of narrow rows but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.bloom import bloom_filter, test_filter
from docharvest.llm.common import read, work_table

def text_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the group of equal texts that it belongs to.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  A null text
    equals an empty one.  The row with the largest doc_id stays; a null id
    ranks lowest, and of rows that repeat an id and a text one stays.  An
    empty table gives an empty result.  Other columns are not read.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    keys = work_table(
        docs.select("doc_id", F.sha2(body, 256).alias("text_sha256")).withColumn("row", F.monotonically_increasing_id()),
        "text-keys",
    ).withColumn("fingerprint", F.xxhash64("text_sha256"))
    filter_table, segments = bloom_filter(keys, keys.count(), repeated=True)
    marked = test_filter(keys, filter_table, segments).drop("fingerprint")
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", F.col("row").alias("keep_row"))
    groups = (
        marked.where("maybe").groupBy("text_sha256").agg(F.max(order).alias("best"), F.count("*").alias("size")).where("size > 1")
    )
    # stored first: the join then reads two plain shuffles, and Spark can split the one text that a third of the rows share
    groups = work_table(groups.select("text_sha256", "size", "best.doc_id", "best.keep_row").withColumnRenamed("doc_id", "keep_id"), "text-groups")
    once = marked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    grouped = marked.where("maybe").join(groups, "text_sha256", "left")
    alone = F.col("size").isNull()
    return once.unionByName(
        grouped.select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
            (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_repeated_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row repeats; the largest doc_id stays.

    Whole rows that the filter clears are never shuffled.  Of rows that
    repeat both id and text, one stays.  Columns and their order are kept.
    """
    sha = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("doc"), sha.alias("sha")).withColumn("fingerprint", F.xxhash64("sha"))
    keys = work_table(docs.select("doc_id", sha.alias("sha")), "text-keys").withColumn("fingerprint", F.xxhash64("sha"))
    filter_table, segments = bloom_filter(keys, keys.count(), repeated=True)
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")
    groups = test_filter(keys, filter_table, segments).where("maybe").groupBy("sha").agg(
        F.max(order).alias("best"), F.count("*").alias("size")
    )
    groups = work_table(groups.where("size > 1").select("sha", F.col("best.doc_id").alias("keep_id"), "size"), "text-groups")
    marked = test_filter(rows, filter_table, segments)
    grouped = marked.where("maybe").join(groups, "sha", "left")
    alone = grouped.where("size is null").select("doc.*")
    winners = grouped.where(F.col("size").isNotNull() & F.col("doc.doc_id").eqNullSafe(F.col("keep_id")))
    return marked.where("not maybe").select("doc.*").unionByName(alone).unionByName(winners.dropDuplicates(["sha"]).select("doc.*"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return text_groups(read(spark, folder, "documents"))
