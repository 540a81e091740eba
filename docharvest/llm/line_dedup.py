"""Removal of lines that many documents share, entirely in Spark SQL expressions.

A line's key is the line without white space at its ends, A-Z lower-cased.
The keys of every document are exploded and hashed, and the documents of each
hash are counted.  A key that enough documents hold stays only in the one with
the largest id.  Only hashes and positions are exploded; what is left of a text is
put together from the stretches of lines between the dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import lower_ascii, read, work_table

LEAST_LENGTH = 20  # characters of a key that is worth removing
LEAST_DOCUMENTS = 3  # documents that must hold it

SPACE = " \t\n\x0b\x0c\r"

# The lines between the dropped positions, which are sorted and start at 0.
KEPT_SQL = """
flatten(transform(array_append(dropped, size(lines)), (stop, i) ->
  slice(lines, IF(i = 0, 0, dropped[i - 1] + 1) + 1, stop - IF(i = 0, 0, dropped[i - 1] + 1))))
"""


def _keys(text):
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def _hashed(keys: DataFrame, least_length: int) -> DataFrame:
    """Column ``key`` of long enough lines replaced by 128 bits of hashes."""
    return keys.where(F.char_length("key") >= least_length).select(
        "*", F.xxhash64("key").alias("high"), F.xxhash64(F.lit("line"), "key").alias("low")
    ).drop("key")


def repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(high, low, keep_id): the hashes of every key to remove and the largest doc_id that holds it."""
    keys = docs.select("doc_id", F.explode(F.array_distinct(_keys(F.col("text")))).alias("key"))
    counts = _hashed(keys, least_length).groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id"))
    return counts.where(F.col("documents") >= least_documents).select("high", "low", "keep_id")


def split_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: doc (all its columns), lines, and the positions of the dropped ones (null if none).

    Every row is a document of its own; rows that share the largest id all
    keep the line, and a null id ranks lowest.  A null text has no line to
    drop and counts as one empty line.  An empty table gives an empty result.
    """
    # stored: the join then reads two plain shuffles, and Spark can split the one line that a third of the documents share
    repeated = work_table(repeated_lines(docs, least_length, least_documents), "repeated-lines")
    text_hash = F.xxhash64("text")
    places = docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(_keys(F.col("text"))).alias("position", "key"))
    found = _hashed(places, least_length).join(repeated, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # rows that repeat an id with other texts are told apart by the text's hash
    dropped = found.groupBy(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash")).agg(
        F.array_sort(F.collect_set("position")).alias("dropped")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), text_hash.alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("drop_id")) & (F.col("own_hash") == F.col("drop_hash"))
    return rows.join(dropped, same, "left").select("doc", F.split(F.coalesce("doc.text", F.lit("")), "\n").alias("lines"), "dropped")


def kept_text():
    """What is left of a row of ``split_lines``: its other lines joined by line feeds."""
    return F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(F.expr(KEPT_SQL), "\n"))


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``; columns and their order are kept, also those with clashing names."""
    rows = split_lines(docs, least_length, least_documents)
    return rows.select(*(kept_text().alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``documents``: its lines, how many of them are dropped, and the SHA-256 of the rest."""
    rows = split_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc.doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce(kept_text(), F.lit("")), 256).alias("kept_sha256"),
    )
