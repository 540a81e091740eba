"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run``
writes it as Parquet in the shared folder and hands the stored table to the
next stage, so a lost executor or a stopped job never repeats an earlier stage.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from docharvest.llm.common import read, work_table
from docharvest.llm.exact_dedup import drop_repeated_texts
from docharvest.llm.mixing import language_labels, mix_documents
from docharvest.llm.near_dedup import drop_near_duplicates
from docharvest.llm.packing import pack_documents
from docharvest.llm.quality import keep_good

# Spark counts only rows unless told otherwise, and ten thousand long texts take many times this much in each task.
BATCH_BYTES = 4 << 20


def in_small_batches(stage):
    """``stage`` with a bound on the bytes of a batch for Python; it also holds while the result is written."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return run


@in_small_batches
def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the ``labels`` table."""
    return keep_good(docs, read(spark, folder, "labels"))


@in_small_batches
def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_repeated_texts(docs)


@in_small_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return drop_near_duplicates(docs)


@in_small_batches
def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that the languages' tokens match their target weights."""
    return mix_documents(docs, language_labels(docs))


@in_small_batches
def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 1024 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("domain mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
