"""Document quality: a subword classifier trained on labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import fold, read
from docharvest.llm.subword import SubwordClassifier, labelled_sample

PER_CLASS = 3000  # labelled documents of each class used for training
FOLDS, HELD_OUT = 4, 2
ACCEPTED = 0.7


def quality_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> SubwordClassifier:
    """Train on labelled documents outside the held-out fold; only their texts are inputs."""
    known = labels.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", F.col("quality").cast("int").alias("label"))
    return SubwordClassifier([0, 1]).fit(labelled_sample(docs, known, [0, 1], per_class))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted.

    ``score`` is the probability of good quality, also for null and empty
    texts, which share one score.  Repeated rows are scored alike; a null
    doc_id stays null and counts as empty text for ``held_out``.  Without
    labels of both kinds every score is 0.5.  Other columns are not read.
    """
    scored = quality_model(docs, labels, per_class).score(docs.select("doc_id", "text"))
    score = F.get("probabilities", F.lit(1))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"), (score >= ACCEPTED).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their columns; one pass, no shuffle."""
    model = quality_model(docs, labels, per_class)
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    return model.score(rows).where(F.get("probabilities", F.lit(1)) >= ACCEPTED).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
