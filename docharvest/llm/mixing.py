"""Mixing documents to target domain weights when domains are uncertain.

A classifier trained on labelled documents gives every document a
probability for each domain, so a document belongs to several domains in
part.  Each document then gets a rate of 0 or more, how often it is written to the
mix on average, such that the expected tokens of every domain match the targets.
The rates minimise the squared relative misses by projected gradient descent.
The mix is as large as the most abundant domain needs to keep its documents;
those of scarcer domains are repeated.  A document whose likeliest domain is
wanted never gets a rate below 1, so none is lost to the overlap of domains.

A rate depends only on the document's probabilities and the misses of
earlier steps.  Each step therefore sends those few numbers to the tasks and adds up
a handful of totals; no per-document state is kept or rewritten.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import read, work_table
from docharvest.llm.subword import SubwordClassifier, labelled_sample

# Share of the tokens that each language should have in the mix.
TARGETS = {"en": 0.60, "de": 0.16, "fr": 0.16, "es": 0.08}
PER_DOMAIN = 1500  # labelled documents of each domain used for training
TOLERANCE = 1e-4


def _rates(probabilities: np.ndarray, misses, wanted: np.ndarray) -> np.ndarray:
    """Start from 1 and take one projected gradient step for each recorded vector of relative misses.

    ``wanted`` says of every domain whether its documents stay at least once.
    """
    rate = np.ones(len(probabilities))
    least = wanted[probabilities.argmax(axis=1)].astype(float) if len(rate) else rate
    for miss in misses:
        rate = np.maximum(rate - probabilities @ miss, least)
    return rate


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


def domain_totals(members: DataFrame, wanted: np.ndarray, misses) -> np.ndarray:
    """Expected tokens of every domain at the rates that ``misses`` lead to."""
    width = len(wanted)
    names = [f"domain_{d}" for d in range(width)]

    def run(batches):
        total = np.zeros(width)
        for batch in batches:
            p = _matrix(batch.column("probabilities"), width)
            total += (np.asarray(batch.column("tokens"), dtype=np.float64) * _rates(p, misses, wanted)) @ p
        yield pa.RecordBatch.from_arrays([pa.array([t]) for t in total], names=names)

    parts = members.select("tokens", "probabilities").mapInArrow(run, ", ".join(f"{name} double" for name in names))
    return np.array([found or 0.0 for found in parts.agg(*(F.sum(name) for name in names)).first()])


def fit_misses(members: DataFrame, targets: np.ndarray, tolerance: float = TOLERANCE):
    """The relative misses of each descent step, until every domain is within ``tolerance`` of its share.

    Descent also ends when a step moves no domain by a tenth of ``tolerance``:
    rates at their bound can leave a small miss that no further step removes.  A domain whose target is NaN is
    left as it is; one with target 0 is kept out.
    """
    misses: list[np.ndarray] = []
    wanted = ~(targets == 0)
    present = full = domain_totals(members, wanted, misses)
    reachable = (full > 0) & (targets > 0)
    if not reachable.any():
        return misses
    shares = np.where(reachable, targets, 0) / targets[reachable].sum()
    # the smallest mix in which no domain has fewer tokens than now
    aim = shares * (full[reachable] / shares[reachable]).max()
    judged = (full > 0) & ~np.isnan(targets)
    while True:
        miss = np.where(judged, (present - aim) / np.maximum(full, 1), 0)
        if np.abs(miss).max() < tolerance:
            return misses
        misses.append(miss)
        before, present = present, domain_totals(members, wanted, misses)
        if (np.abs(present - before) < tolerance / 10 * np.maximum(full, 1)).all():
            return misses


def fitted_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], per_domain: int = PER_DOMAIN):
    """(table of doc_id, tokens and probabilities of every row of ``docs``; the classifier; rates as a function of its probabilities).

    ``labelled`` has columns doc_id and label, the domain.  Domains without any tokens or labelled documents are left out of the targets.
    """
    domains = list(targets)
    model = SubwordClassifier(domains).fit(labelled_sample(docs, labelled, domains, per_domain))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    members = work_table(model.score(docs.select("doc_id", words.alias("tokens"), "text")), "domain-members")
    shares = np.array([targets[d] if d in model.seen or not targets[d] else np.nan for d in domains], dtype=float)
    misses, wanted = fit_misses(members, shares), ~(shares == 0)
    return members, model, lambda probabilities: np.round(_rates(probabilities, misses, wanted), 6)


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], per_domain: int = PER_DOMAIN) -> DataFrame:
    """(doc_id, tokens, probabilities, rate), one row per row of ``docs``.

    A null or empty text has no tokens and the classifier's default
    probabilities.  An empty table gives an empty result.
    """
    members, model, rates = fitted_rates(docs, labelled, targets, per_domain)
    width = len(model.classes)

    def run(batches):
        for batch in batches:
            rate = rates(_matrix(batch.column("probabilities"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], names=[*batch.schema.names, "rate"])

    return members.mapInArrow(run, "doc_id bigint, tokens bigint, probabilities array<double>, rate double")


def copies(rate="rate", doc_id="doc_id"):
    """How often a document is written: its rate rounded up or down by its hashed id, so every run decides alike."""
    part = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return F.when(F.col(doc_id).isNull(), 1).otherwise(F.floor(F.col(rate) + part)).cast("int")


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, per_domain: int = PER_DOMAIN) -> DataFrame:
    """The rows of ``docs`` as often as they enter the mix, with their columns, whatever those are called.

    A rate needs only the text and the model, so whole rows are scored again
    where they are instead of being joined to their rates.  Rows that repeat
    both id and text enter equally often; a row without doc_id enters once.
    """
    _, model, rates = fitted_rates(docs, labelled, targets, per_domain)
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"), F.col("doc_id").alias("id"))
    times = F.array_repeat("doc", copies("rate", "id"))
    return model.score(rows, rate=rates).select(F.explode(times).alias("doc")).select("doc.*")


def language_labels(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("lang").alias("label"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its probable languages, its rate and how often it enters the mix."""
    docs = read(spark, folder, "documents")
    return document_rates(docs, language_labels(docs), TARGETS).withColumn("copies", copies())
