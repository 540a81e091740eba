"""Toxicity scores from a weighted finite-state grammar of clauses.

Insults and threats are learned from labelled documents: words, and word
beginnings that tie inflected and compound forms together, that occur far more often in toxic
documents than chance allows.  Small transducers for negation, reported
speech and addressed persons run side by side over each clause.  Their joint state when
an insult or a threat arrives says how it is meant, and each such reading has a
weight of its own, fitted to the labels.  A text's score rests on these
matched clauses, not on isolated words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import ALPHANUMERIC, LOWER, fold, prefix_sums, read, span_hash, text_blocks, word_spans
from docharvest.llm.subword import labelled_sample

FOLDS, HELD_OUT = 5, 0
PER_CLASS = 10_000  # labelled documents of each class used for learning
BEGINNING = 5  # bytes of a word that form its beginning
EVIDENCE = 28.0  # least G-test statistic of an insult, about one chance in ten million

# Function words that steer the transducers, in English, German, French and Spanish.
TARGETS = "you your yours he she they him her them his their du dich dir ihr euch er sie ihn ihm tu toi te vous il elle ils elles lui tú ti usted ustedes él ella ellos"
NEGATIONS = "not no never nobody isn aren wasn don doesn without nicht kein keine keiner nie niemals ohne pas jamais aucun aucune sans nunca ningún ninguna sin"
REPORTS = "said says wrote writes called calls claimed quote quoted sagte sagt schrieb nannte zitiert dit écrit appelé cité dijo dice escribió llamó citado"
THREATS = "kill hurt destroy attack burn beat töten verletzen zerstören angreifen tuer blesser détruire frapper matar herir destruir atacar"

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
CLAUSE_ENDS = np.array([chr(b) in ".,;:!?\n\r" for b in range(256)])

# Transducers: (state, word class) -> next state; other words leave the state as it is.
# A negation reaches three words far, reported speech and an addressed person to the end of the clause.
NEGATED = {**{(s, NEGATION): 3 for s in range(4)}, **{(s, c): s - 1 for s in (1, 2, 3) for c in (OTHER, TARGET, REPORT, THREAT, INSULT)}}
REPORTED = {(0, REPORT): 1}
ADDRESSED = {(0, TARGET): 1}
READINGS = ("bare", "addressed", "negated", "reported", "threat")


def clause_readings(classes):
    """Run the transducers over one clause's word classes; yield (position, reading) of every insult or aimed threat."""
    negated = reported = addressed = 0
    for place, word in enumerate(classes):
        if word == INSULT or (word == THREAT and addressed):
            if negated:
                yield place, 2
            elif reported:
                yield place, 3
            else:
                yield place, 4 if word == THREAT else 1 if addressed else 0
        negated = NEGATED.get((negated, word), negated)
        reported = REPORTED.get((reported, word), reported)
        addressed = ADDRESSED.get((addressed, word), addressed)


def _hashes(data: np.ndarray, offsets: np.ndarray):
    """Word starts, each document's first word, and hashes of the words and of their beginnings."""
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    sums = prefix_sums(data)
    short = np.minimum(ends, starts + BEGINNING)
    return starts, first, span_hash(sums, starts, ends), span_hash(sums, starts, short) ^ np.uint64(1)


def _word_hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), np.arange(256) != 0x20)
    return span_hash(prefix_sums(data), starts, ends)


def _presence(batches):
    """In how many documents of each label every word and word beginning occurs."""
    totals: dict[int, list] = {0: [], 1: []}
    for batch in batches:
        texts, labels = batch.columns
        labels = np.asarray(labels)
        for low, high, data, offsets in text_blocks(texts):
            _, first, words, beginnings = _hashes(LOWER[data], offsets)
            for i in range(high - low):
                own = slice(first[i], first[i + 1])
                totals[int(labels[low + i])].append(np.unique(np.concatenate([words[own], beginnings[own]])))
    for label, found in totals.items():
        if found:
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), label, np.int32)), pa.array(counts.astype(np.int64))], names=["key", "label", "n"]
            )


def learn_insults(sample: DataFrame):
    """(sorted hashes, weights) of the words and beginnings that mark toxic documents of the bounded sample (text, label)."""
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = sample.mapInArrow(_presence, "key bigint, label int, n bigint").groupBy("key").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).cast("double").alias("x"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).cast("double").alias("y"),
    )
    share = toxic / (toxic + clean)
    both = F.col("x") + F.col("y")
    part = lambda n, p: F.when(n > 0, n * F.log(n / (both * p))).otherwise(0.0)
    weight = F.log((F.col("x") + 0.5) / (toxic + 1)) - F.log((F.col("y") + 0.5) / (clean + 1))
    found = (
        counts.where(2 * (part(F.col("x"), share) + part(F.col("y"), 1 - share)) >= EVIDENCE)
        .select("key", weight.alias("weight")).where("weight > 2").toArrow()
    )
    keys, weights = found["key"].to_numpy().view(np.uint64), found["weight"].to_numpy()
    order = np.argsort(keys)
    return keys[order], weights[order]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0.0)


def _grammar(insults):
    """Word hashes of every class, sorted, with the class as value; and the insult weights."""
    keys = [(h, c) for words, c in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT)) for h in _word_hashes(words).tolist()]
    keys.sort()
    return np.array([k for k, _ in keys], np.uint64), np.array([c for _, c in keys], float), *insults


def readings(texts: pa.Array, grammar) -> np.ndarray:
    """For every text the summed weights of its matched clauses, one column per reading."""
    keys, classes, insults, weights = grammar
    out = np.zeros((len(texts), len(READINGS)))
    for low, high, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, first, words, beginnings = _hashes(data, offsets)
        if not len(starts):
            continue
        weight = np.maximum(_lookup(insults, weights, words), _lookup(insults, weights, beginnings))
        kind = np.where(weight > 0, INSULT, _lookup(keys, classes, words)).astype(int)
        borders = np.union1d(np.flatnonzero(CLAUSE_ENDS[data]), offsets[1:-1])
        clause = np.searchsorted(borders, starts, side="right")
        document = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
        hits = np.flatnonzero((kind == INSULT) | (kind == THREAT))
        for c in np.unique(clause[hits]).tolist():
            begin, end = np.searchsorted(clause, [c, c + 1])
            for place, reading in clause_readings(kind[begin:end].tolist()):
                out[low + document[begin + place], reading] += weight[begin + place] or 3.0
    return out


def _squeezed(sums: np.ndarray) -> np.ndarray:
    return np.log1p(sums)


def fit_weights(sample: DataFrame, grammar):
    """Logistic weights of the readings, at least 0, fitted to the bounded sample and drawn towards a prior."""

    def run(batches):
        for batch in batches:
            found = readings(batch.column("text"), grammar)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(found), pa.list_(pa.float64()))], names=["label", "found"])

    rows = sample.mapInArrow(run, "label int, found array<double>").toArrow()
    prior = np.array([2.0, 2.5, 0.7, 0.7, 2.0])
    if not len(rows):
        return prior, -3.0
    x = _squeezed(np.array(rows["found"].to_pylist(), float).reshape(-1, len(READINGS)))
    y = rows["label"].to_numpy().astype(float)
    x, start = np.column_stack([x, np.ones(len(x))]), np.append(prior, -3.0)
    fitted, pull = start.copy(), 1e-3 * len(x) * np.eye(len(start))
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (p - y) + pull @ (fitted - start)
        fitted -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
        fitted[:-1] = np.maximum(0.0, fitted[:-1])
    return fitted[:-1], float(fitted[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score, predicted and the summed weight of every reading.

    A null or empty text has no clauses and gets the lowest score.  Repeated
    rows are scored alike; a null doc_id stays null.  Without labels of both
    kinds there are no learned insults and only threats count.  Other
    columns are not read.
    """
    known = labels.where(fold("doc_id", FOLDS) != HELD_OUT).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = labelled_sample(docs, known, [0, 1], per_class).cache()
    grammar = _grammar(learn_insults(sample))
    weights, bias = fit_weights(sample, grammar)
    sample.unpersist()

    def run(batches):
        for batch in batches:
            found = readings(batch.column("text"), grammar)
            score = 1 / (1 + np.exp(-(_squeezed(found) @ weights + bias)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), *(pa.array(found[:, i].copy()) for i in range(len(READINGS)))], names=["doc_id", "score", *READINGS]
            )

    schema = "doc_id bigint, score double, " + ", ".join(f"{r} double" for r in READINGS)
    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *READINGS
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
