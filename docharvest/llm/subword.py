"""A supervised text classifier on hashed subword vectors.

Words, neighbouring word pairs and character trigrams are hashed into
buckets, each with a small learned vector.  A document is the average of its
vectors; a softmax layer turns that into class probabilities.  Training is
stochastic gradient descent in numpy on a bounded sample of labelled rows.
Because averaging and the output layer are both linear, scoring needs only one
number per bucket and class, looked up for every feature of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docharvest.llm.common import NOT_SPACE, mix, prefix_sums, span_hash, text_blocks, word_spans

BUCKETS = 1 << 17  # for each of the three kinds of feature
KINDS = 3
DIMENSIONS = 8


def _features(data: np.ndarray, offsets: np.ndarray):
    """For each kind: bucket numbers in text order and each document's first position in them."""
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    hashes = span_hash(prefix_sums(data), starts, ends)
    buckets = np.uint64(BUCKETS - 1)
    yield (hashes & buckets).astype(np.int32), first
    # the difference makes every repeated word the same feature, so stuttering text is recognised
    pairs = mix(hashes[1:] - hashes[:-1]) if len(hashes) else hashes
    inner = np.ones(len(pairs), dtype=bool)
    edges = first[1:-1]
    inner[edges[(edges > 0) & (edges <= len(pairs))] - 1] = False
    yield (pairs[inner] & buckets).astype(np.int32) + BUCKETS, np.concatenate([[0], np.cumsum(inner)])[np.minimum(first, len(pairs))]
    n = max(0, len(data) - 2)
    wide = data.astype(np.uint32)
    code = (wide[:n] | (wide[1 : n + 1] << np.uint32(8)) | (wide[2 : n + 2] << np.uint32(16))) * np.uint32(2654435761)
    own = np.ones(n + 2, dtype=bool)
    for back in (1, 2):  # trigrams that run into the next text belong to neither
        own[offsets[1:-1][offsets[1:-1] >= back] - back] = False
    own = own[:n]
    yield (code[own] >> np.uint32(15)).astype(np.int32) + 2 * BUCKETS, np.concatenate([[0], np.cumsum(own)])[np.minimum(offsets, n)]


def _examples(batches):
    """Each labelled text as its distinct buckets and their shares of the document's features."""
    for batch in batches:
        texts, labels = batch.columns
        ids, shares = [], []
        for _, _, data, offsets in text_blocks(texts):
            kinds = list(_features(data, offsets))
            for i in range(len(offsets) - 1):
                found = np.concatenate([b[f[i] : f[i + 1]] for b, f in kinds])
                buckets, counts = np.unique(found, return_counts=True)
                ids.append(buckets.astype(np.int32))
                shares.append((counts / max(1, len(found))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [labels, pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["label", "buckets", "shares"]
        )


def labelled_sample(docs: DataFrame, labels: DataFrame, classes, per_class: int) -> DataFrame:
    """At most ``per_class`` documents (text, label) of each class, those with the smallest hashed ids.

    ``labels`` has columns doc_id and label; rows with a null in either are left out.
    """
    parts = [
        labels.where((F.col("label") == c) & F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for c in classes
    ]
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.unionByName(part)
    # at most per_class rows of two columns for each class, which bounds the broadcast
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


class SubwordClassifier:
    """``fit`` on a sample, then ``score`` any table.

    ``weights`` holds a log-odds number per bucket and class, ``seen`` the classes that had examples.
    """

    def __init__(self, classes):
        self.classes, self.seen = list(classes), set()
        self.weights = np.zeros((KINDS * BUCKETS, len(self.classes)), np.float32)
        self.bias = np.zeros(len(self.classes), np.float32)

    def fit(self, sample: DataFrame, epochs: int = 10, rate: float = 0.5, seed: int = 1) -> "SubwordClassifier":
        """Train on a bounded table (text, label); without examples of two classes every class stays equally likely."""
        rows = sample.select("text", "label").mapInArrow(_examples, f"label {sample.schema['label'].dataType.simpleString()}, buckets array<int>, shares array<float>").toArrow()
        place = {c: i for i, c in enumerate(self.classes)}
        target = np.array([place[x] for x in rows["label"].to_pylist()], dtype=int)
        self.seen = {self.classes[i] for i in set(target.tolist())}
        if len(self.seen) < 2:
            return self
        buckets, shares = (rows[c].combine_chunks() for c in ("buckets", "shares"))
        ends = buckets.offsets.to_numpy()
        buckets, shares = buckets.values.to_numpy(), shares.values.to_numpy()
        random = np.random.default_rng(seed)
        vectors = np.zeros((KINDS * BUCKETS, DIMENSIONS), np.float32)
        output = random.normal(0, 1, (DIMENSIONS, len(self.classes))).astype(np.float32)
        bias = np.zeros(len(self.classes), np.float32)
        order = np.arange(len(target))
        for epoch in range(epochs):
            random.shuffle(order)
            step = rate * (1 - epoch / epochs)
            for i in order.tolist():
                ids, share = buckets[ends[i] : ends[i + 1]], shares[ends[i] : ends[i + 1]]
                if not len(ids):
                    continue
                own = vectors[ids]
                hidden = share @ own
                odds = hidden @ output + bias
                odds = np.exp(odds - odds.max())
                error = odds / odds.sum()
                error[target[i]] -= 1
                # divided by the squared norm of the shares: long and short texts then move their average equally far
                vectors[ids] = own - np.outer(share, (output @ error) * (step / (share @ share)))
                output -= 0.1 * step * np.outer(hidden, error)
                bias -= 0.1 * step * error
        self.weights, self.bias = vectors @ output, bias
        return self

    def score(self, rows: DataFrame, text: str = "text", rate=None) -> DataFrame:
        """``rows`` with column ``text`` replaced by ``probabilities``, one per class; null and empty texts get the bias alone.

        With ``rate``, a function of the matrix of probabilities, column ``rate`` with its numbers takes their place.
        """
        kept = [c for c in rows.columns if c != text]
        model = rows.sparkSession.sparkContext.broadcast((self.weights, self.bias))
        added = T.StructField("rate", T.DoubleType()) if rate else T.StructField("probabilities", T.ArrayType(T.DoubleType()))

        def run(batches):
            weights, bias = model.value
            for batch in batches:
                found = [probabilities(data, offsets, weights, bias) for _, _, data, offsets in text_blocks(batch.column(text))]
                flat = np.concatenate(found).astype(np.float64) if found else np.zeros((0, len(bias)))
                if rate:
                    scores = pa.array(rate(flat), pa.float64())
                else:
                    scores = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(bias), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, added.name])

        return rows.mapInArrow(run, T.StructType([*(rows.schema[c] for c in kept), added]))


def probabilities(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Class probabilities of every document of a block."""
    sums, sizes = np.zeros((len(offsets) - 1, len(bias))), np.zeros(len(offsets) - 1)
    for buckets, first in _features(data, offsets):
        sizes += np.diff(first)
        for c in range(len(bias)):
            running = np.concatenate([[0.0], np.cumsum(weights[buckets, c], dtype=np.float64)])
            sums[:, c] += running[first[1:]] - running[first[:-1]]
    odds = sums / np.maximum(sizes, 1)[:, None] + bias
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)
