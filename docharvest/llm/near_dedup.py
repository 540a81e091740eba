"""Near-duplicate documents: MinHash signatures, banding, verification and connected components.

A document is the set of its distinct word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches the threshold.

1. Equal sets are collapsed first: one representative carries on, so
   thousands of copies cost no comparisons.
2. ``BANDS * ROWS`` universal hash minima make a signature; documents that
   agree on all minima of a band share a bucket.  A pair at similarity 0.8
   misses every bucket with probability below 3e-6.
3. Within a bucket every member is compared with one leader, which is linear
   in the bucket and joins most of each group.  Signatures sort out hopeless
   pairs and full shingle sets decide the rest.
4. Buckets that still hold several components are compared in full, in blocks
   of bounded size.  Signatures first narrow them down to families of
   documents that may be linked across components; each family's shingle sets
   then meet once.  A block returns at most one link per member, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.bloom import bloom_filter, test_filter
from docharvest.llm.common import LOWER, NOT_SPACE, mix, prefix_sums, read, span_hash, text_blocks, word_spans, work_table
from docharvest.llm.components import connected_components

BANDS, ROWS = 42, 6
BLOCK_ROWS = 512  # documents of a bucket or family that are compared with each other or with another block at a time
BLOCK_SHINGLES = 1 << 20  # bound on the shingles of a block, unless one document has more
MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mix(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64))
PLACES = mix(np.arange(2001, 2065, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int):
    """The distinct shingle hashes of every text of a string column, in row order."""
    for _, _, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, NOT_SPACE)
        hashes = span_hash(prefix_sums(data), starts, ends)
        full = max(0, len(hashes) - words + 1)
        runs = np.zeros(full, np.uint64)
        for k in range(words if full else 0):
            runs += hashes[k : k + full] * PLACES[k]
        runs = mix(runs)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if high - low >= words:
                yield np.unique(runs[low : high - words + 1])
            elif high > low:  # a short text is one shingle, told apart from others by its length
                yield mix((hashes[low:high] * PLACES[: high - low]).sum(keepdims=True, dtype=np.uint64) + np.uint64(high - low))
            else:
                yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The signature: for each universal hash function (ax + b, upper half) its smallest value over the set."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    narrow = shingles >> np.uint64(32)
    for low in range(0, len(narrow), 512):
        part = narrow[low : low + 512]
        np.minimum(least, (MULTIPLIERS[:, None] * part + OFFSETS[:, None]).min(axis=1), out=least)
    return least >> np.uint64(32)


SKETCH = "doc_id bigint, n_shingles bigint, code_a bigint, code_b bigint, bands array<bigint>, signature binary"


def _sketch(words: int):
    """Per document: set size, a 128-bit code of the set, band keys and a signature of one byte per minimum."""

    def run(batches):
        for batch in batches:
            ids, texts = batch.columns
            counts, codes, bands, signatures = [], [], [], []
            for shingles in shingle_sets(texts, words):
                counts.append(len(shingles))
                codes.append((mix(shingles).sum(dtype=np.uint64), mix(shingles ^ PLACES[9]).sum(dtype=np.uint64)))
                if len(shingles):
                    least = minima(shingles)
                    key = (least.reshape(BANDS, ROWS) * PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
                    bands.append(mix(key + np.arange(BANDS, dtype=np.uint64) * PLACES[8]).view(np.int64))
                    signatures.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
                else:
                    bands.append(np.zeros(0, np.int64))
                    signatures.append(b"")
            codes = np.array(codes, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(codes[:, 0]), pa.array(codes[:, 1]),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "code_a", "code_b", "bands", "signature"],
            )

    return run


def _sets(words: int):
    def run(batches):
        for batch in batches:
            ids, texts = batch.columns
            sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return run


def _agreeing(least_share: float):
    """Keep pairs whose signatures agree in at least this share of places."""

    def run(batches):
        for batch in batches:
            a, b, left, right = batch.columns
            if len(a):
                places = BANDS * ROWS
                left, right = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, places) for s in (left, right))
                keep = pa.array((left == right).mean(axis=1) >= least_share)
                yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])

    return run


def verified(pairs: DataFrame, sketch: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``percent`` similarity, stored.

    Set sizes and signatures discard pairs first: the share of agreeing
    minima estimates the similarity with a standard deviation of about 0.03,
    so a margin of 0.2 loses no pair that counts.
    """
    facts = sketch.select("doc_id", "n_shingles", "signature")
    sized = (
        pairs.join(facts.toDF("a", "size_a", "left"), "a")
        .join(facts.toDF("b", "size_b", "right"), "b")
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    )
    likely = work_table(sized.select("a", "b", "left", "right").mapInArrow(_agreeing(percent / 100 - 0.2), "a bigint, b bigint"), "likely-pairs")
    ids = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = texts_of(ids, docs).mapInArrow(_sets(words), "doc_id bigint, shingles array<bigint>")
    both = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    enough = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return work_table(both.where(enough).select("a", "b"), "near-links")


def block_pairs(members: DataFrame, group: str, parts):
    """``members`` once for every pair of blocks (low, high) of their group that has them; ``parts`` is the number of blocks.

    Every two members of a group meet in some pair.  A group of one block is not copied.
    """
    sizes = members.groupBy(group).agg(parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    spread = members.join(sizes, group).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pairs = spread.select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # dealt by pair: left to itself Spark would keep the join's partitioning, with a whole group in one task
    return pairs.repartition(group, "low", "high").groupBy(group, "low", "high")


def stars(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """(a, b): every document with the first one that it reaches over the symmetric matrix ``linked``."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1, initial=len(ids)))
        if (least == label).all():
            break
        label = least
    moved = ids[label] != ids
    return pa.table({"a": pa.array(ids[moved]), "b": pa.array(ids[label[moved]])})


def _families(percent: int, least_share: float):
    """Documents of one block pair whose sizes and signatures allow a link between their components."""

    def run(block: pa.Table) -> pa.Table:
        ids, component, size = (block[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        likely = (component[:, None] != component) & (100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size))
        for row in np.flatnonzero(likely.any(axis=1)):
            likely[row] &= np.count_nonzero(signatures == signatures[row], axis=1) >= least_share * signatures.shape[1]
        return stars(ids, likely)

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets, as products of 0/1 matrices over the members that at least two sets have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    place = np.cumsum(times > 1) - 1
    owner, column = owner[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int((times > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], column[part] - low] = 1
        total += present @ present.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _family_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        shingles = block["shingles"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(block["n_shingles"].to_numpy())])
        flat = shingles.flatten().to_numpy()
        shared = shared_counts([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
        size = np.diff(bounds)
        return stars(block["doc_id"].to_numpy(), 100 * shared >= percent * (size[:, None] + size - shared))

    return run


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids`` and of a few others: a Bloom filter keeps other texts out of the shuffles."""
    chosen, segments = bloom_filter(ids.select(F.xxhash64("doc_id").alias("fingerprint")), ids.count())
    texts = docs.select("doc_id", "text").withColumn("fingerprint", F.xxhash64("doc_id"))
    return test_filter(texts, chosen, segments).where("maybe").select("doc_id", "text")


def links_across(members: DataFrame, sketch: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components which share a bucket; ``members`` has bucket, doc_id and component."""
    several = members.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first != last")
    signed = members.join(several.select("bucket"), "bucket").join(sketch.select("doc_id", "n_shingles", "signature"), "doc_id")
    blocks = block_pairs(work_table(signed, "open-buckets"), "bucket", F.ceil(F.count("*") / BLOCK_ROWS))
    likely = work_table(blocks.applyInArrow(_families(percent, percent / 100 - 0.15), "a bigint, b bigint"), "likely-links")
    families = work_table(connected_components(likely).toDF("doc_id", "family"), "families")
    sets = texts_of(families.select("doc_id"), docs).mapInArrow(_sets(words), "doc_id bigint, shingles array<bigint>")
    whole = work_table(families.join(sets, "doc_id").withColumn("n_shingles", F.size("shingles").cast("bigint")), "family-sets")
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1))
    return work_table(block_pairs(whole, "family", parts).applyInArrow(_family_links(percent), "a bigint, b bigint"), "family-links")


def near_links(docs: DataFrame, words: int, percent: int):
    """(links, sketch): pairs of documents that connect every group of near duplicates, and the table of set sizes."""
    sketch = work_table(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_sketch(words), SKETCH), "sketches")
    code = ["n_shingles", "code_a", "code_b"]
    groups = sketch.where("n_shingles > 0").groupBy(*code).agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = work_table(groups.drop("n"), "equal-sets")
    copies = work_table(sketch.select("doc_id", *code).join(groups, code).where("doc_id != b").select(F.col("doc_id").alias("a"), "b"), "copies")
    single = sketch.where("n_shingles > 0").join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    members = single.select("doc_id", F.explode("bands").alias("bucket"))
    # one order for all buckets: a group's first document then leads most of the buckets that its members share
    order = F.struct(F.xxhash64("doc_id").alias("rank"), "doc_id")
    leaders = members.groupBy("bucket").agg(F.min(order)["doc_id"].alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = work_table(members.join(leaders, "bucket"), "shared-buckets")
    pairs = members.where("doc_id != b").select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct()
    labels = connected_components(copies.union(verified(pairs, sketch, docs, words, percent))).toDF("doc_id", "component")
    named = members.select("doc_id", "bucket").join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # the components found so far stand for the links that formed them
    return labels.toDF("a", "b").union(links_across(work_table(named, "named-buckets"), sketch, docs, words, percent)), sketch


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    A-Z are lower-cased; words are runs of characters other than space and
    0x09-0x0D.  A text with fewer than ``words`` words is one shingle; a null
    text or one without words has none and is linked with nothing.
    ``component_id`` is the smallest doc_id that links reach, and the document
    of that id is kept.  Rows that repeat a doc_id count as one document that
    has all their texts' links; a row without doc_id forms no links, has a
    null component and is kept.  Other columns are not read.
    """
    links, sketch = near_links(docs, words, percent)
    labels = work_table(connected_components(links).toDF("doc_id", "component_id"), "near-groups")
    joined = sketch.select("doc_id", "n_shingles").join(labels, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    unnamed = docs.where("doc_id is null").select("doc_id", "text").mapInArrow(_sketch(words), SKETCH)
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")).union(
        unnamed.select("doc_id", "n_shingles", F.lit(None).cast("bigint"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id; columns are kept."""
    dropped = near_duplicate_groups(docs, words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(work_table(dropped, "near-dropped"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: four-word shingles at 80 percent similarity."""
    return near_duplicate_groups(read(spark, folder, "documents"), words=4, percent=80)
