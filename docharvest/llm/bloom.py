"""Bloom filters built by Spark tasks and tested inside the JVM.

The filter is a table of 8 KB segments.  A fingerprint picks one segment, one
64-bit word in it and two bits of that word.  Every task fills two maps per
segment, one for fingerprints seen and one for fingerprints seen again;
merging two tasks moves the bits set in both into the second map, so a
fingerprint that occurs twice always has its bits there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.common import work_table

SEGMENT_WORDS = 1024  # 64-bit words of one segment of the map: 8 KB
BITS_PER_ROW = 16
LARGEST_MAP_BYTES = 32 << 20


def _positions(fingerprint, segments: int):
    """Segment, word and two bits of one 64-bit fingerprint, as Spark columns."""
    word = F.pmod(F.shiftright(fingerprint, 12), F.lit(SEGMENT_WORDS)).cast("int")
    return (
        F.pmod(F.shiftright(fingerprint, 22), F.lit(segments)).cast("int"),
        word,
        F.pmod(fingerprint, F.lit(64)).cast("int"),
        F.pmod(F.shiftright(fingerprint, 6), F.lit(64)).cast("int"),
    )


def _seen(batches):
    """Per segment touched by this task: its two bit maps."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        segment, word, a, b = (np.asarray(c) for c in batch.columns)
        bits = (np.uint64(1) << a.astype(np.uint64)) | (np.uint64(1) << b.astype(np.uint64))
        order = np.argsort(segment, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(segment[order])) + 1):
            if not len(rows):
                continue
            key = int(segment[rows[0]])
            if key not in once:
                once[key], again[key] = np.zeros(SEGMENT_WORDS, np.uint64), np.zeros(SEGMENT_WORDS, np.uint64)
            seen, more = once[key], again[key]
            for w, bit in zip(word[rows].tolist(), bits[rows]):
                more[w] |= seen[w] & bit
                seen[w] |= bit
    keys = sorted(once)
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int32()), pa.array([once[k].tobytes() for k in keys], pa.binary()),
         pa.array([again[k].tobytes() for k in keys], pa.binary())],
        names=["segment", "once", "again"],
    )


def _merge(batches):
    """Merge the maps of one segment; rows of several segments may share a task."""
    merged: dict[int, list] = {}
    for batch in batches:
        for key, once, again in zip(*(c.to_pylist() for c in batch.columns)):
            once, again = np.frombuffer(once, np.uint64), np.frombuffer(again, np.uint64)
            if key not in merged:
                merged[key] = [once.copy(), again.copy()]
            else:
                seen, more = merged[key]
                more |= again | (seen & once)
                seen |= once
    keys = sorted(merged)
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int32()), *(pa.array([merged[k][i].view(np.int64) for k in keys], pa.list_(pa.int64())) for i in (0, 1))],
        names=["segment", "once", "again"],
    )


def bloom_filter(fingerprints: DataFrame, rows: int, repeated: bool = False, largest_bytes: int = LARGEST_MAP_BYTES):
    """A Bloom filter of column ``fingerprint``, stored: (table of segments, number of segments).

    With ``repeated`` it holds the fingerprints that occur more than once.
    """
    most = max(1, largest_bytes // (SEGMENT_WORDS * 8))
    segments = min(most, max(1, -(-rows * BITS_PER_ROW // (SEGMENT_WORDS * 64))))
    segment, word, a, b = _positions(F.col("fingerprint"), segments)
    parts = fingerprints.select(segment.alias("segment"), word.alias("word"), a.alias("a"), b.alias("b")).mapInArrow(
        _seen, "segment int, once binary, again binary"
    )
    maps = parts.repartition("segment").mapInArrow(_merge, "segment int, once array<bigint>, again array<bigint>")
    return work_table(maps.select("segment", F.col("again" if repeated else "once").alias("words")), "bloom-filter"), segments


def test_filter(rows: DataFrame, filter_table: DataFrame, segments: int) -> DataFrame:
    """Add boolean ``maybe``: false only for fingerprints that the filter does not hold.

    The filter table has at most ``LARGEST_MAP_BYTES`` of bits, which bounds the broadcast.
    """
    segment, word, a, b = _positions(F.col("fingerprint"), segments)
    marked = rows.withColumn("_segment", segment)
    bits = F.get(F.col("words"), word)
    hit = (F.expr("1L").bitwiseAND(_shift(bits, a)) == 1) & (F.expr("1L").bitwiseAND(_shift(bits, b)) == 1)
    joined = marked.join(F.broadcast(filter_table.withColumnRenamed("segment", "_segment")), "_segment", "left")
    return joined.withColumn("maybe", F.coalesce(hit, F.lit(False))).drop("_segment", "words")


def _shift(bits, by):
    return F.call_function("shiftrightunsigned", bits, by)
