"""Shared pieces of the corpus jobs: table reading, folds, work tables and tokenizing Arrow text with numpy.

Python kernels read Arrow string columns as one byte array with offsets.
They take documents in blocks of about a megabyte (a longer document is a
block of its own), so memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.session import run_dir

BLOCK_BYTES = 1 << 20

# Words are runs of bytes outside space and 0x09-0x0D.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
# Runs of ASCII letters and digits and of any byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# A-Z to a-z, every other byte unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back, which cuts the lineage."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id, folds: int):
    """crc32 of the id's decimal text modulo ``folds``; a missing id counts as empty text."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def lower_ascii(text):
    """A-Z lower-cased and every other character as it is, as a Spark column."""
    # lower() is much the faster of the two and differs only for characters of several bytes
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES):
    """Yield (first row, last row + 1, bytes, offsets) over a string column; null counts as empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        high = min(high, n)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def find(table: np.ndarray, keys: np.ndarray):
    """Places of ``keys`` in a sorted table, and which of them are in it."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int):
    """Powers of the odd hash base and of its inverse modulo 2**64, grown on demand."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Starts and ends of the words of a block, and the index of each document's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.concatenate([[False], word_bytes[data], [False]])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a block; ``span_hash`` reads any span's hash from it."""
    power, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[data] * power[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def string_hashes(column: pa.Array) -> np.ndarray:
    """64-bit hash of every string of a column; a null counts as empty."""
    found = [span_hash(prefix_sums(data), offsets[:-1], offsets[1:]) for _, _, data, offsets in text_blocks(column)]
    return np.concatenate([np.zeros(0, np.uint64), *found])
