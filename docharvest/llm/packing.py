"""Packing tokenized documents into fixed-length training sequences.

Each document goes, piece by piece, where the sum of squares stays smallest:
the number of open sequences is counted per remaining gap, and a piece is
placed so that the squared counts add up to as little as possible.  Gaps thus
stay varied and nearly every sequence is filled.

Tokenizing is spread over all tasks.  Only lengths and checksums move on, in
shards of a bounded number of documents that are packed independently; each shard
leaves at most a few sequences partly empty.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import read, work_table

LENGTH = 1024
END_ID = 2
SHARD_ROWS = 50_000
CACHED_PIECES = 50_000  # each worker keeps them between tasks; rare pieces in a larger cache cost memory and save no time

# How the byte-level tokenizer splits text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The tokenizer never joins characters across the start of a run of blanks, so
# texts are cut there and each distinct piece is tokenized once.  Texts with
# other white space or special tokens are tokenized whole.
PIECE = re.compile("[ \n]*[^ \n]+|[ \n]+")
UNUSUAL = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|<[|]")


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary keyed by bytes: printable ones stand for themselves, the rest for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items()}


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    Single pieces go through tiktoken with the tokenizer's own vocabulary,
    which costs far less per call and gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = {t: i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.pieces = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})
        self.known: dict[str, bytes] = {}

    def _encode(self, texts):
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts):
        """Yield one bytes value per text."""
        for text in texts:
            if UNUSUAL.search(text):
                yield self._encode([text])[0]
                continue
            pieces = PIECE.findall(text)
            known = self.known
            if len(known) > CACHED_PIECES:
                known.clear()
            out = []
            for piece in pieces:
                ids = known.get(piece)
                if ids is None:
                    ids = known[piece] = array("I", self.pieces.encode_ordinary(piece)).tobytes()
                out.append(ids)
            yield b"".join(out)


_encoders: dict[str, Encoder] = {}


def _tokenized(path: str, length: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            ids, texts = batch.columns
            sizes, sums = [], []
            for low in range(0, len(texts), 256):
                for body in _encoders[path].encode([t or "" for t in texts.slice(low, 256).to_pylist()]):
                    body += end
                    n = len(body) // 4
                    cuts = [0, *range(n % length or length, n + 1, length)]
                    sizes.append(n)
                    sums.append([zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], names=["doc_id", "size", "sums"])

    return run


def sum_of_squares(sizes, length: int):
    """(sequence, offset) of each piece, all at most ``length`` long, in the order given."""
    counts = np.zeros(length + 1, dtype=np.int64)  # open sequences per gap; full ones are not counted
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    sequences, offsets, opened = [], [], 0
    for size in sizes:
        # change of the sum of squares when a sequence with gap size, size + 1, ... length takes the piece
        change = 2 * (counts[: length - size + 1] - counts[size:]) + 2
        change[0] -= 1
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        fresh = 2 * counts[length - size] + 1 if size < length else 0
        best = int(change.argmin())
        if change[best] <= fresh:
            gap = best + size
            sequence = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence = length, opened
            opened += 1
        sequences.append(sequence)
        offsets.append(length - gap)
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(sequence)
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def _pack_shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.combine_chunks()
        sizes = table["size"].to_numpy()
        heads = (sizes - 1) % length + 1  # the first piece; all later ones fill a sequence each
        later = (sizes - heads) // length
        # longest first: short pieces fill what the others leave
        order = np.argsort(-heads, kind="stable")
        sequence, offset = (np.empty(len(sizes), np.int64) for _ in range(2))
        sequence[order], offset[order] = sum_of_squares(heads[order].tolist(), length)
        row = np.repeat(np.arange(len(sizes)), later + 1)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(later + 1) - later - 1, later + 1)
        first = piece == 0
        full = sequence.max() + np.cumsum(~first)
        ids = table["doc_id"].combine_chunks().take(pa.array(row))
        return pa.table(
            {
                "doc_id": ids,
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(np.where(first, 0, heads[row] + (piece - 1) * length)),
                "length": pa.array(np.where(first, heads[row], length)),
                "ids_crc32": pa.array(np.concatenate(table["sums"].combine_chunks().flatten().to_numpy().reshape(1, -1))),
                "sequence_id": pa.array((shard << 40) + np.where(first, sequence[row], full)),
                "offset": pa.array(np.where(first, offset[row], 0)),
            }
        )

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack all rows of ``docs``; one row per piece of a document.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Every document ends with the end id.  One longer than ``length`` tokens is
    cut so that only its first piece can be shorter.  A null text counts as
    empty and is its end id alone.  Rows that repeat a doc_id, and rows
    without one, are packed as documents of their own.  Other columns are not read.
    """
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer, length), "doc_id bigint, size bigint, sums array<bigint>")
    stored = work_table(tokens.withColumn("row", F.monotonically_increasing_id()), "token-counts")
    shards = max(1, round(stored.count() / shard_rows))
    placed = stored.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    return placed.select("shard", "doc_id", "size", "sums").groupBy("shard").applyInArrow(_pack_shard(length), PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1024 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(read(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
