"""Collocations: phrases whose words occur together more often than apart.

Every word occurrence is one window: the word and the two after it in its
piece of text, padded at the piece's end.  Only whole windows are counted.
A shorter phrase occurs wherever a window starts with it, so ROLLUP adds the
windows' counts up to those of pairs and single words.

Windows travel as numbers.  Words too rare for any phrase end a window like a
piece's end.  The most frequent of the others are numbered, at most
``NUMBERED`` however large the corpus, so that their list can be broadcast and a
window of them fits one 64-bit number; the rest are known by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import LOWER, find, lower_ascii, mix, prefix_sums, read, span_hash, string_hashes, text_blocks, word_spans, work_table

LEAST_COUNT = 10  # occurrences of a phrase worth judging
TOP = 2000  # phrases reported for each language
ABSORBED = 50  # percent of a phrase's occurrences inside a longer one that make it a mere part
NUMBERED = 1 << 20

BITS = 21  # of a numbered word in a window
BREAKS = ".,;:!?\n\x0b\x0c\r"
ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in BREAKS])
IN_WORD = ~ENDS_PIECE & ~np.isin(np.arange(256), [0x20, 0x09])


def word_keys(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for a language and a word; the top bit is set, so that it is negative."""
    return (mix(langs + np.uint64(1)) ^ words).view(np.int64) | np.int64(-(1 << 63))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in each language."""
    words = F.split(lower_ascii(F.coalesce("text", F.lit(""))), rf"[ \t{BREAKS}]+")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(words).alias("word")).where("word != ''")
    return rows.groupBy("lang", "word").agg(F.count("*").alias("n"))


def keyed(words: DataFrame) -> DataFrame:
    """Add each word's key."""

    def run(batches):
        for batch in batches:
            keys = word_keys(string_hashes(batch.column("lang")), string_hashes(batch.column("word")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "key"])

    return words.mapInArrow(run, "lang string, word string, n bigint, key bigint")


def _windows(shared):
    """Three numbers for every window: those of its words, or all of them packed into the first."""

    def run(batches):
        table, complete = shared.value
        for batch in batches:
            langs = string_hashes(batch.column("lang"))
            for low, high, data, offsets in text_blocks(batch.column("text")):
                pieces = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])
                data = LOWER[data]
                starts, ends, first = word_spans(data, offsets, IN_WORD)
                document = np.repeat(np.arange(low, high), np.diff(first))
                keys = word_keys(langs[document], span_hash(prefix_sums(data), starts, ends))
                place, numbered = find(table, keys)
                word = np.where(numbered, place + 1, 0 if complete else keys)
                same = (np.diff(document) == 0) & (np.diff(pieces[starts]) == 0)
                second = np.append(np.where(same, word[1:], 0), 0)[: len(word)]
                third = np.where(second != 0, np.append(second[1:], 0)[: len(word)], 0)
                packed = (word >= 0) & (second >= 0) & (third >= 0)
                columns = np.where(packed, (word << 2 * BITS) | (second << BITS) | third, word), np.where(packed, 0, second), np.where(packed, 0, third)
                for at in range(0, len(word), 100_000):
                    kept = word[at : at + 100_000] != 0
                    yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000][kept]) for c in columns], names=["a", "b", "c"])

    return run


def phrase_counts(docs: DataFrame, words: DataFrame, least_count: int = LEAST_COUNT, numbered: int = NUMBERED) -> DataFrame:
    """(w1, w2, w3, n): keys and count of every phrase of 1 to 3 words that occurs ``least_count`` times; missing words are null.

    ``words``: lang, word, n and key of every word that occurs so often.
    """
    top = words.orderBy(F.desc("n"), "key").limit(numbered).select("key").toArrow()["key"].to_numpy()
    table, complete = np.sort(top), len(top) < numbered
    shared = docs.sparkSession.sparkContext.broadcast((table, complete))
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    windows = rows.mapInArrow(_windows(shared), "a bigint, b bigint, c bigint").groupBy("a", "b", "c").agg(F.count("*").alias("n"))
    windows = work_table(windows, "window-counts")
    packed = F.least("a", "b", "c") >= 0
    low = (1 << BITS) - 1
    longest = windows.select(
        F.when(packed, F.shiftright("a", 2 * BITS)).otherwise(F.col("a")).alias("w1"),
        F.when(packed, F.shiftright("a", BITS).bitwiseAND(low)).otherwise(F.col("b")).alias("w2"),
        F.when(packed, F.col("a").bitwiseAND(low)).otherwise(F.col("c")).alias("w3"),
        "n",
    )
    shorter = longest.rollup("w1", "w2").agg(F.sum("n").alias("n")).where("w1 IS NOT NULL")
    frequent = longest.unionByName(shorter, allowMissingColumns=True).where((F.col("n") >= least_count) & (F.coalesce("w3", "w2", "w1") != 0))

    def keys(batches):
        table, _ = shared.value
        for batch in batches:
            columns = []
            for column in batch.columns[:3]:
                word = column.fill_null(0).to_numpy(zero_copy_only=False)
                columns.append(pa.array(np.where(word > 0, np.append(table, 0)[word.clip(0) - 1], word), mask=word == 0))
            yield pa.RecordBatch.from_arrays([*columns, batch.column("n")], names=["w1", "w2", "w3", "n"])

    return frequent.select("w1", "w2", "w3", "n").mapInArrow(keys, "w1 bigint, w2 bigint, w3 bigint, n bigint")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP, absorbed: int = ABSORBED, numbered: int = NUMBERED) -> DataFrame:
    """The ``top`` phrases of 2 or 3 words of each language by how closely their parts belong together.

    Columns: lang, rank, phrase, a, l, r, n, score.  Cutting a phrase in two
    gives the counts ``l`` and ``r`` of its parts and the score a * a / (l * r)
    in millionths; the lowest-scoring cut counts.  A phrase of which
    ``absorbed`` percent lie inside one longer phrase is left out.  A null
    language counts as ``und``, a null text has no words, repeated rows count
    each time, and an empty table gives an empty result.  Other columns are not read.
    """
    counted = work_table(word_counts(docs), "word-counts")
    # stored, as are the counts: the joins below then read plain shuffles, and Spark can split a part that very many phrases share
    words = work_table(keyed(counted.where(F.col("n") >= least_count)), "frequent-words")
    counts = work_table(phrase_counts(docs, words, least_count, numbered), "phrase-counts")

    size = F.when(F.col("w3").isNotNull(), 3).when(F.col("w2").isNotNull(), 2).otherwise(1)
    phrases = counts.withColumnRenamed("n", "a").withColumn("size", size).where("size > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    first, second = F.col("cut") == 1, F.col("cut") == 2
    cuts = cuts.select(
        "w1", "w2", "w3", "a", "cut",
        F.when(second, F.col("w2")).alias("left2"),
        F.when(first, F.col("w2")).otherwise(F.col("w3")).alias("right1"),
        F.when(first, F.col("w3")).alias("right2"),
    )
    part = counts.where("w3 IS NULL")
    # a part of one word has no second one; no word's key is 0
    left = part.select(F.col("w1"), F.coalesce("w2", F.lit(0)).alias("left2"), F.col("n").alias("l"))
    right = part.select(F.col("w1").alias("right1"), F.coalesce("w2", F.lit(0)).alias("right2"), F.col("n").alias("r"))
    cuts = cuts.fillna(0, ["left2", "right2"]).join(left, ["w1", "left2"]).join(right, ["right1", "right2"])
    # products of two counts can pass 64 bits
    whole, both = (F.col(x).cast("decimal(16,0)") * F.col(y).cast("decimal(16,0)") for x, y in (("a", "a"), ("l", "r")))
    cuts = cuts.withColumn("whole", whole).withColumn("both", both).withColumn("score", F.expr("CAST((whole * 1000000BD) div both AS bigint)"))
    scored = cuts.groupBy("w1", "w2", "w3", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("w1", "w2", "w3", "a", "best.*")

    inner = F.inline(F.array(F.struct(F.col("w1"), F.col("w2")), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    longer = phrases.where("size = 3").select("a", inner).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    pairs = scored.where("w3 IS NULL").join(longer, ["w1", "w2"], "left")
    free = pairs.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed)).select(scored.columns)
    free = free.unionByName(scored.where("w3 IS NOT NULL"))

    for column in ("w1", "w2", "w3"):
        names = words.select(F.col("key").alias(column), "lang", F.col("word").alias(f"{column}_word"))
        free = free.join(names if column == "w1" else names.drop("lang"), column, "left")
    named = free.withColumn("phrase", F.concat_ws(" ", "w1_word", "w2_word", "w3_word"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language over the whole ``documents`` table."""
    return collocations(read(spark, folder, "documents"))
