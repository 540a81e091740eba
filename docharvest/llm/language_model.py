"""Language-model scores from a weighted backoff automaton over words.

A text is its lower-cased words and one end token.  Word pairs become arcs of
the automaton: the state is the last word, and an arc carries the smoothed
log-probability of the next one.  A word without an arc from the current state
takes the failure arc to the empty history, at the price of the state's
backoff weight; there every word has a probability by its count, and all words
never seen share one.  Scoring passes each text once from left to right.

The automaton of a large corpus fits no single task, so every group of texts
gets the part that it can walk on.  Groups send their distinct word pairs to
the buckets that count them, and each bucket answers with the counts over all
training text.  Pairs travel as sorted, compressed lists in which frequent
words are short numbers.  Every pair seen in training counts, however rare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import LOWER, NOT_SPACE, find, fold, mix, prefix_sums, read, span_hash, text_blocks, word_spans, work_table

FOLDS, HELD_OUT = 7, 2
HELD_WORDS = 4_000_000  # words with a number of their own; the others travel as hashes
BUCKET_BYTES = 24_000_000  # text whose word pairs one bucket counts; bounds a task's memory
GROUP_BLOCKS = 8  # blocks of text scored together
DISCOUNT = 0.75
EDGE = 0  # number of a text's start and of its end token


def word_hashes(data: np.ndarray, offsets: np.ndarray):
    """Hashes of a block's lower-cased words and the index of each document's first word."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    return span_hash(prefix_sums(data), starts, ends).view(np.int64), first


class Automaton:
    """States 0 to V-1 are the frequent words in the order of their hashes; V is a text's start, and as a word its end.

    Words outside the table have number V + 1, which has no arcs and backoff weight 0.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, texts: int, total: float):
        """``words``: sorted hashes with their ``counts``; ``total``: the add-one total of all tokens and distinct tokens."""
        self.words, self.size = words, len(words) + 2
        self.counts = np.concatenate([counts, [texts, 0]]).astype(float)
        self.single = np.log10(self.counts + 1) - np.log10(total)
        self.backoff = np.zeros(self.size)
        self.arcs, self.weight = np.zeros(0, np.int64), np.zeros(0)

    def add_arcs(self, arcs: np.ndarray, counts: np.ndarray, successors: np.ndarray | None = None):
        """Take in pair counts; an arc's number is state * size + word.

        ``successors``: each state's number of distinct next words, needed if ``arcs`` are not all there are.
        """
        order = np.argsort(arcs)
        self.arcs, counts = arcs[order], counts[order]
        state, word = np.divmod(self.arcs, self.size)
        share = (counts - DISCOUNT) / self.counts[state]
        if successors is None:
            rest = 1 - np.bincount(state, weights=share, minlength=self.size)
        else:
            rest = np.where(self.counts > 0, DISCOUNT * successors / np.maximum(self.counts, 1), 1)
        self.backoff = np.log10(rest)
        self.weight = np.log10(share + rest[state] * 10 ** self.single[word])

    def read(self, hashes: np.ndarray, first: np.ndarray):
        """Word numbers of a block with every text's end, the state before each, and the texts' bounds."""
        place, known = find(self.words, hashes)
        word = np.insert(np.where(known, place, self.size - 1), first[1:], self.size - 2)
        return word, np.concatenate([[self.size - 2], word[:-1]]), first + np.arange(len(first))

    def walk(self, word: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Log-probability of every word from the state before it: its arc, or the failure arc and the word alone."""
        place, found = find(self.arcs, state * self.size + word)
        alone = self.backoff[state] + self.single[word]
        return np.where(found, self.weight[place], alone) if len(self.arcs) else alone


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: first the lowest byte of all, then the next."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def unpacked(rows: list, part: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unpack(parts[part]) for parts in rows)])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Places where sorted rows differ from the row before them."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([np.diff(c) != 0 for c in columns])
    return np.flatnonzero(new)


class Vocabulary:
    """Numbers for frequent words, the most frequent first, and the bucket that counts a word pair.

    All pairs of a state are counted in one bucket, but those of a very
    frequent state are spread over several; such states have the lowest numbers.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, tokens: int, buckets: int):
        order = np.lexsort((hashes, -counts))
        by_hash = np.argsort(hashes)
        number = np.empty(len(hashes), np.int32)
        number[order] = np.arange(1, len(hashes) + 1)
        self.hashes, self.number, self.buckets = hashes[by_hash], number[by_hash], buckets
        spread = 1 + 8 * buckets * counts[order] // max(tokens, 1)
        self.spread = np.concatenate([[buckets], spread[spread > 1]])  # the first is a text's start

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words; those without one keep their hash, made negative."""
        place, known = find(self.hashes, hashes)
        return np.where(known, self.number[place], hashes | np.int64(-(1 << 63))) if len(self.hashes) else hashes | np.int64(-(1 << 63))

    def is_spread(self, state: np.ndarray) -> np.ndarray:
        return (state >= 0) & (state < len(self.spread))

    def pairs(self, word: np.ndarray, first: np.ndarray):
        """(bucket, state, word, order, starts): the distinct pairs of texts, sorted, and where each starts in the sorted tokens."""
        word = np.insert(word, first[1:], EDGE)
        state = np.concatenate([[EDGE], word[:-1]])
        shift = np.zeros(len(word), np.uint64)
        wide = self.is_spread(state)
        shift[wide] = mix(word[wide].view(np.uint64) + np.uint64(1)) % self.spread[state[wide]].astype(np.uint64)
        bucket = ((mix(state.view(np.uint64)) >> np.uint64(1)) + shift) % np.uint64(self.buckets)
        order = np.lexsort((word, state, bucket))
        bucket, state, word = bucket[order].astype(np.int64), state[order], word[order]
        starts = changes(bucket, state, word)
        return bucket[starts], state[starts], word[starts], order, starts


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, n): how often each word occurs over all texts, by its hash."""

    def run(batches):
        held = []

        def merged():
            keys, counts = (np.concatenate(part) for part in zip(*held))
            keys, place = np.unique(keys, return_inverse=True)
            return keys, np.bincount(place, weights=counts, minlength=len(keys)).astype(np.int64)

        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                held.append(np.unique(word_hashes(data, offsets)[0], return_counts=True))
                if len(held) == GROUP_BLOCKS:
                    held = [merged()]
                    if len(held[0][0]) > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], names=["key", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], names=["key", "n"])

    return texts.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def least_held(counts: DataFrame, tokens: int, limit: int) -> int:
    """The smallest count that at most ``limit`` rows reach."""
    top = tokens // limit + 1  # at most ``limit`` rows can have this count
    sizes = dict(counts.where(F.col("n") < top).groupBy("n").count().collect())
    held = counts.where(F.col("n") >= top).count()
    while top > 1 and held + sizes.get(top - 1, 0) <= limit:
        top -= 1
        held += sizes.get(top, 0)
    return top


GROUPS = "group bigint, bucket bigint, ids array<bigint>, parts array<binary>"


def _batch(groups: list, buckets: list, ids: list, parts: list) -> pa.RecordBatch:
    columns = (groups, pa.int64()), (buckets, pa.int64()), (ids, pa.list_(pa.int64())), (parts, pa.list_(pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], names=["group", "bucket", "ids", "parts"])


def _text_groups(shared):
    """For every group of texts one row with its words (no bucket), and one for each bucket with the pairs to count there."""

    def rows(group, vocabulary, held):
        ids, learned, words, sizes = (np.concatenate(part) if i else sum(part, []) for i, part in enumerate(zip(*held)))
        first = np.concatenate([[0], np.cumsum(sizes)])
        yield _batch([group], [None], [ids], [[pack(words), pack(sizes)]])
        bucket, state, word, order, starts = vocabulary.pairs(words, first)
        n = np.add.reduceat(np.repeat(learned, sizes + 1)[order].astype(np.int64), starts)
        cuts = np.append(changes(bucket), len(bucket))
        parts = [[pack(c[a:b]) for c in (state, word, n)] for a, b in zip(cuts[:-1], cuts[1:])]
        yield _batch([group] * len(parts), bucket[cuts[:-1]], [None] * len(parts), parts)

    def run(batches):
        vocabulary, held = shared.value, []
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, learned = batch.columns
            learned = learned.to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_blocks(texts):
                hashes, first = word_hashes(data, offsets)
                held.append((ids[low:high].to_pylist(), learned[low:high], vocabulary.codes(hashes), np.diff(first)))
                if len(held) == GROUP_BLOCKS:
                    yield from rows(group, vocabulary, held)
                    group, held = group + 1, []
        if held:
            yield from rows(group, vocabulary, held)

    return run


def _count_pairs(shared):
    """Answer each group's list of pairs in one bucket: count of each pair, count and number of successors of each state.

    One more row, without a group, has these two numbers for the states that are spread over buckets.
    """

    def run(table: pa.Table) -> pa.Table:
        bucket, rows = table["bucket"][0].as_py(), table["parts"].to_pylist()
        state, word, n = (unpacked(rows, part) for part in range(3))
        ends = np.cumsum([int.from_bytes(parts[0][:8], "little") for parts in rows])
        order = np.lexsort((word, state))
        pair = changes(state[order], word[order])
        total, source = np.add.reduceat(n[order], pair), state[order][pair]
        at = changes(source)
        count, successors = np.add.reduceat(total, at), np.add.reduceat((total > 0).astype(np.int64), at)
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(pair)), np.diff(np.append(pair, len(order))))
        answers = []
        for low, high in zip(np.append(0, ends[:-1]), ends):
            own = find(source[at], state[low:high][changes(state[low:high])])[0]
            answers.append([pack(total[place[low:high]]), pack(count[own]), pack(successors[own])])
        wide = shared.value.is_spread(source[at])
        answers.append([pack(c[wide]) for c in (source[at], count, successors)])
        groups = [*table["group"].to_pylist(), None]
        return pa.Table.from_batches([_batch(groups, [bucket] * len(groups), [None] * len(groups), answers)])

    return run


SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _score_groups(shared, spread_states: np.ndarray, total: float):
    """Build the automaton of a group of texts from its answers and walk it.

    ``spread_states``: count and number of successors of the states that no bucket has whole.
    """

    def run(table: pa.Table) -> pa.Table:
        vocabulary = shared.value
        rows = sorted(zip(*(table[c].to_pylist() for c in ("bucket", "ids", "parts"))), key=lambda r: -1 if r[0] is None else r[0])
        _, ids, (codes, sizes) = rows[0]
        codes, first = unpack(codes), np.concatenate([[0], np.cumsum(unpack(sizes))])
        bucket, state, word, _, _ = vocabulary.pairs(codes, first)
        n, count, successors = (unpacked([parts for _, _, parts in rows[1:]], part) for part in range(3))
        source = state[changes(bucket, state)]
        wide = vocabulary.is_spread(source)
        count[wide], successors[wide] = spread_states[:, source[wide]]
        source, at = np.unique(source, return_index=True)  # every word of a text is also the state before the next token
        edge, at_edge = source == EDGE, at[source == EDGE]
        words, at = source[~edge], at[~edge]
        model = Automaton(words, count[at], count[at_edge].sum(), total)

        def number(column):
            return np.where(column == EDGE, model.size - 2, find(words, column)[0])

        seen = n > 0
        model.add_arcs(number(state[seen]) * model.size + number(word[seen]), n[seen], np.concatenate([successors[at], successors[at_edge], [0]]))
        word, state, bounds = model.read(codes, first)
        values = np.stack([np.ones(len(word)), model.counts[word] > 0, model.single[word], model.walk(word, state)])
        size, known, base, score = np.add.reduceat(values, bounds[:-1], axis=1)
        columns = [pa.array(ids, pa.int64()), pa.array(size.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]
        return pa.Table.from_arrays(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: token counts, an add-one unigram score and the automaton's score, both log10.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score.  Texts whose id falls in the held-out fold are scored but not
    learned from.  A null text counts as empty; an empty text is its end
    token alone.  Repeated rows are learned from and scored each time.  If
    nothing can be learned, both scores are 0.  Other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text", (fold("doc_id", FOLDS) != HELD_OUT).alias("learned"))
    words = work_table(word_counts(texts.where("learned")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size, ends = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learned")).first()
    frequent = words.where(F.col("n") >= least_held(words, tokens, HELD_WORDS)).toArrow()
    vocabulary = Vocabulary(frequent["key"].to_numpy(), frequent["n"].to_numpy(), tokens, size // BUCKET_BYTES + 1)
    shared = context.broadcast(vocabulary)
    groups = work_table(texts.select("doc_id", "text", "learned").mapInArrow(_text_groups(shared), GROUPS), "text-groups")
    answers = work_table(groups.where("bucket IS NOT NULL").groupBy("bucket").applyInArrow(_count_pairs(shared), GROUPS), "pair-counts")

    # a state is spread over at most 8 buckets for each bucket's worth of tokens it holds
    spread_states = np.zeros((2, len(vocabulary.spread)), np.int64)
    for row in answers.where("group IS NULL").select("parts").toLocalIterator():
        state, *numbers = map(unpack, row.parts)
        spread_states[:, state] += numbers
    train_tokens = tokens + ends
    total = train_tokens + distinct + (ends > 0) + 1
    own = groups.where("bucket IS NULL").unionByName(answers.where("group IS NOT NULL"))
    return own.groupBy("group").applyInArrow(_score_groups(shared, spread_states, total), SCORED).select(
        "doc_id",
        (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_texts(read(spark, folder, "documents"))
