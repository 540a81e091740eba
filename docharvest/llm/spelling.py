"""Grouping of spelling variants with an FM-index over the vocabulary.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Cut anywhere, one half of a word then stands unchanged in
its near words.  Each search matches a half exactly and extends across the
other allowing one error, to the left from a word's end and, on reversed words,
to the right from its start.

A search needs only the words that share its half, so Spark deals words and
searches by halves.  Each group's words, delimited, become an FM-index: a
search holds the interval of suffix ranks that start with what it has read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.common import lower_ascii, work_table

LEAST_LENGTH = 5  # characters of a word
LEAST_COUNT = 3  # occurrences of a word
FACTOR = 2  # how much more frequent a word's form must be
BLOCK = 20_000  # words of one index, about

LETTERS = r"[A-Za-zÀ-ÿ]+"


class SuffixRanks:
    """FM-index of delimited words; row r stands for the r-th smallest suffix of a word with its delimiter.

    Delimiters come first, in the order of their words, so rows 0 to the number of words are the empty suffixes.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, alphabet: int):
        """``letters``: the words' letters, numbered from 0, without delimiters."""
        self.words, self.alphabet = len(lengths), alphabet
        self.size = len(letters) + self.words
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(self.size, bool)
        inside[ends] = False
        rank = np.empty(self.size, np.int64)
        rank[inside], rank[ends] = letters + self.words, np.arange(self.words)
        text, step = rank.copy(), 1
        while True:  # each round doubles the compared length; a delimiter is unique, so what lies behind it never counts
            pair = rank * (self.size + alphabet) + np.append(rank[step:], np.zeros(min(step, self.size), np.int64))
            order = np.argsort(pair)
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) != 0]))
            if rank[order[-1]] == self.size - 1:
                break
            step *= 2
        self.word = np.searchsorted(ends, order)  # of every row
        before = np.where((order > 0) & inside[order - 1], text[order - 1] - self.words, -1)
        self.before = before  # the letter in front of every row's suffix, -1 at a word's start
        rows = np.flatnonzero(before >= 0)
        self.places = np.sort(before[rows] * (self.size + 1) + rows)
        self.starts = np.flatnonzero(before < 0)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Intervals of the suffixes with ``letter`` put in front."""
        return tuple(self.words + np.searchsorted(self.places, letter * (self.size + 1) + end) for end in (low, high))

    def letters_before(self, low: np.ndarray, high: np.ndarray):
        """Every letter in front of each interval, at least: (number of the interval, letter)."""
        many = high - low >= self.alphabet
        wide = np.flatnonzero(many)
        narrow = np.flatnonzero(~many)
        sizes = (high - low)[narrow]
        rows = np.repeat(low[narrow] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        pairs = np.repeat(narrow, sizes) * self.alphabet + self.before[rows]
        pairs = np.unique(pairs[self.before[rows] >= 0])
        found, letter = np.divmod(pairs, self.alphabet)
        return np.concatenate([found, np.repeat(wide, self.alphabet)]), np.concatenate([letter, np.tile(np.arange(self.alphabet), len(wide))])

    def whole_words(self, low: np.ndarray, high: np.ndarray):
        """Words that start where an interval's suffixes do: (number of the interval, word)."""
        first, last = np.searchsorted(self.starts, low), np.searchsorted(self.starts, high)
        sizes = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return np.repeat(np.arange(len(low)), sizes), self.word[self.starts[at]]


def one_error_matches(index: SuffixRanks, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exact: np.ndarray):
    """(search, word) for every indexed word that equals a searched one but for one error in front of its last ``exact`` letters."""
    search = np.arange(len(lengths))
    low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), index.words)
    for step in range(int(exact.max(initial=0))):
        going = np.flatnonzero((exact > step) & (high > low))
        letter = letters[starts[going] + lengths[going] - 1 - step]
        low[going], high[going] = index.extend(letter, low[going], high[going])
    left = lengths - exact
    alive = high > low
    state = [search[alive], left[alive], low[alive], high[alive]]
    wrong = [np.zeros(0, np.int64) for _ in range(4)]  # states that have had their error
    found = []
    while len(state[0]) or len(wrong[0]):
        who, to_read, low, high = state
        at, letter = index.letters_before(low, high)
        into = index.extend(letter, low[at], high[at])
        inner = to_read > 0
        own = np.where(inner, letters[starts[who] + np.maximum(to_read - 1, 0)] if len(who) else 0, -1)
        other = inner[at] & (letter != own[at])
        new = [
            (who[inner], to_read[inner] - 1, low[inner], high[inner]),  # a letter is missing
            (who[at], to_read[at], *into),  # a letter is added
            (who[at][other], to_read[at][other] - 1, into[0][other], into[1][other]),  # a letter is replaced
        ]
        state = [x[inner] for x in (who, to_read - 1, *index.extend(own, low, high))]
        state = [x[state[3] > state[2]] for x in state]
        wrong = [np.concatenate(parts) for parts in zip(wrong, *new)]
        done = wrong[1] == 0
        place, word = index.whole_words(wrong[2][done], wrong[3][done])
        found.append(wrong[0][done][place] * index.words + word)
        who, to_read, low, high = (x[~done] for x in wrong)
        low, high = index.extend(letters[starts[who] + to_read - 1] if len(who) else who, low, high)
        wrong = [x[high > low] for x in (who, to_read - 1, low, high)]
    return np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *found])), max(index.words, 1))


def _coded(words: list[str]):
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.fromiter(map(len, words), np.int64, len(words))


def _near(table: pa.Table) -> pa.Table:
    """Near words of one group: (word, near, near_n)."""
    out = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
    rows = table.to_pandas()
    for from_end, side in rows.groupby("from_end"):
        searched = side.loc[side["exact"].notna()].drop_duplicates("word")
        indexed = side.loc[side["exact"].isna()].drop_duplicates("word")
        if searched.empty or indexed.empty:
            continue
        turn = 1 if from_end else -1
        (own, sizes), (theirs, lengths) = (_coded([w[::turn] for w in part["word"]]) for part in (indexed, searched))
        alphabet, numbered = np.unique(np.concatenate([own, theirs]), return_inverse=True)
        index = SuffixRanks(numbered[: len(own)], sizes, len(alphabet))
        search, word = one_error_matches(index, numbered[len(own) :], np.cumsum(lengths) - lengths, lengths, searched["exact"].to_numpy(np.int64))
        out.append(pa.table({
            "word": pa.array(searched["word"].to_numpy()[search], pa.string()),
            "near": pa.array(indexed["word"].to_numpy()[word], pa.string()),
            "near_n": pa.array(indexed["n"].to_numpy()[word], pa.int64()),
        }))
    return pa.concat_tables(out)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n) for every two near words of a table of distinct words with their counts ``n``, in both orders."""
    size = F.char_length("word")
    # a search matches half its own letters; the words it looks for are up to one letter shorter or longer
    first_half, last_half = (lambda n: F.floor(n / 2)), (lambda n: F.ceil(n / 2))
    parts = []
    for from_end, half in ((False, first_half), (True, last_half)):
        def text(n):
            return F.right(F.col("word"), n) if from_end else F.left(F.col("word"), n)

        sizes = F.explode(F.array_distinct(F.array(half(size - 1), half(size), half(size + 1))))
        indexed = words.select("word", "n", sizes.alias("half_size"))
        parts.append(indexed.select("word", "n", text(F.col("half_size")).alias("half"), F.lit(from_end).alias("from_end"), F.lit(None).cast("bigint").alias("exact")))
        parts.append(words.select("word", "n", text(half(size)).alias("half"), F.lit(from_end).alias("from_end"), half(size).alias("exact")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = work_table(rows, "word-halves")
    indexed = F.col("exact").isNull()
    # words of a half that very many share are split over several indexes, each of which gets all searches of that half
    crowded = rows.where(indexed).groupBy("from_end", "half").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    rows = rows.join(work_table(crowded, "crowded-halves"), ["from_end", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")))
    rows = rows.withColumn("part", F.explode(F.when(indexed, own).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    groups = max(1, -(-4 * words.count() // block))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("from_end", "half", "part"), F.lit(groups)))
    found = rows.select("group", "word", "n", "from_end", "exact").groupBy("group").applyInArrow(_near, "word string, near string, near_n bigint")
    return found.distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends; every step doubles the followed length."""
    roots = work_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = work_table(roots.join(further, "root", "left"), "spelling-roots")
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters, A-Z lower-cased; a null text has none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def spelling_variants(
    occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, factor: int = FACTOR, block: int = BLOCK
) -> DataFrame:
    """One row for each distinct ``word`` of ``occurrences`` that is long and frequent enough.

    Columns: word, form, root, n, n_near, form_n.  ``n`` counts the word,
    ``n_near`` its near words.  ``form`` is the most frequent near word, of
    equals the first in code-point order, if it is ``factor`` times as
    frequent; else it is null.  ``root`` is the end of the chain of forms, the
    word itself if it has none.  Null words are left out, and an empty table gives an empty
    result.  Other columns are not read.
    """
    counted = occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = work_table(counted.where(F.col("n") >= least_count), "words")
    best = near_words(words, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    )
    frequent = -F.col("best.rank") >= F.col("n") * factor
    rows = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    rows = work_table(rows, "word-forms")
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
