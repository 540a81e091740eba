"""Spelling variants, line deduplication and collocations against plain Python on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from docharvest.llm import collocations, line_dedup, spelling

DOCS = "doc_id bigint, text string, lang string, n bigint, word string, lines string, dropped int"
SHARED = "  All content is provided as it is \t"
# made-up texts: nulls, empty and blank ones, repeated rows and ids, and one very long line
ODD = [
    (1, None, "en"), (2, "", None), (3, " \n\n", "en"), (4, f"{SHARED}\nfirst\nshort", "en"), (4, f"{SHARED}\nfirst\nshort", "en"),
    (None, f"none\n{SHARED.strip().upper()}", "de"), (5, f"{SHARED}\n{SHARED}\nend", "de"), (6, "Été à la plage\r\n" * 4, "fr"),
    (7, "word " * 30_000, "en"), (8, SHARED + "\nétÉ ÀÉ et tout le monde ici\n", "fr"), (9, "étÉ Àé et tout le monde ici", "fr"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, g, 1, "x", "y", 2) for i, t, g in ODD], DOCS)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def without_shared_lines(rows, least_length, least_documents):
    held = defaultdict(list)
    for i, text, *_ in rows:
        for key in {lower(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")}:
            if len(key) >= least_length:
                held[key].append(i)
    keep = {k: max((i for i in ids if i is not None), default=None) for k, ids in held.items() if len(ids) >= least_documents}
    for i, text, *_ in rows:
        if text is None:
            yield i, None
        else:
            lines = [(line, lower(line.strip(" \t\n\x0b\x0c\r"))) for line in text.split("\n")]
            yield i, "\n".join(line for line, key in lines if keep.get(key, i) == i)


@pytest.mark.parametrize("least_length, least_documents", [(20, 3), (1, 2)])
def test_shared_lines_stay_in_one_document(odd, empty, least_length, least_documents):
    kept = line_dedup.drop_repeated_lines(odd, least_length, least_documents)
    assert kept.columns == odd.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(without_shared_lines(ODD, least_length, least_documents))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def brute_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for i in range(len(words)) for k in (1, 2, 3) if i + k <= len(words))
    phrases = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inner = {part for p, n in phrases.items() if len(p) == 4 for part in (p[:3], (p[0], *p[2:])) if 100 * n >= 50 * counts[part]}
    found = defaultdict(list)
    for p, a in phrases.items():
        if p not in inner:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            found[p[0]].append((-score, -a, " ".join(p[1:]), *cuts[k]))
    return {
        (lang, rank, p, -a, left, right, totals[lang], -score)
        for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def made_up_texts(seed, n):
    random = np.random.default_rng(seed)
    words = ["New", "york", "city", "hall", "öl", "the", "of", "a"]
    for i in range(n):
        chosen = random.choice(words, 30)
        yield i, "".join(w + random.choice([" ", " ", "\t", ". ", "\n"]) for w in chosen), ["en", "de", None][i % 3]


@pytest.mark.parametrize("numbered", [1 << 20, 3])
def test_collocations_match_counting_every_phrase(spark, odd, empty, numbered):
    """With 3 numbered words most windows travel as hashes; the result stays the same."""
    rows = [*ODD, *made_up_texts(1, 60)]
    docs = spark.createDataFrame([(i, t, g, 1, "x", "y", 2) for i, t, g in rows], DOCS)
    got = collocations.collocations(docs, least_count=4, top=25, numbered=numbered).collect()
    assert {tuple(r) for r in got} == brute_collocations(rows, 4, 25)
    assert collocations.collocations(empty).count() == 0


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_variants(counts, factor):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= factor * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))


@pytest.mark.parametrize("block", [20_000, 7])
def test_variants_match_all_pairs(spark, block):
    """With 7 words an index, crowded halves are split over several."""
    random = np.random.default_rng(3)
    counts = {"".join(random.choice(list("abé"), random.integers(1, 8))): int(random.integers(1, 40)) for _ in range(250)}
    counts |= {"long" * 3000: 9, "long" * 3000 + "x": 2, "a\U0001f600b": 4, "a\U0001f601b": 1}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 5
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, form string"), 1, 1, block=block)
    assert Counter(map(tuple, got.collect())) == Counter(brute_variants(counts, 2))


def test_words_of_odd_texts(odd, empty):
    got = Counter(r.word for r in spelling.text_words(odd).collect())
    assert got == Counter(lower(w) for _, t, _ in ODD for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert spelling.spelling_variants(spelling.text_words(empty)).count() == 0
