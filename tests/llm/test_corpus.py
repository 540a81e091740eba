"""Corpus operators against plain computations on small rows that each test makes up, odd rows included."""

import hashlib
import html
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docharvest.llm import exact_dedup, html_text, language_model, licenses, mixing, near_dedup, packing, quality, subword, topk, toxicity
from docharvest.llm.common import text_blocks

DOCS = "doc_id bigint, text string, lang string, fingerprint string, row int, sha string, component string"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ji", "ko") for b in ("ran", "sel", "tim", "von", "wux", "zed", "pla", "que")]


def sentence(random, n):
    return " ".join(random.choice(WORDS, n))


def documents(spark, texts):
    """Rows with extra columns whose names clash with the operators' own."""
    rows = [(i, t, "en", "x", 1, "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (None, "one"), (5, "ONE two"), (6, "été \U0001f600 " * 3), (7, "long " * 40_000)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_exact_groups_match_a_dictionary(spark, odd, empty):
    got = exact_dedup.text_groups(odd).collect()
    sizes = Counter(t or "" for _, t in ODD)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): t for t in sizes}
    assert len(got) == len(ODD)
    for r in got:
        text = by_sha[r.text_sha256]
        assert r.group_size == sizes[text]
        assert r.keep_id == max(i for i, t in ODD if (t or "") == text and i is not None)
    assert Counter(by_sha[r.text_sha256] for r in got if r.kept) == Counter(dict.fromkeys(sizes, 1))
    assert exact_dedup.text_groups(empty).count() == 0


def test_dropping_repeated_texts_keeps_columns_and_one_row_each(odd, empty):
    kept = exact_dedup.drop_repeated_texts(odd)
    assert kept.columns == odd.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "": 1 for _, t in ODD})
    assert exact_dedup.drop_repeated_texts(empty).count() == 0


def brute_components(texts, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(3)
    texts = []
    for group in range(12):
        words = sentence(random, 120).split()
        for _ in range(1 + group):
            copy = list(words)
            for place in random.integers(0, 120, random.integers(0, 6)):
                copy[place] = "changed" + str(random.integers(1000))
            texts.append((len(texts) + 10, " ".join(copy)))
    texts += [(200, None), (201, ""), (202, "two words"), (203, "TWO words"), (204, "two"), (205, "words two")]
    got = near_dedup.near_duplicate_groups(documents(spark, texts), words=4, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_follow_chains_in_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)  # several blocks in every large bucket and family
    random = np.random.default_rng(4)
    words, texts = sentence(random, 200).split(), []
    for i in range(60):  # each text differs a little from the last, so its first and last ones have little in common
        for place in random.integers(0, 200, random.integers(1, 9)):
            words[place] = f"new{i}x{place}"
        texts.append((i + 5, " ".join(words)))
    got = near_dedup.near_duplicate_groups(documents(spark, texts), words=4, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts, 4, 80)


def test_shared_counts_match_set_intersections():
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(0, 9000, n)) for n in (0, 1, 400, 5000, 7000, 7000)]
    assert near_dedup.shared_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_near_duplicates_of_odd_and_empty_tables(odd, empty):
    got = near_dedup.near_duplicate_groups(odd).collect()
    assert len(got) == len(ODD)
    assert {r.doc_id: r.component_id for r in got} == {i: i for i, _ in ODD}
    assert near_dedup.near_duplicate_groups(empty).count() == 0
    assert near_dedup.drop_near_duplicates(odd).columns == odd.columns


def test_quality_learns_from_labels_and_ranks_unseen_texts(spark, odd):
    random = np.random.default_rng(5)
    texts = [(i, sentence(random, 60) if i % 2 else " ".join(w.upper() + "!!" for w in sentence(random, 60).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(300)] + [(None, 1, None), (1, None, None)], "doc_id bigint, quality int, toxic int")
    got = quality.score_quality(documents(spark, texts), labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id >= 300)
    assert [r.score for r in quality.score_quality(odd, labels.limit(0)).collect()] == [0.5] * len(ODD)


def test_scores_depend_on_their_own_text_only():
    """Made-up texts, some empty or shorter than a trigram, in two orders."""
    random = np.random.default_rng(8)
    weights, bias = random.normal(size=(subword.KINDS * subword.BUCKETS, 2)).astype(np.float32), np.zeros(2, np.float32)
    texts = ["", "a", "ab", "abc", *(sentence(random, n) for n in (1, 2, 5, 9)), "", "été"]

    def scores(order):
        (_, _, data, offsets), = text_blocks(pa.array([texts[i] for i in order]))
        return dict(zip(order, subword.probabilities(data, offsets, weights, bias)[:, 1].tolist()))

    there, back = scores(range(len(texts))), scores(range(len(texts))[::-1])
    assert all(abs(there[i] - back[i]) < 1e-9 for i in there)


AWKWARD = "doc_id bigint, text string, lang string, `a b:c` string, `d.e` int, mix_copy int, rate string, doc string"


def test_stages_keep_columns_with_awkward_names(spark):
    random = np.random.default_rng(5)
    rows = [(i, sentence(random, 40) if i % 2 else "x! " * 40, "en", "p", i, 2, "q", "r") for i in range(200)] + [(None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, AWKWARD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    good = quality.keep_good(docs, labels)
    mixed = mixing.mix_documents(docs, mixing.language_labels(docs))
    assert good.schema == docs.schema and mixed.schema == docs.schema
    assert {tuple(r) for r in good.collect()} == {r for r in rows if r[0] is not None and r[0] % 2}
    assert {tuple(r) for r in mixed.collect()} == set(rows)


def test_overlapping_domains_lose_no_document():
    """Probabilities of made-up documents: nearly all texts look like the first domain, of which little is wanted."""
    p = np.array([[0.99, 0.01]] * 50 + [[0.6, 0.4]] * 50 + [[0.02, 0.98]] * 5)
    misses = [np.array([0.9, -0.5])] * 30
    rates = mixing._rates(p, misses, np.array([True, True]))
    assert rates.min() >= 1
    assert mixing._rates(p, misses, np.array([False, True]))[:50].max() == 0


def test_mix_reaches_its_targets(spark, odd, empty):
    random = np.random.default_rng(6)
    texts = [(i, " ".join(("le" if i % 4 else "the") + w for w in random.choice(WORDS, 50))) for i in range(800)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 > 0, "fr").otherwise("en").alias("label"))
    rates = mixing.document_rates(docs, labels, {"en": 0.5, "fr": 0.5}).collect()
    expected = np.array([np.array(r.probabilities) * r.tokens * r.rate for r in rates]).sum(axis=0)
    assert abs(expected[0] / expected.sum() - 0.5) < 0.01
    assert mixing.mix_documents(odd, mixing.language_labels(odd)).columns == odd.columns
    assert mixing.mix_documents(empty, mixing.language_labels(empty)).count() == 0


def test_mix_repeats_a_scarce_domain_and_drops_nothing(spark):
    random = np.random.default_rng(9)
    texts = [(i, " ".join(("le" if i % 25 else "the") + w for w in random.choice(WORDS, 50))) for i in range(1000)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 25 > 0, "fr").otherwise("en").alias("label"))
    times = Counter(r.doc_id for r in mixing.mix_documents(docs, labels, {"en": 0.2, "fr": 0.5, "es": 0.3}).collect())  # no document is labelled es
    assert len(times) == 1000
    scarce = sum(n for i, n in times.items() if i % 25 == 0)
    assert abs(scarce / sum(times.values()) - 0.2 / 0.7) < 0.03


def test_packing_round_trip(spark, odd, empty):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    from tokenizers import Tokenizer
    import zlib

    tokenizer = Tokenizer.from_file(path)
    strange = [(20, "a  b\n\n c\td  e"), (21, " lead and trail \n"), (22, "x<|endoftext|>y"), (23, "it's 12² fine")]
    rows = [r for r in ODD if r[0] not in (None, 4)] + strange
    got = packing.pack_documents(documents(spark, rows), path, length=64, shard_rows=4).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    for r in got:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4").tobytes()
        assert zlib.crc32(part) == r.ids_crc32
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    at = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]  # gapless
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 64
    assert packing.pack_documents(odd, path).count() >= len(ODD)
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_takes_long_pieces_first():
    shard = pa.table({"shard": [0] * 4, "doc_id": range(4), "size": [30, 30, 34, 34], "sums": [[1]] * 4})
    assert len(set(packing._pack_shard(64)(shard)["sequence_id"].to_pylist())) == 2


def test_top_k_matches_all_products(spark):
    random = np.random.default_rng(8)
    rows = [(i, [float(x) for x in random.normal(0, 1 + i % 7, 6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 6), (304, [float("inf")] * 6), (305, []), (None, [1.0])]
    got = {}
    for r in topk.exact_top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(64 * np.resize(np.array([*v, *[0.0] * 6], np.float32)[:6], 6).astype(float)) for i, v in rows[:301] + [(305, [])]}
    for q in range(0, 301, 20):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:20]
        assert [got[q][k + 1] for k in range(20)] == [(i, -s) for s, i in best]
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in topk.exact_top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert topk.exact_top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


PAGE = """<html><body><nav><ul><li><a href="/a">Menu words here</a></li></ul></nav><div class="ad">Buy this now please today</div>
<article><h1>A title &amp; more</h1><p><b>First   part</b>ly bold<br>next</p><ul><li>An item</li></ul><aside>See also</aside><p>Last&nbsp;one.</p></article>
<div class="comments"><p>I am a reader with a very long comment on all of this</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, None, "<nav>only a menu</nav>"), (4, "u", "plain text")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    assert got == {1: "A title & more\nFirst partly bold next\nAn item\nLast one.", 2: "", 3: "", 4: "plain text"}
    assert html_text.extract_pages(pages.limit(0)).count() == 0


LONG = " ".join(f"word{i}" for i in range(40))


def texts_of(spark, pages):
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    return [r.text for r in html_text.extract_pages(rows).orderBy("page_id").collect()]


def test_unnamed_menus_and_notices_are_left_out(spark):
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/b'>Our big blog</a></li></ul></div><div>Buy two now</div>"
    page = f"<body>{menu}<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>The end.</p></div><p>All prices with tax</p>{menu}</body>"
    assert texts_of(spark, [page]) == [f"Title\n{LONG}\n{LONG}\nThe end."]


def test_names_that_only_contain_a_furniture_word_are_kept(spark):
    pages = [
        f'<div class="content has-sidebar"><p>{LONG}</p></div>',
        f'<article><p>{LONG}</p><section id="related-work"><p>Others</p></section><table class="share-prices"><tr><td>12</td></tr></table></article>',
        f'<p>Hello</p><div class="sidebar"><p>{LONG}</p><p>{LONG}</p></div>',
        f'<div><p>{LONG}</p></div><div class="comments"><p>{LONG}</p></div>',
    ]
    assert texts_of(spark, pages) == [LONG, f"{LONG}\nOthers\n12", f"{LONG}\n{LONG}", LONG]


def test_best_run_matches_all_runs():
    random = np.random.default_rng(4)
    for _ in range(200):
        scores = random.integers(-5, 6, 12).tolist()
        a, b = html_text.best_run(scores)
        assert sum(scores[a:b]) == max([0] + [sum(scores[i:j]) for i in range(12) for j in range(i + 1, 13)])


def test_toxicity_reads_clauses(spark, odd):
    random = np.random.default_rng(9)
    texts = [(i, sentence(random, 30) + (". you grolk are a fremp" if i % 3 == 0 else "")) for i in range(600)]  # made-up insults
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(500)], "doc_id bigint, quality int, toxic int")
    got = toxicity.score_toxicity(documents(spark, texts), labels).collect()
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in got)
    assert toxicity.score_toxicity(odd, labels.limit(0)).count() == len(ODD)
    T = toxicity
    assert list(T.clause_readings([T.TARGET, T.OTHER, T.INSULT])) == [(2, 1)]
    assert list(T.clause_readings([T.NEGATION, T.OTHER, T.INSULT, T.OTHER, T.INSULT])) == [(2, 2), (4, 0)]
    assert list(T.clause_readings([T.REPORT, T.TARGET, T.INSULT])) == [(2, 3)]
    assert list(T.clause_readings([T.THREAT, T.TARGET, T.THREAT])) == [(2, 4)]


def test_language_model_counts_and_probabilities(spark, odd, empty):
    import zlib

    rows = [r for r in ODD if r[0] not in (None, 4)] + [(30 + i, "the cat sat on the mat") for i in range(20)]
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark, rows)).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    count = Counter(w for i in tokens if zlib.crc32(str(i).encode()) % 7 != 2 for w in tokens[i])
    total, distinct = sum(count.values()), len(count)
    for i, words in tokens.items():
        base = sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[30].score > got[5].score * 3
    assert language_model.score_texts(odd).count() == len(ODD)
    assert language_model.score_texts(empty).count() == 0


def test_automaton_is_a_distribution_from_every_state():
    words, counts, texts = np.array([-5, 3, 9]), np.array([4, 3, 2]), 2
    total = counts.sum() + texts + 4 + 1
    model = language_model.Automaton(words, counts, texts, total)
    # from a text's start (3) to -5 twice, then -5 -5, -5 3 and 3 end
    model.add_arcs(np.array([3 * 5 + 0, 0 * 5 + 1, 0 * 5 + 0, 1 * 5 + 3]), np.array([2, 2, 1, 2]))
    everything = np.arange(5)
    for state in everything:
        odds = 10 ** model.walk(everything, np.full(5, state))
        assert odds.sum() == pytest.approx(1)
    assert model.walk(np.array([1]), np.array([0]))[0] > model.single[1]


@pytest.mark.parametrize("words, bucket_bytes, block_bytes", [(1000, 1 << 20, 1 << 20), (1000, 500, 100), (20, 100, 300), (1, 10, 1)])
def test_every_pair_counts_however_texts_are_split(spark, monkeypatch, words, bucket_bytes, block_bytes):
    import zlib

    monkeypatch.setattr(language_model, "HELD_WORDS", words)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(language_model, "text_blocks", lambda column: text_blocks(column, block_bytes))
    random = np.random.default_rng(11)
    texts = [(i, " ".join(f"w{int(n)}" for n in random.zipf(1.5, 20) % 90)) for i in range(60)]
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts)).collect()}
    tokens = {i: [None, *t.split(), None] for i, t in texts}
    train = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    count = Counter(w for t in train for w in t[1:])
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    successors = Counter(a for a, _ in pairs)
    total = sum(count.values()) + len(count) + 1
    for i, t in tokens.items():
        score = 0
        for a, b in zip(t, t[1:]):
            rest = 0.75 * successors[a] / count[a] if count[a] else 1
            score += np.log10((pairs[a, b] - 0.75) / count[a] * (pairs[a, b] > 0) + rest * (count[b] + 1) / total if count[a] else (count[b] + 1) / total)
        assert got[i].score == pytest.approx(score)
        assert got[i].n_known == sum(count[w] > 0 for w in t[1:])


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    random = np.random.default_rng(8)
    follows = {w: random.integers(0, 60, 3) for w in range(60)}  # every word has three possible successors
    texts = []
    for i in range(400):
        chain = [int(random.integers(60))]
        while len(chain) < 40:
            chain.append(int(random.choice(follows[chain[-1]])))
        texts.append((i, " ".join(f"w{w}" for w in chain)))
    unseen = [r for r in language_model.score_texts(documents(spark, texts)).collect() if r.held_out]
    assert unseen and all(r.score > 0.6 * r.base_score for r in unseen)


def test_license_scan(spark, odd, empty):
    texts = [
        (1, "Released under the MIT License. mit license MIT License"),
        (2, "licensed under the GNU Lesser General Public License, version 2.1"),
        (3, "submit license; all rights reserved"),
        (4, "the-mit-license and the apache license, apache license"),
        (5, None), (6, "SPDX-License-Identifier: Apache-2.0"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].n_words) == (3, 3, 7, "mit", 9)
    assert got[2].labels == "gpl,lgpl-2.1" and got[2].base_labels == "gpl"
    assert (got[3].n_base, got[3].first_word, got[3].labels) == (0, None, "all-rights-reserved")
    assert (got[4].n_base, got[4].first_word, got[4].last_word, got[4].base_labels) == (3, 1, 7, "apache,mit")
    assert (got[5].n_words, got[5].labels, got[5].score) == (0, "", 0.0)
    assert got[6].labels == "apache-2.0"
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(empty).count() == 0


def test_grants_without_the_word_license_are_found(spark):
    texts = {"Distributed under the GPL v3.": "gpl-3.0", "Released under Apache 2.0": "apache-2.0", "It is available under CC0": "cc0-1.0", "understand the GPL v3": ""}
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_versioned_names_and_standard_headers_are_found(spark):
    fsf = "modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "Apache License, Version 2.0, January 2004": "apache,apache-2.0",
        fsf.format("", "3"): "gpl,gpl-3.0",
        fsf.format("Lesser ", "2.1"): "gpl,lgpl-2.1",
        "the terms of version 2 of the GNU General Public License": "gpl,gpl-2.0",
        "made available under the terms of the Eclipse Public License v2.0": "epl-2.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "Photo: CC BY 3.0": "cc-by-3.0",
        "Neither the name of the project nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "1. Apache License 2. Mozilla Public License 3. others": "apache,mpl",
    }
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))
