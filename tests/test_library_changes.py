"""Version history, upgrade checks and kept parse results."""

import itertools

import pytest

from conftest import tables
from docharvest.operators.extract import heading_tables_of
from docharvest.operators.tables import committed_versions
from docharvest.plans import libraries, library_changes


def test_bodies_are_parsed_once(spark, scratch, monkeypatch):
    root = tables("sf0.001")
    pages = libraries.runtime_fetches(spark, root).select("site_id", "url", "digest")
    first = libraries.parsed_tables(spark, root, pages, scratch).collect()
    parts = committed_versions(spark, scratch)

    def parser(*args):
        raise AssertionError("parsed again")

    monkeypatch.setattr(libraries.extract, "heading_tables", parser)
    assert sorted(map(str, libraries.parsed_tables(spark, root, pages, scratch).collect())) == sorted(map(str, first)) and first
    assert committed_versions(spark, scratch) == parts


def numbers(version):
    parts = (version or "").split(".")
    if not all(p.isascii() and p.isdigit() for p in parts):
        return None
    found = [int(p) for p in parts]
    while found and not found[-1]:
        found.pop()
    return found


def test_upgrades_match_comparing_every_two_labels(spark):
    versions = ["1.9", "1.10", "1.0", "1", "0.0", "0", "01.9", "1.9\n", "1..2", "2.x", "", None, "1" * 30, "1" * 29 + "2", "٣"]
    matrix = [(1, lib, label, versions[(i * 7 + j * 3) % len(versions)])
              for i, lib in enumerate(["a", "b", "B", None, "c", "d", "e", "f"]) for j, label in enumerate("wxyz") if (i + j) % 4]
    matrix.append((2, "a", "w", "1"))
    got = {tuple(r) for r in library_changes.upgrades_of(spark.createDataFrame(matrix, "site_id bigint, library string, label string, version string")).collect()}
    want = set()
    for old, new in itertools.permutations("wxyz", 2):
        a, b = ({lib: v for s, lib, label, v in matrix if s == 1 and label == x} for x in (old, new))
        kinds = []
        for lib in a.keys() & b.keys():
            x, y = numbers(a[lib]), numbers(b[lib])
            kinds.append("same" if a[lib] == b[lib] else "unknown" if x is None or y is None else "same" if x == y else "upgraded" if x < y else "downgraded")
        counts = [len(b.keys() - a.keys()), len(a.keys() - b.keys()), *(kinds.count(k) for k in ("same", "upgraded", "downgraded", "unknown"))]
        want.add((1, old, new, *counts, not (counts[1] or counts[4] or counts[5])))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reading_every_fetch_in_turn(spark, folder):
    """The label of a page comes from its URL; the test takes it, and each page's first rows, from the library jobs' helpers."""
    root = tables(folder)
    got = {tuple(r) for r in library_changes.library_version_history(spark, root).collect()}
    log = libraries.successful(libraries.read_table(spark, root, "page_fetches"), ["runtime_page"]).dropDuplicates(["fetch_id"])
    texts = log.withColumn("text", libraries.decode_body()).withColumn("key", libraries.page_key(libraries.snapshot_name("url")))
    pages = texts.select("url", "fetched_at", "fetch_id", "site_id", "text", libraries.version_label("key").alias("label")).toPandas()
    want = set()
    for url, fetches in pages.sort_values(["fetched_at", "fetch_id"]).groupby("url"):
        open_runs = {}
        for f in fetches.itertuples():
            listed = {}
            for section, _, rows in heading_tables_of(f.text, libraries.LIBRARY_SECTION_IDS):
                for row in [r for r in rows if r][1:]:
                    for k in range(3):
                        library, version = (row[2 * k + i] if len(row) > 2 * k + i else None for i in (0, 1))
                        if k == 0 or library:
                            listed.setdefault((f.label + ("-gpu" if "gpu" in section else ""), library), version)
            at = f.fetched_at.to_pydatetime()
            for key, run in list(open_runs.items()):
                if key not in listed or listed[key] != run[0]:
                    want.add((run[1], url, *key, run[0], run[2], run[3], at, run[4]))
                    del open_runs[key]
            for key, version in listed.items():
                old = open_runs.get(key, (version, int(f.site_id), int(f.fetch_id), at, 0))
                open_runs[key] = (*old[:4], old[4] + 1)
        want |= {(run[1], url, *key, run[0], run[2], run[3], None, run[4]) for key, run in open_runs.items()}
    assert got == want and want
