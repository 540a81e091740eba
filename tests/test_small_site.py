"""Notes, link, coverage and release jobs over one small made-up site, with their exact results."""

import datetime
import json

import pytest

from docharvest.plans import libraries
from docharvest.sources.tables import SCHEMAS

SITE = "https://b.example/"
START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
INDEX = """<div id="release-index"><ul><li><a href="n/1">one</a></li><li><a href="n/2">two</a></li>
<li><a href="n/3">one</a></li><li><a href="n/4">four</a></li></ul></div>"""


def day(n):
    return START + datetime.timedelta(days=n)


def note_page(*found):
    return '<div id="whats-new"><ul>' + "".join(f"<li><p>{n}</p></li>" for n in found) + "</ul></div>"


def runtime_page(*found):
    rows = "".join(f"<tr><td>{name}</td><td>{version}</td></tr>" for name, version in found)
    return f'<h3 id="bundled-python-packages">L</h3><table><tr><th>Library</th><th>Version</th></tr>{rows}</table>'


CATALOG = '<section id="builtin-function-list"><ul><li><a href="a">abs function</a></li><li><a href="c">cos function</a></li></ul></section>'
PAGES = [  # url, kind, day, status, page, milliseconds
    ("", "notes_index", 0, 200, INDEX, 10),
    ("n/1", "notes_page", 0, 200, note_page("Fast joins", "Old"), 20),
    ("n/1", "notes_page", 1, 200, note_page("Fast joins", "New"), 30),
    ("n/2", "notes_page", 0, 200, "<p>nothing yet</p>", 40),
    ("n/3", "notes_page", 0, 200, note_page("More joins, fast joins"), 50),
    ("n/4", "notes_page", 0, 404, "gone", 60),
    ("rt/1.0", "runtime_page", 0, 200, runtime_page(("numpy", "1"), ("scipy", "2")), 80),
    ("rt/2.0", "runtime_page", 2, 200, runtime_page(("numpy", "3"), ("pandas", "4")), 90),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    tags = [("v1", 0), ("v2", 10), ("v3", 12), ("v4", 42)]
    body = json.dumps([{"tag_name": tag, "published_at": f"{day(n):%Y-%m-%dT%H:%M:%SZ}"} for tag, n in reversed(tags)])
    profile = "abs\t1,200\t2.5\nfoo\t7\t1\nfoo\t3\t\nbar\t10\t0.5\n"
    tables = {
        "page_fetches": [(i, 1, SITE + url, kind, day(n), status, None, page.encode(), ms, None) for i, (url, kind, n, status, page, ms) in enumerate(PAGES)],
        "doc_sites": [(1, "b.example", SITE, "Product", START)],
        "usage_profiles": [(1, "acme", START, profile), (2, "acme", START, "foo\t1\t1"), (3, "idle", START, "")],
        "release_responses": [(1, "o", "r", day(50), 200, body), (2, "o", "broken", day(50), 500, "")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_libraries_of_consecutive_releases(spark, root):
    assert rows_of(libraries.library_release_diff(spark, root)) == [
        (1, "1.0", "2.0", "numpy", "changed", "1", "3"), (1, "1.0", "2.0", "pandas", "added", None, "4"), (1, "1.0", "2.0", "scipy", "removed", "2", None),
    ]
