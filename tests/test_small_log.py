"""Crawl and library jobs over a small made-up fetch log, with their exact results."""

import datetime

import pytest

from docharvest.plans import crawl, libraries

BASE = "https://a.example/rt/"
INDEX = """<table><tr><th>Release</th><th>Pages</th></tr>
<tr><td>one</td><td><a href="1.0">std</a> <a href="1.1">gpu</a></td></tr>
<tr><td>short</td></tr>
<tr><td>odd</td><td><a>no address</a><a href="">empty</a></td></tr></table><table><tr><td>x</td><td><a href="y">later table</a></td></tr></table>"""
HEADER = "<tr>" + "<th>Library</th><th>Version</th>" * 3 + "</tr>"
FIRST = f"""<div id="package-table"><h3 id="bundled-python-packages">Libraries</h3><table>{HEADER}
<tr><td> numpy </td><td>1.1</td><td>pandas</td><td>2.0</td><td></td><td></td></tr><tr><td>scipy</td><td>3</td></tr></table></div>"""
SECOND = f"""<h4 id="python-packages-on-gpu">GPU</h4><p>text</p><table>{HEADER}<tr><td>numpy</td><td>1.2</td><td></td><td></td><td></td><td></td></tr></table>"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    at = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [
        (1, 1, BASE, "runtime_index", at, 200, "utf-8", INDEX.encode(), 5, None),
        (2, 1, BASE + "1.0", "runtime_page", at, 200, None, FIRST.encode(), 5, None),
        (2, 1, BASE + "1.0", "runtime_page", at, 200, None, FIRST.encode(), 5, None),  # a copy of the same fetch
        (3, 1, BASE + "1.1", "runtime_page", at, 200, "ISO-8859-1", SECOND.encode(), 5, None),
        (4, 1, BASE + "1.1", "runtime_page", at + datetime.timedelta(days=1), 503, None, None, 5, "busy"),
        (5, 1, BASE + "1.2", "runtime_page", at, None, None, None, None, "timeout"),
        (6, 1, BASE + "1.3", "runtime_page", at, 200, None, None, 5, None),
    ]
    schema = (
        "fetch_id bigint, site_id bigint, url string, kind string, fetched_at timestamp, status int, charset string, content binary, elapsed_ms int, error string"
    )
    folder = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/page_fetches.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_failed_fetches_are_set_aside_or_stop_the_job(spark, root, scratch):
    got = crawl.successful_fetches(spark, root, quarantine_path=f"{scratch}/failed").collect()
    assert {r.fetch_id: (r.text, r.content_bytes) for r in got} == {i: (t, len(t)) for i, t in ((1, INDEX), (2, FIRST), (3, SECOND))} and len(got) == 3
    assert rows_of(spark.read.parquet(f"{scratch}/failed")) == [(4, 503, "busy"), (5, None, "timeout"), (6, 200, None)]
    with pytest.raises(crawl.FetchFailedError):
        crawl.successful_fetches(spark, root, policy="raise")
    with pytest.raises(ValueError):
        crawl.successful_fetches(spark, root, policy="ignore")


def test_links_of_the_second_column(spark, root):
    assert rows_of(libraries.runtime_index_links(spark, root)) == rows_of(spark.createDataFrame(
        [(1, BASE, 1, 0, "1.0", BASE + "1.0", None), (1, BASE, 1, 1, "1.1", BASE + "1.1", None), (1, BASE, 2, None, None, None, "short_row"),
         (1, BASE, 3, 0, "", BASE, None)],
        "a int, b string, c int, d int, e string, f string, g string",
    ))


def test_table_inside_a_container(spark, root):
    assert rows_of(libraries.container_table_libraries(spark, root)) == [
        (1, BASE + "1.0", 0, "numpy", "1.1", None), (1, BASE + "1.0", 1, "pandas", "2.0", None), (1, BASE + "1.0", 2, "scipy", "3", None),
        (1, BASE + "1.1", None, None, None, "not_found"),
    ]


def test_library_reports(spark, root):
    assert [tuple(r) for r in libraries.library_rows_top3(spark, root).orderBy("rank").collect()] == [
        (1, "1.0", "1.0", "numpy", "1.1"), (2, "1.0", "1.0", "pandas", "2.0"), (3, "1.0", "1.0", "scipy", "3"),
    ]
    assert rows_of(libraries.library_table_issues(spark, root)) == [(BASE + "1.0", "bundled-python-packages", 2, "short_row", 2)]
    assert rows_of(libraries.library_footprint(spark, root)) == [("numpy", 1, 2, 2), ("pandas", 1, 1, 1), ("scipy", 1, 1, 1)]
    assert rows_of(libraries.library_version_changes(spark, root)) == [(1, "numpy", "1.0", "1.1", "1.1-gpu", "1.2")]
    assert rows_of(libraries.distinct_libraries_approx(spark, root)) == [(1, "1.0", 3), (1, "1.1-gpu", 1)]
