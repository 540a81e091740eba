"""Hand-derived cases: small pages, profiles and responses built here, with known answers."""

import datetime

from pyspark.sql import functions as F

from docharvest.functions.columns import page_key, parse_instant, snapshot_name, version_label
from docharvest.plans.libraries import label_rows, libraries_of, matrix_of, section_tables

INDEX = """<div id="index"><ul>
  <li>2024<ul><li><a href="2024/02.html"> R2 </a></li></ul></li>
  <li><a href="">empty</a></li>
  <li><a href="../old.html">R1</a></li>
</ul><ul><li><a href="x">ignored</a></li></ul></div>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "site_id long, url string, fetch_id long, fetched_at timestamp, text string")


LIB_PAGE = """
<h3 id="installed-python-libraries">Installed</h3>
<h4 id="python-libraries-on-cpu-clusters">CPU</h4>
<table>
  <tr></tr>
  <tr><th>Library</th><th>Version</th><th>Library</th><th>Version</th><th>Library</th><th>Version</th></tr>
  <tr><td> a </td><td>1.10</td><td>b</td><td>2.0</td><td>c</td><td>3</td></tr>
  <tr><td>d</td><td>4</td><td></td><td></td><td>e</td><td>5</td></tr>
</table>"""


def test_library_table_under_two_headings(spark):
    ids = ["installed-python-libraries", "python-libraries-on-cpu-clusters"]
    page = pages(spark, [(1, "https://e.org/rt/15.4lts-ml", 1, None, LIB_PAGE)])
    libs = libraries_of(section_tables(page, ids))
    for section in ids:
        got = [(r.library, r.version) for r in libs.where(F.col("section") == section).orderBy("pos").collect()]
        assert got == [("a", "1.10"), ("b", "2.0"), ("c", "3"), ("d", "4"), ("e", "5")]


def test_names_and_labels(spark):
    cases = [
        ("https://e.org/rt/15.4lts-ml", "15.4lts-ml.html", "15.4lts-ml", "15.4lts-ml"),
        ("https://e.org/rt/14.3ml", "14.3ml.html", "14.3ml", "14.3"),
        ("https://e.org/rt/9.1.html", "9.1.html.html", "9.1", "9.1"),
        ("https://e.org/rt/index", "index.html", "index", ""),
        ("https://e.org/rt/", ".html", "", ""),
        ("https://e.org/rt/12.1.x-turbo", "12.1.x-turbo.html", "12.1.x-turbo", "12.1"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    name = snapshot_name("url")
    got = df.select("url", name.alias("f"), page_key(name).alias("k"), version_label(page_key(name)).alias("l")).collect()
    assert {(r.url, r.f, r.k, r.l) for r in got} == set(cases)
    libs = spark.createDataFrame(
        [("14.3ml", "python-libraries-on-gpu-clusters"), ("index", "python-libraries-on-gpu-clusters"), ("14.3ml", "cpu")],
        "page_key string, section string",
    )
    assert sorted(r.label for r in label_rows(libs).collect()) == ["-gpu", "14.3", "14.3-gpu"]


def test_matrix_takes_first_row_in_page_order(spark):
    rows = [
        (1, "u2", "b", "s", 0, 0, "lib", "2.0", "10.1", False),
        (1, "u1", "a", "s", 0, 5, "lib", "1.0", "10.1", False),
        (1, "u1", "a", "s", 0, 1, "lib", "0.9", "10.1", False),
    ]
    df = spark.createDataFrame(
        rows, "site_id long, url string, page_key string, section string, section_pos int, pos int, library string, version string, label string, is_gpu boolean"
    )
    assert matrix_of(df).first().version == "0.9"


RELEASES = """[{"tag_name": "v3", "published_at": "2024-03-10T12:00:00Z", "body": "c"},
 {"tag_name": "v2", "published_at": "2024-03-09T00:00:00Z", "body": null},
 {"tag_name": "v1", "published_at": "2024-03-02T00:00:00Z", "body": "a"}]"""


def responses(spark, rows):
    return spark.createDataFrame(rows, "owner string, repo string, response_id long, requested_at timestamp, body string")


def catalog_page(names):
    items = "".join(f"<li><a href='/f/{n}'>{n} function</a></li>" for n in names)
    return f"<section id='builtin-function-list'><ul>{items}</ul></section>".encode()


def test_instants_with_and_without_seconds(spark):
    texts = ["2024-01-01T00:00Z", "2024-01-01T01:30+01:00", "2024-01-01T00:00:01.5Z", " 2024-01-01T00:00:00Z ", "2024-01-01", "2024-13-01T00:00Z", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", F.unix_micros(parse_instant("t")).alias("us"))
    start = 1_704_067_200_000_000
    assert [r.us for r in rows.orderBy("i").collect()] == [start, start + 1_800_000_000, start + 1_500_000, start, None, None, None]
