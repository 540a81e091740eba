"""Record extraction from a table of pages.

Each extractor is an Arrow UDF that parses a page once and
returns all of its records as one array; Spark explodes the array and does
all further work natively.  Page order survives as explicit position
columns assigned while the page is still one row.  Call the UDF inside the
explode (``posexplode(udf(...))``) so the plan evaluates Python once.
"""

from __future__ import annotations

from urllib.parse import urldefrag, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from docharvest.functions.html import parse

LINK = T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())])
LINKS = T.ArrayType(LINK)
RESOLVED_LINKS = T.ArrayType(
    T.StructType([*LINK.fields, T.StructField("resolved", T.StringType())])
)
NOTES = T.ArrayType(T.StringType())
CELL_ROWS = T.ArrayType(T.ArrayType(T.StringType()))
COLUMN_LINK = T.StructType(
    [
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("link_pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
SECTION_TABLE = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("section_pos", T.IntegerType()),
        T.StructField("rows", CELL_ROWS),
    ]
)
CATALOG = T.StructType([T.StructField("error", T.StringType()), T.StructField("items", LINKS)])
CONTAINER = T.StructType([T.StructField("found", T.BooleanType()), T.StructField("rows", CELL_ROWS)])
PAGE_LINK = T.StructType([T.StructField("url", T.StringType()), T.StructField("host", T.StringType())])


# ---------------------------------------------------------------------------
# Per-page helpers (plain Python over one parsed page)


def list_links_of(html, div_id):
    """Links of ``div#div_id``'s first list: every ``li`` at any depth, its first ``a``."""
    doc = parse(html)
    div = doc.find("div", id=div_id)
    ul = div.find("ul") if div is not None else None
    out = []
    if ul is None:
        return out
    for li in ul.find_all("li"):
        a = li.find("a")
        if a is None:
            continue
        href = a.get("href")
        if href:
            out.append((a.text_fragments(), href))
    return out


def list_paragraphs_of(html, div_id):
    """Notes of ``div#div_id``'s first list: every ``li``'s first ``p``, as fragment text."""
    doc = parse(html)
    div = doc.find("div", id=div_id)
    ul = div.find("ul") if div is not None else None
    if ul is None:
        return None
    out = []
    for li in ul.find_all("li"):
        p = li.find("p")
        if p is not None:
            out.append(p.text_fragments())
    return out


def column_links_of(html, column):
    """Every href in cell ``column`` (``td`` only) of each data row of the first table."""
    doc = parse(html)
    table = doc.find("table")
    if table is None:
        return [(None, None, None, "no_table")]
    out = []
    for row_pos, tr in enumerate(table.find_all("tr")):
        if row_pos == 0:
            continue
        cells = list(tr.find_all("td"))
        if len(cells) <= column:
            out.append((row_pos, None, None, "short_row"))
            continue
        links = [a.get("href") for a in cells[column].find_all("a") if "href" in a.attrs]
        out.extend((row_pos, i, href, None) for i, href in enumerate(links))
    return out


def _table_rows(table):
    return [[cell.text() for cell in tr.find_all(("th", "td"))] for tr in table.find_all("tr")]


def heading_tables_of(html, ids, tags=("h3", "h4")):
    """For each id: the table after its heading; a later heading tag's table replaces an earlier one."""
    doc = parse(html)
    out = []
    for section_pos, section in enumerate(ids):
        rows = None
        for tag in tags:
            heading = doc.find(tag, id=section)
            if heading is None:
                continue
            table = doc.find_next(heading, "table")
            if table is not None:
                rows = _table_rows(table)
        if rows is not None:
            out.append((section, section_pos, rows))
    return out


def container_table_of(html, div_id):
    """Rows of the first table inside the first ``div#div_id``."""
    doc = parse(html)
    div = doc.find("div", id=div_id)
    table = div.find("table") if div is not None else None
    if table is None:
        return (False, None)
    return (True, _table_rows(table))


def section_links_of(html, section_id):
    """Anchors with an href under ``ul li`` inside the first element with ``id``."""
    doc = parse(html)
    section = doc.by_id(section_id)
    if section is None:
        return ("section_not_found", None)
    items = []
    for a in section.find_all("a"):
        if "href" not in a.attrs:
            continue
        node, seen_li = a.parent, False
        while node is not None and node is not section:
            if node.tag == "li":
                seen_li = True
            elif node.tag == "ul" and seen_li:
                items.append((a.text(), a.get("href")))
                break
            node = node.parent
    return (None, items)


def page_links_of(html, base_url):
    """Every non-empty href on the page, resolved against the page URL, fragment removed."""
    doc = parse(html)
    out = []
    for a in doc.find_all("a"):
        href = a.get("href")
        if not href:
            continue
        try:
            url = urldefrag(urljoin(base_url, href))[0]
            host = urlsplit(url).hostname
        except ValueError:
            continue
        out.append((url, host))
    return out


# ---------------------------------------------------------------------------
# Arrow UDFs over a text column: Arrow batches in, Arrow arrays out, built
# directly by pyarrow (no pandas round trip for the nested results).


def _arrow_udf(return_type, fn):
    """An Arrow UDF applying ``fn`` to each non-NULL value of its argument columns.

    Marked nondeterministic so the optimizer never copies it: a filter on
    its result (written, or inferred from an ``explode``) would otherwise be
    pushed below a repartition with its own copy of the call, parsing every
    page twice and the first time before the pages are spread.
    """
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def _udf(*cols: pa.Array) -> pa.Array:
        values = zip(*(c.to_pylist() for c in cols))
        return pa.array([None if v[0] is None else fn(*v) for v in values], type=arrow_type)

    return _udf.asNondeterministic()


def resolved_or_none(base, href):
    """``href`` resolved against ``base``, or None when it is malformed (an unclosed IPv6 host, say)."""
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def list_links(html, div_id, base):
    """``array<struct<text, href, resolved>>`` per page, hrefs resolved against ``base``; a malformed one resolves to NULL."""

    def fn(h, base_url):
        return [{"text": t, "href": u, "resolved": resolved_or_none(base_url, u)} for t, u in list_links_of(h, div_id)]

    return _arrow_udf(RESOLVED_LINKS, fn)(html, base)


def list_paragraphs(html, div_id):
    """``array<string>`` of notes per page, NULL when the list is missing."""
    return _arrow_udf(NOTES, lambda h: list_paragraphs_of(h, div_id))(html)


def column_links(html, column=1):
    """``array<struct<row_pos, link_pos, href, error>>`` of the first table's link column."""

    def fn(h):
        return [dict(zip(("row_pos", "link_pos", "href", "error"), r)) for r in column_links_of(h, column)]

    return _arrow_udf(T.ArrayType(COLUMN_LINK), fn)(html)


def heading_tables(html, ids, tags=("h3", "h4")):
    """``array<struct<section, section_pos, rows>>``: one table per found section id."""
    ids, tags = list(ids), tuple(tags)

    def fn(h):
        return [{"section": sec, "section_pos": pos, "rows": rows} for sec, pos, rows in heading_tables_of(h, ids, tags)]

    return _arrow_udf(T.ArrayType(SECTION_TABLE), fn)(html)


def container_table(html, div_id):
    """``struct<found, rows>`` for the first table inside ``div#div_id``."""

    def fn(h):
        found, rows = container_table_of(h, div_id)
        return {"found": found, "rows": rows}

    return _arrow_udf(CONTAINER, fn)(html)


def section_links(html, section_id):
    """``struct<error, items>``: catalog anchors, or ``section_not_found``."""

    def fn(h):
        error, items = section_links_of(h, section_id)
        return {"error": error, "items": None if items is None else [{"text": t, "href": u} for t, u in items]}

    return _arrow_udf(CATALOG, fn)(html)


def page_links(html, url):
    """``array<struct<url, host>>`` of every link on the page, resolved, fragment removed."""
    return _arrow_udf(T.ArrayType(PAGE_LINK), lambda h, u: [{"url": a, "host": b} for a, b in page_links_of(h, u)])(html, url)
