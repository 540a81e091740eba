"""Properties: render-then-extract round trips, partition independence, bucket partitioning."""

import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from docharvest.operators.extract import heading_tables_of, list_links_of, list_paragraphs_of

text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=20).filter(lambda s: s.strip())
links = st.lists(st.tuples(text, text), min_size=0, max_size=8)


@given(links)
@settings(max_examples=200, deadline=None)
def test_rendered_list_links_round_trip(items):
    body = "".join(f'<li><a href="{html.escape(h)}">{html.escape(t)}</a></li>' for t, h in items)
    page = f'<html><body><script>var s = "</li>";</script><div id="x"><ul>{body}</ul></div></body></html>'
    got = list_links_of(page, "x")
    assert got == [(t.strip(), h) for t, h in items]


@given(st.lists(text, max_size=8))
@settings(max_examples=200, deadline=None)
def test_rendered_notes_round_trip(notes):
    body = "".join(f"<li><p>{html.escape(n)}</p></li>" for n in notes)
    assert list_paragraphs_of(f'<div id="w"><ul>{body}</ul></div>', "w") == [n.strip() for n in notes]


@given(st.lists(st.lists(text, min_size=6, max_size=6), max_size=6))
@settings(max_examples=100, deadline=None)
def test_rendered_table_round_trip(rows):
    cells = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    page = f'<h3 id="s">S</h3><p>unclosed<table>{cells}</table>'
    assert heading_tables_of(page, ["s"]) == [("s", 0, [[c.strip() for c in r] for r in rows])]
