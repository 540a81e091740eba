"""Rules of the lenient HTML reader."""

from hypothesis import given
from hypothesis import strategies as st

from docharvest.functions.html import parse


def tags(node):
    return [e.tag for e in node.iter()]


def test_void_elements_never_open():
    doc = parse("<p>a<br>b<img src=x>c</p>")
    p = doc.find("p")
    assert tags(p) == ["br", "img"]
    assert p.text() == "abc"


def test_end_tag_closes_back_to_nearest_match_or_is_ignored():
    doc = parse("<div><span><b>x</div><i>y</i></span>")
    div = doc.find("div")
    assert tags(div) == ["span", "b"]
    assert doc.find("i").parent is doc.root
    # a stray end tag with no open match changes nothing
    doc = parse("<ul><li>a</p><li>b</ul>")
    assert tags(doc.find("ul")) == ["li", "li"]


def test_unclosed_paragraphs_and_items_nest():
    doc = parse("<p><b>one<br><p>two")
    outer = doc.find("p")
    assert [e.tag for e in outer.iter()] == ["b", "br", "p"]
    doc = parse("<ul><li>a<li>b</ul>")
    first = doc.find("li")
    assert first.find("li") is not None


def test_scripts_and_comments_hold_no_elements_or_text():
    doc = parse('<div><script>var t = "</p><a href=x>";</script><!-- <a href="y"> --><a href="z">ok</a></div>')
    anchors = list(doc.find_all("a"))
    assert [a.get("href") for a in anchors] == ["z"]
    assert doc.find("div").text() == "ok"


def test_entities_decoded_and_valueless_attribute_is_empty():
    doc = parse('<a href>caf&eacute; &amp; &#955;</a>')
    a = doc.find("a")
    assert a.get("href") == ""
    assert a.text() == "café & λ"


def test_fragment_text_trims_each_node_and_joins_with_nothing():
    doc = parse("<p>Use <b>x</b> now</p>")
    assert doc.find("p").text_fragments() == "Usexnow"
    assert doc.find("p").text() == "Use x now"


def test_truncated_page_keeps_what_was_read():
    doc = parse('<div id="d"><ul><li><a href="a.html">A</a></li><li><a href="b.ht')
    assert [a.get("href") for a in doc.find("div", id="d").find_all("a")][:1] == ["a.html"]


def test_find_next_starts_after_the_element():
    doc = parse('<h3 id="s">x</h3><p>t</p><table><tr><td>1</td></tr></table><table></table>')
    heading = doc.find("h3", id="s")
    assert doc.find_next(heading, "table") is doc.find("table")


def test_page_goes_on_behind_a_section_that_is_unknown():
    for section in ("<![foo[x]]>", "<![ x>", "<![if IE]>", "<![CDATA[x]]>", "<![foo]]>"):
        doc = parse(f"<p>one</p>{section}<p>two</p><ul><li>three</li></ul>")
        assert [p.text() for p in doc.find_all("p")] == ["one", "two"] and doc.find("li").text() == "three"


@given(st.lists(st.sampled_from(["<![", "[", "]]>", "<!", "--", ">", "<p>", "</p>", "x", "<a b='", "&#x;", "<?", "</", " ", "<script>", "\x00"]), max_size=12))
def test_no_markup_stops_the_reader(parts):
    parse("".join(parts))
