"""Lenient HTML reading for page-extraction tasks.

Pages come from real crawls: unclosed paragraphs, stray end tags, ``"</p>"``
inside scripts, comments, entities and truncated bodies.  This module builds a
small element tree with the standard library tokenizer and the rules below,
then offers the handful of lookups the extractors need.  It runs inside Arrow
batches on executors, one page at a time; nothing here touches Spark.

Tree rules:

* void elements (``br``, ``img``, ...) never open;
* an end tag closes back to its nearest open element of the same name, or is
  ignored when none is open; nothing is closed implicitly, so an unclosed
  ``p`` or ``li`` nests what follows;
* a marked section such as ``<![if IE]>`` or ``<![x[y]]>`` is left out, and the page goes on behind it;
* comments, scripts and styles contribute no elements and no text;
* character and entity references are decoded;
* an attribute written without a value has the empty string as value.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content (WHATWG void elements plus legacy ones).
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input "
    "isindex keygen link menuitem meta nextid param source spacer track wbr".split()
)
# Elements whose text is not page text.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Element:
    """One element: tag, attributes, children (elements or text strings)."""

    __slots__ = ("tag", "attrs", "children", "parent", "order", "end", "doc")

    def __init__(self, tag, attrs, parent, order, doc):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.order = order
        # Descendants are doc[order:end]: the flat, document-ordered element list.
        self.end = None
        self.doc = doc

    def get(self, name, default=None):
        return self.attrs.get(name, default)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        return iter(self.doc[self.order:self.end])

    def find_all(self, tags, **attrs):
        if isinstance(tags, str):
            tags = (tags,)
        items = tuple(attrs.items())
        for node in self.doc[self.order:self.end]:
            if node.tag in tags and all(node.attrs.get(k) == v for k, v in items):
                yield node

    def find(self, tags, **attrs):
        return next(self.find_all(tags, **attrs), None)

    def strings(self):
        """Text nodes below this element, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self):
        """All text, concatenated, trimmed of whitespace at both ends."""
        return "".join(self.strings()).strip()

    def text_fragments(self):
        """Each text node trimmed, empty ones dropped, joined with nothing."""
        return "".join(s for s in (t.strip() for t in self.strings()) if s)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = []
        self.root = Element("[document]", {}, None, 0, self.elements)
        self.stack = [self.root]
        self.hidden = 0

    def _open(self, tag, attrs):
        attrs = {k: ("" if v is None else v) for k, v in attrs}
        parent = self.stack[-1]
        node = Element(tag, attrs, parent, len(self.elements) + 1, self.elements)
        parent.children.append(node)
        self.elements.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            node.end = node.order
            return
        self.stack.append(node)
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        node = self._open(tag, attrs)
        node.end = node.order

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                end = len(self.elements)
                for node in stack[i:]:
                    node.end = end
                    if node.tag in HIDDEN_TEXT_ELEMENTS:
                        self.hidden -= 1
                del stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Sections that the tokenizer does not know are comments up to the next ``>``, as in a browser."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def finish(self):
        end = len(self.elements)
        for node in self.stack:
            node.end = end

    def handle_data(self, data):
        if data and not self.hidden:
            self.stack[-1].children.append(data)


class Document:
    """A parsed page: the root element plus all elements in document order."""

    __slots__ = ("root", "elements")

    def __init__(self, html):
        builder = _TreeBuilder()
        if html:
            builder.feed(html)
        builder.close()
        builder.finish()
        self.root = builder.root
        self.elements = builder.elements

    def find(self, tags, **attrs):
        return self.root.find(tags, **attrs)

    def by_id(self, value):
        """First element of any tag whose id is ``value``."""
        return next((e for e in self.elements if e.attrs.get("id") == value), None)

    def find_all(self, tags, **attrs):
        return self.root.find_all(tags, **attrs)

    def find_next(self, node, tags):
        """First element of ``tags`` starting after ``node``'s start tag."""
        if isinstance(tags, str):
            tags = (tags,)
        for other in self.elements[node.order:]:
            if other.tag in tags:
                return other
        return None


def parse(html):
    return Document(html)
