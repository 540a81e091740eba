"""Main text of web pages by the maximum-scoring run of text blocks.

A page is read as a row of text blocks.  The words of a block score by its
length and by whether it is mostly links: long text scores positive, menus and
short notices negative.  One linear scan finds the contiguous region with the
highest sum.  Other blocks of the same enclosing elements belong to it too, such as
a title or a short last paragraph.

The weights come from labelled pages, those that mark their article as such:
how much likelier such words are inside articles than outside.  Navigation,
footers and the like are left out.  Containers with a furniture name are left out
only if the page has enough text without them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import read

LABELLED_PAGES = 2000  # pages with a marked article used for the weights
LEAST_PAGES = 5  # labelled pages on which a container must occur to be judged

LENGTHS = (5, 10, 20)  # words from which a block counts as longer
# Words in every 100 by kind of block: mostly links, then by length.  They stand in for labelled pages, and smooth what those give.
INSIDE, OUTSIDE = (2, 5, 8, 15, 70), (55, 20, 12, 8, 5)
MARKED_SCORE = 0.5  # least score of a word that the page itself marks as article
NAMED_SHARE = 0.1  # names are disregarded if the text without the named containers scores less than this share

# Removed with their contents before reading.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|title|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("aside button details dialog div figure footer form header menu nav ol section table ul".split())
ARTICLES = frozenset(("article", "main"))
# Elements that hold a text of their own.
HOLDERS = frozenset("article body div main".split())
# Furniture by element, and by a whole class name, id or role.  Some sites put the whole page in a form.
FURNITURE = frozenset("aside button dialog footer header menu nav".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments comment-list consent contentinfo complementary cookie cookies "
    "cookie-banner cookie-notice disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "recommended related related-articles related-posts replies respond share share-buttons sharing sidebar signup site-footer site-header social "
    "social-links sponsor sponsored subscribe toolbar widget".split()
)


class Block(NamedTuple):
    text: str
    words: int
    kind: int  # 0: mostly links; else by length
    marked: bool  # inside an article element
    holder: int  # number of the element that holds it
    furniture: bool
    named: bool  # inside a container with a furniture name


def page_tokens(page: str):
    """Yield (text, "", "") for text and ("", name or /name, class names) for tags; a link has the name "href"."""
    page = HIDDEN.sub(" ", page)
    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at:
            yield page[at : tag.start()], "", ""
        at = tag.end()
        names = " ".join("".join(x) for x in NAMES.findall(tag[3])) if tag[3] else ""
        if tag[2] in "aA":
            names = "href" if "href" in tag[3].lower() else ""
        yield "", tag[1] + tag[2].lower(), names
    if at < len(page):
        yield page[at:], "", ""


def _container(name: str, names: str) -> str:
    """The key under which a container with class names is counted."""
    return f"{name}.{' '.join(sorted(names.lower().split()))}"


def page_blocks(page: str, furniture=frozenset()) -> list[Block]:
    """The text blocks of a page in order; ``furniture`` has keys of further containers that count as named."""
    blocks, parts, words, linked, link = [], [], 0, 0, False
    # open containers: name, marked, holder, the furniture element around, named
    stack, holders = [("", False, 0, "", False)], 0
    for text, name, names in [*page_tokens(page), ("", "hr", "")]:
        if not name:
            n = len(text.split())
            parts.append(text)
            words, linked = words + n, linked + n * link
            continue
        bare, closing = name.lstrip("/"), name[0] == "/"
        if bare == "a":
            link = not closing and names == "href"
        elif bare == "br":
            parts.append(" ")
        if bare not in BLOCKS:
            continue
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, marked, holder, around, named = stack[-1]
            kind = 0 if 2 * linked > words else 1 + sum(words >= n for n in LENGTHS)
            blocks.append(Block(text, words, kind, marked, holder, bool(around), named))
        parts, words, linked, link = [], 0, 0, link and not closing
        if bare not in CONTAINERS and bare not in HOLDERS:
            continue
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == bare), len(stack))
            del stack[at:]
            continue
        _, marked, holder, around, named = stack[-1]
        if bare in HOLDERS:
            holders += 1
            holder = holders
        if bare in ARTICLES:
            marked = True
            if around != "header":
                around = ""  # the furniture before an article was never closed
        elif bare in FURNITURE and not (marked and bare == "header"):  # an article's own header has its title
            around = around or bare
        elif bare in CONTAINERS:
            named = named or bare == "form" or bool(names) and (not FURNITURE_NAMES.isdisjoint(names.lower().split()) or _container(bare, names) in furniture)
        stack.append((bare, marked, holder, around, named))
    return blocks


def _tag_places(batches):
    """Inside and outside articles: on how many pages each named container occurs, and the words of each kind of block."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            seen = (set(), set())
            depth = 0
            for _, name, names in page_tokens(page):
                if name.lstrip("/") in ARTICLES:
                    depth = max(0, depth - 1) if name[0] == "/" else depth + 1
                elif name in CONTAINERS and names:
                    seen[depth == 0].add(_container(name, names))
            inside.update(seen[0])
            outside.update(seen[1])
            for block in page_blocks(page):
                (inside if block.marked else outside)[str(block.kind)] += block.words
    keys = sorted(inside.keys() | outside.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())],
        names=["kind", "inside", "outside"],
    )


def learn_weights(pages: DataFrame, limit: int = LABELLED_PAGES):
    """(score of a word by kind of block, furniture containers) from at most ``limit`` pages that mark an article."""
    marked = F.col("html").rlike(r"(?i)<(article|main)\b")
    sample = pages.where(marked).orderBy(F.xxhash64("page_id"), "page_id").limit(limit).select("html")
    counts = sample.mapInArrow(_tag_places, "kind string, inside bigint, outside bigint").groupBy("kind").agg(F.sum("inside"), F.sum("outside"))
    words, furniture = np.array([INSIDE, OUTSIDE], dtype=float), set()
    for kind, inside, outside in counts.collect():  # containers of the bounded sample
        if "." not in kind:
            words[:, int(kind)] += inside, outside
        elif inside == 0 and outside >= LEAST_PAGES:
            furniture.add(kind)
    shares = words / words.sum(axis=1, keepdims=True)
    return np.clip(np.log(shares[0] / shares[1]), -3, 3).tolist(), furniture


def best_run(scores) -> tuple[int, int]:
    """First and last index + 1 of the run with the highest sum, in one scan; (0, 0) if no sum is positive."""
    best, found, total, begin = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, found = total, (begin, i + 1)
    return found


def _region(blocks: list[Block], weights: list[float], left_out: list[bool]):
    """(score, texts) of the best run and what else its enclosing elements hold."""
    scores = [
        0.0 if out else b.words * (max(weights[b.kind], MARKED_SCORE) if b.marked and b.kind else weights[b.kind]) for b, out in zip(blocks, left_out)
    ]
    begin, end = best_run(scores)
    holders = {b.holder for b, score in zip(blocks[begin:end], scores[begin:end]) if score > 0}
    kept = [
        b.text
        for i, (b, out) in enumerate(zip(blocks, left_out))
        if not out and (begin <= i < end or ((b.holder in holders or not holders) and (b.kind or b.marked)))
    ]
    return sum(scores[begin:end]), kept


def main_text(page: str, weights: list[float], furniture: set[str]) -> str:
    """The text blocks of a page's best region, without furniture, joined by line feeds."""
    blocks = page_blocks(page, furniture)
    score, texts = _region(blocks, weights, [b.furniture or b.named for b in blocks])
    if any(b.named for b in blocks):
        whole, more = _region(blocks, weights, [b.furniture for b in blocks])
        if score < NAMED_SHARE * whole:
            texts = more
    return "\n".join(texts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks keep the page's order.  A null or empty page, or one
    without an article, has an empty text.  Repeated rows are read
    alike.  If no page marks its article, built-in weights apply.  Other columns are not read.
    """
    weights, furniture = learn_weights(pages)

    def run(batches):
        for batch in batches:
            texts = [main_text(page or "", weights, furniture) for page in batch.column("html").to_pylist()]
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(sizes)], names=["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_pages(read(spark, folder, "pages"))
