"""Main text of web pages by classifying flat text blocks.

A page is cut into blocks of text between block-level tags. Each block is described by its own
and its neighbours' numbers of words and link densities, and by the kind of container it
stands in. A small decision tree, trained on the labelled blocks below, tells article text
from the rest. Names such as "content-sidebar-wrap" also stand on layout containers around
whole articles, so what a container is called is weighed against the text it holds.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textfold.sources.tables import table

# Markup first, then text. Of what is never closed, only that reaches to the end of the page which does so in browsers.
_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*\Z)|<!\[CDATA\[(?:.*?\]\]>|.*\Z)|<[!?][^>]*+>?"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|select|iframe|title)(?=[\s/>]|\Z)(?:.*?</(?P=raw)\s*>|.*\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|(?P<text>[^<]++|<)""", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
# Skipped where they are closed; otherwise what follows is part of the page.
_CLOSED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("svg", "object")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose end is usually left out; they hold no containers of interest.
_LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
_SIDE_TAGS = frozenset("nav aside button footer menu dialog".split())
_MAIN_TAGS = frozenset(["article", "main"])
_ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert announcement banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disqus footer gdpr header masthead menu meta modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion recommended related reply replies respond reviews search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar tooltip".split())
# Side text that can be longer than the article; its containers are side text whatever part of the page they hold.
_LONG_SIDE_WORDS = frozenset("ad ads advert advertisement adverts advertising comment comments consent cookie cookies disqus gdpr "
                             "recommended related reply replies respond reviews".split())
# Names such as "has-sidebar", "comments-open" or "tag-search" tell of the page, not of what the container holds.
_STATE_WORDS = frozenset("category closed disabled enabled has no off open tag with without".split())
# Words that only say what kind of box a name stands on. With others, as in "share-price", it may be the article's own part.
_BOX_WORDS = frozenset("area bar block box btn bottom button buttons container content icon icons inner item items left link links list "
                       "main outer panel post posts right row section site slot text top unit widget widgets wrap wrapper".split())
_MAIN_WORDS = frozenset("article articlebody body content entry main post story text".split())


class Container(NamedTuple):
    parent: int
    side: float        # its own mark as side text, as in ``Block``
    long: bool         # the mark holds however much text it has
    article: bool      # an article or main tag without a mark of its own
    main: bool


class Block(NamedTuple):
    text: str
    words: int
    linked: int        # words inside links
    side: float        # 1 inside a menu, sidebar, notice or the like, 0.5 if only inside a form, 0.25 if only a name hints at it
    main: int          # 1 inside an article or a main content container, -1 beside the page's one, 0 if it has none


def text_blocks(page: str) -> list[Block]:
    """Blocks of a page in order; white space is one space and character references are read."""
    # Text, words, words in links, container.
    found: list[tuple[str, int, int, int]] = []
    containers = [Container(0, 0, False, False, False)]
    # Open containers: tag and number.
    stack: list[tuple[str, int]] = [("", 0)]
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False
    resume = 0
    unclosed: set[str] = set()

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            link_words = len(html.unescape(" ".join(linked)).split())
            found.append((text, len(text.split()), link_words, stack[-1][1]))
        pieces.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() < resume:
            continue
        text = token["text"]
        if text is not None:
            pieces.append(text)
            if in_link:
                linked.append(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _CLOSED:
            if not token["close"] and tag not in unclosed and not token["rest"].endswith("/"):
                end = _CLOSED[tag].search(page, token.end())
                if end:
                    resume = end.end()
                else:
                    unclosed.add(tag)
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not token["close"]
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        in_link = False
        # What stands in a head is skipped by its own tags, and anything else ends the head.
        if tag in _VOID or tag == "head":
            continue
        if token["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        parent = stack[-1][1]
        main = containers[parent].main
        rest = token["rest"]
        own_long = False
        own_side = own_main = hinted = False
        if rest:
            names, sure = set(), set()
            for value in _ATTRIBUTE.findall(rest):
                for name in value.split():
                    words = {w.lower() for w in _NAME_WORDS.findall(name)}
                    if main:
                        words.discard("header")
                    if words & _STATE_WORDS:
                        words -= _SIDE_WORDS
                    names |= words
                    if words - _BOX_WORDS <= _SIDE_WORDS:
                        sure |= words & _SIDE_WORDS
            own_side = bool(sure) or bool(_HIDDEN.search(rest))
            hinted = bool(names & _SIDE_WORDS)
            own_main = bool(names & _MAIN_WORDS) and not hinted and not own_side
            own_long = bool(sure & _LONG_SIDE_WORDS)
        # A header inside an article holds its title; elsewhere it is the site's.
        own_side |= tag in _SIDE_TAGS or tag == "header" and not main
        if tag in ("html", "body"):
            own_side = own_main = own_long = hinted = False
        mark = 1.0 if own_side else 0.5 if tag == "form" else 0.25 if hinted else 0.0
        if tag in _LOOSE:
            if mark:
                # Its end may be missing, so it counts until the next block of its kind.
                while len(stack) > 1 and stack[-1][0] in _LOOSE:
                    stack.pop()
                stack.append((tag, len(containers)))
                containers.append(Container(parent, mark, own_long, False, main))
            elif stack[-1][0] in _LOOSE:
                stack.pop()
            continue
        stack.append((tag, len(containers)))
        containers.append(Container(parent, mark, own_long, tag in _MAIN_TAGS and not mark, main or own_main or tag in _MAIN_TAGS))
    close()
    sides = _sides(containers, found)
    outside = -1 if any(containers[i].main for *_, i in found) else 0
    return [Block(text, words, linked, sides[i], 1 if containers[i].main else outside) for text, words, linked, i in found]


def _sides(containers: list[Container], found: list[tuple[str, int, int, int]]) -> list[float]:
    """How far each container is side text, by the marks on it and around it.

    A mark does not count on a container that holds most of the page's text outside links,
    unless it names text that can be longer than the article. Of the article and main tags,
    those inside the fewest marked containers start afresh: they hold the page's article,
    and those further in are comments or teasers.
    """
    held = [0] * len(containers)
    for _, words, linked, i in found:
        held[i] += max(words - linked, 0)
    for i in range(len(containers) - 1, 0, -1):
        held[containers[i].parent] += held[i]
    own = [c.side if c.long or 2 * n <= held[0] else 0.0 for c, n in zip(containers, held)]
    depth = [0] * len(containers)
    for i in range(1, len(containers)):
        depth[i] = depth[containers[i].parent] + (own[i] > 0)
    # Beside plain paragraphs, article tags among comments are comments.
    plain = any(words - linked >= 20 and not depth[i] for _, words, linked, i in found)
    among = [False] * len(containers)
    for i in range(1, len(containers)):
        among[i] = among[containers[i].parent] or plain and containers[i].long
    afresh = [c.article and n > 0 and not a for c, n, a in zip(containers, held, among)]
    least = min((d for d, a in zip(depth, afresh) if a), default=0)
    sides = [0.0] * len(containers)
    for i in range(1, len(containers)):
        sides[i] = 0.0 if afresh[i] and depth[i] == least else max(sides[containers[i].parent], own[i])
    return sides


FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "side", "main")

# Labelled blocks: the features above, then 1 for article text. Written by hand after common page layouts.
_LABELLED = np.array([
    # Headings and paragraphs of articles, short ones and ones full of links included.
    (6, 0, 1, 1, 80, 0, 0, 1, 1), (90, .05, 6, 0, 70, 0, 0, 1, 1), (3, 0, 90, 0, 60, 0, 0, 1, 1), (1, 0, 40, 0, 30, 0, 0, 1, 1),
    (45, .2, 3, 0, 50, .1, 0, 1, 1), (12, 1, 50, 0, 40, 0, 0, 1, 1), (2, 1, 30, 0, 1, 0, 0, 1, 1), (150, 0, 45, 0, 8, 0, 0, 1, 1),
    (8, 0, 150, 0, 5, .6, 0, 1, 1), (1, 0, 2, 1, 0, 0, 0, 1, 1), (5, 0, 12, 0, 4, 0, 0, 1, 1), (25, 0, 0, 0, 0, 0, 0, 1, 1),
    (4, 0, 1, 1, 2, 0, 0, 1, 1), (60, .5, 9, 0, 70, 0, 0, 1, 1),
    # Paragraphs of pages without an article container.
    (70, 0, 8, 0, 90, 0, 0, 0, 1), (55, .1, 70, 0, 40, 0, 0, 0, 1), (35, 0, 55, .1, 30, .05, 0, 0, 1), (120, .02, 4, 1, 60, 0, 0, 0, 1),
    (28, 0, 35, 0, 3, 1, 0, 0, 1), (18, 0, 40, 0, 45, 0, 0, 0, 1), (8, 0, 20, 0, 70, 0, 0, 0, 1), (6, 0, 60, 0, 55, 0, 0, 0, 1),
    (16, .1, 30, 0, 25, 0, 0, 0, 1), (22, 0, 1, 1, 30, 0, 0, 0, 1),
    (60, 0, 50, 0, 3, 0, 0, 0, 1), (40, .1, 8, 0, 5, 0, 0, 0, 1), (80, 0, 60, 0, 0, 0, 0, 0, 1), (35, 0, 70, 0, 0, 0, 0, 0, 1),
    (25, 0, 40, 0, 2, 0, 0, 0, 1), (50, .1, 4, 0, 1, 0, 0, 0, 1), (3, 0, 1, 1, 60, 0, 0, 0, 1), (2, 0, 1, 1, 40, 0, 0, 0, 1),
    (5, 0, 0, 0, 90, 0, 0, 0, 1), (50, .4, 40, 0, 60, 0, 0, 0, 1), (30, .5, 60, 0, 45, 0, 0, 0, 1), (70, .3, 5, 0, 3, 0, 0, 0, 1),
    # Last words of an article before a link list.
    (1, 0, 0, 0, 1, 1, 0, 1, 1), (5, 0, 60, 0, 1, 1, 0, 1, 1), (12, 0, 3, 0, 9, 1, 0, 1, 1),
    # Parts whose name only hints at side text, as "share-price" and "share-this" do: their links tell them apart.
    (8, 0, 60, 0, 50, 0, .25, 1, 1), (3, 0, 20, 0, 40, 0, .25, 1, 1), (70, .1, 4, 0, 3, 0, .25, 1, 1), (40, 0, 50, 0, 0, 0, .25, 0, 1),
    (6, 0, 9, 0, 12, 0, .25, 0, 1), (2, 1, 60, 0, 2, 1, .25, 1, 0), (1, 1, 40, 0, 50, 0, .25, 1, 0), (9, .8, 30, 0, 2, 1, .25, 1, 0),
    (4, 1, 1, 1, 3, 1, .25, 0, 0), (20, .9, 40, 0, 30, 0, .25, 0, 0),
    # Menus, link lists, crumbs and short labels outside any article.
    (1, 1, 1, 1, 1, 1, 0, 0, 0), (2, 1, 1, 1, 3, 1, 0, 0, 0), (4, 1, 2, 1, 60, 0, 0, 0, 0), (9, .9, 50, 0, 8, 1, 0, 0, 0),
    (12, .8, 9, .9, 11, 1, 0, 0, 0), (30, .9, 2, 1, 4, 1, 0, 0, 0), (3, 0, 2, 1, 2, 1, 0, 0, 0), (5, .4, 4, 1, 3, 1, 0, 0, 0),
    (30, 1, 2, 1, 60, 0, 0, 0, 0), (12, 1, 1, 1, 40, 0, 0, 0, 0), (40, .8, 3, 1, 6, 0, 0, 0, 0), (10, .9, 50, 0, 30, 0, 0, 0, 0),
    (6, .3, 40, 0, 2, 1, 0, 0, 0), (45, .7, 3, 1, 2, 1, 0, 0, 0),
    # Paragraphs in a form that holds a part of the article, and the labels and hints of other forms.
    (60, 0, 8, 0, 70, 0, .5, 0, 1), (45, .1, 60, 0, 30, 0, .5, 0, 1), (80, 0, 45, .1, 3, 0, .5, 1, 1), (35, 0, 5, 0, 40, 0, .5, 1, 1),
    (2, 0, 40, 0, 2, 0, .5, 0, 0), (9, 0, 60, 0, 1, 0, .5, 1, 0), (14, .3, 2, 0, 3, 0, .5, 0, 0),
    # The same short blocks outside forms are headings and last lines.
    (2, 0, 40, 0, 2, 0, 0, 1, 1), (9, 0, 60, 0, 1, 0, 0, 1, 1), (14, .3, 2, 0, 3, 0, 0, 1, 1),
    (70, 0, 60, 0, 1, 0, 0, 1, 1), (4, 0, 90, 0, 50, 0, 0, 0, 1),
    # Anything in menus, sidebars, notices, adverts, comments and footers, however long.
    (1, 1, 1, 1, 1, 1, 1, 0, 0), (2, 1, 1, 1, 6, 0, 1, 0, 0), (9, 0, 1, 1, 6, 0, 1, 0, 0), (25, 0, 60, 0, 30, 0, 1, 0, 0),
    (80, 0, 25, 0, 90, 0, 1, 0, 0), (40, .1, 80, 0, 20, 0, 1, 0, 0), (60, 0, 50, 0, 45, 0, 1, 1, 0), (12, 0, 90, 0, 60, 0, 1, 1, 0),
    (3, 0, 12, 0, 50, 0, 1, 1, 0), (110, 0, 4, 0, 70, 0, 1, 1, 0), (7, .2, 120, 0, 0, 0, 1, 0, 0), (15, 1, 70, 0, 9, 1, 1, 1, 0),
], float)
# Short pages without an article container: a title with a line or two, or nothing but text.
_SHORT_PAGES = np.array([
    (2, 0, 0, 0, 9, 0, 0, 0, 1), (9, 0, 2, 0, 0, 0, 0, 0, 1), (4, 0, 3, 0, 5, 0, 0, 0, 1), (5, 0, 4, 0, 0, 0, 0, 0, 1), (1, 0, 0, 0, 0, 0, 0, 0, 1),
    (12, 0, 0, 0, 0, 0, 0, 0, 1), (300, 0, 0, 0, 0, 0, 0, 0, 1), (7, 0, 28, 0, 0, 0, 0, 0, 1), (2, 0, 1, 0, 1, 0, 0, 0, 1), (3, 0, 1, 1, 6, 0, 0, 0, 1),
], float)
# Beside an article container, such lines are not the article's.
_BESIDE = np.array([(7, 0, 28, 0, 0, 0, 0, -1, 0), (2, 0, 1, 0, 1, 0, 0, -1, 0), (16, 0, 6, 0, 0, 0, 0, -1, 0), (13, 0, 2, 0, 0, 0, 0, -1, 0)], float)
_MAIN = FEATURES.index("main")
# What else is known of blocks outside a container holds beside one, too.
LABELLED_BLOCKS = np.concatenate([_LABELLED, _SHORT_PAGES, _BESIDE, np.where(
    np.arange(len(FEATURES) + 1) == _MAIN, -1, _LABELLED[_LABELLED[:, _MAIN] == 0])])


def train_tree(rows: np.ndarray, depth: int = 9) -> tuple | float:
    """A decision tree by Gini impurity: ``(feature, threshold, at most, above)``, or a leaf's share of ones."""
    share = float(rows[:, -1].mean())
    if not depth or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.sum() * (p := rows[part, -1].mean()) * (1 - p) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold)
    if best is None:
        return share
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    return feature, threshold, train_tree(rows[low], depth - 1), train_tree(rows[~low], depth - 1)


def is_main(tree: tuple | float, block: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return tree > 0.5


def main_text(page: str, tree: tuple | float) -> str:
    """The page's article blocks in order, one per line."""
    blocks = text_blocks(page)
    facts = [(0.0, 0.0), *((b.words, min(1.0, b.linked / b.words)) for b in blocks), (0.0, 0.0)]
    return "\n".join(b.text for i, b in enumerate(blocks)
                     if is_main(tree, (*facts[i + 1], *facts[i], *facts[i + 2], b.side, b.main)))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col`` in place of ``html_col``: the main text of every row's whole page.

    A null or empty page, or one without an article, has an empty text. Other columns and
    repeated rows stay as they are; a column that is already called ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    tree = train_tree(LABELLED_BLOCKS)

    def run(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                texts = [main_text(page or "", tree) for page in batch.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.string())], names=[*kept, text_col])

    source = pages.select(*(F.col(f"`{c}`") for c in [*kept, html_col]))
    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], StructField(text_col, StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
