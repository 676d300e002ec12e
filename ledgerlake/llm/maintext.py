"""Main text of web pages, by a graphical model over the page's tree.

Every element and every run of text is a node that is either content or not. Each node's
own marks speak for one or the other, and parent and child prefer to agree. Messages from
the leaves to the root and back give each node's exact probability of being content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import compute

#: Pages that the model learns from, and the length up to which a page is taken for it.
SAMPLE_PAGES, SAMPLE_CHARS = 400, 100_000

#: Comments, declarations and tags. A tag holds no '<' outside quotes, so that one without
#: an end is given up at the next tag and a page is read in linear time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.DOTALL
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE
)
#: Sections and headings are often named for what they are about ("discussion", "related-work").
TOPICS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
_NO_TOPIC = re.compile(r"(comments?|respond|disqus|replies)([-_].*)?", re.IGNORECASE)

#: Elements whose text is never shown as part of a page's text, and those of them that an end
#: tag alone can end; others without one end at once.
UNREAD = {"script", "style", "noscript", "template", "textarea", "select", "title", "iframe", "svg", "annotation"}
RAW_TEXT = {"script", "style", "textarea", "title"}
_DRAWN_TEXT = re.compile(r"<text\b[^<>]*>(.*?)</text", re.IGNORECASE | re.DOTALL)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
    + "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: An opening tag ends an open element of these kinds, as far up as the element named last.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_PARAGRAPH_ENDS = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

#: Elements nested deeper count as children of the last one at this depth, as in browsers.
DEEPEST = 500

#: What a node's tag or its class, id and role say before training: log-odds of content.
TAGS = {
    "article": 12.0, "main": 12.0, "p": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5, "blockquote": 0.5, "pre": 0.5,
    "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "button": -8.0, "header": -4.0, "head": -9.0,
    "menu": -8.0, "dialog": -8.0, "fieldset": -8.0, "li": 0.0, "ul": 0.0, "div": 0.0, "section": 0.0, "body": 0.0,
}
NAMES = {
    "content": (re.compile(r"\b(article|main|content|post|entry|story)([-_]?(body|text|content))?\b"), 4.0),
    "navigation": (re.compile(r"\b(nav\w*|menu|breadcrumbs?|pagination|pager|toc|skip)\b"), -8.0),
    "frame": (re.compile(r"\b(header|footer|masthead|banner|sidebar|side|aside|complementary|contentinfo|widget)\b"), -8.0),
    "advert": (re.compile(r"\b(ads?|adverts?|advertisement|sponsor\w*|promo\w*)\b"), -8.0),
    "notice": (re.compile(r"\b(cookies?|consent|notices?|alert|gdpr|popup|modal|newsletter|subscribe|signup|login)\b"), -8.0),
    "comments": (re.compile(r"\b(comments?|replies|reply|discussion|disqus|respond)\b"), -9.0),
    "around": (re.compile(r"\b(related|recommended|share|sharing|social|tags|author[-_]?bio)\b"), -8.0),
}
TEXTS = {"links": -1.5, "short": -0.2, "middle": 0.2, "long": 0.8, "sentence": 0.3}

FEATURES = [*TAGS, *NAMES, *TEXTS]
_NUMBER = {name: i for i, name in enumerate(FEATURES)}
PRIOR = np.array([*TAGS.values(), *(w for _, w in NAMES.values()), *TEXTS.values()])
#: Log-potentials of (parent, child), 0 not content and 1 content: a child follows its parent.
PAIRS = np.array([[1.0, -4.0], [-1.5, 1.0]])


@dataclass
class Tree:
    """The nodes of one or more pages, parents before children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    marks: list[tuple[int, ...]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, marks: tuple[int, ...], text: str | None = None) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.marks.append(marks)
        self.texts.append(text)
        return len(self.parent) - 1


def _element_marks(tag: str, attributes: str) -> tuple[int, ...]:
    marks = [_NUMBER[tag]] if tag in TAGS else []
    if "=" in attributes:
        found = ((name.lower(), "".join(value)) for name, *value in _ATTRIBUTE.findall(attributes))
        names = " ".join(v for n, v in found if n != "id" or tag not in TOPICS or _NO_TOPIC.fullmatch(v)).lower()
        if names:
            marks += [_NUMBER[n] for n, (pattern, _) in NAMES.items() if pattern.search(names)]
    return tuple(marks)


def _text_marks(text: str, linked: int) -> tuple[int, ...]:
    marks = [_NUMBER["short" if len(text) < 25 else "middle" if len(text) < 100 else "long"]]
    if 2 * linked > len(text):
        marks.append(_NUMBER["links"])
    if text[-1] in ".!?…":
        marks.append(_NUMBER["sentence"])
    return tuple(marks)


def parse(page: str, tree: Tree) -> None:
    """Add a page's elements and runs of text to the tree; inline elements are part of their run."""
    stack = [("", tree.add(-1, ()))]
    run: list[str] = []
    linked, in_link, at = 0, 0, 0
    unclosed: set[str] = set()  # elements that no end tag follows any more
    opened: Counter[str] = Counter()

    def parent() -> int:
        return stack[min(len(stack), DEEPEST) - 1][1]

    def flush() -> None:
        nonlocal linked
        if run:
            if text := " ".join(html.unescape("".join(run)).split()):
                tree.add(parent(), _text_marks(text, linked), text)
            run.clear()
        linked = 0

    def close(kinds: set[str], within: set[str]) -> None:
        if not any(opened[k] for k in kinds):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in kinds:
                flush()
                opened.subtract(name for name, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    end = len(page)
    while at < end:
        token = _TOKEN.search(page, at)
        piece = page[at : token.start() if token else end]
        if piece:
            run.append(piece)
            linked += len(piece) if in_link else 0
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in UNREAD:
            if not closing and not attributes.endswith("/"):
                stop = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                if stop and tag == "svg":
                    run += (f" {_TOKEN.sub('', text)} " for text in _DRAWN_TEXT.findall(page, at, stop.start()))
                if stop:
                    at = stop.end()
                elif tag in RAW_TEXT:
                    at = end
                else:
                    unclosed.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            continue
        if tag in VOID:
            run.append(" ")
            if tag == "hr":
                flush()
            continue
        if closing:
            close({tag}, set())
            continue
        if tag in _PARAGRAPH_ENDS:
            close({"p"}, {"table", "td", "th", "li", "blockquote", "div", "article", "section", "button"})
        if tag in ENDS:
            close(*ENDS[tag])
        flush()
        stack.append((tag, tree.add(parent(), _element_marks(tag, attributes))))
        opened[tag] += 1
    flush()


def _sum_exp(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[..., 0], x[..., 1])


class Beliefs:
    """Exact marginals of all nodes, by messages up and then down the trees."""

    def __init__(self, tree: Tree, weights: np.ndarray, pairs: np.ndarray) -> None:
        self.parent, depth = np.array(tree.parent, int), np.array(tree.depth, int)
        sizes = np.fromiter(map(len, tree.marks), int, len(depth))
        self.node = np.repeat(np.arange(len(depth)), sizes)
        self.mark = np.fromiter((m for marks in tree.marks for m in marks), int, int(sizes.sum()))
        own = np.zeros((len(depth), 2))
        own[:, 1] = np.bincount(self.node, weights[self.mark], len(depth))
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []
        up = np.zeros_like(own)  # what a node tells its parent
        inner = own.copy()  # its own marks and what its children say
        for nodes in reversed(levels[1:]):
            up[nodes] = _sum_exp(inner[nodes][:, None, :] + pairs)
            for state in (0, 1):
                inner[:, state] += np.bincount(self.parent[nodes], up[nodes, state], len(depth))
        whole = inner.copy()
        self.joint = np.zeros((len(depth), 2, 2))
        for nodes in levels[1:]:
            above = whole[self.parent[nodes]] - up[nodes]
            both = above[:, :, None] + pairs + inner[nodes][:, None, :]
            self.joint[nodes] = np.exp(both - _sum_exp(_sum_exp(both))[:, None, None])
            whole[nodes] = np.logaddexp(both[:, 0], both[:, 1])
        self.content = 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500)))


def labelled(tree: Tree) -> np.ndarray:
    """Which nodes are content, read off pages that mark their article.

    In such a page the article's element holds the text, without what is marked inside it
    as navigation, notice, advert, form, comment and the like.
    """
    against = {i for i, w in enumerate(PRIOR) if w <= -4}
    start = {_NUMBER["article"], _NUMBER["main"]}
    label = np.zeros(len(tree.parent), int)
    for i, (parent, marks) in enumerate(zip(tree.parent, tree.marks, strict=True)):
        inside = parent >= 0 and label[parent] or bool(start & set(marks))
        label[i] = bool(inside and not against & set(marks))
    return label


@dataclass
class Model:
    weights: np.ndarray
    pairs: np.ndarray


def train(pages: Sequence[str], steps: int = 60, rate: float = 0.5, decay: float = 0.02) -> Model:
    """Raise the likelihood of the labelled pages, starting from what the marks usually mean.

    The slope is the difference between how often marks and pairs go with content in the
    labels and how often the model expects them to. Without pages the start remains.
    """
    tree = Tree()
    for page in pages:
        parse(page, tree)
    weights, pairs = PRIOR.copy(), PAIRS.copy()
    if not tree.parent:
        return Model(weights, pairs)
    label, parent = labelled(tree), np.array(tree.parent)
    child = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[parent[child]], label[child]), 1)
    for _ in range(steps):
        now = Beliefs(tree, weights, pairs)
        usual = np.maximum(np.bincount(now.mark, minlength=len(FEATURES)), 1)
        slope = np.bincount(now.mark, (label - now.content)[now.node], len(FEATURES)) / usual
        weights += rate * (slope - decay * (weights - PRIOR))
        pairs += rate * ((seen - now.joint[child].sum(0)) / len(child) - decay * (pairs - PAIRS))
    return Model(weights, pairs)


def fit(df: DataFrame, html_col: str = "html", id_col: str = "page_id") -> Model:
    """A model trained on a bounded sample of the pages that mark their article."""
    page = F.col("page")
    pages = df.select(df[html_col].alias("page"), df[id_col].alias("id"))
    marked = pages.where(F.lower(page).rlike(r"<(article|main)[\s>]") & (F.length(page) <= SAMPLE_CHARS))
    # Only ids are ranked, so that no task sends more pages than the sample needs.
    chosen = marked.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PAGES)
    rows = marked.join(F.broadcast(chosen), "id").select("page").orderBy("page").limit(SAMPLE_PAGES).collect()
    return train([r["page"] for r in rows])


def main_text(df: DataFrame, model: Model, html_col: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page, its blocks parted by a blank line.

    Character references are decoded and white space inside a block becomes one space. A
    null or empty page, or one without content, gives an empty text. Broken markup is read
    as far as it goes. Each input row gives one row.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def work(pages: pa.Array) -> list[pa.Array]:
            tree, ends = Tree(), []
            for page in pages.to_pylist():
                parse(page, tree)
                ends.append(len(tree.parent))
            content = Beliefs(tree, model.weights, model.pairs).content >= 0.5
            found, start = [], 0
            for end in ends:
                blocks = (tree.texts[i] for i in (np.flatnonzero(content[start:end]) + start).tolist())
                found.append("\n\n".join(b for b in blocks if b is not None))
                start = end
            return [pa.array(found, pa.string())]

        return work

    return compute(df, make, "text string", keep, html_col)
