"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is either part of the article or not.
A node's potential comes from its element and class names, its length, its share
of link text and its sentences; parent and child are tied by a potential for each
pair of states.  Messages are passed up to the root and down again (sum-product), which
gives each element's exact probability given the whole page.  The weights are
trained on labelled pages by gradient ascent on the likelihood.

Text of elements that are more likely article than not is kept, in blocks: an
element that is not inline, or a line break, ends a block.

Defined cases: a null or empty page, or one without article, has an empty text;
text directly in the page or its body forms elements of its own, up to the next
block; unclosed elements end with their parent, and an unclosed tag with the page.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import arrow_text as at
from kirana.llm.labelled_pages import NAMELESS, OTHER_PARTS, labelled_pages

#: A comment, a tag with its name and attributes, or a declaration.  Quotes count after an equals sign.  What is not closed
#: ends with the page, so that no part of a page is read twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)
                     |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
                     |<[!?][^>]*+(?:>|\Z)""", re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
LABEL = re.compile(r'data-main="(\d)"')
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is not text of the page.
UNREAD = frozenset("head noscript object script style svg template textarea title".split())
#: Elements that can stand in a head, which any other one ends.
IN_HEAD = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
#: Attributes of an element that ends with its own tag; a slash in an unquoted value does not count.
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*\Z""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The element that text directly in one of these is put into.
LOOSE, HOLDERS = "text", frozenset("root html body".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup text time tt u var wbr".split())
#: Elements that a new one of the same group closes, up to the nearest of the listed parents.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Parents that keep a paragraph open inside them from being closed by a block outside.
SCOPES = frozenset("article aside blockquote body button div footer form header html li main nav section table td th".split())
#: Characters that end or divide sentences.
SENTENCE_MARKS = ".,!?;。，、！？؟،।"
FEATURES, EPOCHS, RATE, DECAY = 1 << 15, 250, 6.0, 0.0005
#: Kind of page part that a word in a class name tells of.
KINDS = {word: kind for kind, (_, words) in OTHER_PARTS.items() for word in words if word}


def _slot(name: str) -> int:
    return 32 + zlib.crc32(name.encode()) % (FEATURES - 32)


@lru_cache(maxsize=50_000)
def _named(tag: str, attributes: str, inside: bool) -> tuple[tuple[int, ...], bool]:
    """Features of an element's name and of the words in its class, id and role, and whether it is foreign to the article by them.

    ``inside`` tells whether an element around it is.
    """
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""
    words = {w.lower() for w in WORDS.findall(names)}
    kinds = sorted({KINDS[w] for w in words if w in KINDS})
    return ((_slot(f"<{tag}"), _slot(f"{'in' if inside else 'out'}<{tag}"), 30 + inside,
             *(_slot(w) for w in sorted(words)), *(_slot(f"@{kind}") for kind in kinds)),
            inside or tag not in HOLDERS and (bool(kinds) or tag in NAMELESS))


def _unread_end(html: str, position: int, tag: str, attributes: str) -> int:
    """Where the content ends that an unread element has from ``position`` on."""
    if SELF_CLOSED.search(attributes):
        return position
    if tag != "head":
        end = re.compile(f"</{re.escape(tag)}\\s*>", re.IGNORECASE).search(html, position)
        return end.end() if end else len(html)
    while found := TAG.search(html, position):
        inner = (found[2] or "").lower()
        if html[position:found.start()].strip() or inner not in IN_HEAD and inner and not found[1]:
            return position
        position = found.end()
        if found[1] and inner == "head":
            return position
        if inner in UNREAD and inner != "head" and not found[1]:
            position = _unread_end(html, position, inner, found[3])
    return position


class Forest:
    """Elements of several pages as one forest, in page order."""

    def __init__(self) -> None:
        self.parent, self.depth, self.last, self.named, self.labels = [], [], [], [], []
        self.own, self.linked, self.marks, self.in_link, self.foreign = [], [], [], [], []
        self.texts: list[tuple[int, int, str]] = []
        self.pages = [0]
        self.open: Counter[str] = Counter()

    def _open(self, stack: list[tuple[str, int]], tag: str, attributes: str) -> None:
        parent = stack[-1][1] if stack else -1
        stack.append((tag, len(self.parent)))
        self.open[tag] += 1
        self.parent.append(parent)
        self.depth.append(len(stack) - 1)
        self.last.append(0)
        named, foreign = _named(tag, attributes, parent >= 0 and self.foreign[parent])
        self.named.append(named)
        self.foreign.append(foreign)
        self.own.append(0)
        self.linked.append(0)
        self.marks.append(0)
        self.in_link.append(tag == "a" or parent >= 0 and self.in_link[parent])
        if "data-main" in attributes and (label := LABEL.search(attributes)):
            self.labels.append(int(label[1]))
        else:
            self.labels.append(self.labels[parent] if parent >= 0 else 0)

    def _close(self, stack: list[tuple[str, int]], keep: int) -> None:
        while len(stack) > keep:
            tag, node = stack.pop()
            self.open[tag] -= 1
            self.last[node] = len(self.parent)

    def add(self, html: str) -> None:
        """Parse one page.  A comment at its start may hold the label of the page itself."""
        stack: list[tuple[str, int]] = []
        self._open(stack, "root", html[:20] if html.startswith("<!--data-main") else "")
        position, block, size = 0, 0, len(html)
        while position < size:
            found = TAG.search(html, position)
            start = found.start() if found else size
            if start > position and not (text := html[position:start]).isspace():
                if stack[-1][0] in HOLDERS:
                    self._open(stack, LOOSE, "")
                node = stack[-1][1]
                self.texts.append((node, block, text))
                self.own[node] += len(text)
                self.marks[node] += sum(map(text.count, SENTENCE_MARKS))
                if self.in_link[node]:
                    self.linked[node] += len(text)
            if not found:
                break
            position = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            block += tag not in INLINE
            if found[1]:
                for i in range(len(stack) - 1, 0, -1) if self.open[tag] else ():
                    if stack[i][0] == tag:
                        self._close(stack, i)
                        break
                    if tag in INLINE and stack[i][0] in SCOPES:
                        break
                continue
            if tag in UNREAD:
                position = _unread_end(html, position, tag, found[3])
                continue
            if tag in VOID:
                continue
            if tag not in INLINE and stack[-1][0] == LOOSE:
                self._close(stack, len(stack) - 1)
            elif tag in INLINE and tag != LOOSE and stack[-1][0] in HOLDERS:
                self._open(stack, LOOSE, "")
            closes, within = CLOSES.get(tag, ({"p"}, SCOPES)) if tag not in INLINE else ((), ())
            for i in range(len(stack) - 1, 0, -1) if any(self.open[c] for c in closes) else ():
                if stack[i][0] in closes:
                    self._close(stack, i)
                    break
                if stack[i][0] in within:
                    break
            self._open(stack, tag, found[3])
        self._close(stack, 0)
        self.pages.append(len(self.texts))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (node, feature) of all features that hold."""
        n = len(self.parent)
        sums = np.zeros((3, n + 1))
        np.cumsum([self.own, self.linked, self.marks], axis=1, out=sums[:, 1:])
        text, linked, marks = sums[:, self.last] - sums[:, :n]
        length = np.minimum(11, np.log2(text + 1)).astype(int)
        links = 12 + np.ceil(4 * linked / np.maximum(text, 1)).astype(int)
        sentences = 21 + np.minimum(4, np.log2(marks + 1)).astype(int)
        counts = [len(f) for f in self.named]
        named = np.fromiter((x for f in self.named for x in f), np.int64, sum(counts))
        nodes = np.arange(n)
        return (np.concatenate([nodes, nodes, nodes, nodes, np.repeat(nodes, counts)]),
                np.concatenate([length, links, sentences, np.full(n, 20), named]))


def marginals(own: np.ndarray, pair: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each node's two states, and of each pair of parent's and node's state."""
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    below, up = own.copy(), np.zeros_like(own)
    for nodes in reversed(levels[1:]):
        up[nodes] = np.logaddexp(pair[:, 0] + below[nodes, :1], pair[:, 1] + below[nodes, 1:])
        np.add.at(below, parent[nodes], up[nodes])
    belief, both = below, np.zeros((len(own), 2, 2))
    belief[levels[0]] -= np.logaddexp.reduce(belief[levels[0]], axis=1, keepdims=True)
    for nodes in levels[1:]:
        both[nodes] = (belief[parent[nodes]] - up[nodes])[:, :, None] + pair + below[nodes][:, None, :]
        belief[nodes] = np.logaddexp(both[nodes, 0], both[nodes, 1])
    return belief, both


class ArticleModel:
    """Weights of the node features and of the pairs of parent's and child's state."""

    def __init__(self, pages: list[str]) -> None:
        forest = Forest()
        for page in pages:
            forest.add(page)
        node, feature = forest.features()
        parent, depth, truth = np.array(forest.parent), np.array(forest.depth), np.array(forest.labels)
        child = np.flatnonzero(parent >= 0)
        seen = np.bincount(feature, truth[node], FEATURES)
        pairs = np.bincount(2 * truth[parent[child]] + truth[child], minlength=4).reshape(2, 2)
        often = np.bincount(feature, minlength=FEATURES)
        self.weights, self.pair = np.zeros(FEATURES), np.zeros((2, 2))
        for _ in range(EPOCHS):
            belief, both = marginals(self._own(node, feature, len(parent)), self.pair, parent, depth)
            gap = seen - np.bincount(feature, np.exp(belief[node, 1]), FEATURES)
            self.weights += RATE * (gap / (often + 20) - DECAY * self.weights)
            self.pair += RATE * (pairs - np.exp(both[child]).sum(0)) / len(child)

    def _own(self, node: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(node, self.weights[feature], n)
        return own

    def extract(self, pages: list[str | None]) -> list[str]:
        """The article text of each page."""
        forest = Forest()
        for page in pages:
            forest.add(page or "")
        belief, _ = marginals(self._own(*forest.features(), len(forest.parent)), self.pair, np.array(forest.parent), np.array(forest.depth))
        main, out = (belief[:, 1] > belief[:, 0]).tolist(), []
        for first, last in zip(forest.pages, forest.pages[1:]):
            blocks: dict[int, list[str]] = {}
            for node, block, text in forest.texts[first:last]:
                if main[node]:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
            out.append("\n".join(line for line in lines if line))
        return out


def train_article_model(pages: list[str] | None = None) -> ArticleModel:
    """Train on pages whose elements carry ``data-main`` labels (by default the built-in ones)."""
    return ArticleModel(labelled_pages() if pages is None else pages)


def extract_text(model: ArticleModel, html: Column) -> Column:
    """Main text of each whole page."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        parts = at.slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=1 << 20)
        return pa.array([text for part in parts for text in model.extract(part.column("text").to_pylist())], pa.string())

    return extract(html)


def extract_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return (pages.select("page_id", "url", extract_text(train_article_model(), F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
