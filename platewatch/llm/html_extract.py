"""Main text of web pages by message passing over the element tree.

Every block element of a page is a node that is either content or not.  What
an element looks like (tag, class words, amount of text, share of link text)
speaks for or against content; potentials between parent and child say how
often content lies within content.  Sum-product messages, first upward and
then downward, give each node its exact marginal probability, and the text of
likely content nodes is kept.

The model is trained on labelled pages.  :func:`label_blocks` labels pages by
the meaning their authors gave to elements (``article``, ``nav``, ``aside`` ...).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.markup import tokens

# Pages used for training; more are sampled evenly by a hash of their id.
TRAINING_PAGES = 1_000

# Elements that don't start a block of their own.
INLINE_TAGS = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace
msqrt mstyle msub msubsup msup mtext munder munderover semantics""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose inside is never text of the page.
HIDDEN_TAGS = set("script style template noscript textarea select svg title iframe canvas annotation button".split())
# Those that may close themselves; in all others HTML ignores the slash.
SELF_CLOSING = {"svg", "annotation"}
# An opening tag closes open elements of these kinds first.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES |= {tag: {"p"} for tag in """address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6
header hr main nav ol pre section table ul""".split()}

MAIN_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "aside", "footer", "form", "head", "menu", "dialog", "fieldset", "header"}
OTHER_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer footer form header login menu modal nav navbar navigation newsletter notice notices pagination popup promo
promotion related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")


@dataclass
class Node:
    tag: str
    names: tuple[str, ...]
    parent: int
    length: int = 0
    linked: int = 0
    below: int = 0
    below_linked: int = 0


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("#page", (), -1)])
    # Runs of text in page order: the node that holds them, and the text.
    runs: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Block elements and their text.  Broken markup is read leniently; unclosed elements end with their parent."""
    page, stack, links, run, hidden = Page(), [0], 0, [], None
    opened: Counter[str] = Counter()

    def close_run() -> None:
        text = SPACE.sub(" ", "".join(run)).strip()
        if text:
            page.runs.append((stack[-1], text))
            page.nodes[stack[-1]].length += len(text)
        run.clear()

    def close_last() -> str:
        tag = page.nodes[stack.pop()].tag
        opened[tag] -= 1
        return tag

    for kind, tag, attributes in tokens(source):
        if hidden:
            hidden = None if kind == "end" and tag == hidden else hidden
        elif kind == "text":
            run.append(tag)
            if links:
                page.nodes[stack[-1]].linked += len(tag)
        elif kind in ("raw", "other"):
            continue
        elif tag in HIDDEN_TAGS:
            hidden = tag if kind == "start" or kind == "empty" and tag not in SELF_CLOSING else None
        elif tag in INLINE_TAGS:
            links = max(0, links + (-1 if kind == "end" else 1)) if tag == "a" else links
            if tag == "br":
                run.append(" ")
        elif kind == "end":
            close_run()
            if opened[tag]:
                links = 0
                while close_last() != tag:
                    pass
        else:
            close_run()
            while page.nodes[stack[-1]].tag in CLOSES.get(tag, ()):
                close_last()
            if tag not in VOID_TAGS:
                names = re.findall(r"[a-z]+", " ".join("".join(m) for m in NAMES.findall(attributes)).lower())
                page.nodes.append(Node(tag, tuple(names), stack[-1]))
                stack.append(len(page.nodes) - 1)
                opened[tag] += 1
    close_run()
    for node in reversed(page.nodes):
        node.below += node.length
        node.below_linked += node.linked
        if node.parent >= 0:
            page.nodes[node.parent].below += node.below
            page.nodes[node.parent].below_linked += node.below_linked
    return page


def features(node: Node) -> list[str]:
    size = node.below.bit_length()
    return ["any", f"tag {node.tag}", f"size {size}", f"own {node.length.bit_length()}",
            f"links {round(4 * node.below_linked / max(1, node.below))}", *(f"name {name}" for name in set(node.names))]


def label_blocks(page: Page) -> list[bool] | None:
    """Which nodes are content by what their elements mean; None if the page names no main part.

    Content lies in an ``article`` or ``main`` element, outside elements that
    by tag or name are menus, notices, adverts, forms or comments.
    """
    labels, named = [], False
    for node in page.nodes:
        other = node.tag in OTHER_TAGS or not OTHER_WORDS.isdisjoint(node.names)
        main = node.tag in MAIN_TAGS and not other
        named |= main
        labels.append((2 if other else 1 if main else 0) if node.parent < 0 or labels[node.parent] == 0
                      else 2 if other else labels[node.parent])
    return [label == 1 for label in labels] if named else None


@dataclass(frozen=True)
class ContentModel:
    """Log-odds of features, and log potentials by the states of parent and child."""

    weights: dict[str, float]
    root: tuple[float, float]
    edge: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each node to be content, by one pass of messages up and one down."""
        nodes, weights, edge = page.nodes, self.weights, self.edge
        up = []
        for node in nodes:
            up.append([0.0, max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in features(node))))])
        messages = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            no, yes = up[i]
            messages[i] = (log_sum(edge[0][0] + no, edge[0][1] + yes), log_sum(edge[1][0] + no, edge[1][1] + yes))
            parent = up[nodes[i].parent]
            parent[0] += messages[i][0]
            parent[1] += messages[i][1]
        belief = [[up[0][0] + self.root[0], up[0][1] + self.root[1]]]
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent]
            no, yes = above[0] - messages[i][0], above[1] - messages[i][1]
            belief.append([up[i][0] + log_sum(no + edge[0][0], yes + edge[1][0]),
                           up[i][1] + log_sum(no + edge[0][1], yes + edge[1][1])])
        return [1 / (1 + math.exp(min(700.0, max(-700.0, no - yes)))) for no, yes in belief]


def log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def fit(pages: list[tuple[Page, list[bool]]], steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> ContentModel:
    """Edge potentials from counts; feature weights by logistic regression against the overall share of content."""
    counts, index, rows, columns, labels = np.ones((2, 2)), {}, [], [], []
    for page, content in pages:
        for node, label in zip(page.nodes, content):
            if node.parent >= 0:
                counts[int(content[node.parent]), int(label)] += 1
            found = [index.setdefault(name, len(index)) for name in features(node)]
            rows += [len(labels)] * len(found)
            columns += found
            labels.append(label)
    y, theta = np.array(labels, float), np.zeros(len(index))
    first, second = np.zeros(len(index)), np.zeros(len(index))
    share = (y.sum() + 1) / (len(y) + 2)
    prior = math.log(share / (1 - share))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[columns], minlength=len(y)) + prior if len(y) else y
        error = (1 / (1 + np.exp(-margin)) - y) / max(1, len(y))
        slope = np.bincount(columns, error[rows], minlength=len(index)) + penalty * theta if len(y) else theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    edge = np.log(counts / counts.sum(axis=1, keepdims=True))
    return ContentModel({name: float(theta[i]) for name, i in index.items()},
                        (math.log(1 - share), math.log(share)), tuple(map(tuple, edge.tolist())))


def train(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> ContentModel:
    """Fit on pages whose elements name a main part, from a sample of at most ``training_pages``."""
    picked = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages)
    labelled = []
    for row in pages.select("page_id", "html").join(F.broadcast(picked), "page_id").toLocalIterator():
        page = read_page(row["html"] or "")
        content = label_blocks(page)
        if content:
            labelled.append((page, content))
    return fit(labelled)


def extract_text(source: str, model: ContentModel) -> str:
    page = read_page(source)
    content = model.marginals(page)
    return "\n".join(text for node, text in page.runs if content[node] >= 0.5)


def main_text(source: Column, model: ContentModel) -> Column:
    """Main text of an HTML column: blocks joined by line breaks; empty for NULL or pages without content."""

    def extract(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in arrays:
            yield pa.array((extract_text(x or "", model) for x in column.to_pylist()), pa.string())

    extract.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string")(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, by a model trained on a sample of the same pages.

    Repeated rows stay repeated; columns named like a result are replaced.
    """
    return pages.withColumn("text", main_text(F.col("html"), train(pages))).withColumn("n_chars", F.length("text").cast("long"))
