"""Extracting the main text of web pages.

The blocks of a page and the pieces of text in them form a tree.  Each node is
content or not; how likely, depends on the node itself (its tag, the words in
its class and id, how much text and how many links it has) and on its parent.
Messages passed from the leaves to the root and back give every node's
probability, summed over all ways to label the rest of the page.

The weights are learned from pages that mark their article themselves.  Half of
them are read as if they had no such mark, so that the other signs count too.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from at most.
SAMPLE_PAGES = 400

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text stands by itself; text of all others belongs to the block around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav noscript ol optgroup option p pre "
    "section select summary svg table tbody td template tfoot th thead tr ul video audio object".split()
)
#: Elements whose content is no markup and never text of the page.
RAW = frozenset("script style textarea title iframe xmp noframes noembed".split())
ARTICLE = frozenset(("article", "main"))
#: Start tags that end an open element of the same group.
CLOSES = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option", "optgroup")) for t in g}

ASIDE_TAGS = frozenset("nav footer aside form head button select noscript template svg dialog menu object video audio".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup privacy promo promoted "
    "promotion recommended related reply replies search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget "
    "contentinfo complementary alert".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story text body".split())

#: Weights before any page is seen, by sign of a node or by (parent, node) labels;
#: of labels without a weight here the node's is 0.
PRIOR = {"aside tag": -6.0, "aside word": -6.0, "in aside": -6.0, "article tag": 4.0, "article word": 2.0, "page header": -4.0, "long": 1.0, "links": -2.0, "any": -0.5, (1, 1): 3.0, (0, 1): -1.0}


@dataclass
class Node:
    parent: int
    tag: str = ""
    signs: list[str] = field(default_factory=list)
    text: str = ""
    article: bool = False  # in a marked article
    aside: bool = False  # in something that is no part of one


def parse(page: str) -> list[Node]:
    """The page's blocks and, as their leaves, its pieces of text, in page order."""
    nodes = [Node(-1, "html", ["any"])]
    open_blocks, run, links, in_link, at = [0], [], 0, False, 0
    n_open = Counter()  # open blocks by tag

    def end_run() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            above = nodes[open_blocks[-1]]
            size = "long" if len(text) > 80 else "short" if len(text) < 25 else "medium"
            signs = ["any", size, "in " + above.tag, *["links"] * (2 * links > len(text)), *["in aside"] * above.aside]
            nodes.append(Node(open_blocks[-1], "", signs, text, above.article, above.aside))
        run.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        run.append(text)
        links += len(text) * in_link

    while found := _TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            run.append(" ")
        elif tag == "hr":
            end_run()
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            end_run()
            if closing:
                while n_open[tag]:
                    ended = nodes[open_blocks.pop()].tag
                    n_open[ended] -= 1
                    if ended == tag:
                        break
                continue
            if nodes[open_blocks[-1]].tag == "p" or tag in CLOSES and CLOSES.get(nodes[open_blocks[-1]].tag) == CLOSES[tag]:
                n_open[nodes[open_blocks.pop()].tag] -= 1
            above = nodes[open_blocks[-1]]
            words = {w.lower() for m in _NAMES.finditer(found[3] or "") for w in _NAME_WORD.findall(m[1] or m[2] or m[3] or "")}
            signs = ["any", "tag " + tag, *(["word " + w for w in sorted(words)])]
            signs += ["aside tag"] * (tag in ASIDE_TAGS) + ["aside word"] * bool(words & ASIDE_WORDS)
            signs += ["page header"] * (tag == "header" and not above.article)
            aside = len(signs) > 2 + len(words)
            signs += ["in aside"] * above.aside + ["article tag"] * (tag in ARTICLE) + ["article word"] * bool(words & ARTICLE_WORDS and not aside)
            nodes.append(Node(open_blocks[-1], tag, signs, "", above.article or tag in ARTICLE, above.aside or aside))
            open_blocks.append(len(nodes) - 1)
            n_open[tag] += 1
    add(page[at:])
    end_run()
    return nodes


def _log_odds(one: float, zero: float, odds: float, one_if: float, zero_if: float) -> float:
    """log of (one_if * odds + one) / (zero_if * odds + zero)."""
    return math.log((one_if * odds + one) / (zero_if * odds + zero))


def _exp(x: float) -> float:
    return math.exp(max(-30.0, min(30.0, x)))


def beliefs(nodes: list[Node], weights: dict) -> tuple[list[float], list[float], list[float]]:
    """Log odds of each node being content; also without its parent's message, and
    the parent's without this node's."""
    both, above, below = _exp(weights[1, 1]), 1.0, _exp(weights[0, 1])
    known = weights.get
    scores = [sum([known(s, 0.0) for s in node.signs]) for node in nodes]
    up = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = _log_odds(above, 1.0, _exp(scores[i]), both, below)
        scores[nodes[i].parent] += up[i]
    total, rest = scores[:], [0.0] * len(nodes)
    for i in range(1, len(nodes)):
        rest[i] = total[nodes[i].parent] - up[i]
        total[i] += _log_odds(below, 1.0, _exp(rest[i]), both, above)
    return total, scores, rest


def learn(pages: list[str], rounds: int = 4, rate: float = 0.3, pull: float = 0.01, seed: int = 3) -> dict:
    """Weights that make the marked articles of ``pages`` likely, pulled towards the
    priors, which they are if no page marks its article."""
    weights, rng = dict(PRIOR), random.Random(seed)
    trees = [nodes for nodes in map(parse, pages) if any(n.article for n in nodes)]
    for step in range(rounds * len(trees)):
        nodes = trees[step % len(trees)]
        if rng.random() < 0.5:
            hidden = {"article tag", "tag article", "tag main"}
            nodes = [Node(n.parent, n.tag, [s for s in n.signs if s not in hidden], n.text, n.article, n.aside) for n in nodes]
        total, scores, rest = beliefs(nodes, weights)
        slopes: dict = {}
        truth = [n.article and not n.aside for n in nodes]
        for i, node in enumerate(nodes):
            miss = truth[i] - 1 / (1 + _exp(-total[i]))
            for sign in node.signs:
                slopes[sign] = slopes.get(sign, 0.0) + miss
            if i:
                joint = {(p, c): _exp(p * rest[i] + c * scores[i] + weights.get((p, c), 0.0)) for p in (0, 1) for c in (0, 1)}
                for pair in ((1, 1), (0, 1)):
                    slopes[pair] = slopes.get(pair, 0.0) + ((truth[node.parent], truth[i]) == pair) - joint[pair] / sum(joint.values())
        for k, slope in slopes.items():
            now = weights.get(k, 0.0)
            weights[k] = now + rate * (slope / len(nodes) - pull * (now - PRIOR.get(k, 0.0)))
    return weights


def main_text(page: str | None, weights: dict) -> str:
    """The texts that are more likely content than not, a line each."""
    nodes = parse(page or "")
    total = beliefs(nodes, weights)[0]
    return "\n".join(node.text for node, odds in zip(nodes, total) if node.text and odds > 0)


def sample_pages(pages: DataFrame, page: str) -> list[str]:
    """Up to SAMPLE_PAGES different pages that mark their article: those with the least hashes."""
    marked = pages.where(F.col(page).rlike(r"(?i)<(article|main)\b")).select(F.col(page).alias("page"), F.xxhash64(page).alias("hash"))
    least = marked.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    return [row.page for row in marked.where(F.col("hash") <= F.lit(least)).distinct().orderBy("hash").collect()]


def extract_text(page: Column, weights: dict) -> Column:
    """The main text of each whole page; empty if there is none or the page is null."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extracted(page)
