"""Main text of web pages, by a graphical model over the page's element tree.

Every block element and every run of text in it is a node that is either content
or not. A node's own traits pull it one way; potentials between parent and child
make neighbours agree as far as they did in labelled pages. Messages passed up
the tree and back down give each node's exact marginal probability.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never shown on the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "textarea", "select", "object"}
RAW = {"script", "style", "textarea", "title"}
# Elements that can stand in a head; any other one, or text, begins the body even where </head> is left out.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements that stand within a line of text; all others begin a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening tag ends an open element of these kinds, unless one of the scope elements stands between.
ENDS = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
TAGS = ("p", "li", "td", "pre", "blockquote", "div", "section", "article", "main", "body", "nav", "header", "footer", "aside",
        "form", "button", "ul", "table", "figure")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id and role that name a part of the page.
AWAY = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|header|footer|masthead|contentinfo|side-?bar|aside|"
    r"cookie\w*|consent|notice|alert|popup|modal|breadcrumbs?|share|social|related|recommended|newsletter|subscribe|signup|login|"
    r"search|comments?|commentlist|respond|discussion|replies|disqus|pagination|toolbar|widget)(?=$|[\W_])", re.I)
TOWARD = re.compile(r"(?:^|[\W_])(?:article\w*|content|main|post|entry|story|text|body)(?=$|[\W_])", re.I)
# What isn't text: comments, declarations, end tags without a name, and the beginning of a tag.
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|</(?![a-zA-Z])[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
# A quote opens a value only after an equals sign, and only if it is closed again.
ATTRIBUTE = r"(=?[^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+"
ATTRIBUTES = re.compile(rf"(?:[\s/]++|{ATTRIBUTE}|=)*+")
ATTRIBUTE = re.compile(ATTRIBUTE)
SPACE = re.compile(r"\s+")
# Attributes that name a part of the page, and those that label training pages.
NAMES = {"class", "id", "role"}
LABELS = {"data-main": True, "data-rest": False}


@dataclass(slots=True)
class Node:
    """A block element, or (without a tag) a run of text directly in one.

    ``main`` is the label of a training page's element; without one it has its parent's.
    """

    tag: str
    parent: int
    names: str = ""
    main: bool | None = None
    text: list[str] = field(default_factory=list)
    linked: int = 0


class OpenElements:
    """The elements that are open at a place of the page, found by tag without a search."""

    def __init__(self) -> None:
        self.tags: list[str] = ["html"]
        self.nodes: list[int] = [0]
        self.blocks: list[int] = [0]
        self.places: dict[str, list[int]] = {}

    def push(self, tag: str, node: int) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        if tag not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)
        self.nodes.append(node)

    def pop(self) -> str:
        tag = self.tags.pop()
        self.nodes.pop()
        self.places[tag].pop()
        if tag not in INLINE:
            self.blocks.pop()
        return tag

    def last(self, *tags: str) -> int:
        """Depth of the innermost open element of these kinds, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)


def parse(page: str) -> list[Node]:
    """The page's block elements and text runs, parents first and in page order.

    Markup needn't be well formed: a missing end tag is supplied where the next
    tag implies it, and an end tag without a start is ignored. A tag that the
    page's end cuts off is no text. The time is linear in the page's length.
    """
    nodes = [Node("html", -1)]
    stack = OpenElements()
    hidden = links = 0
    run = -1

    def add_text(raw: str) -> None:
        nonlocal run
        if hidden and stack.tags[-1] == "head" and raw.strip():
            close(len(stack.tags) - 1)
        if hidden or not raw:
            return
        if run < 0:
            if not raw.strip():
                return
            run = len(nodes)
            nodes.append(Node("", stack.nodes[-1]))
        nodes[run].text.append(raw)
        nodes[run].linked += len(raw) if links else 0

    def close(depth: int) -> None:
        nonlocal hidden, links, run
        while len(stack.tags) > depth:
            tag = stack.pop()
            hidden -= tag in HIDDEN
            links -= tag == "a"
            if tag not in INLINE:
                run = -1

    at = 0
    while (m := MARKUP.search(page, at)) is not None:
        add_text(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        attributes = ATTRIBUTES.match(page, at)[0]
        at += len(attributes) + 1
        if at > len(page):
            break
        tag = m[2].lower()
        if m[1]:
            depth = stack.last(tag)
            if depth and not (tag in INLINE and depth < stack.blocks[-1]):
                close(depth)
            elif tag not in INLINE:
                run = -1
            continue
        if hidden and tag not in HEAD and (tag == "body" or stack.tags[-1] == "head"):
            close(stack.places["head"][0] if stack.last("head") else len(stack.tags))
        if tag == "br":
            add_text(" ")
        if tag in VOID:
            run = run if tag in INLINE else -1
            continue
        if tag == "html":
            continue
        if tag not in INLINE:
            run = -1
            block = stack.blocks[-1]
            if stack.tags[block] == "p" or stack.tags[block] in HEADINGS and tag in HEADINGS:
                close(block)
            if tag in ENDS:
                ended, scope = ENDS[tag]
                if (depth := stack.last(*ended)) > stack.last(*scope):
                    close(depth)
        place = stack.nodes[-1]
        if tag not in INLINE and not hidden:
            found = ATTRIBUTE.findall(attributes)
            names = " ".join(a or b or c for name, a, b, c in found if name.lower() in NAMES)
            labels = [LABELS[name] for name, *_ in found if name in LABELS]
            nodes.append(Node(tag, place, names, labels[0] if labels else None))
            place = len(nodes) - 1
        stack.push(tag, place)
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    add_text(page[at:])
    for n in nodes:
        if n.text:
            n.text = [SPACE.sub(" ", html.unescape("".join(n.text))).strip()]
    return nodes


def labels_of(nodes: list[Node]) -> np.ndarray:
    """1 for each node of a training page that is content, 0 for the others."""
    label = np.zeros(len(nodes), dtype=int)
    for k, n in enumerate(nodes):
        label[k] = n.main if n.main is not None else n.parent >= 0 and label[n.parent]
    return label


TRAITS = len(TAGS) + 10


def traits(nodes: list[Node]) -> np.ndarray:
    """One row of traits per node: its tag, what its names say, and for text its length, links and sentences.

    Its share of all the page's text counts as well: what stands alone on a page is its content.
    """
    out = np.zeros((len(nodes), TRAITS))
    k = len(TAGS)
    size = [len(n.text[0]) if n.text else 0 for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        size[nodes[i].parent] += size[i]
    out[:, k + 9] = np.array(size) / max(size[0], 1)
    for row, n in zip(out, nodes):
        row[k] = 1.0
        if n.text:
            text = n.text[0]
            row[k + 1] = 1.0
            row[k + 2] = min(len(text), 400) / 400
            row[k + 3] = n.linked / max(len(text), n.linked, 1)
            row[k + 4] = text.endswith((".", "!", "?", "。"))
            continue
        if n.tag in TAGS:
            row[TAGS.index(n.tag)] = 1.0
        row[k + 5] = n.tag in HEADINGS
        if n.names:
            row[k + 6] = AWAY.search(n.names) is not None
            row[k + 7] = TOWARD.search(n.names) is not None and not row[k + 6]
        row[k + 8] = n.parent == 0
    return out


@dataclass
class TreeModel:
    """Weights of the traits towards content, and potentials ``[kind, parent, child]`` in log scale.

    The kind tells text runs (1) from elements (0).
    """

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, nodes: list[Node], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and each edge's joint probabilities (zeros for the root)."""
        score = (rows @ self.weights).tolist()
        potential = np.exp(self.edges).tolist()
        n = len(nodes)
        up = [[1.0, 1.0] for _ in range(n)]  # what a node's children say about it
        sent = [[1.0, 1.0] for _ in range(n)]  # what a node says to its parent
        own = [[1 / (1 + np.exp(min(s, 50.0))), 1 / (1 + np.exp(-max(s, -50.0)))] for s in score]
        for k in range(n - 1, 0, -1):
            e, b = potential[nodes[k].text != []], [own[k][0] * up[k][0], own[k][1] * up[k][1]]
            m0, m1 = e[0][0] * b[0] + e[0][1] * b[1], e[1][0] * b[0] + e[1][1] * b[1]
            sent[k] = [m0 / (m0 + m1), m1 / (m0 + m1)]
            u = up[nodes[k].parent]
            u0, u1 = u[0] * sent[k][0], u[1] * sent[k][1]
            up[nodes[k].parent] = [u0 / (u0 + u1), u1 / (u0 + u1)]
        belief = [[own[0][0] * up[0][0], own[0][1] * up[0][1]]] + [[0.0, 0.0]] * (n - 1)
        joint = np.zeros((n, 2, 2))
        for k in range(1, n):
            e, parent = potential[nodes[k].text != []], belief[nodes[k].parent]
            rest = [parent[0] / max(sent[k][0], 1e-300), parent[1] / max(sent[k][1], 1e-300)]
            b = [own[k][0] * up[k][0], own[k][1] * up[k][1]]
            pair = [[rest[i] * e[i][j] * b[j] for j in (0, 1)] for i in (0, 1)]
            z = sum(pair[0]) + sum(pair[1])
            joint[k] = [[x / z for x in r] for r in pair]
            belief[k] = [(pair[0][0] + pair[1][0]) / z, (pair[0][1] + pair[1][1]) / z]
        content = np.array([b[1] / (b[0] + b[1]) for b in belief])
        return content, joint


def labelled_pages(copies: int = 3, seed: int = 7) -> list[str]:
    """Training pages: the package's labelled layouts, filled with made-up text of varying length.

    In the layouts ``data-main`` marks the element that holds the main text,
    ``data-rest`` a part of it that doesn't belong there, and S, M, L and T stand
    for a short, middling or long text and a title.
    """
    rng = random.Random(seed)
    lengths = {"S": (1, 4), "M": (6, 25), "L": (30, 120), "T": (2, 9)}

    def fill(m: re.Match) -> str:
        words = ["".join(rng.choices("aeiourstnlm", k=rng.randint(2, 9))) for _ in range(rng.randint(*lengths[m[0]]))]
        end = rng.choice((".", ".", ".", "!", "")) if m[0] in "ML" or rng.random() < 0.3 else ""
        return " ".join(words).capitalize() + end

    layouts = re.findall(r"<page>(.*?)</page>", files(__package__).joinpath("labelled_pages.html").read_text("utf-8"), re.S)
    return [re.sub(r"(?<=[>])[SMLT](?=[<])", fill, layout) for layout in layouts for _ in range(copies)]


def train(pages: list[str], steps: int = 250, rate: float = 0.15, penalty: float = 0.002) -> TreeModel:
    """Fit weights and potentials to labelled pages by following the gradient of their likelihood (Adam)."""
    data = []
    for page in pages:
        nodes = parse(page)
        label = labels_of(nodes)
        kinds = np.array([bool(n.text) for n in nodes], dtype=int)
        data.append((nodes, traits(nodes), label, kinds))
    model = TreeModel(np.zeros(TRAITS), np.zeros((2, 2, 2)))
    first, second = np.zeros(TRAITS + 8), np.zeros(TRAITS + 8)
    for step in range(1, steps + 1):
        slope_w, slope_e = -penalty * model.weights * len(data), -penalty * model.edges * len(data)
        for nodes, rows, label, kinds in data:
            content, joint = model.marginals(nodes, rows)
            slope_w = slope_w + rows.T @ (label - content)
            parents = np.array([n.parent for n in nodes[1:]], dtype=int)
            seen = np.zeros((len(nodes), 2, 2))
            seen[np.arange(1, len(nodes)), label[parents], label[1:]] = 1
            for kind in (0, 1):
                slope_e[kind] += (seen - joint)[kinds == kind].sum(axis=0)
        slope = np.concatenate([slope_w, slope_e.ravel()]) / len(data)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model = TreeModel(model.weights + move[:TRAITS], model.edges + move[TRAITS:].reshape(2, 2, 2))
    return model


def main_text(model: TreeModel, page: str, threshold: float = 0.5) -> str:
    """Text runs that are content with at least ``threshold`` probability, one per line."""
    nodes = parse(page)
    content, _ = model.marginals(nodes, traits(nodes))
    return "\n".join(n.text[0] for n, p in zip(nodes, content) if n.text and n.text[0] and p >= threshold)


def extract_text(html_column: Column, threshold: float = 0.5, training_pages: list[str] | None = None) -> Column:
    """A string column with the main text of an HTML column.

    Blocks are joined by a line end, white space inside a block is one space,
    and character references are decoded. A null or empty page, and one without
    content, give an empty text. The model is trained first, on
    ``training_pages`` (labelled with ``data-main`` and ``data-rest``) or the package's own.
    """
    model = train(training_pages or labelled_pages())
    parts = (model.weights, model.edges)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = TreeModel(*parts)
        for pages in batches:
            yield pd.Series([main_text(fitted, p or "", threshold) for p in pages], dtype=object)

    return text(html_column)
