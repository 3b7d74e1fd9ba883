"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad; its own traits and those of the lines around it pull it
one way, and neighbours tend to agree. The forward-backward recursion gives every
line's exact probability, and the document's score is their mean by length.

Training has labels for documents only. All lines of a good document count as
good. Lines of a bad one start as bad; after each fit those that the model is
sure are good change sides, except the worst line, which stays bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import text_groups, with_replaced

# Character classes counted per line: upper and lower case, digits, spaces, ends of sentences, commas, symbols, bars.
CLASSES = 8
TRAITS = 2 * 14 + 3
MIDDLE = "middle"


def character_classes() -> np.ndarray:
    """The class of each of the first 65,536 characters; 8 for all others."""
    table = np.full(1 << 16, CLASSES, dtype=np.uint8)
    for c in range(0x250):
        ch = chr(c)
        table[c] = 0 if ch.isupper() else 1 if ch.islower() else 2 if ch.isdigit() else CLASSES
    for k, group in enumerate((" \t\r\x0b\x0c", ".!?", ",;:'\"-()", "#*$%&<>=~^{}[]\\/_+@", "|"), start=3):
        table[[ord(c) for c in group]] = k
    return table


def line_traits(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of several texts: text number, length and one row of traits each.

    The traits are shares, so that they don't depend on the length of a line;
    each line also gets the mean of its neighbours' and a place for its text's.
    """
    lines = [(k, line) for k, t in enumerate(texts) for line in ((t or "").split("\n"))]
    owner = np.array([k for k, _ in lines])
    joined = "\n".join(line for _, line in lines) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = table[np.minimum(codes, (1 << 16) - 1)]
    ends = np.cumsum([len(line) + 1 for _, line in lines])
    starts = np.concatenate([[0], ends[:-1]])
    length = ends - starts - 1
    counts = np.stack([np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(CLASSES)], axis=1)
    words = [line.split() for _, line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.zeros((len(lines), 14))
    own[:, :CLASSES] = counts / np.maximum(length, 1)[:, None]
    own[:, 5] = np.minimum(own[:, 5], 0.2)
    own[:, 8] = 1 - distinct / np.maximum(n_words, 1)
    own[:, 9] = np.log1p(n_words) / 5
    own[:, 10] = counts[:, 4] / np.maximum(n_words, 1)
    own[:, 11] = (own[:, 4] + own[:, 6]) > 0.08
    own[:, 12] = (own[:, 8] > 0.5) & (n_words > 5)
    own[:, 13] = n_words == 0
    around, near = np.zeros_like(own), np.zeros(len(lines))
    same = owner[1:] == owner[:-1]
    for here, there in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
        around[here] += own[there] * same[:, None]
        near[here] += same
    around /= np.maximum(near, 1)[:, None]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    total = np.add.reduceat(n_words, first)[owner]
    extra = np.stack([np.ones(len(lines)), np.log1p(total) / 8, total < 10], axis=1)
    return owner, length, np.concatenate([own, around, extra], axis=1)


@dataclass
class LineChain:
    """Weights of the traits towards good, and the log potentials ``[line, next line]``."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, owner: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the summed joint probabilities of neighbours.

        All texts advance together, line by line, the longest first.
        """
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(starts, len(owner)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        score = np.clip(rows @ self.weights, -30, 30)
        own = np.stack([1 / (1 + np.exp(score)), 1 / (1 + np.exp(-score))], axis=1)
        step = np.exp(self.moves)
        ahead, back = own.copy(), np.ones_like(own)
        live = [int(np.searchsorted(-sizes, -k, side="left")) for k in range(int(sizes[0]))]
        for k in range(1, len(live)):
            at = starts[: live[k]] + k
            ahead[at] = (ahead[at - 1] @ step) * own[at]
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        joint = np.zeros((2, 2))
        for k in range(len(live) - 1, 0, -1):
            at = starts[: live[k]] + k
            beyond = own[at] * back[at]
            pair = ahead[at - 1][:, :, None] * step * beyond[:, None, :]
            joint += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[at - 1] = beyond @ step.T
            back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
        belief = ahead * back
        return belief[:, 1] / belief.sum(axis=1), joint


def fit_chain(owner: np.ndarray, rows: np.ndarray, good: np.ndarray, start: LineChain, steps: int, penalty: float) -> LineChain:
    """Follow the gradient of the labels' likelihood (Adam)."""
    same = owner[1:] == owner[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[:-1][same].astype(int), good[1:][same].astype(int)), 1)
    model, n = start, len(owner)
    first = second = np.zeros(rows.shape[1] + 4)
    for step in range(1, steps + 1):
        p, joint = model.marginals(owner, rows)
        slope = np.concatenate([rows.T @ (good - p), (seen - joint).ravel()]) / n
        slope -= penalty * np.concatenate([model.weights, model.moves.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model = LineChain(model.weights + move[:-4], model.moves + move[-4:].reshape(2, 2))
    return model


@dataclass
class QualityModel:
    """A line model and the slope and offset that turn mean line quality into a probability."""

    chain: LineChain
    slope: float
    offset: float

    def scores(self, texts: list[str | None], table: np.ndarray) -> np.ndarray:
        owner, length, rows = line_traits(texts, table)
        return self.calibrated(document_means(self.chain.marginals(owner, rows)[0], owner, length))

    def calibrated(self, mean: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * mean + self.offset)))


def document_means(good: np.ndarray, owner: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Mean probability of each text's lines, weighted by their length; an empty text takes its line's."""
    weight = length + 1e-6
    return np.bincount(owner, good * weight) / np.bincount(owner, weight)


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 3, steps: int = 120, penalty: float = 1e-4) -> QualityModel:
    """Fit the line model to documents labelled good (1) or bad (0), then scale its scores to probabilities."""
    labels = np.asarray(labels, dtype=float)
    if not len(labels):
        return QualityModel(LineChain(np.zeros(TRAITS), np.zeros((2, 2))), 0.0, 0.0)
    owner, length, rows = line_traits(texts, character_classes())
    good = labels[owner]
    chain = LineChain(np.zeros(TRAITS), np.zeros((2, 2)))
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    for k in range(rounds):
        chain = fit_chain(owner, rows, good, chain, steps, penalty)
        if k < rounds - 1:
            p = chain.marginals(owner, rows)[0]
            worst = p == np.minimum.reduceat(p, first)[owner]
            good = np.where((labels[owner] == 0) & (worst | (p < 0.8)), 0.0, 1.0)
    mean = document_means(chain.marginals(owner, rows)[0], owner, length)
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's method for a logistic curve, held in by a weak prior
        p = 1 / (1 + np.exp(-(slope * mean + offset)))
        w = p * (1 - p)
        g = np.array([((labels - p) * mean).sum() - 0.01 * slope, (labels - p).sum() - 0.01 * offset])
        h = np.array([[(w * mean**2).sum() + 0.01, (w * mean).sum()], [(w * mean).sum(), w.sum() + 0.01]])
        slope, offset = np.array([slope, offset]) + np.clip(np.linalg.solve(h, g), -5, 5)
    return QualityModel(chain, float(slope), float(offset))


def score_quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null and empty texts are scored as one empty line."""
    parts = (model.chain.weights, model.chain.moves, model.slope, model.offset)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, moves, slope, offset = parts
        fitted, table = QualityModel(LineChain(weights, moves), slope, offset), character_classes()
        for batch in batches:
            found = [fitted.scores(group, table) for group in text_groups(batch)]
            yield pd.Series(np.concatenate(found) if found else [])

    return score(text)
