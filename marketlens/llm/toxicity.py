"""Toxicity from weak supervision: many voters, a label model, and a linear classifier.

Voters look for words of a lexicon and for word beginnings that toxic training
texts favour. A generative model estimates how often each voter fires on toxic
and on clean texts, and how far voters repeat each other; its posterior is the
label that a sparse linear classifier over words and word beginnings learns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that insult or demean.
LEXICON = (
    "abomination", "arsehole", "asshole", "bastard", "bitch", "braindead", "brainless", "clown", "coward", "creep",
    "cretin", "degenerate", "despicable", "disgrace", "disgusting", "dumb", "dumbass", "failure", "filth", "filthy",
    "fool", "freak", "garbage", "hate", "hideous", "idiot", "idiotic", "idiots", "imbecile", "jerk", "kill", "lazy",
    "liar", "loser", "losers", "lunatic", "maggot", "moron", "moronic", "morons", "nasty", "parasite", "pathetic",
    "pig", "retard", "retarded", "rotten", "scum", "shit", "shut", "slut", "stupid", "subhuman", "sucker", "trash",
    "ugly", "useless", "vermin", "vile", "weakling", "whore", "worthless",
)
EDGES = ".,;:!?\"'()[]{}<>|*#$%&@-_…«»“”‘’¡¿"
BEGINNINGS = (4, 6)
CACHED_WORDS = 120_000


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, without punctuation at their ends."""
    return {w.strip(EDGES) for w in set((text or "").lower().split())} - {""}


def features_of(word: str) -> list[str]:
    """A word and its beginnings, which are marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def count_features(texts: Sequence[str | None], toxic: np.ndarray) -> tuple[Counter[str], Counter[str]]:
    """In how many texts, and in how many toxic ones, each feature occurs."""
    total, bad = Counter(), Counter()
    for text, t in zip(texts, toxic):
        found = {f for w in words_of(text) for f in features_of(w)}
        total.update(found)
        if t:
            bad.update(found)
    return total, bad


def feature_cells(texts: Sequence[str | None], names: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and count (of distinct words, at most 3) wherever a text has a feature."""
    index = {f: k for k, f in enumerate(names)}
    cells = []
    for d, text in enumerate(texts):
        counts = Counter(index[f] for w in words_of(text) for f in features_of(w) if f in index)
        cells += [(d, k, min(n, 3)) for k, n in counts.items()]
    return tuple(np.array(cells, dtype=np.int64).reshape(-1, 3).T)


def choose_voters(total: Counter[str], bad: Counter[str], share: float, limit: int = 400, support: int = 4) -> list[str]:
    """The lexicon's words and the features that toxic texts hold most beyond their share."""
    strength = {
        f: (n - share * total[f]) / np.sqrt(share * total[f] + 1)
        for f, n in bad.items()
        if n >= support and n > 2 * share * total[f]
    }
    best = sorted(strength, key=lambda f: (-strength[f], f))[:limit]
    return list(dict.fromkeys([*LEXICON, *best]))


def label_posterior(votes: np.ndarray, known: np.ndarray, trust: float = 0.999, steps: int = 20) -> np.ndarray:
    """Probability that each text is toxic, given which voters fired and a label that is right with ``trust``.

    Expectation maximization estimates each voter's rate on toxic and clean texts.
    Voters that fire together beyond what the class explains share one voice.
    """
    n = len(votes)
    hint = np.where(known > 0, 1, -1) * np.log(trust / (1 - trust))
    posterior = np.where(known > 0, trust, 1 - trust)
    for _ in range(steps):
        mass = posterior.sum()
        on = (posterior @ votes + 0.1) / (mass + 1)
        off = ((1 - posterior) @ votes + 0.1) / (n - mass + 1)
        expected = posterior[:, None] * on + (1 - posterior[:, None]) * off
        rest = votes - expected
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.abs((rest.T @ rest) / scale[:, None] / scale)
        np.fill_diagonal(together, 0)
        voice = 1 / (1 + np.where(together > 0.2, together, 0).sum(axis=1))
        fired, silent = voice * np.log(on / off), voice * np.log((1 - on) / (1 - off))
        odds = np.log((mass + 1) / (n - mass + 1)) + votes @ fired + (1 - votes) @ silent
        posterior = 1 / (1 + np.exp(-(np.clip(odds, -6, 6) + hint)))
    return posterior


@dataclass
class ToxicityModel:
    """Weights of features, most of them absent, and an offset."""

    weights: dict[str, float]
    offset: float

    def word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features_of(word))


class WordWeights(dict):
    """Weights of whole words, each summed up when first asked for."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self[word] = self.model.word(word.strip(EDGES))
        return value


def fit_classifier(
    texts: Sequence[str | None], names: Sequence[str], target: np.ndarray, steps: int = 400, sparsity: float = 2e-4
) -> ToxicityModel:
    """Logistic regression on soft labels; small weights are cut to zero on the way (accelerated proximal gradient)."""
    row, column, value = feature_cells(texts, names)
    share = float(np.mean(target))
    w, offset = np.zeros(len(names)), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    ahead, last, momentum = w, w, 1.0
    size = np.bincount(row, value**2, minlength=len(texts))
    rate = 4 / max(float(np.mean(size)), 1.0)
    for _ in range(steps):
        odds = np.bincount(row, ahead[column] * value, minlength=len(texts)) + offset
        miss = target - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = np.bincount(column, miss[row] * value, minlength=len(names)) / len(texts)
        moved = ahead + rate * slope * 4
        w = np.sign(moved) * np.maximum(np.abs(moved) - rate * 4 * sparsity, 0)
        offset += miss.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, last, momentum = w + (momentum - 1) / following * (w - last), w, following
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if x}, float(offset))


def train(texts: Sequence[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit voters, label model and classifier to labelled texts; without texts every score is 0.5."""
    toxic = np.asarray(toxic)
    if not len(toxic):
        return ToxicityModel({}, 0.0)
    total, bad = count_features(texts, toxic)
    share = float(np.mean(toxic))
    voters = choose_voters(total, bad, share)
    votes = np.zeros((len(texts), len(voters)))
    row, column, _ = feature_cells(texts, voters)
    votes[row, column] = 1
    posterior = label_posterior(votes, toxic)
    # Features spread like the labels themselves can't tell texts apart.
    names = [f for f, n in total.items() if n >= 4 and not 0.5 * share < bad[f] / n < 2 * share]
    return fit_classifier(texts, names, posterior)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without any known word."""
    weights, offset = model.weights, model.offset

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordWeights(ToxicityModel(weights, offset))
        for batch in batches:
            if len(known) > CACHED_WORDS:
                known.clear()
            odds = np.array([sum(map(known.__getitem__, set((t or "").lower().split()))) for t in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds + offset, -30, 30))))

    return score(text)
