"""Token counts of texts under a byte-level BPE tokenizer, by compiled finite-state transducers.

Two deterministic transducers do the work. The *splitter* reads characters and
marks where words begin. It has ten states, so a stretch of text is a map from
ten states to ten: all stretches of a batch are read at once for every state they
might start in, a prefix scan composes their maps, and a second reading marks the
words. The *counter* reads the bytes of a word; the transition that completes a
word emits the number of its tokens. It is compiled from the vocabulary alone.
Words it lacks are merged exactly and remembered.

No token ids are built, and what is compiled depends on the tokenizer only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from marketlens.llm.bpe import WordBpe, byte_symbols
from marketlens.llm.common import limit_batches, text_groups

# Words that a worker remembers beyond the compiled ones (about 100 bytes each).
REMEMBERED_WORDS = 200_000
# Characters of the stretches that are read side by side.
STRETCH = 256
BOUNDARY = regex.compile(r"\S ")

# What the splitter tells apart. The letters are those of English contractions: 's 't 'm 'd 're 've 'll.
END, LETTER, NUMBER, SPACE, WHITE, SIGN, QUOTE, STMD, R, V, L, E = range(12)
LETTERS = (LETTER, STMD, R, V, L, E)
# States: at a word's start, in a run of one kind, after white space that may belong to the next word, after a quote
# that may begin a contraction, and after the first letter of a longer contraction.
BEGIN, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_SPACE, AFTER_WHITE, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(10)
STATES, CLASSES = 10, 12
# A transition may mark the character it reads, the one before, or both as a word's first.
HERE, BEFORE = 1, 2


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks for ``state * CLASSES + class``."""
    fresh = {END: BEGIN, NUMBER: IN_NUMBERS, SPACE: AFTER_SPACE, WHITE: AFTER_WHITE, SIGN: IN_SIGNS, QUOTE: QUOTED}
    fresh |= dict.fromkeys(LETTERS, IN_LETTERS)
    run = {IN_LETTERS: LETTERS, IN_NUMBERS: (NUMBER,), IN_SIGNS: (SIGN, QUOTE)}
    contraction = {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}

    def step(state: int, kind: int) -> tuple[int, int]:
        if state in run and kind in run[state]:
            return state, 0
        if state in (AFTER_SPACE, AFTER_WHITE) and kind != END:
            if kind in (SPACE, WHITE):
                return fresh[kind], 0
            # The last white space stands apart from those before it; a space joins the word that follows.
            if state == AFTER_WHITE:
                return fresh[kind], HERE | BEFORE
            return (IN_SIGNS if kind == QUOTE else fresh[kind]), BEFORE
        if state == QUOTED:
            if kind == STMD:
                return BEGIN, 0
            if kind in (R, V, L):
                return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
            if kind in (SIGN, QUOTE):
                return IN_SIGNS, 0
        if state in contraction:
            if kind == contraction[state]:
                return BEGIN, 0
            after, marks = step(IN_LETTERS, kind)
            return after, marks | BEFORE
        return fresh[kind], HERE

    table = np.array([step(s, k) for s in range(STATES) for k in range(CLASSES)])
    return table[:, 0].astype(np.uint8), table[:, 1].astype(np.uint8)


def character_classes() -> np.ndarray:
    """The class of every code point, letters and numbers as the tokenizers library knows them."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, SIGN, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        # The regex module knows newer letters too, so what it finds is enough to ask the library about.
        likely = "".join(regex.findall(pattern, every))
        others = "".join(part for part, _ in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(likely))
        classes[np.setdiff1d(code_points(likely), code_points(others))] = kind
    for letters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        classes[code_points(letters)] = kind
    return classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def word_starts(classes: np.ndarray, after: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For characters given by their classes, where words begin; ends of texts count as words of their own."""
    count = -(-len(classes) // STRETCH)
    padded = np.full(count * STRETCH, END, dtype=np.uint8)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(count, STRETCH).T)
    # Where each stretch leads from each state.
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], count, axis=1)
    for column in columns:
        maps = after[maps * CLASSES + column]
    # Inclusive prefix scan: after it, a stretch's map covers everything up to its end.
    step = 1
    while step < count:
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.int64), axis=0)
        step *= 2
    state = np.concatenate([[BEGIN], maps[BEGIN, :-1]]).astype(np.uint8)
    found = np.empty_like(columns)
    for k, column in enumerate(columns):
        at = state * CLASSES + column
        found[k], state = marks[at], after[at]
    flat = found.T.reshape(-1)[: len(classes)]
    starts = (flat & HERE).astype(bool)
    starts[:-1] |= (flat[1:] & BEFORE).astype(bool)
    return starts


@dataclass
class WordCounter:
    """A minimal acyclic transducer from the bytes of a word to its number of tokens.

    ``arcs`` holds ``state * 256 + byte`` in ascending order, ``target`` the state
    each leads to, ``emitted`` the tokens of the word that the arc completes, or 0.
    State 0 is the start.
    """

    arcs: np.ndarray
    target: np.ndarray
    emitted: np.ndarray

    @classmethod
    def compile(cls, counts: dict[bytes, int]) -> WordCounter:
        """Build the transducer from words in byte order, sharing equal endings as soon as they are complete."""
        root: dict[int, tuple[int, dict]] = {}
        shared: dict[tuple, dict] = {}
        path: list[list] = [[root, None, 0]]  # state, the byte that led to it, tokens emitted on the way in
        last = b""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                state, byte, count = path.pop()
                key = tuple((b, c, id(s)) for b, (c, s) in state.items())
                path[-1][0][byte] = (count, shared.setdefault(key, state))

        for word, count in sorted(counts.items()):
            common = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(common)
            path += [[{}, b, 0] for b in word[common:]]
            path[-1][2] = count
            last = word
        settle(0)
        number, order = {id(root): 0}, [root]
        rows = []
        for state in order:
            for byte, (count, target) in sorted(state.items()):
                if id(target) not in number:
                    number[id(target)] = len(order)
                    order.append(target)
                rows.append((number[id(state)] * 256 + byte, number[id(target)], count))
        arcs = np.array(rows, dtype=np.int64).reshape(-1, 3)
        return cls(arcs[:, 0].copy(), arcs[:, 1].copy(), arcs[:, 2].copy())

    def count(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of the words at ``starts`` in an array of bytes, 0 where a word is unknown; all advance together."""
        order = np.argsort(-sizes, kind="stable")
        starts, ordered = starts[order], -sizes[order]
        emitted = np.zeros(len(order), dtype=np.int64)
        live, state = np.arange(len(order)), np.zeros(len(order), dtype=np.int64)
        for k in range(int(-ordered[0]) if len(order) else 0):
            lasting = np.searchsorted(live, np.searchsorted(ordered, -k, side="left"))
            live, state = live[:lasting], state[:lasting]
            if not len(live):
                break
            key = state * 256 + letters[starts[live] + k]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            fits = self.arcs[at] == key
            emitted[live[~fits]] = 0
            live, at = live[fits], at[fits]
            emitted[live], state = self.emitted[at], self.target[at]
        out = np.empty_like(emitted)
        out[order] = emitted
        return out


def read_byte_bpe(path: str) -> WordBpe:
    """Vocabulary and merges of a byte-level BPE tokenizer JSON file that splits words by the usual pattern."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"]
    plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    marks = spec["added_tokens"]
    whole = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in marks)
    if model["type"] != "BPE" or model["end_of_word_suffix"] or spec["normalizer"] or not plain or not whole:
        raise ValueError(f"{path} is no byte-level BPE tokenizer of the supported kind")
    ids = model["vocab"]
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    pairs = np.array([ids[a] * len(ids) + ids[b] for a, b in merges])
    order = np.argsort(pairs)
    letters = np.array([ids[c] for c in byte_symbols()])
    return WordBpe(
        ids=ids, special={t["content"]: t["id"] for t in marks}, pattern="", pairs=pairs[order], pair_ranks=order,
        merged=np.array([ids[a + b] for a, b in merges]), letters=letters, last_letters=letters,
    )


def word_token_counts(bpe: WordBpe, words: list[str]) -> np.ndarray:
    """Tokens of each word, by merging it."""
    return np.diff(bpe.merge(words)[1])


def compile_vocabulary(bpe: WordBpe) -> WordCounter:
    """The transducer of all vocabulary entries that are whole characters."""
    values = {c: b for b, c in enumerate(byte_symbols())}
    words = []
    for token in bpe.ids:
        if token not in bpe.special:
            try:
                words.append(bytes(values[c] for c in token).decode("utf-8"))
            except UnicodeDecodeError:  # part of a character: no word by itself
                continue
    return WordCounter.compile({w.encode("utf-8"): int(n) for w, n in zip(words, word_token_counts(bpe, words))})


class TokenCounter:
    """Counts the tokens of many texts at once."""

    def __init__(self, bpe: WordBpe, words: WordCounter, classes: np.ndarray) -> None:
        self.bpe, self.words, self.classes = bpe, words, classes
        self.after, self.marks = splitter()
        self.special = regex.compile("|".join(map(regex.escape, bpe.special)) or r"(?!)")
        self.seen: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a special token's string counts as that one token."""
        parts, owner, tokens = [], [], np.zeros(len(texts), dtype=np.int64)
        for k, text in enumerate(texts):
            between = self.special.split(text) if text else []
            tokens[k] = max(len(between) - 1, 0)
            for part in between:
                pieces = cut(part)
                parts += pieces
                owner += [k] * len(pieces)
        done = 0
        for group in text_groups(parts):
            np.add.at(tokens, owner[done : done + len(group)], self.count_parts(group))
            done += len(group)
        return tokens

    def count_parts(self, parts: list[str]) -> np.ndarray:
        """Tokens of texts without special tokens."""
        joined = "\n".join(parts) + "\n"
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        codes = code_points(joined)
        classes = self.classes[codes]
        classes[ends] = END
        starts = np.flatnonzero(word_starts(classes, self.after, self.marks))
        stops = np.append(starts[1:], len(codes))
        inside = classes[starts] != END
        starts, stops = starts[inside], stops[inside]
        width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        place = np.concatenate([[0], np.cumsum(width)])
        letters = np.frombuffer(joined.encode("utf-8"), dtype=np.uint8)
        tokens = self.words.count(letters, place[starts], place[stops] - place[starts])
        rare = np.flatnonzero(tokens == 0)
        found = [joined[a:b] for a, b in zip(starts[rare].tolist(), stops[rare].tolist())]
        new = list(set(found).difference(self.seen))
        self.seen.update(zip(new, word_token_counts(self.bpe, new).tolist()))
        tokens[rare] = np.fromiter(map(self.seen.__getitem__, found), dtype=np.int64, count=len(found))
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        return np.bincount(np.searchsorted(ends, starts), tokens, minlength=len(parts)).astype(np.int64)


def cut(text: str, size: int = 1_000_000) -> list[str]:
    """A long text in pieces of about ``size`` characters, cut before a space that ends a word."""
    pieces, start = [], 0
    while len(text) - start > size:
        found = BOUNDARY.search(text, start + size)
        if not found:
            break
        pieces.append(text[start : found.start() + 1])
        start = found.start() + 1
    return [*pieces, text[start:]]


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens (``long``) of each text.

    Equal to the length of what the tokenizer file's encoder returns without added
    special tokens; their strings inside a text count as one token. Null and empty
    texts have none. Each text counts by itself, so repeated rows have equal counts.
    """
    spark = SparkSession.active()
    limit_batches(spark)
    bpe = read_byte_bpe(tokenizer_file)
    shared = spark.sparkContext.broadcast((vars(bpe), compile_vocabulary(bpe), character_classes()))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, words, classes = shared.value
        counter = TokenCounter(WordBpe(**model), words, classes)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()))

    return tokens(text)
