"""Word-level BPE encoding and decoding with a compiled lexicon of frequent words.

Frequent words of the corpus are encoded once and compiled into a minimal
acyclic automaton whose words share prefixes and suffixes. Each arc counts the
words that sort before it, so a walk through a word's bytes also yields its
number, and with it its token ids. Executors map the file into memory. Words it
lacks are merged exactly, so the lexicon changes the speed, never the result.
"""

from __future__ import annotations

import io
import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import limit_batches, shared_file_system, text_groups
from marketlens.session import checkpointed, work_root

# A worker forgets the words it has seen beyond this number (about 400 bytes each).
CACHED_WORDS = 250_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {b: chr(b) for b in printable}
    rest = [b for b in range(256) if b not in symbols]
    symbols.update({b: chr(256 + k) for k, b in enumerate(rest)})
    return [symbols[b] for b in range(256)]


@dataclass
class WordBpe:
    """Vocabulary, merges and text rules of a word-level BPE tokenizer file.

    ``pairs`` holds the mergeable pairs as ``left * len(ids) + right`` in
    ascending order, ``pair_ranks`` their ranks, ``merged`` each rank's result.
    ``letters`` and ``last_letters`` are the tokens of single bytes, inside a word
    and at its end.
    """

    ids: dict[str, int]
    special: dict[str, int]
    pattern: str
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    letters: np.ndarray
    last_letters: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        """Read a tokenizer JSON file: BPE over byte symbols with a word-end suffix, lower-cased NFC text."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is no word-level BPE tokenizer of the supported kind")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right, merged = (np.array([ids[t] for t in side]) for side in (*zip(*merges), [a + b for a, b in merges]))
        made = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(made, merged, np.arange(len(merges)))
        if (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{path} merges a token before it makes it")
        pairs = left * len(ids) + right
        order = np.argsort(pairs)
        return cls(
            ids=ids,
            special={t["content"]: t["id"] for t in spec["added_tokens"]},
            pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            pairs=pairs[order],
            pair_ranks=order,
            merged=merged,
            letters=np.array([ids[c] for c in byte_symbols()]),
            last_letters=np.array([ids[c + end] for c in byte_symbols()]),
        )

    def splitter(self) -> regex.Pattern:
        """Special tokens of the raw text, as one group."""
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def tokens(self) -> np.ndarray:
        """Token strings by id."""
        names = np.empty(max([*self.ids.values(), *self.special.values()]) + 1, dtype=object)
        names[:] = ""
        for token, i in (*self.ids.items(), *self.special.items()):
            names[i] = token
        return names

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, one after another, and where each word's ids start (with the end last).

        All words advance together: in each round every word applies its
        lowest-ranked merge, wherever it fits, until none fits.
        """
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        tokens = self.letters[np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int64)]
        ends = np.cumsum(sizes)[sizes > 0] - 1
        tokens[ends] = self.last_letters[np.frombuffer(b"".join(r[-1:] for r in raw), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(raw)), sizes)
        none = len(self.merged)
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def ranks(places: np.ndarray) -> np.ndarray:
            """Rank of the merge of each place with the next one."""
            after = np.minimum(places + 1, len(tokens) - 1)
            pair = tokens[places] * len(self.ids) + tokens[after]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            fit = (self.pairs[at] == pair) & (owner[places] == owner[after]) & (after > places)
            return np.where(fit, self.pair_ranks[at], none)

        rank = ranks(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            ready = best == none
            done.append((owner[ready], tokens[ready]))
            # Where a merge overlaps itself, as in a run of one letter, every other place counts.
            fits = np.flatnonzero((rank == best) & ~ready)
            run = np.maximum.accumulate(np.where(np.diff(fits, prepend=-2) != 1, np.arange(len(fits)), 0))
            fits = fits[(np.arange(len(fits)) - run) % 2 == 0]
            tokens[fits] = self.merged[rank[fits]]
            left = ~ready
            left[fits + 1] = False
            owner, tokens, rank = owner[left], tokens[left], rank[left]
            changed = np.cumsum(left)[fits] - 1
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            rank[changed] = ranks(changed)
        owner, tokens = (np.concatenate([d[k] for d in done] or [tokens]) for k in (0, 1))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(raw)))])
        return tokens[np.argsort(owner, kind="stable")], bounds

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of normalized words without white space; letters, digits and signs are merged apart."""
        find = regex.compile(self.pattern).findall
        parts = [find(w) for w in words]
        ids, bounds = self.merge([p for found in parts for p in found])
        cuts = bounds[np.concatenate([[0], np.cumsum([len(found) for found in parts], dtype=np.int64)])].tolist()
        flat = ids.tolist()
        return [tuple(flat[a:b]) for a, b in zip(cuts, cuts[1:])]


def normalize(text: str) -> str:
    """NFC text in lower case; each letter is lowered by itself, so a final sigma stays a plain one."""
    text = unicodedata.normalize("NFC", text)
    return text.lower() if "Σ" not in text else text.replace("Σ", "σ").lower()


def split_words(text: str) -> list[str]:
    """Runs of anything but white space. The four ASCII separators, which ``str.split`` drops, belong to words."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(r"\S+", text)
    return text.split()


@dataclass
class Lexicon:
    """A minimal acyclic automaton over the bytes of words, with ids for every word.

    ``arcs`` holds ``state * 256 + byte`` in ascending order; ``target`` and
    ``before`` give each arc's next state and the number of words that sort
    before those it leads to. State 0 is the start. ``bounds`` delimits each
    word's part of ``ids``.
    """

    arcs: np.ndarray
    target: np.ndarray
    before: np.ndarray
    final: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    PARTS = ("arcs", "target", "before", "final", "bounds", "ids")

    @classmethod
    def compile(cls, entries: dict[str, list[int]]) -> Lexicon:
        """Build the automaton from words in byte order, sharing equal suffixes as soon as they are complete."""
        words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items() if w)
        # A state: whether a word ends here, its arcs, and the number of words it leads to.
        root: list = [False, {}, 0]
        shared: dict[tuple, list] = {}
        path = [root]
        last = b""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                state[2] = state[0] + sum(s[2] for s in state[1].values())
                key = (state[0], tuple((b, id(s)) for b, s in state[1].items()))
                path[-1][1][last[len(path) - 1]] = shared.setdefault(key, state)

        for word, _ in words:
            common = len(os.path.commonprefix([last, word]))
            settle(common)
            last = word
            for b in word[common:]:
                state: list = [False, {}, 0]
                path[-1][1][b] = state
                path.append(state)
            path[-1][0] = True
        settle(0)

        number, order = {id(root): 0}, [root]
        for state in order:
            for nxt in state[1].values():
                if id(nxt) not in number:
                    number[id(nxt)] = len(order)
                    order.append(nxt)

        rows = []
        for k, state in enumerate(order):
            before = int(state[0])
            for b, nxt in sorted(state[1].items()):
                rows.append((k * 256 + b, number[id(nxt)], before))
                before += nxt[2]
        arcs = np.array(rows, dtype=np.int64).reshape(-1, 3)
        lengths = [len(ids) for _, ids in words]
        return cls(
            arcs=arcs[:, 0].copy(),
            target=arcs[:, 1].astype(np.int32),
            before=arcs[:, 2].astype(np.int32),
            final=np.array([s[0] for s in order]),
            bounds=np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
            ids=np.array([i for _, ids in words for i in ids], dtype=np.int32),
        )

    def lookup(self, words: list[str]) -> list[np.ndarray | None]:
        """Token ids of each word, or None where the lexicon lacks it; all words advance together, byte by byte."""
        if not len(self.arcs) or not words:
            return [None] * len(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        length = np.array([len(r) for r in raw])
        order = np.argsort(-length, kind="stable")
        letters = np.frombuffer(b"".join(raw), dtype=np.uint8)
        starts = (np.cumsum(length) - length)[order]
        ordered = length[order]
        state = np.zeros(len(raw), dtype=np.int64)
        number = np.zeros(len(raw), dtype=np.int64)
        alive = np.ones(len(raw), dtype=bool)
        for k in range(int(ordered[0])):
            n = int(np.searchsorted(-ordered, -k, side="left"))
            live = np.flatnonzero(alive[:n])
            if not len(live):
                break
            key = state[live] * 256 + letters[starts[live] + k]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[at] == key
            alive[live[~found]] = False
            live, at = live[found], at[found]
            number[live] += self.before[at]
            state[live] = self.target[at]
        known = alive & self.final[state]
        out: list[np.ndarray | None] = [None] * len(raw)
        for place, i, hit in zip(order.tolist(), number.tolist(), known.tolist()):
            if hit:
                out[place] = self.ids[self.bounds[i] : self.bounds[i + 1]]
        return out

    def to_bytes(self) -> bytes:
        """The arrays one after another, each in NumPy's own format."""
        out = io.BytesIO()
        for part in self.PARTS:
            np.save(out, getattr(self, part))
        return out.getvalue()

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a lexicon file into memory; workers on one machine share its pages."""
        parts = {}
        with open(path, "rb") as f:
            for part in cls.PARTS:
                np.lib.format.read_magic(f)
                shape, _, dtype = np.lib.format.read_array_header_1_0(f)
                parts[part] = (
                    np.memmap(path, dtype=dtype, mode="r", offset=f.tell(), shape=shape) if shape[0] else np.empty(0, dtype)
                )
                f.seek(f.tell() + shape[0] * dtype.itemsize)
        return cls(**parts)


def frequent_words(docs: DataFrame, model: WordBpe, text: str, limit: int) -> list[str]:
    """Up to ``limit`` words, the most frequent of all texts, counted in each task before the shuffle.

    A short histogram of the counts shows which words these are, so the driver gets
    no others, whatever the number of texts.
    """
    special = model.splitter().pattern

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = regex.compile(special)
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.iloc[:, 0]:
                for part in marks.split(value)[::2]:
                    counts.update(split_words(normalize(part)))
                if len(counts) > CACHED_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    counted = docs.select(F.col(text)).where(F.col(text).isNotNull()).mapInPandas(count, "word string, n long")
    # Words met once gain nothing from a lexicon.
    totals = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    # An eighth of an octave is fine enough to find the count from which on about ``limit`` words are left.
    steps = totals.groupBy(F.floor(8 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, words = None, 0
    for row in steps:
        words += row["count"]
        if words > limit:
            break
        least = row.step
    return [] if least is None else [r.word for r in totals.where(F.floor(8 * F.log2("n")) >= least).select("word").collect()]


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Store a lexicon in the cluster's shared folder and announce it to the executors; returns its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    target = f"{work_root(spark)}/lexicons/{name}"
    fs, path = shared_file_system(target)
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(lexicon.to_bytes())
    spark.sparkContext.addFile(target)
    return name


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", lexicon_words: int = 50_000) -> Column:
    """A column of token ``ids`` (``array<int>``) and the ``decoded`` text that they stand for, for the texts of ``docs``.

    ``decoded`` equals what :func:`decode` gives for the ids; made word by word beside them, it saves sending them again.

    Equal to what the tokenizer file defines, special tokens in the text
    included and none added; only letters newer than Unicode 16 may be split
    otherwise. A null or empty text has no tokens. The
    ``lexicon_words`` most frequent words of ``docs`` are counted first.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    model = WordBpe.from_file(tokenizer_file)
    words = frequent_words(docs, model, text, lexicon_words)
    name = share_lexicon(spark, Lexicon.compile(dict(zip(words, model.encode_words(words)))))
    shared = spark.sparkContext.broadcast(vars(model))

    @F.pandas_udf("struct<ids:array<int>,decoded:string>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe, lexicon = WordBpe(**shared.value), Lexicon.open(SparkFiles.get(name))
        special, names = bpe.splitter(), bpe.tokens().tolist()
        # Special tokens stand among the words as their ids.
        marks: dict[str | int, tuple[int, ...]] = {i: (i,) for i in bpe.special.values()}
        seen, spelled = dict(marks), {i: names[i] for i in marks}

        def split(value: str) -> list[str | int]:
            parts = special.split(value)
            words: list[str | int] = split_words(normalize(parts[0]))
            for mark, part in zip(parts[1::2], parts[2::2]):
                words += [bpe.special[mark], *split_words(normalize(part))]
            return words

        def encoded(values: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
            texts = [split(v or "") for v in values]
            new = list(set(chain.from_iterable(texts)).difference(seen))
            found = lexicon.lookup(new)
            seen.update((w, tuple(ids.tolist())) for w, ids in zip(new, found) if ids is not None)
            rare = [w for w, ids in zip(new, found) if ids is None]
            seen.update(zip(rare, bpe.encode_words(rare)))
            spelled.update((w, " ".join([names[i] for i in seen[w]])) for w in new)
            for words in texts:
                ids = np.fromiter(chain.from_iterable(map(seen.__getitem__, words)), dtype=np.int32)
                yield ids, " ".join(filter(None, map(spelled.__getitem__, words)))
            if len(seen) > CACHED_WORDS:
                for known in (seen, spelled):
                    for w in known.keys() - marks.keys():
                        del known[w]

        for batch in batches:
            rows = [row for values in text_groups(batch) for row in encoded(values)]
            yield pd.DataFrame(rows, columns=["ids", "decoded"])

    return tokens(F.col(text))


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of token ids: token strings joined by a space, special tokens included.

    A null column value and an empty list give an empty text. The tokenizer file
    names no decoder, so word ends and byte symbols stay visible;
    :func:`readable_text` turns them back into plain words.
    """
    shared = SparkSession.active().sparkContext.broadcast(WordBpe.from_file(tokenizer_file).tokens())

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared.value
        for batch in batches:
            yield pd.Series(["" if v is None else " ".join(tokens[v]) for v in batch], dtype=object)

    return text(ids)


def readable_text(decoded: str, word_end: str = "</w>") -> str:
    """Plain words from decoded token strings: pieces joined, byte symbols back to characters."""
    values = {c: b for b, c in enumerate(byte_symbols())}
    words = decoded.replace(" ", "").split(word_end)
    return " ".join(bytes(values[c] for c in w).decode("utf-8", "replace") for w in words if w)
