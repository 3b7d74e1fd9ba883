"""Periodic runs in texts: stretches of words that repeat the same few words three times or more.

Squares, that is stretches which follow themselves, are caught in blocks whose
sizes are powers of two. Every completed block of words keeps a catcher that
compares it with the words appended later, as far away as twice its size. A match
at distance ``p`` is a square in the making: it is extended to both sides while the
words ``p`` apart are equal. Squares of one period that touch are one run. Catchers
of one size are independent of each other and advance together.

A run that repeats three times holds a whole block of the right size, wherever it
starts, so none is missed. The work is in proportion to the words, times the
logarithm of the longest period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import limit_batches

# A run has this many words at least, and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
# The smallest block: any run of MIN_WORDS words with a shorter period holds one, and its copy one period on.
FIRST_BLOCK = 8
RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which words ``period`` apart are equal.

    Comparison goes on in steps that double, so a short stretch costs little and a long one few steps.
    """
    start, end, step = at, at + period, 32
    while end < len(words):
        same = words[end : end + step] == words[end - period : end - period + len(words[end : end + step])]
        end += len(same) if same.all() else int(same.argmin())
        if not same.all():
            break
        step *= 2
    step = 32
    while start > 0:
        low = max(start - step, 0)
        same = (words[low:start] == words[low + period : start + period])[::-1]
        start -= len(same) if same.all() else int(same.argmin())
        if not same.all():
            break
        step *= 2
    return start, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in an array of word numbers, by start, then period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    runs: list[tuple[int, int, int]] = []
    # For each word, how far the runs reach that hold it, as found so far.
    reach = np.zeros(n, dtype=np.int64)

    def join(places: np.ndarray, heads: np.ndarray, size: int) -> None:
        """Turn matches of ``size`` words at ``places`` with the blocks at ``heads`` into runs."""
        fresh = reach[heads] < places + size  # the others lie in a run of a smaller period
        places, heads = places[fresh], heads[fresh]
        order = np.lexsort((heads, places - heads))
        met = found = len(runs)
        last, until = 0, 0
        for place, head in zip(places[order].tolist(), heads[order].tolist()):
            if place - head == last and place + size <= until:
                continue
            last = place - head
            start, until = extent(words, head, last)
            if until - start >= max(MIN_WORDS, MIN_PERIODS * last):
                runs.append((start, until - start, last))
                found += 1
        for start, length, _ in runs[met:found]:
            reach[start : start + length] = np.maximum(reach[start : start + length], start + length)

    # names[i] stands for the block of words that begins at i.
    size, names = 1, words.astype(np.uint64)
    while size < FIRST_BLOCK:
        names, size = double(names, size), 2 * size
    places = np.arange(n)
    heads = places - places % size
    near = np.flatnonzero(names == names[heads[: len(names)]])
    for period in range(1, size):
        at = near[near % size == period]
        if len(at):
            join(at, heads[at], size)
    while True:
        caught = np.flatnonzero(names[size:] == np.repeat(names[::size], size)[: len(names) - size]) + size
        if len(caught):
            join(caught, caught - caught % size - size, size)
        if MIN_PERIODS * 2 * size > n:
            return sorted(runs)
        names, size = double(names, size), 2 * size


def double(names: np.ndarray, size: int) -> np.ndarray:
    """Names of blocks of twice the size, from those of their halves."""
    mixed = names[:-size] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return (mixed + names[size:]) * np.uint64(0xD6E8FEB86659FD93)


def first_periods(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when of every run only the first period does."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def periodic_runs(text: Column) -> Column:
    """The periodic runs of each text and the text without their repeats.

    A struct of ``n_words``, ``runs`` (start, length and smallest period in words
    from 0, by start, then period) and ``collapsed``, the words outside repeats
    joined by one space. Words are runs of anything but ASCII white space. A run has
    at least 24 words and three periods, and can't be extended. Null and empty texts
    have no words and no runs, and an empty ``collapsed``; repeated rows have equal results.
    """
    limit_batches(SparkSession.active())

    @F.pandas_udf(f"struct<n_words:bigint,runs:{RUN},collapsed:string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                words = (value or "").encode().split()
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
                if runs:
                    kept = first_periods(len(words), runs)
                    words = [w for w, stays in zip(words, kept.tolist()) if stays]
                named = [{"start": a, "length": b, "period": c} for a, b, c in runs]
                rows.append((len(kept) if runs else len(words), named, b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return judge(text)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, by exact ratio; of equal ones that which starts first, then that of the smallest period."""

    def better(best: Column, run: Column) -> Column:
        # Runs come by start, then period, so a later one must have more periods.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)
