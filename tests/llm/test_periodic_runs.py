"""Periodic runs equal those that trying every period finds."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def every_run(words: list[int]) -> list[tuple[int, int, int]]:
    """All maximal stretches of every period, without those that a smaller period explains."""
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(24, 3 * period) and not any(run[:-q] == run[q:] for q in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start) + 1
    return sorted(found)


def test_random_repeats():
    rng = random.Random(3)
    for _ in range(1500):
        words: list[int] = []
        while len(words) < rng.randrange(1, 220):
            some = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 40))]
            words += (some * 6)[: rng.randrange(1, 5 * len(some))] if rng.random() < 0.6 else some
        assert find_runs(np.array(words)) == every_run(words)


def test_nested_and_neighbouring_runs():
    words = ([1] * 30 + [2]) * 4 + [3, 4] * 12
    assert find_runs(np.array(words)) == [(0, 30, 1), (0, 124, 31), (31, 30, 1), (62, 30, 1), (93, 30, 1), (124, 24, 2)]


def test_texts(spark, odd_documents):
    text = "one two " + "a b c " * 9 + "end"
    docs = spark.createDataFrame([(text,), ("a " * 23,), (None,), ("",)], "text string")
    found = docs.select(periodic_runs(F.col("text")).alias("f")).select("f.*", strongest_run(F.col("f.runs")).alias("best")).collect()
    assert [r.n_words for r in found] == [30, 23, 0, 0]
    assert [tuple(r) for r in found[0].runs] == [(2, 27, 3)] and tuple(found[0].best) == (2, 27, 3)
    assert [r.collapsed for r in found] == ["one two a b c end", " ".join("a" * 23), "", ""]
    assert [r.best for r in found[1:]] == [None] * 3
    rows = odd_documents.select("text", periodic_runs(F.col("text")).alias("f")).collect()
    assert max(len(r.f.runs) for r in rows) == 1 and len(rows) == 7
    assert odd_documents.limit(0).select(periodic_runs(F.col("text"))).collect() == []


def test_the_strongest_run_is_exact(spark):
    runs = [(0, 100, 33), (5, 1000, 330), (9, 200, 66), (9, 200, 66)]  # 3.0303..., three times
    df = spark.createDataFrame([([*runs, (11, 301, 99)],)], "r array<struct<start:long,length:long,period:long>>")
    assert tuple(df.select(strongest_run(F.col("r")).alias("b")).first().b) == (11, 301, 99)
    df = spark.createDataFrame([(runs,)], df.schema)
    assert tuple(df.select(strongest_run(F.col("r")).alias("b")).first().b) == (0, 100, 33)
