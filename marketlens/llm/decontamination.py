"""Benchmark decontamination with built-in column functions only.

Documents are cut into windows as long as a benchmark item, or shorter at a
document's edge, and each window gets
a 64-bit SimHash of its words. Fingerprints are matched through several indexes,
one per block of bits, so that none within the radius is missed. Exact weighted
similarity of five-word shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import let, total, windows
from marketlens.session import checkpointed

SHINGLE = 5
BLOCKS = 8
BLOCK_BITS = 8
FLIPS = 2
# Shingles of benchmark items up to this number are sent to every executor
# (about 16 bytes each); a larger benchmark is joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and marks, so that layout and punctuation don't hide a match."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}\p{M}]+"), F.lit(0))


def simhash(words: Column) -> Column:
    """64-bit SimHash of an array of words: each bit is the majority of that bit in the words' hashes."""

    def majority(hashes: Column) -> Column:
        def ones(b: Column) -> Column:
            return total(F.transform(hashes, lambda h: F.getbit(h, b)))

        bits = F.transform(
            F.sequence(F.lit(0), F.lit(63)),
            lambda b: F.when(ones(b) * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b))
            .otherwise(F.lit(0).cast("long")),
        )
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    return let(F.transform(words, lambda w: F.xxhash64(w)), majority)


def block_keys(fingerprint: Column, flips: bool) -> Column:
    """The fingerprint's eight blocks as ``struct<block, value>``.

    With ``flips``, each value also comes with any one or two of its bits flipped.
    Two fingerprints that differ in at most 23 bits have a block that differs in
    at most two, so one side with flips meets the other side without.
    """
    masks = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= (FLIPS if flips else 0)]
    flipped = F.array(*[F.lit(m).cast("long") for m in masks])

    def keys(k: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit(255))
        return F.transform(flipped, lambda m: F.struct(F.lit(k).alias("block"), value.bitwiseXOR(m).alias("value")))

    return F.flatten(F.array(*[keys(k) for k in range(BLOCKS)]))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two word arrays' shingles; a shingle weighs as much as it has characters."""

    def shingles(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
            lambda i: F.array_join(F.slice(words, i, SHINGLE), " "),
        )

    def weight(xs: Column) -> Column:
        return total(F.transform(xs, lambda x: F.length(x)))

    return let(
        F.struct(shingles(left).alias("a"), shingles(right).alias("b")),
        lambda s: weight(F.array_intersect(s["a"], s["b"])) / weight(F.array_union(s["a"], s["b"])),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_similarity: float = 0.8,
    radius: int = 23,
) -> DataFrame:
    """Passages of documents that repeat a benchmark item.

    Returns one row per document and item with ``doc_id``, ``item_id``,
    ``first_word`` (place of the best passage, in words), its ``n_words``,
    ``distance`` in bits and ``similarity`` of at least ``min_similarity``.
    ``radius`` can be up to 23 bits.

    Only windows that share a five-word run with an item of their length are
    fingerprinted: without one their similarity is 0. Items of under five words
    can't be told from chance and match nothing, like null and empty texts.
    Rows that share an id count as one document; a null id stays null.
    """
    if not 0 <= radius < (FLIPS + 1) * BLOCKS:
        raise ValueError("radius must be from 0 to 23")
    items = (
        benchmark.select(F.col(item_id).alias("item_id"), normal_words(F.col(item_text)).alias("item_words"))
        .where(F.size("item_words") >= SHINGLE)
        .withColumn("n_words", F.size("item_words"))
    )

    def hashed(words: Column) -> Column:
        return windows(F.transform(words, lambda w: F.xxhash64(w)), SHINGLE)

    anchors = items.select("n_words", F.posexplode(hashed(F.col("item_words"))).alias("offset", "run")).distinct()
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    words = docs.select(F.col(doc_id).alias("doc_id"), normal_words(F.col(text)).alias("words"))
    runs = words.select("doc_id", "words", F.posexplode(hashed(F.col("words"))).alias("place", "run"))
    # A window that reaches over the document's edge is cut there: the document may hold most of an item.
    first = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    length = F.least(F.col("place") - F.col("offset") + F.col("n_words"), F.size("words")) - first
    passages = (
        runs.join(anchors, "run")
        .select(
            "doc_id",
            first.alias("first_word"),
            "n_words",
            length.alias("length"),
            F.array_join(F.slice("words", first + 1, length), " ").alias("passage"),
        )
        .distinct()
        .transform(checkpointed)  # few rows, used twice below
    )
    # A passage that many documents share is fingerprinted and compared once.
    texts = passages.select("n_words", "passage").distinct().withColumn("words", F.split("passage", " "))
    texts = texts.withColumn("fingerprint", simhash(F.col("words")))
    indexed = items.withColumn("item_fingerprint", simhash(F.col("item_words")))
    indexed = indexed.withColumn("key", F.explode(block_keys(F.col("item_fingerprint"), flips=True)))
    near = (
        texts.withColumn("key", F.explode(block_keys(F.col("fingerprint"), flips=False)))
        .join(indexed, ["n_words", "key"])
        .withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))))
        .where(F.col("distance") <= radius)
        .select("passage", "item_id", "distance", "words", "item_words")
        .dropDuplicates(["passage", "item_id"])
        .withColumn("similarity", weighted_similarity(F.col("words"), F.col("item_words")))
        .where(F.col("similarity") >= min_similarity)
        .select("passage", "item_id", "distance", "similarity")
    )
    best = F.max_by(
        F.struct("first_word", F.col("length").alias("n_words"), "distance", "similarity"), F.struct("similarity", -F.col("first_word"))
    )
    return (
        passages.join(near, "passage")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
