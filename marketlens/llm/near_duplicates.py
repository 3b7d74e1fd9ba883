"""Near-duplicate documents by weighted min-hashing of their five-word shingles.

Shingles weigh more the fewer documents hold them. Improved consistent weighted
sampling draws samples whose chance to agree between two documents is their
weighted Jaccard similarity; documents that agree in a whole band of samples are
compared exactly, and linked at the threshold. Linked documents form a class.

Within a bucket every text is first compared with the one that shares most
buckets, so a group of thousands of copies costs thousands of comparisons. In
crowded buckets texts outside his class then meet a few of its members at a time.
Last, all pairs of a bucket are compared that aren't in one class yet.

Texts are read only for pairs that their sketches don't rule out. A sketch holds
the parities of a text's shingles: where those of two texts differ, a shingle is in
one of them only, which limits their similarity from above. So the many pairs just
below the threshold in a large group of edited copies cost no comparison.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketlens.llm.common import keeps_underscored, limit_batches, text_groups, with_replaced
from marketlens.session import work_root

SHINGLE = 5
BANDS, ROWS = 16, 4
# Four bits of every sample, in this many integers, tell from two short rows how many samples agree.
SKETCH = BANDS * ROWS // 16
# Shingles of full and of less weight each have this many parities, in so many integers.
PARITY_BITS = 512
PARITIES = 2 * PARITY_BITS // 64
# A sketch ends with the text's total weight in these units.
WEIGHT_UNIT = 1e-3
# Document frequencies are kept for this many hash values of shingles: a fixed 1 MB, whatever the corpus holds.
FREQUENCY_BITS = 18
# A shingle found everywhere weighs this much of one found once, so that many copies of a text still resemble it.
LEAST_WEIGHT = 0.75
# Texts of a bucket that one task compares with as many others.
BLOCK = 1024
# Sketches of a bucket with more pairs than this, of a text outside its leader's class with any other, are compared in blocks.
BLOCKWISE = 20_000
# With more than this the bucket is crowded: texts outside the class first meet some of it, so many in a turn.
CROWDED, HOSTS = 1_000_000, 12
SPREAD = 32
CACHED_WORDS = 120_000
TABLE_BITS = 14


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    A checkpoint would keep the estimated size, which each join multiplies: after
    a few rounds of joins planning takes longer than the work.
    """
    path = f"{work_root(df.sparkSession)}/near_duplicates/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """64-bit hashes of words, each computed when first asked for."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several texts: text number, hash and count, ordered by text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    words = [(t or "").lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter((hashes[x] for w in words for x in w), dtype=np.uint64, count=int(sizes.sum()))
    # Texts are padded so that every run of five lies within one text.
    pads = np.where(sizes > 0, np.maximum(SHINGLE - sizes, 0), 0)
    starts = np.cumsum(sizes + pads) - sizes - pads
    padded = np.zeros(int((sizes + pads).sum()) + SHINGLE, dtype=np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    padded[starts[text] + np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    counts = np.where(sizes > 0, sizes + pads - SHINGLE + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    value = np.zeros(len(owner), dtype=np.uint64)
    for k in range(SHINGLE):
        value = (value ^ padded[place + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(new)
    return owner[first], value[first], np.diff(np.append(first, len(value)))


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """How many documents hold each hash value of shingles, and the number of documents with words."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((1 << FREQUENCY_BITS) + 1, dtype=np.int64)
        hashes = WordHashes()
        for batch in batches:
            for group in text_groups(batch.iloc[:, 0]):
                owner, value, _ = shingles(group, hashes)
                slot = (value >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
                slot = np.unique(owner * (1 << FREQUENCY_BITS) + slot) % (1 << FREQUENCY_BITS)
                found[:-1] += np.bincount(slot, minlength=1 << FREQUENCY_BITS)
                found[-1] += len(np.unique(owner))
        slots = np.flatnonzero(found)
        yield pd.DataFrame({"slot": slots, "n": found[slots]})

    counted = docs.select(text).mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros((1 << FREQUENCY_BITS) + 1, dtype=np.int64)
    found[counted["slot"]] = counted["n"]
    return found[:-1], int(found[-1])


def shingle_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency per hash value, scaled from ``LEAST_WEIGHT`` to 1.

    Up to the square root of all documents a shingle keeps the full weight, so that a few copies don't devalue a text.
    """
    most = np.log(1 + max(documents, 1))
    idf = np.log((1 + max(documents, 1)) / np.maximum(frequencies, 1)) / most
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.clip(2 * idf, 0, 1)).astype(np.float32)


def weigh(value: np.ndarray, count: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return count * weights[(value >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """32-bit floats as integers of the same order, in the upper half of 64 bits."""
    bits = values.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


class Sampler:
    """Improved consistent weighted sampling with a fixed seed.

    The random numbers of each sample come from tables of 16,384 entries that a
    shingle's hash picks from; equal entries are told apart by the hash itself.
    """

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        size = (samples, 1 << TABLE_BITS)
        self.r = rng.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, size)).astype(np.float32)
        self.b = rng.random(size, dtype=np.float32)
        self.odd = rng.integers(1, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # What a shingle of weight 1 draws: most have that weight, and it leaves nothing to work out.
        self.plain = ordered_bits(self.log_c - self.r * (np.float32(0) - self.b + 1))

    def bands(self, owner: np.ndarray, value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts that have shingles, and for each one hash per band, then the sketch of all samples."""
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        log_w = np.log(weight).astype(np.float32)
        other = np.flatnonzero(log_w)
        log_w = log_w[other]
        out = np.zeros((len(starts), BANDS + SKETCH), dtype=np.uint64)
        for k in range(len(self.r)):
            mixed = value * self.odd[k]
            at = (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
            # The value decides which sample is the least; its identity follows in the low half.
            drawn = self.plain[k][at] | ((mixed >> np.uint64(13)) & np.uint64(0xFFFFFFFF))
            if len(other):
                at = at[other]
                r, b = self.r[k][at], self.b[k][at]
                t = np.floor(log_w / r + b)
                name = (mixed[other] ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) >> np.uint64(13)
                drawn[other] = ordered_bits(self.log_c[k][at] - r * (t - b + 1)) | (name & np.uint64(0xFFFFFFFF))
            least = np.minimum.reduceat(drawn, starts)
            band = out[:, k // ROWS]
            band[:] = ((band ^ (least & np.uint64(0xFFFFFFFF))) + np.uint64(k + 1)) * np.uint64(0x9FB21C651E98DF25)
            band ^= band >> np.uint64(32)
            out[:, BANDS + k // 16] |= (least >> np.uint64(28) & np.uint64(15)) << np.uint64(4 * (k % 16))
        return owner[starts], out


def parities(owner: np.ndarray, value: np.ndarray, count: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each text that has shingles, the parities of how many fall into each slot, then the text's weight.

    A shingle that a text repeats counts as so many different ones.
    """
    text = np.cumsum(np.diff(owner, prepend=-1) > 0) - 1
    total = np.ceil(np.bincount(text, weight) / WEIGHT_UNIT).astype(np.uint64)
    again = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    mixed = (np.repeat(value, count) + again.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9FB21C651E98DF25)
    slot = (mixed >> np.uint64(40)).astype(np.int64) % PARITY_BITS + np.repeat(weight < count, count) * PARITY_BITS
    odd = np.bincount(np.repeat(text, count) * (2 * PARITY_BITS) + slot, minlength=len(total) * 2 * PARITY_BITS) & 1
    bits = np.packbits(odd.astype(np.uint8).reshape(len(total), -1), axis=1).view(np.uint64)
    return np.column_stack([bits, total])


def weighted_jaccard(left: list[str], right: list[str], weights: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """Exact weighted Jaccard similarity of text pairs."""
    a_owner, a_value, a_count = shingles(left, hashes)
    b_owner, b_value, b_count = shingles(right, hashes)
    owner, value = np.concatenate([a_owner, b_owner]), np.concatenate([a_value, b_value])
    weight = np.concatenate([weigh(a_value, a_count, weights), weigh(b_value, b_count, weights)])
    total = np.bincount(owner, weight, minlength=len(left))
    order = np.lexsort((value, owner))
    owner, value, weight = owner[order], value[order], weight[order]
    same = np.flatnonzero((owner[1:] == owner[:-1]) & (value[1:] == value[:-1]))
    shared = np.bincount(owner[same], np.minimum(weight[same], weight[same + 1]), minlength=len(left))
    return shared / np.maximum(total - shared, 1e-12)


def least_agreeing(min_similarity: float, lost: float = 1e-5) -> int:
    """How many samples two texts of ``min_similarity`` share at least, but for a part ``lost`` of such pairs."""
    n, total = BANDS * ROWS, 0.0
    for k in range(n + 1):
        total += math.comb(n, k) * min_similarity**k * (1 - min_similarity) ** (n - k)
        if total > lost:
            return k
    return n


def agreeing(a: str, b: str) -> Column:
    """How many samples agree between two sketches."""
    count = F.lit(BANDS * ROWS)
    for k in range(SKETCH):
        differ = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        count = count - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    return count


def may_match(a: str, b: str, reach: float, least: int, below: int = BANDS * ROWS + 1) -> Column:
    """Whether two texts can be no further apart than ``reach``, as their sketches tell.

    They share at least ``least`` samples and fewer than ``below``. Texts that close
    differ in little of their weight, so in few parities; that test loses no pair, and
    passes sketches without parities.
    """

    def differing(start: int) -> Column:
        # Loops over the arrays: written out, the join's generated method gets too long to be compiled.
        sides = [F.slice(side, SKETCH + start + 1, PARITIES // 2) for side in (a, b)]
        return F.aggregate(F.zip_with(*sides, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)

    apart = differing(0) + LEAST_WEIGHT * differing(PARITIES // 2)
    weight = (F.get(a, F.lit(SKETCH + PARITIES)) + F.get(b, F.lit(SKETCH + PARITIES))) * WEIGHT_UNIT
    return agreeing(a, b).between(least, below - 1) & F.coalesce(apart <= weight * (reach / (2 - reach) + 1e-6), F.lit(True))


def candidate_links(buckets: DataFrame) -> DataFrame:
    """Pairs ``text, leader`` for the texts of each bucket; the one in the largest buckets leads."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.max("band").alias("band")).where("size > 1")
    shared = buckets.join(sizes, ["bucket", "band"])
    reach = shared.groupBy("text").agg(F.sum("size").alias("reach"))
    ranked = shared.select("bucket", "band", "text").join(reach, "text")
    lead = ranked.groupBy("bucket").agg(
        F.max(F.struct("reach", "text"))["text"].alias("leader"), F.max("band").alias("band")
    )
    return ranked.join(lead, ["bucket", "band"]).where("text <> leader").select("bucket", "band", "text", "leader")


def bucket_members(met: DataFrame, classes: DataFrame, sketches: DataFrame) -> DataFrame:
    """The texts of each bucket with their sketch, class, and if they are ``apart`` from the class of its leader.

    ``met`` holds each bucket's texts with its ``leader``.
    """
    leads = met.select("bucket", "band", F.col("leader").alias("text")).distinct()
    members = met.select("bucket", "band", "text").union(leads)
    members = members.join(sketches, "text").join(classes, "text", "left").withColumn("class", F.coalesce("class", "text"))
    home = leads.join(classes, "text", "left").select("bucket", "band", F.coalesce("class", "text").alias("home"))
    return members.join(home, ["bucket", "band"]).withColumn("apart", F.col("class") != F.col("home")).transform(stored)


def crowded_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets with many pairs of a text outside the leader's class with any other."""
    keys = ["bucket", "band"]
    sizes = members.groupBy(*keys).agg(F.count_if("apart").alias("open"), F.count("*").alias("size"))
    crowded = sizes.where(F.col("open") * F.col("size") > CROWDED).select(*keys)
    return members.join(crowded, keys, "left_semi").select(*keys, "text", "sketch", "class", "home", "apart")


def pairs_with_hosts(members: DataFrame, turn: int, reach: float, least: int) -> DataFrame:
    """Pairs ``a, b`` of each text that is apart with a few of its leader's class, others each turn.

    In a large group of near copies most texts resemble many others but not each
    leader. A few more comparisons bring them into his class, and with it spare them
    those with all the rest. Hosts are repeated so that a bucket's texts are spread
    over many tasks.
    """
    keys = ["bucket", "band"]
    order = Window.partitionBy(*keys).orderBy(F.xxhash64("text", F.lit(turn)), "text")
    hosts = members.where("NOT apart").withColumn("n", F.row_number().over(order)).where(F.col("n") <= HOSTS)
    hosts = hosts.select(*keys, F.col("text").alias("host"), F.col("sketch").alias("host_sketch"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    guests = members.where("apart").select(*keys, "text", "sketch", F.pmod(F.xxhash64("text"), F.lit(SPREAD)).cast("int").alias("part"))
    pairs = guests.join(hosts, [*keys, "part"]).where(may_match("sketch", "host_sketch", reach, least))
    return pairs.select(F.least("text", "host").alias("a"), F.greatest("text", "host").alias("b")).distinct()


def with_joined_classes(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` after the classes of the linked texts ``a, b`` of ``found`` have become one."""
    classes = members.select("text", "class").distinct()
    for side in "ab":
        found = found.join(classes.withColumnsRenamed({"text": side, "class": f"{side}_class"}), side)
    joined = link_classes(found.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
    for column in ("class", "home"):
        new = joined.select(F.col("text").alias(column), F.col("class").alias("new"))
        members = members.join(new, column, "left").withColumn(column, F.coalesce("new", column)).drop("new")
    return members.withColumn("apart", F.col("class") != F.col("home")).transform(stored)


def matches_of_blocks(reach: float, least: int, below: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that finds the pairs of two blocks of texts that :func:`may_match` finds, many at a time."""
    most = reach / (2 - reach) + 1e-6
    half = SKETCH + PARITIES // 2

    def matches(seekers: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(seekers) and len(others):
            right = np.stack(others["sketch"]).view(np.uint64)
            texts, classes, apart = (others[c].to_numpy() for c in ("text", "class", "apart"))
            for text, group, sketch in zip(seekers["text"], seekers["class"], seekers["sketch"]):
                at = np.flatnonzero((classes != group) & (~apart | (texts > text)))
                differ = right[at] ^ sketch.view(np.uint64)
                samples = differ[:, :SKETCH] | differ[:, :SKETCH] >> np.uint64(2)
                samples = (samples | samples >> np.uint64(1)) & np.uint64(0x1111111111111111)
                distance = np.bitwise_count(differ[:, SKETCH:half]).sum(1) + LEAST_WEIGHT * np.bitwise_count(differ[:, half:-1]).sum(1)
                weight = (right[at, -1] + sketch.view(np.uint64)[-1]) * WEIGHT_UNIT
                agreed = BANDS * ROWS - np.bitwise_count(samples).sum(1, dtype=np.int64)
                close = (agreed >= least) & (agreed < below) & (distance <= weight * most)
                found += [(min(text, other), max(text, other)) for other in texts[at[close]]]
        return pd.DataFrame(found, columns=["a", "b"])

    return matches


def remaining_pairs(members: DataFrame, reach: float, least: int, below: int = BANDS * ROWS + 1) -> DataFrame:
    """Pairs ``a, b`` of texts that share a bucket but no class, and pass :func:`may_match`.

    The leader's own class is linked already: only the other texts look for
    partners. In large buckets both sides are dealt in blocks, so that a large
    bucket is spread over many tasks, and a task compares whole blocks.
    """
    keys = ["bucket", "band"]
    sizes = members.groupBy(*keys).agg(F.count("*").alias("size"), F.count_if("apart").alias("open")).where("open > 0")
    members = members.join(sizes, keys).withColumn("large", F.col("open") * F.col("size") > BLOCKWISE)
    few = members.where("NOT large").select(*keys, "text", "class", "apart", "sketch")
    sides = [few.withColumnsRenamed({c: f"{side}_{c}" for c in ("text", "class", "apart", "sketch")}) for side in "ab"]
    pairs = sides[0].where("a_apart").join(sides[1], keys).where(
        (F.col("a_class") != F.col("b_class"))
        & (~F.col("b_apart") | (F.col("a_text") < F.col("b_text")))
        & may_match("a_sketch", "b_sketch", reach, least, below)
    )
    pairs = pairs.select(F.least("a_text", "b_text").alias("a"), F.greatest("a_text", "b_text").alias("b"))

    large = members.where("large")
    large = large.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).withColumn("seekers", F.ceil(F.col("open") / BLOCK).cast("int"))

    def dealt(rows: DataFrame, own: str, other: str) -> GroupedData:
        """Each row in one block of its own side, and once for every block of the other side."""
        rows = rows.withColumn(own, F.pmod(F.xxhash64("text"), F.col(own)).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        # Both sides come from the same rows; aliases tell their columns apart.
        columns = [F.col(c).alias(c) for c in (*keys, "blocks", "seekers", "text", "class", "apart", "sketch")]
        return rows.select(*columns).groupBy(*keys, "blocks", "seekers")

    blocks = dealt(large.where("apart"), "seekers", "blocks").cogroup(dealt(large, "blocks", "seekers"))
    return pairs.union(blocks.applyInPandas(matches_of_blocks(reach, least, below), pairs.schema)).distinct()


def link_classes(links: DataFrame) -> DataFrame:
    """``text, class`` for linked texts: the smallest text of each connected component.

    Every round points each text at the smallest class around it and then at that
    class's own class, so long chains shrink fast.
    """
    edges = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(stored)
    classes = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("class")).withColumnRenamed("a", "text").transform(stored)
    while True:
        near = edges.join(classes, edges["b"] == classes["text"]).groupBy("a").agg(F.min("class").alias("near"))
        nearest = classes.join(near, classes["text"] == near["a"]).select("text", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        above = classes.select(F.col("text").alias("class"), F.col("class").alias("above"))
        moved = nearest.join(above, "class").select("text", "old", F.least("class", "above").alias("class")).transform(stored)
        if moved.where("class <> old").isEmpty():
            return moved.select("text", "class")
        classes = moved.drop("old")


def linked_texts(docs: DataFrame, text: str, min_similarity: float, leaders: int) -> DataFrame:
    """The different texts of ``docs`` as ``text, doc_id, class, n_links``: key, smallest id, and key of the class's first text.

    A text without words has no class, and a row for each id.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    frequencies, documents = document_frequencies(docs, text)
    weights = spark.sparkContext.broadcast(shingle_weights(frequencies, documents))

    @F.pandas_udf("array<long>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler, hashes = Sampler(), WordHashes()
        for batch in batches:
            out = np.full(len(batch), None, dtype=object)
            done = 0
            for group in text_groups(batch):
                owner, value, count = shingles(group, hashes)
                if len(owner):
                    weight = weigh(value, count, weights.value)
                    rows, bands = sampler.bands(owner, value, weight)
                    bands = np.hstack([bands, parities(owner, value, count, weight)])
                    for row, band in zip(rows, bands.view(np.int64)):
                        out[done + row] = band
                done += len(group)
            yield pd.Series(out)

    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for left, right in batches:
            parts = []
            for group in text_groups(left):
                done = sum(map(len, parts))
                parts.append(weighted_jaccard(group, right.iloc[done : done + len(group)].tolist(), weights.value, hashes))
            yield pd.Series(np.concatenate(parts) if parts else [])

    key = text_key(F.col(text))
    every = docs.select("doc_id", key.alias("text"), signature(F.col(text)).alias("bands"))
    every = every.groupBy("text", F.when(F.col("bands").isNull(), F.col("doc_id")).alias("own"))
    every = every.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")).transform(stored)
    signed = every.where("bands IS NOT NULL")
    buckets = signed.select("text", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "bucket"))
    sketches = signed.select("text", F.slice("bands", BANDS + 1, SKETCH + PARITIES + 1).alias("sketch"))
    # One row of each text: its smallest id is part of the key, so the copies of a text are dealt to different tasks.
    bodies = docs.select(key.alias("key"), F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col(text).alias("body"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        chosen = wanted.join(signed.select("text", F.coalesce("doc_id", F.lit(-1)).alias("id")), "text")
        found = bodies.join(chosen, (bodies["key"] == chosen["text"]) & (bodies["id"] == chosen["id"]))
        return found.select("text", "body").dropDuplicates(["text"])

    reach, least = 1 - min_similarity, least_agreeing(min_similarity)

    def possible(pairs: DataFrame) -> DataFrame:
        """The ``pairs`` that their sketches don't rule out."""
        for side in "ab":
            pairs = pairs.join(sketches.withColumnsRenamed({"text": side, "sketch": f"{side}_sketch"}), side)
        return pairs.where(may_match("a_sketch", "b_sketch", reach, least)).select("a", "b")

    def similar(pairs: DataFrame, body: DataFrame) -> DataFrame:
        """The ``pairs`` of different texts ``a, b`` that are similar by their exact comparison."""
        pairs = pairs.transform(stored)
        first = body.withColumnsRenamed({"text": "a", "body": "a_body"})
        # In the first rounds many texts meet few leaders: only those are moved.
        second = body.withColumnsRenamed({"text": "b", "body": "b_body"}).join(pairs.select("b").distinct(), "b", "left_semi")
        compared = pairs.join(first, "a").join(second, "b").select("a", "b", similarity("a_body", "b_body").alias("similarity"))
        return compared.where(F.col("similarity") >= min_similarity).select("a", "b").transform(stored)

    links = first = body = None
    left = buckets
    for _ in range(leaders):
        candidates = candidate_links(left).transform(stored)
        if first is None:
            first = candidates
            # All texts that share a bucket; later rounds find theirs among them.
            body = texts_of(candidates.select(F.explode(F.array("text", "leader")).alias("text")).distinct()).transform(stored)
        found = similar(possible(candidates.select(F.col("text").alias("a"), F.col("leader").alias("b")).distinct()), body)
        links = found if links is None else links.union(found)
        joined = found.withColumnsRenamed({"a": "text", "b": "leader"})
        left = candidates.join(joined, ["text", "leader"], "left_anti").select("text", "band", "bucket").transform(stored)
        if left.isEmpty():
            break
    members = bucket_members(first, link_classes(links), sketches)
    crowd, turn = crowded_buckets(members).transform(stored), 0
    apart, before = crowd.where("apart").count(), None
    # As long as a turn brings in a tenth of the texts; strangers gain nothing from more hosts.
    while apart and (before is None or apart <= 0.9 * before):
        found = similar(pairs_with_hosts(crowd, turn, reach, least), body)
        links, crowd, turn = links.union(found), with_joined_classes(crowd, found), turn + 1
        apart, before = crowd.where("apart").count(), apart
    if turn:
        members = bucket_members(first, link_classes(links), sketches)
    links = links.union(similar(remaining_pairs(members, reach, least), body))
    links = links.distinct()
    ends = links.select(F.col("a").alias("text")).union(links.select(F.col("b").alias("text")))
    degree = ends.groupBy("text").agg(F.count("*").alias("n_links"))
    members = every.select("text", "doc_id", F.when(F.col("bands").isNotNull(), F.col("text")).alias("own"))
    members = members.join(link_classes(links), "text", "left").join(degree, "text", "left")
    return members.select("text", "doc_id", F.coalesce("class", "own").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


@keeps_underscored
def near_duplicate_classes(docs: DataFrame, text: str = "text", min_similarity: float = 0.8, leaders: int = 3) -> DataFrame:
    """Group documents whose texts are equal or near-equal; adds ``class_id`` and ``n_links``.

    ``docs`` must hold ``doc_id``. ``class_id`` is the smallest id in the
    document's class, its own id if it resembles no other; ``n_links`` counts the
    different texts it was found to match. Texts without words, null ones
    included, resemble nothing. Repeated rows are equal texts and share a class;
    null ids never name a class that has another id.

    ``leaders`` is how many texts of a bucket are compared with the others before
    all pairs that are left are; it changes the work, not the classes.
    """
    members = linked_texts(docs, text, min_similarity, leaders).where("class IS NOT NULL")
    names = members.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    named = members.join(names, "class").select(F.col("text").alias("_text"), F.length("class").alias("_size"), "class_id", "n_links")
    marked = with_replaced(docs, {"_text": text_key(F.col(text)), "_size": F.lit(16)})
    out = marked.drop("class_id", "n_links").join(named, ["_text", "_size"], "left").drop("_text", "_size")
    return with_replaced(out, {"class_id": F.coalesce("class_id", "doc_id"), "n_links": F.coalesce("n_links", F.lit(0)).cast("long")})


@keeps_underscored
def one_of_each_class(docs: DataFrame, text: str = "text", min_similarity: float = 0.8, leaders: int = 3) -> DataFrame:
    """One row of ``docs`` for each class of equal or near-equal texts, that with the smallest id.

    Rows are told apart by id and text together, so null and repeated ids are
    as good as others. Texts without words resemble nothing: one row stays for each id.
    """
    members = linked_texts(docs, text, min_similarity, leaders)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text")
    first = members.where("class IS NOT NULL").groupBy("class").agg(F.min(order).alias("first")).select("first.text", "first.doc_id")
    chosen = first.union(members.where("class IS NULL").select("text", "doc_id"))
    chosen = chosen.select(F.col("text").alias("_text"), F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_unnamed"))
    keys = {"_text": text_key(F.col(text)), "_id": F.coalesce("doc_id", F.lit(-1)), "_unnamed": F.col("doc_id").isNull()}
    found = with_replaced(docs, keys).join(chosen, list(keys), "left_semi")
    return found.dropDuplicates(list(keys)).drop(*keys)


def text_key(text: Column) -> Column:
    """A 128-bit name for a text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))
