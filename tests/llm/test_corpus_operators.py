"""Operators that compare documents with each other or with stored data."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.decontamination import find_leaks
from marketlens.llm.line_dedup import drop_frequent_lines
from marketlens.llm.line_rules import clean_lines
from marketlens.llm.url_filter import filter_urls
from marketlens.llm import near_duplicates
from marketlens.llm.near_duplicates import (
    WordHashes,
    document_frequencies,
    near_duplicate_classes,
    pairs_with_hosts,
    shingle_weights,
    weighted_jaccard,
)
from marketlens.llm.warc import archive, page_records, stored_records


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_frequent_lines_match_a_direct_count(spark, odd_documents):
    rng = random.Random(3)
    pool = [f"line {k}" for k in range(40)]
    rows = [(k, "\n".join(rng.choice(pool[: 1 + k % 40]) + rng.choice(("", " ", "\t")) for _ in range(6)) + f"\nown {k}") for k in range(10, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for limit in (2, 10, 60):
        got = {r.doc_id: r for r in drop_frequent_lines(docs, min_documents=limit).collect()}
        count = Counter(x for _, t in rows for x in {y.strip() for y in t.split("\n")})
        for doc_id, text in rows:
            kept = [x for x in text.split("\n") if not x.strip() or count[x.strip()] < limit]
            assert got[doc_id].kept_text == "\n".join(kept)
            assert got[doc_id].n_dropped == got[doc_id].n_lines - len(kept)
    odd = drop_frequent_lines(odd_documents).collect()
    assert len(odd) == odd_documents.count() and all(r.n_dropped == 0 for r in odd)
    assert drop_frequent_lines(docs.limit(0)).count() == 0


def test_the_first_occurrence_of_a_line_can_stay(spark):
    docs = spark.createDataFrame([(k, f"shared\nown {k}\nSHARED ") for k in range(50)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in drop_frequent_lines(docs, min_documents=10, keep_first=True).collect()}
    assert got[0] == "shared\nown 0"
    assert all(got[k] == f"own {k}" for k in range(1, 50))


def test_near_duplicates_share_a_class(spark, odd_documents):
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(12)]
    rows, truth = [], {}
    for k, text in enumerate(base):
        for copy in range(4):
            changed = list(text)
            if copy:
                changed[rng.randrange(120)] = "changed"
            truth[len(rows)] = 4 * k
            rows.append((len(rows), " ".join(changed)))
    half = base[0][:60] + words(rng, 60)  # half of another text is no near duplicate
    truth[len(rows)] = len(rows)
    rows.append((len(rows), " ".join(half)))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == truth
    odd = near_duplicate_classes(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert sorted(r.class_id for r in odd if r.doc_id is not None) == [1, 1, 2, 2, 3, 4]


def test_texts_that_only_resemble_a_leaders_match_join_its_class(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(30):  # each text resembles the next (0.85), but not the one after it (0.75)
        text, new = words(rng, 200), words(rng, 200)
        rows += [(len(rows) + k, " ".join(new[: 12 * k] + text[12 * k :])) for k in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {k: k - k % 7 for k in range(len(rows))}


def test_a_crowd_of_near_copies_is_one_class(spark, monkeypatch):
    """Copies with some words changed resemble many others, not all; classes are those that all pairs give."""
    rng = random.Random(7)
    base, texts = words(rng, 100), []
    for _ in range(260):
        text = list(base)
        for _ in range(rng.choice((0, 1, 2, 2, 3, 5))):
            text[rng.randrange(100)] = rng.choice(base) + "x"
        texts.append(" ".join(text))
    texts += [" ".join(words(rng, 100)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = shingle_weights(*document_frequencies(docs, "text"))
    want = list(range(len(texts)))
    for k, text in enumerate(texts):
        near = np.flatnonzero(weighted_jaccard([text] * k, texts[:k], weights, WordHashes()) >= 0.8)
        own = {want[i] for i in near} | {k}
        want = [min(own) if c in own else c for c in want]
    met = []
    monkeypatch.setattr(near_duplicates, "CROWDED", 50)
    monkeypatch.setattr(near_duplicates, "pairs_with_hosts", lambda *a: met.append(1) or pairs_with_hosts(*a))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(want))
    assert met


def test_only_texts_with_samples_in_common_are_compared(spark):
    """Sketches made up for the test: 60 texts of one bucket, of which the last two share 60 of 64 samples."""
    rng = random.Random(5)
    sketches = [[rng.randrange(16) for _ in range(64)] for _ in range(59)]
    sketches.append([(n + 1) % 16 if k < 4 else n for k, n in enumerate(sketches[-1])])
    packed = [[sum(n << 4 * k for k, n in enumerate(s[i : i + 16])) for i in range(0, 64, 16)] for s in sketches]
    packed = [[v - (1 << 64) if v >> 63 else v for v in row] for row in packed]
    rows = [(1, 0, f"t{k:02}", f"t{k:02}", 0.3, True, row) for k, row in enumerate(packed)]
    members = spark.createDataFrame(rows, "bucket long, band int, text string, class string, far double, apart boolean, sketch array<long>")
    least = near_duplicates.least_agreeing(0.8)
    pairs = near_duplicates.remaining_pairs(members, 0.2, least, 65)
    assert [tuple(r) for r in pairs.collect()] == [("t58", "t59")]
    assert near_duplicates.remaining_pairs(members, 0.2, 60, 61).count() == 1
    assert near_duplicates.remaining_pairs(members, 0.2, 61, 65).isEmpty()


@pytest.mark.parametrize("blockwise", [0, 20_000])
def test_edited_copies_below_the_threshold_are_not_read(spark, monkeypatch, blockwise):
    """Copies of a text, each with words of its own in 14 places, are about 0.7 alike, but for two that are nearly equal."""
    rng = random.Random(9)
    base, texts = words(rng, 400), []
    for _ in range(60):
        text = list(base)
        for place in rng.sample(range(0, 400, 5), 14):
            text[place] = words(rng, 1)[0]
        texts.append(text)
    texts.append([*texts[-1][:-1], "end"])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    left, remaining = [], near_duplicates.remaining_pairs

    def counted(*args):
        left.append(remaining(*args).count())
        return remaining(*args)

    monkeypatch.setattr(near_duplicates, "BLOCKWISE", blockwise, raising=False)
    monkeypatch.setattr(near_duplicates, "remaining_pairs", counted)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {k: min(k, 59) for k in range(61)}
    assert sum(left) <= 60


@pytest.mark.parametrize("operator", [drop_frequent_lines, clean_lines, filter_urls, near_duplicates.near_duplicate_classes])
def test_columns_named_like_helpers_stay(spark, operator):
    names = ("_places", "_doc", "_words", "_rule", "_text", "_size", "input_doc")
    rows = [(k, f"http://x.org/ line {k}", *range(len(names))) for k in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "_body", *names])
    got = operator(docs, "_body")
    assert got.columns[: len(docs.columns)] == docs.columns
    assert sorted(map(tuple, got.select(*docs.columns).collect())) == rows


def test_leaks_are_found_with_small_changes(spark, odd_documents):
    rng = random.Random(9)
    items = [(k, " ".join(words(rng, n))) for k, n in enumerate((15, 30, 57, 3))] + [(9, None), (10, "")]
    def rest() -> str:
        return " ".join(words(rng, 80))

    edge = "other " + items[1][1].split(" ", 1)[1]  # the first word differs
    middle = items[0][1].split()
    middle[7] = "other"  # too many runs of five change in a short item
    rows = [(k, f"{rest()} {t} {rest()}") for k, t in enumerate((items[0][1].upper(), edge, items[2][1], " ".join(middle), "", items[3][1]))]
    docs = odd_documents.select("doc_id", "text").where("doc_id > 9").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert all(r.first_word == 80 and r.similarity >= 0.8 for r in found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_at_a_documents_edge(spark):
    rng = random.Random(10)
    item, rest = words(rng, 38), words(rng, 50)
    texts = [rest + item[:-1], item[1:] + rest, item[:-1], item[1:], rest + item[:20]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(0, 50, 37), (1, 0, 37), (2, 0, 37), (3, 0, 37)}


def test_no_leak_is_lost_by_its_fingerprint(spark):
    rng = random.Random(11)
    items = [words(rng, 59) for _ in range(400)]
    docs, benchmark = (
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
        for texts in ([words(rng, 6) + t[6:] for t in items], items)
    )
    found = find_leaks(docs, benchmark, item_id="doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(400)}
    assert max(r.distance for r in found) > 15


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 40
    rows = [(5, "u5", long), (2, "u2", long), (9, None, long), (3, "u3", "short"), (4, "u4", "short"), (7, "u7", None), (8, "a\nb", "\r\n\r\nWARC/1.1\r\n")]
    folder = archive(page_records(spark.createDataFrame(rows, "page_id long, url string, html string")))
    stored = spark.read.format("warc").load(folder)
    got = {int(r.record_id): r for r in stored.collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        body, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        revisit = page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", "2") if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else body)
    assert stored.where(F.col("record_type") == "revisit").count() == 2
    assert stored.where("payload_digest IN ('x') AND record_type = 'response'").count() == 0
    reported = {int(r.record_id): r for r in stored_records(spark, folder).collect()}
    assert {k: (r.payload_bytes, r.payload_digest, r.refers_to) for k, r in reported.items()} == {
        k: (r.payload_bytes, r.payload_digest, r.refers_to) for k, r in got.items()
    }


def test_a_damaged_payload_shows(spark):
    page = spark.createDataFrame([(1, "u", "<p>as it was</p>")], "page_id long, url string, html string")
    changed = page_records(page).withColumn("payload", F.encode(F.lit("<p>damaged</p>"), "UTF-8"))  # made up for this test
    r = stored_records(spark, archive(changed)).first()
    assert (r.payload_bytes, r.payload_digest) == (14, hashlib.sha256(b"<p>damaged</p>").hexdigest())
