"""Token counts equal what the tokenizers library finds."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import token_counts
from marketlens.llm.token_counts import WordCounter, character_classes, compile_vocabulary, count_tokens, read_byte_bpe

PIECES = [
    "'", "s", "t", "re", "ve", "m", "ll", "d", " ", "  ", "\n", "\t", "a", "B", "9", "½", "!", "..", "é", "日", " ", "\x1c", "😀",
    "<|endoftext|>", "r", "v", "l", "e", "' ", "ٱ", "\U0010ffff",
]


@pytest.fixture(scope="module")
def byte_file(tokenizer_file) -> str:
    return os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(byte_file):
    bpe = read_byte_bpe(byte_file)
    return token_counts.TokenCounter(bpe, compile_vocabulary(bpe), character_classes())


def library_counts(path: str, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_random_texts(counter, byte_file):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(5000)]
    assert counter.count(texts).tolist() == library_counts(byte_file, texts)


def test_long_texts_are_cut_without_a_trace(counter, byte_file, monkeypatch):
    text = "".join(random.Random(2).choices(PIECES, k=20_000))
    pieces = token_counts.cut(text, 500)
    assert len(pieces) > 20 and "".join(pieces) == text
    cut = token_counts.cut
    monkeypatch.setattr(token_counts, "cut", lambda part: cut(part, 500))
    assert counter.count([text]).tolist() == library_counts(byte_file, [text])


def test_words_emit_their_count_when_complete():
    import numpy as np

    words = {b"a": 1, b"ab": 2, b"cab": 2, b"cb": 1}
    compiled = WordCounter.compile(words)
    asked = [b"a", b"ab", b"cab", b"cb", b"c", b"b", b"abc"]
    sizes = np.array([len(w) for w in asked])
    counts = compiled.count(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert counts.tolist() == [words.get(w, 0) for w in asked]


def test_odd_rows_and_empty_tables(spark, odd_documents, byte_file):
    rows = odd_documents.select("text", count_tokens(F.col("text"), byte_file).alias("n")).collect()
    assert [r.n for r in rows] == library_counts(byte_file, [r.text or "" for r in rows])
    assert odd_documents.limit(0).select(count_tokens(F.col("text"), byte_file)).collect() == []
