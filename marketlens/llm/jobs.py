"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<table>.parquet``: ``documents`` (doc_id,
text), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_quality, toxicity
from marketlens.llm.bpe import encode
from marketlens.llm.common import read_table
from marketlens.llm.decontamination import find_leaks
from marketlens.llm.html_text import extract_text
from marketlens.llm.labels import fold, labelled_texts
from marketlens.llm.line_dedup import drop_frequent_lines
from marketlens.llm.line_rules import clean_lines
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.url_filter import UrlRule, filter_urls
from marketlens.llm.warc import archive, page_records, stored_records

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Most labelled documents that a classifier is trained on.
TRAINING_DOCUMENTS = 4_000


def judge_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the line rules' verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_share",
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules=URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the place and similarity of the passage."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = docs.select("doc_id", encode(docs, path).alias("t")).select("doc_id", "t.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether they exceed ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page in WARC files, then report each record as the archive gives it back."""
    pages = read_table(spark, data_dir, "pages")
    stored = stored_records(spark, archive(page_records(pages)))
    id_type = pages.schema["page_id"].dataType
    return stored.select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-equal documents, named by the smallest id in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "n_links")


def quality_model(spark: SparkSession, data_dir: str) -> line_quality.QualityModel:
    """The line model trained on labelled documents outside the third quarter of the folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    return line_quality.train(*labelled_texts(docs, labels, "quality", held_out, TRAINING_DOCUMENTS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, judged by its lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        line_quality.score_quality(F.col("text"), quality_model(spark, data_dir)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(*labelled_texts(docs, labels, "toxic", held_out, TRAINING_DOCUMENTS))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.score_toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
