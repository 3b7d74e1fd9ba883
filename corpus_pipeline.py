"""The training-corpus pipeline: documents in, clean and tokenized documents out.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before
it kept, and returns a DataFrame. :func:`run` stores every stage's result as
Parquet in the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import encode
from marketlens.llm.common import read_table
from marketlens.llm.decontamination import find_leaks
from marketlens.llm.jobs import quality_model
from marketlens.llm.line_dedup import drop_frequent_lines
from marketlens.llm.line_quality import score_quality
from marketlens.llm.near_duplicates import one_of_each_class, text_key
from marketlens.session import work_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are good with a probability of 0.7 or more; null and empty texts are judged as one empty line."""
    scored = docs.select(*COLUMNS, score_quality(F.col("text"), quality_model(spark, data_dir)).alias("score"))
    return scored.where("score >= 0.7").select(*COLUMNS)


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with lines that ten or more share left only where they come first; emptied documents go."""
    cut = drop_frequent_lines(docs.select(*COLUMNS), min_documents=10, keep_first=True)
    cut = cut.where((F.col("n_dropped") == 0) | (F.btrim("kept_text", F.lit(" \t\n\r")) != ""))
    return cut.select(
        "doc_id", F.col("kept_text").alias("text"), "lang", "source", F.length("kept_text").cast("long").alias("n_chars")
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-equal ones, that with the smallest id."""
    return one_of_each_class(docs.select(*COLUMNS))


def documents_without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; their texts tell them apart, as ids can be null or repeated."""
    keyed = docs.select(*COLUMNS, text_key(F.col("text")).alias("text_key"))
    leaks = find_leaks(keyed, read_table(spark, data_dir, "benchmark"), doc_id="text_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("text_key")).distinct(), "text_key", "left_anti").select(*COLUMNS)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to; a null or empty text has no ids and decodes to none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = docs.select(*COLUMNS, encode(docs, path).alias("t"))
    return tokens.select(*COLUMNS, F.col("t.ids").alias("token_ids"), "t.decoded", F.size("t.ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", documents_without_repeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", documents_without_leaks),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
