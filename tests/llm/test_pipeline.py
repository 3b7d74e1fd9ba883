"""Stages of the corpus pipeline on rows that ids don't tell apart."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts_of(df) -> list:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(30)) for w in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (1, three), (4, ""), (4, ""), (5, None), (None, "")]
    docs = spark.createDataFrame([(*r, "en", "x", 0) for r in rows], SCHEMA)
    kept = texts_of(corpus_pipeline.distinct_documents(spark, docs, ""))
    assert kept == sorted([(1, one), (None, two), (1, three), (4, ""), (5, None), (None, "")], key=str)


def test_leaking_documents_go_whatever_their_id(spark, tmp_path):
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {item} after"), (None, "clean"), (3, item), (3, "also clean"), (4, None)]
    docs = spark.createDataFrame([(*r, "en", "x", 0) for r in rows], SCHEMA)
    kept = texts_of(corpus_pipeline.documents_without_leaks(spark, docs, str(tmp_path)))
    assert kept == sorted([(None, "clean"), (3, "also clean"), (4, None)], key=str)
