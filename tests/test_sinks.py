"""Stored tables: snapshot replacement, keyed merges, CSV logs and exports round-trip."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparison import spark_rows
from marketlens import schemas
from marketlens.sinks.csvlog import CsvLog
from marketlens.sinks.tables import TableStore, export_csv_json, read_exported_csv

T1 = dt.datetime(2025, 1, 1, 0, 5)
T2 = dt.datetime(2025, 1, 1, 12, 5)


def _agg(spark, rows):
    return spark.createDataFrame(rows, schemas.CATEGORY_AGG)


def test_replacing_a_snapshot_leaves_the_others(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="marketlens-store-"))
    store.replace_snapshots(_agg(spark, [("Dex", T1, 1.0, 2.0), ("Dex", T2, 3.0, 4.0)]), "category_agg")
    store.replace_snapshots(_agg(spark, [("Dex", T2, 5.0, 6.0)]), "category_agg")
    store.replace_snapshots(_agg(spark, [("Dex", T2, 5.0, 6.0)]), "category_agg")
    got = sorted((r.ingestion_time, r.mcap) for r in store.read("category_agg").collect())
    assert got == [(T1, 1.0), (T2, 5.0)]
    counts = {r.ingestion_time: r.row_count for r in store.snapshot_counts("category_agg").collect()}
    assert counts == {T1: 1, T2: 1}


KEYED = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("at", T.TimestampType()), T.StructField("v", T.DoubleType()),
])


def test_csv_log_appends_each_document_once(spark):
    log = CsvLog(spark, tempfile.mkdtemp(prefix="marketlens-log-") + "/shares", schemas.MARKET_CAP_SHARE)
    rows = spark.createDataFrame(
        [(1, "btc", 60.0, T1, T1.date(), "00:05:00.000000"), (1, "eth", None, T1, T1.date(), "00:05:00.000000")],
        T.StructType([T.StructField("doc_id", T.LongType())] + schemas.MARKET_CAP_SHARE.fields),
    )
    assert log.append_new(rows) == 1
    assert log.append_new(rows) == 0
    back = sorted(map(tuple, log.read().collect()), key=str)
    assert back == sorted([("btc", 60.0, T1, T1.date(), "00:05:00.000000"),
                           ("eth", None, T1, T1.date(), "00:05:00.000000")], key=str)


def test_export_round_trip(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("date_history", T.ArrayType(T.LongType())),
        T.StructField("tvl_history", T.ArrayType(T.DoubleType())), T.StructField("mcap", T.DoubleType()),
    ])
    df = spark.createDataFrame([(1, [1, 2], [12345678.5, None], 1.5), (2, None, None, None)], schema)
    folder = tempfile.mkdtemp(prefix="marketlens-export-")
    csv_path, json_path = export_csv_json(df, folder)
    assert spark_rows(read_exported_csv(spark, csv_path, schema)) == spark_rows(df)
    assert spark_rows(spark.read.schema(schema).json(json_path)) == spark_rows(df)
    header = spark.read.text(csv_path).where(F.col("value").startswith("id,")).count()
    assert header == spark.read.text(csv_path).inputFiles().__len__()
