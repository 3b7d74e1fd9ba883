"""Hand-worked cases: JSON validity, CSV fidelity, missing columns, correlation without shared dates."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.sinks.tables import TableStore, export_csv_json, read_exported_csv
from marketlens.sources.documents import (
    is_valid_array,
    is_valid_json,
    is_valid_object,
    payload_problems,
    scan_category_catalog,
    scan_market_overview,
)
from marketlens.sources.landed import read_landed
from marketlens.streaming.history import price_store, run_price_stream


@pytest.mark.parametrize(
    ("payload", "valid", "is_object", "is_array"),
    [
        ('{"tvl": []}', True, True, False),
        ('{"tvl": []} junk', False, False, False),
        ("[1, 2]", True, False, True),
        ("[1], [2]", False, False, False),
        ("null", True, False, False),
        ("5", True, False, False),
        ('"slow down"', True, False, False),
        ('{"tvl": [', False, False, False),
        ("", False, False, False),
        (None, False, False, False),
    ],
)
def test_json_validity(spark, payload, valid, is_object, is_array):
    row = spark.createDataFrame([(payload,)], "payload string").select(
        is_valid_json().alias("v"), F.coalesce(is_valid_object(), F.lit(False)).alias("o"), F.coalesce(is_valid_array(), F.lit(False)).alias("a")
    ).first()
    assert (row.v, row.o, row.a) == (valid, is_object, is_array)


def test_payload_problems_by_hand(spark):
    tvl = [(1, "a", '{"tvl": []}'), (2, "b", "null"), (3, "c", '{"tvl": []} junk'), (4, "d", '{"message": "unknown"}')]
    market = [(5, "global", "5"), (6, "charts", "[]"), (7, "global", '{"data": {"updated_at": null}}')]
    problems = payload_problems(
        spark.createDataFrame(tvl, "doc_id long, slug string, payload string"),
        spark.createDataFrame(market, "doc_id long, source string, payload string"),
    )
    assert {r.doc_id: r.problem for r in problems.collect()} == {
        2: "wrong_shape", 3: "invalid_json", 4: "error_body", 5: "wrong_shape", 7: "missing_updated_at",
    }


def test_csv_keeps_outer_spaces_and_microseconds(spark, tmp_path):
    when = datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=timezone.utc)
    df = spark.createDataFrame([(" padded name ", when)], "name string, at timestamp")
    csv, _ = export_csv_json(df, str(tmp_path))
    assert read_exported_csv(spark, csv, df.schema).collect() == df.collect()


def test_a_feed_without_a_declared_column_is_rejected(spark, tmp_path):
    points = spark.createDataFrame([], schemas.LANDED["price_points"])
    points.drop("price").write.parquet(str(tmp_path / "a/price_points.parquet"))
    with pytest.raises(ValueError, match="price .missing"):
        read_landed(spark, str(tmp_path / "a"), "price_points")
    points.withColumn("price", F.lit("1")).write.parquet(str(tmp_path / "b/price_points.parquet"))
    with pytest.raises(ValueError, match="price .string"):
        read_landed(spark, str(tmp_path / "b"), "price_points")


def test_a_later_file_without_a_column_is_rejected(spark, tmp_path):
    folder = tmp_path / "price_points.parquet"
    at = datetime(2025, 1, 2, tzinfo=timezone.utc)
    points = spark.createDataFrame([("a", "usd", 1, 2.0, None, None, at, None)], schemas.LANDED["price_points"])
    points.write.parquet(str(folder))
    assert read_landed(spark, str(tmp_path), "price_points").count() == 1
    run_price_stream(spark, str(tmp_path), str(tmp_path / "stream"))
    points.drop("price").write.mode("append").parquet(str(folder))
    with pytest.raises(ValueError, match="price .missing"):
        read_landed(spark, str(tmp_path), "price_points")
    # The stream has seen good files only; the bad one stops it before anything is stored.
    with pytest.raises(StreamingQueryException, match="price .missing"):
        run_price_stream(spark, str(tmp_path), str(tmp_path / "stream"))
    assert price_store(spark, str(tmp_path / "stream/price_history")).read().count() == 1


def test_loading_one_fetch_keeps_the_day_s_other_fetches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for table in ("market_cap_share", "market_totals", "overall_defi_share", "crypto_category"):
        schema, column = schemas.TABLES[table], schemas.SNAPSHOT_COLUMN[table]
        for hour in (6, 12, 12):
            at = datetime(2025, 1, 2, hour, tzinfo=timezone.utc)
            row = spark.createDataFrame([tuple(at if f.name == column else None for f in schema)], schema)
            store.replace_snapshots(row, table)
        assert sorted(r[0].hour for r in store.read(table).select(column).collect()) == [6, 12]


def test_catalog_and_overview_by_hand(spark):
    """Made-up responses: a list, statistics, an overview with gaps, and one cut off."""
    at = datetime(2025, 1, 2, tzinfo=timezone.utc)
    stats = [{"id": "dex ", "name": "Dex ", "market_cap": None, "volume_24h": 2.5, "updated_at": "2025-01-01T00:00:01.5Z"}] * 2
    overview = {"All": {"locked_usd": 5, "volume_usd": 7.5}, "Dexes": {"locked_usd": 3, "change_1d": None}, "New": {"locked_usd": 1}}
    payloads = [("category_list", json.dumps([{"category_id": "l1", "name": "Layer 1"}])), ("category_stats", json.dumps(stats)),
                ("market_overview", json.dumps(overview)), ("market_overview", '{"All": {"locked_usd"')]
    rows = spark.createDataFrame([(k, s, at, p) for k, (s, p) in enumerate(payloads)], schemas.LANDED["catalog_documents"])
    catalog = scan_category_catalog(rows.where("source <> 'market_overview'")).orderBy("doc_id", "position").collect()
    assert [(r.source, r.position, r.category_id, r.name, r.market_cap, r.volume_24h) for r in catalog] == [
        ("category_list", 1, "l1", "Layer 1", None, None), ("category_stats", 1, "dex ", "Dex ", None, 2.5), ("category_stats", 2, "dex ", "Dex ", None, 2.5),
    ]
    assert [r.updated_at and r.updated_at.microsecond for r in catalog] == [None, 500000, 500000]
    table = scan_market_overview(rows.where("source = 'market_overview'"), ["All", "Dexes", "Payments"])
    assert sorted(tuple(r)[2:] for r in table.collect()) == [
        ("change_1d", None, None, None), ("locked_usd", 5.0, 3.0, None), ("volume_usd", 7.5, None, None),
    ]
