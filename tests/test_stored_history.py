"""Hand-worked cases of history repair, source comparison, poll checks and CSV scans. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.history import snapshot_changes, tvl_reconciliation
from marketlens.operators.market import daily_overview
from marketlens.operators.quality import poll_quality
from marketlens.operators.ranking import first_and_last
from marketlens.plans import protocols, refresh
from marketlens.sinks.tables import CSV_OPTIONS, TableStore
from marketlens.sources.csv import scan_csv

T1, T2, T3 = (dt.datetime(2025, 1, d, 0, 5) for d in (1, 2, 3))


def test_changes_count_repeats(spark):
    columns = "ingestion_time timestamp, a string, b array<string>"
    before = spark.createDataFrame([(T1, "x", ["1"]), (T1, "x", ["1"]), (T1, None, None), (T2, "gone", [])], columns)
    after = spark.createDataFrame([(T1, "x", ["1"])] * 3 + [(T1, None, None), (T3, "new", None)], columns)
    assert sorted(map(tuple, snapshot_changes(before, after).collect())) == [(T1, 3, 4, 1, 0), (T2, 1, 0, 0, 1), (T3, 0, 1, 1, 0)]


def test_rebuild_repairs_once_and_again_after_a_stop(spark, tiny_dir, tmp_path):
    tables = TableStore(spark, str(tmp_path / "t"))
    right = protocols.protocol_ranks(spark, tiny_dir)
    times = [r[0] for r in right.select("ingestion_time").distinct().orderBy("ingestion_time").limit(2).collect()]
    stray = right.where(F.col("ingestion_time") == times[0]).withColumn("ingestion_time", F.lit(dt.datetime(2020, 1, 1)))
    # A faulty table: the first poll only, and one that never landed; the other table is missing altogether.
    tables.replace_all_snapshots(right.where(F.col("ingestion_time") == times[0]).union(stray), "protocol_data")
    first = refresh.rebuild_history(spark, tiny_dir, tables).where("table_name = 'protocol_data'")
    changes = {r.ingestion_time: (r.rows_before, r.rows_after, r.added, r.removed) for r in first.collect()}
    n = stray.count()
    assert changes[times[0]] == (n, n, 0, 0) and changes[dt.datetime(2020, 1, 1)] == (n, 0, 0, n) and changes[times[1]][0] == 0
    assert snapshot_changes(tables.read("protocol_data"), right).where("added + removed > 0").isEmpty()
    # A stop while the second table was written: half of its polls are missing.
    tables.replace_all_snapshots(right.where(F.dayofmonth("ingestion_time") > 15), "protocol_data")
    refresh.rebuild_history(spark, tiny_dir, tables)
    again = refresh.rebuild_history(spark, tiny_dir, tables)
    assert again.where("added + removed > 0 OR rows_before <> rows_after").isEmpty() and again.count() > 0


def test_stored_snapshots_are_copied_file_by_file(spark, tmp_path):
    days = [("Dex", T1, 1.0, 2.0), ("Lend", T1, 3.0, 4.0), ("Dex", T2, 5.0, None)]
    first, second = TableStore(spark, str(tmp_path / "a")), TableStore(spark, str(tmp_path / "b"))
    first.replace_all_snapshots(spark.createDataFrame(days, schemas.CATEGORY_AGG), "category_agg")
    second.replace_all_snapshots(spark.createDataFrame([("Old", T3, 0.0, 0.0)], schemas.CATEGORY_AGG), "category_agg")
    second.replace_all_snapshots(first.read("category_agg"), "category_agg", packed=True)
    assert sorted(map(tuple, second.read("category_agg").collect())) == days[:1] + days[2:] + days[1:2]
    assert len(second.read("category_agg").inputFiles()) == len(first.read("category_agg").inputFiles()) == 2


def test_reconciliation_keeps_what_one_side_has(spark):
    polls = [("a", T1, 5.0), ("a", T1 + dt.timedelta(hours=9), 7.0), ("a", T1, 6.0), ("b", T2, None), ("a", T2, 3.0), (None, T1, 1.0)]
    points = [
        ("a", T1, T1.replace(minute=0), 4.0), ("a", T2, T1.replace(minute=0), 3.0), ("a", T2, T1.replace(hour=5), 9.0),
        ("c", T1, T2, 1.0), ("c", T1, T3, 1.0), ("b", T1, T2, 0.0),
    ]
    got = tvl_reconciliation(
        spark.createDataFrame(polls, "slug string, ingestion_time timestamp, native_tvl double"),
        spark.createDataFrame(points, "slug string, fetched_at timestamp, ts timestamp, totalLiquidityUSD double"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("a", T1.date(), True, True, 6.0, 3.0, 1.0), ("a", T2.date(), True, False, 3.0, None, None),
        ("b", T2.date(), True, True, None, 0.0, None), ("c", T2.date(), False, True, None, 1.0, None),
    ]


def test_poll_checks(spark):
    def row(at, key, **known):
        full = dict(id=key, category="Dex", mcap=1.0, tvl=1.0, chains=["Eth"], chainTvls='{"Eth": 1}', fetched_at=at, landed_at=at) | known
        return tuple(full.get(f.name) for f in schemas.PROTOCOL_SNAPSHOTS)

    rows = [
        row(T1, "1"), row(T1, "1", landed_at=T3), row(T1, "2", mcap=float("nan"), tvl=0.0), row(T1, "2", chains=[]), row(T1, "3"),
        row(T3, "2", category=None, chains=["eth"]), row(T3, "02", chains=["Eth", None], chainTvls='{"Eth": "1"}'),
        row(T3, "4", chains=["Eth"], chainTvls="{"), row(T3, "5", chains=None, chainTvls=None), row(T3, "6", chains=[None], chainTvls="{"),
    ]
    got = poll_quality(spark.createDataFrame(rows, schemas.PROTOCOL_SNAPSHOTS)).collect()
    assert {r.check_name: (r.checked, r.failed) for r in got if r.fetched_at == T1} == {
        "repeated_row": (5, 1), "vanished_id": (0, 0), "conflicting_id": (4, 2), "no_category": (4, 0), "no_mcap": (4, 1), "no_tvl": (4, 1),
        "no_chains": (4, 1), "unpriced_chain": (4, 0),
    }
    assert {r.check_name: (r.checked, r.failed) for r in got if r.fetched_at == T3} == {
        "repeated_row": (5, 0), "vanished_id": (3, 2), "conflicting_id": (5, 0), "no_category": (5, 1), "no_mcap": (5, 0), "no_tvl": (5, 0),
        "no_chains": (5, 1), "unpriced_chain": (5, 3),
    }


def test_overview_takes_each_measure_on_its_own(spark):
    a = spark.createDataFrame([(T1, 1.0, 5.0), (T1.replace(hour=9), 2.0, None), (T1.replace(hour=9), 3.0, None), (T2, None, None)], "t timestamp, x double, y double")
    b = spark.createDataFrame([(T3.date(), 4.0), (None, 9.0)], "d date, z double")
    got = daily_overview([(a, "t", {"x": F.col("x"), "y": F.col("y")}), (b, "d", {"z": F.col("z")})])
    assert sorted(map(tuple, got.collect())) == [(T1.date(), 3.0, 5.0, None), (T2.date(), None, None, None), (T3.date(), None, None, 4.0)]


def test_first_and_last_rows(spark):
    rows = spark.createDataFrame([(2, "b", 1), (None, "a", 2), (2, "a", 3)], "k int, s string, v int")
    got = first_and_last(rows, ["k", "s"], 2)
    assert got.columns == ["side", "position", "k", "s", "v"]
    assert sorted((r.side, r.position, r.v) for r in got.collect()) == [("first", 1, 2), ("first", 2, 3), ("last", 1, 1), ("last", 2, 3)]
    assert first_and_last(rows, ["k"], 9).count() == 6


def test_csv_comes_back_as_it_was(spark, tmp_path):
    columns = "name string, at timestamp, n double, k long"
    rows = [(' Dexes "x", y \n z', dt.datetime(2025, 1, 2, 3, 4, 5, 678901), 0.1 + 0.2, 1), ("É", None, 1e300, None)]
    df = spark.createDataFrame(rows, columns)
    df.repartition(2).write.options(**CSV_OPTIONS).csv(str(tmp_path / "c"))
    # Another file with its columns in another order and whole numbers only.
    df.select("k", F.lit(5).alias("n"), "at", F.lit("dexes").alias("name")).limit(1).coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(str(tmp_path / "c"))
    got = scan_csv(spark, str(tmp_path / "c"))
    assert sorted(t.simpleString() for t in (f.dataType for f in got.schema)) == ["double", "int", "string", "timestamp"]
    back = [tuple(r) for r in got.select("name", "at", "n", "k").collect()]
    assert set(rows) < set(back) and len(back) == 3 and {r[0] for r in back} - {r[0] for r in rows} == {"dexes"}
    declared = scan_csv(spark, str(tmp_path / "c"), spark.createDataFrame([], "k string, name string").schema)
    assert declared.columns == ["k", "name"] and {r.k for r in declared.collect()} == {"1", None}
    with pytest.raises(ValueError, match="missing"):
        scan_csv(spark, str(tmp_path / "c"), spark.createDataFrame([], "missing string").schema)
