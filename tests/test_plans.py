"""Physical plan checks: filters and columns reach the scan, ranks add no join, no Python runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ranking
from marketlens.plans import coins, history, market, prices, protocols


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_windows_share_exchanges(spark, tiny_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(protocols.protocol_ranks(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for replay dedup, one per segment type for the six windows.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Join" not in plan


@pytest.mark.parametrize("hot_rows", [None, 100])
def test_rows_without_a_segment_or_value_are_spread(spark, hot_rows):
    """A large NULL group, NULL metrics of a hot group and one repeated value: no ranks lost, no task with all NULLs."""
    rows = [(1, None, float(k)) for k in range(2000)] + [(1, "hot", None if k % 2 else 7.0) for k in range(2000)] + [(1, "hot", 9.0)]
    df = spark.createDataFrame(rows, "t int, seg string, v double").withColumn("n", F.monotonically_increasing_id())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = ranking.add_ranks(df, [ranking.RankSpec("r", ("t", "seg"), "v")], hot_rows=hot_rows)
        got = ranked.select("seg", "v", "r", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter((r.seg, r.v, r.r) for r in got if r.r) == {("hot", 7.0, 2): 1000, ("hot", 9.0, 1): 1}
    assert len({r.task for r in got if r.seg is None}) > 4 and len(got) == 4001


def test_market_source_filter_is_pushed_to_the_scan(spark, tiny_dir):
    plan = _plan(market.market_cap_share(spark, tiny_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(source,global)" in pushed[0]


def test_narrow_queries_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(protocols.chain_mcap(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "audit_note" not in scan and "chains" in scan
    plan = _plan(prices.daily_close_prices(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "price_change" not in scan and "ReadSchema" in scan


@pytest.mark.parametrize("job", [
    protocols.master_table, protocols.rank_movers,
    prices.segment_leader_prices, prices.coin_return_correlation, history.scan_protocol_history,
    coins.coin_category_leaders, market.payload_validation,
])
def test_no_python_in_plans(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_top_k_uses_a_group_limit(spark, tiny_dir):
    plan = _plan(coins.coin_category_leaders(spark, tiny_dir))
    assert "WindowGroupLimit" in plan
