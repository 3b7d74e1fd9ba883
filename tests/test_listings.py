"""Hand-worked cases of listing periods, shared tokens, falls of TVL and coverage of feeds. All protocols are made up for the test."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.history import tvl_drawdowns
from marketlens.operators.listings import listing_history, price_to_sales, token_valuation
from marketlens.operators.quality import feed_coverage

DAY = dt.datetime(2025, 1, 1)


def at(day: int | None) -> dt.datetime | None:
    return None if day is None else DAY + dt.timedelta(days=day)


def test_listing_periods(spark):
    rows = [
        (0, 1, "Dex", "Eth", 5.0), (1, 1, "Dex", "Eth", 5.0), (2, 1, "Lend", "Eth", 5.0), (4, 1, "Lend", "Eth", 5.0),
        (1, 1, "Dex", "Eth", 5.0),  # delivered twice
        (0, 2, None, None, 1.0), (1, 2, None, None, None), (1, 2, "Dex", "Sol", None), (2, 2, "Dex", "Sol", 1.0), (2, 2, "Dex", "Eth", 3.0),
        (3, None, "Dex", "Eth", 1.0),  # tells only that there was a poll
    ]
    columns = "ingestion_time timestamp, id long, category string, native_chain string, native_tvl double"
    got = listing_history(spark.createDataFrame([(at(d), *rest) for d, *rest in rows], columns)).collect()
    assert {tuple(r) for r in got} == {
        (1, at(0), at(2), "Dex", "Eth", 2, "changed"), (1, at(2), at(3), "Lend", "Eth", 1, "vanished"), (1, at(4), None, "Lend", "Eth", 1, None),
        (2, at(0), at(1), None, None, 1, "changed"), (2, at(1), at(2), "Dex", "Sol", 1, "changed"), (2, at(2), at(3), "Dex", "Eth", 1, "vanished"),
    }
    assert len(got) == 6


def test_a_shared_tokens_market_cap_counts_once(spark):
    rows = [
        ("a", 1, 10.0, 100.0), ("a", 1, 8.0, 90.0), ("a", 2, 30.0, 100.0), ("a", 3, None, None),
        ("b", 4, 0.0, 5.0), ("c", 5, None, 5.0), ("d", 6, 2.0, None), (None, 7, 1.0, 1.0), ("a", None, 1.0, 999.0),
    ]
    frame = spark.createDataFrame([(at(0), *r) for r in rows], "ingestion_time timestamp, gecko_id string, id long, native_tvl double, mcap double")
    got = {r.gecko_id: (r.protocols, r.tvl, r.mcap, r.mcap_tvl) for r in token_valuation(frame).collect()}
    assert got == {"a": (3, 40.0, 100.0, 2.5), "b": (1, 0.0, 5.0, None), "c": (1, None, 5.0, None), "d": (1, 2.0, None, None)}


def test_deepest_falls(spark):
    series = {
        "fell": [0, 10, 5, 10, 20, 10, 19, 20, 30], "open": [8, 8, 2, 7], "grew": [0, 1, 2], "never": [0, 0], "gap": [4, None, 1],
    }
    rows = [(slug, at(d), at(99), None if v is None else float(v)) for slug, values in series.items() for d, v in enumerate(values)]
    rows.append(("open", at(2), at(50), 0.0))  # an earlier request, overridden since
    points = spark.createDataFrame(rows, "slug string, ts timestamp, fetched_at timestamp, totalLiquidityUSD double")
    got = {r.slug: tuple(r)[1:] for r in tvl_drawdowns(points).collect()}
    assert got == {
        "fell": (at(1), 10.0, at(2), 5.0, -0.5, at(3)), "open": (at(0), 8.0, at(2), 2.0, -0.75, None),
        "grew": (at(1), 1.0, at(1), 1.0, 0.0, None), "gap": (at(0), 4.0, at(2), 1.0, -0.75, None),
    }


def test_days_without_a_response_show(spark):
    hour = dt.timedelta(hours=1)
    rows = [("t", "f", at(0), True), ("t", "f", at(0) + hour, False), ("t", "f", at(3), False), ("t", None, at(1), False), ("t", "f", None, True)]
    got = feed_coverage(spark.createDataFrame(rows, "table_name string, feed string, fetched_at timestamp, failed boolean")).collect()
    assert {(r.feed, r.date.day, r.responses, r.failed, r.last_fetched_at) for r in got} == {
        ("f", 1, 2, 1, at(0) + hour), ("f", 2, 0, 0, None), ("f", 3, 0, 0, None), ("f", 4, 1, 0, at(3)), (None, 2, 1, 0, at(1)),
    }


def test_sales_of_a_short_history_are_scaled_to_a_year(spark):
    polls = [("a", at(366), 730.0), ("a", at(366), 500.0), ("a", at(0), 1.0), ("b", at(3), None), (None, at(3), 1.0)]
    closes = [("a", 0, 999.0), ("a", 1, 10.0), ("a", 2, None), ("a", 365, 30.0), ("a", 364, float("nan")), ("a", 366, 999.0), ("b", 2, 0.0)]
    cleaned = spark.createDataFrame(polls, "gecko_id string, ingestion_time timestamp, fdv double")
    days = spark.createDataFrame([(c, at(d).date(), v) for c, d, v in closes], "coin_id string, date date, total_volume double")
    got = {tuple(r) for r in price_to_sales(cleaned, days, take_rate=0.5).collect()}
    assert got == {("a", at(366), 730.0, 2, 3650.0, 0.2), ("a", at(0), 1.0, 0, None, None), ("b", at(3), None, 1, 0.0, None)}
