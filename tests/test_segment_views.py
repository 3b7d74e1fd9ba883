"""Hand-worked cases of segment members, performance and flows. All protocols are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketlens import schemas
from marketlens.operators.segments import (
    SegmentView,
    category_flow_breakdown,
    polls_before,
    segment_performance,
    all_segment_totals,
    top_segment_members,
)

DAY = dt.datetime(2025, 1, 1, 0, 5)


def protocols(spark, rows):
    """Cleaned rows from ``(day, id, category, native chain, tvl, mcap, {chain: tvl})``."""
    full = []
    for day, key, category, chain, tvl, mcap, chains in rows:
        known = dict(
            id=key, name=f"p{key}", category=category, native_chain=chain, native_tvl=tvl, mcap=mcap, chains=list(chains),
            chainTvls=json.dumps(chains), ingestion_time=DAY + dt.timedelta(days=day),
        )
        full.append(tuple(known.get(f.name) for f in schemas.CLEANED_PROTOCOLS))
    return spark.createDataFrame(full, schemas.CLEANED_PROTOCOLS)


def members(df):
    return sorted((r.direction, r.position, r.segment, r.id, r["rank"], r.leader) for r in df.collect())


def test_members_from_both_ends(spark):
    rows = protocols(spark, [
        (0, 1, "Dex", "Eth", 50.0, 5.0, {}), (0, 2, "Dex", "Eth", 50.0, None, {}), (0, 3, "Dex", "Eth", 10.0, 7.0, {}),
        (0, 4, "Dex ", "Eth", None, 1.0, {}), (0, 5, "Lend", "Sol", 30.0, 9.0, {}), (0, 6, None, "Sol", 999.0, 9.0, {}),
        (0, 1, "Dex", "Eth", 50.0, 5.0, {}),  # delivered twice
    ])
    top, bottom = SegmentView("category"), SegmentView("category", largest_first=False)
    assert members(top_segment_members(rows, [top, bottom], n=1, leader_rank=1)) == [
        ("bottom", 1, "Dex ", 4, None, False), ("top", 1, "Dex", 1, 1, True), ("top", 1, "Dex", 2, 1, True), ("top", 1, "Dex", 3, 2, False),
    ]
    by_cap = SegmentView("category", "mcap", rank_by="mcap")
    assert members(top_segment_members(rows, [by_cap], n=2, leader_rank=3)) == [
        ("top", 1, "Dex", 1, 2, True), ("top", 1, "Dex", 2, None, False), ("top", 1, "Dex", 3, 1, True), ("top", 2, "Lend", 5, 1, True),
    ]


def test_members_of_listed_chains_rank_by_the_tvl_there(spark):
    rows = protocols(spark, [(0, 1, "Dex", "Eth", 9.0, 1.0, {"Eth": 2, "Sol": 7}), (0, 2, "Dex", "Eth", 8.0, 5.0, {"Eth": 8})])
    assert members(top_segment_members(rows, [SegmentView("chain")], n=5)) == [
        ("top", 1, "Eth", 1, 2, True), ("top", 1, "Eth", 2, 1, True), ("top", 2, "Sol", 1, 1, True),
    ]
    with pytest.raises(ValueError, match="no such view"):
        SegmentView("chains")


def test_base_poll_is_the_latest_at_or_before(spark):
    times = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2, hours=1), DAY + dt.timedelta(days=9)]
    polls = spark.createDataFrame([(t,) for t in times + times[:1]], "ingestion_time timestamp")
    got = {(r.ingestion_time, r.days): r.base_time for r in polls_before(polls, [1, 7]).collect()}
    assert got == {
        (times[0], 1): None, (times[1], 1): times[0], (times[2], 1): times[1], (times[3], 1): times[2],
        (times[0], 7): None, (times[1], 7): None, (times[2], 7): None, (times[3], 7): times[1],
    }


def test_no_older_poll_stands_in_for_a_missing_segment(spark):
    rows = protocols(spark, [
        (0, 1, "Dex", None, 10.0, 4.0, {}), (1, 2, "Lend", None, 1.0, 1.0, {}), (2, 1, "Dex", None, 15.0, 0.0, {}),
        (3, 1, "Dex", None, 30.0, 6.0, {}),
    ])
    got = segment_performance(all_segment_totals(rows), rows, [1]).where("segment = 'Dex'")
    assert sorted((r.ingestion_time.day, r.prev_tvl, r.tvl_change, r.prev_mcap, r.mcap_change) for r in got.collect()) == [
        (1, None, None, None, None), (3, None, None, None, None), (4, 15.0, 1.0, 0.0, None),
    ]


def test_flows_add_up(spark):
    rows = protocols(spark, [
        (0, 1, "Dex", None, 10.0, 0.0, {}), (0, 2, "Dex", None, 5.0, 0.0, {}), (0, 3, "Dex", None, 8.0, 0.0, {}), (0, 3, "Dex", None, 2.0, 0.0, {}),
        (1, 1, "Dex", None, 14.0, 0.0, {}), (1, 2, "Lend", None, 6.0, 0.0, {}), (1, 3, "Dex", None, 7.0, 0.0, {}), (1, 4, "Dex", None, None, 0.0, {}),
        (2, 5, "Other", None, 1.0, 0.0, {}),
    ])
    got = {(r.category, r.ingestion_time.day): tuple(r)[2:] for r in category_flow_breakdown(rows).collect()}
    assert got == {
        ("Dex", 2): (0.0, -5.0, 4.0, -1.0), ("Lend", 2): (6.0, 0.0, 0.0, 0.0),
        ("Dex", 3): (0.0, -21.0, 0.0, 0.0), ("Lend", 3): (0.0, -6.0, 0.0, 0.0), ("Other", 3): (1.0, 0.0, 0.0, 0.0),
    }
