"""Hand-derived cases for the rank, chain, total, return and parsing rules.

All input rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import history, market, protocols, ranking, segments
from marketlens.functions import round_half_even

T0 = dt.datetime(2025, 1, 1, 0, 5)


def _snapshot_rows():
    # Five made-up protocols in one poll.
    base = dict(name=None, symbol=None, audit_note=None, gecko_id=None, cmcId=None, slug=None,
                change_1d=None, change_7d=None, staking=None, fdv=None, fetched_at=T0, landed_at=T0)
    rows = [
        dict(id="1", chain="Eth", category="Dex", tvl=100.0, mcap=200.0, audits="2", chains=["Eth", "Poly"],
             chainTvls={"Eth": 70, "Poly": 30, "staking": 5}),
        dict(id="2", chain="Eth", category="Dex", tvl=50.0, mcap=200.0, audits=None, chains=["Eth"],
             chainTvls={"Eth": 50}),
        dict(id="3", chain="Eth", category="Lend", tvl=0.0, mcap=80.0, audits="0", chains=["Eth", "Sol"],
             chainTvls={"Eth": 0}),
        dict(id="4", chain="Sol", category="Dex", tvl=40.0, mcap=20.0, audits="1", chains=["Sol", "Sol"],
             chainTvls={"Sol": 40}),
        dict(id="5", chain="Sol", category="Yield", tvl=10.0, mcap=None, audits=None, chains=[],
             chainTvls={}),
    ]
    out = []
    for r in rows:
        full = {**base, **r, "chainTvls": json.dumps(r["chainTvls"])}
        out.append(tuple(full[f.name] for f in schemas.PROTOCOL_SNAPSHOTS.fields))
    return out


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = spark.createDataFrame(_snapshot_rows(), schemas.PROTOCOL_SNAPSHOTS)
    return protocols.clean_protocols(raw).cache()


def test_clean_and_ranks(cleaned):
    ranked = ranking.rank_protocols(cleaned)
    got = {
        r["id"]: (r["audits"], r["mcap_nativetvl"], *[r[c] for c in schemas.RANK_COLUMNS])
        for r in ranked.collect()
    }
    # columns: audits, ratio, mcap/native, tvl/native, mcap/cat, tvl/cat, ratio/native, ratio/cat
    assert got == {
        1: (2, 2.0, 1, 1, 1, 1, 1, 2),
        2: (0, 4.0, 1, 2, 1, 2, 2, 3),
        3: (0, None, 2, 3, 1, 1, None, None),
        4: (1, 0.5, 1, 1, 2, 3, 1, 1),
        5: (0, None, None, 2, None, 1, None, None),
    }


def test_split_path_gives_the_same_ranks(cleaned):
    plain = ranking.rank_protocols(cleaned, hot_rows=None)
    split = ranking.rank_protocols(cleaned, hot_rows=1)
    cols = ["id", *schemas.RANK_COLUMNS]
    assert sorted(map(tuple, plain.select(cols).collect())) == sorted(map(tuple, split.select(cols).collect()))


def test_chain_rows(cleaned):
    rows = sorted(
        (tuple(r) for r in protocols.protocol_chain_ranks(cleaned).select("id", "chains", "tvl_chain_specific", "rank").collect()),
        key=str,
    )
    assert rows == sorted([
        (1, "Eth", 70.0, 1), (1, "Poly", 30.0, 1), (2, "Eth", 50.0, 2), (3, "Eth", 0.0, 3),
        (3, "Sol", None, None), (4, "Sol", 40.0, 1), (4, "Sol", 40.0, 1), (5, None, None, None),
    ], key=str)


def test_segment_totals(cleaned):
    native = {r[0]: (r[2], r[3]) for r in segments.native_chain_agg(cleaned).collect()}
    assert native == {"Eth": (480.0, 150.0), "Sol": (20.0, 50.0)}
    cat = {r[0]: (r[2], r[3]) for r in segments.category_agg(cleaned).collect()}
    assert cat == {"Dex": (420.0, 190.0), "Lend": (80.0, 0.0), "Yield": (0.0, 10.0)}
    chain_rows = protocols.protocol_chain_ranks(cleaned)
    chain = {r[0]: r[2] for r in segments.chain_specific_agg(chain_rows).collect()}
    assert chain == {"Eth": 120.0, "Sol": 40.0, "Poly": 30.0}


def test_positive_mcap_drops_only_missing_and_zero(cleaned):
    assert sorted(r.id for r in protocols.filter_positive_mcap(cleaned).collect()) == [1, 2, 3, 4]


def test_unpivot_keeps_non_chain_keys(spark):
    raw = spark.createDataFrame(_snapshot_rows(), schemas.PROTOCOL_SNAPSHOTS)
    keys = {(r.id, r.key) for r in protocols.unpivot_chain_tvls(raw).collect()}
    assert (1, "staking") in keys and (3, "Eth") in keys and len(keys) == 6


def test_round_half_even_by_scaling(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [1.01, 0.12, 2.68]


def test_history_error_body(spark):
    # Made-up history responses: one good, one error body, one truncated.
    docs = spark.createDataFrame(
        [
            (1, "good", T0, json.dumps({"tvl": [{"date": 1735689600, "totalLiquidityUSD": 5.0}]})),
            (2, "gone", T0, json.dumps({"message": "not found"})),
            (3, "cut", T0, '{"tvl": [{"date": 17356'),
        ],
        schemas.TVL_DOCUMENTS,
    )
    protocols_rows = spark.createDataFrame(
        [("1", "G", "good", 10.0, 20.0), ("2", "X", "gone", 0.0, 5.0)],
        "id string, name string, slug string, tvl double, mcap double",
    )
    enriched = {r.slug: r for r in history.enrich_with_history(protocols_rows, docs).collect()}
    assert enriched["good"].date_history == [1735689600] and enriched["good"].mcap_tvl == 2.0
    assert enriched["gone"].date_history is None and enriched["gone"].mcap_tvl is None
    missing = {r.request_key: r.reason for r in history.unresolved_slugs(docs).collect()}
    assert missing == {"gone": "not found", "cut": "unparsable"}


def test_provider_update_counted_once(spark):
    # Made-up global documents: the second repeats the first update.
    body = {"data": {"active_cryptocurrencies": 5, "markets": 2, "total_market_cap": {"usd": 10.0},
                     "market_cap_percentage": {"btc": 60.0, "eth": None}, "updated_at": 1735689601}}
    docs = spark.createDataFrame(
        [(1, "global", T0, json.dumps(body)), (2, "global", T0 + dt.timedelta(hours=6), json.dumps(body))],
        schemas.MARKET_DOCUMENTS,
    )
    shares = market.market_cap_share(docs).collect()
    assert sorted((r.coin, r.market_cap_percentage) for r in shares) == [("btc", 60.0), ("eth", None)]
    assert shares[0].ingestion_time == "00:00:01.000000"
    totals = market.market_totals(docs).collect()
    assert len(totals) == 1 and totals[0].total_market_cap_usd == 10.0


def test_ordinal_positions_number_nulls_last(cleaned):
    pos = ranking.ordinal_ranks(cleaned).where(F.col("rank_type") == "rank_mcap_native_chain")
    sol = sorted((r.position, r.id) for r in pos.where(F.col("segment") == "Sol").collect())
    assert sol == [(1, 4), (2, 5)]
    eth = sorted((r.position, r.id) for r in pos.where(F.col("segment") == "Eth").collect())
    assert eth == [(1, 1), (2, 2), (3, 3)]


def test_chain_concentration(cleaned):
    got = {r["id"]: tuple(r)[4:] for r in protocols.chain_concentration(cleaned).collect()}
    # valued_chains, top_chain, top_chain_tvl, listed_chain_tvl, top_chain_share
    assert got == {
        1: (2, "Eth", 70.0, 100.0, 0.7),      # staking is not a listed chain
        2: (1, "Eth", 50.0, 50.0, 1.0),
        3: (1, "Eth", 0.0, 0.0, None),        # Sol has no value; nothing locked
        4: (1, "Sol", 40.0, 40.0, 1.0),       # a chain listed twice counts once
        5: (0, None, None, None, None),       # empty list
    }


def test_chain_concentration_tie_goes_to_smaller_name(spark):
    # One made-up protocol with two chains holding the same TVL.
    base = {f.name: None for f in schemas.PROTOCOL_SNAPSHOTS.fields}
    row = {**base, "id": "9", "fetched_at": T0, "landed_at": T0, "chains": ["Sol", "Arb", None],
           "chainTvls": json.dumps({"Sol": 10, "Arb": 10, "Base": 99})}
    raw = spark.createDataFrame([tuple(row[f.name] for f in schemas.PROTOCOL_SNAPSHOTS.fields)],
                                schemas.PROTOCOL_SNAPSHOTS)
    r = protocols.chain_concentration(protocols.clean_protocols(raw)).first()
    assert (r["valued_chains"], r["top_chain"], r["listed_chain_tvl"], r["top_chain_share"]) == (2, "Arb", 20.0, 0.5)


def test_segment_rank_history_previous_poll(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    totals = spark.createDataFrame(
        [("Dex", t1, 10.0), ("Lend", t1, 20.0), ("Dex", t2, 30.0), ("Dex", t3, 5.0), ("Lend", t3, 5.0)],
        "category string, ingestion_time timestamp, native_tvl double",
    )
    polls = totals.select("ingestion_time")
    got = sorted(map(tuple, segments.segment_rank_history(totals, polls).collect()))
    assert got == [
        ("Dex", t1, 10.0, 2, None, None),
        ("Dex", t2, 30.0, 1, 2, 1),
        ("Dex", t3, 5.0, 1, 1, 0),        # tied with Lend
        ("Lend", t1, 20.0, 1, None, None),
        ("Lend", t3, 5.0, 1, None, None),  # absent from the poll before
    ]


def test_coin_dominance_movers(spark):
    d1, d2, d4 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 4)
    # Made-up closing shares; 2025-01-03 has no close, so 01-04 compares with 01-02.
    daily = spark.createDataFrame(
        [("btc", d1, 50.0), ("eth", d1, 20.0), ("sol", d1, 5.0), ("xrp", d1, None),
         ("btc", d2, 48.0), ("eth", d2, 22.0), ("sol", d2, 5.0), ("xrp", d2, 3.0),
         ("btc", d4, 50.0), ("eth", d4, 20.0), ("doge", d4, 1.0)],
        "coin string, ingestion_date date, market_cap_percentage double",
    )
    got = sorted(map(tuple, market.coin_dominance_movers(daily, k=1).collect()))
    assert got == [
        (d2, "fall", 1, "btc", 48.0, 50.0, -2.0),
        (d2, "rise", 1, "eth", 22.0, 20.0, 2.0),    # xrp had no share the day before
        (d4, "fall", 1, "eth", 20.0, 22.0, -2.0),   # tie with btc's rise is per direction
        (d4, "rise", 1, "btc", 50.0, 48.0, 2.0),
    ]


def test_rank_shift_looks_back_exact_polls(spark):
    t = [T0 + dt.timedelta(days=i) for i in range(4)]
    # Made-up ranks: protocol 1 is missing from the second poll; protocol 2 moves category.
    ranks = spark.createDataFrame(
        [(1, "Dex", t[0], 3), (1, "Dex", t[2], 1), (1, "Dex", t[3], 2),
         (2, "Dex", t[0], 1), (2, "Dex", t[1], 2), (2, "Lend", t[2], 1), (2, "Lend", t[3], 1),
         (3, "Dex", t[1], 1), (3, "Dex", t[1], 4)],
        "id long, category string, ingestion_time timestamp, rank_tvl_cat long",
    )
    one = {(r["id"], r["ingestion_time"]): (r["prev_rank"], r["rank_shift"])
           for r in ranking.rank_shift(ranks).collect()}
    assert one == {
        (1, t[0]): (None, None), (1, t[2]): (None, None), (1, t[3]): (1, -1),
        (2, t[0]): (None, None), (2, t[1]): (1, -1), (2, t[2]): (None, None), (2, t[3]): (1, 0),
        (3, t[1]): (None, None),   # listed twice: the best rank counts
    }
    two = {(r["id"], r["ingestion_time"]): r["prev_rank"] for r in ranking.rank_shift(ranks, periods=2).collect()}
    assert two[(1, t[2])] == 3 and two[(1, t[3])] is None and two[(2, t[3])] is None and two[(2, t[1])] is None
