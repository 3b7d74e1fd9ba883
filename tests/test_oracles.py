"""Every job with reference SQL matches DuckDB over the same landed tables.

Runs on the smallest scale and on the deliberately dirty copy (nulls,
repeated rows, repeated keys, replayed polls, bad payloads).
"""

from __future__ import annotations

import pytest

from comparison import assert_same, duck
from marketlens.plans import  market, protocols, quality, refresh


def test_rerun_changes_nothing(spark, odd_dir):
    first = sorted(map(tuple, refresh.refresh_all(spark, odd_dir).collect()))
    second = sorted(map(tuple, refresh.refresh_all(spark, odd_dir).collect()))
    assert first == second
    again = sorted(map(tuple, market.global_csv_log(spark, odd_dir).collect()), key=str)
    twice = sorted(map(tuple, market.global_csv_log(spark, odd_dir).collect()), key=str)
    assert again == twice


SPLIT_JOBS = ("protocol_ranks", "protocol_chain_ranks", "protocol_ordinal_ranks", "leaderboard_sorted", "master_table")


@pytest.mark.parametrize("job", SPLIT_JOBS)
def test_hot_group_split_is_exact(spark, odd_dir, job):
    """With a tiny threshold every group is split into value ranges; ranks must not change."""
    spark.conf.set("spark.marketlens.rank.hotGroupRows", "3")
    try:
        assert_same(getattr(protocols, job)(spark, odd_dir), duck(odd_dir), getattr(protocols, job.upper() + "_SQL"))
    finally:
        spark.conf.unset("spark.marketlens.rank.hotGroupRows")
