"""Coin market list operators: per-category leaders and category membership.

A category request is one ``(category, fetched_at)``. The top-k cut is a
``row_number() <= k`` filter straight on the window, which Spark turns into a
partial group limit before the shuffle, so a huge category ships only k rows
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COIN_FIELDS = ("symbol", "name", "market_cap", "total_volume", "current_price", "market_cap_rank")


def dedup_request_coins(markets: DataFrame, request: tuple[str, ...] = ("category", "fetched_at")) -> DataFrame:
    """A coin listed twice in one request (pages shifted) counts once: its row on the smallest page."""
    first = F.min_by(F.struct(*COIN_FIELDS), F.col("page")).alias("_c")
    return markets.groupBy(*request, "id").agg(first).select(*request, "id", "_c.*")


def top_coins(markets: DataFrame, k: int = 30, request: tuple[str, ...] = ("category", "fetched_at")) -> DataFrame:
    """The ``k`` largest coins by market cap per request (NULL caps last, ties by id)."""
    coins = dedup_request_coins(markets, request)
    w = Window.partitionBy(*request).orderBy(F.col("market_cap").desc_nulls_last(), F.col("id").asc())
    ranked = coins.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).withColumn("position", F.col("position").cast(T.LongType()))


def coin_category_leaders(markets: DataFrame, k: int = 30) -> DataFrame:
    """Top coins of every category request, tagged with the category and stacked."""
    return top_coins(markets, k).select(
        "category", "fetched_at", "position", "id", "symbol", "name", "market_cap"
    )


def latest_requests(markets: DataFrame) -> DataFrame:
    """Rows of each category's latest request; the per-category latest time is a small table."""
    newest = markets.groupBy("category").agg(F.max("fetched_at").alias("fetched_at"))
    return markets.join(newest, ["category", "fetched_at"], "left_semi")


def top_coins_per_category(markets: DataFrame, k: int = 30) -> DataFrame:
    """Current top coins per category, from each category's latest request."""
    return top_coins(latest_requests(markets), k).select("category", "position", "id", "market_cap", "total_volume")


def coin_category_membership(markets: DataFrame) -> DataFrame:
    """Coins listed under two or more categories, with their sorted category list."""
    per_coin = markets.groupBy("id").agg(
        F.count_distinct("category").alias("n_categories"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return per_coin.where(F.col("n_categories") >= 2)
