"""Coin market list jobs: leaders per category request, current leaders and category membership.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
after the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import coins
from marketlens.plans.common import landed

DEDUP_CTE = """
dedup AS (
  SELECT * FROM coin_markets
  QUALIFY row_number() OVER (PARTITION BY category, fetched_at, id ORDER BY page) = 1
)"""

COIN_CATEGORY_LEADERS_SQL = "WITH " + DEDUP_CTE + """
SELECT category, fetched_at, position, id, symbol, name, market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY category, fetched_at ORDER BY market_cap DESC NULLS LAST, id ASC)
         AS position
  FROM dedup)
WHERE position <= 30
"""


def coin_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 coins by market cap in every coin-category request, stacked."""
    return coins.coin_category_leaders(landed(spark, data_dir, "coin_markets"))


TOP_COINS_PER_CATEGORY_SQL = "WITH " + DEDUP_CTE + """
SELECT category, position, id, market_cap, total_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY market_cap DESC NULLS LAST, id ASC) AS position
  FROM dedup d
  WHERE fetched_at = (SELECT max(fetched_at) FROM coin_markets m WHERE m.category = d.category))
WHERE position <= 30
"""


def top_coins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current top 30 coins per category, from each category's latest request."""
    return coins.top_coins_per_category(landed(spark, data_dir, "coin_markets"))


COIN_CATEGORY_MEMBERSHIP_SQL = """
SELECT id, count(DISTINCT category) AS n_categories, list_sort(list_distinct(list(category))) AS categories
FROM coin_markets GROUP BY id HAVING count(DISTINCT category) >= 2
"""


def coin_category_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins listed under two or more categories, with the categories each belongs to."""
    return coins.coin_category_membership(landed(spark, data_dir, "coin_markets"))
