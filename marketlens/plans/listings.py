"""Jobs on how protocols are listed over time and on the tokens that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import listings
from marketlens.plans.common import cleaned_deliveries
from marketlens.plans.prices import DAILY_CLOSE_PRICES_SQL, daily_close_prices
from marketlens.plans.protocols import CLEANED_CTE

PROTOCOL_LISTING_HISTORY_SQL = "WITH " + CLEANED_CTE + """,
seq AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT ingestion_time AS t FROM cleaned)),
states AS (
  SELECT id, n, t, category, native_chain FROM cleaned JOIN seq ON ingestion_time = t WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, n ORDER BY native_tvl DESC NULLS LAST, category NULLS LAST, native_chain NULLS LAST) = 1
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY id, category, native_chain ORDER BY n) AS run FROM states),
periods AS (
  SELECT id, category, native_chain, min(t) AS valid_from, max(n) AS last, count(*) AS polls FROM runs GROUP BY id, category, native_chain, run
)
SELECT p.id, valid_from, seq.t AS valid_to, p.category, p.native_chain, polls,
       CASE WHEN seq.t IS NULL THEN NULL WHEN s.id IS NULL THEN 'vanished' ELSE 'changed' END AS ended
FROM periods p LEFT JOIN seq ON seq.n = p.last + 1 LEFT JOIN states s ON s.id = p.id AND s.n = p.last + 1
"""


def protocol_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each protocol was listed under the same category and native chain, and how that ended."""
    return listings.listing_history(cleaned_deliveries(spark, data_dir))


TOKEN_VALUATION_SQL = "WITH " + CLEANED_CTE + """,
tokens AS (
  SELECT gecko_id, ingestion_time, count(*) AS protocols, sum(tvl) AS tvl, max(mcap) AS mcap
  FROM (SELECT gecko_id, ingestion_time, id, max(native_tvl) AS tvl, max(mcap) AS mcap FROM cleaned
        WHERE id IS NOT NULL AND gecko_id IS NOT NULL GROUP BY ALL)
  GROUP BY gecko_id, ingestion_time
)
SELECT *, CASE WHEN tvl <> 0 THEN mcap / tvl END AS mcap_tvl FROM tokens
"""


def token_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap of each token against the combined TVL of the protocols that share it, per poll."""
    return listings.token_valuation(cleaned_deliveries(spark, data_dir))


PRICE_TO_SALES_SQL = "WITH " + CLEANED_CTE + f""",
days AS (SELECT coin_id, date, total_volume FROM ({DAILY_CLOSE_PRICES_SQL}) WHERE total_volume IS NOT NULL AND NOT isnan(total_volume)),
tokens AS (SELECT gecko_id, ingestion_time, max(fdv) AS fdv FROM cleaned WHERE gecko_id IS NOT NULL GROUP BY ALL),
sales AS (
  SELECT t.gecko_id, t.ingestion_time, t.fdv, count(d.date) AS volume_days, avg(d.total_volume) * 365 * 0.003::DOUBLE AS revenue_12m
  FROM tokens t LEFT JOIN days d ON d.coin_id = t.gecko_id
    AND date_diff('day', d.date, CAST(t.ingestion_time AS DATE)) BETWEEN 1 AND 365
  GROUP BY ALL
)
SELECT *, CASE WHEN revenue_12m <> 0 THEN fdv / revenue_12m END AS price_to_sales FROM sales
"""


def price_to_sales(spark: SparkSession, data_dir: str, take_rate: float = 0.003) -> DataFrame:
    """Fully diluted value of each token against a year of revenue estimated from its trading volume, per poll."""
    return listings.price_to_sales(cleaned_deliveries(spark, data_dir), daily_close_prices(spark, data_dir), take_rate)
