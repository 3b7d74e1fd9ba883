"""Data quality jobs over the landed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.plans.common import landed
from marketlens.plans.market import PAYLOAD_VALIDATION_SQL, payload_problems
from marketlens.plans.protocols import SNAPSHOT_DEDUP_SQL

_CHECKS = {
    "conflicting_id": "count(*) OVER (PARTITION BY fetched_at, id) > 1",
    "no_category": "category IS NULL",
    "no_mcap": "mcap IS NULL OR isnan(mcap) OR mcap = 0",
    "no_tvl": "tvl IS NULL OR isnan(tvl) OR tvl = 0",
    "no_chains": "chains IS NULL OR len(chains) = 0",
    "unpriced_chain": """len(list_filter(chains, lambda c: c IS NOT NULL AND NOT coalesce(
        CASE WHEN json_valid(chainTvls) THEN json_type(chainTvls, '$."' || c || '"') END IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false))) > 0""",
}

POLL_QUALITY_REPORT_SQL = f"""
WITH d AS ({SNAPSHOT_DEDUP_SQL}),
flags AS (SELECT fetched_at, """ + ", ".join(f"({test}) AS {name}" for name, test in _CHECKS.items()) + """ FROM d),
landed AS (SELECT fetched_at, count(*) AS n FROM protocol_snapshots GROUP BY fetched_at),
ids AS (SELECT DISTINCT fetched_at, id FROM protocol_snapshots),
seq AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS before FROM landed)
SELECT l.fetched_at, 'repeated_row' AS check_name, l.n AS checked, l.n - (SELECT count(*) FROM d WHERE d.fetched_at = l.fetched_at) AS failed
FROM landed l
UNION ALL
SELECT s.fetched_at, 'vanished_id', count(p.id), count(p.id) - count(c.id)
FROM seq s LEFT JOIN ids p ON p.fetched_at = s.before LEFT JOIN ids c ON c.fetched_at = s.fetched_at AND c.id = p.id
GROUP BY s.fetched_at
""" + "".join(
    f"UNION ALL SELECT fetched_at, '{name}', count(*), count(*) FILTER (WHERE {name}) FROM flags GROUP BY fetched_at\n" for name in _CHECKS
)


def poll_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality checks on every landed protocol poll: rows examined and rows failing, per check."""
    return quality.poll_quality(landed(spark, data_dir, "protocol_snapshots"))


FEED_COVERAGE_SQL = f"""
WITH bad AS ({PAYLOAD_VALIDATION_SQL}),
responses AS (
  SELECT DISTINCT 'protocol_snapshots' AS table_name, 'protocol_snapshots' AS feed, fetched_at, false AS failed FROM protocol_snapshots
  UNION ALL SELECT 'coin_markets', 'coin_markets', fetched_at, false FROM (SELECT DISTINCT category, fetched_at FROM coin_markets)
  UNION ALL SELECT 'price_points', 'price_points', fetched_at, bool_or(error IS NOT NULL) FROM price_points GROUP BY coin_id, vs_currency, fetched_at
  UNION ALL SELECT 'tvl_documents', 'tvl_documents', fetched_at,
    EXISTS (SELECT 1 FROM bad WHERE table_name = 'tvl_documents' AND bad.doc_id = d.doc_id) FROM tvl_documents d
  UNION ALL SELECT 'market_documents', d.source, fetched_at,
    EXISTS (SELECT 1 FROM bad WHERE table_name = 'market_documents' AND bad.doc_id = d.doc_id) FROM market_documents d
),
days AS (
  SELECT table_name, feed, CAST(unnest(generate_series(min(CAST(fetched_at AS DATE)), max(CAST(fetched_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
  FROM responses GROUP BY table_name, feed
)
SELECT d.table_name, d.feed, d.date, count(r.fetched_at) AS responses, count(*) FILTER (WHERE r.failed) AS failed, max(r.fetched_at) AS last_fetched_at
FROM days d LEFT JOIN responses r ON r.table_name = d.table_name AND r.feed IS NOT DISTINCT FROM d.feed AND CAST(r.fetched_at AS DATE) = d.date
GROUP BY d.table_name, d.feed, d.date
"""


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses received, responses that failed and days without any, for every landed feed."""
    bad = payload_problems(spark, data_dir).select("table_name", "doc_id", F.lit(True).alias("bad")).distinct()

    def responses(table: str, rows: DataFrame, failed: Column, feed: Column | None = None) -> DataFrame:
        name = F.lit(table).alias("table_name")
        return rows.select(name, (name if feed is None else feed).alias("feed"), "fetched_at", failed.alias("failed"))

    def documents(table: str, feed: Column | None = None) -> DataFrame:
        rows = landed(spark, data_dir, table).drop("payload").join(bad.where(F.col("table_name") == table), "doc_id", "left")
        return responses(table, rows, F.coalesce("bad", F.lit(False)), feed)

    polls = landed(spark, data_dir, "protocol_snapshots").select("fetched_at").distinct()
    lists = landed(spark, data_dir, "coin_markets").select("category", "fetched_at").distinct()
    charts = landed(spark, data_dir, "price_points").groupBy("coin_id", "vs_currency", "fetched_at").agg(F.max(F.col("error").isNotNull()).alias("bad"))
    every = responses("protocol_snapshots", polls, F.lit(False)).union(responses("coin_markets", lists, F.lit(False)))
    every = every.union(responses("price_points", charts, F.col("bad")))
    return quality.feed_coverage(every.union(documents("tvl_documents")).union(documents("market_documents", F.col("source"))))
