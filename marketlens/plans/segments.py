"""Segment jobs over all three kinds of segment: members of the largest and smallest, and change over time.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import segments as ops
from marketlens.operators.segments import SegmentView
from marketlens.plans.common import cleaned_deliveries, landed
from marketlens.plans.protocols import (
    CATEGORY_AGG_SQL,
    CHAIN_MCAP_SQL,
    CHAIN_SPECIFIC_AGG_SQL,
    CLEANED_CTE,
    MASTER_TABLE_SQL,
    NATIVE_CHAIN_AGG_SQL,
)

# Both ends of every kind of segment by both totals. Protocols of a listed chain rank by their TVL there.
ALL_VIEWS = tuple(
    SegmentView(kind, metric, largest_first, "tvl" if kind == "chain" else metric)
    for kind in ops.SEGMENT_TYPES for metric in ("tvl", "mcap") for largest_first in (True, False)
)

_SEGMENT_COLUMNS = {
    ("category", "tvl"): ("category", "category_agg_tvl", "rank_tvl_cat"),
    ("category", "mcap"): ("category", "category_agg_mcap", "rank_mcap_cat"),
    ("native_chain", "tvl"): ("native_chain", "native_chain_agg_tvl", "rank_tvl_native_chain"),
    ("native_chain", "mcap"): ("native_chain", "native_chain_agg_mcap", "rank_mcap_native_chain"),
    ("chain", "tvl"): ("chain", "chain_specific_agg_tvl", "rank_tvl_chain_specific"),
    ("chain", "mcap"): ("chain", "chain_specific_agg_mcap", "rank_tvl_chain_specific"),
}

TOP_SEGMENT_MEMBERS_SQL = f"WITH master AS MATERIALIZED ({MASTER_TABLE_SQL}),\nrows AS (" + "\nUNION ALL\n".join(
    f"SELECT ingestion_time, '{kind}' AS segment_type, '{metric}' AS metric, {segment} AS segment, {total} AS total,"
    f" id, name, symbol, native_tvl, mcap, {rank} AS rank FROM master WHERE {segment} IS NOT NULL"
    for (kind, metric), (segment, total, rank) in _SEGMENT_COLUMNS.items()
) + """),
placed AS (
  SELECT *, dense_rank() OVER (PARTITION BY ingestion_time, segment_type, metric ORDER BY total DESC, segment) AS top,
         dense_rank() OVER (PARTITION BY ingestion_time, segment_type, metric ORDER BY total, segment) AS bottom
  FROM rows
)
SELECT DISTINCT ingestion_time, segment_type, metric, direction, position, segment, id, name, symbol, native_tvl, mcap, rank,
       coalesce(rank <= 3, false) AS leader
FROM (SELECT *, 'top' AS direction, top AS position FROM placed
      UNION ALL SELECT *, 'bottom', bottom FROM placed)
WHERE position <= 10
"""


def top_segment_members(spark: SparkSession, data_dir: str, views: tuple[SegmentView, ...] = ALL_VIEWS, n: int = 10,
                        leader_rank: int = 3) -> DataFrame:
    """All protocols of each poll's ``n`` largest and smallest categories, native chains and listed chains, leaders marked."""
    return ops.top_segment_members(cleaned_deliveries(spark, data_dir), views, n, leader_rank)


CATEGORY_FLOW_BREAKDOWN_SQL = "WITH " + CLEANED_CTE + """,
v AS (SELECT category, id, ingestion_time, coalesce(max(native_tvl), 0) AS v FROM cleaned
      WHERE id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
s AS (SELECT ingestion_time, lead(ingestion_time) OVER (ORDER BY ingestion_time) AS next_time
      FROM (SELECT DISTINCT ingestion_time FROM cleaned)),
p AS (SELECT v.category, v.id, s.next_time AS ingestion_time, v.v FROM v JOIN s USING (ingestion_time) WHERE next_time IS NOT NULL),
pairs AS (SELECT category, id, ingestion_time, v.v AS cur, p.v AS prev FROM v FULL JOIN p USING (category, id, ingestion_time))
SELECT category, ingestion_time,
       coalesce(sum(cur) FILTER (WHERE prev IS NULL), 0)::DOUBLE AS entered,
       coalesce(-sum(prev) FILTER (WHERE cur IS NULL), 0)::DOUBLE AS departed,
       coalesce(sum(cur - prev) FILTER (WHERE cur > prev), 0)::DOUBLE AS grown,
       coalesce(sum(cur - prev) FILTER (WHERE cur < prev), 0)::DOUBLE AS shrunk
FROM pairs WHERE ingestion_time > (SELECT min(ingestion_time) FROM cleaned)
GROUP BY category, ingestion_time
"""


def category_flow_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital moving into and out of each category between polls: protocols that entered, left, grew and shrank."""
    return ops.category_flow_breakdown(cleaned_deliveries(spark, data_dir))


SEGMENT_PERFORMANCE_SQL = f"""
WITH totals AS MATERIALIZED (
  SELECT 'category' AS segment_type, category AS segment, ingestion_time, native_tvl AS tvl, mcap FROM ({CATEGORY_AGG_SQL})
  UNION ALL
  SELECT 'native_chain', native_chain, ingestion_time, native_tvl, mcap FROM ({NATIVE_CHAIN_AGG_SQL})
  UNION ALL
  SELECT 'chain', chains, ingestion_time, t.tvl_chain_specific, m.mcap
  FROM ({CHAIN_SPECIFIC_AGG_SQL}) t FULL JOIN ({CHAIN_MCAP_SQL}) m USING (chains, ingestion_time)
),
polls AS (SELECT DISTINCT fetched_at AS t FROM protocol_snapshots),
bases AS (
  SELECT p.t AS ingestion_time, d.days, max(b.t) AS base_time
  FROM polls p CROSS JOIN (VALUES (1), (7), (30)) d(days)
  LEFT JOIN polls b ON b.t <= p.t - to_hours(24 * d.days)
  GROUP BY p.t, d.days
)
SELECT c.segment_type, c.segment, c.ingestion_time, b.days, c.tvl, c.mcap, b.base_time, p.tvl AS prev_tvl, p.mcap AS prev_mcap,
       CASE WHEN p.tvl <> 0 THEN c.tvl / p.tvl - 1 END AS tvl_change,
       CASE WHEN p.mcap <> 0 THEN c.mcap / p.mcap - 1 END AS mcap_change
FROM totals c JOIN bases b USING (ingestion_time)
LEFT JOIN totals p ON p.segment_type = c.segment_type AND p.segment = c.segment AND p.ingestion_time = b.base_time
"""


def segment_performance(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Totals of every category, native chain and listed chain per poll, and their change over each number of ``days``."""
    polls = landed(spark, data_dir, "protocol_snapshots").select(F.col("fetched_at").alias("ingestion_time"))
    return ops.segment_performance(ops.all_segment_totals(cleaned_deliveries(spark, data_dir)), polls, days)
