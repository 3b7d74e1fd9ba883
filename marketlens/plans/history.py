"""Protocol TVL history jobs: the long series, the merged history and the enriched protocol list.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
after the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history
from marketlens.operators.history import history_store
from marketlens.operators.ranking import first_and_last
from marketlens.plans.common import cleaned_deliveries, landed, polls, store, work_dir
from marketlens.plans.protocols import CLEANED_CTE
from marketlens.sinks.tables import export_csv_json
from marketlens.sources import documents as docs
from marketlens.sources.landed import latest_poll

HAS_TVL = "json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.tvl') = 'ARRAY'"

SCAN_PROTOCOL_HISTORY_CTE = f"""
history_points AS (
  SELECT slug, fetched_at, to_timestamp(TRY_CAST(json_extract_string(e, '$.date') AS BIGINT)) AS ts,
         TRY_CAST(json_extract_string(e, '$.totalLiquidityUSD') AS DOUBLE) AS totalLiquidityUSD
  FROM (SELECT slug, fetched_at, unnest(json_extract(payload, '$.tvl[*]')) AS e FROM tvl_documents WHERE {HAS_TVL})
  WHERE TRY_CAST(json_extract_string(e, '$.date') AS BIGINT) IS NOT NULL
)"""

SCAN_PROTOCOL_HISTORY_SQL = "WITH " + SCAN_PROTOCOL_HISTORY_CTE + "\nSELECT * FROM history_points"


def scan_protocol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-protocol TVL history responses as a long series, repeated requests kept."""
    return docs.scan_protocol_history(landed(spark, data_dir, "tvl_documents"))


TVL_HISTORY_UPSERT_SQL = "WITH " + SCAN_PROTOCOL_HISTORY_CTE + """
SELECT slug, ts, totalLiquidityUSD FROM history_points
QUALIFY row_number() OVER (PARTITION BY slug, ts ORDER BY fetched_at DESC, totalLiquidityUSD DESC NULLS LAST) = 1
"""

def tvl_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every parsed history response into the stored TVL history and return it."""
    target = history_store(spark, store(spark, data_dir).path("tvl_history"))
    target.merge(docs.scan_protocol_history(landed(spark, data_dir, "tvl_documents")))
    return target.read().select("slug", "ts", "totalLiquidityUSD")


TVL_RECONCILIATION_SQL = "WITH " + CLEANED_CTE + f""",
h AS (
  SELECT slug, CAST(ts AS DATE) AS date, totalLiquidityUSD AS history_tvl, true AS in_history FROM ({TVL_HISTORY_UPSERT_SQL})
  WHERE slug IS NOT NULL AND CAST(ts AS DATE) IN (SELECT CAST(ingestion_time AS DATE) FROM cleaned)
  QUALIFY row_number() OVER (PARTITION BY slug, CAST(ts AS DATE) ORDER BY ts) = 1
),
p AS (
  SELECT slug, CAST(ingestion_time AS DATE) AS date, native_tvl AS polled_tvl, true AS in_poll FROM cleaned WHERE slug IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY slug, CAST(ingestion_time AS DATE) ORDER BY ingestion_time, native_tvl DESC NULLS LAST) = 1
)
SELECT slug, date, coalesce(in_poll, false) AS in_poll, coalesce(in_history, false) AS in_history, polled_tvl, history_tvl,
       CASE WHEN history_tvl <> 0 THEN polled_tvl / history_tvl - 1 END AS gap
FROM p FULL JOIN h USING (slug, date)
"""


def tvl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled protocol TVL checked against the provider's own history, day by day."""
    points = docs.scan_protocol_history(landed(spark, data_dir, "tvl_documents"))
    return history.tvl_reconciliation(cleaned_deliveries(spark, data_dir), points)


PROTOCOL_TVL_DRAWDOWNS_SQL = f"""
WITH h AS (SELECT slug, ts, totalLiquidityUSD AS v FROM ({TVL_HISTORY_UPSERT_SQL}) WHERE totalLiquidityUSD IS NOT NULL),
p AS (SELECT *, max(v) OVER (PARTITION BY slug ORDER BY ts) AS peak FROM h),
t AS (SELECT *, v / peak - 1 AS drawdown FROM p WHERE peak > 0 QUALIFY row_number() OVER (PARTITION BY slug ORDER BY v / peak - 1, ts) = 1)
SELECT t.slug, min(h.ts) FILTER (WHERE h.v = t.peak) AS peak_ts, t.peak AS peak_tvl, t.ts AS trough_ts, t.v AS trough_tvl, t.drawdown,
       min(h.ts) FILTER (WHERE t.drawdown < 0 AND h.ts > t.ts AND h.v >= t.peak) AS recovered_ts
FROM t JOIN h ON h.slug IS NOT DISTINCT FROM t.slug GROUP BY t.slug, t.peak, t.ts, t.v, t.drawdown
"""


def protocol_tvl_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall of each protocol's TVL from an earlier peak in its whole history, and its recovery."""
    return history.tvl_drawdowns(docs.scan_protocol_history(landed(spark, data_dir, "tvl_documents")))


HEAD_TAIL_SQL = f"""
WITH h AS ({TVL_HISTORY_UPSERT_SQL})
SELECT * FROM (
  SELECT 'first' AS side, row_number() OVER (ORDER BY ts, slug) AS position, ts, slug, totalLiquidityUSD FROM h
  UNION ALL
  SELECT 'last', row_number() OVER (ORDER BY ts DESC, slug DESC), ts, slug, totalLiquidityUSD FROM h)
WHERE position <= 60
"""


def head_tail(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The first and last ``n`` rows of the merged TVL history by time, then slug: a quick look after a load."""
    return first_and_last(tvl_history_upsert(spark, data_dir), ["ts", "slug"], n)


PROTOCOL_HISTORY_ENRICHMENT_SQL = f"""
WITH docs AS (
  SELECT slug, payload FROM tvl_documents WHERE {HAS_TVL}
  QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, doc_id DESC) = 1
),
arrays AS (
  SELECT slug,
         list_transform(json_extract(payload, '$.tvl[*]'), lambda e: TRY_CAST(json_extract_string(e, '$.date') AS BIGINT))
           AS date_history,
         list_transform(json_extract(payload, '$.tvl[*]'),
                        lambda e: TRY_CAST(json_extract_string(e, '$.totalLiquidityUSD') AS DOUBLE)) AS tvl_history
  FROM docs
)
SELECT TRY_CAST(l.id AS BIGINT) AS id, l.name, l.slug, l.tvl, l.mcap,
       CASE WHEN l.tvl <> 0 AND NOT isnan(l.mcap) AND NOT isnan(l.tvl) THEN l.mcap / l.tvl END AS mcap_tvl,
       a.date_history, a.tvl_history
FROM (SELECT id, name, slug, tvl, mcap FROM (
        SELECT id, name, symbol, chain, audits, audit_note, gecko_id, cmcId, category, chains, slug, tvl,
               chainTvls, change_1d, change_7d, staking, fdv, mcap, fetched_at
        FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM protocol_snapshots)
        WHERE fetched_at = (SELECT max(fetched_at) FROM protocol_snapshots))) l
LEFT JOIN arrays a ON a.slug = l.slug
"""


def protocol_history_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest protocol list with each protocol's full TVL history arrays, exported as CSV and JSON Lines.

    Also writes, beside the exports, the slugs without a usable history (with
    the response's message) and the count of rows whose ratio is undefined.
    """
    tvl_docs = landed(spark, data_dir, "tvl_documents")
    folder = work_dir(spark, "protocol_history_export", data_dir)
    found = history.enrich_with_history(latest_poll(polls(spark, data_dir)), tvl_docs)
    # Parsed and joined once; both exports, the count and the caller read it back.
    found.write.mode("overwrite").parquet(f"{folder}/enriched")
    enriched = spark.read.schema(found.schema).parquet(f"{folder}/enriched")
    export_csv_json(enriched, folder)
    history.unresolved_slugs(tvl_docs).write.mode("overwrite").parquet(f"{folder}/missing_history")
    enriched.agg(F.count_if(F.col("mcap_tvl").isNull()).alias("undefined_ratio_rows")).write.mode(
        "overwrite"
    ).json(f"{folder}/ratio_failures")
    return enriched
