"""Protocol history jobs: cleaned history, leaderboards, chain ranks, segment totals and movement.

Each function reads the landed tables from ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the landed tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import protocols as ops
from marketlens.operators import ranking, segments
from marketlens.plans.common import chain_stats_source, cleaned, cleaned_deliveries, landed, polls, rank_stats_source, store
from marketlens.sources.landed import latest_poll, snapshot_dedup as dedup_snapshots

# ---------------------------------------------------------------- shared SQL

DISTINCT_POLLS_CTE = """
polls AS (
  SELECT DISTINCT id, name, symbol, chain, audits, audit_note, gecko_id, cmcId, category,
         chains, slug, tvl, chainTvls, change_1d, change_7d, staking, fdv, mcap, fetched_at
  FROM protocol_snapshots
)"""

CLEANED_CTE = DISTINCT_POLLS_CTE + """,
cleaned AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, name, symbol, chain AS native_chain,
         COALESCE(TRY_CAST(audits AS BIGINT), 0) AS audits, audit_note, gecko_id, cmcId, category,
         chains, slug,
         CASE WHEN isnan(tvl) THEN NULL ELSE tvl END AS native_tvl,
         chainTvls,
         CASE WHEN isnan(change_1d) THEN NULL ELSE change_1d END AS change_1d,
         CASE WHEN isnan(change_7d) THEN NULL ELSE change_7d END AS change_7d,
         CASE WHEN isnan(staking) THEN NULL ELSE staking END AS staking,
         CASE WHEN isnan(fdv) THEN NULL ELSE fdv END AS fdv,
         CASE WHEN isnan(mcap) THEN NULL ELSE mcap END AS mcap,
         CASE WHEN isnan(mcap) OR isnan(tvl) OR tvl = 0 THEN NULL ELSE mcap / tvl END AS mcap_nativetvl,
         fetched_at AS ingestion_time
  FROM polls
)"""

RANKS_CTE = CLEANED_CTE + """,
ranks AS (
  SELECT id, name, symbol, native_chain, audits, audit_note, gecko_id, cmcId, category,
         native_tvl, mcap, mcap_nativetvl, ingestion_time,
    CASE WHEN mcap IS NOT NULL AND native_chain IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, native_chain ORDER BY mcap DESC NULLS LAST) END AS rank_mcap_native_chain,
    CASE WHEN native_tvl IS NOT NULL AND native_chain IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, native_chain ORDER BY native_tvl DESC NULLS LAST) END AS rank_tvl_native_chain,
    CASE WHEN mcap IS NOT NULL AND category IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, category ORDER BY mcap DESC NULLS LAST) END AS rank_mcap_cat,
    CASE WHEN native_tvl IS NOT NULL AND category IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, category ORDER BY native_tvl DESC NULLS LAST) END AS rank_tvl_cat,
    CASE WHEN mcap_nativetvl IS NOT NULL AND native_chain IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, native_chain ORDER BY mcap_nativetvl ASC NULLS LAST) END AS rank_mcap_tvl_native_chain,
    CASE WHEN mcap_nativetvl IS NOT NULL AND category IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, category ORDER BY mcap_nativetvl ASC NULLS LAST) END AS rank_mcap_tvl_cat
  FROM cleaned
)"""

CHAIN_ROWS_CTE = CLEANED_CTE + """,
exploded AS (
  SELECT id, name, symbol, gecko_id, ingestion_time, chainTvls,
         unnest(CASE WHEN chains IS NULL OR len(chains) = 0 THEN [NULL::VARCHAR] ELSE chains END) AS chains
  FROM cleaned
),
chain_rows AS (
  SELECT id, name, symbol, gecko_id, chains, ingestion_time,
         TRY_CAST(json_extract_string(chainTvls, '$."' || chains || '"') AS DOUBLE) AS tvl_chain_specific
  FROM exploded
),
chain_ranks AS (
  SELECT *, CASE WHEN tvl_chain_specific IS NOT NULL AND chains IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, chains ORDER BY tvl_chain_specific DESC NULLS LAST) END AS rank
  FROM chain_rows
)"""

# ---------------------------------------------------------------- jobs

SNAPSHOT_DEDUP_SQL = """
SELECT id, name, symbol, chain, audits, audit_note, gecko_id, cmcId, category, chains, slug, tvl,
       chainTvls, change_1d, change_7d, staking, fdv, mcap, fetched_at, min(landed_at) AS landed_at
FROM protocol_snapshots
GROUP BY ALL
"""


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed protocol rows with replayed deliveries removed; the earliest landing is kept."""
    return dedup_snapshots(landed(spark, data_dir, "protocol_snapshots"))


DUPLICATE_PROTOCOL_QUARANTINE_SQL = "WITH d AS (" + SNAPSHOT_DEDUP_SQL + """)
SELECT id, fetched_at, count(*) AS versions FROM d GROUP BY id, fetched_at HAVING count(*) >= 2
"""


def duplicate_protocol_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocols listed more than once with different values in one poll, set aside for review.

    The quarantine table is written beside the history tables (replaced on
    each run) and returned as read back.
    """
    deduped = dedup_snapshots(landed(spark, data_dir, "protocol_snapshots"))
    versions = deduped.groupBy("id", "fetched_at").agg(F.count(F.lit(1)).alias("versions")).where(
        F.col("versions") >= 2
    )
    held = deduped.join(versions, ["id", "fetched_at"], "left_semi")
    tables = store(spark, data_dir)
    path = tables.path("protocol_quarantine")
    held.write.mode("overwrite").parquet(path)
    return (
        spark.read.schema(held.schema).parquet(path)
        .groupBy("id", "fetched_at").agg(F.count(F.lit(1)).alias("versions"))
    )


CLEANED_PROTOCOLS_SQL = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned"


def cleaned_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned protocol history: one row per protocol per poll."""
    return cleaned(spark, data_dir)


FILTER_POSITIVE_MCAP_SQL = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned WHERE mcap > 0"


def filter_positive_mcap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_positive_mcap(cleaned(spark, data_dir))


PROTOCOL_LOOKUP_SQL = "WITH " + CLEANED_CTE + """
SELECT id, name, native_chain, category, native_tvl, mcap, mcap_nativetvl, ingestion_time
FROM cleaned WHERE id = (SELECT min(id) FROM cleaned)
"""


def protocol_lookup(spark: SparkSession, data_dir: str, protocol_id: int | None = None) -> DataFrame:
    """History of one protocol across polls (by default the smallest id present)."""
    return ops.protocol_lookup(cleaned(spark, data_dir), protocol_id)


UNPIVOT_CHAIN_TVLS_SQL = "WITH " + DISTINCT_POLLS_CTE + """,
entries AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, name, fetched_at AS ingestion_time,
         unnest(json_keys(chainTvls)) AS key, chainTvls
  FROM polls WHERE json_valid(chainTvls) AND json_type(chainTvls) = 'OBJECT'
)
SELECT DISTINCT id, name, key, TRY_CAST(json_extract_string(chainTvls, '$."' || key || '"') AS DOUBLE) AS tvl,
       ingestion_time
FROM entries
WHERE TRY_CAST(json_extract_string(chainTvls, '$."' || key || '"') AS DOUBLE) IS NOT NULL
"""


def unpivot_chain_tvls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of each protocol's chain TVL breakdown as rows, non-chain keys included."""
    return ops.unpivot_chain_tvls(landed(spark, data_dir, "protocol_snapshots"))


ZERO_TVL_RATIO_FAILURES_SQL = "WITH " + DISTINCT_POLLS_CTE + """
SELECT TRY_CAST(id AS BIGINT) AS id, name, mcap, tvl FROM polls
WHERE fetched_at = (SELECT max(fetched_at) FROM polls) AND tvl = 0
"""


def zero_tvl_ratio_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocols of the latest poll whose valuation ratio is undefined because TVL is 0."""
    return ops.zero_tvl_ratio_failures(latest_poll(polls(spark, data_dir)))


PROTOCOL_RANKS_SQL = "WITH " + RANKS_CTE + """
SELECT id, name, symbol, native_chain, audits, audit_note, gecko_id, cmcId, category, native_tvl, mcap,
       mcap_nativetvl, ingestion_time, rank_mcap_native_chain, rank_tvl_native_chain, rank_mcap_cat,
       rank_tvl_cat, rank_mcap_tvl_native_chain, rank_mcap_tvl_cat
FROM ranks
"""


def ranked_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with the six leaderboard ranks added (all cleaned columns kept)."""
    return ranking.rank_protocols(cleaned(spark, data_dir), stats_source=rank_stats_source(spark, data_dir))


def protocol_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol leaderboard per poll: dense ranks by mcap, TVL and valuation per native chain and category."""
    return schemas.conform(ranked_protocols(spark, data_dir), schemas.PROTOCOL_DATA)


PROTOCOL_CHAIN_RANKS_SQL = "WITH " + CHAIN_ROWS_CTE + """
SELECT id, name, symbol, gecko_id, chains, ingestion_time, tvl_chain_specific, rank FROM chain_ranks
"""


def protocol_chain_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol, poll and listed chain: the TVL on that chain and the dense rank there."""
    return ops.protocol_chain_ranks(cleaned(spark, data_dir), stats_source=chain_stats_source(spark, data_dir))


NATIVE_CHAIN_AGG_SQL = "WITH " + CLEANED_CTE + """
SELECT native_chain, ingestion_time, COALESCE(sum(mcap), 0) AS mcap, COALESCE(sum(native_tvl), 0) AS native_tvl
FROM (SELECT DISTINCT native_chain, id, mcap, native_tvl, ingestion_time FROM cleaned WHERE native_chain IS NOT NULL)
GROUP BY native_chain, ingestion_time
"""


def native_chain_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.native_chain_agg(cleaned(spark, data_dir))


CATEGORY_AGG_BODY = """
category_agg AS (
  SELECT category, ingestion_time, COALESCE(sum(mcap), 0) AS mcap, COALESCE(sum(native_tvl), 0) AS native_tvl
  FROM (SELECT DISTINCT category, id, mcap, native_tvl, ingestion_time FROM cleaned WHERE category IS NOT NULL)
  GROUP BY category, ingestion_time
)"""

CATEGORY_AGG_CTE = CLEANED_CTE + "," + CATEGORY_AGG_BODY

CATEGORY_AGG_SQL = "WITH " + CATEGORY_AGG_CTE + "\nSELECT * FROM category_agg"


def category_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_agg(cleaned(spark, data_dir))


CHAIN_SPECIFIC_AGG_SQL = "WITH " + CHAIN_ROWS_CTE + """
SELECT chains, ingestion_time, COALESCE(sum(tvl_chain_specific), 0) AS tvl_chain_specific
FROM (SELECT DISTINCT id, chains, tvl_chain_specific, ingestion_time FROM chain_rows WHERE chains IS NOT NULL)
GROUP BY chains, ingestion_time
"""


def chain_specific_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    chain_rows = ops.explode_chains(
        cleaned_deliveries(spark, data_dir).select("id", "chains", "chainTvls", "ingestion_time"),
        keep=["id", "ingestion_time"],
    )
    return segments.chain_specific_agg(chain_rows)


SEGMENT_AVG_RATIO_SQL = "WITH " + CLEANED_CTE + """
SELECT 'category' AS segment_type, category AS segment, ingestion_time,
       avg(mcap_nativetvl) AS avg_mcap_nativetvl, count(mcap_nativetvl) AS protocols
FROM (SELECT DISTINCT category, id, mcap_nativetvl, ingestion_time FROM cleaned WHERE category IS NOT NULL)
GROUP BY category, ingestion_time
UNION ALL
SELECT 'native_chain', native_chain, ingestion_time, avg(mcap_nativetvl), count(mcap_nativetvl)
FROM (SELECT DISTINCT native_chain, id, mcap_nativetvl, ingestion_time FROM cleaned WHERE native_chain IS NOT NULL)
GROUP BY native_chain, ingestion_time
"""


def segment_avg_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_avg_ratio(cleaned_deliveries(spark, data_dir))


CHAIN_MCAP_CTE = DISTINCT_POLLS_CTE + """,
chain_mcap AS (
  SELECT chains, fetched_at AS ingestion_time, COALESCE(sum(mcap), 0) AS mcap
  FROM (SELECT DISTINCT unnest(chains) AS chains, id, CASE WHEN isnan(mcap) THEN NULL ELSE mcap END AS mcap,
               fetched_at FROM polls)
  WHERE chains IS NOT NULL
  GROUP BY chains, fetched_at
)"""

CHAIN_MCAP_SQL = "WITH " + CHAIN_MCAP_CTE + "\nSELECT * FROM chain_mcap"


def chain_mcap(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.chain_mcap(landed(spark, data_dir, "protocol_snapshots"))


CATEGORY_TVL_SHARE_SQL = "WITH " + CATEGORY_AGG_CTE + """
SELECT category, ingestion_time, native_tvl,
       CASE WHEN sum(native_tvl) OVER (PARTITION BY ingestion_time) <> 0
            THEN native_tvl / sum(native_tvl) OVER (PARTITION BY ingestion_time) END AS tvl_share
FROM category_agg
"""


def category_tvl_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_tvl_share(segments.category_agg(cleaned(spark, data_dir)))


NATIVE_CHAIN_TVL_SHARE_SQL = "WITH " + CLEANED_CTE + """,
native_chain_agg AS (
  SELECT native_chain, ingestion_time, COALESCE(sum(native_tvl), 0) AS native_tvl
  FROM (SELECT DISTINCT native_chain, id, mcap, native_tvl, ingestion_time FROM cleaned WHERE native_chain IS NOT NULL)
  GROUP BY native_chain, ingestion_time
)
SELECT native_chain, ingestion_time, native_tvl,
       CASE WHEN sum(native_tvl) OVER (PARTITION BY ingestion_time) <> 0
            THEN native_tvl / sum(native_tvl) OVER (PARTITION BY ingestion_time) END AS tvl_share
FROM native_chain_agg
"""


def native_chain_tvl_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each native chain's share of the poll's total protocol TVL."""
    return segments.native_chain_tvl_share(
        segments.native_chain_agg(cleaned(spark, data_dir)).select("native_chain", "ingestion_time", "native_tvl")
    )


CATEGORY_RANK_HISTORY_SQL = "WITH " + CATEGORY_AGG_CTE + """,
poll_seq AS (SELECT ingestion_time, row_number() OVER (ORDER BY ingestion_time) AS n
             FROM (SELECT DISTINCT fetched_at AS ingestion_time FROM protocol_snapshots)),
cat_ranked AS (
  SELECT c.category, c.ingestion_time, c.native_tvl, p.n,
         dense_rank() OVER (PARTITION BY c.ingestion_time ORDER BY c.native_tvl DESC NULLS LAST) AS rank
  FROM category_agg c JOIN poll_seq p USING (ingestion_time)
)
SELECT c.category, c.ingestion_time, c.native_tvl, c.rank, p.rank AS prev_rank, p.rank - c.rank AS rank_shift
FROM cat_ranked c LEFT JOIN cat_ranked p ON p.category = c.category AND p.n = c.n - 1
"""


def category_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's place among categories by total TVL in every poll, and its move since the last poll.

    Polls are numbered from the poll times of the raw scan (one column), so a
    poll in which a category is missing still counts as its previous poll.
    """
    totals = segments.category_agg(cleaned(spark, data_dir)).select("category", "ingestion_time", "native_tvl")
    poll_times = landed(spark, data_dir, "protocol_snapshots").select(F.col("fetched_at").alias("ingestion_time"))
    return segments.segment_rank_history(totals, poll_times)


PROTOCOL_CHAIN_CONCENTRATION_SQL = "WITH " + CLEANED_CTE + """,
valued AS (
  SELECT id, name, category, ingestion_time,
         list_filter(
           list_transform(list_distinct(chains), lambda c: {
             'chain': c, 'tvl': TRY_CAST(json_extract_string(chainTvls, '$."' || c || '"') AS DOUBLE)}),
           lambda e: e.chain IS NOT NULL AND e.tvl IS NOT NULL AND isfinite(e.tvl)) AS v
  FROM cleaned
),
topped AS (
  SELECT *, list_max(list_transform(v, lambda e: e.tvl)) AS top_chain_tvl,
         CASE WHEN len(v) > 0 THEN list_sum(list_transform(v, lambda e: e.tvl)) END AS listed_chain_tvl
  FROM valued
)
SELECT id, name, category, ingestion_time, COALESCE(len(v), 0)::BIGINT AS valued_chains,
       list_min(list_transform(list_filter(v, lambda e: e.tvl = top_chain_tvl), lambda e: e.chain)) AS top_chain,
       top_chain_tvl, listed_chain_tvl,
       CASE WHEN listed_chain_tvl <> 0 AND isfinite(top_chain_tvl / listed_chain_tvl)
            THEN top_chain_tvl / listed_chain_tvl END AS top_chain_share
FROM topped
"""


def protocol_chain_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol and poll, the share of its listed-chain TVL on its largest chain."""
    return ops.chain_concentration(cleaned(spark, data_dir))


MASTER_TABLE_SQL = "WITH " + RANKS_CTE.replace(
    "  SELECT id, name, symbol, native_chain, audits, audit_note, gecko_id, cmcId, category,\n"
    "         native_tvl, mcap, mcap_nativetvl, ingestion_time,\n",
    "  SELECT id, name, symbol, native_chain, audits, audit_note, gecko_id, cmcId, category,\n"
    "         native_tvl, mcap, mcap_nativetvl, ingestion_time, chains AS chain_list, chainTvls,\n",
) + """,
m_exploded AS (
  SELECT *, unnest(CASE WHEN chain_list IS NULL OR len(chain_list) = 0 THEN [NULL::VARCHAR] ELSE chain_list END) AS chain
  FROM ranks
),
m_rows AS (
  SELECT *, TRY_CAST(json_extract_string(chainTvls, '$."' || chain || '"') AS DOUBLE) AS tvl_chain_specific
  FROM m_exploded
),
m_ranked AS (
  SELECT *, CASE WHEN tvl_chain_specific IS NOT NULL AND chain IS NOT NULL THEN dense_rank() OVER (
      PARTITION BY ingestion_time, chain ORDER BY tvl_chain_specific DESC NULLS LAST) END AS rank_tvl_chain_specific
  FROM m_rows
),
cat AS (
  SELECT category, ingestion_time, COALESCE(sum(mcap), 0) AS mcap, COALESCE(sum(native_tvl), 0) AS tvl
  FROM (SELECT DISTINCT category, id, mcap, native_tvl, ingestion_time FROM cleaned WHERE category IS NOT NULL)
  GROUP BY ALL
),
nat AS (
  SELECT native_chain, ingestion_time, COALESCE(sum(mcap), 0) AS mcap, COALESCE(sum(native_tvl), 0) AS tvl
  FROM (SELECT DISTINCT native_chain, id, mcap, native_tvl, ingestion_time FROM cleaned WHERE native_chain IS NOT NULL)
  GROUP BY ALL
),
chn AS (
  SELECT chain, ingestion_time, COALESCE(sum(tvl_chain_specific), 0) AS tvl
  FROM (SELECT DISTINCT id, chain, tvl_chain_specific, ingestion_time FROM m_rows WHERE chain IS NOT NULL)
  GROUP BY ALL
),
cmc AS (
  SELECT chain, ingestion_time, COALESCE(sum(mcap), 0) AS mcap
  FROM (SELECT DISTINCT unnest(chains) AS chain, id, CASE WHEN isnan(mcap) THEN NULL ELSE mcap END AS mcap,
               fetched_at AS ingestion_time FROM polls)
  WHERE chain IS NOT NULL
  GROUP BY ALL
)
SELECT r.id, r.name, r.symbol, r.native_chain, r.audits, r.audit_note, r.gecko_id, r.cmcId, r.category,
       r.native_tvl, r.mcap, r.mcap_nativetvl, r.ingestion_time, r.rank_mcap_native_chain,
       r.rank_tvl_native_chain, r.rank_mcap_cat, r.rank_tvl_cat, r.rank_mcap_tvl_native_chain,
       r.rank_mcap_tvl_cat, r.chain, r.tvl_chain_specific, r.rank_tvl_chain_specific,
       cat.mcap AS category_agg_mcap, cat.tvl AS category_agg_tvl,
       nat.mcap AS native_chain_agg_mcap, nat.tvl AS native_chain_agg_tvl,
       chn.tvl AS chain_specific_agg_tvl, cmc.mcap AS chain_specific_agg_mcap
FROM m_ranked r
LEFT JOIN cat ON cat.category = r.category AND cat.ingestion_time = r.ingestion_time
LEFT JOIN nat ON nat.native_chain = r.native_chain AND nat.ingestion_time = r.ingestion_time
LEFT JOIN chn ON chn.chain = r.chain AND chn.ingestion_time = r.ingestion_time
LEFT JOIN cmc ON cmc.chain = r.chain AND cmc.ingestion_time = r.ingestion_time
"""


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol-by-chain master table: protocol ranks, chain TVL and rank, and segment totals.

    All totals come from one narrow pass, stored as ``segment_totals``: what is
    joined to the protocol rows is a small table of known size.
    """
    tables = store(spark, data_dir)
    tables.replace_whole(segments.all_segment_totals(cleaned_deliveries(spark, data_dir)), "segment_totals")
    totals = spark.read.parquet(tables.path("segment_totals"))
    ranked = ranking.rank_protocols(cleaned(spark, data_dir), stats_source=rank_stats_source(spark, data_dir))
    chain_rows = ops.explode_chains(ranked)
    chain_ranked = ranking.add_ranks(chain_rows, [ops.chain_rank_spec()], stats_source=chain_stats_source(spark, data_dir))
    return segments.master_table(chain_ranked, totals)


TOP_SEGMENTS_BODY = """
top_segments AS (
  SELECT * FROM (
    SELECT ingestion_time, row_number() OVER (PARTITION BY ingestion_time ORDER BY native_tvl DESC, category ASC)
           AS position, category, native_tvl
    FROM category_agg)
  WHERE position <= 10
)"""

TOP_SEGMENTS_CTE = CATEGORY_AGG_CTE + "," + TOP_SEGMENTS_BODY

TOP_SEGMENTS_SQL = "WITH " + TOP_SEGMENTS_CTE + "\nSELECT * FROM top_segments"


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most total TVL in each poll."""
    return segments.top_segments(segments.category_agg(cleaned(spark, data_dir)))


TOP_PROTOCOLS_BODY = """
top_protocols AS (
  SELECT DISTINCT r.id, r.name, r.symbol, r.native_chain, r.audits, r.audit_note, r.gecko_id, r.cmcId, r.mcap,
         r.native_tvl, r.mcap_nativetvl, r.category, r.ingestion_time, r.rank_tvl_cat
  FROM ranks r JOIN top_segments t ON t.category = r.category AND t.ingestion_time = r.ingestion_time
  WHERE r.rank_tvl_cat <= 3
)"""

TOP_PROTOCOLS_CTE = RANKS_CTE + "," + CATEGORY_AGG_BODY + "," + TOP_SEGMENTS_BODY + "," + TOP_PROTOCOLS_BODY

TOP_PROTOCOLS_IN_TOP_SEGMENTS_SQL = "WITH " + TOP_PROTOCOLS_CTE + "\nSELECT * FROM top_protocols"


def top_protocols_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    base = cleaned(spark, data_dir)
    ranked = ranking.rank_protocols(base, stats_source=rank_stats_source(spark, data_dir))
    top = segments.top_segments(segments.category_agg(base))
    return segments.top_protocols_in_top_segments(ranked, top)


def top_protocols_in_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading protocols (TVL rank 3 or better) inside each poll's ten largest categories."""
    return top_protocols_frame(spark, data_dir)


LEADERBOARD_SORTED_SQL = "WITH " + RANKS_CTE + """
SELECT row_number() OVER (ORDER BY category ASC NULLS LAST, rank_tvl_cat ASC NULLS LAST, id ASC,
                                   native_tvl DESC NULLS LAST) AS position,
       category, rank_tvl_cat, id, name, native_tvl, ingestion_time
FROM ranks WHERE ingestion_time = (SELECT max(ingestion_time) FROM ranks)
"""


def leaderboard_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category leaderboard of the latest poll in display order, numbered 1..n.

    Positions come from the ordinal rank machinery with a single group, so a
    large poll is split into value ranges instead of sorted in one task.
    """
    ranks = protocol_ranks(spark, data_dir)
    newest = ranks.agg(F.max("ingestion_time")).scalar()
    sizing = rank_stats_source(spark, data_dir)
    sizing = sizing.where(F.col("ingestion_time") == sizing.agg(F.max("ingestion_time")).scalar())
    return ranking.display_positions(ranks.where(F.col("ingestion_time") == newest), stats_source=sizing)


PROTOCOL_ORDINAL_RANKS_SQL = "WITH " + CLEANED_CTE + ",\n" + ",\n".join(
    f"""o{i} AS (
  SELECT '{out}' AS rank_type, {seg} AS segment, ingestion_time, id, {metric} AS metric,
         row_number() OVER (PARTITION BY ingestion_time, {seg}
                            ORDER BY {metric} {'ASC' if asc else 'DESC'} NULLS LAST, id ASC) AS position
  FROM cleaned WHERE {seg} IS NOT NULL
)"""
    for i, (out, seg, metric, asc) in enumerate(ranking.PROTOCOL_RANKS)
) + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM o{i}" for i in range(len(ranking.PROTOCOL_RANKS)))


def protocol_ordinal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-free positions within native chain and category per poll, for the three metrics."""
    return ranking.ordinal_ranks(cleaned(spark, data_dir), stats_source=rank_stats_source(spark, data_dir))


RANK_SHIFT_CTE = RANKS_CTE + """,
poll_seq AS (SELECT ingestion_time, row_number() OVER (ORDER BY ingestion_time) AS n
             FROM (SELECT DISTINCT ingestion_time FROM ranks)),
best AS (SELECT id, category, ingestion_time, min(rank_tvl_cat) AS rank_tvl_cat
         FROM ranks WHERE category IS NOT NULL GROUP BY ALL),
numbered AS (SELECT b.*, p.n FROM best b JOIN poll_seq p USING (ingestion_time)),
rank_shift AS (
  SELECT c.id, c.category, c.ingestion_time, c.rank_tvl_cat, p.rank_tvl_cat AS prev_rank,
         p.rank_tvl_cat - c.rank_tvl_cat AS rank_shift
  FROM numbered c LEFT JOIN numbered p ON p.id = c.id AND p.category = c.category AND p.n = c.n - 1
)"""

RANK_SHIFT_SQL = "WITH " + RANK_SHIFT_CTE + "\nSELECT * FROM rank_shift"


def rank_shift_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_shift(protocol_ranks(spark, data_dir))


def rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places each protocol rose or fell in its category's TVL ranking since the previous poll."""
    return rank_shift_frame(spark, data_dir)


def _movers_sql(source: str, segment: str) -> str:
    return f"""
SELECT {segment}, ingestion_time, direction, position, id, rank_shift FROM (
  SELECT {segment}, ingestion_time, direction, id, rank_shift,
         row_number() OVER (PARTITION BY {segment}, ingestion_time, direction
                            ORDER BY abs(rank_shift) DESC, id ASC) AS position
  FROM (SELECT *, CASE WHEN rank_shift > 0 THEN 'rise' ELSE 'fall' END AS direction
        FROM {source} WHERE rank_shift IS NOT NULL AND rank_shift <> 0))
WHERE position <= 3
"""


RANK_MOVERS_SQL = "WITH " + RANK_SHIFT_CTE + _movers_sql("rank_shift", "category")


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and poll, the three biggest risers and fallers in TVL rank."""
    return ranking.rank_movers(rank_shift_frame(spark, data_dir))


CHAIN_RANK_MOVERS_SQL = "WITH " + CHAIN_ROWS_CTE + """,
cbest AS (SELECT id, chains, ingestion_time, min(rank) AS rank FROM chain_ranks
          WHERE chains IS NOT NULL AND rank IS NOT NULL GROUP BY ALL),
cseq AS (SELECT ingestion_time, row_number() OVER (ORDER BY ingestion_time) AS n
         FROM (SELECT DISTINCT ingestion_time FROM chain_ranks)),
cnum AS (SELECT b.*, s.n FROM cbest b JOIN cseq s USING (ingestion_time)),
cshift AS (
  SELECT c.chains, c.ingestion_time, c.id, p.rank - c.rank AS rank_shift
  FROM cnum c JOIN cnum p ON p.id = c.id AND p.chains = c.chains AND p.n = c.n - 1
)""" + _movers_sql("cshift", "chains")


def chain_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed chain and poll, the three biggest risers and fallers in that chain's TVL rank."""
    chain_ranks = ops.protocol_chain_ranks(cleaned(spark, data_dir), stats_source=chain_stats_source(spark, data_dir))
    seq = ranking.poll_sequence(chain_ranks)
    ranked = chain_ranks.where(F.col("chains").isNotNull() & F.col("rank").isNotNull())
    shifts = ranking.rank_shift(ranked, rank_col="rank", segment="chains", polls=seq)
    return ranking.rank_movers(shifts, segment="chains")


PROTOCOL_TVL_FLOWS_SQL = "WITH " + CLEANED_CTE + """,
v AS (SELECT id, ingestion_time, max(native_tvl) AS v FROM cleaned GROUP BY ALL),
s AS (SELECT ingestion_time, row_number() OVER (ORDER BY ingestion_time) AS n
      FROM (SELECT DISTINCT ingestion_time FROM cleaned)),
vn AS (SELECT v.*, s.n FROM v JOIN s USING (ingestion_time)),
keys AS (SELECT DISTINCT id, n FROM (SELECT id, n FROM vn UNION ALL SELECT id, n + 1 FROM vn))
SELECT k.id, cur_t.ingestion_time, prev_t.ingestion_time AS prev_ingestion_time,
       c.v AS native_tvl, p.v AS prev_native_tvl, c.v - p.v AS tvl_change
FROM keys k
JOIN s cur_t ON cur_t.n = k.n
JOIN s prev_t ON prev_t.n = k.n - 1
LEFT JOIN vn c ON c.id = k.id AND c.n = k.n
LEFT JOIN vn p ON p.id = k.id AND p.n = k.n - 1
"""


def protocol_tvl_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moving into or out of each protocol: TVL change between consecutive polls."""
    return segments.protocol_tvl_flows(cleaned(spark, data_dir))
