"""Global market jobs: coin shares, market totals, the DeFi summary, categories, TVL charts and logs.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
after the landed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import text_to_long
from marketlens.operators import market as ops
from marketlens.plans.common import landed, store, work_dir
from marketlens.sinks.csvlog import CsvLog
from marketlens.sources import documents as docs
from marketlens.sources.landed import market_documents

# ---------------------------------------------------------------- shared SQL

GLOBAL_DOCS_CTE = """
global_docs AS (
  SELECT doc_id, fetched_at, payload,
         TRY_CAST(json_extract_string(payload, '$.data.updated_at') AS BIGINT) AS updated_at
  FROM market_documents
  WHERE source = 'global' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
global_updates AS (
  SELECT * FROM global_docs WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY updated_at ORDER BY fetched_at, doc_id) = 1
)"""


def _shares_sql(source: str) -> str:
    return f"""
SELECT k AS coin,
       TRY_CAST(json_extract_string(payload, '$.data.market_cap_percentage."' || k || '"') AS DOUBLE)
         AS market_cap_percentage,
       to_timestamp(updated_at) AS ingestion_timestamp,
       CAST(to_timestamp(updated_at) AS DATE) AS ingestion_date,
       strftime(to_timestamp(updated_at), '%H:%M:%S.%f') AS ingestion_time
FROM (SELECT *, unnest(json_keys(payload, '$.data.market_cap_percentage')) AS k FROM {source})
"""


MARKET_CAP_SHARE_SQL = "WITH " + GLOBAL_DOCS_CTE + _shares_sql("global_updates")

MARKET_TOTALS_SQL = "WITH " + GLOBAL_DOCS_CTE + """
SELECT TRY_CAST(json_extract_string(payload, '$.data.active_cryptocurrencies') AS BIGINT) AS active_cryptocurrencies,
       TRY_CAST(json_extract_string(payload, '$.data.markets') AS BIGINT) AS markets,
       TRY_CAST(json_extract_string(payload, '$.data.total_market_cap.usd') AS DOUBLE) AS total_market_cap_usd,
       to_timestamp(updated_at) AS ingestion_timestamp,
       CAST(to_timestamp(updated_at) AS DATE) AS ingestion_date,
       strftime(to_timestamp(updated_at), '%H:%M:%S.%f') AS ingestion_time
FROM global_updates
"""


def _defi_value(field: str) -> str:
    raw = f"TRY_CAST(json_extract_string(payload, '$.data.{field}') AS DOUBLE)"
    return f"CASE WHEN isnan({raw}) OR isinf({raw}) THEN NULL ELSE round_even({raw} * 100, 0) / 100 END AS {field}"


OVERALL_DEFI_SHARE_CTE = """
defi AS (
  SELECT """ + ",\n         ".join(
    _defi_value(f) for f in ("defi_dominance", "defi_market_cap", "defi_to_eth_ratio", "eth_market_cap",
                             "top_coin_defi_dominance")
) + """,
         json_extract_string(payload, '$.data.top_coin_name') AS top_coin_name,
         """ + _defi_value("trading_volume_24h") + """,
         fetched_at AS ingestion_timestamp,
         CAST(fetched_at AS DATE) AS ingestion_date,
         strftime(fetched_at, '%H:%M:%S.%f') AS ingestion_time
  FROM market_documents
  WHERE source = 'defi_global' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.data') = 'OBJECT'
)"""

OVERALL_DEFI_SHARE_SQL = "WITH " + OVERALL_DEFI_SHARE_CTE + "\nSELECT * FROM defi"

CATEGORY_REFRESH_SQL = """
WITH d AS (
  SELECT fetched_at, unnest(json_extract(payload, '$.data[*]')) AS e
  FROM market_documents
  WHERE source = 'categories' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.data') = 'ARRAY'
)
SELECT json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS category,
       TRY_CAST(json_extract_string(e, '$.market_cap') AS DOUBLE) AS market_cap,
       TRY_CAST(json_extract_string(e, '$.num_tokens') AS BIGINT) AS num_tokens,
       TRY_CAST(json_extract_string(e, '$.volume') AS DOUBLE) AS volume,
       TRY_CAST(json_extract_string(e, '$.last_updated') AS TIMESTAMPTZ) AS last_updated,
       fetched_at AS ingestion_time
FROM d
"""

CHART_POINTS_CTE = """
charts AS (
  SELECT doc_id, fetched_at, payload FROM market_documents
  WHERE source = 'charts' AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
chart_points AS (
  SELECT doc_id, fetched_at, epoch, CAST(to_timestamp(epoch) AS DATE) AS date, tvl AS totalLiquidityUSD
  FROM (
    SELECT doc_id, fetched_at,
           CAST(floor(TRY_CAST(json_extract_string(e, '$.date') AS DOUBLE)) AS BIGINT) AS epoch,
           TRY_CAST(json_extract_string(e, '$.totalLiquidityUSD') AS DOUBLE) AS tvl
    FROM (SELECT doc_id, fetched_at, unnest(json_extract(payload, '$[*]')) AS e FROM charts))
  WHERE epoch IS NOT NULL
)"""

TOTAL_TVL_CTE = CHART_POINTS_CTE + """,
total_tvl AS (
  SELECT date, totalLiquidityUSD FROM chart_points
  WHERE doc_id = (SELECT doc_id FROM market_documents WHERE source = 'charts'
                  ORDER BY fetched_at DESC, doc_id DESC LIMIT 1)
)"""

TOTAL_TVL_SQL = "WITH " + TOTAL_TVL_CTE + "\nSELECT * FROM total_tvl"

TOTAL_TVL_LATEST_APPEND_SQL = "WITH " + CHART_POINTS_CTE + """,
newest AS (
  SELECT * FROM chart_points
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY epoch DESC, totalLiquidityUSD DESC NULLS LAST) = 1
)
SELECT date, totalLiquidityUSD FROM newest
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at, doc_id) = 1
"""

TOTAL_TVL_CHANGES_SQL = "WITH " + TOTAL_TVL_CTE + """,
daily AS (SELECT date, max(totalLiquidityUSD) AS v FROM total_tvl GROUP BY date)
SELECT date, v AS totalLiquidityUSD, v - lag(v) OVER (ORDER BY date) AS change,
       CASE WHEN lag(v) OVER (ORDER BY date) <> 0 THEN (v - lag(v) OVER (ORDER BY date)) / lag(v) OVER (ORDER BY date) END
         AS pct_change
FROM daily
"""

DEFI_DOMINANCE_DAILY_SQL = "WITH " + OVERALL_DEFI_SHARE_CTE + """,
daily AS (
  SELECT ingestion_date, arg_max(defi_dominance, ingestion_timestamp) AS defi_dominance
  FROM defi WHERE defi_dominance IS NOT NULL GROUP BY ingestion_date
)
SELECT ingestion_date, defi_dominance, defi_dominance - lag(defi_dominance) OVER (ORDER BY ingestion_date) AS change_pp
FROM daily
"""

COIN_DOMINANCE_DAILY_SQL = "WITH " + GLOBAL_DOCS_CTE + ",\nshares AS (" + _shares_sql("global_updates") + """)
SELECT coin, ingestion_date, market_cap_percentage FROM shares
QUALIFY row_number() OVER (PARTITION BY coin, ingestion_date ORDER BY ingestion_timestamp DESC) = 1
"""

COIN_DOMINANCE_MOVERS_SQL = "WITH " + GLOBAL_DOCS_CTE + ",\nshares AS (" + _shares_sql("global_updates") + """),
daily AS (
  SELECT coin, ingestion_date, market_cap_percentage FROM shares
  QUALIFY row_number() OVER (PARTITION BY coin, ingestion_date ORDER BY ingestion_timestamp DESC) = 1
),
days AS (SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS n
         FROM (SELECT DISTINCT ingestion_date FROM daily WHERE ingestion_date IS NOT NULL)),
numbered AS (SELECT d.*, s.n FROM daily d JOIN days s USING (ingestion_date)),
moved AS (
  SELECT c.ingestion_date, c.coin, c.market_cap_percentage, p.market_cap_percentage AS prev_percentage,
         c.market_cap_percentage - p.market_cap_percentage AS change_pp
  FROM numbered c JOIN numbered p ON p.coin = c.coin AND p.n = c.n - 1
)
SELECT ingestion_date, direction, position, coin, market_cap_percentage, prev_percentage, change_pp FROM (
  SELECT *, row_number() OVER (PARTITION BY ingestion_date, direction ORDER BY abs(change_pp) DESC, coin ASC) AS position
  FROM (SELECT *, CASE WHEN change_pp > 0 THEN 'rise' ELSE 'fall' END AS direction
        FROM moved WHERE change_pp IS NOT NULL AND change_pp <> 0))
WHERE position <= 3
"""

SCAN_PROJECT_SECTORS_SQL = """
SELECT json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.category') AS sector, fetched_at
FROM (SELECT fetched_at, unnest(json_extract(payload, '$[*]')) AS e FROM market_documents
      WHERE source = 'projects' AND json_valid(payload) AND json_type(payload) = 'ARRAY')
"""

GLOBAL_CSV_LOG_SQL = "WITH " + GLOBAL_DOCS_CTE + ",\nparsable AS (SELECT * FROM global_docs WHERE updated_at IS NOT NULL)" \
    + _shares_sql("parsable")


def _defi_bad_number_sql() -> str:
    checks = " OR ".join(
        f"(json_extract_string(payload, '$.data.{f}') IS NOT NULL AND "
        f"(TRY_CAST(json_extract_string(payload, '$.data.{f}') AS DOUBLE) IS NULL OR "
        f"isnan(TRY_CAST(json_extract_string(payload, '$.data.{f}') AS DOUBLE)) OR "
        f"isinf(TRY_CAST(json_extract_string(payload, '$.data.{f}') AS DOUBLE))))"
        for f in schemas.DEFI_FIELDS
    )
    return f"({checks})"


PAYLOAD_VALIDATION_SQL = """
SELECT * FROM (
  SELECT 'tvl_documents' AS table_name, doc_id, 'protocol_history' AS source,
    CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'invalid_json'
         WHEN json_type(payload) = 'OBJECT' AND json_exists(payload, '$.message')
              AND coalesce(json_type(payload, '$.tvl'), '') <> 'ARRAY' THEN 'error_body'
         WHEN json_type(payload) <> 'OBJECT' OR coalesce(json_type(payload, '$.tvl'), '') <> 'ARRAY' THEN 'wrong_shape'
    END AS problem
  FROM tvl_documents
  UNION ALL
  SELECT 'market_documents', doc_id, source,
    CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'invalid_json'
         WHEN (source IN ('global', 'defi_global') AND (json_type(payload) <> 'OBJECT'
                 OR coalesce(json_type(payload, '$.data'), '') <> 'OBJECT'))
           OR (source = 'categories' AND (json_type(payload) <> 'OBJECT'
                 OR coalesce(json_type(payload, '$.data'), '') <> 'ARRAY'))
           OR (source IN ('charts', 'projects') AND json_type(payload) <> 'ARRAY') THEN 'wrong_shape'
         WHEN source = 'global' AND TRY_CAST(json_extract_string(payload, '$.data.updated_at') AS DOUBLE) IS NULL
           THEN 'missing_updated_at'
         WHEN source = 'defi_global' AND """ + _defi_bad_number_sql() + """ THEN 'bad_number'
    END
  FROM market_documents
) WHERE problem IS NOT NULL
"""

GLOBAL_MARKET_REFRESH_SQL = f"""
SELECT 'market_cap_share' AS table_name, count(*) AS row_count FROM ({MARKET_CAP_SHARE_SQL})
UNION ALL SELECT 'market_totals', count(*) FROM ({MARKET_TOTALS_SQL})
UNION ALL SELECT 'overall_defi_share', count(*) FROM ({OVERALL_DEFI_SHARE_SQL})
"""

_OVERVIEW = {
    "total_tvl": (TOTAL_TVL_SQL, "date", "NULL", "totalLiquidityUSD", "true"),
    "total_market_cap_usd": (MARKET_TOTALS_SQL, "ingestion_date", "ingestion_timestamp", "total_market_cap_usd", "true"),
    "defi_market_cap": (OVERALL_DEFI_SHARE_SQL, "ingestion_date", "ingestion_timestamp", "defi_market_cap", "true"),
    "trading_volume_24h": (OVERALL_DEFI_SHARE_SQL, "ingestion_date", "ingestion_timestamp", "trading_volume_24h", "true"),
    "defi_dominance": (OVERALL_DEFI_SHARE_SQL, "ingestion_date", "ingestion_timestamp", "defi_dominance", "true"),
    "btc_share": (MARKET_CAP_SHARE_SQL, "ingestion_date", "ingestion_timestamp", "market_cap_percentage", "coin = 'btc'"),
    "eth_share": (MARKET_CAP_SHARE_SQL, "ingestion_date", "ingestion_timestamp", "market_cap_percentage", "coin = 'eth'"),
}

MARKET_DAILY_OVERVIEW_SQL = "WITH m AS (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS measure, {date} AS date, {at}::TIMESTAMPTZ AS t, CASE WHEN {wanted} THEN {value} END AS v FROM ({sql})"
    for name, (sql, date, at, value, wanted) in _OVERVIEW.items()
) + """
UNION ALL
SELECT 'protocols', CAST(fetched_at AS DATE), fetched_at, count(DISTINCT TRY_CAST(id AS BIGINT)) FROM protocol_snapshots GROUP BY fetched_at
),
best AS (
  SELECT measure, date, v FROM m WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY measure, date ORDER BY t DESC NULLS LAST, v DESC) = 1
)
SELECT d.date, """ + ", ".join(f"max(v) FILTER (WHERE measure = '{name}') AS {name}" for name in _OVERVIEW) + """,
       CAST(max(v) FILTER (WHERE measure = 'protocols') AS BIGINT) AS protocols
FROM (SELECT DISTINCT date FROM m WHERE date IS NOT NULL) d LEFT JOIN best USING (date) GROUP BY d.date
"""

# ---------------------------------------------------------------- jobs


def market_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-market TVL, crypto and DeFi caps, dominance, coin shares and listed protocols side by side per day."""
    polls = landed(spark, data_dir, "protocol_snapshots").select(F.col("fetched_at").alias("at"), text_to_long("id").alias("id"))
    listed = polls.distinct().groupBy("at").agg(F.count("id").cast("double").alias("protocols"))
    shares = market_cap_share(spark, data_dir)
    coins = {f"{c}_share": F.when(F.col("coin") == c, F.col("market_cap_percentage")) for c in ("btc", "eth")}
    sources = [
        (total_tvl(spark, data_dir), "date", {"total_tvl": F.col("totalLiquidityUSD")}),
        (market_totals(spark, data_dir), "ingestion_timestamp", {"total_market_cap_usd": F.col("total_market_cap_usd")}),
        (overall_defi_share(spark, data_dir), "ingestion_timestamp",
         {c: F.col(c) for c in ("defi_market_cap", "trading_volume_24h", "defi_dominance")}),
        (shares, "ingestion_timestamp", coins),
        (listed, "at", {"protocols": F.col("protocols")}),
    ]
    return ops.daily_overview(sources).withColumn("protocols", F.col("protocols").cast("long"))


def _docs(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return market_documents(spark, data_dir, source)


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's share of total crypto market cap, once per provider update."""
    return ops.market_cap_share(_docs(spark, data_dir, "global"))


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-market totals per provider update: active coins, markets, USD market cap."""
    return ops.market_totals(_docs(spark, data_dir, "global"))


def overall_defi_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """DeFi market summary per fetch, as rounded numbers."""
    return ops.overall_defi_share(_docs(spark, data_dir, "defi_global"))


def payload_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.payload_problems(landed(spark, data_dir, "tvl_documents"), landed(spark, data_dir, "market_documents"))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON responses that cannot be used, with the first problem found.

    The failing documents are also written, with their payloads, to a
    quarantine table apart from the clean ones.
    """
    problems = payload_problems(spark, data_dir)
    _write_quarantine(spark, data_dir, problems)
    return problems


def _write_quarantine(spark: SparkSession, data_dir: str, problems: DataFrame) -> str:
    """Write failing documents with their payloads to the quarantine table (replaced each run)."""
    tvl = landed(spark, data_dir, "tvl_documents").select(
        F.lit("tvl_documents").alias("table_name"), "doc_id", "fetched_at", "payload"
    )
    market = landed(spark, data_dir, "market_documents").select(
        F.lit("market_documents").alias("table_name"), "doc_id", "fetched_at", "payload"
    )
    held = problems.join(tvl.unionByName(market), ["table_name", "doc_id"])
    path = store(spark, data_dir).path("payload_quarantine")
    held.write.mode("overwrite").parquet(path)
    return path


def global_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed global and DeFi summary responses into three history tables; rows held per table.

    Each provider update (or DeFi fetch) is one snapshot partition, replaced
    on rerun. DeFi documents whose numeric text does not parse still load,
    with NULL for those values, and are also quarantined for review.
    """
    tables = store(spark, data_dir)
    shares = market_cap_share(spark, data_dir)
    totals = market_totals(spark, data_dir)
    defi = overall_defi_share(spark, data_dir)
    tables.replace_snapshots(shares, "market_cap_share")
    tables.replace_snapshots(totals, "market_totals")
    tables.replace_snapshots(defi, "overall_defi_share")
    bad = payload_problems(spark, data_dir).where(F.col("problem") == "bad_number")
    _quarantine_bad_numbers(spark, data_dir, bad)
    return _row_counts(tables, ("market_cap_share", "market_totals", "overall_defi_share"))


def _quarantine_bad_numbers(spark: SparkSession, data_dir: str, bad: DataFrame) -> None:
    defi = _docs(spark, data_dir, "defi_global").select("doc_id", "fetched_at", "payload")
    held = defi.join(bad.select("doc_id"), "doc_id", "left_semi")
    held.write.mode("overwrite").parquet(store(spark, data_dir).path("defi_quarantine"))


def _row_counts(tables, names) -> DataFrame:
    return reduce(DataFrame.unionByName, [tables.row_count(n) for n in names])


def category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed category list response as typed rows in ``crypto_category``, one partition per fetch."""
    tables = store(spark, data_dir)
    rows = ops.crypto_category(_docs(spark, data_dir, "categories"))
    tables.replace_snapshots(rows, "crypto_category")
    return tables.read("crypto_category")


def total_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-market TVL series from the latest chart response."""
    return ops.total_tvl(_docs(spark, data_dir, "charts"))


def total_tvl_latest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only TVL table: each chart load adds only its newest point, unless its date is stored.

    The stored table is only ever appended to; a rerun finds every date stored
    and appends nothing.
    """
    tables = store(spark, data_dir)
    name = "total_tvl_appended"
    candidates = ops.total_tvl_latest_append(_docs(spark, data_dir, "charts"))
    if tables.exists(name):
        stored = tables.read(name, schemas.TOTAL_TVL)
        candidates = candidates.join(stored.select("date"), "date", "left_anti")
    tables.append(schemas.conform(candidates, schemas.TOTAL_TVL), name)
    return tables.read(name, schemas.TOTAL_TVL)


def total_tvl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-market TVL day-over-day change."""
    return ops.total_tvl_changes(total_tvl(spark, data_dir))


def defi_dominance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily DeFi dominance series and its day-over-day change in percentage points."""
    return ops.defi_dominance_daily(overall_defi_share(spark, data_dir))


def coin_dominance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's closing market-cap share per UTC day."""
    return ops.coin_dominance_daily(market_cap_share(spark, data_dir))


def coin_dominance_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the three coins whose closing market-cap share rose most and the three that fell most."""
    return ops.coin_dominance_movers(coin_dominance_daily(spark, data_dir))


def scan_project_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project list reduced to project name and sector."""
    return docs.scan_project_sectors(_docs(spark, data_dir, "projects"))


def scan_category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coin category catalog and the category statistics lists as they come, one row per element."""
    catalog = landed(spark, data_dir, "catalog_documents")
    return docs.scan_category_catalog(catalog.where(F.col("source").isin("category_list", "category_stats")))


def scan_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market overviews as a table: per response one row per measure, one column per sector."""
    return docs.scan_market_overview(landed(spark, data_dir, "catalog_documents").where(F.col("source") == "market_overview"))


def global_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polling log: every parsable global and DeFi response appends rows to three CSV logs.

    Repeated provider updates are not removed. Each document is logged once:
    a rerun appends only documents the log has not seen. Returns the shares
    log read back.
    """
    root = work_dir(spark, "csv_log", data_dir)
    parsed = docs.parse_global(_docs(spark, data_dir, "global"))
    stamped = parsed.withColumn("updated_ts", F.timestamp_seconds("updated_at"))
    shares = ops.shares_of(stamped, keep=("doc_id",))
    totals = ops.totals_of(stamped, keep=("doc_id",))
    defi = ops.defi_rows(_docs(spark, data_dir, "defi_global"), keep=("doc_id",))
    CsvLog(spark, f"{root}/shares", schemas.MARKET_CAP_SHARE).append_new(shares)
    CsvLog(spark, f"{root}/totals", schemas.MARKET_TOTALS).append_new(totals)
    CsvLog(spark, f"{root}/defi", schemas.OVERALL_DEFI_SHARE).append_new(defi)
    return CsvLog(spark, f"{root}/shares", schemas.MARKET_CAP_SHARE).read()
