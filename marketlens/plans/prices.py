"""Price history jobs: price series, daily closes, returns, benchmark correlation and aligned leader prices.

The ``*_SQL`` constants state the results in DuckDB SQL over views named
after the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import history, ranking, segments, timeseries
from marketlens.plans.common import cleaned, landed, rank_stats_source, store
from marketlens.plans.protocols import TOP_PROTOCOLS_CTE
from marketlens.sources import documents as docs

SCAN_PRICE_CHART_SQL = """
SELECT coin_id, epoch_ms(ts_ms) AS ts, price, fetched_at FROM price_points
WHERE vs_currency = 'usd' AND error IS NULL AND ts_ms IS NOT NULL
"""


def scan_price_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price chart responses as a long USD price series per coin, repeats kept."""
    return docs.scan_price_chart(landed(spark, data_dir, "price_points"))


DAILY_CLOSE_CTE = """
daily_close AS (
  SELECT coin_id, date, epoch_ms(ts_ms) AS close_ts, price AS close, market_cap, total_volume FROM (
    SELECT *, CAST(epoch_ms(ts_ms) AS DATE) AS date,
           row_number() OVER (PARTITION BY coin_id, CAST(epoch_ms(ts_ms) AS DATE)
                              ORDER BY ts_ms DESC, fetched_at DESC, price DESC,
                                       market_cap DESC NULLS LAST, total_volume DESC NULLS LAST) AS rn
    FROM price_points
    WHERE vs_currency = 'usd' AND error IS NULL AND ts_ms IS NOT NULL AND price IS NOT NULL)
  WHERE rn = 1
)"""

DAILY_CLOSE_PRICES_SQL = "WITH " + DAILY_CLOSE_CTE + "\nSELECT * FROM daily_close"


def daily_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing price, market cap and volume per coin in USD."""
    return timeseries.daily_close_prices(landed(spark, data_dir, "price_points"))


COIN_RETURNS_CTE = DAILY_CLOSE_CTE + """,
coin_returns AS (
  SELECT c.coin_id, c.date, c.close,
         CASE WHEN p.close <> 0 THEN c.close / p.close - 1 END AS daily_return
  FROM daily_close c LEFT JOIN daily_close p ON p.coin_id = c.coin_id AND p.date = c.date - INTERVAL 1 DAY
)"""

COIN_PRICE_RETURNS_SQL = "WITH " + COIN_RETURNS_CTE + "\nSELECT * FROM coin_returns"


def coin_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day return of each coin's daily close."""
    return timeseries.coin_price_returns(daily_close_prices(spark, data_dir))


_BOTH = "a IS NOT NULL AND b IS NOT NULL"

COIN_RETURN_CORRELATION_SQL = "WITH " + COIN_RETURNS_CTE + f"""
SELECT coin_id, benchmark, count(*) FILTER (WHERE {_BOTH}) AS n_days,
       CASE WHEN count(*) FILTER (WHERE {_BOTH}) >= 2
             AND stddev_samp(a) FILTER (WHERE {_BOTH}) * stddev_samp(b) FILTER (WHERE {_BOTH}) <> 0
            THEN covar_samp(a, b) FILTER (WHERE {_BOTH})
                 / (stddev_samp(a) FILTER (WHERE {_BOTH}) * stddev_samp(b) FILTER (WHERE {_BOTH})) END AS corr
FROM (
  SELECT r.coin_id, n.benchmark, r.daily_return AS a, k.daily_return AS b
  FROM coin_returns r CROSS JOIN (VALUES ('bitcoin'), ('ethereum')) n(benchmark)
  LEFT JOIN coin_returns k ON k.date = r.date AND k.coin_id = n.benchmark
  WHERE r.coin_id <> n.benchmark
)
GROUP BY coin_id, benchmark
"""


def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each coin's daily returns with the two benchmark coins."""
    return timeseries.benchmark_correlation(coin_price_returns(spark, data_dir))


SEGMENT_LEADER_PRICES_SQL = "WITH " + TOP_PROTOCOLS_CTE + """,
sel AS (
  SELECT gecko_id AS coin_id FROM top_protocols
  WHERE gecko_id IS NOT NULL AND ingestion_time = (SELECT max(ingestion_time) FROM top_protocols)
  UNION SELECT 'bitcoin' UNION SELECT 'ethereum'
),
pts AS (
  SELECT coin_id, ts_ms, price FROM price_points
  WHERE vs_currency = 'usd' AND error IS NULL AND ts_ms IS NOT NULL AND price IS NOT NULL
    AND coin_id IN (SELECT coin_id FROM sel)
  QUALIFY row_number() OVER (PARTITION BY coin_id, ts_ms ORDER BY fetched_at DESC, price DESC) = 1
),
coins AS (SELECT DISTINCT coin_id FROM pts),
stamps AS (SELECT DISTINCT ts_ms FROM pts)
SELECT epoch_ms(t.ts_ms) AS ts, c.coin_id, p.price
FROM stamps t CROSS JOIN coins c LEFT JOIN pts p ON p.coin_id = c.coin_id AND p.ts_ms = t.ts_ms
"""


def selected_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins of the latest poll's leading protocols in the top categories, plus the benchmarks.

    Ranks and top categories are per poll, so only the latest poll is ranked.
    """
    base = cleaned(spark, data_dir)
    latest = base.where(F.col("ingestion_time") == base.agg(F.max("ingestion_time")).scalar())
    sizing = rank_stats_source(spark, data_dir)
    sizing = sizing.where(F.col("ingestion_time") == sizing.agg(F.max("ingestion_time")).scalar())
    ranked = ranking.rank_protocols(latest, stats_source=sizing)
    top = segments.top_protocols_in_top_segments(ranked, segments.top_segments(segments.category_agg(latest)))
    leaders = top.where(F.col("gecko_id").isNotNull()).select(F.col("gecko_id").alias("coin_id"))
    bench = spark.createDataFrame([(c,) for c in timeseries.BENCHMARK_COINS], "coin_id string")
    return leaders.unionByName(bench).distinct()


def segment_leader_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the leading protocols' coins and the benchmarks, aligned on exact timestamps.

    The selection is ten categories by a few ranks each, so the coin list that
    the points are semi-joined to and expanded over is bounded. It is stored as
    ``selected_coins``; coins without prices are reported in ``unpriced_coins``.
    """
    tables = store(spark, data_dir)
    tables.replace_whole(selected_coins(spark, data_dir), "selected_coins")
    selected = spark.read.parquet(tables.path("selected_coins"))
    tables.replace_whole(unpriced_coins(spark, data_dir, selected), "unpriced_coins")
    return timeseries.align_prices(landed(spark, data_dir, "price_points"), selected)


LEADER_PRICE_PERFORMANCE_SQL = SEGMENT_LEADER_PRICES_SQL[:SEGMENT_LEADER_PRICES_SQL.index(",\ncoins AS")] + """,
ranged AS (
  SELECT * FROM pts
  WHERE ts_ms BETWEEN epoch_ms(TIMESTAMP '2025-02-01') AND epoch_ms(TIMESTAMP '2025-04-01')
),
perf AS (
  SELECT s.coin_id, count(r.ts_ms) AS points, epoch_ms(min(r.ts_ms)) AS first_ts, epoch_ms(max(r.ts_ms)) AS last_ts,
         CASE WHEN count(r.ts_ms) >= 2 AND arg_min(r.price, r.ts_ms) <> 0
              THEN arg_max(r.price, r.ts_ms) / arg_min(r.price, r.ts_ms) - 1 END AS period_return
  FROM sel s LEFT JOIN ranged r USING (coin_id) GROUP BY s.coin_id
)
SELECT *, period_return - (SELECT period_return FROM perf WHERE coin_id = 'bitcoin') AS excess_bitcoin,
       period_return - (SELECT period_return FROM perf WHERE coin_id = 'ethereum') AS excess_ethereum
FROM perf
"""


def leader_price_performance(spark: SparkSession, data_dir: str, start: str = "2025-02-01", end: str = "2025-04-01") -> DataFrame:
    """Return of each leading protocol's coin from ``start`` to ``end``, also against both benchmark coins.

    Dates are text and mean UTC midnight; both instants count. The price series of the
    range is stored as ``leader_price_series``, the selected coins without a price in
    it as ``coins_without_prices``.
    """
    tables = store(spark, data_dir)
    tables.replace_whole(selected_coins(spark, data_dir), "performance_coins")
    selected = spark.read.parquet(tables.path("performance_coins"))
    points = timeseries.between_dates(landed(spark, data_dir, "price_points"), start, end)
    tables.replace_whole(timeseries.selected_prices(points, selected), "leader_price_series")
    series = spark.read.parquet(tables.path("leader_price_series"))
    result = timeseries.price_performance(series, selected)
    tables.replace_whole(result.where("points = 0").select("coin_id"), "coins_without_prices")
    return result


CATEGORY_PRICE_INDEX_SQL = "WITH " + COIN_RETURNS_CTE + """,
last_polls AS (SELECT max(fetched_at) AS t FROM protocol_snapshots GROUP BY CAST(fetched_at AS DATE)),
members AS (
  SELECT DISTINCT category, CAST(fetched_at AS DATE) AS date, gecko_id AS coin_id
  FROM protocol_snapshots WHERE category IS NOT NULL AND fetched_at IN (SELECT t FROM last_polls)
),
moves AS (
  SELECT r.coin_id, r.date, r.daily_return, w.market_cap AS weight
  FROM coin_returns r JOIN daily_close w ON w.coin_id = r.coin_id AND w.date = r.date - INTERVAL 1 DAY
  WHERE r.daily_return IS NOT NULL AND w.market_cap > 0
),
idx AS (
  SELECT m.category, m.date, count(v.weight) AS coins, sum(v.daily_return * v.weight) / sum(v.weight) AS index_return
  FROM members m LEFT JOIN moves v USING (coin_id, date) GROUP BY m.category, m.date
)
SELECT *, product(1 + coalesce(index_return, 0)) OVER (PARTITION BY category ORDER BY date) AS index_level FROM idx
"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token price index per protocol category, from the coins of each day's latest poll."""
    rows = landed(spark, data_dir, "protocol_snapshots").select("category", "fetched_at", F.col("gecko_id").alias("coin_id"))
    date = F.to_date("fetched_at").alias("date")
    # One time per day.
    last_polls = rows.groupBy(date).agg(F.max("fetched_at").alias("fetched_at")).select("fetched_at")
    members = rows.where("category IS NOT NULL").join(last_polls, "fetched_at", "left_semi").select("category", date, "coin_id")
    return timeseries.category_price_index(members, daily_close_prices(spark, data_dir))


def unpriced_coins(spark: SparkSession, data_dir: str, selected: DataFrame) -> DataFrame:
    """Selected coins with no usable USD point, with the failure reason where one was recorded."""
    points = landed(spark, data_dir, "price_points")
    priced = docs.usable_price_points(points, "usd").select("coin_id").distinct()
    missing = selected.join(priced, "coin_id", "left_anti")
    reasons = history.unresolved_coins(points).select(F.col("request_key").alias("coin_id"), "reason")
    return missing.join(reasons, "coin_id", "left")


FAILED_FETCHES_SQL = """
SELECT 'price_points' AS source, coin_id AS request_key,
       first(error ORDER BY fetched_at DESC, error ASC) FILTER (WHERE error IS NOT NULL) AS reason
FROM price_points GROUP BY coin_id
HAVING count(*) FILTER (WHERE error IS NULL) = 0 AND count(error) > 0
UNION ALL
SELECT 'tvl_documents', slug,
       first(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       AND json_extract_string(payload, '$.message') IS NOT NULL
                  THEN json_extract_string(payload, '$.message') ELSE 'unparsable' END
             ORDER BY fetched_at DESC, doc_id DESC)
FROM tvl_documents GROUP BY slug
HAVING NOT bool_or(coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT'
                            AND json_type(payload, '$.tvl') = 'ARRAY', false))
"""


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never succeeded: coins with no price points and slugs with no usable history."""
    return history.failed_fetches(landed(spark, data_dir, "price_points"), landed(spark, data_dir, "tvl_documents"))
