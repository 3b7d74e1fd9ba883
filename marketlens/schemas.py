"""Declared schemas: landed tables, JSON payloads and the stored history tables.

Nothing is inferred on read. Landed tables are read with these schemas, JSON
payloads are parsed with them, and every stored table is conformed to its
schema before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, TS, DT, I = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampType(),
    T.DateType(),
    T.IntegerType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- landed tables

PROTOCOL_SNAPSHOTS = struct(
    ("id", S), ("name", S), ("symbol", S), ("chain", S), ("audits", S),
    ("audit_note", S), ("gecko_id", S), ("cmcId", S), ("category", S),
    ("chains", T.ArrayType(S)), ("slug", S), ("tvl", D), ("chainTvls", S),
    ("change_1d", D), ("change_7d", D), ("staking", D), ("fdv", D), ("mcap", D),
    ("fetched_at", TS), ("landed_at", TS),
)

TVL_DOCUMENTS = struct(("doc_id", L), ("slug", S), ("fetched_at", TS), ("payload", S))

PRICE_POINTS = struct(
    ("coin_id", S), ("vs_currency", S), ("ts_ms", L), ("price", D),
    ("market_cap", D), ("total_volume", D), ("fetched_at", TS), ("error", S),
)

COIN_MARKETS = struct(
    ("category", S), ("fetched_at", TS), ("page", I), ("id", S), ("symbol", S),
    ("name", S), ("current_price", D), ("market_cap", D), ("market_cap_rank", L),
    ("total_volume", D), ("price_change_percentage_24h", D),
)

MARKET_DOCUMENTS = struct(("doc_id", L), ("source", S), ("fetched_at", TS), ("payload", S))

LANDED = {
    "protocol_snapshots": PROTOCOL_SNAPSHOTS,
    "tvl_documents": TVL_DOCUMENTS,
    "price_points": PRICE_POINTS,
    "coin_markets": COIN_MARKETS,
    "market_documents": MARKET_DOCUMENTS,
    "catalog_documents": MARKET_DOCUMENTS,
}

# ---------------------------------------------------------------- JSON payloads
# Numeric fields that may arrive as quoted text are read as strings and cast,
# because from_json turns a quoted number into NULL for a double field.

TEXT_MAP = T.MapType(S, S)

GLOBAL_PAYLOAD = struct((
    "data",
    struct(
        ("active_cryptocurrencies", S),
        ("markets", S),
        ("total_market_cap", TEXT_MAP),
        ("market_cap_percentage", TEXT_MAP),
        ("updated_at", S),
    ),
))

DEFI_FIELDS = (
    "defi_market_cap", "eth_market_cap", "defi_to_eth_ratio",
    "trading_volume_24h", "defi_dominance", "top_coin_defi_dominance",
)

DEFI_PAYLOAD = struct(("data", struct(*[(f, S) for f in DEFI_FIELDS], ("top_coin_name", S))))

CATEGORY_ITEM = struct(
    ("id", S), ("name", S), ("market_cap", S), ("num_tokens", S),
    ("volume", S), ("last_updated", S),
)
CATEGORIES_PAYLOAD = struct(("data", T.ArrayType(CATEGORY_ITEM)))

# Category lists name a category by ``category_id``, statistics by ``id``.
CATALOG_ITEM = struct(
    ("category_id", S), ("id", S), ("name", S), ("market_cap", S), ("market_cap_change_24h", S), ("volume_24h", S), ("updated_at", S),
)
OVERVIEW_PAYLOAD = T.MapType(S, TEXT_MAP)

CHART_POINT = struct(("date", S), ("totalLiquidityUSD", S))
CHART_PAYLOAD = T.ArrayType(CHART_POINT)

PROJECT_ITEM = struct(("name", S), ("category", S))
PROJECTS_PAYLOAD = T.ArrayType(PROJECT_ITEM)

TVL_POINT = struct(("date", S), ("totalLiquidityUSD", S))
TVL_HISTORY_PAYLOAD = struct(
    ("id", S), ("name", S), ("symbol", S), ("tvl", T.ArrayType(TVL_POINT)), ("message", S)
)

# ---------------------------------------------------------------- stored tables

CLEANED_PROTOCOLS = struct(
    ("id", L), ("name", S), ("symbol", S), ("native_chain", S), ("audits", L),
    ("audit_note", S), ("gecko_id", S), ("cmcId", S), ("category", S),
    ("chains", T.ArrayType(S)), ("slug", S), ("native_tvl", D), ("chainTvls", S),
    ("change_1d", D), ("change_7d", D), ("staking", D), ("fdv", D), ("mcap", D),
    ("mcap_nativetvl", D), ("ingestion_time", TS),
)

RANK_COLUMNS = (
    "rank_mcap_native_chain", "rank_tvl_native_chain", "rank_mcap_cat",
    "rank_tvl_cat", "rank_mcap_tvl_native_chain", "rank_mcap_tvl_cat",
)

PROTOCOL_DATA = struct(
    ("id", L), ("name", S), ("symbol", S), ("native_chain", S), ("audits", L),
    ("audit_note", S), ("gecko_id", S), ("cmcId", S), ("category", S),
    ("native_tvl", D), ("mcap", D), ("mcap_nativetvl", D), ("ingestion_time", TS),
    *[(c, L) for c in RANK_COLUMNS],
)

PROTOCOL_CHAIN_SPECIFIC_DATA = struct(
    ("id", L), ("name", S), ("symbol", S), ("gecko_id", S), ("chains", S),
    ("ingestion_time", TS), ("tvl_chain_specific", D), ("rank", L),
)

NATIVE_CHAIN_AGG = struct(("native_chain", S), ("ingestion_time", TS), ("mcap", D), ("native_tvl", D))
CATEGORY_AGG = struct(("category", S), ("ingestion_time", TS), ("mcap", D), ("native_tvl", D))
CHAIN_SPECIFIC_AGG = struct(("chains", S), ("ingestion_time", TS), ("tvl_chain_specific", D))
TOTAL_TVL = struct(("date", DT), ("totalLiquidityUSD", D))

MARKET_CAP_SHARE = struct(
    ("coin", S), ("market_cap_percentage", D), ("ingestion_timestamp", TS),
    ("ingestion_date", DT), ("ingestion_time", S),
)
MARKET_TOTALS = struct(
    ("active_cryptocurrencies", L), ("markets", L), ("total_market_cap_usd", D),
    ("ingestion_timestamp", TS), ("ingestion_date", DT), ("ingestion_time", S),
)
OVERALL_DEFI_SHARE = struct(
    ("defi_dominance", D), ("defi_market_cap", D), ("defi_to_eth_ratio", D),
    ("eth_market_cap", D), ("top_coin_defi_dominance", D), ("top_coin_name", S),
    ("trading_volume_24h", D), ("ingestion_timestamp", TS), ("ingestion_date", DT),
    ("ingestion_time", S),
)
CRYPTO_CATEGORY = struct(
    ("id", S), ("category", S), ("market_cap", D), ("num_tokens", L), ("volume", D),
    ("last_updated", TS), ("ingestion_time", TS),
)

RANK_SHIFT = struct(
    ("id", L), ("category", S), ("ingestion_time", TS), ("rank_tvl_cat", L),
    ("prev_rank", L), ("rank_shift", L),
)

# The eleven history tables a scheduled refresh maintains.
HISTORY_TABLES = (
    "market_cap_share", "market_totals", "overall_defi_share", "crypto_category",
    "cleaned_protocols", "total_tvl", "protocol_data", "protocol_chain_specific_data",
    "native_chain_agg", "category_agg", "chain_specific_agg",
)

TABLES: dict[str, T.StructType] = {
    "cleaned_protocols": CLEANED_PROTOCOLS,
    "total_tvl": TOTAL_TVL,
    "protocol_data": PROTOCOL_DATA,
    "protocol_chain_specific_data": PROTOCOL_CHAIN_SPECIFIC_DATA,
    "native_chain_agg": NATIVE_CHAIN_AGG,
    "category_agg": CATEGORY_AGG,
    "chain_specific_agg": CHAIN_SPECIFIC_AGG,
    "market_cap_share": MARKET_CAP_SHARE,
    "market_totals": MARKET_TOTALS,
    "overall_defi_share": OVERALL_DEFI_SHARE,
    "crypto_category": CRYPTO_CATEGORY,
    "rank_shift": RANK_SHIFT,
}

# The column that names a table's snapshot, and how the table is partitioned:
# "snapshot" keeps one partition per snapshot, so loading one fetch of a day
# leaves the day's other fetches alone; "date" keeps one per UTC day.
# Writers always hold whole partitions, so replacing a partition is replay-safe.
PARTITIONING = {
    "cleaned_protocols": ("ingestion_time", "snapshot"),
    "protocol_data": ("ingestion_time", "snapshot"),
    "protocol_chain_specific_data": ("ingestion_time", "snapshot"),
    "native_chain_agg": ("ingestion_time", "snapshot"),
    "category_agg": ("ingestion_time", "snapshot"),
    "chain_specific_agg": ("ingestion_time", "snapshot"),
    "market_cap_share": ("ingestion_timestamp", "snapshot"),
    "market_totals": ("ingestion_timestamp", "snapshot"),
    "overall_defi_share": ("ingestion_timestamp", "snapshot"),
    "crypto_category": ("ingestion_time", "snapshot"),
    "rank_shift": ("ingestion_time", "snapshot"),
}
SNAPSHOT_COLUMN = {t: c for t, (c, _) in PARTITIONING.items()}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order and cast columns to ``schema``; a missing column is an error."""
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)
