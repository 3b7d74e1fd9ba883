"""Protocol list operators: cleaning, chain unnesting and chain TVL lookup.

The protocol feed lists each protocol with a ``chains`` array and a
``chainTvls`` JSON object. Unnesting follows the array (one row per listed
chain, in order, repeats kept) and looks each chain up in the parsed object,
which is linear in the listed chains and needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import (
    json_object_as_text_map,
    map_lookup,
    nan_to_null,
    safe_ratio,
    text_to_double,
    text_to_long,
    valuation_ratio,
)
from marketlens.operators.ranking import AUTO, RankSpec, add_ranks

DOUBLE_COLUMNS = ("tvl", "change_1d", "change_7d", "staking", "fdv", "mcap")


def clean_protocols(polls: DataFrame) -> DataFrame:
    """Typed, cleaned protocol rows: the ``cleaned_protocols`` table.

    ``id`` and ``audits`` become integers (missing or bad audits count as 0),
    NaN becomes NULL, ``chain``/``tvl`` are renamed ``native_chain``/``native_tvl``,
    ``mcap_nativetvl`` is the valuation ratio, and the poll time becomes
    ``ingestion_time``. No row is dropped and nothing is trimmed.
    """
    fixed = {c: nan_to_null(c) for c in DOUBLE_COLUMNS}
    typed = polls.select(
        text_to_long("id").alias("id"),
        "name",
        "symbol",
        F.col("chain").alias("native_chain"),
        F.coalesce(text_to_long("audits"), F.lit(0)).alias("audits"),
        "audit_note",
        "gecko_id",
        "cmcId",
        "category",
        "chains",
        "slug",
        fixed["tvl"].alias("native_tvl"),
        "chainTvls",
        fixed["change_1d"].alias("change_1d"),
        fixed["change_7d"].alias("change_7d"),
        fixed["staking"].alias("staking"),
        fixed["fdv"].alias("fdv"),
        fixed["mcap"].alias("mcap"),
        F.col("fetched_at").alias("ingestion_time"),
    )
    return schemas.conform(
        typed.withColumn("mcap_nativetvl", valuation_ratio("mcap", "native_tvl")),
        schemas.CLEANED_PROTOCOLS,
    )


def filter_positive_mcap(cleaned: DataFrame) -> DataFrame:
    """Protocols with a market cap above zero; NULL and 0 are dropped."""
    return cleaned.where(F.col("mcap") > 0)


def protocol_lookup(cleaned: DataFrame, protocol_id: int | None = None) -> DataFrame:
    """History of one protocol across polls; by default the smallest id present."""
    key = F.lit(protocol_id) if protocol_id is not None else cleaned.agg(F.min("id")).scalar()
    return cleaned.where(F.col("id") == key).select(
        "id", "name", "native_chain", "category", "native_tvl", "mcap", "mcap_nativetvl", "ingestion_time"
    )


def explode_chains(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listed chain with that chain's TVL; an empty or NULL list keeps one row.

    ``chains`` becomes the chain name (a scalar), ``tvl_chain_specific`` the
    value under exactly that key in ``chainTvls`` (case-sensitive; NULL when the
    key is absent, its value NULL or the JSON invalid). Keys that are not
    listed, such as ``staking``, give no row.
    """
    keep = keep if keep is not None else [c for c in rows.columns if c not in ("chains", "chainTvls")]
    exploded = rows.select(
        *keep,
        json_object_as_text_map("chainTvls").alias("_tvls"),
        F.posexplode_outer("chains").alias("_pos", "chains"),
    )
    return exploded.select(
        *keep,
        "chains",
        text_to_double(map_lookup("_tvls", F.col("chains"))).alias("tvl_chain_specific"),
    )


def chain_concentration(cleaned: DataFrame) -> DataFrame:
    """Per protocol row and poll: how much of its listed-chain TVL sits on its largest chain.

    Computed inside each row from the row's own TVL breakdown, so it needs no
    shuffle. Each listed chain counts once however often it is listed; chains
    with no usable value in ``chainTvls`` are left out, and non-chain keys
    such as ``staking`` are never counted. ``top_chain`` holds the most TVL,
    ties going to the smaller name. With no valued chain, ``valued_chains``
    is 0 and the rest NULL; ``top_chain_share`` is NULL when the listed
    chains total 0.
    """
    rows = cleaned.select(
        "id", "name", "category", "ingestion_time",
        json_object_as_text_map("chainTvls").alias("_tvls"),
        F.array_distinct("chains").alias("_listed"),
    )
    valued = F.filter(
        F.transform(
            "_listed",
            lambda c: F.struct(c.alias("chain"), text_to_double(map_lookup(F.col("_tvls"), c)).alias("tvl")),
        ),
        lambda e: e["chain"].isNotNull() & e["tvl"].isNotNull(),
    )
    rows = rows.select("id", "name", "category", "ingestion_time", F.coalesce(valued, F.array()).alias("_v"))
    top_tvl = F.array_max(F.transform("_v", lambda e: e["tvl"]))
    rows = rows.withColumn("top_chain_tvl", top_tvl)
    top_chain = F.array_min(F.transform(
        F.filter("_v", lambda e: e["tvl"] == F.col("top_chain_tvl")), lambda e: e["chain"]
    ))
    listed_tvl = F.when(
        F.size("_v") > 0, F.aggregate("_v", F.lit(0.0), lambda acc, e: acc + e["tvl"])
    )
    return rows.select(
        "id", "name", "category", "ingestion_time",
        F.size("_v").cast(T.LongType()).alias("valued_chains"),
        top_chain.alias("top_chain"),
        "top_chain_tvl",
        listed_tvl.alias("listed_chain_tvl"),
        safe_ratio("top_chain_tvl", listed_tvl).alias("top_chain_share"),
    )


def chain_rank_spec(snapshot: str = "ingestion_time") -> RankSpec:
    return RankSpec("rank", (snapshot, "chains"), "tvl_chain_specific", False)


def chain_sizing_source(polls: DataFrame) -> DataFrame:
    """Listed chains per poll straight from landed rows, to size chain rank groups cheaply."""
    return polls.select(F.col("fetched_at").alias("ingestion_time"), F.explode("chains").alias("chains"))


def protocol_chain_ranks(
    cleaned: DataFrame, *, hot_rows: int | str | None = AUTO, stats_source: DataFrame | None = None
) -> DataFrame:
    """Per protocol, poll and listed chain: TVL on that chain and dense rank among its protocols."""
    chains = explode_chains(
        cleaned.select("id", "name", "symbol", "gecko_id", "chains", "chainTvls", "ingestion_time"),
        keep=["id", "name", "symbol", "gecko_id", "ingestion_time"],
    )
    ranked = add_ranks(chains, [chain_rank_spec()], hot_rows=hot_rows, stats_source=stats_source)
    return schemas.conform(ranked, schemas.PROTOCOL_CHAIN_SPECIFIC_DATA)


def unpivot_chain_tvls(polls: DataFrame) -> DataFrame:
    """Every key of each protocol's ``chainTvls`` object as a row, non-chain keys included.

    Keys with a NULL or non-numeric value are skipped; rows equal in all
    output columns are kept once.
    """
    entries = polls.select(
        text_to_long("id").alias("id"),
        "name",
        F.explode(json_object_as_text_map("chainTvls")).alias("key", "_value"),
        F.col("fetched_at").alias("ingestion_time"),
    )
    return (
        entries.select("id", "name", "key", text_to_double("_value").alias("tvl"), "ingestion_time")
        .where(F.col("tvl").isNotNull())
        .distinct()
    )


def zero_tvl_ratio_failures(latest: DataFrame) -> DataFrame:
    """Rows whose valuation ratio is undefined because TVL is exactly zero."""
    return latest.where(F.col("tvl") == 0).select(
        text_to_long("id").alias("id"), "name", "mcap", "tvl"
    )
