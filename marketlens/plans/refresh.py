"""Scheduled refresh jobs: the protocol refresh, the global and category refreshes, and all three in turn.

A refresh writes whole snapshots with dynamic partition overwrite, so a
retried or repeated run leaves every table as one run would. It returns what
the tables hold afterwards, counted from the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators import history
from marketlens.operators import market as market_ops
from marketlens.operators import protocols as ops
from marketlens.operators import ranking, segments
from marketlens.plans import market as market_jobs
from marketlens.plans import protocols as protocol_jobs
from marketlens.plans.common import chain_stats_source, cleaned, rank_stats_source, store
from marketlens.sinks.tables import TableStore
from marketlens.sources.landed import market_documents

PROTOCOL_TABLES = (
    "cleaned_protocols", "total_tvl", "protocol_data", "protocol_chain_specific_data",
    "native_chain_agg", "category_agg", "chain_specific_agg",
)
MARKET_TABLES = ("market_cap_share", "market_totals", "overall_defi_share")
ALL_TABLES = MARKET_TABLES + ("crypto_category",) + PROTOCOL_TABLES


def write_protocol_tables(tables: TableStore, base: DataFrame, stats_source: DataFrame | None = None,
                          chain_stats: DataFrame | None = None, snapshots: list[int] | None = None) -> None:
    """Write the six snapshot tables computed from cleaned protocol rows.

    ``cleaned_protocols`` is written first and the other five are computed
    from the stored table, not from ``base``: the read cuts the lineage back
    to the landed scan and its deduplication, so a lost executor costs a
    re-read of Parquet rather than a recomputation, and nothing the size of
    the history is cached. ``snapshots`` (epoch microseconds) limits that
    read to the polls just written; ``None`` reads the whole table. The
    optional sources size rank groups more cheaply than the rows themselves.
    """
    tables.replace_snapshots(base, "cleaned_protocols")
    stored = tables.read("cleaned_protocols", snapshots=snapshots)
    ranked = ranking.rank_protocols(stored, stats_source=stats_source)
    tables.replace_snapshots(schemas.conform(ranked, schemas.PROTOCOL_DATA), "protocol_data")
    tables.replace_snapshots(segments.native_chain_agg(stored), "native_chain_agg")
    tables.replace_snapshots(segments.category_agg(stored), "category_agg")
    chain_rows = ops.protocol_chain_ranks(stored, stats_source=chain_stats)
    tables.replace_snapshots(chain_rows, "protocol_chain_specific_data")
    chain_stored = tables.read("protocol_chain_specific_data", snapshots=snapshots)
    tables.replace_snapshots(segments.chain_specific_agg(chain_stored), "chain_specific_agg")


def protocol_report(tables: TableStore) -> DataFrame:
    """Rows held per table and snapshot; ``total_tvl`` has no snapshot and counts whole."""
    return reduce(DataFrame.unionByName, [tables.snapshot_counts(t) for t in PROTOCOL_TABLES])


def _protocol_report_sql() -> str:
    parts = []
    sources = {
        "cleaned_protocols": protocol_jobs.CLEANED_PROTOCOLS_SQL,
        "protocol_data": protocol_jobs.PROTOCOL_RANKS_SQL,
        "protocol_chain_specific_data": protocol_jobs.PROTOCOL_CHAIN_RANKS_SQL,
        "native_chain_agg": protocol_jobs.NATIVE_CHAIN_AGG_SQL,
        "category_agg": protocol_jobs.CATEGORY_AGG_SQL,
        "chain_specific_agg": protocol_jobs.CHAIN_SPECIFIC_AGG_SQL,
    }
    for name, sql in sources.items():
        parts.append(
            f"SELECT '{name}' AS table_name, ingestion_time, count(*) AS row_count FROM ({sql}) GROUP BY ingestion_time"
        )
    parts.append(
        f"SELECT 'total_tvl', NULL::TIMESTAMPTZ, count(*) FROM ({market_jobs.TOTAL_TVL_SQL}) HAVING count(*) > 0"
    )
    return "\nUNION ALL\n".join(parts)


PROTOCOL_REFRESH_SQL = _protocol_report_sql()


def protocol_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed protocol polls and the market TVL chart into the seven protocol history tables.

    Returns one row per table and snapshot with the rows it holds after the run.
    """
    tables = store(spark, data_dir)
    write_protocol_tables(
        tables, cleaned(spark, data_dir), rank_stats_source(spark, data_dir), chain_stats_source(spark, data_dir)
    )
    tables.replace_whole(market_ops.total_tvl(market_documents(spark, data_dir, "charts")), "total_tvl")
    return protocol_report(tables)


def rebuild_history(spark: SparkSession, data_dir: str, tables: TableStore) -> DataFrame:
    """Rebuild the stored cleaned and ranked protocol histories from all landed polls; returns what changed.

    For use after a mistake in a transformation. One row per table and poll held
    before or after, also where nothing changed. The right rows are written beside
    each table and compared with it before they take its place, so the report is
    complete when the first table changes; it stays stored as ``rebuild_report``. A
    run that stopped can be repeated: it rebuilds the same rows from the landed polls
    and then reports what the stop had left undone.
    """
    right = TableStore(spark, tables.path("rebuilt"))
    right.replace_all_snapshots(cleaned(spark, data_dir), "cleaned_protocols")
    ranked = ranking.rank_protocols(right.read("cleaned_protocols"), stats_source=rank_stats_source(spark, data_dir))
    right.replace_all_snapshots(ranked, "protocol_data")
    rebuilt = ("cleaned_protocols", "protocol_data")
    for table in rebuilt:
        tables.create_if_missing(table)
    changes = [
        history.snapshot_changes(tables.read(t), right.read(t)).select(
            F.lit(t).alias("table_name"), "ingestion_time", "rows_before", "rows_after", "added", "removed"
        )
        for t in rebuilt
    ]
    tables.replace_whole(changes[0].unionByName(changes[1]), "rebuild_report")
    for table in rebuilt:
        tables.replace_all_snapshots(right.read(table), table, packed=True)
    return spark.read.schema(changes[0].schema).parquet(tables.path("rebuild_report"))


def _counts_sql() -> str:
    counted = {
        "market_cap_share": market_jobs.MARKET_CAP_SHARE_SQL,
        "market_totals": market_jobs.MARKET_TOTALS_SQL,
        "overall_defi_share": market_jobs.OVERALL_DEFI_SHARE_SQL,
        "crypto_category": market_jobs.CATEGORY_REFRESH_SQL,
        "cleaned_protocols": protocol_jobs.CLEANED_PROTOCOLS_SQL,
        "total_tvl": market_jobs.TOTAL_TVL_SQL,
        "protocol_data": protocol_jobs.PROTOCOL_RANKS_SQL,
        "protocol_chain_specific_data": protocol_jobs.PROTOCOL_CHAIN_RANKS_SQL,
        "native_chain_agg": protocol_jobs.NATIVE_CHAIN_AGG_SQL,
        "category_agg": protocol_jobs.CATEGORY_AGG_SQL,
        "chain_specific_agg": protocol_jobs.CHAIN_SPECIFIC_AGG_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in counted.items()
    )


REFRESH_ALL_SQL = _counts_sql()


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scheduled run: global market, category and protocol refreshes in turn.

    Missing tables are created first. A failing refresh raises and fails the
    run; because every refresh replaces whole partitions, retrying the run
    leaves the tables as one successful run would.
    """
    tables = store(spark, data_dir)
    tables.create_all(schemas.HISTORY_TABLES)
    market_jobs.global_market_refresh(spark, data_dir)
    market_jobs.category_refresh(spark, data_dir)
    protocol_refresh(spark, data_dir)
    return reduce(DataFrame.unionByName, [tables.row_count(t) for t in ALL_TABLES])


def sink_jdbc_tables(spark: SparkSession, data_dir: str, url: str, properties: dict[str, str] | None = None,
                     batch_size: int = 10_000) -> None:
    """Append the stored history tables to a SQL database with batched inserts.

    Runs a refresh first so the stored tables are current. JDBC append is
    at-least-once; the database's own keys must reject a repeated batch if
    exactly-once loading is needed.
    """
    from marketlens.sinks.tables import append_jdbc

    tables = store(spark, data_dir)
    refresh_all(spark, data_dir)
    for name in ALL_TABLES:
        frame = tables.read(name)
        if "chains" in frame.columns and isinstance(frame.schema["chains"].dataType, T.ArrayType):
            frame = frame.withColumn("chains", F.to_json("chains"))
        append_jdbc(frame, url, name, batch_size=batch_size, properties=properties)


LOAD_AUDIT_SQL = "SELECT table_name, row_count, CASE table_name " + " ".join(
    f"WHEN '{t}' THEN CAST({len(schemas.TABLES[t].fields)} AS BIGINT)" for t in ALL_TABLES
) + " END AS column_count FROM (" + REFRESH_ALL_SQL + ")"


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a refresh, each stored table's total rows and columns."""
    tables = store(spark, data_dir)
    refresh_all(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        tables.row_count(t).withColumn("column_count", F.lit(tables.column_count(t)).cast("long"))
        for t in ALL_TABLES
    ])
