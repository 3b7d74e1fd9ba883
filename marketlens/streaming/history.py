"""Incremental merges of landed history responses: protocol TVL histories and price points.

Each micro-batch is parsed and merged into a keyed store (later responses
override earlier values for the same key); merging is idempotent, so the
final table is the same whatever the batch boundaries and however often a
batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.operators.history import history_store
from marketlens.sinks.merge import KeyedStore
from marketlens.sources import documents as docs
from marketlens.sources.landed import checked_batches, stream_landed

PRICE_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def price_store(spark: SparkSession, path: str) -> KeyedStore:
    """Stored price history: one row per (coin, currency, time); latest response, then larger price, wins."""
    return KeyedStore(
        spark, path, keys=("coin_id", "vs_currency", "ts_ms"), order=("fetched_at", "price"),
        values=("market_cap", "total_volume"), schema=PRICE_SCHEMA,
    )


def _run(spark: SparkSession, data_dir: str, table: str, max_files: int | None, handle, checkpoint: str) -> None:
    query = (
        stream_landed(spark, data_dir, table, max_files).writeStream.foreachBatch(checked_batches(table, handle))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_price_stream(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> KeyedStore:
    store = price_store(spark, f"{root}/price_history")

    def handle(batch: DataFrame) -> None:
        usable = docs.usable_price_points(batch, currency=None)
        store.merge(usable.select(*PRICE_SCHEMA.fieldNames()))

    _run(spark, data_dir, "price_points", max_files, handle, f"{root}/_checkpoints/price_points")
    return store


def run_tvl_history_stream(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> KeyedStore:
    store = history_store(spark, f"{root}/tvl_history")

    def handle(batch: DataFrame) -> None:
        store.merge(docs.scan_protocol_history(batch))

    _run(spark, data_dir, "tvl_documents", max_files, handle, f"{root}/_checkpoints/tvl_documents")
    return store

