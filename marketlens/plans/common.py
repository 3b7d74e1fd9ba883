"""Shared inputs of the jobs: landed tables read once per plan, and the table store.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables as ``<table>.parquet``. Jobs that store tables keep them under the
session's shared checkpoint folder, in a folder named for the job family and
the input folder, so reruns over the same input find and replace their own
earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.protocols import chain_sizing_source, clean_protocols
from marketlens.session import scoped_dir
from marketlens.sinks.tables import TableStore
from marketlens.sources.landed import distinct_polls, read_landed


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landed(spark, data_dir, table)


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol rows with replayed deliveries removed (``landed_at`` dropped)."""
    return distinct_polls(landed(spark, data_dir, "protocol_snapshots"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_protocols(polls(spark, data_dir))


def cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every delivery, replays included.

    For jobs that remove duplicates over the few columns they use: comparing
    whole rows first would read and shuffle every column for nothing.
    """
    return clean_protocols(landed(spark, data_dir, "protocol_snapshots").drop("landed_at"))


def rank_stats_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A narrow frame to size rank groups from: three columns of the raw scan.

    Group sizes need not see deduplicated rows, so the size check reads only
    the partition columns straight from Parquet.
    """
    raw = landed(spark, data_dir, "protocol_snapshots")
    return raw.select(
        F.col("fetched_at").alias("ingestion_time"), F.col("chain").alias("native_chain"), "category"
    )


def chain_stats_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed chains per poll from the raw scan, to size chain rank groups."""
    return chain_sizing_source(landed(spark, data_dir, "protocol_snapshots"))


def store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, scoped_dir(spark, "tables", data_dir))


def work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return scoped_dir(spark, job, data_dir)
