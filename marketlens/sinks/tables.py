"""Stored history tables: snapshot-partitioned Parquet that reruns replace, never duplicate.

Each history table is a folder of Parquet partitioned by snapshot
(``snapshot_date`` and ``snapshot_us``, the snapshot time in epoch
microseconds) or, for small daily feeds, by ``snapshot_date`` alone. Writes
use dynamic partition overwrite, so loading a partition again replaces
exactly that partition's files and leaves the others alone: a retried or
repeated run changes nothing. Partitioning protocol polls by the snapshot,
not only by its date, keeps a second poll of the same day safe from a replay
of the first.

Rows are handed to the writer through a ``rebalance`` on the partition
columns: adaptive execution packs small partitions into few files and splits
a partition that is too large for one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas

PARTITION_COLUMNS = ("snapshot_date", "snapshot_us")


def partition_columns(table: str) -> tuple[str, ...]:
    part = schemas.PARTITIONING.get(table)
    if part is None:
        return ()
    return PARTITION_COLUMNS if part[1] == "snapshot" else PARTITION_COLUMNS[:1]


class TableStore:
    """The stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # -------------------------------------------------------------- DDL

    def create_if_missing(self, table: str, schema: T.StructType | None = None) -> None:
        """Create an empty table with its registry schema unless it already exists."""
        if self.exists(table):
            return
        schema = schema or schemas.TABLES[table]
        empty = self.spark.createDataFrame([], schema)
        snap = schemas.SNAPSHOT_COLUMN.get(table)
        parts = partition_columns(table)
        writer = _with_partitions(empty, snap, parts).write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def create_all(self, names=schemas.HISTORY_TABLES) -> None:
        for table in names:
            self.create_if_missing(table)

    # -------------------------------------------------------------- writes

    def replace_snapshots(self, df: DataFrame, table: str, snapshot_col: str | None = None) -> None:
        """Write ``df`` so that each snapshot it holds replaces that snapshot's stored rows."""
        snapshot_col = snapshot_col or schemas.SNAPSHOT_COLUMN[table]
        parts = partition_columns(table) or PARTITION_COLUMNS
        schema = schemas.TABLES.get(table)
        rows = schemas.conform(df, schema) if schema is not None else df
        (
            _with_partitions(rows, snapshot_col, parts)
            .hint("rebalance", *parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(table))
        )

    def replace_all_snapshots(self, df: DataFrame, table: str, packed: bool = False) -> None:
        """Make ``df`` the whole content of a snapshot table: stored snapshots that it lacks go too.

        The old files go first. After a stop in between, snapshots may be missing
        until the same call has run again. ``packed`` rows come from another stored
        snapshot table: its files hold one snapshot each, so nothing has to be shuffled.
        """
        parts = partition_columns(table)
        rows = _with_partitions(schemas.conform(df, schemas.TABLES[table]), schemas.SNAPSHOT_COLUMN[table], parts)
        rows = rows if packed else rows.hint("rebalance", *parts)
        rows.write.mode("overwrite").partitionBy(*parts).parquet(self.path(table))

    def replace_whole(self, df: DataFrame, table: str) -> None:
        """Replace the whole table (for tables that each load supersedes)."""
        schema = schemas.TABLES.get(table)
        rows = schemas.conform(df, schema) if schema is not None else df
        rows.write.mode("overwrite").parquet(self.path(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Plain append: at-least-once; use :meth:`replace_snapshots` where replay must be safe."""
        schema = schemas.TABLES.get(table)
        rows = schemas.conform(df, schema) if schema is not None else df
        rows.write.mode("append").parquet(self.path(table))

    # -------------------------------------------------------------- reads

    def read(self, table: str, schema: T.StructType | None = None, snapshots: list[int] | None = None) -> DataFrame:
        """Read a stored table; ``snapshots`` (epoch microseconds) prunes to those partitions."""
        schema = schema or schemas.TABLES[table]
        parts = partition_columns(table)
        if parts:
            types = {"snapshot_date": T.DateType(), "snapshot_us": T.LongType()}
            full = T.StructType(schema.fields + [T.StructField(p, types[p]) for p in parts])
            rows = self.spark.read.schema(full).parquet(self.path(table))
            if snapshots is not None:
                rows = rows.where(F.col("snapshot_us").isin(snapshots))
            return rows.select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(self.path(table))

    def snapshot_counts(self, table: str) -> DataFrame:
        """Rows held per snapshot: ``(table_name, ingestion_time, row_count)``.

        Counted from the stored table, so it reports what a rerun left, not
        what one run wrote.
        """
        snap = schemas.SNAPSHOT_COLUMN.get(table)
        df = self.read(table)
        if not snap:
            return df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.lit(None).cast(T.TimestampType()).alias("ingestion_time"),
                "row_count",
            ).where(F.col("row_count") > 0)
        return df.groupBy(F.col(snap).alias("ingestion_time")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "ingestion_time", "row_count"
        )

    def column_count(self, table: str) -> int:
        """Columns in the stored files, without those that name partitions."""
        stored = self.spark.read.parquet(self.path(table)).columns
        return len([c for c in stored if c not in PARTITION_COLUMNS])

    def row_count(self, table: str) -> DataFrame:
        return self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _with_partitions(df: DataFrame, snapshot_col: str | None, parts=PARTITION_COLUMNS) -> DataFrame:
    if not snapshot_col:
        return df
    cols = {"snapshot_date": F.to_date(snapshot_col), "snapshot_us": F.unix_micros(snapshot_col)}
    return df.withColumns({p: cols[p] for p in parts})


# ------------------------------------------------------------------ exports

# Keep outer spaces and microseconds, which the CSV defaults drop, and double quotes inside quoted text, as other
# programs do. Readers also need ``multiLine`` for line breaks in texts.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def encode_nested_for_csv(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays, maps or structs: encode those columns as JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv_json(df: DataFrame, folder: str) -> tuple[str, str]:
    """Write ``df`` as CSV with a header (nested columns as JSON text) and as JSON Lines.

    Both exports replace an earlier export in the same folder. Returns the two
    output paths.
    """
    csv_path, json_path = os.path.join(folder, "csv"), os.path.join(folder, "json")
    encode_nested_for_csv(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(csv_path)
    df.write.mode("overwrite").json(json_path)
    return csv_path, json_path


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its schema; JSON-encoded nested columns are decoded."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f.dataType)
        for f in schema.fields
    ])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return raw.select(*[
        F.from_json(f.name, f.dataType).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in schema.fields
    ])


# ------------------------------------------------------------------ JDBC

def append_jdbc(df: DataFrame, url: str, table: str, *, batch_size: int = 10_000,
                partitions: int | None = 8, properties: dict[str, str] | None = None) -> None:
    """Append a table to a SQL database with batched inserts.

    ``partitions`` bounds the number of concurrent connections. JDBC append is
    at-least-once: a retried task can insert its batch again.
    """
    rows = df.coalesce(partitions) if partitions else df
    writer = rows.write.mode("append").option("batchsize", batch_size)
    writer.jdbc(url, table, properties=properties or {})
