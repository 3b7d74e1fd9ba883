"""Landed tables: read with declared schemas, and replayed deliveries removed.

A landed table is a folder (or single Parquet file) named ``<table>.parquet``
under a data folder. The schema is declared, never inferred, so a feed that
changes type fails the read instead of silently changing results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.session import ensure_utc


SOURCE_FILE = "_source_file"


def landed_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema; a file with a missing or mistyped column raises."""
    ensure_utc(spark)
    path = landed_path(data_dir, table)
    rows = spark.read.schema(schemas.LANDED[table]).parquet(path)
    check_columns(spark, rows.inputFiles(), schemas.LANDED[table])
    return rows


# Files whose columns were checked, by Spark application and schema: landed files don't change.
_checked: dict[tuple[str, str], set[str]] = {}


def check_columns(spark: SparkSession, files: Iterable[str], schema: T.StructType) -> None:
    """Raise a ``ValueError`` naming the declared columns that a Parquet file lacks or holds in another type.

    Without this a missing column would be read as all NULL. Footers are read in
    parallel, and once per file and application.
    """
    done = _checked.setdefault((spark.sparkContext.applicationId, schema.json()), set())
    new = sorted(set(files) - done)
    for example in one_of_each_schema(spark, new):
        found = {f.name: _kind(f.dataType) for f in spark.read.parquet(example).schema}
        wrong = [f"{f.name} ({found.get(f.name, 'missing')})" for f in schema if found.get(f.name) != _kind(f.dataType)]
        if wrong:
            raise ValueError(f"{example} doesn't hold the declared columns: {', '.join(wrong)}")
    done.update(new)


def _kind(data_type: T.DataType) -> str:
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")


def one_of_each_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One Parquet file for every different schema among ``files``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    listed = jvm.java.util.ArrayList()
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        listed.add(path.getFileSystem(conf).getFileStatus(path))
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, listed, True)
    examples = {f.getParquetMetadata().getFileMetaData().getSchema().toString(): f.getFile().toUri().toString() for f in footers}
    return sorted(examples.values())


def stream_landed(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    The glob lets a single-file table and a folder of landed files be read the
    same way; new files that land in the folder are picked up by later batches.
    ``SOURCE_FILE`` names each row's file for :func:`checked_batches`.
    """
    ensure_utc(spark)
    path = landed_path(data_dir, table)
    reader = spark.readStream.schema(schemas.LANDED[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        rows = reader.parquet(path)
    else:
        rows = reader.option("basePath", data_dir).parquet(path[:-1] + "[t]")
    return rows.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def checked_batches(table: str, handle: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands on a batch once all its files hold the declared columns.

    A file that doesn't stops the stream before anything of its batch is stored; the
    batch comes again when the stream restarts.
    """

    def run(batch: DataFrame, _id: int) -> None:
        files = [r[0] for r in batch.select(SOURCE_FILE).distinct().collect()]
        check_columns(batch.sparkSession, files, schemas.LANDED[table])
        handle(batch.drop(SOURCE_FILE))

    return run


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


PROTOCOL_VALUE_COLUMNS = [f.name for f in schemas.PROTOCOL_SNAPSHOTS.fields if f.name != "landed_at"]


def snapshot_dedup(snapshots: DataFrame) -> DataFrame:
    """Collapse replayed deliveries: rows equal in every column but ``landed_at``.

    The kept row carries the earliest ``landed_at``. Grouping compares NaN equal
    to NaN and NULL equal to NULL. Two different versions of one id in one poll
    stay apart. The aggregation combines map-side before its shuffle, so a poll
    delivered many times costs little more than once.
    """
    return snapshots.groupBy(*PROTOCOL_VALUE_COLUMNS).agg(F.min("landed_at").alias("landed_at"))


def distinct_polls(snapshots: DataFrame) -> DataFrame:
    """The landed protocol rows with replays removed, without ``landed_at``."""
    return snapshots.select(*PROTOCOL_VALUE_COLUMNS).distinct()


def latest_poll(snapshots: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Rows of the newest poll; the newest time is a scalar subquery, not a collect."""
    newest = snapshots.agg(F.max(time_col)).scalar()
    return snapshots.where(F.col(time_col) == newest)


def market_documents(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Landed market documents of one source; the filter reaches the Parquet scan."""
    return read_landed(spark, data_dir, "market_documents").where(F.col("source") == source)
