"""WARC archives as a Spark data source, and web pages stored in them without repeated payloads.

``spark.read.format("warc")`` plans one task per archive file. Filters on the
record type and on header values reach the reader, which parses a record's
headers first and skips the payload of records that don't pass, or whose payload
no column asks for. ``df.write.format("warc")`` writes one file per task.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow.fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from marketlens.llm.common import shared_file_system
from marketlens.session import work_root

# The columns of a record, with the headers that hold them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)


def write_record(out: BinaryIO, record: Row) -> None:
    """One record: version line, headers, an empty line, the payload and two line ends."""
    payload = bytes(record["payload"] or b"")
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if record[column] is not None:
            value = str(record[column]).replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{header}: {value}")
    lines.append(f"Content-Length: {len(payload)}")
    out.write("\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + payload + b"\r\n\r\n")


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Headers of the next record by lower-case name; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {line[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcFile(InputPartition):
    """One archive file, read by one task."""

    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: Sequence[str]) -> None:
        self.path = path
        self.columns = list(columns)
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and membership tests on header columns; Spark keeps the rest."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
                continue
            values = {str(v) for v in ((f.value,) if isinstance(f, EqualTo) else f.value) if v is not None}
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        fs, root = shared_file_system(self.path)
        found = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        files = sorted(f.path for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz")))
        return [WarcFile(f) for f in files]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        fs, _ = shared_file_system(self.path)
        with fs.open_input_stream(partition.path, compression="detect") as raw, io.BufferedReader(raw, 1 << 20) as stream:
            while (headers := read_headers(stream)) is not None:
                size = int(headers.get("content-length", 0))
                values = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                passes = all(values[c] in allowed for c, allowed in self.wanted.items())
                payload = None
                if passes and "payload" in self.columns:
                    payload = stream.read(size)
                else:
                    _skip(stream, size)
                if passes:
                    length = values["payload_bytes"]
                    values["payload_bytes"] = int(length) if length else size
                    values["payload"] = payload
                    yield tuple(values[c] for c in self.columns)


def _skip(stream: BinaryIO, size: int) -> None:
    while size > 0 and (part := stream.read(min(size, 1 << 20))):
        size -= len(part)


class WrittenFile(WriterCommitMessage):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcWriter(DataSourceWriter):
    """Writes each task's records to a file of its own, which readers see once the whole write has succeeded."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        fs, root = shared_file_system(self.path)
        fs.create_dir(root, recursive=True)
        name = f"{root}/part-{uuid.uuid4().hex}.warc.gz"
        # The name that readers look for appears only once the task has succeeded and is counted.
        with fs.open_output_stream(f"{name}.open", compression=None) as raw, gzip.open(raw, "wb", compresslevel=4) as out:
            for record in iterator:
                write_record(out, record)
        return WrittenFile(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, _ = shared_file_system(self.path)
        for m in messages:
            if m is not None:
                fs.move(f"{m.path}.open", m.path)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, _ = shared_file_system(self.path)
        for m in messages:
            if m is not None:
                fs.delete_file(f"{m.path}.open")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 100
) -> DataFrame:
    """WARC records for pages; a payload that came before is replaced by a reference to it.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is the response and the others revisit it. Smaller payloads
    always stay. A null page text counts as empty. Rows that repeat the smallest
    id are all responses; a null id sorts last.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(
        F.col(page_id).cast("string").alias("record_id"),
        F.col(page_id).alias("_order"),
        F.col(url).alias("target_uri"),
        F.sha2(body, 256).alias("payload_digest"),
        F.octet_length(body).cast("long").alias("payload_bytes"),
        body.alias("payload"),
    )
    first = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min("_order").alias("_first"), F.max("payload_bytes").alias("_bytes"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    # The length joins as well, so that both sides are dealt out anew and Spark can split a payload that many pages share.
    same = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") == F.col("_bytes"))
    revisit = F.col("_first").isNotNull() & ~F.col("_order").eqNullSafe(F.col("_first"))
    return records.join(first, same, "left").select(
        "record_id",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(None).cast("string").alias("date"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, F.col("_first").cast("string")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive(records: DataFrame, folder: str | None = None) -> str:
    """Write records as WARC files and return their folder: ``folder``, or a new one in the shared work folder."""
    spark = records.sparkSession
    register(spark)
    folder = folder or f"{work_root(spark)}/warc/{uuid.uuid4().hex}"
    records.write.format("warc").mode("append").save(folder)
    return folder


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, with length and digest of its full payload; the payload itself is left out.

    Both come from the payload as it was read back, so a damaged one shows. A
    revisit has none: its headers tell those of the response it refers to, and
    the reader skips all other records on the way.
    """
    register(spark)
    columns = ("record_id", "record_type", "target_uri", "payload_bytes", "payload_digest", "refers_to")
    archived = spark.read.format("warc")
    whole = archived.load(folder).where("record_type = 'response'")
    whole = whole.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    headers = archived.schema(SCHEMA.removesuffix(", payload binary")).load(folder).where("record_type = 'revisit'")
    return whole.select(*columns).union(headers.select(*columns))
