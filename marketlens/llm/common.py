"""Helpers shared by the corpus operators: table reads and let-bound column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


# Rows that Python gets at once. Spark's default of 10,000 suits short rows; that many documents fill a worker's memory.
BATCH_ROWS = "1000"


def limit_batches(spark: SparkSession) -> None:
    """Hand documents to Python in small batches, unless the session has a setting of its own."""
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function an outer expression would be evaluated again
    for every element; binding it as a lambda variable keeps the work linear.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column) -> Column:
    """Sum of an array of integers as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def windows(hashes: Column, size: int) -> Column:
    """One hash for each run of ``size`` neighbouring elements of an array of hashes."""
    return let(
        hashes,
        lambda h: F.when(
            F.size(h) >= size,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def with_replaced(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns after those of ``df``; an input column of the same name gives way."""
    taken = {c.lower() for c in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[v.alias(k) for k, v in columns.items()])


def keeps_underscored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator whose helper columns start with an underscore keep such columns of its input.

    They carry another name while it runs. Without such columns nothing changes.
    """

    @functools.wraps(operator)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        names = {c: f"input{c}" for c in docs.columns if c.startswith("_")}
        if not names:
            return operator(docs, *args, **options)
        while set(names.values()) & set(docs.columns):
            names = {c: f"input_{new}" for c, new in names.items()}

        def renamed(value: object) -> object:
            return names.get(value, value) if isinstance(value, str) else value

        out = operator(docs.withColumnsRenamed(names), *map(renamed, args), **{k: renamed(v) for k, v in options.items()})
        return out.withColumnsRenamed({new: c for c, new in names.items()})

    return run


def shared_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and inner path of a folder or file that the whole cluster sees."""
    if location.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(location)


def text_groups(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Consecutive texts in groups of about ``chars`` characters, so that what is built from a group stays small."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
