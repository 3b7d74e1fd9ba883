"""CSV files with a header, their column types found from content or given by the caller."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import ensure_utc

# Text as it stands: outer spaces, quotes doubled inside quotes, and line breaks inside quotes.
READ_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
NUMBERS = (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: object) -> DataFrame:
    """Rows of the CSV files at ``path``; columns are named by the header and may stand in another order in each file.

    Without ``schema`` the types are found by reading all values: numbers, dates,
    times (UTC unless they name an offset, to the microsecond) and booleans; a column
    that fits none, or that files disagree about, is text. With it, columns are read as
    declared and a header that lacks one raises ``ValueError``. Text keeps its letter
    case, outer spaces, quotes and line breaks. Empty unquoted fields are NULL.

    A file with line breaks in its texts can only be read from its start, so one task
    reads one file: split large exports into many. ``options`` go to Spark's CSV reader.
    """
    ensure_utc(spark)
    reading = READ_OPTIONS | options
    groups = files_by_header(spark, path)
    if not groups:
        raise ValueError(f"no CSV header found in {path}")
    found = [spark.read.options(**reading, inferSchema=schema is None).csv(files).schema for files in groups]
    names = found[0].fieldNames() if schema is None else schema.fieldNames()
    for header in found:
        missing = set(names) ^ set(header.fieldNames()) if schema is None else set(names) - set(header.fieldNames())
        if missing:
            raise ValueError(f"files in {path} don't share the columns {', '.join(sorted(missing))}")
    types = {n: common_type([h[n].dataType for h in found]) for n in names} if schema is None else {f.name: f.dataType for f in schema}
    parts = []
    for files, header in zip(groups, found):
        declared = T.StructType([T.StructField(f.name, types.get(f.name, T.StringType())) for f in header])
        parts.append(spark.read.schema(declared).options(**reading).csv(files).select(*[F.col(f"`{n}`") for n in names]))
    return reduce(DataFrame.unionByName, parts)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path`` grouped by their first line; one short text per file reaches the driver."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value"
    )
    # The part of a file that begins it is read by one task, from its first line on.
    heads = lines.where("at = 0").groupBy("file").agg(F.first("value").alias("header"))
    return [r.files for r in heads.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()]


def common_type(types: list[T.DataType]) -> T.DataType:
    """The type that holds the values of all ``types``: their own if equal, double for numbers, else text."""
    if len(set(types)) == 1:
        return types[0]
    return T.DoubleType() if all(isinstance(t, NUMBERS) for t in types) else T.StringType()
