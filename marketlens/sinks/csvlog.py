"""Append-only CSV logs of polled responses, each response logged once.

A log is a folder of CSV batches plus a small Parquet ledger of the
documents each committed batch holds. Appending skips documents already in
the ledger, writes the new rows as one batch folder, then records the batch.
Readers see only recorded batches, so a run that stops between the two
writes leaves nothing visible and its retry appends the documents again
exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.sinks.tables import CSV_OPTIONS, path_exists

LEDGER_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("batch", T.StringType())])


class CsvLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/_ledger"

    def _ledger(self) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def append_new(self, rows: DataFrame) -> int:
        """Append the rows of documents not yet logged; ``rows`` carries ``doc_id``.

        Every CSV file starts with one header line. Returns the number of
        documents appended.
        """
        ledger = self._ledger()
        if ledger is not None:
            rows = rows.join(ledger.select("doc_id"), "doc_id", "left_anti")
        batch = uuid.uuid4().hex
        new_docs = rows.select("doc_id").distinct().withColumn("batch", F.lit(batch))
        count = new_docs.count()
        if count == 0:
            return 0
        (
            schemas.conform(rows, self.schema)
            .write.mode("append").options(**CSV_OPTIONS)
            .csv(f"{self.path}/data/batch={batch}")
        )
        new_docs.write.mode("append").parquet(self.ledger_path)
        return count

    def read(self) -> DataFrame:
        """The log as typed rows, from committed batches only."""
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], self.schema)
        with_batch = T.StructType(self.schema.fields + [T.StructField("batch", T.StringType())])
        rows = (
            self.spark.read.schema(with_batch).options(**CSV_OPTIONS, multiLine=True)
            .option("basePath", f"{self.path}/data").csv(f"{self.path}/data")
        )
        committed = ledger.select("batch").distinct()
        return rows.join(committed, "batch", "left_semi").select(*self.schema.fieldNames())
