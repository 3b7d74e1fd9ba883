"""A bounded sample of labelled documents for training on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % parts


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int
) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of about ``limit`` documents at most, without those that ``held_out`` marks.

    The sample is drawn by a hash of the id, so it is the same every time. Ids
    with several labels take the largest; null labels and ids are left out.
    """
    known = labels.where(~held_out & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = limit / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    return rows["text"].tolist(), rows["label"].to_numpy()
