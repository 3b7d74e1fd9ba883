"""Line deduplication over a whole corpus.

Each line becomes a small row: a hash of its key, its document and its place.
The rows are range-partitioned and sorted by hash, document and place, so equal
lines stand next to each other and a stream over each partition finds repeats in
constant memory. A hash that many documents share may fill several partitions;
the totals of the hashes at their edges, two per partition, are worked out first.
Documents then get a compressed bitmap of the lines to keep, not a new text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from marketlens.llm.common import keeps_underscored, with_replaced
from marketlens.session import checkpointed

SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lowered."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, UPPER.lower())


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart by id and text, so that a repeated or null id doesn't merge different texts."""
    return F.xxhash64(doc_id, F.lit("|"), text)


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """``hash, salt, id, doc, place`` for every line whose key has ``min_chars`` characters or more.

    Two independent hashes together tell lines apart.
    """
    lines = docs.select(
        F.col("doc_id").alias("id"),
        document_key(F.col("doc_id"), F.col("text")).alias("doc"),
        F.posexplode(lines_of(F.col("text"))).alias("place", "line"),
    )
    key = line_key(F.col("line"))
    return lines.where(F.length(key) >= min_chars).select(
        F.xxhash64(key).alias("hash"), F.hash(key).alias("salt"), "id", "doc", "place"
    )


def _starts(batch: pd.DataFrame, last: tuple | None) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Flags for rows that begin a line key and a document within it, and the last row for the next call."""
    h, s, d = (batch[c].to_numpy() for c in ("hash", "salt", "doc"))
    new_key = np.ones(len(h), dtype=bool)
    new_key[1:] = (h[1:] != h[:-1]) | (s[1:] != s[:-1])
    new_doc = new_key.copy()
    new_doc[1:] |= d[1:] != d[:-1]
    if last is not None and last[:2] == (h[0], s[0]):
        new_key[0] = False
        new_doc[0] = last[2] != d[0]
    return new_key, new_doc, (h[-1], s[-1], d[-1])


def edge_totals(places: DataFrame) -> DataFrame:
    """Total and first document of keys that reach over a partition's edge, from two rows per partition."""

    def edges(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        first = current = last = None
        for batch in batches:
            if batch.empty:
                continue
            new_key, new_doc, last = _starts(batch, last)
            starts = np.flatnonzero(new_key)

            def run(begin: int, end: int) -> list[int]:
                row = batch.iloc[begin]
                return [int(row["hash"]), int(row["salt"]), int(new_doc[begin:end].sum()), int(row["doc"]), part]

            if current is not None:
                current[2] += int(new_doc[: starts[0] if len(starts) else len(batch)].sum())
            if len(starts):
                if first is None:
                    first = current or (run(starts[0], starts[1]) if len(starts) > 1 else None)
                current = run(starts[-1], len(batch))
        rows = [r for r in (first, current) if r is not None]
        yield pd.DataFrame(rows, columns=["hash", "salt", "documents", "first_doc", "part"])

    found = places.mapInPandas(edges, "hash long, salt int, documents long, first_doc long, part int")
    return found.groupBy("hash", "salt").agg(
        F.sum("documents").alias("documents"), F.min_by("first_doc", "part").alias("first_doc")
    )


def repeated_lines(places: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """``doc, place`` of the lines to drop, from sorted line places."""

    def repeats(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last key while it has too few documents to decide
        documents, last = 0, None
        for batch in batches:
            if batch.empty:
                continue
            new_key, new_doc, last = _starts(batch, last)
            starts = np.union1d([0], np.flatnonzero(new_key))
            counts = np.add.reduceat(new_doc.astype(np.int64), starts)
            if new_key[0]:
                held = []
            else:
                counts[0] += documents
            run = np.searchsorted(starts, np.arange(len(batch)), side="right") - 1
            known = batch["documents"].to_numpy()
            frequent = np.maximum(counts[run], known) >= min_documents
            repeat = np.ones(len(batch), dtype=bool)
            if keep_first:
                repeat = ~np.where(known > 0, new_doc & (batch["doc"] == batch["first_doc"]).to_numpy(), new_key)
            if frequent[0]:
                yield from held
                held = []
            yield batch.loc[frequent & repeat, ["doc", "place"]]
            if len(starts) > 1:
                held = []
            if not frequent[-1]:
                held.append(batch.loc[(run == run[-1]) & repeat, ["doc", "place"]])
            documents = int(counts[-1])

    totals = F.broadcast(edge_totals(places))
    known = places.join(totals, ["hash", "salt"], "left").fillna(0, ["documents", "first_doc"])
    return known.mapInPandas(repeats, "doc long, place int")


def keep_bitmap(dropped: np.ndarray, n_lines: int) -> bytes:
    """One bit per line, set where the line stays, compressed."""
    keep = np.ones(n_lines, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    """The lines of a text whose bit is set."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
    return "\n".join(x for x, k in zip(lines, keep) if k)


@F.pandas_udf(StructType().add("keep_bitmap", BinaryType()).add("kept_text", StringType()))
def cut(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    """Each text's bitmap and what it leaves of the text; without places, no bitmap and the whole text."""
    rows = []
    for value, dropped in zip(text, places):
        value = value or ""
        bitmap = None if dropped is None else keep_bitmap(dropped, value.count("\n") + 1)
        rows.append((bitmap, value if bitmap is None else kept_lines(value, bitmap)))
    return pd.DataFrame(rows, columns=["keep_bitmap", "kept_text"])


def dropped_places(docs: DataFrame, min_documents: int, min_chars: int, keep_first: bool) -> DataFrame:
    """``doc, places`` for the documents that lose lines, with ``doc`` as :func:`document_key` gives it."""
    order = ["hash", "salt", "id", "doc"]
    # Ranges include the document, so the rows of one frequent line spread over several partitions. The checkpoint
    # fixes the ranges for both passes, and lost executors don't undo it.
    places = line_places(docs, min_chars).repartitionByRange(*order).sortWithinPartitions(*order, "place").transform(checkpointed)
    dropped = repeated_lines(places, min_documents, keep_first)
    return dropped.groupBy("doc").agg(F.collect_set("place").alias("places"))


@keeps_underscored
def drop_frequent_lines(
    docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove every line whose key stands in at least ``min_documents`` documents.

    With ``keep_first`` the line stays where it first occurs, by document id and
    place. Adds ``n_lines`` (before), ``n_dropped``, ``keep_bitmap`` (null where
    all lines stay) and ``kept_text`` after the columns of ``docs``, which must
    hold ``doc_id``. A null or empty text is one empty line. Rows equal in id and
    text count as one document and get the same result; input columns that carry
    a result's name are replaced.
    """
    source = docs.select("doc_id", F.col(text).alias("text"))
    marked = with_replaced(docs, {"_doc": document_key(F.col("doc_id"), F.col(text))})
    dropped = dropped_places(source, min_documents, min_chars, keep_first).withColumnsRenamed({"doc": "_doc", "places": "_places"})
    joined = marked.join(dropped, "_doc", "left")
    sized = with_replaced(
        joined,
        {
            "n_lines": F.size(lines_of(F.col(text))).cast("long"),
            "n_dropped": F.coalesce(F.size("_places"), F.lit(0)).cast("long"),
        },
    )
    done = with_replaced(sized, {"_cut": cut(F.col(text), F.col("_places"))})
    results = {"keep_bitmap": F.col("_cut.keep_bitmap"), "kept_text": F.col("_cut.kept_text")}
    return with_replaced(done, results).drop("_doc", "_places", "_cut")
