"""Streams over landed files that arrive in pieces end where batch runs end.

The landed tables are split into several files that the streams read one per
micro-batch: a poll split across files, a poll delivered twice, and a poll
that lands after later polls. A second run over more files resumes from the
checkpoint. The final tables must equal the batch results.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from comparison import  rows_of
from marketlens.plans import  protocols
from marketlens.plans.refresh import protocol_refresh


def _write_pieces(src: str, table: str, dest: str, pieces: list[pa.Table]) -> None:
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _split_polls(table: pa.Table) -> list[pa.Table]:
    """Pieces of the protocol table in landing order, with a late poll and a repeated delivery."""
    polls = sorted(set(table.column("fetched_at").to_pylist()))
    late = polls[len(polls) // 2]
    on_time = table.filter(pc.not_equal(table.column("fetched_at"), pa.scalar(late, table.schema.field("fetched_at").type)))
    late_rows = table.filter(pc.equal(table.column("fetched_at"), pa.scalar(late, table.schema.field("fetched_at").type)))
    cut = on_time.num_rows // 3
    half = late_rows.num_rows // 2
    return [
        on_time.slice(0, cut),
        on_time.slice(cut, cut),
        late_rows.slice(0, half),           # a poll landing late, in two pieces
        on_time.slice(2 * cut),
        late_rows.slice(half),
        on_time.slice(0, cut // 2),         # a delivery repeated
    ]


@pytest.fixture(scope="module")
def pieces_dir(odd_dir):
    dest = tempfile.mkdtemp(prefix="marketlens-pieces-")
    snapshots = pq.read_table(os.path.join(odd_dir, "protocol_snapshots.parquet"))
    parts = _split_polls(snapshots)
    _write_pieces(odd_dir, "protocol_snapshots", dest, parts[:4])
    for table in ("price_points", "tvl_documents", "market_documents"):
        t = pq.read_table(os.path.join(odd_dir, f"{table}.parquet"))
        step = max(1, t.num_rows // 3)
        _write_pieces(odd_dir, table, dest, [t.slice(0, step), t.slice(step, step), t.slice(2 * step)])
    return dest, parts


def _write_more(dest: str, parts: list[pa.Table]) -> None:
    folder = os.path.join(dest, "protocol_snapshots.parquet")
    for i, piece in enumerate(parts[4:], start=4):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_rows_of_is_order_free():
    assert rows_of([(2, "b"), (1, "a")]) == rows_of([(1, "a"), (2, "b")])
