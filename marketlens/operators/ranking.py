"""Ranks within segments: dense leaderboard ranks, tie-free positions, rank movement.

Ranking is a window per ``(snapshot, segment)``. A window puts each group in
one task, and segments are skewed: one chain or category may hold a third of a
poll. :func:`add_ranks` therefore checks group sizes first with one narrow
aggregate. Groups above ``hot_rows`` are split into value ranges, each range is
ranked in its own task, and a small table of per-range offsets turns the local
ranks into exact group ranks. Groups below the threshold, which is every group
at modest scale, use at modest scale, use the plain window. Rows of a NULL segment get no dense rank
and are spread over all tasks either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import all_not_null

# Rows above which one (snapshot, segment) group is split across tasks. The
# session setting HOT_ROWS_CONF overrides it; a negative value turns the size
# check off.
DEFAULT_HOT_ROWS = 4_000_000
HOT_ROWS_CONF = "spark.marketlens.rank.hotGroupRows"
AUTO = "auto"
# Most value ranges a hot group is split into; a hot group gets about one
# range per quarter of the threshold, between MIN_SPLITS and this.
DEFAULT_SPLITS = 256
MIN_SPLITS = 8
# Parts that rows without a rank are dealt to.
NULL_PARTS = 1024


@dataclass(frozen=True)
class RankSpec:
    """One rank column: ``out`` ranks ``metric`` within ``partition``.

    ``method`` is ``"dense"`` (equal values share a rank; a NULL metric or a
    NULL partition key gets no rank) or ``"ordinal"`` (positions 1..n, NULL
    metrics last but still numbered, ties broken by ``tiebreak``).
    """

    out: str
    partition: tuple[str, ...]
    metric: str
    ascending: bool = False
    method: str = "dense"
    tiebreak: tuple[str | Column, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if self.method not in ("dense", "ordinal"):
            raise ValueError(f"unknown rank method {self.method!r}")


def _order(metric: str, ascending: bool) -> Column:
    c = F.col(metric)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


def _spread_nulls(df: DataFrame, specs: Sequence[RankSpec], *values: str) -> list[Column]:
    """Deals rows that get no dense rank to many tasks, since nothing needs them together.

    These are the rows of a NULL segment and those where one of ``values`` is NULL.
    """
    if any(s.method != "dense" for s in specs):
        return []
    plain = [f.name for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    return [F.when(~all_not_null(*specs[0].partition, *values), F.pmod(F.xxhash64(*plain), F.lit(NULL_PARTS)))]


def _window_rank(spec: RankSpec, extra_partition: Sequence[str | Column] = ()) -> Column:
    w = Window.partitionBy(*spec.partition, *extra_partition).orderBy(
        _order(spec.metric, spec.ascending),
        *[F.col(t).asc() if isinstance(t, str) else t for t in spec.tiebreak],
    )
    if spec.method == "dense":
        return F.dense_rank().over(w)
    return F.row_number().over(w)


def _mask(spec: RankSpec, rank: Column) -> Column:
    if spec.method == "dense":
        return F.when(all_not_null(spec.metric, *spec.partition), rank).cast(T.LongType())
    return rank.cast(T.LongType())


def _key(partition: Sequence[str]) -> Column:
    """A partition key as text, so keys of different partitions can share one sizing job."""
    return F.array(*[F.col(p).cast(T.StringType()) for p in partition])


def _hot_keys(sizing: DataFrame, partitions: Sequence[tuple[str, ...]], hot_rows: int) -> dict:
    """Keys and sizes of the groups holding more than ``hot_rows`` rows, per partition, in one job.

    Counts only: one narrow aggregate over the partition columns of every
    partition at once. The result is bounded by ``partitions * total_rows / hot_rows``.
    """
    parts = [
        sizing.where(all_not_null(*p)).select(F.lit(i).alias("_set"), _key(p).alias("_group_key"))
        for i, p in enumerate(partitions)
    ]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    hot = keys.groupBy("_set", "_group_key").count().where(F.col("count") > hot_rows).collect()
    out: dict[tuple[str, ...], list] = {p: [] for p in partitions}
    for row in hot:
        out[partitions[row["_set"]]].append((row["_group_key"], row["count"]))
    return out


def _split_points(df: DataFrame, specs: Sequence[RankSpec], keys: list, splits: int, hot_rows: int):
    """Approximate quantiles of each metric for the hot groups only.

    Quantiles are computed at ``splits`` levels; each hot group keeps about
    one split point per ``hot_rows / 4`` rows (at least ``MIN_SPLITS`` ranges),
    so the work per range task stays bounded as a group grows. The split
    points only balance the work; exact ranks come from exact counts, so
    approximate quantiles are enough.
    """
    spark = df.sparkSession
    partition = list(specs[0].partition)
    sizes = {tuple(k): n for k, n in keys}
    hot = F.broadcast(spark.createDataFrame([(k,) for k, _ in keys], "_group_key array<string>"))  # bounded above
    levels = [i / splits for i in range(1, splits)]
    aggs = [F.percentile_approx(s.metric, levels, 10 * splits).alias(f"_b{i}") for i, s in enumerate(specs)]
    rows = df.where(all_not_null(*partition)).withColumn("_group_key", _key(partition))
    stats = rows.join(hot, "_group_key", "left_semi").groupBy("_group_key", *partition).agg(*aggs).collect()
    target = max(1, hot_rows // 4)
    out = []
    for r in stats:
        ranges = min(splits, max(MIN_SPLITS, -(-sizes[tuple(r["_group_key"])] // target)))
        picks = [round(j * splits / ranges) - 1 for j in range(1, ranges)]
        out.append({
            **{p: r[p] for p in partition},
            **{f"_b{i}": [r[f"_b{i}"][x] for x in picks] if r[f"_b{i}"] else None for i in range(len(specs))},
        })
    return out


def _bucket(spec: RankSpec, bounds: Column, splits: int) -> Column:
    """Index of the value range a metric falls in, in rank order; NULL metrics last."""
    m = F.col(spec.metric)
    if spec.ascending:
        before = F.size(F.filter(bounds, lambda b: b < m))
    else:
        before = F.size(F.filter(bounds, lambda b: b > m))
    return (
        F.when(bounds.isNull(), F.lit(0))
        .when(m.isNull(), F.lit(splits))
        .otherwise(before)
    )


def _split_ranks(df: DataFrame, specs: Sequence[RankSpec], hot, splits: int) -> DataFrame:
    spark = df.sparkSession
    partition = list(specs[0].partition)
    part_fields = [df.schema[p] for p in partition]
    bounds_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in part_fields]
        + [T.StructField(f"_b{i}", T.ArrayType(df.schema[s.metric].dataType), True) for i, s in enumerate(specs)]
    )
    rows = [tuple(r[p] for p in partition) + tuple(r[f"_b{i}"] for i in range(len(specs))) for r in hot]
    # Size is bounded by the hot-group count collected above.
    bounds = F.broadcast(spark.createDataFrame(rows, bounds_schema))
    out = df.join(bounds, partition, "left")
    for i, s in enumerate(specs):
        bucket = f"_k{i}"
        out = out.withColumn(bucket, _bucket(s, F.col(f"_b{i}"), splits))
        local = _window_rank(s, [bucket, *_spread_nulls(df, [s], s.metric)])
        count = (
            F.count_distinct(F.col(s.metric)) if s.method == "dense" else F.count(F.lit(1))
        )
        in_hot = out.where(F.col(f"_b{i}").isNotNull())
        sizes = in_hot.groupBy(*partition, bucket).agg(count.alias("_n"))
        before = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(
            *partition, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"_o{i}")
        )
        # Bounded: at most `splits + 1` ranges per hot group.
        out = out.join(F.broadcast(offsets), [*partition, bucket], "left").withColumn(
            s.out, _mask(s, local + F.coalesce(F.col(f"_o{i}"), F.lit(0)))
        ).drop(bucket, f"_o{i}")
    return out.drop(*[f"_b{i}" for i in range(len(specs))])


def add_ranks(
    df: DataFrame,
    specs: Sequence[RankSpec],
    *,
    hot_rows: int | str | None = AUTO,
    splits: int = DEFAULT_SPLITS,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Add one column per :class:`RankSpec`; every input row is kept.

    Specs that share a partition are computed next to each other, so their
    windows reuse one exchange. ``hot_rows`` defaults to the session setting
    ``spark.marketlens.rank.hotGroupRows``; ``None`` skips the size check and
    always uses plain windows. ``stats_source`` may be a cheaper frame with
    the same partition columns (for example the raw scan before
    deduplication) to count group sizes from; one job sizes every partition.
    """
    if hot_rows == AUTO:
        hot_rows = int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    if hot_rows is not None and hot_rows < 0:
        hot_rows = None
    by_partition: dict[tuple[str, ...], list[RankSpec]] = {}
    for s in specs:
        by_partition.setdefault(s.partition, []).append(s)
    hot_keys: dict = {p: [] for p in by_partition}
    if hot_rows is not None:
        sizing = stats_source if stats_source is not None else df
        hot_keys = _hot_keys(sizing, list(by_partition), hot_rows)
    out = df
    for partition, group in by_partition.items():
        hot = _split_points(out, group, hot_keys[partition], splits, hot_rows) if hot_keys[partition] else []
        if hot:
            out = _split_ranks(out, group, hot, splits)
        else:
            spread = _spread_nulls(out, group)
            out = out.select("*", *[_mask(s, _window_rank(s, spread)).alias(s.out) for s in group])
    return out


# ------------------------------------------------------------------ leaderboards

PROTOCOL_RANKS = (
    # rank column, segment, metric, ascending (cheaper valuation ranks first)
    ("rank_mcap_native_chain", "native_chain", "mcap", False),
    ("rank_tvl_native_chain", "native_chain", "native_tvl", False),
    ("rank_mcap_tvl_native_chain", "native_chain", "mcap_nativetvl", True),
    ("rank_mcap_cat", "category", "mcap", False),
    ("rank_tvl_cat", "category", "native_tvl", False),
    ("rank_mcap_tvl_cat", "category", "mcap_nativetvl", True),
)


def protocol_rank_specs(snapshot: str = "ingestion_time", method: str = "dense") -> list[RankSpec]:
    tiebreak = ("id",) if method == "ordinal" else ()
    return [
        RankSpec(out, (snapshot, seg), metric, asc, method, tiebreak)
        for out, seg, metric, asc in PROTOCOL_RANKS
    ]


def rank_protocols(
    cleaned: DataFrame,
    *,
    hot_rows: int | str | None = AUTO,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """The six leaderboard ranks: mcap, TVL and valuation by native chain and by category.

    Ranks are listed segment by segment, so the plan has one exchange per
    segment type rather than one per rank.
    """
    return add_ranks(cleaned, protocol_rank_specs(), hot_rows=hot_rows, stats_source=stats_source)


def ordinal_ranks(cleaned: DataFrame, *, hot_rows: int | str | None = AUTO,
                  stats_source: DataFrame | None = None) -> DataFrame:
    """Tie-free positions for the six rank types as long rows.

    Output: ``rank_type, segment, ingestion_time, id, metric, position``. One
    row per cleaned row with a non-null segment, per rank type; NULL metrics
    come last but are numbered; ties go to the smaller id.
    """
    parts = []
    for out, seg, metric, asc in PROTOCOL_RANKS:
        rows = cleaned.where(F.col(seg).isNotNull()).select(
            F.lit(out).alias("rank_type"),
            F.col(seg).alias("segment"),
            "ingestion_time",
            "id",
            F.col(metric).alias("metric"),
            F.lit(asc).alias("ascending"),
        )
        parts.append(rows)
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    # Ascending types are ranked on the negated metric so one window serves all six.
    keyed = long.withColumn(
        "_order_value", F.when(F.col("ascending"), -F.col("metric")).otherwise(F.col("metric"))
    )
    spec = RankSpec(
        "position", ("rank_type", "segment", "ingestion_time"), "_order_value", False, "ordinal", ("id",)
    )
    sizing = None
    if stats_source is not None:
        sizing = stats_source.select(F.lit(None).cast("string").alias("rank_type"), F.lit(None).cast("string").alias("segment"),
                                     "ingestion_time").limit(0)
        for out, seg, _metric, _asc in PROTOCOL_RANKS:
            sizing = sizing.unionByName(stats_source.select(
                F.lit(out).alias("rank_type"), F.col(seg).alias("segment"), "ingestion_time"))
    ranked = add_ranks(keyed, [spec], hot_rows=hot_rows, stats_source=sizing)
    return ranked.select("rank_type", "segment", "ingestion_time", "id", "metric", "position")


def display_positions(ranks: DataFrame, *, hot_rows: int | str | None = AUTO,
                      stats_source: DataFrame | None = None) -> DataFrame:
    """Number a leaderboard 1..n in display order.

    Order: category ascending (NULL last), category TVL rank ascending (NULL
    last), id, then TVL descending. The position is the number of rows in
    earlier categories (a window over one row per category) plus the tie-free
    position inside the category, which the rank machinery splits when one
    category is hot.
    """
    spec = RankSpec(
        "_within", ("category",), "rank_tvl_cat", True, "ordinal",
        (F.col("id").asc(), F.col("native_tvl").desc_nulls_last()),
    )
    within = add_ranks(ranks, [spec], hot_rows=hot_rows, stats_source=stats_source)
    sizes = ranks.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    # One row per category: the window is bounded by the number of categories.
    earlier = Window.orderBy(F.col("category").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("category", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = within.join(offsets, within["category"].eqNullSafe(offsets["category"])).drop(offsets["category"])
    return joined.select(
        (F.col("_offset") + F.col("_within")).cast(T.LongType()).alias("position"),
        "category", "rank_tvl_cat", "id", "name", "native_tvl", "ingestion_time",
    )


def first_and_last(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The ``n`` first and ``n`` last rows of a table in ascending order of some columns, numbered from each end.

    NULL comes before all values. ``side`` is ``first`` or ``last``; with fewer than
    ``n`` rows each side holds them all. Each task keeps its own ``n`` rows, so only
    those are sorted together.
    """
    sides = []
    for side, columns in (("first", [F.col(c).asc_nulls_first() for c in order]), ("last", [F.col(c).desc_nulls_last() for c in order])):
        kept = rows.orderBy(*columns).limit(n)
        position = F.row_number().over(Window.orderBy(*columns)).cast(T.LongType())
        sides.append(kept.select(F.lit(side).alias("side"), position.alias("position"), *order, *[c for c in rows.columns if c not in order]))
    return sides[0].unionByName(sides[1])


# ------------------------------------------------------------------ movement

def poll_sequence(times: DataFrame, time_col: str = "ingestion_time") -> DataFrame:
    """Number the distinct polls in time order: ``(time_col, poll_no)``.

    The window has no partition, but it runs over the distinct poll times
    only, one row per poll, which does not grow with the protocols listed.
    """
    polls = times.select(time_col).where(F.col(time_col).isNotNull()).distinct()
    return polls.select(time_col, F.row_number().over(Window.orderBy(time_col)).alias("poll_no"))


def rank_shift(
    ranks: DataFrame,
    rank_col: str = "rank_tvl_cat",
    segment: str = "category",
    periods: int = 1,
    time_col: str = "ingestion_time",
    polls: DataFrame | None = None,
) -> DataFrame:
    """Places gained since an earlier poll: previous rank minus current rank.

    One row per ``(id, segment, poll)`` with a non-null segment; a protocol
    listed twice counts with its best rank. ``prev_rank`` is NULL when the
    protocol was absent ``periods`` polls back or sat in another segment.
    ``polls`` numbers the polls (default: the polls present in ``ranks``).
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    best = (
        ranks.where(F.col(segment).isNotNull())
        .groupBy("id", segment, time_col)
        .agg(F.min(rank_col).alias(rank_col))
    )
    seq = polls if polls is not None else poll_sequence(ranks, time_col)
    numbered = best.join(seq, time_col)
    # One row per (id, segment, poll): a range frame over the poll numbers picks
    # the row exactly ``periods`` polls back, if there is one, without a join
    # back. Each window group is one protocol's polls in one segment.
    back = Window.partitionBy("id", segment).orderBy("poll_no").rangeBetween(-periods, -periods)
    joined = numbered.withColumn("prev_rank", F.max(rank_col).over(back))
    return joined.select(
        "id",
        segment,
        time_col,
        rank_col,
        "prev_rank",
        (F.col("prev_rank") - F.col(rank_col)).alias("rank_shift"),
    )


def rank_movers(shifts: DataFrame, segment: str = "category", k: int = 3, time_col: str = "ingestion_time") -> DataFrame:
    """The ``k`` largest rises and falls per segment and poll, ties by id.

    Movers are few per group, and the rows were filtered to non-zero shifts
    before the window, so the window sorts only movers.
    """
    moved = shifts.where(F.col("rank_shift").isNotNull() & (F.col("rank_shift") != 0)).withColumn(
        "direction", F.when(F.col("rank_shift") > 0, F.lit("rise")).otherwise(F.lit("fall"))
    )
    w = Window.partitionBy(segment, time_col, "direction").orderBy(
        F.abs(F.col("rank_shift")).desc(), F.col("id").asc()
    )
    ranked = moved.withColumn("position", F.row_number().over(w).cast(T.LongType()))
    return ranked.where(F.col("position") <= k).select(
        segment, time_col, "direction", "position", "id", F.col("rank_shift").cast(T.LongType()).alias("rank_shift")
    )
