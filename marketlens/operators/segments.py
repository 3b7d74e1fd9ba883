"""Segment operators: totals per segment and poll, top segments, shares and the master table.

A segment is a category, a native chain or a listed chain. Totals take
distinct protocol tuples first (a replay or an identical copy counts once, a
copy with other values counts again) and then sum; both steps are hash
aggregates that combine map-side, so a dominant segment costs one small
partial row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import json_object_as_text_map, map_lookup, safe_ratio, text_to_double
from marketlens.operators.ranking import RankSpec, add_ranks, poll_sequence


SEGMENT_TYPES = ("category", "native_chain", "chain")


def _sum_or_zero(c: str) -> Column:
    """Sum of the non-null values; 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast(T.DoubleType())


def segment_totals(
    rows: DataFrame,
    segment: str,
    measures: tuple[str, ...],
    time_col: str = "ingestion_time",
    identity: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Dedup ``(segment, identity, measures, time)`` tuples, then sum measures per segment and poll.

    NULL segments are dropped. Segment names compare as exact strings.
    """
    distinct = rows.where(F.col(segment).isNotNull()).select(segment, *identity, *measures, time_col).distinct()
    return distinct.groupBy(segment, time_col).agg(*[_sum_or_zero(m).alias(m) for m in measures])


def native_chain_agg(cleaned: DataFrame) -> DataFrame:
    return schemas.conform(segment_totals(cleaned, "native_chain", ("mcap", "native_tvl")), schemas.NATIVE_CHAIN_AGG)


def category_agg(cleaned: DataFrame) -> DataFrame:
    return schemas.conform(segment_totals(cleaned, "category", ("mcap", "native_tvl")), schemas.CATEGORY_AGG)


def chain_specific_agg(chain_rows: DataFrame) -> DataFrame:
    """Total TVL per listed chain and poll; a listed but never priced chain totals 0."""
    return schemas.conform(
        segment_totals(chain_rows, "chains", ("tvl_chain_specific",)), schemas.CHAIN_SPECIFIC_AGG
    )


def chain_mcap(polls: DataFrame) -> DataFrame:
    """Market cap per listed chain and poll: each protocol's full mcap counts on every chain it lists.

    A chain listed twice by one protocol counts once; an empty list adds
    nothing. Chains therefore do not add up to the market total.
    """
    listed = polls.select(
        "id", F.when(~F.isnan("mcap"), F.col("mcap")).alias("mcap"), "fetched_at",
        F.explode("chains").alias("chains"),
    )
    totals = segment_totals(listed, "chains", ("mcap",), time_col="fetched_at")
    return totals.select("chains", F.col("fetched_at").alias("ingestion_time"), "mcap")


def all_segment_totals(cleaned: DataFrame) -> DataFrame:
    """TVL and market cap of every category, native chain and listed chain per poll, in one pass.

    Output: ``segment_type, segment, ingestion_time, tvl, mcap``, with the same
    totals as :func:`category_agg`, :func:`native_chain_agg`,
    :func:`chain_specific_agg` and :func:`chain_mcap`. A protocol's TVL and market
    cap on a listed chain are told apart and counted once each, as those do.
    Replayed rows don't matter.
    """
    rows = cleaned.select(
        "id", "category", "native_chain", "native_tvl", "mcap", "ingestion_time", "chains",
        json_object_as_text_map("chainTvls").alias("_tvls"),
    )

    def entry(kind: str, segment: Column, tvl: Column, mcap: Column) -> Column:
        return F.struct(F.lit(kind).alias("segment_type"), segment.alias("segment"), tvl.alias("tvl"), mcap.alias("mcap"))

    none = F.lit(None).cast("double")
    own = [entry(c, F.col(c), F.col("native_tvl"), F.col("mcap")) for c in ("category", "native_chain")]
    listed = F.flatten(F.transform(F.coalesce("chains", F.array().cast("array<string>")), lambda c: F.array(
        entry("chain", c, text_to_double(map_lookup("_tvls", c)), none), entry("chain", c, none, F.col("mcap")),
    )))
    entries = rows.select("id", "ingestion_time", F.explode(F.concat(F.array(*own), listed)).alias("e"))
    distinct = entries.where("e.segment IS NOT NULL").select("e.segment_type", "e.segment", "ingestion_time", "id", "e.tvl", "e.mcap").distinct()
    return distinct.groupBy("segment_type", "segment", "ingestion_time").agg(
        _sum_or_zero("tvl").alias("tvl"), _sum_or_zero("mcap").alias("mcap")
    )


def segment_avg_ratio(cleaned: DataFrame) -> DataFrame:
    """Mean protocol valuation ratio per category and per native chain and poll.

    A mean of protocol ratios over distinct ``(segment, id, ratio)`` tuples,
    not a ratio of sums; ``protocols`` counts the ratios averaged.
    """
    parts = []
    for seg in ("category", "native_chain"):
        distinct = (
            cleaned.where(F.col(seg).isNotNull())
            .select(F.col(seg).alias("segment"), "id", "mcap_nativetvl", "ingestion_time")
            .distinct()
        )
        parts.append(
            distinct.groupBy("segment", "ingestion_time").agg(
                F.avg("mcap_nativetvl").alias("avg_mcap_nativetvl"),
                F.count("mcap_nativetvl").alias("protocols"),
            ).select(F.lit(seg).alias("segment_type"), "segment", "ingestion_time", "avg_mcap_nativetvl", "protocols")
        )
    return parts[0].unionByName(parts[1])


def segment_tvl_share(totals: DataFrame, segment: str) -> DataFrame:
    """Each segment's share of its poll's total TVL; NULL when the poll's total is 0.

    ``totals`` has one row per segment and poll (a segment total), so the
    per-poll sum and its join stay as small as the list of segments.
    """
    poll_total = totals.groupBy("ingestion_time").agg(F.sum("native_tvl").alias("_total"))
    return totals.join(poll_total, "ingestion_time").select(
        segment, "ingestion_time", "native_tvl", safe_ratio("native_tvl", "_total").alias("tvl_share")
    )


def category_tvl_share(category_totals: DataFrame) -> DataFrame:
    """Each category's share of its poll's total TVL; NULL when the poll's total is 0."""
    return segment_tvl_share(category_totals, "category")


def native_chain_tvl_share(chain_totals: DataFrame) -> DataFrame:
    """Each native chain's share of its poll's total protocol TVL; NULL when the total is 0."""
    return segment_tvl_share(chain_totals, "native_chain")


def segment_rank_history(totals: DataFrame, polls: DataFrame, segment: str = "category",
                         metric: str = "native_tvl", time_col: str = "ingestion_time") -> DataFrame:
    """A segment's dense rank among its poll's segments by a total, and its move since the previous poll.

    ``totals`` has one row per segment and poll, so each window group is one
    poll's segments, bounded by the number of segments rather than by the
    protocols in them. ``polls`` lists every poll time (repeats allowed) and
    fixes which poll is the previous one; ``prev_rank`` is NULL when the
    segment had no total there. ``rank_shift`` is places gained.
    """
    w = Window.partitionBy(time_col).orderBy(F.col(metric).desc_nulls_last())
    ranked = totals.select(segment, time_col, metric, F.dense_rank().over(w).cast(T.LongType()).alias("rank"))
    numbered = ranked.join(poll_sequence(polls, time_col), time_col)
    # One row per segment and poll, so the segment's previous row is its previous
    # poll when the poll numbers are adjacent; a lag needs no join back.
    by_segment = Window.partitionBy(segment).orderBy("poll_no")
    adjacent = F.lag("poll_no").over(by_segment) == F.col("poll_no") - 1
    prev_rank = F.when(adjacent, F.lag("rank").over(by_segment))
    return numbered.withColumn("prev_rank", prev_rank).select(
        segment, time_col, metric, "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_shift")
    )


def top_segments(totals: DataFrame, segment: str = "category", metric: str = "native_tvl", n: int = 10,
                 ascending: bool = False, time_col: str = "ingestion_time") -> DataFrame:
    """The ``n`` leading segments per poll by a segment total, ties by segment name.

    The input has one row per segment and poll, so each window group is one
    poll's segments: small and bounded by the number of segments.
    """
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    w = Window.partitionBy(time_col).orderBy(order, F.col(segment).asc())
    ranked = totals.withColumn("position", F.row_number().over(w).cast(T.LongType()))
    return ranked.where(F.col("position") <= n).select(time_col, "position", segment, metric)


@dataclass(frozen=True)
class SegmentView:
    """One way to look at a poll: segments of a type in the order of a total, and how their members rank.

    ``rank_by`` is the member value that ranks the protocols of a segment, largest
    first: ``"tvl"`` (on a listed chain, the TVL there) or ``"mcap"``.
    """

    segment_type: str
    metric: str = "tvl"
    largest_first: bool = True
    rank_by: str = "tvl"

    def __post_init__(self) -> None:
        if self.segment_type not in SEGMENT_TYPES or {self.metric, self.rank_by} - {"tvl", "mcap"}:
            raise ValueError(f"no such view: {self}")


def top_segment_members(cleaned: DataFrame, views: Sequence[SegmentView], n: int = 10, leader_rank: int = 3) -> DataFrame:
    """All protocols of the first ``n`` segments of each poll, for each of ``views``.

    ``position`` numbers a view's segments, ties by name. ``rank`` is a protocol's
    dense rank within its segment, NULL without a value; ``leader`` marks ranks up to
    ``leader_rank``, so ties can give more leaders. A protocol listed with several
    values keeps a row for each.

    Segments are chosen from their totals first, and only their members are ranked.
    Per poll there are at most ``n`` of them for each view.
    """
    wanted = cleaned.sparkSession.createDataFrame(
        [(v.segment_type, v.metric, v.largest_first, v.rank_by) for v in views],
        "segment_type string, metric string, largest_first boolean, rank_by string",
    )
    # A handful of views: known to be small.
    chosen = all_segment_totals(cleaned).join(F.broadcast(wanted), "segment_type")
    total = F.when(F.col("metric") == "tvl", F.col("tvl")).otherwise(F.col("mcap"))
    order = Window.partitionBy("ingestion_time", "segment_type", "metric", "largest_first", "rank_by").orderBy(
        F.when(F.col("largest_first"), -total).otherwise(total), "segment"
    )
    chosen = chosen.withColumn("position", F.row_number().over(order).cast(T.LongType())).where(F.col("position") <= n)
    chosen = chosen.drop("tvl", "mcap")

    members = segment_members(cleaned).join(
        chosen.select("segment_type", "segment", "ingestion_time").distinct(), ["segment_type", "segment", "ingestion_time"], "left_semi"
    )
    partition = ("ingestion_time", "segment_type", "segment")
    ranked = add_ranks(members, [RankSpec("rank_tvl", partition, "value_tvl"), RankSpec("rank_mcap", partition, "mcap")])
    rank = F.when(F.col("rank_by") == "tvl", F.col("rank_tvl")).otherwise(F.col("rank_mcap"))
    return ranked.join(chosen, list(partition)).select(
        "ingestion_time", "segment_type", "metric", F.when(F.col("largest_first"), "top").otherwise("bottom").alias("direction"),
        "position", "segment", "id", "name", "symbol", "native_tvl", "mcap", rank.alias("rank"),
        F.coalesce(rank <= leader_rank, F.lit(False)).alias("leader"),
    ).distinct()


def segment_members(cleaned: DataFrame) -> DataFrame:
    """Every protocol row once for its category, its native chain and each listed chain.

    ``value_tvl`` is the TVL that counts in the segment: on a listed chain the TVL
    there, else the protocol's own.
    """
    rows = cleaned.select(
        "ingestion_time", "id", "name", "symbol", "native_tvl", "mcap", "category", "native_chain", "chains",
        json_object_as_text_map("chainTvls").alias("_tvls"),
    )

    def member(kind: str, segment: Column, tvl: Column) -> Column:
        return F.struct(F.lit(kind).alias("segment_type"), segment.alias("segment"), tvl.alias("value_tvl"))

    own = [member(c, F.col(c), F.col("native_tvl")) for c in ("category", "native_chain")]
    listed = F.transform(
        F.coalesce("chains", F.array().cast("array<string>")),
        lambda c: member("chain", c, text_to_double(map_lookup("_tvls", c))),
    )
    placed = rows.select(
        "ingestion_time", "id", "name", "symbol", "native_tvl", "mcap", F.explode(F.concat(F.array(*own), listed)).alias("m")
    )
    return placed.where("m.segment IS NOT NULL").select("*", "m.*").drop("m")


def segment_performance(totals: DataFrame, polls: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Each segment's totals per poll, and their change since the poll ``days`` days earlier.

    ``totals`` comes from :func:`all_segment_totals`, ``polls`` lists every poll time
    as ``ingestion_time``. ``base_time`` is the latest poll at or before that moment,
    and NULL if there was none yet. A segment missing in that poll has no change: no
    older poll stands in. A change from 0 is NULL.
    """
    based = totals.join(polls_before(polls, days), "ingestion_time")
    # The other side of the join reuses the exchange that the totals are summed from.
    base = totals.select(
        "segment_type", "segment", F.col("ingestion_time").alias("base_time"), F.col("tvl").alias("prev_tvl"), F.col("mcap").alias("prev_mcap")
    )
    compared = based.join(base, ["segment_type", "segment", "base_time"], "left")
    return compared.select(
        "segment_type", "segment", "ingestion_time", "days", "tvl", "mcap", "base_time", "prev_tvl", "prev_mcap",
        (safe_ratio("tvl", "prev_tvl") - 1).alias("tvl_change"), (safe_ratio("mcap", "prev_mcap") - 1).alias("mcap_change"),
    )


def category_flow_breakdown(cleaned: DataFrame) -> DataFrame:
    """TVL that moved into and out of each category since the preceding poll, by what the protocols did.

    ``entered`` and ``departed`` hold the values of protocols that weren't in the
    category before or no longer are, ``grown`` and ``shrunk`` the changes of those in
    both polls; the four add up to the change of the category's total. A protocol's
    value is its largest TVL among its rows there, 0 if all are NULL. One row per poll
    after the first and category present in it or in the preceding one. Rows without id
    or category are left out.

    As in :func:`protocol_tvl_flows`, each value also stands as the previous one of the
    next poll, so no join pairs the polls.
    """
    seq = poll_sequence(cleaned)
    value = cleaned.where("id IS NOT NULL AND category IS NOT NULL").groupBy("category", "id", "ingestion_time").agg(
        F.coalesce(F.max("native_tvl"), F.lit(0.0)).alias("v")
    ).join(seq, "ingestion_time")
    sides = value.select("category", "id", F.explode(F.array(
        F.struct("poll_no", F.col("v").alias("cur"), F.lit(None).cast("double").alias("prev")),
        F.struct((F.col("poll_no") + 1).alias("poll_no"), F.lit(None).cast("double").alias("cur"), F.col("v").alias("prev")),
    )).alias("s")).select("category", "id", "s.*")
    paired = sides.groupBy("category", "poll_no", "id").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    change = F.col("cur") - F.col("prev")
    parts = {
        "entered": F.when(F.col("prev").isNull(), F.col("cur")),
        "departed": F.when(F.col("cur").isNull(), 0 - F.col("prev")),
        "grown": F.when(change > 0, change),
        "shrunk": F.when(change < 0, change),
    }
    flows = paired.groupBy("category", "poll_no").agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(k) for k, v in parts.items()])
    return flows.where("poll_no > 1").join(seq, "poll_no").select("category", "ingestion_time", *parts)


def polls_before(polls: DataFrame, days: Sequence[int]) -> DataFrame:
    """For each poll and number of days, the latest poll at or before that many times 24 hours earlier.

    Output: ``ingestion_time, days, base_time``. The window runs over the distinct
    poll times only, one row per poll.
    """
    times = polls.select("ingestion_time").distinct().withColumn("_us", F.unix_micros("ingestion_time"))
    earlier = [
        F.struct(
            F.lit(d).cast("int").alias("days"),
            F.max("ingestion_time").over(
                Window.orderBy("_us").rangeBetween(Window.unboundedPreceding, -d * 86_400_000_000)
            ).alias("base_time"),
        )
        for d in days
    ]
    return times.select("ingestion_time", F.array(*earlier).alias("_bases")).select("ingestion_time", F.inline("_bases"))


TOP_PROTOCOL_COLUMNS = (
    "id", "name", "symbol", "native_chain", "audits", "audit_note", "gecko_id", "cmcId",
    "mcap", "native_tvl", "mcap_nativetvl", "category", "ingestion_time", "rank_tvl_cat",
)


def top_protocols_in_top_segments(ranks: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """Protocols ranked ``k`` or better inside each poll's top segments, distinct rows.

    ``top`` holds at most ``n`` segments per poll; the semi join keeps only
    the matching protocol rows.
    """
    leaders = ranks.where(F.col("rank_tvl_cat") <= k)
    kept = leaders.join(top.select("category", "ingestion_time"), ["category", "ingestion_time"], "left_semi")
    return kept.select(*TOP_PROTOCOL_COLUMNS).distinct()


def master_table(ranked_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Protocol-by-chain rows with protocol ranks, chain TVL and rank, and segment totals.

    ``ranked_rows`` are the exploded chain rows of ranked protocols, so each
    carries the protocol ranks of its own input row without a join back.
    ``totals`` comes from :func:`all_segment_totals`, one row per segment and poll;
    a NULL or unmatched segment has NULL totals.
    """
    out = ranked_rows.withColumnsRenamed({"chains": "chain", "rank": "rank_tvl_chain_specific"})
    for kind, name in (("category", "category_agg"), ("native_chain", "native_chain_agg"), ("chain", "chain_specific_agg")):
        own = totals.where(F.col("segment_type") == kind).select(
            F.col("segment").alias(kind), "ingestion_time", F.col("mcap").alias(f"{name}_mcap"), F.col("tvl").alias(f"{name}_tvl")
        )
        out = out.join(own, [kind, "ingestion_time"], "left")
    cols = [f.name for f in schemas.PROTOCOL_DATA.fields] + [
        "chain", "tvl_chain_specific", "rank_tvl_chain_specific", "category_agg_mcap", "category_agg_tvl",
        "native_chain_agg_mcap", "native_chain_agg_tvl", "chain_specific_agg_tvl", "chain_specific_agg_mcap",
    ]
    return out.select(*cols)


def protocol_tvl_flows(cleaned: DataFrame) -> DataFrame:
    """TVL change per protocol between consecutive polls.

    A protocol's value in a poll is its largest TVL there. Each poll's values
    are paired with the preceding poll's by unioning a copy shifted one poll
    forward and aggregating per ``(id, poll)``; there is no full outer join.
    """
    seq = poll_sequence(cleaned)
    value = (
        cleaned.groupBy("id", "ingestion_time").agg(F.max("native_tvl").alias("v"))
        .join(seq, "ingestion_time")
    )
    cur = value.select("id", "poll_no", F.col("v").alias("cur"), F.lit(None).cast("double").alias("prev"))
    nxt = value.select("id", (F.col("poll_no") + 1).alias("poll_no"), F.lit(None).cast("double").alias("cur"),
                       F.col("v").alias("prev"))
    paired = cur.unionByName(nxt).groupBy("id", "poll_no").agg(
        F.max("cur").alias("native_tvl"), F.max("prev").alias("prev_native_tvl"),
    )
    times = seq.select("poll_no", "ingestion_time")
    prev_times = seq.select((F.col("poll_no") + 1).alias("poll_no"), F.col("ingestion_time").alias("prev_ingestion_time"))
    out = paired.join(times, "poll_no").join(prev_times, "poll_no")
    return out.select(
        "id", "ingestion_time", "prev_ingestion_time", "native_tvl", "prev_native_tvl",
        (F.col("native_tvl") - F.col("prev_native_tvl")).alias("tvl_change"),
    )
