"""Protocol TVL history operators: merged history, enrichment and failed requests.

History responses arrive per slug, sometimes more than once; a later response
overrides earlier values for the same time. Merging is a keyed aggregate of
``(fetched_at, value)`` structs, so it combines map-side and is the same
whether the responses come in one batch or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import safe_ratio, text_to_double, text_to_long
from marketlens.sinks.merge import KeyedStore
from marketlens.sources.documents import is_valid_object, parse_tvl_history

HISTORY_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("totalLiquidityUSD", T.DoubleType()),
])


def history_store(spark, path: str) -> KeyedStore:
    """The merged TVL history: one row per (slug, ts); the latest response, then the larger value, wins."""
    return KeyedStore(
        spark, path, keys=("slug", "ts"), order=("fetched_at", "totalLiquidityUSD"), values=(),
        schema=HISTORY_SCHEMA,
    )


def latest_history_arrays(documents: DataFrame) -> DataFrame:
    """Per slug, the date and TVL arrays of its latest parsed response (ties: larger doc_id)."""
    parsed = parse_tvl_history(documents).where("has_tvl")
    latest = parsed.groupBy("slug").agg(
        F.max_by(F.col("doc.tvl"), F.struct("fetched_at", "doc_id")).alias("_tvl")
    )
    return latest.select(
        "slug",
        F.transform("_tvl", lambda p: text_to_long(p["date"])).alias("date_history"),
        F.transform("_tvl", lambda p: text_to_double(p["totalLiquidityUSD"])).alias("tvl_history"),
    )


def enrich_with_history(protocols: DataFrame, documents: DataFrame) -> DataFrame:
    """Protocol rows with their full TVL history arrays; NULL arrays when no response parsed."""
    base = protocols.select(
        text_to_long("id").alias("id"), "name", "slug", "tvl", "mcap",
        safe_ratio("mcap", "tvl").alias("mcap_tvl"),
    )
    out = base.join(latest_history_arrays(documents), "slug", "left")
    return out.select(
        "id", "name", "slug", "tvl", "mcap", "mcap_tvl",
        F.col("date_history").cast(T.ArrayType(T.LongType())),
        F.col("tvl_history").cast(T.ArrayType(T.DoubleType())),
    )


def tvl_reconciliation(cleaned: DataFrame, points: DataFrame) -> DataFrame:
    """Polled TVL beside the provider's own history, per slug and UTC day with a poll.

    ``points`` are history points as scanned, repeated requests included. The poll side
    takes the day's earliest poll that lists the slug, and of several rows there the
    largest TVL. The history side takes the slug's earliest point of the day, from the
    latest response. A side without a row is NULL and marked by ``in_poll`` or
    ``in_history``, so gaps stay apart from missing values. NULL slugs are left out.

    Each side is one aggregate by slug and day, so the join needs no further exchange.
    """
    def largest_first(value: str) -> list:
        return [F.col(value).isNull().alias("unknown"), (-F.col(value)).alias("least")]

    date = F.to_date("ingestion_time").alias("date")
    polled = cleaned.where("slug IS NOT NULL").groupBy("slug", date).agg(
        F.min(F.struct("ingestion_time", *largest_first("native_tvl"))).alias("p")
    )
    latest = (-F.unix_micros("fetched_at")).alias("latest")
    known = points.where("slug IS NOT NULL").groupBy("slug", F.to_date("ts").alias("date")).agg(
        F.min(F.struct("ts", latest, *largest_first("totalLiquidityUSD"))).alias("h")
    )
    polled_days = cleaned.select(date).distinct()
    known = known.join(polled_days, "date", "left_semi")
    both = polled.join(known, ["slug", "date"], "full").select(
        "slug", "date", F.col("p").isNotNull().alias("in_poll"), F.col("h").isNotNull().alias("in_history"),
        (0 - F.col("p.least")).alias("polled_tvl"), (0 - F.col("h.least")).alias("history_tvl"),
    )
    return both.withColumn("gap", safe_ratio("polled_tvl", "history_tvl") - 1)


def tvl_drawdowns(points: DataFrame) -> DataFrame:
    """The deepest fall of each slug's TVL from an earlier peak, and when it was made good.

    ``points`` are history points as scanned; of repeated requests the latest counts.
    A fall is measured from the largest value so far, which has to be above 0. Of equal
    falls the earliest is told. ``recovered_ts`` is NULL while the peak isn't reached
    again, and for a slug that never fell.
    """
    latest = F.max(F.struct("fetched_at", "totalLiquidityUSD"))["totalLiquidityUSD"]
    known = points.groupBy("slug", "ts").agg(latest.alias("tvl")).where("tvl IS NOT NULL")
    so_far = Window.partitionBy("slug").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct("tvl", (-F.unix_micros("ts")).alias("age"))).over(so_far)
    known = known.withColumn("peak", peak)
    fall = F.when(F.col("peak.tvl") > 0, F.struct((F.col("tvl") / F.col("peak.tvl") - 1).alias("drawdown"), "ts", "tvl", "peak"))
    known = known.withColumn("trough", F.min(fall).over(Window.partitionBy("slug")))
    regained = (F.col("trough.drawdown") < 0) & (F.col("ts") > F.col("trough.ts")) & (F.col("tvl") >= F.col("trough.peak.tvl"))
    per_slug = known.where("trough IS NOT NULL").groupBy("slug").agg(
        F.first("trough").alias("t"), F.min(F.when(regained, F.col("ts"))).alias("recovered_ts")
    )
    return per_slug.select(
        "slug", F.timestamp_micros(-F.col("t.peak.age")).alias("peak_ts"), F.col("t.peak.tvl").alias("peak_tvl"),
        F.col("t.ts").alias("trough_ts"), F.col("t.tvl").alias("trough_tvl"), "t.drawdown", "recovered_ts",
    )


def snapshot_changes(before: DataFrame, after: DataFrame, time_col: str = "ingestion_time") -> DataFrame:
    """How two versions of a table differ per snapshot: ``rows_before, rows_after, added, removed``.

    Rows compare whole, NULL equal to NULL, and repeats count: two equal rows before
    and three after are one added. A changed row is one removed and one added. Both
    versions need the same columns. Equal rows are counted before they are shuffled.
    """
    sides = [rows.select("*", F.lit(b).alias("_before"), F.lit(1 - b).alias("_after")) for rows, b in ((before, 1), (after, 0))]
    counted = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("_before").alias("_b"), F.sum("_after").alias("_a"))
    return counted.groupBy(time_col).agg(
        F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"),
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("removed"),
    )


def unresolved_slugs(documents: DataFrame) -> DataFrame:
    """Slugs none of whose responses parsed with a ``tvl`` array, with the latest response's reason.

    The reason is the latest response's ``message``, or ``unparsable`` when it
    is not valid JSON or carries no message.
    """
    parsed = parse_tvl_history(documents)
    reason = F.when(is_valid_object() & F.col("doc.message").isNotNull(), F.col("doc.message")).otherwise(
        F.lit("unparsable")
    )
    per_slug = parsed.groupBy("slug").agg(
        F.max(F.col("has_tvl").cast("int")).alias("_ok"),
        F.max_by(reason, F.struct("fetched_at", "doc_id")).alias("reason"),
    )
    return per_slug.where(F.col("_ok") == 0).select(
        F.lit("tvl_documents").alias("source"), F.col("slug").alias("request_key"), "reason"
    )


def unresolved_coins(points: DataFrame) -> DataFrame:
    """Coins whose every price request failed, with the error of the latest failure.

    Ties on time take the smaller error text. One aggregate per coin: the
    failure count and the latest error are both combined map-side.
    """
    failed = F.col("error").isNotNull()
    latest_error = F.min(F.when(failed, F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("error").alias("e"))))
    per_coin = points.groupBy("coin_id").agg(
        F.count_if(~failed).alias("_ok"), F.count_if(failed).alias("_bad"), latest_error.alias("_r")
    )
    return per_coin.where((F.col("_ok") == 0) & (F.col("_bad") > 0)).select(
        F.lit("price_points").alias("source"), F.col("coin_id").alias("request_key"), F.col("_r.e").alias("reason")
    )


def failed_fetches(points: DataFrame, documents: DataFrame) -> DataFrame:
    """Requests that never succeeded: coins with no price points and slugs with no usable history."""
    return unresolved_coins(points).unionByName(unresolved_slugs(documents))
