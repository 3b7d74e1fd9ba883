"""Global market operators: coin shares, market totals, the DeFi summary, categories and TVL charts.

Market documents are few (a handful per day) and every operator here is a
projection or generator over parsed documents; the only shuffles are the
per-update dedup and the per-day closes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import (
    map_lookup,
    round_half_even,
    safe_ratio,
    text_to_double,
    text_to_long,
    time_of_day,
)
from marketlens.operators.ranking import poll_sequence
from marketlens.sources.documents import (
    first_per_update,
    parse_categories,
    parse_chart,
    parse_defi,
    parse_global,
)


def _stamp(ts: str) -> list[F.Column]:
    return [
        F.col(ts).alias("ingestion_timestamp"),
        F.to_date(ts).alias("ingestion_date"),
        time_of_day(ts).alias("ingestion_time"),
    ]


def counted_global_updates(global_documents: DataFrame) -> DataFrame:
    """Parsed global documents, one per provider update, with ``updated_ts``."""
    docs = first_per_update(parse_global(global_documents))
    return docs.withColumn("updated_ts", F.timestamp_seconds("updated_at"))


def shares_of(updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per coin key of each parsed global document with ``updated_ts``."""
    shares = updates.select(
        *keep, "updated_ts", F.explode("doc.data.market_cap_percentage").alias("coin", "_pct")
    )
    return shares.select(
        *keep, "coin", text_to_double("_pct").alias("market_cap_percentage"), *_stamp("updated_ts")
    )


def totals_of(updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One totals row per parsed global document with ``updated_ts``."""
    return updates.select(
        *keep,
        text_to_long("doc.data.active_cryptocurrencies").alias("active_cryptocurrencies"),
        text_to_long("doc.data.markets").alias("markets"),
        text_to_double(map_lookup("doc.data.total_market_cap", F.lit("usd"))).alias("total_market_cap_usd"),
        *_stamp("updated_ts"),
    )


def market_cap_share(global_documents: DataFrame) -> DataFrame:
    """Each coin's share of total market cap per provider update."""
    return schemas.conform(shares_of(counted_global_updates(global_documents)), schemas.MARKET_CAP_SHARE)


def market_totals(global_documents: DataFrame) -> DataFrame:
    """Active coins, markets and USD market cap per provider update."""
    return schemas.conform(totals_of(counted_global_updates(global_documents)), schemas.MARKET_TOTALS)


def defi_rows(defi_documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed DeFi summaries; numeric text becomes a double rounded to 2 places."""
    docs = parse_defi(defi_documents)
    values = {f: round_half_even(text_to_double(F.col(f"doc.data.{f}")), 2) for f in schemas.DEFI_FIELDS}
    return docs.select(
        *keep,
        *[v.alias(k) for k, v in values.items()],
        F.col("doc.data.top_coin_name").alias("top_coin_name"),
        *_stamp("fetched_at"),
    )


def overall_defi_share(defi_documents: DataFrame) -> DataFrame:
    """DeFi summary per fetch; numeric text becomes a double rounded to 2 places."""
    return schemas.conform(defi_rows(defi_documents), schemas.OVERALL_DEFI_SHARE)


def crypto_category(category_documents: DataFrame) -> DataFrame:
    """Every landed category list element as a typed row stamped with its fetch."""
    return schemas.conform(parse_categories(category_documents), schemas.CRYPTO_CATEGORY)


def latest_document(documents: DataFrame) -> DataFrame:
    """The document with the greatest ``fetched_at`` (ties: greater doc_id), as a scalar subquery."""
    newest = documents.agg(F.max(F.struct("fetched_at", "doc_id")).alias("m")).select("m.doc_id").scalar()
    return documents.where(F.col("doc_id") == newest)


def total_tvl(chart_documents: DataFrame) -> DataFrame:
    """The whole-market TVL series of the latest chart load, which replaces earlier loads."""
    points = parse_chart(latest_document(chart_documents))
    return schemas.conform(points, schemas.TOTAL_TVL)


def newest_chart_points(chart_documents: DataFrame) -> DataFrame:
    """Per chart load, its newest point: ``(doc_id, fetched_at, date, totalLiquidityUSD)``.

    The newest point is the element with the greatest epoch time (ties: the
    larger value); ``date`` is its UTC date.
    """
    points = parse_chart(chart_documents)
    return points.groupBy("doc_id", "fetched_at").agg(
        F.max(F.struct("epoch", "totalLiquidityUSD", "date")).alias("p")
    ).select("doc_id", "fetched_at", "p.date", "p.totalLiquidityUSD")


def total_tvl_latest_append(chart_documents: DataFrame) -> DataFrame:
    """Replay of append-only loads: each load adds its newest point unless that date is stored.

    Over all loads at once this equals: per newest-point date, the value from
    the earliest load (by fetched_at, then doc_id) whose newest point has that date.
    """
    newest = newest_chart_points(chart_documents)
    first = newest.groupBy("date").agg(
        F.min_by("totalLiquidityUSD", F.struct("fetched_at", "doc_id")).alias("totalLiquidityUSD")
    )
    return schemas.conform(first, schemas.TOTAL_TVL)


def total_tvl_changes(series: DataFrame) -> DataFrame:
    """Day-over-day change of the whole-market TVL; a repeated date keeps its larger value.

    The series is one point per day (a few thousand rows in all), so the
    ordered window over it is bounded by the calendar, not by the data.
    """
    daily = series.groupBy("date").agg(F.max("totalLiquidityUSD").alias("totalLiquidityUSD"))
    prev = F.lag("totalLiquidityUSD").over(Window.orderBy("date"))
    change = F.col("totalLiquidityUSD") - prev
    return daily.select(
        "date", "totalLiquidityUSD", change.alias("change"), safe_ratio(change, prev).alias("pct_change")
    )


def defi_dominance_daily(defi_share: DataFrame) -> DataFrame:
    """Daily DeFi dominance (latest non-null value of the day) and its change in points."""
    daily = (
        defi_share.where(F.col("defi_dominance").isNotNull())
        .groupBy("ingestion_date")
        .agg(F.max_by("defi_dominance", "ingestion_timestamp").alias("defi_dominance"))
    )
    prev = F.lag("defi_dominance").over(Window.orderBy("ingestion_date"))
    return daily.select("ingestion_date", "defi_dominance", (F.col("defi_dominance") - prev).alias("change_pp"))


def coin_dominance_daily(shares: DataFrame) -> DataFrame:
    """Each coin's closing market-cap share per UTC day (the day's latest update, even if NULL)."""
    return shares.groupBy("coin", "ingestion_date").agg(
        F.max_by("market_cap_percentage", "ingestion_timestamp").alias("market_cap_percentage")
    )


def coin_dominance_movers(daily: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` coins whose closing share rose most and the ``k`` that fell most.

    ``daily`` is :func:`coin_dominance_daily`. The change is against the coin's
    close on the previous day that has any close (days with no update are
    skipped); a coin without a close there, or with a NULL share on either
    day, has no change and is not a mover. Ties go to the smaller coin id.
    The day numbering runs over distinct days only, and each window group is
    one day's movers in one direction, bounded by the coins a document lists.
    """
    days = poll_sequence(daily, "ingestion_date").withColumnRenamed("poll_no", "_day")
    numbered = daily.join(days, "ingestion_date")
    # One row per coin and day: the coin's previous row is the previous day
    # when the day numbers are adjacent, so a lag replaces a join back.
    by_coin = Window.partitionBy("coin").orderBy("_day")
    adjacent = F.lag("_day").over(by_coin) == F.col("_day") - 1
    moved = (
        numbered.withColumn("prev_percentage", F.when(adjacent, F.lag("market_cap_percentage").over(by_coin)))
        .withColumn("change_pp", F.col("market_cap_percentage") - F.col("prev_percentage"))
        .where(F.col("change_pp").isNotNull() & (F.col("change_pp") != 0))
        .withColumn("direction", F.when(F.col("change_pp") > 0, F.lit("rise")).otherwise(F.lit("fall")))
    )
    w = Window.partitionBy("ingestion_date", "direction").orderBy(F.abs("change_pp").desc(), F.col("coin").asc())
    ranked = moved.withColumn("position", F.row_number().over(w).cast(T.LongType()))
    return ranked.where(F.col("position") <= k).select(
        "ingestion_date", "direction", "position", "coin", "market_cap_percentage", "prev_percentage", "change_pp"
    )


__all__ = [
    "coin_dominance_daily",
    "coin_dominance_movers",
    "counted_global_updates",
    "crypto_category",
    "defi_dominance_daily",
    "latest_document",
    "market_cap_share",
    "market_totals",
    "shares_of",
    "totals_of",
    "defi_rows",
    "newest_chart_points",
    "overall_defi_share",
    "total_tvl",
    "total_tvl_changes",
    "total_tvl_latest_append",
]


def daily_overview(sources: Sequence[tuple[DataFrame, str, dict[str, Column]]]) -> DataFrame:
    """Measures from several sources side by side per UTC date: each one's latest known value of the day.

    A source is a table, its date or time column and its measures by name. A date on
    which any source has a row appears; values aren't carried over from other days. Of
    equally late values the larger counts. The sources are stacked with their measures
    as tags and aligned by one aggregate, whatever their number.
    """
    tagged = []
    for rows, at, measures in sources:
        entries = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])
        tagged.append(rows.where(F.col(at).isNotNull()).select(F.col(at).cast("timestamp").alias("at"), F.inline(entries)))
    stacked = reduce(DataFrame.unionByName, tagged)
    known = F.col("value").isNotNull()
    columns = [
        F.max(F.when(known & (F.col("measure") == name), F.struct("at", "value")))["value"].alias(name)
        for _, _, measures in sources for name in measures
    ]
    return stacked.groupBy(F.to_date("at").alias("date")).agg(*columns)
