"""How long protocols stay listed as they are, and what their tokens are worth against their TVL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_ratio
from marketlens.operators.ranking import poll_sequence


def nulls_last(column: str) -> list[Column]:
    return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]


def listing_history(cleaned: DataFrame) -> DataFrame:
    """Periods in which a protocol was listed under one category and native chain, poll after poll.

    ``valid_to`` is the first poll after the period, NULL if it lasts. ``ended`` tells
    whether that poll lists the protocol elsewhere (``changed``) or not at all
    (``vanished``). If a poll lists an id twice, the row with the larger TVL counts,
    then the smaller texts. Rows without an id only tell that there was a poll.
    """
    polls = poll_sequence(cleaned)
    first = F.struct(
        F.col("native_tvl").isNull().alias("no_tvl"), (-F.col("native_tvl")).alias("least"), *nulls_last("category"), *nulls_last("native_chain")
    )
    states = cleaned.where("id IS NOT NULL").groupBy("id", "ingestion_time").agg(F.min(first).alias("s"))
    states = states.join(polls, "ingestion_time").select("id", "ingestion_time", "poll_no", F.struct("s.category", "s.native_chain").alias("state"))
    by_time = Window.partitionBy("id").orderBy("poll_no")
    before = F.lag(F.struct("poll_no", "state")).over(by_time)
    goes_on = (before["poll_no"] == F.col("poll_no") - 1) & before["state"].eqNullSafe(F.col("state"))
    marked = states.select("*", F.lead("poll_no").over(by_time).alias("following"), (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("starts"))
    periods = marked.withColumn("period", F.sum("starts").over(by_time)).groupBy("id", "period").agg(
        F.min("ingestion_time").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("polls"),
        F.max(F.struct("poll_no", "following")).alias("last"),
    )
    after = polls.select((F.col("poll_no") - 1).alias("last_no"), F.col("ingestion_time").alias("valid_to"))
    ended = F.when(F.col("last.following") == F.col("last.poll_no") + 1, "changed").otherwise("vanished")
    return periods.join(after, F.col("last.poll_no") == F.col("last_no"), "left").select(
        "id", "valid_from", "valid_to", "state.category", "state.native_chain", "polls",
        F.when(F.col("valid_to").isNotNull(), ended).alias("ended"),
    )


def token_valuation(cleaned: DataFrame) -> DataFrame:
    """A token's market cap against the TVL of all protocols that share it, per poll.

    All of them quote the same token, so its market cap counts once (the largest
    quoted). A protocol listed twice counts with its larger TVL.
    """
    known = cleaned.where("id IS NOT NULL AND gecko_id IS NOT NULL")
    protocols = known.groupBy("gecko_id", "ingestion_time", "id").agg(F.max("native_tvl").alias("tvl"), F.max("mcap").alias("mcap"))
    tokens = protocols.groupBy("gecko_id", "ingestion_time").agg(
        F.count("*").alias("protocols"), F.sum("tvl").alias("tvl"), F.max("mcap").alias("mcap")
    )
    return tokens.withColumn("mcap_tvl", safe_ratio("mcap", "tvl"))


def price_to_sales(cleaned: DataFrame, closes: DataFrame, take_rate: float = 0.003) -> DataFrame:
    """A token's fully diluted value against a year of revenue, per poll.

    Revenue is ``take_rate`` of the trading volume. The mean daily volume of the 365
    days before the poll's date stands for the whole year, so a shorter history is
    scaled up. ``volume_days`` tells how many of them have a volume.

    Polls and daily volumes share one window per coin, with a row for each day and poll.
    """
    polls = cleaned.where("gecko_id IS NOT NULL").groupBy("gecko_id", "ingestion_time").agg(F.max("fdv").alias("fdv"))
    polls = polls.select("*", F.to_date("ingestion_time").alias("date"), F.lit(None).cast("double").alias("volume"), F.lit(True).alias("is_poll"))
    volume = F.nanvl("total_volume", F.lit(None).cast("double")).alias("volume")
    days = closes.select(F.col("coin_id").alias("gecko_id"), "date", volume, F.lit(False).alias("is_poll"))
    year = Window.partitionBy("gecko_id").orderBy(F.unix_date("date")).rangeBetween(-365, -1)
    both = polls.unionByName(days, allowMissingColumns=True).select(
        "*", F.count("volume").over(year).alias("volume_days"), (F.avg("volume").over(year) * 365 * take_rate).alias("revenue_12m")
    )
    return both.where("is_poll").select(
        "gecko_id", "ingestion_time", "fdv", "volume_days", "revenue_12m", safe_ratio("fdv", "revenue_12m").alias("price_to_sales")
    )
