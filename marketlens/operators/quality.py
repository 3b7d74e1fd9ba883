"""Data quality checks on landed protocol polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import map_lookup
from marketlens.operators.ranking import poll_sequence
from marketlens.sources.landed import PROTOCOL_VALUE_COLUMNS


def is_json_number(value: Column) -> Column:
    """Whether a variant holds a number; quoted digits are text."""
    return F.coalesce(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))


def poll_quality(snapshots: DataFrame) -> DataFrame:
    """Rows examined and rows failing per poll and check: ``fetched_at, check_name, checked, failed``.

    ``repeated_row`` counts landed rows and those delivered before, ``vanished_id`` the
    preceding poll's ids and those missing now. The other checks look at the poll's
    different rows: ``conflicting_id`` (the id has several), ``no_category``,
    ``no_mcap`` and ``no_tvl`` (missing, NaN or 0), ``no_chains`` and ``unpriced_chain``
    (a listed chain without a number of its own in the TVL breakdown). Every check has
    a row for every poll, also with 0 failures.

    One pass: rows are counted by content, then by id, then by poll.
    """
    rows = snapshots.groupBy(*PROTOCOL_VALUE_COLUMNS).agg(F.count("*").alias("copies"))

    def empty(c: str) -> Column:
        return F.coalesce(F.isnan(c) | (F.col(c) == 0), F.lit(True))

    # The breakdown is parsed once per row, before the chains are looked up in it.
    rows = rows.withColumn("_tvls", F.try_parse_json("chainTvls").try_cast("map<string,variant>"))
    unpriced = F.exists(
        F.coalesce("chains", F.array().cast("array<string>")),
        lambda c: c.isNotNull() & ~is_json_number(map_lookup("_tvls", c)),
    )
    failures = {
        "no_category": F.col("category").isNull(), "no_mcap": empty("mcap"), "no_tvl": empty("tvl"),
        "no_chains": F.coalesce(F.size("chains") <= 0, F.lit(True)), "unpriced_chain": unpriced,
    }
    by_id = rows.groupBy("fetched_at", "id").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("landed"), *[F.count_if(bad).alias(name) for name, bad in failures.items()]
    )
    # An id has one row per poll here.
    following = F.lead("poll_no").over(Window.partitionBy("id").orderBy("poll_no"))
    seen = by_id.join(poll_sequence(snapshots, "fetched_at"), "fetched_at").withColumn(
        "_gone", F.coalesce(following != F.col("poll_no") + 1, F.lit(True))
    )
    per_poll = seen.groupBy("fetched_at").agg(
        F.sum("rows").alias("rows"), F.sum("landed").alias("landed"), F.count("*").alias("ids"), F.count_if("_gone").alias("gone"),
        F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("conflicting_id"), *[F.sum(c).alias(c) for c in failures],
    )
    polls = Window.orderBy("fetched_at")  # one row per poll
    previous = {c: F.coalesce(F.lag(c).over(polls), F.lit(0)) for c in ("ids", "gone")}
    counts = [("repeated_row", F.col("landed"), F.col("landed") - F.col("rows")), ("vanished_id", previous["ids"], previous["gone"])]
    counts += [(c, F.col("rows"), F.col(c)) for c in ("conflicting_id", *failures)]
    checks = F.array(*[
        F.struct(F.lit(name).alias("check_name"), checked.alias("checked"), failed.alias("failed")) for name, checked, failed in counts
    ])
    return per_poll.select("fetched_at", checks.alias("c")).select("fetched_at", F.inline("c"))


def feed_coverage(responses: DataFrame) -> DataFrame:
    """Responses received and failed per feed and UTC day, days without any included.

    ``responses`` has ``table_name, feed, fetched_at, failed``, one row each. A feed's
    days run from its first response to its last; an empty day has 0 responses and no
    ``last_fetched_at``. A response without a time belongs to no day and is left out.
    """
    daily = responses.where("fetched_at IS NOT NULL").groupBy("table_name", "feed", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("responses"), F.count_if("failed").alias("failed"), F.max("fetched_at").alias("last_fetched_at")
    )
    following = F.lead("day").over(Window.partitionBy("table_name", "feed").orderBy("day"))  # one row per day
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    days = daily.withColumn("until", until).select("*", F.explode(F.sequence("day", "until")).alias("date"))
    own = F.col("date") == F.col("day")
    counts = [F.when(own, F.col(c)).otherwise(0).alias(c) for c in ("responses", "failed")]
    return days.select("table_name", "feed", "date", *counts, F.when(own, F.col("last_fetched_at")).alias("last_fetched_at"))
