"""Parsing of landed JSON responses into typed rows.

Each landed response is one row holding its raw ``payload`` text. Parsing is a
narrow projection (``from_json`` with a declared schema, then generators such
as ``inline``), so it runs inside the scan stage with no shuffle. A payload
that does not parse yields NULL and is routed to validation instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import (
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    text_to_double,
    text_to_long,
)


def is_valid_json(payload: str = "payload") -> Column:
    """The payload is one well-formed JSON value with nothing after it; NULL counts as invalid.

    The JSON functions stop reading at the end of the first value. As an array's
    only element, the payload has to be complete.
    """
    wrapped = F.concat(F.lit("["), F.col(payload), F.lit("]"))
    return F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))


def is_valid_object(payload: str = "payload") -> Column:
    """The payload is a well-formed JSON object."""
    return is_valid_json(payload) & F.json_object_keys(payload).isNotNull()


def is_valid_array(payload: str = "payload") -> Column:
    """The payload is a well-formed JSON array."""
    return is_valid_json(payload) & F.json_array_length(payload).isNotNull()


def _json_kind(path_text: Column) -> Column:
    """'object', 'array' or NULL for the JSON text a ``get_json_object`` returned."""
    return (
        F.when(path_text.startswith("{"), F.lit("object"))
        .when(path_text.startswith("["), F.lit("array"))
    )


# ------------------------------------------------------------- protocol history

def parse_tvl_history(documents: DataFrame) -> DataFrame:
    """Per-slug history responses with a parsed ``tvl`` array, or none.

    Adds ``doc`` (the parsed struct) and ``has_tvl``: the payload is valid JSON
    holding a ``tvl`` array.
    """
    doc = F.from_json("payload", schemas.TVL_HISTORY_PAYLOAD)
    return (
        documents.withColumn("doc", doc)
        .withColumn(
            "has_tvl",
            is_valid_object() & (_json_kind(F.get_json_object("payload", "$.tvl")) == "array")
            & F.col("doc.tvl").isNotNull(),
        )
    )


def scan_protocol_history(documents: DataFrame) -> DataFrame:
    """Long TVL series: one row per element of each parsed ``tvl`` array.

    Repeated requests are kept; elements without a usable date are dropped;
    error bodies and invalid JSON give no rows.
    """
    parsed = parse_tvl_history(documents).where("has_tvl")
    points = parsed.select(
        "slug", "fetched_at", F.inline(F.col("doc.tvl"))
    )
    return points.select(
        "slug",
        "fetched_at",
        epoch_seconds_to_timestamp("date").alias("ts"),
        text_to_double("totalLiquidityUSD").alias("totalLiquidityUSD"),
    ).where(F.col("ts").isNotNull())


# ------------------------------------------------------------- price charts

def usable_price_points(points: DataFrame, currency: str | None = "usd") -> DataFrame:
    """Successful price points (no error, a time and a price) in one quote currency."""
    cond = F.col("error").isNull() & F.col("ts_ms").isNotNull() & F.col("price").isNotNull()
    if currency is not None:
        cond = cond & (F.col("vs_currency") == currency)
    return points.where(cond)


def scan_price_chart(points: DataFrame, currency: str = "usd") -> DataFrame:
    """Price chart responses as a long ``(coin_id, ts, price, fetched_at)`` series."""
    rows = points.where(
        (F.col("vs_currency") == currency) & F.col("error").isNull() & F.col("ts_ms").isNotNull()
    )
    return rows.select(
        "coin_id", epoch_millis_to_timestamp("ts_ms").alias("ts"), "price", "fetched_at"
    )


# ------------------------------------------------------------- market documents

def parse_global(documents: DataFrame) -> DataFrame:
    """Global market documents with ``data`` parsed and ``updated_at`` as epoch seconds.

    Documents that do not parse or carry no numeric ``updated_at`` are dropped.
    """
    parsed = documents.withColumn("doc", F.from_json("payload", schemas.GLOBAL_PAYLOAD))
    return (
        parsed.withColumn("updated_at", text_to_long("doc.data.updated_at"))
        .where(is_valid_object() & F.col("updated_at").isNotNull())
    )


def first_per_update(global_docs: DataFrame) -> DataFrame:
    """Keep one document per provider update: the earliest fetched (ties: smaller doc_id).

    A provider repeats an unchanged body; the repeat carries the same
    ``updated_at`` and adds nothing. ``min_by`` is a plain aggregate, so it
    combines map-side and never gathers a group in one place.
    """
    cols = [c for c in global_docs.columns if c != "updated_at"]
    first = global_docs.groupBy("updated_at").agg(
        F.min_by(F.struct(*cols), F.struct("fetched_at", "doc_id")).alias("d")
    )
    return first.select("d.*", "updated_at")


def parse_defi(documents: DataFrame) -> DataFrame:
    """DeFi summary documents that parse as an object with a ``data`` object."""
    parsed = documents.withColumn("doc", F.from_json("payload", schemas.DEFI_PAYLOAD))
    return parsed.where(
        is_valid_object() & (_json_kind(F.get_json_object("payload", "$.data")) == "object")
    )


def parse_categories(documents: DataFrame) -> DataFrame:
    """Category list responses: one row per element of ``data``, repeats kept."""
    parsed = documents.withColumn("doc", F.from_json("payload", schemas.CATEGORIES_PAYLOAD))
    ok = parsed.where(
        is_valid_object() & (_json_kind(F.get_json_object("payload", "$.data")) == "array")
    )
    items = ok.select("doc_id", "fetched_at", F.inline("doc.data"))
    return items.select(
        "id",
        F.col("name").alias("category"),
        text_to_double("market_cap").alias("market_cap"),
        text_to_long("num_tokens").alias("num_tokens"),
        text_to_double("volume").alias("volume"),
        F.col("last_updated").try_cast(T.TimestampType()).alias("last_updated"),
        F.col("fetched_at").alias("ingestion_time"),
    )


def parse_chart(documents: DataFrame) -> DataFrame:
    """Whole-market TVL charts: one row per array element with ``date`` as a UTC date."""
    ok = documents.where(is_valid_array()).withColumn(
        "points", F.from_json("payload", schemas.CHART_PAYLOAD)
    )
    items = ok.select("doc_id", "fetched_at", F.inline("points"))
    epoch = F.coalesce(text_to_long("date"), F.floor(text_to_double("date")))
    return items.select(
        "doc_id",
        "fetched_at",
        epoch.alias("epoch"),
        F.to_date(F.timestamp_seconds(epoch)).alias("date"),
        text_to_double("totalLiquidityUSD").alias("totalLiquidityUSD"),
    ).where(F.col("date").isNotNull())


def scan_project_sectors(documents: DataFrame) -> DataFrame:
    """Project list reduced to ``(name, sector, fetched_at)``, repeats kept."""
    ok = documents.where(is_valid_array()).withColumn(
        "items", F.from_json("payload", schemas.PROJECTS_PAYLOAD)
    )
    return ok.select("fetched_at", F.inline("items")).select(
        "name", F.col("category").alias("sector"), "fetched_at"
    )


def scan_category_catalog(documents: DataFrame) -> DataFrame:
    """Category lists and category statistics as they come: one row per element, in the order of its response.

    ``documents`` are responses of either kind, told apart by ``source``. Lists name
    categories only, so their figures are NULL; a category may be listed without
    statistics, and elements repeated within a response stay. Invalid JSON gives no rows.
    """
    items = F.from_json("payload", T.ArrayType(schemas.CATALOG_ITEM))
    rows = documents.where(is_valid_array()).select("source", "doc_id", "fetched_at", F.posexplode(items).alias("position", "item"))
    return rows.select(
        "source", "doc_id", "fetched_at", (F.col("position") + 1).alias("position"),
        F.coalesce("item.category_id", "item.id").alias("category_id"), "item.name",
        *[text_to_double(f"item.{c}").alias(c) for c in ("market_cap", "market_cap_change_24h", "volume_24h")],
        F.col("item.updated_at").try_cast("timestamp").alias("updated_at"),
    )


SECTORS = ("All", "Lending", "Dexes", "Derivatives", "Payments", "Assets")


def scan_market_overview(documents: DataFrame, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Nested market overviews as a table: one column per sector, one row per response and measure.

    A response maps each sector to its measures. A measure has a row if any sector has
    it; where a sector or its value is missing, the cell is NULL. Each response is
    turned by itself, without a shuffle.
    """
    parsed = documents.where(is_valid_object()).select("doc_id", "fetched_at", F.from_json("payload", schemas.OVERVIEW_PAYLOAD).alias("m"))
    measures = F.array_distinct(F.flatten(F.transform(F.map_values("m"), lambda sector: F.coalesce(F.map_keys(sector), F.array().cast("array<string>")))))
    rows = parsed.select("doc_id", "fetched_at", "m", F.explode(measures).alias("measure"))
    cells = [text_to_double(F.try_element_at(F.try_element_at("m", F.lit(s)), F.col("measure"))).alias(s) for s in sectors]
    return rows.select("doc_id", "fetched_at", "measure", *cells)


# ------------------------------------------------------------- validation

def payload_problems(tvl_documents: DataFrame, market_documents: DataFrame) -> DataFrame:
    """Landed responses that cannot be used, with the first problem found.

    Checks run in a fixed order: invalid JSON, an error body, the wrong shape,
    a missing provider update time, then a field that should be a number.
    """
    obj = is_valid_object()
    arr = is_valid_array()
    valid = is_valid_json()

    tvl_kind = _json_kind(F.get_json_object("payload", "$.tvl"))
    has_message = F.coalesce(F.array_contains(F.json_object_keys("payload"), "message"), F.lit(False))
    tvl_problem = (
        F.when(~valid, F.lit("invalid_json"))
        .when(obj & has_message & F.coalesce(tvl_kind != "array", F.lit(True)), F.lit("error_body"))
        .when(F.coalesce(tvl_kind != "array", F.lit(True)) | ~obj, F.lit("wrong_shape"))
    )
    tvl_rows = tvl_documents.select(
        F.lit("tvl_documents").alias("table_name"),
        "doc_id",
        F.lit("protocol_history").alias("source"),
        tvl_problem.alias("problem"),
    )

    src = F.col("source")
    data_kind = _json_kind(F.get_json_object("payload", "$.data"))
    shape_bad = (
        (src.isin("global", "defi_global") & F.coalesce(~obj | (data_kind != "object"), F.lit(True)))
        | ((src == "categories") & F.coalesce(~obj | (data_kind != "array"), F.lit(True)))
        | (src.isin("charts", "projects") & ~arr)
    )
    updated_at = F.get_json_object("payload", "$.data.updated_at")
    missing_updated = (src == "global") & (
        updated_at.isNull() | updated_at.try_cast(T.DoubleType()).isNull()
    )
    bad_number = F.lit(False)
    for field in schemas.DEFI_FIELDS:
        raw = F.get_json_object("payload", f"$.data.{field}")
        bad_number = bad_number | (raw.isNotNull() & text_to_double(raw).isNull())
    bad_number = (src == "defi_global") & bad_number
    market_problem = (
        F.when(~valid, F.lit("invalid_json"))
        .when(shape_bad, F.lit("wrong_shape"))
        .when(missing_updated, F.lit("missing_updated_at"))
        .when(bad_number, F.lit("bad_number"))
    )
    market_rows = market_documents.select(
        F.lit("market_documents").alias("table_name"),
        "doc_id",
        "source",
        market_problem.alias("problem"),
    )
    return tvl_rows.unionByName(market_rows).where(F.col("problem").isNotNull())
