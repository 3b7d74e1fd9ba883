"""Scalar column expressions."""

from marketlens.functions.expressions import (
    all_not_null,
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    finite_or_null,
    json_object_as_text_map,
    map_lookup,
    nan_to_null,
    round_half_even,
    safe_ratio,
    text_to_double,
    text_to_long,
    time_of_day,
    valuation_ratio,
)

__all__ = [
    "all_not_null",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "finite_or_null",
    "json_object_as_text_map",
    "map_lookup",
    "nan_to_null",
    "round_half_even",
    "safe_ratio",
    "text_to_double",
    "text_to_long",
    "time_of_day",
    "valuation_ratio",
]
