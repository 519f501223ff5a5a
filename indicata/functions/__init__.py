"""Scalar column expressions (arithmetic, keys, geography, URLs, time)."""

from indicata.functions.columns import (
    coerce_numeric,
    haversine_distance,
    nan_to_null,
    safe_add,
    safe_divide,
    safe_subtract,
    surrogate_key,
    to_number,
    to_whole_number,
    url_host,
    url_parameter,
    url_path,
    utc_date,
    utc_timestamp,
    width_bucket,
)

__all__ = [
    "coerce_numeric",
    "haversine_distance", "nan_to_null", "safe_add", "safe_divide", "safe_subtract",
    "surrogate_key", "to_number", "to_whole_number", "url_host", "url_parameter",
    "url_path", "utc_date", "utc_timestamp", "width_bucket",
]
