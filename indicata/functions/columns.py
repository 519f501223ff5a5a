"""Scalar ``Column`` builders.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"  # text standing in for NULL in surrogate keys

EARTH_RADIUS_MI = 3961.0  # great-circle radius in miles used by the distance function
MI_TO_KM = 1.60934  # miles to kilometres factor


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- arithmetic

def safe_add(*cols) -> Column:
    """Sum of the columns with each NULL counted as 0 (all NULL gives 0)."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a + b, parts)


def safe_subtract(*cols) -> Column:
    """First column minus the rest, left to right, NULLs counted as 0."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(numerator, denominator) -> Column:
    """Quotient, NULL when the divisor is 0 or NULL (never raises)."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(value, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket 1..n over [min, max); 0 below, n + 1 from max up."""
    lit = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.width_bucket(_col(value), lit(min_value), lit(max_value), lit(num_buckets))


# ---------------------------------------------------------------- keys

def surrogate_key(*cols, legacy_nulls: bool = False) -> Column:
    """MD5 of the fields' text joined by '-', NULL replaced by a sentinel.

    ``legacy_nulls`` replaces NULL by '' instead, as older key builders did.
    """
    fill = F.lit("" if legacy_nulls else NULL_KEY_SENTINEL)
    parts = [F.coalesce(_col(c).cast("string"), fill) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


# ---------------------------------------------------------------- geography

def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles.

    ``unit`` is 'mi' or 'km' (miles times 1.60934); anything else is an error.
    NULL in any coordinate gives NULL.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = 2 * F.lit(EARTH_RADIUS_MI) * F.asin(F.sqrt(h))
    return miles * F.lit(MI_TO_KM) if unit == "km" else miles


# ---------------------------------------------------------------- URLs

def url_host(url) -> Column:
    """Host by text rules: drop schemes, cut at the first '/' then '?'.

    Unlike ``parse_url`` it accepts URLs without a scheme and keeps a port.
    """
    u = _col(url)
    for scheme in ("android-app://", "http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    return F.split_part(F.split_part(u, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url) -> Column:
    """Path after the first '/', without a leading slash, cut at '?'.

    With no '/', it is '' when a '?' occurs and NULL otherwise.
    """
    u = _col(url)
    for scheme in ("http://", "https://"):
        u = F.replace(u, F.lit(scheme), F.lit(""))
    slash = F.instr(u, "/")
    after = F.substring(u, slash + 1, F.lit(2147483647))
    with_slash = F.split_part(after, F.lit("?"), F.lit(1))
    return (F.when(u.isNull(), F.lit(None).cast("string"))
            .when(slash > 0, with_slash)
            .when(F.instr(u, "?") > 0, F.lit(""))
            .otherwise(F.lit(None).cast("string")))


def url_parameter(url, name: str) -> Column:
    """Text after the first 'name=' up to '&' or the end; NULL when absent or empty.

    A plain substring match without decoding, as in the text rules above.
    """
    start = F.instr(_col(url), name + "=")
    rest = F.substring(_col(url), start + len(name) + 1, F.lit(2**31 - 1))
    return F.when(start > 0, F.nullif(F.split_part(rest, F.lit("&"), F.lit(1)), F.lit("")))


# ---------------------------------------------------------------- time

def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(iso_text: str) -> Column:
    """A timestamp literal for an ISO-8601 instant, independent of the session zone."""
    from datetime import datetime, timezone

    text = iso_text.replace("Z", "+00:00")
    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def nan_to_null(c) -> Column:
    """Turn a floating-point NaN into NULL, leaving other values alone."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE_NUMBER = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def to_number(c) -> Column:
    """Text or number to double; NaN, infinity and text that is no decimal number become NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def to_whole_number(c) -> Column:
    """Text to bigint when it is a whole number (e.g. '2021' or '2021.0'), else NULL."""
    return F.regexp_extract(_col(c).cast("string"), WHOLE_NUMBER, 1).try_cast("bigint")


def coerce_numeric(df, types: dict):
    """Cast text columns to numbers; unparseable text, '' and NaN become NULL.

    ``types`` maps a column to 'double' or 'bigint' (a whole number, so '2021'
    and '2021.0' both give 2021 and '2021Q2' gives NULL).
    """
    return df.withColumns({c: (to_whole_number(c) if t in ("bigint", "long") else to_number(c))
                           for c, t in types.items()})
