"""Row generators: number series and date spines.

Both are ``spark.range`` plus arithmetic, generated in parallel with no
shuffle and no join.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
          "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``; a bound below 1 is an error."""
    if upper_bound is None or upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def periods_between(datepart: str, start, end) -> int:
    """Number of ``datepart`` boundaries between two dates (start's period counts from 0)."""
    unit = datepart.lower()
    s = start if isinstance(start, datetime) else datetime.combine(start, datetime.min.time())
    e = end if isinstance(end, datetime) else datetime.combine(end, datetime.min.time())
    if unit in ("month", "quarter", "year"):
        months = {"month": 1, "quarter": 3, "year": 12}[unit]
        return (12 * e.year + e.month - 1) // months - (12 * s.year + s.month - 1) // months
    epoch = datetime(1, 1, 1, tzinfo=s.tzinfo)  # a Monday, so that weeks start on Mondays
    length = timedelta(**{f"{unit}s": 1})
    return (e - epoch) // length - (s - epoch) // length


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One row per period from ``start_date`` (included) to ``end_date`` (excluded).

    The column is ``date_<datepart>``; an empty span is an error.
    """
    unit = datepart.lower()
    n = periods_between(unit, start_date, end_date)
    if n < 1:
        raise ValueError("the span holds no period")
    start_lit = F.lit(start_date)
    step = F.timestamp_add(_UNITS[unit], F.col("id"), start_lit)
    if isinstance(start_date, date) and not isinstance(start_date, datetime):
        step = step.cast("date")
    return spark.range(0, n).select(step.alias(f"date_{unit}"))


def date_spine_between(bounds: DataFrame, start_col: str, end_col: str, datepart: str = "day") -> DataFrame:
    """Date spine whose bounds come from a one-row DataFrame, computed in Spark.

    ``sequence`` builds the period list on an executor; the end is excluded
    and an empty span gives no rows.
    """
    unit = datepart.lower()
    out = f"date_{unit}"
    seq = F.sequence(F.col(start_col), F.col(end_col), F.expr(f"INTERVAL 1 {unit.upper()}"))
    return (bounds.where(F.col(start_col) < F.col(end_col))
            .select(F.explode(seq).alias(out), F.col(end_col).alias("_end"))
            .where(F.col(out) < F.col("_end")).drop("_end"))
