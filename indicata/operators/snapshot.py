"""Choosing loads out of append-only tables.

Landing tables hold every load ever appended. The staging layer reads only the
newest one: the load whose ``load_ts`` is the greatest of the whole table (not
per key, so a key missing from the newest load disappears, and an older load
stored after a newer one is ignored).

The chosen ``load_ts`` is found by a one-column aggregate and then applied as a
literal, so the filter reaches the Parquet scan: row groups and (when the
table is partitioned by load) whole partitions outside the load are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import utc_timestamp

#: Rows that one task sorts, on average, when rows are dealt by key.
ROWS_PER_TASK = 1_000_000


def _is_timestamp(df: DataFrame, col: str) -> bool:
    return dict(df.dtypes).get(col, "").startswith("timestamp")


def timestamp_literal(micros: int) -> Column:
    """An instant given in epoch microseconds, as a foldable timestamp literal.

    Load times travel as integers, never as Python datetimes, so no session or
    machine time zone (or daylight-saving gap) can shift them.
    """
    return F.timestamp_micros(F.lit(int(micros)))


def greatest_value(df: DataFrame, col: str, upper_bound=None):
    """Greatest value of a column, optionally among values not after a bound.

    For a timestamp column the result is a literal Column (or None).
    """
    src = df.select(col)
    if upper_bound is not None:
        src = src.where(F.col(col) <= upper_bound)
    if _is_timestamp(df, col):
        micros = src.agg(F.unix_micros(F.max(col))).first()[0]
        return None if micros is None else timestamp_literal(micros)
    return src.agg(F.max(col)).first()[0]


def newest_loads(df: DataFrame, n: int = 2, ts: str = "load_ts") -> list:
    """The ``n`` greatest distinct load times, newest first, as literal Columns (a bounded top-n)."""
    micros = F.unix_micros(F.col(ts)).alias("_us")
    rows = df.select(micros).where(F.col("_us").isNotNull()).distinct().orderBy(F.col("_us").desc()).limit(n).collect()
    return [timestamp_literal(r[0]) for r in rows]


def rows_of_load(df: DataFrame, load_value, ts: str = "load_ts") -> DataFrame:
    """Rows whose load time equals ``load_value`` (a value or Column); none when it is None."""
    if load_value is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts) == (load_value if isinstance(load_value, Column) else F.lit(load_value)))


def latest_snapshot(df: DataFrame, ts: str = "load_ts") -> DataFrame:
    """Rows of the newest load of the whole table, unchanged, repeats kept."""
    return rows_of_load(df, greatest_value(df, ts), ts)


def snapshot_as_of(df: DataFrame, as_of, ts: str = "load_ts") -> DataFrame:
    """Rows of the newest load not after ``as_of`` (an ISO text or a Column)."""
    bound = utc_timestamp(as_of) if isinstance(as_of, str) else as_of
    return rows_of_load(df, greatest_value(df, ts, bound), ts)


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """First row of each key by the given order; other rows are dropped.

    ``order_by`` is a list of sort Columns and should be a total order for a
    repeatable result. Rows are dealt by key before anything is sorted: a split
    of a compressed file can hold many times its size in rows, and a group limit
    in front of the shuffle would sort all of them in one task. The rows are
    counted first, as the number of tasks follows from them: a fixed number would
    let each task sort more the longer the table gets.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *partition_by).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_row_per_key(df: DataFrame, keys=("country_iso3", "year", "indicator_code")) -> DataFrame:
    """One row per observation key: the one from its own most recent load.

    Ties within that load go to the greatest value (NULL and NaN last), then
    the smallest run_id, indicator_name and country_name, NULL last.
    """
    value_rank = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    order = [F.col("load_ts").desc(), value_rank.desc_nulls_last(),
             F.col("run_id").asc_nulls_last(), F.col("indicator_name").asc_nulls_last(),
             F.col("country_name").asc_nulls_last()]
    return deduplicate(df, list(keys), order)
