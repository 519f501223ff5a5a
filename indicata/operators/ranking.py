"""Exact ranks within groups that scale past one task per group.

``percent_rank().over(Window.partitionBy(year))`` is exact but puts each year
into one task, so a panel with a dozen years sorts on a dozen cores no matter
how large the cluster is. ``rows_before`` computes the same quantity (how many
rows of the group sort strictly before a row) with work spread over every
task:

1. collapse equal (group, value) keys with a partial aggregate, so a hot value
   or a flood of NULLs becomes one row with a count;
2. range-partition the distinct keys, so every task holds a contiguous slice of
   each group's order and slices are balanced by sampling;
3. take running counts inside each slice;
4. add each slice's offset, computed from a table with one row per
   (group, slice), which is tiny;
5. join the counts back to the rows on (group, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.settings import checkpoint

def _null_safe_join_cond(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rank_counts(keys: DataFrame, partition_cols, order_col: str, weight_col: str | None = None,
                descending: bool = False, num_slices: int | None = None) -> DataFrame:
    """Per distinct (partition, order value): rows before it and the group size.

    ``keys`` holds one row per distinct (partition_cols, order_col) with an
    optional ``weight_col`` row count (1 when absent). Order is ascending with
    NULLs first, or descending with NULLs last. Returns the key columns plus
    ``_before``, ``_group_rows`` and the key's own rows, ``_same``.
    """
    partition_cols = list(partition_cols)
    spark = keys.sparkSession
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    keyed = keys.select(*partition_cols, order_col, weight.cast("long").alias("_w"))

    ranged = (keyed
              .repartitionByRange(slices, *[F.col(c).asc_nulls_first() for c in partition_cols], order)
              .withColumn("_slice", F.spark_partition_id()))
    in_slice = Window.partitionBy(*partition_cols, "_slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Materialised once: both the running counts and the slice totals read it,
    # so the range exchange (and its sampling pass) runs a single time.
    local = checkpoint(ranged.withColumn("_local", F.sum("_w").over(in_slice) - F.col("_w")))

    totals = local.groupBy(*partition_cols, "_slice").agg(F.sum("_w").alias("_slice_rows"))
    by_slice = Window.partitionBy(*partition_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = (totals
               .withColumn("_offset", F.sum("_slice_rows").over(by_slice) - F.col("_slice_rows"))
               .withColumn("_group_rows", F.sum("_slice_rows").over(Window.partitionBy(*partition_cols)))
               .drop("_slice_rows"))
    joined = local.join(offsets, on=[*partition_cols, "_slice"], how="inner")
    return joined.select(*partition_cols, order_col,
                         (F.col("_offset") + F.col("_local")).alias("_before"), "_group_rows", F.col("_w").alias("_same"))


def rows_before(df: DataFrame, partition_cols, order_col: str, descending: bool = False,
                num_slices: int | None = None) -> DataFrame:
    """Add ``_before`` (rows of the group strictly before) and ``_group_rows``.

    Equal to ``rank() - 1`` and ``count(*)`` over ``Window.partitionBy(partition_cols)``.
    """
    partition_cols = list(partition_cols)
    keys = df.groupBy(*partition_cols, order_col).agg(F.count(F.lit(1)).alias("_w"))
    counts = rank_counts(keys, partition_cols, order_col, "_w", descending, num_slices).alias("_rk")
    base = df.alias("_df")
    cond = _null_safe_join_cond(base, counts, [*partition_cols, order_col])
    return base.join(counts, cond, "inner").select("_df.*", "_rk._before", "_rk._group_rows")


def with_beside(df: DataFrame, order_cols, value: str, groups=(), ahead: bool = False) -> DataFrame:
    """Add ``_beside``: a struct with ``value`` of the previous (or next) row in order; NULL if there is none.

    With ``groups`` the order is that of each group. Without, the table is
    range-partitioned, every slice looks at its own rows, and the row beyond a
    slice's edge comes from a table with one row per slice.
    """
    held, shift = F.struct(value), F.lead if ahead else F.lag
    if groups:
        return df.withColumn("_beside", shift(held).over(Window.partitionBy(*groups).orderBy(*order_cols)))
    sliced = checkpoint(df.repartitionByRange(*order_cols).withColumn("_slice", F.spark_partition_id()))
    edge = (F.min_by if ahead else F.max_by)(held, F.struct(*order_cols)).alias("_edge")
    edges = sliced.groupBy("_slice").agg(edge).select("_slice", shift("_edge").over(Window.orderBy("_slice")).alias("_edge"))
    own = shift(held).over(Window.partitionBy("_slice").orderBy(*order_cols))
    return sliced.withColumn("_beside", own).join(edges, "_slice").select(*df.columns, F.coalesce("_beside", "_edge").alias("_beside"))


def percent_rank_column(before: str = "_before", group_rows: str = "_group_rows") -> Column:
    """(rank - 1) / (rows - 1), 0 for a one-row group."""
    return F.when(F.col(group_rows) > 1,
                  F.col(before) / (F.col(group_rows) - 1)).otherwise(F.lit(0.0))


def percentile_scores(df: DataFrame, keys, period, components: dict, carry=()) -> DataFrame:
    """Score components 0-100 by percentile within each period.

    ``period`` is a column name or a list of them (e.g. load and year).

    ``components`` maps an output column to ``(input column, inverted)``.
    The score is ``100 * percent_rank`` (``100 * (1 - percent_rank)`` when
    inverted) with NULLs sorting first: a NULL input keeps its place in the
    ranking, so it lifts the real values above it, but its own score is NULL.
    Ties share the lower rank. Returns ``keys``, ``carry`` and the scores.
    """
    periods = [period] if isinstance(period, str) else list(period)
    ids = list(dict.fromkeys([*keys, *periods, *carry]))
    # One row per (entity, period, component), so that all components are ranked
    # at once. They feed the counts and the join back, so they are stored.
    long = checkpoint(df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_metric"), F.col(src).cast("double").alias("_value"), F.lit(inverted).alias("_inverted"))
        for name, (src, inverted) in components.items()])).alias("_m")).select(*ids, "_m.*"))
    groups = ["_metric", *periods]
    # NULLs count in the ranking as one key per group, but their rows need no rank.
    counted = rank_counts(long.groupBy(*groups, "_value").agg(F.count(F.lit(1)).alias("_w")), groups, "_value", "_w")
    some, values = long.where("_value is not null").alias("_df"), counted.where("_value is not null").alias("_rk")
    rank = percent_rank_column()
    score = F.lit(100.0) * F.when(F.col("_inverted"), F.lit(1.0) - rank).otherwise(rank)
    scored = some.join(values, _null_safe_join_cond(some, values, [*groups, "_value"])).select(
        *[F.col(f"_df.{c}") for c in [*ids, "_metric"]], score.alias("_score"))
    unscored = long.where("_value is null").select(*ids, "_metric", F.lit(None).cast("double").alias("_score"))
    return scored.union(unscored).groupBy(*ids).agg(
        *[F.max(F.when(F.col("_metric") == name, F.col("_score"))).alias(name) for name in components])
