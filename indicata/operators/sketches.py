"""Approximate aggregates with stated error bounds.

Both sketches here are mergeable aggregates (HyperLogLog++ and Greenwald-Khanna
quantiles inside ``approx_count_distinct`` / ``percentile_approx``), so they
aggregate partially on every task and shuffle one small sketch per group and
task, whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.settings import checkpoint

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Number of evenly spaced quantiles that stand in for a group's distribution
# when approximating percent ranks: resolution 1 / 200 of the rows, so with the
# sketch error a score is within 0.51 points of the exact one.
RANK_SPLITS = 200


def approx_distinct(df: DataFrame, group_by, column: str, rsd: float = DISTINCT_RSD,
                    alias: str = "approx_distinct") -> DataFrame:
    """Exact row count and estimated distinct count per group."""
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias(alias))


def approx_quantiles(df: DataFrame, group_by, column: str, percentages: dict,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact non-NULL count ``n`` and approximate quantiles per group.

    ``percentages`` maps output names to fractions; each result is a value of
    the group whose rank is within ``n / accuracy`` of the requested one.
    Groups without a non-NULL value are left out.
    """
    names = list(percentages)
    q = F.percentile_approx(column, [float(percentages[n]) for n in names], accuracy)
    out = (df.where(F.col(column).isNotNull()).groupBy(*group_by)
           .agg(F.count(column).alias("n"), q.alias("_q")))
    return out.select(*group_by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_percentile_scores(df: DataFrame, keys, period, components: dict,
                             splits: int = RANK_SPLITS, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate ``percentile_scores`` without sorting any group.

    Per (component, period) a quantile sketch gives ``splits`` evenly spaced
    quantiles of the non-NULL values. A value's count of smaller values is
    estimated from how many of those quantiles lie below it, so the score is
    monotone in the value, equal for equal values, and within
    ``100 * (1 / splits + 1 / accuracy)`` points of the exact one. NULL inputs
    still count as rows before every value and get NULL scores.
    """
    keys = list(keys)
    periods = [period] if isinstance(period, str) else list(period)
    ids = list(dict.fromkeys([*keys, *periods]))
    long = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_metric"), F.col(src).cast("double").alias("_value"))
        for name, (src, _) in components.items()])).alias("_m")).select(*ids, "_m._metric", "_m._value")
    long = checkpoint(long)  # read by the sketch and by the join back
    fractions = [(i + 1) / splits for i in range(splits)]
    sketch = long.groupBy("_metric", *periods).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("_value").alias("_filled"),
        F.percentile_approx("_value", fractions, accuracy).alias("_splits"))
    joined = long.join(sketch, on=["_metric", *periods], how="inner")
    below = F.size(F.filter(F.col("_splits"), lambda s: s < F.col("_value")))
    before = (F.col("_rows") - F.col("_filled")) + below * F.col("_filled") / F.lit(float(splits))
    pr = F.when(F.col("_rows") > 1, before / (F.col("_rows") - 1)).otherwise(F.lit(0.0))
    aggs = []
    for name, (_, inverted) in components.items():
        s = F.lit(100.0) * (F.lit(1.0) - pr) if inverted else F.lit(100.0) * pr
        aggs.append(F.max(F.when((F.col("_metric") == name) & F.col("_value").isNotNull(), s)).alias(name))
    return joined.groupBy(*ids).agg(*aggs)
