"""Cut series into segments of lasting levels, at least cost over all ways to cut them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs whose difference is below this part of the series' spread count as equal.
ROUNDING = 1e-9


def best_cuts(values: np.ndarray, penalty: float = 3.0, shortest: int = 2) -> np.ndarray:
    """(series, place): whether a segment begins there, for many series of equal length at once.

    The cost of a cutting is the squared distance of all values from their
    segment's mean, and for each segment ``penalty`` times the log of the length
    times half the mean squared step from value to value. Of equal costs, fewer
    segments win, then earlier cuts. From the end of the series to its start, the
    best cutting of the rest is kept for every place.
    """
    series, n = values.shape
    begins = np.zeros((series, n), bool)
    begins[:, 0] = True
    if n < 2 * shortest:
        return begins
    values = values - values.mean(axis=1, keepdims=True)
    noise = (np.diff(values, axis=1) ** 2).sum(axis=1) / (2 * (n - 1))
    price, close = penalty * noise * np.log(n), ROUNDING * (values**2).sum(axis=1)
    sums, squares = (np.concatenate((np.zeros((series, 1)), np.cumsum(v, axis=1)), axis=1) for v in (values, values**2))
    cost, count = np.full((series, n + 1), np.inf), np.zeros((series, n + 1), np.int64)
    cost[:, n] = 0
    following = np.full((series, n + 1), n)
    for start in range(n - shortest, -1, -1):
        for end in range(start + shortest, n + 1):
            total = sums[:, end] - sums[:, start]
            spread = np.maximum(squares[:, end] - squares[:, start] - total**2 / (end - start), 0)
            new, parts = spread + price + cost[:, end], 1 + count[:, end]
            gap = np.where(np.isfinite(new), new - np.where(np.isfinite(cost[:, start]), cost[:, start], np.finfo(float).max), np.inf)
            better = (gap < -close) | ((gap <= close) & (parts < count[:, start]))
            cost[better, start], count[better, start], following[better, start] = new[better], parts[better], end
    at, rows = np.zeros(series, np.int64), np.arange(series)
    for _ in range(n // shortest):
        at = following[rows, at]
        begins[rows[at < n], at[at < n]] = True
    return begins


def _cuts(values: Column) -> Column:
    @F.arrow_udf("array<boolean>")
    def cut(series: pa.Array) -> pa.Array:
        sizes = series.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        flat = series.flatten().to_numpy(zero_copy_only=False)
        found = np.zeros(len(flat), bool)
        for n in np.unique(sizes[sizes > 0]):
            place = starts[sizes == n][:, None] + np.arange(n)
            found[place] = best_cuts(flat[place])
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(flat)), pa.int32()), pa.array(found))

    return cut(values)


def level_segments(rows: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """(keys, first_<time>, last_<time>, n_values, level, change): the segments of each series of finite values.

    ``level`` is the mean of a segment, ``change`` its difference from the one
    before. A series must have one value for each time; all of it is held in one row.
    """
    finite = F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    series = rows.where(finite).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v")))).alias("_series"))
    series = series.select(*keys, "_series", _cuts(F.col("_series.v")).alias("_begins"))
    starts = F.filter(F.sequence(F.lit(1), F.size("_series")), lambda i: F.get("_begins", i - 1))
    parts = F.transform(starts, lambda s, k: F.slice("_series", s, F.coalesce(F.get(starts, k + 1), F.size("_series") + 1) - s))
    level = lambda part: F.aggregate(part, F.lit(0.0), lambda a, x: a + x["v"]) / F.size(part)
    named = F.transform(parts, lambda p: F.struct(F.get(p, F.lit(0))["t"].alias(f"first_{time}"), F.element_at(p, -1)["t"].alias(f"last_{time}"),
                                                  F.size(p).cast("long").alias("n_values"), level(p).alias("level")))
    cut = series.select(*keys, named.alias("_parts")).select(*keys, "_parts", F.posexplode("_parts").alias("_place", "_part"))
    before = F.when(F.col("_place") > 0, F.get("_parts", F.col("_place") - 1)["level"])
    return cut.select(*keys, "_part.*", (F.col("_part.level") - before).alias("change"))
