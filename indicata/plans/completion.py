"""Estimates for the missing cells of the panel, checked on the known ones.

A cell is one indicator of one country and year. Its estimate lies on the line
between the country's nearest known values before and after it; at either end of
a series it is the nearest one. A country that never reported the indicator gets
the median of other countries, of the same year if possible.

Known cells are estimated too, always without their own value, so the error on
them shows what the estimates of missing cells are worth. For the medians the
countries are dealt into two halves, and each half takes the medians of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.plans import panel_spec as spec
from indicata.plans.models import long_to_wide

#: The latest earlier value, which the estimates have to beat.
CARRIED = "carried_value"


def estimate_cells(wide: DataFrame, indicators=None) -> DataFrame:
    """(country_code, year, indicator, value, estimate, completed, carried_value) of every cell.

    ``estimate`` is null only where no other cell of the indicator is known.
    ``completed`` is the value, or the estimate where there is none.
    """
    cells = wide.unpivot(["country_code", "year"], indicators or spec.INDICATOR_NAMES, "indicator", "value")
    cells = cells.withColumn("half", F.pmod(F.xxhash64("country_code"), F.lit(2)))
    known = F.when(F.col("value").isNotNull(), F.struct("year", "value"))
    series = Window.partitionBy("indicator", "country_code").orderBy("year")
    before = F.last(known, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(known, ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing))
    cells = cells.withColumn("before", before).withColumn("after", after)

    reported = cells.where("value is not null").withColumn("other", 1 - F.col("half"))
    median = F.percentile_approx("value", 0.5)
    of_year = reported.groupBy("indicator", "year", "other").agg(median.alias("of_year")).withColumnRenamed("other", "half")
    of_all = reported.groupBy("indicator", "other").agg(median.alias("of_all")).withColumnRenamed("other", "half")
    # Where one half holds all countries that report: the first known cell, or the last where the first is the cell itself.
    cell = F.struct("country_code", "year", "value")
    ends = reported.groupBy("indicator").agg(F.min(cell).alias("first"), F.max(cell).alias("last"))
    is_own = lambda end: (F.col(f"{end}.country_code") == F.col("country_code")) & (F.col(f"{end}.year") == F.col("year"))
    any_other = F.when(~is_own("first"), F.col("first.value")).when(~is_own("last"), F.col("last.value"))

    share = (F.col("year") - F.col("before.year")) / (F.col("after.year") - F.col("before.year"))
    between = F.col("before.value") * (1 - share) + F.col("after.value") * share
    estimate = F.coalesce(between, "before.value", "after.value", "of_year", "of_all", any_other)
    joined = cells.join(of_year, ["indicator", "year", "half"], "left").join(of_all, ["indicator", "half"], "left").join(ends, "indicator", "left")
    return joined.select("country_code", "year", "indicator", "value", estimate.alias("estimate"),
                         F.coalesce("value", estimate).alias("completed"), F.col("before.value").alias(CARRIED))


def completed_wide(cells: DataFrame, indicators=None) -> DataFrame:
    """The panel with one row per country and year and no gaps that an estimate could fill."""
    return long_to_wide(cells, {name: name for name in indicators or spec.INDICATOR_NAMES}, code_col="indicator", value_col="completed")


def estimation_error(cells: DataFrame) -> DataFrame:
    """Per indicator, over known cells with an earlier value: their number, and the median error of the estimate and of the carried value."""
    tested = cells.where(F.col("value").isNotNull() & F.col(CARRIED).isNotNull())
    error = lambda c: F.percentile_approx(F.abs(F.col(c) - F.col("value")), 0.5)
    return tested.groupBy("indicator").agg(F.count("*").alias("n"), error("estimate").alias("median_error"), error(CARRIED).alias("median_error_carried"))
