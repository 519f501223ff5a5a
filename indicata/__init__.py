"""Indicator-panel analytics on Spark.

Loads paged JSON feeds into append-only landing tables, stages the newest load,
pivots long observations into a country-year panel, derives lag, change and
next-period target features, scores risk by within-year percentiles, runs
data-quality checks, and compares forecasting models with Spark ML.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder,
so they compose into one logical plan that Catalyst optimises as a whole.
"""

__version__ = "0.1.0"
