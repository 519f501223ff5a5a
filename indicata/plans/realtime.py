"""The growth forecasts that each stored load would have given at its time, beside what was reported later."""

from __future__ import annotations

from concurrent.futures import Executor, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.operators.snapshot import rows_of_load, timestamp_literal
from indicata.plans import forecast, models
from indicata.plans import panel_spec as spec
from indicata.settings import checkpoint

LOADS_AT_A_TIME = 3
PREDICTED, REPORTED = "predicted_gdp_pc_growth_next_year", "reported_gdp_pc_growth"


def _forecasts_of_load(load: DataFrame, root: str, folds: Executor) -> DataFrame:
    """Forecasts of the rows whose outcome the load doesn't know, by the model that did best within the load."""
    features = checkpoint(models.int_country_year_features(models.int_country_year_wide(models.stage_indicators(load))))
    targets = checkpoint(models.mart_targets(features))
    best = forecast.winner(forecast.leaderboard(forecast.stored_fold_predictions(targets, root, pool=folds)))
    unknown = features.join(targets.select("country_code", "year"), ["country_code", "year"], "left_anti")
    return forecast.refit_and_score(targets, unknown, best or "last_value")


def realtime_backtest(raw_indicators_long: DataFrame, root: str) -> DataFrame:
    """One row per load but the newest and per country-year whose next growth was unknown to that load.

    The model is chosen and fitted anew from each load's own rows. ``error`` is
    the forecast less the value that the newest load reports, null if either is
    missing. Fold predictions are kept under ``root``. No loads give no rows.

    A few loads are in work at a time, so that one load's short steps don't leave
    the cluster idle. Their folds share one pool, which bounds the training rows
    held at once.
    """
    times = raw_indicators_long.select(F.unix_micros("load_ts").alias("us")).distinct().orderBy("us").collect()
    loads = [timestamp_literal(r["us"]) for r in times]
    if len(loads) < 2:
        schema = f"load_ts timestamp, country_code string, year long, forecast_year long, model string, {PREDICTED} double, {REPORTED} double, error double"
        return raw_indicators_long.sparkSession.createDataFrame([], schema)
    with ThreadPoolExecutor(forecast.FOLD_THREADS) as folds, ThreadPoolExecutor(LOADS_AT_A_TIME) as pool:
        parts = list(pool.map(lambda load: _forecasts_of_load(rows_of_load(raw_indicators_long, load), root, folds).withColumn("load_ts", load), loads[:-1]))
    newest = models.int_country_year_wide(models.stage_indicators(rows_of_load(raw_indicators_long, loads[-1])))
    reported = newest.select("country_code", F.col("year").alias("forecast_year"), F.col(spec.TARGET_SOURCE).alias(REPORTED))
    joined = reduce(DataFrame.unionByName, parts).join(reported, ["country_code", "forecast_year"], "left")
    return joined.select("load_ts", "country_code", "year", "forecast_year", "model", PREDICTED, REPORTED, (F.col(PREDICTED) - F.col(REPORTED)).alias("error"))


def error_by_load(backtest: DataFrame) -> DataFrame:
    """Per load and forecast year: forecasts with a reported outcome, their mean absolute error, and their mean error."""
    return backtest.where("error is not null").groupBy("load_ts", "forecast_year", "model").agg(
        F.count("*").alias("n"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))
