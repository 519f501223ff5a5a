"""Forecasting next-row per-person growth with Spark ML.

Validation is by expanding window: for each fold year ``v`` (every target year
but the first) models train on rows of earlier years and are scored on rows of
year ``v``, so no fold sees its own year or later. Missing features are filled
with means of that fold's training rows only; the means of all folds come from
one per-year aggregate (cumulative over earlier years), and each fold reads the
target table through a year filter. Each fold's fits are ordinary distributed Spark ML
fits that share one cached set of training vectors, in no more partitions than
its rows need: boosting starts hundreds of short jobs, whose tasks would
otherwise cost more than their work. Folds and models are fitted concurrently
from thread pools, since each fit on its own leaves most of a cluster idle.

Models: ``last_value`` (this year's growth, or the training mean label when it
is missing), ``linear`` (ridge-regularised least squares), ``random_forest``
and ``gradient_boosted``.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import nullcontext
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.plans import panel_spec as spec
from indicata.sources.releases import build_table

LABEL = spec.TARGET
FEATURES = list(spec.FEATURES)
MODELS = ["gradient_boosted", "last_value", "linear", "random_forest"]
SEED = 42
FOLD_THREADS = 8
ROWS_PER_TASK = 50_000
PREDICTIONS = f"fold_year bigint, country_code string, year bigint, {LABEL} double, prediction double, model string, n_train bigint"


def temporal_split(targets: DataFrame, time: str = "year") -> DataFrame:
    """Expanding-window folds: (fold_year, country_code, year, role)."""
    years = targets.select(time).distinct()
    first, last = targets.agg(F.min(time), F.max(time)).first()
    if first is None or first == last:
        return targets.sparkSession.createDataFrame(
            [], "fold_year bigint, country_code string, year bigint, role string")
    fold_years = years.where(F.col(time) > F.lit(first)).select(F.col(time).alias("fold_year"))
    folds = F.sequence(F.greatest(F.col(time), F.lit(first + 1)), F.lit(last))
    rows = targets.select("country_code", time, F.explode(folds).alias("fold_year"))
    rows = rows.join(fold_years, "fold_year", "left_semi")
    role = F.when(F.col(time) < F.col("fold_year"), F.lit("train")).otherwise(F.lit("validate"))
    return rows.select("fold_year", "country_code", F.col(time).alias("year"), role.alias("role"))


def estimator(name: str, features_col: str = "features"):
    if name == "linear":
        return LinearRegression(featuresCol=features_col, labelCol=LABEL, regParam=0.1, elasticNetParam=0.0,
                                standardization=True, solver="normal")
    if name == "random_forest":
        return RandomForestRegressor(featuresCol=features_col, labelCol=LABEL, numTrees=30, maxDepth=6, seed=SEED)
    if name == "gradient_boosted":
        return GBTRegressor(featuresCol=features_col, labelCol=LABEL, maxIter=30, maxDepth=4, stepSize=0.1,
                            seed=SEED)
    raise ValueError(f"unknown model {name!r}")


def assembly(means: dict, features=None) -> list:
    """Stages that fill missing features with the given means (0 where one is missing) and assemble one vector."""
    features = features or FEATURES
    value = lambda c: repr(float(means[c])) if means.get(c) is not None else "0.0"
    filled_columns = ", ".join(f"coalesce({c}, double('{value(c)}')) as _f_{c}" for c in features)
    fill = SQLTransformer(statement=f"select *, {filled_columns} from __THIS__")
    return [fill, VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="features")]


def pipeline(name: str, means: dict, features=None) -> Pipeline:
    """Fill missing features with the given means, then fit ``name``.

    The means are part of the fitted pipeline, so a saved model takes features
    as the panel has them.
    """
    return Pipeline(stages=[*assembly(means, features), estimator(name)])


def fold_means(targets: DataFrame, features=None) -> dict:
    """Training means of every fold from one per-year aggregate.

    Fold ``v`` trains on years before ``v``, so its means are cumulative sums
    and counts over the earlier years. The aggregate has one row per year, so
    the folds' means (and training sizes) come without materialising any fold.
    Returns ``{fold_year: {"rows": n, "means": {col: mean or None}}}``.
    """
    features = features or FEATURES
    cols = list(dict.fromkeys([*features, LABEL]))
    per_year = (targets.groupBy("year")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.sum(c).alias(f"_s_{c}") for c in cols], *[F.count(c).alias(f"_n_{c}") for c in cols])
                .orderBy("year").collect())
    out, rows, sums, counts = {}, 0, {c: 0.0 for c in cols}, {c: 0 for c in cols}
    for r in per_year:
        out[r["year"]] = {"rows": rows, "means": {c: (sums[c] / counts[c] if counts[c] else None) for c in cols}}
        rows += r["_rows"]
        for c in cols:
            sums[c] += r[f"_s_{c}"] or 0.0
            counts[c] += r[f"_n_{c}"]
    return out


def training_vectors(targets: DataFrame, fold_year: int, stats: dict) -> DataFrame:
    """Features and label of a fold's training rows, in no more partitions than one per ``ROWS_PER_TASK`` rows."""
    rows = PipelineModel(assembly(stats["means"])).transform(targets.where(F.col("year") < fold_year))
    return rows.select("features", LABEL).coalesce(max(1, -(-stats["rows"] // ROWS_PER_TASK)))


def _fitted(targets: DataFrame, fold_year: int, stats: dict, models) -> dict:
    """The models fitted on a fold's training rows, by name; they are fitted at the same time."""
    if not models:
        return {}
    train = training_vectors(targets, fold_year, stats).persist()
    try:
        train.count()  # else every fit would compute the vectors for itself
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            return dict(zip(models, pool.map(lambda name: estimator(name).fit(train), models)))
    finally:
        train.unpersist()


def _fold_predictions(targets: DataFrame, fold_year: int, stats: dict, models) -> DataFrame:
    """Predictions of all models for the rows of the fold's year, which are read once."""
    mean_label = F.lit(stats["means"].get(LABEL)).cast("double")
    scored = PipelineModel(assembly(stats["means"])).transform(targets.where(F.col("year") == fold_year))
    predictions = {"last_value": F.coalesce(spec.TARGET_SOURCE, mean_label)}
    for name, model in _fitted(targets, fold_year, stats, [m for m in models if m != "last_value"]).items():
        scored = model.setPredictionCol(f"_p_{name}").transform(scored)
        predictions[name] = F.col(f"_p_{name}")
    each = F.explode(F.array(*[F.struct(predictions[m].alias("prediction"), F.lit(m).alias("model")) for m in models])).alias("_each")
    return scored.select("country_code", "year", LABEL, each).select(
        F.lit(fold_year).cast("long").alias("fold_year"), "country_code", "year", LABEL, "_each.prediction", "_each.model",
        F.lit(stats["rows"]).cast("long").alias("n_train"))


def fold_predictions(targets: DataFrame, models=None, threads: int = FOLD_THREADS, pool: Executor | None = None) -> DataFrame:
    """Validation predictions of every model on every fold, with each fold's training size.

    Each fold reads the target table with a year filter. Folds are fitted
    concurrently from a small thread pool, those with most training rows first;
    callers that forecast several tables at a time give one ``pool`` for all.
    """
    models = models or MODELS
    stats = fold_means(targets)
    fold_years = sorted(stats)[1:]
    with nullcontext(pool) if pool else ThreadPoolExecutor(max_workers=max(1, threads)) as workers:
        preds = list(workers.map(lambda v: _fold_predictions(targets, v, stats[v], models), reversed(fold_years)))
    if not preds:
        return targets.sparkSession.createDataFrame([], PREDICTIONS)
    return reduce(DataFrame.unionByName, preds)


def settings_of(models=None) -> str:
    """All settings of the models as text; it changes when any of them does."""
    used = {}
    for name in sorted(set(models or MODELS) - {"last_value"}):
        used[name] = {param.name: str(value) for param, value in estimator(name).extractParamMap().items()}
    return json.dumps([sorted(models or MODELS), FEATURES, used], sort_keys=True)


def fingerprint(targets: DataFrame, models=None) -> str:
    """Fingerprint of the target rows (count and an order-free hash sum) and of the models' settings."""
    cols = [F.col(c) for c in targets.columns]
    row = targets.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return f"{hashlib.sha256(settings_of(models).encode()).hexdigest()[:16]}-{row['n']}-{row['h']}"


def stored_fold_predictions(targets: DataFrame, root: str, models=None, pool: Executor | None = None) -> DataFrame:
    """Fold predictions, computed once per distinct target table and kept under ``root``.

    Later calls with the same targets and model settings read the stored table
    instead of refitting every fold. A table that a stop left incomplete is not
    read.
    """
    return build_table(targets.sparkSession, root.rstrip("/"), fingerprint(targets, models), "fold_predictions",
                       lambda: fold_predictions(targets, models, pool=pool))


def _errors(df: DataFrame) -> DataFrame:
    return df.withColumn("_err", F.col("prediction") - F.col(LABEL))


def backtest_metrics(preds: DataFrame) -> DataFrame:
    """Per fold and model: train and validation sizes, RMSE and MAE."""
    return (_errors(preds).groupBy("fold_year", "model").agg(
        F.first("n_train").cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_validation"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg(F.abs("_err")).alias("mae")))


def leaderboard(preds: DataFrame) -> DataFrame:
    """Pooled validation metrics per model, ranked by RMSE (ties by name)."""
    board = _errors(preds).groupBy("model").agg(
        F.count_distinct("fold_year").cast("long").alias("folds"),
        F.count(F.lit(1)).cast("long").alias("n_validation"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg(F.abs("_err")).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(F.col("_err") * F.col("_err")), F.var_pop(LABEL) * F.count(LABEL))).alias("r2"))
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("model"))
    ranked = board.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.withColumn("is_best", F.col("rank") == 1)


def winner(board: DataFrame) -> str | None:
    """Name of the best model of a leaderboard; None for an empty one."""
    best = board.where(F.col("is_best")).select("model").first()
    return best[0] if best else None


def training_means(targets: DataFrame) -> dict:
    """Mean of every feature and of the label over all target rows."""
    return targets.agg(*[F.avg(c).alias(c) for c in dict.fromkeys([*FEATURES, LABEL])]).first().asDict()


def forecast_with(fitted: PipelineModel | None, panel: DataFrame, mean_label: float | None, model: str) -> DataFrame:
    """Forecast every panel row with a fitted (or loaded) pipeline; without one the last value is the forecast."""
    if fitted is None:
        scored = panel.withColumn("prediction", F.coalesce(spec.TARGET_SOURCE, F.lit(mean_label).cast("double")))
    else:
        scored = fitted.transform(panel)
    return scored.select("country_code", "year", F.lit(model).alias("model"),
                         (F.col("year") + 1).cast("long").alias("forecast_year"),
                         F.col("prediction").alias("predicted_gdp_pc_growth_next_year"))


def refit_and_score(targets: DataFrame, features_panel: DataFrame, model: str | None,
                    model_path: str | None = None) -> DataFrame:
    """Refit ``model`` on all target rows, keep it at ``model_path``, and forecast every feature-panel row.

    Without a winning model (None) nothing is forecast.
    """
    if model is None:
        return forecast_with(None, features_panel.where(F.lit(False)), None, "")
    means = training_means(targets)
    fitted = None if model == "last_value" else pipeline(model, means).fit(targets)
    if fitted and model_path:
        fitted.write().overwrite().save(model_path)
    return forecast_with(fitted, features_panel, means[LABEL], model)


def with_intervals(scored: DataFrame, preds: DataFrame, model: str | None, coverage: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Add ``lower``, ``upper`` and ``residuals``: the interval that held the given share of the model's validation errors."""
    tail = (1 - coverage) / 2
    errors = preds.where(F.col("model") == F.lit(model)).select((F.col(LABEL) - F.col("prediction")).alias("_e"))
    spread = errors.agg(F.percentile_approx("_e", [tail, 1 - tail], accuracy).alias("_q"), F.count("_e").alias("residuals"))
    center = F.col("predicted_gdp_pc_growth_next_year")
    return scored.join(F.broadcast(spread)).select(*scored.columns, (center + F.col("_q")[0]).alias("lower"), (center + F.col("_q")[1]).alias("upper"), "residuals")


def feature_importance(targets: DataFrame, model: str | None) -> DataFrame:
    """Normalised importance per feature of ``model`` refitted on all target rows; empty without a model."""
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    weights = [1.0] * len(FEATURES)
    if model not in (None, "last_value"):
        fitted = pipeline(model, training_means(targets)).fit(targets)
        last = fitted.stages[-1]
        if model == "linear":
            filled = fitted.stages[0].transform(targets)
            stds = filled.agg(*[F.stddev_samp(f"_f_{c}").alias(c) for c in FEATURES]).first()
            weights = [abs(float(w)) * float(stds[c] or 0.0) for w, c in zip(last.coefficients.toArray(), FEATURES)]
        else:
            weights = [float(w) for w in last.featureImportances.toArray()]
    total = sum(weights)
    norm = [w / total if total > 0 else 1.0 / len(weights) for w in weights]
    df = targets.sparkSession.createDataFrame(list(zip(FEATURES, norm)) if model else [], schema)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select("feature", F.lit(model).cast("string").alias("model"), "importance",
                     F.row_number().over(w).cast("long").alias("rank"))


def baseline_metrics(targets: DataFrame) -> DataFrame:
    """Last-value forecast errors per validation fold (rows with current growth).

    Fold ``v`` validates on the target rows of year ``v``, for every year but
    the first, so the rows are read directly without building the folds.
    """
    first = targets.agg(F.min("year")).first()[0]
    rows = targets.where((F.col("year") > F.lit(first)) & F.col("gdp_pc_growth").isNotNull())
    err = F.col("gdp_pc_growth") - F.col(LABEL)
    return rows.groupBy(F.col("year").alias("fold_year")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))
