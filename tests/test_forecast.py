"""Forecasting laws: folds never look ahead, metrics are consistent."""

from __future__ import annotations

import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from indicata import jobs
from indicata.plans import forecast


def test_folds_never_train_on_their_year_or_later(spark, small_dir):
    split = jobs.temporal_split(spark, small_dir)
    assert split.where((F.col("role") == "train") & (F.col("year") >= F.col("fold_year"))).count() == 0
    targets = jobs.mart_targets(spark, small_dir)
    years = sorted(r[0] for r in targets.select("year").distinct().collect())
    assert sorted(r[0] for r in split.select("fold_year").distinct().collect()) == years[1:]


def test_leaderboard_laws(spark, small_dir):
    targets = jobs.mart_targets(spark, small_dir)
    preds = forecast.fold_predictions(targets, models=["last_value", "linear"])
    board = forecast.leaderboard(preds).collect()
    assert sum(1 for r in board if r.is_best) == 1
    for r in board:
        assert 0 <= r.mae <= r.rmse
    backtest = forecast.backtest_metrics(preds).collect()
    assert {r.model for r in backtest} == {"last_value", "linear"}


def test_baseline_matches_last_value_rows(spark, small_dir):
    targets = jobs.mart_targets(spark, small_dir)
    base = {r.fold_year: r for r in forecast.baseline_metrics(targets).collect()}
    for fold_year, r in base.items():
        rows = targets.where((F.col("year") == fold_year) & F.col("gdp_pc_growth").isNotNull()).collect()
        errs = [x.gdp_pc_growth - x.target_gdp_pc_growth_next_year for x in rows]
        assert r.n == len(errs)
        assert abs(r.bias - sum(errs) / len(errs)) < 1e-9


def test_scoring_covers_every_feature_row(spark, small_dir):
    features = jobs.int_country_year_features(spark, small_dir)
    targets = jobs.mart_targets(spark, small_dir)
    scored = forecast.refit_and_score(targets, features, "linear")
    assert scored.count() == features.count()
    assert scored.where(F.col("predicted_gdp_pc_growth_next_year").isNull()).count() == 0
    imp = forecast.feature_importance(targets, "linear").collect()
    assert len(imp) == 25 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9


def test_r2_by_hand(spark):
    """Labels 1, 2, 3 and 6 have squares of 14 around their mean; the errors of the forecasts have squares of 7."""
    rows = [(2021 + i // 2, "A", 2020, label, label + error, "m", 4) for i, (label, error) in enumerate([(1.0, 1.0), (2.0, -1.0), (3.0, 1.0), (6.0, 2.0)])]
    board = forecast.leaderboard(spark.createDataFrame(rows, forecast.PREDICTIONS)).collect()
    assert [(r.folds, r.n_validation, r.rank, r.is_best) for r in board] == [(2, 4, 1, True)]
    assert abs(board[0].r2 - 0.5) < 1e-12 and abs(board[0].rmse - (7 / 4) ** 0.5) < 1e-12 and board[0].mae == 1.25


def test_no_folds_give_an_empty_leaderboard(spark, small_dir):
    targets = jobs.mart_targets(spark, small_dir)
    one_year = targets.where(F.col("year") == targets.agg(F.min("year")).first()[0])
    board = forecast.leaderboard(forecast.fold_predictions(one_year))
    assert board.count() == 0 and forecast.winner(board) is None
    assert forecast.refit_and_score(one_year, one_year, None).count() == 0
    assert forecast.feature_importance(one_year, None).count() == 0


def test_a_saved_model_takes_raw_features(spark, small_dir):
    features, targets = jobs.int_country_year_features(spark, small_dir), jobs.mart_targets(spark, small_dir)
    path = tempfile.mkdtemp(prefix="model-") + "/model"
    direct = forecast.refit_and_score(targets, features, "random_forest", path)
    loaded = forecast.forecast_with(PipelineModel.load(path), features, None, "random_forest")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, direct.collect()))


def test_a_fold_trains_in_as_few_tasks_as_its_rows_need(spark, small_dir, monkeypatch):
    """Boosting starts hundreds of jobs, so the tasks of a small fold must not follow the partitions of the table."""
    targets = jobs.mart_targets(spark, small_dir).repartition(12, "country_code")
    stats = forecast.fold_means(targets)
    last = max(stats)
    small = forecast.training_vectors(targets, last, stats[last])
    assert small.rdd.getNumPartitions() == 1 and small.count() == stats[last]["rows"]
    monkeypatch.setattr(forecast, "ROWS_PER_TASK", -(-stats[last]["rows"] // 3))
    larger = forecast.training_vectors(targets, last, stats[last])
    assert larger.rdd.getNumPartitions() == 3 and larger.count() == stats[last]["rows"]


def test_the_fingerprint_follows_the_settings(spark, small_dir, monkeypatch):
    targets = jobs.mart_targets(spark, small_dir)
    before = forecast.fingerprint(targets)
    assert forecast.fingerprint(targets) == before
    monkeypatch.setattr(forecast, "SEED", 7)
    assert forecast.fingerprint(targets) != before


def test_the_model_jobs_agree(spark, small_dir):
    """All candidates are fitted on every fold, and the winner of the leaderboard is the model that scores."""
    board = jobs.mart_ml_leaderboard(spark, small_dir).collect()
    assert sorted(r.model for r in board) == forecast.MODELS
    assert [r.rank for r in sorted(board, key=lambda r: r.rmse)] == [1, 2, 3, 4]
    best = next(r.model for r in board if r.is_best)
    folds = jobs.expanding_window_backtest(spark, small_dir).collect()
    assert len(folds) == 4 * board[0].folds
    pooled = sum(r.rmse**2 * r.n_validation for r in folds if r.model == best) / sum(r.n_validation for r in folds if r.model == best)
    assert abs(pooled**0.5 - min(r.rmse for r in board)) < 1e-9
    scored = jobs.mart_ml_scoring(spark, small_dir)
    assert {r[0] for r in scored.select("model").distinct().collect()} == {best}
    assert scored.count() == jobs.int_country_year_features(spark, small_dir).count()
    importance = jobs.mart_feature_importance(spark, small_dir).collect()
    assert {r.model for r in importance} == {best} and abs(sum(r.importance for r in importance) - 1) < 1e-9
