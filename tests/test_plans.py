"""Physical-plan properties: no Python in the hot path, expected exchanges, pushdown."""

from __future__ import annotations

import pytest

from indicata import jobs

LAZY_JOBS = [
    "stg_country", "stg_indicators", "int_country_year_wide", "int_country_year_features", "mart_targets",
    "risk_subscores", "mart_risk_scores", "check_not_null", "check_unique", "check_relationships",
    "check_unique_combination", "check_relationships_where", "check_accepted_range", "check_at_least_one",
    "check_not_constant", "check_not_null_proportion", "check_cardinality_equality", "check_equal_rowcount",
    "check_fewer_rows_than", "check_equality", "check_sequential_years", "check_fetch_overlap",
    "surrogate_keys", "url_host", "url_path", "url_parameter", "safe_add_debt", "capital_shift_distance",
    "income_asof_loads", "income_level_history", "load_revision_diff", "dedupe_latest_per_key",
    "top_risk_countries", "region_risk_summary", "risk_band_transitions", "risk_scores_by_vintage",
    "weighted_risk_flags", "approx_risk_percentiles", "approx_indicator_quantiles", "paged_json_source",
    "ingest_run_report", "unpivot_wide_panel", "indicator_count_pivot", "union_raw_tables",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_job_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_wide_pivot_is_one_exchange_with_pushdown(spark, small_dir):
    plan = _plan(jobs.int_country_year_wide(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(load_ts), EqualTo(load_ts" in plan
    assert "indicator_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_features_add_one_exchange_by_entity(spark, small_dir):
    plan = _plan(jobs.int_country_year_features(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Window [") == 1


def test_bucketed_model_tables_need_no_shuffle(spark, small_dir):
    import tempfile

    from indicata.plans import checks, models, refresh
    from indicata.sources import tables

    target = tempfile.mkdtemp(prefix="models-")
    m = refresh.materialize_models(spark, tables.table_path(small_dir, "raw_indicators_long"),
                                   tables.table_path(small_dir, "raw_country_dim"), target)
    assert "Exchange" not in _plan(models.int_country_year_features(m["int_country_year_wide"]))
    assert "Exchange" not in _plan(models.mart_targets(m["int_country_year_features"]))
    key_check = checks.model_checks("t", m["mart_targets"], ["country_code", "year"], ["country_code", "year"])
    assert "Exchange hashpartitioning" not in _plan(key_check)
