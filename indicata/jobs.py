"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landing
tables as ``<name>.parquet``. Jobs that write (appends, refreshed models,
report tables) write under the session's shared folder (see ``settings``)
and return what they wrote.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.functions import columns as fn
from indicata.operators import quality, reshape, segments, sketches, snapshot
from indicata.operators.history import LoadHistory
from indicata.plans import checks, completion, forecast, models, publish, realtime, refresh, reports, risk_forecast, risk_validation
from indicata.plans import panel_spec as spec
from indicata.settings import checkpoint, new_output_dir, shared_dir
from indicata.sources import ingest, pages, tables
from indicata.streaming import ingest_stream, live_scores


def _raw(spark: SparkSession, data_dir: str):
    return tables.read_indicators(spark, data_dir), tables.read_countries(spark, data_dir)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.int_country_year_wide(models.stg_indicators(tables.read_indicators(spark, data_dir)))


# ------------------------------------------------------------------ models

def stg_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest dimension load with a renamed key and its load date."""
    return models.stg_country(tables.read_countries(spark, data_dir))


def stg_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest observation load with a renamed key, NaN as NULL and load date."""
    return models.stg_indicators(tables.read_indicators(spark, data_dir))


def int_country_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year with eleven indicator columns."""
    return _wide(spark, data_dir)


def int_country_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel with previous-row values and changes of seven indicators."""
    return models.int_country_year_features(_wide(spark, data_dir))


def mart_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with next-row per-person growth as the target; rows without it dropped."""
    return models.mart_targets(models.int_country_year_features(_wide(spark, data_dir)))


def risk_subscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five within-year percentile subscores per country-year."""
    return models.risk_subscores(_wide(spark, data_dir))


def mart_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal, external and overall risk, flag and band per country-year."""
    return models.mart_risk_scores(_wide(spark, data_dir))


# ------------------------------------------------------------------ refresh and checks

def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six models of a data folder, replacing the earlier ones; report materialization and row counts."""
    return refresh.refresh_models(spark, tables.table_path(data_dir, tables.INDICATORS_TABLE),
                                  tables.table_path(data_dir, tables.COUNTRY_TABLE), _own_dir(spark, "models", data_dir))


def _own_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The shared folder of a job that goes on where its last run over the same data ended."""
    return f"{shared_dir(spark)}/{purpose}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly fetched runs ingested, models, checks and forecasts rebuilt, and all published at once; risk scores with forecasts."""
    ind, dim = _raw(spark, data_dir)
    stored = {tables.INDICATORS_TABLE: ind, tables.COUNTRY_TABLE: dim}
    return publish.refresh_and_publish(tables.read_pages(spark, data_dir), stored, _own_dir(spark, "published", data_dir), f"{shared_dir(spark)}/fold_predictions")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 27 declared checks over the six models; write and return the report.

    The models are built in one plan per model; the two that feed others (the
    wide panel and the features) are materialised once, the rest are checked
    as they are computed.
    """
    ind, dim = _raw(spark, data_dir)
    out = new_output_dir(spark, "quality")
    stg_c, stg_i = models.stg_country(dim), models.stg_indicators(ind)
    wide = checkpoint(models.int_country_year_wide(stg_i))
    features = checkpoint(models.int_country_year_features(wide))
    built = {"stg_country": stg_c, "stg_indicators": stg_i, "int_country_year_wide": wide,
             "int_country_year_features": features, "mart_targets": models.mart_targets(features),
             "mart_risk_scores": models.mart_risk_scores(wide)}
    checks.declared_checks(built).coalesce(1).write.mode("overwrite").parquet(f"{out}/quality_report")
    return spark.read.parquet(f"{out}/quality_report")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged dimension rows with a NULL region or income level, one row per column."""
    return checks.staged_nulls(stg_country(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity codes occurring more than once in the staged dimension."""
    return checks.staged_duplicate_codes(stg_country(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged observations whose entity code has no staged dimension row."""
    return checks.orphan_observations(stg_indicators(spark, data_dir), stg_country(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income levels outside the accepted four, with row counts, over all loads."""
    return checks.unaccepted_income_levels(tables.read_countries(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged (country, year, code) keys occurring more than once."""
    return checks.duplicate_observation_keys(stg_indicators(spark, data_dir))


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observation rows whose year is before 2020."""
    return checks.early_observations(tables.read_indicators(spark, data_dir))


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-load valued observations whose entity never has a region in any dimension load."""
    ind, dim = _raw(spark, data_dir)
    return checks.newest_values_without_region(ind, dim)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with unemployment outside 0..100."""
    return checks.unemployment_out_of_range(_wide(spark, data_dir))


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored indicator codes that are on the deny list."""
    return checks.denied_codes(tables.read_indicators(spark, data_dir))


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose per-person growth is NULL in every panel row."""
    return checks.growth_never_reported(_wide(spark, data_dir))


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose public debt ratio has a single distinct value."""
    return checks.constant_public_debt(_wide(spark, data_dir))


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows whose capital city is empty after trimming spaces."""
    return checks.empty_capitals(tables.read_countries(spark, data_dir))


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel years where under three quarters of rows carry inflation."""
    return checks.sparse_inflation_years(_wide(spark, data_dir))


RECENCY_AS_OF = "2026-01-10T00:00:00Z"


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing tables without a load in the 30 days before a fixed check date."""
    ind, dim = _raw(spark, data_dir)
    return checks.stale_tables({tables.INDICATORS_TABLE: ind, tables.COUNTRY_TABLE: dim}, RECENCY_AS_OF, 30)


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-code row counts that differ between staged observations and dimension."""
    return checks.code_cardinality(stg_indicators(spark, data_dir), stg_country(spark, data_dir))


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel versus target row counts per year, fully outer joined."""
    wide = checkpoint(_wide(spark, data_dir))
    return checks.panel_vs_target_rows(wide, models.mart_targets(models.int_country_year_features(wide)))


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, whether the target mart has fewer rows than the feature panel."""
    features = checkpoint(models.int_country_year_features(_wide(spark, data_dir)))
    return checks.targets_fewer_than_features(models.mart_targets(features), features)


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set difference of the two newest observation loads on key and rounded value."""
    return checks.newest_loads_diff(tables.read_indicators(spark, data_dir))


def check_sequential_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose year does not follow the country's previous row by one."""
    return checks.year_gaps(_wide(spark, data_dir))


def check_fetch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts of a run that overlap the next one or have no positive length."""
    return checks.overlapping_fetches(tables.read_pages(spark, data_dir))


DATA_TESTS = [
    check_not_null, check_unique, check_relationships, check_accepted_values, check_unique_combination,
    check_expression_is_true, check_relationships_where, check_accepted_range, check_not_accepted_values,
    check_at_least_one, check_not_constant, check_not_empty_string, check_not_null_proportion, check_recency,
    check_cardinality_equality, check_equal_rowcount, check_fewer_rows_than, check_equality, check_sequential_years,
    check_fetch_overlap,
]


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and status of all twenty data tests, each counted by its own formula; written as a table."""
    report = checks.report_failures({test.__name__: test(spark, data_dir) for test in DATA_TESTS})
    return _stored(report, f"{new_output_dir(spark, 'quality')}/data_test_report")


# ------------------------------------------------------------------ snapshots and loads

def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest observation load, unchanged."""
    return snapshot.latest_snapshot(tables.read_indicators(spark, data_dir))


SNAPSHOT_AS_OF = "2025-03-01T00:00:00Z"


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations staged as they stood at a given time (newest load not after it)."""
    raw = tables.read_indicators(spark, data_dir)
    return models.stage_indicators(snapshot.snapshot_as_of(raw, SNAPSHOT_AS_OF))


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observation loads as validity ranges; loads that an earlier run has stored are not read again."""
    content = T.StructType([f for f in tables.INDICATORS_SCHEMA.fields if f.name not in ("load_ts", "run_id")])
    history = LoadHistory(spark, _own_dir(spark, "observation-history", data_dir), content)
    history.add(tables.read_indicators(spark, data_dir))
    return history.ranges()


def dedupe_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation key, from that key's own most recent load."""
    return snapshot.latest_row_per_key(tables.read_indicators(spark, data_dir))


def load_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or revised between the two newest observation loads."""
    return reports.load_revision_diff(tables.read_indicators(spark, data_dir))


def income_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of each entity's income level across dimension loads."""
    return reports.income_level_history(tables.read_countries(spark, data_dir))


def income_asof_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation load's entities with the income level in force at load time."""
    ind, dim = _raw(spark, data_dir)
    return reports.income_asof_loads(ind, dim)


def load_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar spanning the loads, end excluded, with loads per day."""
    return reports.load_date_spine(tables.read_indicators(spark, data_dir))


def year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free number series covering the observed years."""
    return reports.year_series(tables.read_indicators(spark, data_dir))


def fetch_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts of the fetch log whose id does not follow the next lower one, a sign of lost rows."""
    gaps = quality.sequential_values(tables.read_pages(spark, data_dir), "fetch_id")
    return gaps.withColumnRenamed("_previous", "previous_fetch_id")


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct indicator codes, most frequent first, with their positions."""
    return reports.column_values(tables.read_indicators(spark, data_dir), "indicator_code")


def column_values_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes to pivot by: as stored, of early years only, and of a missing table; the panel codes where there are none."""
    stored = tables.read_indicators(spark, data_dir)
    missing = tables.read_if_exists(spark, tables.table_path(data_dir, "raw_indicators_retired"))
    requests = {"stored": (stored, None), "filtered": (stored, "year < 1900"), "missing": (missing, None)}
    parts = [reports.column_values_or_default(df, "indicator_code", spec.PANEL_CODES, where).select(F.lit(name).alias("request"), "*")
             for name, (df, where) in requests.items()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ reshaping

def unpivot_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel back as one row per indicator column, NULLs kept."""
    return reports.unpivot_wide_panel(_wide(spark, data_dir))


def indicator_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per panel code for each staged country and year."""
    return reports.indicator_count_pivot(stg_indicators(spark, data_dir))


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension columns except the load stamps, prefixed with 'dim_'."""
    return reshape.star(tables.read_countries(spark, data_dir), except_=["LOAD_TS", "run_id"], prefix="dim_")


def nullcheck_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension with empty strings turned into NULL."""
    return reshape.nullcheck_table(tables.read_countries(spark, data_dir))


def union_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest loads of both landing tables unioned over their column superset."""
    ind, dim = _raw(spark, data_dir)
    return reshape.union_relations(
        {tables.COUNTRY_TABLE: snapshot.latest_snapshot(dim),
         tables.INDICATORS_TABLE: snapshot.latest_snapshot(ind)},
        source_column_name="_source_relation")


def union_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table named raw_* unioned, all loads, tagged with its source."""
    tables.register_views(spark, data_dir)
    return reshape.union_relations(reshape.relations_by_prefix(spark, "raw_"),
                                   source_column_name="_source_relation")


def mart_country_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature panel with region and income level attached."""
    features = models.int_country_year_features(_wide(spark, data_dir))
    return reports.mart_country_year_features(features, stg_country(spark, data_dir))


def missing_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year cells from 2020 to 2025 missing from the panel."""
    return reports.missing_country_years(stg_country(spark, data_dir), _wide(spark, data_dir))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and indicator, the share of panel rows with a value."""
    return reports.indicator_coverage(_wide(spark, data_dir))


# ------------------------------------------------------------------ scalar functions

def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged observations with an MD5 key of country, year and code."""
    stg = stg_indicators(spark, data_dir)
    return stg.select("country_code", "year", "indicator_code",
                      fn.surrogate_key("country_code", "year", "indicator_code").alias("obs_key"))


def safe_add_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public plus external debt ratio, NULL counted as zero."""
    return _wide(spark, data_dir).select("country_code", "year",
                                         fn.safe_add("gov_debt_gdp", "ext_debt_gni").alias("debt_sum"))


def safe_subtract_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output growth less inflation and unemployment, NULL counted as zero."""
    return _wide(spark, data_dir).select(
        "country_code", "year", fn.safe_subtract("gdp_growth", "inflation", "unemployment").alias("growth_gap"))


def safe_divide_debt_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """External debt over reserve cover, NULL on a zero or missing divisor."""
    return _wide(spark, data_dir).select(
        "country_code", "year", fn.safe_divide("ext_debt_gni", "reserves_months_imports").alias("debt_to_reserves"))


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of every requested URL by text rules."""
    return tables.read_pages(spark, data_dir).select("fetch_id", fn.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of every requested URL by text rules."""
    return tables.read_pages(spark, data_dir).select("fetch_id", fn.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date, per_page and page parameters of every requested URL."""
    return tables.read_pages(spark, data_dir).select(
        "fetch_id", fn.url_parameter("url", "date").alias("param_date"),
        fn.url_parameter("url", "per_page").alias("param_per_page"),
        fn.url_parameter("url", "page").alias("param_page"))


def capital_shift_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each entity's capital moved between its two newest dimension loads."""
    return reports.capital_shift_distance(tables.read_countries(spark, data_dir))


def nearest_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged entity's nearest other capital by great-circle distance."""
    return reports.nearest_capital(stg_country(spark, data_dir))


# ------------------------------------------------------------------ risk reports

def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.mart_risk_scores(_wide(spark, data_dir))


def region_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores summarised by region and year."""
    return reports.region_risk_summary(_mart(spark, data_dir), stg_country(spark, data_dir))


def top_risk_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten riskiest countries per year, ties kept."""
    return reports.top_risk_countries(_mart(spark, data_dir), 10)


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall risk scores per year in ten equal-width buckets."""
    return reports.risk_score_histogram(_mart(spark, data_dir), 10)


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of risk band between consecutive panel rows of a country."""
    return reports.risk_band_transitions(_mart(spark, data_dir))


def risk_scores_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart recomputed for every stored observation load."""
    return reports.risk_scores_by_vintage(tables.read_indicators(spark, data_dir))


def latest_country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest scored year per country with region, income, growth and risk."""
    return reports.latest_country_profile(_wide(spark, data_dir), stg_country(spark, data_dir))


def weighted_internal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal risk as 70% public debt and 30% macro stress."""
    return reports.weighted_scores(_wide(spark, data_dir)).select(
        "country_code", "year", "growth_score", "macro_stress", "risk_internal_weighted")


def weighted_external_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """External risk as a 40/40/20 weighted mean needing two of three inputs."""
    return reports.weighted_scores(_wide(spark, data_dir)).select(
        "country_code", "year", "external_present", "risk_external_weighted")


def weighted_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted overall score, three high-risk flags and a coverage flag."""
    return reports.weighted_scores(_wide(spark, data_dir)).select(
        "country_code", "year", "risk_internal_weighted", "risk_external_weighted", "risk_overall_weighted",
        "high_internal_risk_flag", "high_external_risk_flag", "high_overall_risk_flag", "coverage_flag")


def risk_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of each component to the overall risk score, and its change since the country's previous row."""
    return reports.risk_score_drivers(_wide(spark, data_dir))


def population_weighted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores weighted by population, overall and per region and income level, and people in high-risk countries."""
    population = snapshot.latest_snapshot(tables.read_table(spark, data_dir, tables.POPULATION_TABLE))
    return reports.population_weighted_risk(_mart(spark, data_dir), stg_country(spark, data_dir), population)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every pair of panel indicators."""
    return reports.indicator_correlations(checkpoint(_wide(spark, data_dir)))


def risk_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk row would be low, medium or high under any other weighting of its subscores."""
    wide = checkpoint(_wide(spark, data_dir))
    return risk_validation.weight_sensitivity(models.risk_subscores(wide), models.mart_risk_scores(wide))


def risk_score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the built and the weighted risk scores tell, year by year, whose output per person shrinks next."""
    wide = checkpoint(_wide(spark, data_dir))
    targets = models.mart_targets(models.int_country_year_features(wide))
    return risk_validation.score_validation(targets, models.mart_risk_scores(wide), reports.weighted_scores(wide))


# ------------------------------------------------------------------ approximate answers

def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct entities per observation load."""
    return sketches.approx_distinct(tables.read_indicators(spark, data_dir), ["load_ts"], "country_iso3",
                                    alias="approx_countries")


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per indicator and year."""
    return sketches.approx_quantiles(stg_indicators(spark, data_dir), ["indicator_code", "year"], "value",
                                     {"p50": 0.5, "p90": 0.9})


def approx_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five percentile subscores approximated from quantile sketches."""
    return sketches.approx_percentile_scores(_wide(spark, data_dir), ["country_code", "year"], "year",
                                             spec.RISK_COMPONENTS)


# ------------------------------------------------------------------ ingest

def paged_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One counted body per run, endpoint and page of the fetch log."""
    return pages.paged_json_source(tables.read_pages(spark, data_dir))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, retries, failed pages and items per fetched run and endpoint."""
    return ingest.run_report(tables.read_pages(spark, data_dir))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every fetched run into new landing tables; rows appended per run and table."""
    target = new_output_dir(spark, "landing")
    return ingest.ingest_runs(tables.read_pages(spark, data_dir), target)


def _append_only(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    api = tables.read_pages(spark, data_dir)
    target = new_output_dir(spark, "landing")
    prepared = ingest.prepare(api)
    rows_of = ingest.country_rows if table == tables.COUNTRY_TABLE else ingest.observation_rows
    version = time.time_ns()
    ingest.write_runs(rows_of(api, prepared=prepared), target, table, version)
    ingest.record_runs(prepared["outcomes"], target, [table], version)
    return ingest.read_landing(spark, target, table)


def fetch_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both endpoints of a saved feed fetched page by page and each run appended as one load; pages, retries and rows."""
    return ingest.ingest_saved_feed(tables.read_table(spark, data_dir, tables.FEED_TABLE), new_output_dir(spark, "landing"))


def ingest_country_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country pages of completed runs appended as dimension loads; returns the rows."""
    return _append_only(spark, data_dir, tables.COUNTRY_TABLE)


def ingest_observation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator pages of completed runs appended as observation loads; returns the rows."""
    return _append_only(spark, data_dir, tables.INDICATORS_TABLE)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation items of completed runs that are not appended, with the reason; quarantined."""
    target = new_output_dir(spark, "quarantine")
    ingest.observation_rejects(tables.read_pages(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ forecasting

def _targets_and_features(spark: SparkSession, data_dir: str):
    # Both are read many times by the fold builder, fits and scoring: materialise once.
    features = checkpoint(models.int_country_year_features(_wide(spark, data_dir)))
    return checkpoint(models.mart_targets(features)), features


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window fold assignment of the target rows."""
    targets, _ = _targets_and_features(spark, data_dir)
    return forecast.temporal_split(targets)


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the last-value forecast on every validation fold."""
    targets, _ = _targets_and_features(spark, data_dir)
    return forecast.baseline_metrics(targets)


def _fold_predictions(spark: SparkSession, targets: DataFrame) -> DataFrame:
    return forecast.stored_fold_predictions(targets, f"{shared_dir(spark)}/fold_predictions")


def expanding_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and model: sizes, RMSE and MAE of models refitted fold by fold."""
    targets, _ = _targets_and_features(spark, data_dir)
    return forecast.backtest_metrics(_fold_predictions(spark, targets))


def _leaderboard(spark: SparkSession, targets: DataFrame, out: str) -> DataFrame:
    return _stored(forecast.leaderboard(_fold_predictions(spark, targets)), f"{out}/mart_ml_leaderboard")


def mart_ml_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models compared across folds by pooled RMSE; the winner is refitted and kept."""
    targets, features = _targets_and_features(spark, data_dir)
    out = new_output_dir(spark, "forecast")
    board = _leaderboard(spark, targets, out)
    best = forecast.winner(board)
    if best not in (None, "last_value"):
        forecast.refit_and_score(targets, features, best, model_path=f"{out}/winning_model")
    return board


def mart_ml_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-row growth forecasts for every country-year from the winning model."""
    targets, features = _targets_and_features(spark, data_dir)
    out = new_output_dir(spark, "forecast")
    best = forecast.winner(_leaderboard(spark, targets, out))
    scored = forecast.refit_and_score(targets, features, best, model_path=f"{out}/winning_model")
    return _stored(scored, f"{out}/mart_ml_scoring")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model's forecasts with a 90% interval from its validation errors."""
    targets, features = _targets_and_features(spark, data_dir)
    out = new_output_dir(spark, "forecast")
    best = forecast.winner(_leaderboard(spark, targets, out))
    scored = forecast.refit_and_score(targets, features, best)
    return _stored(forecast.with_intervals(scored, _fold_predictions(spark, targets), best), f"{out}/forecast_intervals")


def mart_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised feature importance of the winning model refitted on all targets."""
    targets, _ = _targets_and_features(spark, data_dir)
    out = new_output_dir(spark, "forecast")
    best = forecast.winner(_leaderboard(spark, targets, out))
    return _stored(forecast.feature_importance(targets, best), f"{out}/mart_feature_importance")


def high_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each country's next row is high risk; the forecasts and their error per year are written as tables."""
    wide = checkpoint(_wide(spark, data_dir))
    out = new_output_dir(spark, "forecast")
    found = _stored(risk_forecast.forecast_high_risk(models.mart_risk_scores(wide), models.int_country_year_features(wide)), f"{out}/high_risk_forecast")
    _stored(risk_forecast.validation_error(found), f"{out}/high_risk_validation")
    return found.drop(risk_forecast.SHARE)


def realtime_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts that each stored load would have given at its time, against later reports; the error per load is written as a table."""
    out = new_output_dir(spark, "forecast")
    found = _stored(realtime.realtime_backtest(tables.read_indicators(spark, data_dir), f"{shared_dir(spark)}/fold_predictions"), f"{out}/realtime_backtest")
    _stored(realtime.error_by_load(found), f"{out}/realtime_error")
    return found


def completed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel cell with an estimate that doesn't use its own value; the filled panel and the error on known values are written as tables."""
    out = new_output_dir(spark, "completed")
    cells = _stored(completion.estimate_cells(_wide(spark, data_dir)), f"{out}/cells")
    _stored(completion.completed_wide(cells), f"{out}/panel")
    _stored(completion.estimation_error(cells), f"{out}/error")
    return cells.drop(completion.CARRIED)


# ------------------------------------------------------------------ streaming

def live_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores kept current while the pages of several overlapping runs arrive in the order of time."""
    log = tables.read_pages(spark, data_dir).unionByName(tables.read_table(spark, data_dir, tables.FEED_TABLE))
    return live_scores.replay_feed(log, new_output_dir(spark, "live"))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch-log rows ingested as a stream; the observation rows appended in the end."""
    return ingest_stream.stream_ingest_pages(spark, tables.table_path(data_dir, tables.PAGES_TABLE),
                                             new_output_dir(spark, "stream-landing"))


def stream_latest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest-load wide panel maintained while observation loads stream in."""
    return ingest_stream.stream_latest_panel(spark, tables.table_path(data_dir, tables.INDICATORS_TABLE),
                                             new_output_dir(spark, "stream-panel"))


# ------------------------------------------------------------------ feed diagnostics

def indicator_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a country's indicator moved to a new lasting level, over all years ever loaded."""
    newest = snapshot.latest_row_per_key(tables.read_indicators(spark, data_dir))
    return segments.level_segments(newest, ["country_iso3", "indicator_code"], "year", "value")


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-load observations more than five robust deviations from their indicator-year median."""
    return reports.indicator_outliers(stg_indicators(spark, data_dir))


def risk_band_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how risk bands moved between the two newest data vintages."""
    return reports.risk_band_stability(tables.read_indicators(spark, data_dir))


def fetch_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched run and endpoint: latency quantiles, timeouts and retries sent to another host."""
    return ingest.fetch_latency_summary(tables.read_pages(spark, data_dir))


def panel_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and year, missing panel cells and how many carrying the previous row forward would fill."""
    return reports.panel_fill_audit(_wide(spark, data_dir))
