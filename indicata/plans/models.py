"""The six panel models, from landing tables to marts.

    raw_country_dim ------> stg_country
    raw_indicators_long --> stg_indicators -> int_country_year_wide -> mart_risk_scores
                                                   '-> int_country_year_features -> mart_targets

Each model is a function of DataFrames, so a chain of them is a single logical
plan. Shuffles along the chain: the wide pivot aggregates partially before it
shuffles on (country, year); the features window shuffles the (much smaller)
wide table on country; the risk scores rank within year (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import nan_to_null, utc_date
from indicata.operators.ranking import percentile_scores
from indicata.operators.snapshot import latest_snapshot
from indicata.plans import panel_spec as spec
from indicata.plans.risk import risk_blocks


def stage_countries(raw: DataFrame) -> DataFrame:
    """Project a dimension load: renamed key, load date; no trimming."""
    return (raw.where(F.col("country_iso3").isNotNull())
            .select(F.col("country_iso3").alias("country_code"), "country_name", "region",
                    "income_level", "lending_type", "capital_city", "capital_lat", "capital_lon",
                    utc_date("load_ts").alias("date_loaded")))


def stage_indicators(raw: DataFrame) -> DataFrame:
    """Project an observation load: renamed key, NaN as NULL, load date."""
    return (raw.where(F.col("country_iso3").isNotNull())
            .select(F.col("country_iso3").alias("country_code"), "year", "indicator_code",
                    "indicator_name", nan_to_null("value").alias("value"),
                    utc_date("load_ts").alias("date_loaded")))


def stg_country(raw_country_dim: DataFrame) -> DataFrame:
    """Newest dimension load, staged."""
    return stage_countries(latest_snapshot(raw_country_dim))


def stg_indicators(raw_indicators_long: DataFrame) -> DataFrame:
    """Newest observation load, staged; NULL values kept."""
    return stage_indicators(latest_snapshot(raw_indicators_long))


def long_to_wide(stg: DataFrame, mapping: dict | None = None, keys=("country_code", "year"),
                 code_col: str = "indicator_code", value_col: str = "value",
                 extra_aggs=None) -> DataFrame:
    """Pivot long observations to one row per key with one column per code.

    Each column is the greatest value among rows with exactly that code, so
    repeated rows cannot change it. Conditional aggregates do this in one
    shuffle (``groupBy().pivot()`` would add a second), and the partial
    aggregate collapses repeated keys before anything is shuffled.
    """
    mapping = mapping or spec.INDICATOR_COLUMNS
    aggs = [F.max(F.when(F.col(code_col) == F.lit(code), F.col(value_col))).alias(name)
            for code, name in mapping.items()]
    return stg.groupBy(*keys).agg(*aggs, *(extra_aggs or []))


def int_country_year_wide(stg: DataFrame) -> DataFrame:
    """Country-year panel with the eleven indicator columns and load date."""
    return long_to_wide(stg, extra_aggs=[F.max("date_loaded").alias("date_loaded")])


def lag_features(df: DataFrame, entity: str = "country_code", time: str = "year",
                 cols=None) -> DataFrame:
    """Add previous-row values ``lag_<col>`` and changes ``d_<col>``.

    Rows, not calendar periods: across a missing year the previous row is the
    previous existing one. All lags share one window, so one shuffle and one
    sort serve them all.
    """
    cols = cols or spec.LAGGED
    w = Window.partitionBy(entity).orderBy(time)
    out = df
    for c in cols:
        out = out.withColumn(f"lag_{c}", F.lag(c).over(w))
    for c in cols:
        out = out.withColumn(f"d_{c}", F.col(c) - F.col(f"lag_{c}"))
    return out


def int_country_year_features(wide: DataFrame) -> DataFrame:
    """Wide panel plus seven lags and seven changes (28 columns)."""
    return lag_features(wide)


def next_row_target(df: DataFrame, source: str = spec.TARGET_SOURCE, target: str = spec.TARGET,
                    entity: str = "country_code", time: str = "year") -> DataFrame:
    """Attach the next row's value as the target, then keep rows that have one."""
    w = Window.partitionBy(entity).orderBy(time)
    return df.withColumn(target, F.lead(source).over(w)).where(F.col(target).isNotNull())


def mart_targets(features: DataFrame) -> DataFrame:
    """Features with next-row per-person growth; rows without it dropped."""
    return next_row_target(features)


def risk_subscores(wide: DataFrame, carry=()) -> DataFrame:
    """Five 0-100 percentile subscores per country-year, ranked within year."""
    return percentile_scores(wide, ["country_code", "year"], "year", spec.RISK_COMPONENTS, carry=carry)


def mart_risk_scores(wide: DataFrame) -> DataFrame:
    """Internal, external and overall risk, high-risk flag and band."""
    scored = risk_subscores(wide, carry=["date_loaded"])
    return risk_blocks(scored).select(
        "country_code", "year", "date_loaded", "internal_components", "external_components",
        "risk_internal_score", "risk_external_score", "overall_components", "risk_overall_score",
        "high_risk_flag", "risk_band")


def build_models(raw_indicators_long: DataFrame, raw_country_dim: DataFrame) -> dict:
    """All six models as lazy DataFrames, keyed by name."""
    stg_c = stg_country(raw_country_dim)
    stg_i = stg_indicators(raw_indicators_long)
    wide = int_country_year_wide(stg_i)
    features = int_country_year_features(wide)
    return {
        "stg_country": stg_c,
        "stg_indicators": stg_i,
        "int_country_year_wide": wide,
        "int_country_year_features": features,
        "mart_targets": mart_targets(features),
        "mart_risk_scores": mart_risk_scores(wide),
    }
