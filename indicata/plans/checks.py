"""The project's data checks bound to its tables and models.

Each function returns the violations of one check in a fixed shape; an empty
result means the check passes. ``quality_report`` evaluates the 27 checks the
models declare in one grouped pass per model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.functions.columns import utc_timestamp
from indicata.operators import quality as q
from indicata.operators.snapshot import latest_snapshot
from indicata.plans import panel_spec as spec


def staged_nulls(stg_country: DataFrame, columns=("region", "income_level")) -> DataFrame:
    """One row per staged dimension row and column that is NULL (one pass)."""
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("_null")) for c in columns])
    return (stg_country.select("country_code", F.explode(flags).alias("_f"))
            .where(F.col("_f._null")).select(F.col("_f.column_name").alias("column_name"), "country_code"))


def staged_duplicate_codes(stg_country: DataFrame) -> DataFrame:
    return q.unique(stg_country, "country_code")


def orphan_observations(stg_indicators: DataFrame, stg_country: DataFrame) -> DataFrame:
    return q.relationships(stg_indicators, "country_code", stg_country, "country_code")


def unaccepted_income_levels(raw_country_dim: DataFrame) -> DataFrame:
    return q.accepted_values(raw_country_dim, "income_level", spec.ACCEPTED_INCOME_LEVELS)


def duplicate_observation_keys(stg_indicators: DataFrame) -> DataFrame:
    return q.unique_combination_of_columns(stg_indicators, ["country_code", "year", "indicator_code"])


def early_observations(raw_indicators_long: DataFrame, min_year: int = spec.START_YEAR) -> DataFrame:
    return q.expression_is_true(raw_indicators_long, F.col("year") >= min_year)


def newest_values_without_region(raw_indicators_long: DataFrame, raw_country_dim: DataFrame) -> DataFrame:
    newest = latest_snapshot(raw_indicators_long)
    return q.relationships_where(newest, "country_iso3", raw_country_dim, "country_iso3",
                                 from_condition=F.col("value").isNotNull(),
                                 to_condition=F.col("region").isNotNull(),
                                 keep=["country_iso3", "year", "indicator_code"])


def unemployment_out_of_range(wide: DataFrame) -> DataFrame:
    return q.accepted_range(wide, "unemployment", 0, 100).select("country_code", "year", "unemployment")


def denied_codes(raw_indicators_long: DataFrame) -> DataFrame:
    return q.not_accepted_values(raw_indicators_long, "indicator_code", spec.DENIED_CODES)


def growth_never_reported(wide: DataFrame) -> DataFrame:
    return q.at_least_one(wide, "gdp_pc_growth", ["country_code"])


def constant_public_debt(wide: DataFrame) -> DataFrame:
    return q.not_constant(wide, "gov_debt_gdp", ["country_code"])


def empty_capitals(raw_country_dim: DataFrame) -> DataFrame:
    return q.not_empty_string(raw_country_dim, "capital_city").select("country_iso3", "load_ts", "capital_city")


def sparse_inflation_years(wide: DataFrame, at_least: float = 0.75) -> DataFrame:
    return q.not_null_proportion(wide, "inflation", at_least, 1.0, ["year"])


def stale_tables(tables: dict, as_of: str, days: int = 30) -> DataFrame:
    """Landing tables whose newest load is older than ``as_of`` minus ``days``."""
    parts = [q.recency(df, "load_ts", "DAY", days, as_of=utc_timestamp(as_of))
             .select(F.lit(name).alias("table_name"), "most_recent", "threshold")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def code_cardinality(stg_indicators: DataFrame, stg_country: DataFrame) -> DataFrame:
    return q.cardinality_equality(stg_indicators, "country_code", stg_country, "country_code")


def panel_vs_target_rows(wide: DataFrame, targets: DataFrame) -> DataFrame:
    return q.equal_rowcount(wide, targets, ["year"])


def targets_fewer_than_features(targets: DataFrame, features: DataFrame) -> DataFrame:
    return q.fewer_rows_than(targets, features, ["year"])


def newest_loads_diff(raw_indicators_long: DataFrame, precision: int = 4) -> DataFrame:
    """Set difference of the two newest loads on key and rounded value."""
    from indicata.operators.snapshot import newest_loads, rows_of_load

    loads = newest_loads(raw_indicators_long, 2)
    cols = ["country_iso3", "year", "indicator_code", "value"]
    a = rows_of_load(raw_indicators_long, loads[0] if loads else None).select(*cols)
    b = rows_of_load(raw_indicators_long, loads[1] if len(loads) > 1 else None).select(*cols)
    return q.equality(a, b, compare_columns=cols, precision=precision)


def year_gaps(wide: DataFrame) -> DataFrame:
    v = q.sequential_values(wide, "year", 1, group_by_columns=["country_code"])
    return v.select("country_code", "year", F.col("_previous").alias("previous_year"))


def overlapping_fetches(api_pages: DataFrame) -> DataFrame:
    ranged = api_pages.select(
        "run_id", F.col("fetched_at").alias("_lo"),
        F.timestamp_add("MILLISECOND", F.col("elapsed_ms"), F.col("fetched_at")).alias("_hi"))
    return q.mutually_exclusive_ranges(ranged, "_lo", "_hi", partition_by="run_id", gaps="allowed",
                                       zero_length_range_allowed=False)


# ------------------------------------------------------------ the declared suite

def model_checks(model_name: str, df: DataFrame, key_cols, not_null_cols=(), expressions=(),
                 parents: DataFrame | None = None, relation_col: str = "country_code",
                 unique_check: str = "unique_combination_of_columns") -> DataFrame:
    """All declared checks of one model from a single grouped pass.

    The model is grouped once by its key; each group carries its row count,
    its NULL counts for non-key columns and its failed-predicate counts (the
    partial aggregate collapses repeated keys before the shuffle). Not-null,
    expression, uniqueness and referential failures are then sums over the
    groups; the referential check joins the groups (not the rows) with the
    distinct parent codes. ``expressions`` holds ``(column_name, predicate)``.
    """
    keys = list(key_cols)
    extra_nn = [c for c in not_null_cols if c not in keys]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c in extra_nn]
    aggs += [F.count_if(~pred).alias(f"_ex_{i}") for i, (_, pred) in enumerate(expressions)]
    groups = df.groupBy(*keys).agg(*aggs)
    checks = []
    if parents is not None:
        codes = parents.select(F.col(relation_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
        groups = groups.join(codes, F.col(relation_col) == F.col("_parent"), "left")
    n = F.col("_n")
    summary = []
    for c in not_null_cols:
        expr = F.sum(F.when(F.col(c).isNull(), n).otherwise(F.lit(0))) if c in keys else F.sum(f"_nn_{c}")
        summary.append(expr)
        checks.append(("not_null", c))
    if parents is not None:
        summary.append(F.sum(F.when(F.col(relation_col).isNotNull() & F.col("_parent").isNull(), n)
                             .otherwise(F.lit(0))))
        checks.append(("relationships", relation_col))
    if unique_check == "unique":
        summary.append(F.count_if((n > 1) & F.col(keys[0]).isNotNull()))
        checks.append(("unique", keys[0]))
    else:
        summary.append(F.count_if(n > 1))
        checks.append(("unique_combination_of_columns", ",".join(keys)))
    for i, (column, _) in enumerate(expressions):
        summary.append(F.sum(f"_ex_{i}"))
        checks.append(("expression_is_true", column))
    one = groups.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"_c{i}") for i, e in enumerate(summary)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(model_name).alias("model"), F.lit(check).alias("check_name"),
                 F.lit(column).alias("column_name"), F.col(f"_c{i}").alias("failures"))
        for i, (check, column) in enumerate(checks)])).alias("r")).select("r.*")


def declared_checks(m: dict) -> DataFrame:
    """The 27 declared checks over the six models, one row each, one pass per model."""
    stg_c = m["stg_country"]
    year_rule = [("year", F.col("year") >= spec.START_YEAR)]
    score = F.col("risk_overall_score")
    parts = [
        model_checks("stg_country", stg_c, ["country_code"], ["country_code", "date_loaded"],
                     unique_check="unique"),
        model_checks("stg_indicators", m["stg_indicators"], ["country_code", "year", "indicator_code"],
                     ["country_code", "indicator_code", "year", "date_loaded"], parents=stg_c),
        model_checks("int_country_year_wide", m["int_country_year_wide"], ["country_code", "year"],
                     ["country_code", "year"], year_rule, parents=stg_c),
        model_checks("int_country_year_features", m["int_country_year_features"], ["country_code", "year"],
                     ["country_code", "year"], year_rule, parents=stg_c),
        model_checks("mart_targets", m["mart_targets"], ["country_code", "year"],
                     ["country_code", "year", spec.TARGET]),
        model_checks("mart_risk_scores", m["mart_risk_scores"], ["country_code", "year"],
                     ["country_code", "year"], [("risk_overall_score", (score >= 0) & (score <= 100))]),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def report_failures(results: dict) -> DataFrame:
    """(check_name, failures, status) of finished checks, by name; a name ends in that of its check function."""
    parts = []
    for name, rows in results.items():
        counted = q.FAILURES.get(name.removeprefix("check_"), "count(*)")
        parts.append(rows.agg(F.coalesce(F.expr(counted), F.lit(0)).cast("long").alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


# ------------------------------------------------------------ configurable runs

def evaluate(specs) -> DataFrame:
    """Run a list of checks and report failures and status per check, in one action.

    Each spec is a dict with ``model`` (name), ``df``, ``check`` (a function of
    ``indicata.operators.quality`` or any function returning violations),
    ``column_name`` (label), ``args`` (dict of further arguments), optional
    ``where`` (filter applied to the model first) and optional thresholds
    ``warn_after`` / ``error_after`` (failures above them warn or fail; both
    default to 0, so any failure fails). Status is 'fail', 'warn' or 'pass'.
    Each returned row is a failure, unless ``quality.FAILURES`` or the spec's own
    ``failures`` expression counts them otherwise.
    """
    parts = []
    for spec_ in specs:
        df = spec_["df"]
        if spec_.get("where") is not None:
            df = df.where(spec_["where"])
        violations = spec_["check"](df, **spec_.get("args", {}))
        warn_after = spec_.get("warn_after", 0)
        error_after = spec_.get("error_after", 0)
        counted = spec_.get("failures") or q.FAILURES.get(spec_["check"].__name__, "count(*)")
        failures = F.coalesce(F.expr(counted), F.lit(0)).cast("long")
        parts.append(violations.agg(failures.alias("failures")).select(
            F.lit(spec_["model"]).alias("model"), F.lit(spec_["check"].__name__).alias("check_name"),
            F.lit(spec_.get("column_name", "")).alias("column_name"), "failures",
            F.when(F.col("failures") > error_after, F.lit("fail"))
            .when(F.col("failures") > warn_after, F.lit("warn")).otherwise(F.lit("pass")).alias("status")))
    return reduce(DataFrame.unionByName, parts)
