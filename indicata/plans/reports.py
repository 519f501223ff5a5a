"""Reports built on the models: coverage, histories, rankings and summaries.

All are DataFrame compositions. Where a report needs per-entity order (band
transitions, income history) the window is partitioned by entity over tables
that have already been reduced to one row per entity and period, so even an
entity holding a large share of the raw rows costs a handful of rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.functions.columns import haversine_distance, nan_to_null, utc_date, width_bucket
from indicata.operators import reshape
from indicata.operators.generators import date_spine_between, generate_series
from indicata.operators.ranking import percentile_scores, rank_counts, rows_before
from indicata.operators.snapshot import newest_loads, rows_of_load
from indicata.operators.spatial import nearest_neighbors
from indicata.plans import models
from indicata.plans import panel_spec as spec
from indicata.plans import risk
from indicata.settings import checkpoint

# ------------------------------------------------------------------ dimension lookups


def country_attributes(stg_country: DataFrame) -> DataFrame:
    """One (region, income_level) per code: the least pair, NULLs last."""
    key = F.struct(F.col("region").isNull().alias("rn"), F.col("region").alias("r"),
                   F.col("income_level").isNull().alias("inn"), F.col("income_level").alias("i"))
    return (stg_country.groupBy("country_code").agg(F.min(key).alias("_p"))
            .select("country_code", F.col("_p.r").alias("region"), F.col("_p.i").alias("income_level")))


def mart_country_year_features(features: DataFrame, stg_country: DataFrame) -> DataFrame:
    """Feature panel with region and income level attached (never multiplies rows)."""
    return features.join(country_attributes(stg_country), "country_code", "left")


# ------------------------------------------------------------------ panel summaries

def indicator_coverage(wide: DataFrame, indicators=None) -> DataFrame:
    """Per year and indicator: rows, rows with a value, and their share."""
    indicators = indicators or spec.INDICATOR_NAMES
    per_year = wide.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                        *[F.count(c).alias(c) for c in indicators])
    long = per_year.unpivot(["year", "rows"], indicators, "indicator", "filled")
    return long.select("year", "indicator", "rows", "filled",
                       (F.col("filled") / F.col("rows")).alias("share"))


def missing_country_years(stg_country: DataFrame, wide: DataFrame, start_year: int = spec.START_YEAR,
                          end_year: int = spec.END_YEAR) -> DataFrame:
    """(code, year) cells in the year range that the panel lacks, for every staged code."""
    grid = (stg_country.select("country_code").distinct()
            .select("country_code", F.explode(F.sequence(F.lit(start_year).cast("long"),
                                                         F.lit(end_year).cast("long"))).alias("year")))
    return grid.join(wide.select("country_code", "year"), ["country_code", "year"], "left_anti")


def unpivot_wide_panel(wide: DataFrame) -> DataFrame:
    """Wide panel back to long rows, one per indicator column, NULLs kept."""
    return reshape.unpivot(wide, cast_to="double", exclude=["country_code", "year"], remove=["date_loaded"])


def indicator_count_pivot(stg: DataFrame, codes=None) -> DataFrame:
    """Per (country, year), rows per panel code; counts above 1 mark repeats."""
    codes = codes or spec.PANEL_CODES
    return reshape.pivot(stg, ["country_code", "year"], "indicator_code", codes, agg="sum",
                         then_value=F.lit(1).cast("long"), else_value=F.lit(0).cast("long"),
                         quote_identifiers=False)


# ------------------------------------------------------------------ risk reports

def risk_with_growth(wide: DataFrame) -> DataFrame:
    """Risk mart columns plus the row's per-person growth, in one plan."""
    scored = models.risk_subscores(wide, carry=["date_loaded", "gdp_pc_growth"])
    return risk.risk_blocks(scored)


def region_risk_summary(mart: DataFrame, stg_country: DataFrame) -> DataFrame:
    """Risk by region and year; a missing region is a group of its own."""
    regions = stg_country.groupBy("country_code").agg(F.min("region").alias("region"))
    joined = mart.join(regions, "country_code", "left")
    return joined.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.count("risk_overall_score").alias("scored"),
        F.avg("risk_overall_score").alias("avg_overall"),
        F.count_if(F.col("high_risk_flag") == 1).alias("high_risk"),
        F.count_if(F.col("risk_band") == "Insufficient data").alias("insufficient"))


def top_risk_countries(mart: DataFrame, k: int = 10) -> DataFrame:
    """Per year, scored countries ranked by overall risk; top k with ties kept.

    ``rank() <= k`` lets Catalyst keep only the top candidates of each task
    before the shuffle (a window group limit).
    """
    w = Window.partitionBy("year").orderBy(F.col("risk_overall_score").desc())
    ranked = (mart.where(F.col("risk_overall_score").isNotNull())
              .select("year", "country_code", "risk_overall_score", F.rank().over(w).cast("long").alias("rank")))
    return ranked.where(F.col("rank") <= k)


def risk_score_histogram(mart: DataFrame, buckets: int = 10) -> DataFrame:
    """Overall scores per year in equal-width buckets over [0, 100]."""
    b = width_bucket("risk_overall_score", 0.0, 100.0, buckets).cast("long")
    return (mart.where(F.col("risk_overall_score").isNotNull())
            .groupBy("year", b.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


def risk_band_transitions(mart: DataFrame) -> DataFrame:
    """Band changes between a country's consecutive panel rows."""
    w = Window.partitionBy("country_code").orderBy("year")
    paired = mart.select("country_code", F.lag("year").over(w).alias("from_year"),
                         F.col("year").alias("to_year"), F.lag("risk_band").over(w).alias("from_band"),
                         F.col("risk_band").alias("to_band"))
    return paired.where(F.col("from_year").isNotNull() & ~F.col("from_band").eqNullSafe(F.col("to_band")))


def risk_score_drivers(wide: DataFrame) -> DataFrame:
    """What each of the five components adds to the overall score, and how that changed since the country's previous row.

    A component's share is its subscore divided by the present subscores of its
    block and by the present blocks, so a row's shares add up to its score.
    """
    scored = risk.risk_blocks(models.risk_subscores(wide))
    blocks = risk.present_count(["risk_internal_score", "risk_external_score"])
    parts = [F.struct(F.lit(name.removesuffix("_score")).alias("component"), F.col(name).alias("subscore"),
                      F.coalesce(F.try_divide(F.col(name), F.col(present) * blocks), F.lit(0.0)).alias("contribution"))
             for block, present in ((spec.INTERNAL_BLOCK, "internal_components"), (spec.EXTERNAL_BLOCK, "external_components")) for name in block]
    rows = scored.select("country_code", "year", F.explode(F.array(*parts)).alias("_p")).select("country_code", "year", "_p.*")
    before = F.lag("contribution").over(Window.partitionBy("country_code", "component").orderBy("year"))
    return rows.withColumn("change", F.col("contribution") - before)


POPULATION_CODE = "SP.POP.TOTL"


def population_weighted_risk(mart: DataFrame, stg_country: DataFrame, population: DataFrame) -> DataFrame:
    """Risk weighted by population per year: overall, by region and by income level.

    ``population`` is the newest load of the population table. Countries
    without a known population count as countries only.
    """
    people = population.where((F.col("indicator_code") == POPULATION_CODE) & (F.col("value") > 0) & (F.col("value") < float("inf")))
    people = people.groupBy(F.col("country_iso3").alias("country_code"), "year").agg(F.max("value").alias("people"))
    places = stg_country.groupBy("country_code").agg(F.min("region").alias("region"), F.min("income_level").alias("income_level"))
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("group_name")) for level, name in (
        ("all", F.lit("all")), ("region", F.col("region")), ("income_level", F.col("income_level")))])).alias("_l")
    rows = mart.join(people, ["country_code", "year"], "left").join(places, "country_code", "left")
    rows = rows.select("year", "people", "risk_overall_score", "high_risk_flag", levels).select("*", "_l.*")
    scored = F.when(F.col("risk_overall_score").isNotNull(), F.col("people"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return rows.groupBy("level", "group_name", "year").agg(
        F.count(F.lit(1)).alias("countries"), total("people").alias("population"), total(scored).alias("scored_population"),
        total(F.when(F.col("high_risk_flag") == 1, F.col("people"))).alias("high_risk_population"),
        F.try_divide(F.sum(F.col("risk_overall_score") * F.col("people")), F.sum(scored)).alias("weighted_score"))


def indicator_correlations(wide: DataFrame, indicators=None) -> DataFrame:
    """Rank correlation of every pair of indicators over the rows that have both.

    Equal values share the mean of their ranks. Ranks come from the distributed
    ranking of each pair's values, so no pair is sorted in one task.
    """
    names = sorted(indicators or spec.INDICATOR_NAMES)
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k + 1 :]]
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("indicator_a"), F.lit(b).alias("indicator_b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs]))
    key = ["indicator_a", "indicator_b"]
    rows = checkpoint(wide.select(cells.alias("_c")).select("_c.*").where("x is not null and y is not null"))
    ranked = rows
    for side in ("x", "y"):
        counts = rank_counts(rows.groupBy(*key, side).agg(F.count(F.lit(1)).alias("_w")), key, side, "_w")
        ranked = ranked.join(counts.select(*key, side, (F.col("_before") + (F.col("_same") + 1) / 2).alias(f"rank_{side}")), [*key, side])
    correlation = F.try_divide(F.covar_pop("rank_x", "rank_y"), F.stddev_pop("rank_x") * F.stddev_pop("rank_y"))
    found = ranked.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), correlation.alias("rank_correlation"))
    every = wide.sparkSession.createDataFrame(pairs, "indicator_a string, indicator_b string")
    return every.join(found, key, "left").select(*key, F.coalesce("n", F.lit(0)).alias("n"), "rank_correlation")


def latest_country_profile(wide: DataFrame, stg_country: DataFrame) -> DataFrame:
    """Each country's newest scored year with growth, risk and dimension attributes."""
    scored = risk_with_growth(wide)
    newest = scored.groupBy("country_code").agg(F.max(F.struct(
        "year", "gdp_pc_growth", "risk_overall_score", "risk_band", "high_risk_flag")).alias("_r"))
    return (newest.select("country_code", "_r.*")
            .join(country_attributes(stg_country), "country_code", "left")
            .select("country_code", "year", "region", "income_level", "gdp_pc_growth",
                    "risk_overall_score", "risk_band", "high_risk_flag"))


def risk_scores_by_vintage(raw_indicators_long: DataFrame) -> DataFrame:
    """The risk mart recomputed for every stored load, in one plan keyed by load."""
    staged = (raw_indicators_long.where(F.col("country_iso3").isNotNull())
              .select("load_ts", F.col("country_iso3").alias("country_code"), "year", "indicator_code",
                      nan_to_null("value").alias("value"), utc_date("load_ts").alias("date_loaded")))
    wide = models.long_to_wide(staged, keys=("load_ts", "country_code", "year"),
                               extra_aggs=[F.max("date_loaded").alias("date_loaded")])
    scored = percentile_scores(wide, ["load_ts", "country_code", "year"], ["load_ts", "year"],
                               spec.RISK_COMPONENTS, carry=["date_loaded"])
    return risk.risk_blocks(scored).select(
        "load_ts", "country_code", "year", "date_loaded", "internal_components", "external_components",
        "risk_internal_score", "risk_external_score", "overall_components", "risk_overall_score",
        "high_risk_flag", "risk_band")


def weighted_scores(wide: DataFrame) -> DataFrame:
    """All weighted-variant columns: growth score, stress, both blocks, flags."""
    components = dict(spec.RISK_COMPONENTS)
    components["growth_score"] = ("gdp_growth", True)
    scored = percentile_scores(wide, ["country_code", "year"], "year", components)
    return risk.weighted_flags(risk.weighted_external(risk.weighted_internal(scored)))


# ------------------------------------------------------------------ load histories

def income_level_history(raw_country_dim: DataFrame) -> DataFrame:
    """Validity ranges of each entity's income level across dimension loads."""
    per_load = raw_country_dim.groupBy("country_iso3", "load_ts").agg(F.max("income_level").alias("income_level"))
    w = Window.partitionBy("country_iso3").orderBy("load_ts")
    marked = per_load.withColumn(
        "_new", F.when(F.lag("load_ts").over(w).isNull(), F.lit(1))
        .when(F.lag("income_level").over(w).eqNullSafe(F.col("income_level")), F.lit(0)).otherwise(F.lit(1)))
    ranged = marked.withColumn("_range", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = ranged.groupBy("country_iso3", "_range").agg(
        F.first("income_level").alias("income_level"),
        F.min("load_ts").alias("_from"), F.count(F.lit(1)).alias("load_count"))
    w2 = Window.partitionBy("country_iso3").orderBy("_range")
    return ranges.select("country_iso3", "income_level", utc_date("_from").alias("valid_from"),
                         F.lead(utc_date("_from")).over(w2).alias("valid_to"), "load_count")


def income_asof_loads(raw_indicators_long: DataFrame, raw_country_dim: DataFrame) -> DataFrame:
    """Per observation load and entity: row count and the income level in force then.

    An as-of join without a range join: both sides are reduced to one row per
    (entity, load), stacked, and a running ``last`` over each entity's loads
    carries the newest dimension load forward to every observation load.
    """
    obs = raw_indicators_long.groupBy("load_ts", "country_iso3").agg(F.count(F.lit(1)).alias("observations"))
    dim = raw_country_dim.groupBy("country_iso3", "load_ts").agg(F.max("income_level").alias("income_level"))
    stacked = (dim.select("country_iso3", "load_ts", F.lit(0).alias("_side"), F.lit(None).cast("long").alias("observations"),
                          F.col("load_ts").alias("_dim_ts"), "income_level")
               .unionByName(obs.select("country_iso3", "load_ts", F.lit(1).alias("_side"), "observations",
                                       F.lit(None).cast("timestamp").alias("_dim_ts"),
                                       F.lit(None).cast("string").alias("income_level"))))
    w = (Window.partitionBy("country_iso3").orderBy("load_ts", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Dimension rows carry a non-NULL struct (even when the level is NULL), so the
    # last non-NULL struct is the newest dimension load at or before each row.
    dim_state = F.when(F.col("_side") == 0, F.struct(F.col("_dim_ts").alias("ts"), F.col("income_level").alias("lvl")))
    carried = stacked.select("country_iso3", "load_ts", "_side", "observations",
                             F.last(dim_state, ignorenulls=True).over(w).alias("_d"))
    return (carried.where(F.col("_side") == 1)
            .select("load_ts", "country_iso3", "observations", F.col("_d.ts").alias("dim_load_ts"),
                    F.col("_d.lvl").alias("income_level")))


def capital_shift_distance(raw_country_dim: DataFrame) -> DataFrame:
    """Distance each entity's capital moved between its two newest dimension loads."""
    points = raw_country_dim.groupBy("country_iso3", "load_ts").agg(
        F.min(F.struct("capital_lat", "capital_lon")).alias("_p"))
    w = Window.partitionBy("country_iso3").orderBy(F.col("load_ts").desc())
    two = points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = two.groupBy("country_iso3").agg(
        F.max(F.when(F.col("_rn") == 2, F.col("load_ts"))).alias("prev_load"),
        F.max(F.when(F.col("_rn") == 1, F.col("load_ts"))).alias("last_load"),
        F.max(F.when(F.col("_rn") == 2, F.col("_p"))).alias("_a"),
        F.max(F.when(F.col("_rn") == 1, F.col("_p"))).alias("_b"))
    pairs = pairs.where(F.col("prev_load").isNotNull())
    return pairs.select("country_iso3", "prev_load", "last_load",
                        haversine_distance("_a.capital_lat", "_a.capital_lon", "_b.capital_lat", "_b.capital_lon",
                                           "mi").alias("distance_mi"),
                        haversine_distance("_a.capital_lat", "_a.capital_lon", "_b.capital_lat", "_b.capital_lon",
                                           "km").alias("distance_km"))


def nearest_capital(stg_country: DataFrame) -> DataFrame:
    """For every staged entity with a capital, the entity whose capital is nearest."""
    points = (stg_country.where(F.col("capital_lat").isNotNull() & F.col("capital_lon").isNotNull())
              .groupBy("country_code").agg(F.min(F.struct("capital_lat", "capital_lon")).alias("_p"))
              .select("country_code", "_p.capital_lat", "_p.capital_lon"))
    out = nearest_neighbors(points, "country_code", "capital_lat", "capital_lon")
    return out.select("country_code", F.col("nearest_country_code").alias("nearest_code"), "distance_km")


def load_revision_diff(raw_indicators_long: DataFrame) -> DataFrame:
    """Keys whose value changed, appeared or disappeared between the two newest loads."""
    loads = newest_loads(raw_indicators_long, 2)
    keys = ["country_iso3", "year", "indicator_code"]

    def values(load) -> DataFrame:
        return (rows_of_load(raw_indicators_long, load).groupBy(*keys)
                .agg(F.max(nan_to_null("value")).alias("v")))

    new = values(loads[0] if loads else None).withColumnRenamed("v", "new_value").withColumn("_in_new", F.lit(True))
    old = values(loads[1] if len(loads) > 1 else None).withColumnRenamed("v", "old_value").withColumn("_in_old", F.lit(True))
    both = new.join(old, keys, "full")
    status = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("revised")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*keys, "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("change"),
                    "status"))


# ------------------------------------------------------------------ catalog-style listings

def column_values(df: DataFrame, column: str, where=None, max_records: int | None = None,
                  order_by: str = "count") -> DataFrame:
    """Distinct values (NULL included) with row counts and their place in order.

    ``order_by`` is 'count' (most frequent first, then the value) or 'value';
    ``where`` filters rows first; ``max_records`` keeps the first places only.
    Places come from a distributed rank, not a single-partition sort.
    """
    src = df.where(where) if where is not None else df
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if order_by == "count":
        key = F.struct((-F.col("n")).alias("neg_n"), F.col(column).alias("v"))
    elif order_by == "value":
        key = F.struct(F.col(column).alias("v"))
    else:
        raise ValueError("order_by must be 'count' or 'value'")
    ranked = rows_before(counts.withColumn("_ord", key), [], "_ord")
    out = ranked.select(column, "n", (F.col("_before") + 1).cast("long").alias("position"))
    return out.where(F.col("position") <= max_records) if max_records else out


def column_values_or_default(df: DataFrame | None, column: str, default: list | None = None, where=None) -> DataFrame:
    """(position, value, is_default): a column's distinct values, or the default list for a missing table or no rows.

    ``df`` is None for a missing table, which is an error without a default.
    """
    if df is None and default is None:
        raise ValueError("the table is missing and no default is given")
    spark = df.sparkSession if df is not None else SparkSession.active()
    usual = spark.createDataFrame(list(enumerate(default or [], 1)), f"position long, {column} string").withColumn("is_default", F.lit(True))
    if df is None:
        return usual
    found = checkpoint(column_values(df, column, where).select("position", column, F.lit(False).alias("is_default")))
    return usual if found.isEmpty() else found


def year_series(raw_indicators_long: DataFrame) -> DataFrame:
    """Gap-free numbers covering the observed year span, with the year of each."""
    lo, hi = raw_indicators_long.agg(F.min("year"), F.max("year")).first()
    if lo is None:
        return generate_series(raw_indicators_long.sparkSession, 1).where(F.lit(False)).withColumn(
            "year", F.lit(None).cast("long"))
    series = generate_series(raw_indicators_long.sparkSession, int(hi - lo + 1))
    return series.select("generated_number", (F.lit(int(lo)) + F.col("generated_number") - 1).alias("year"))


def load_date_spine(raw_indicators_long: DataFrame) -> DataFrame:
    """Daily calendar from the first load date (included) to the last (excluded)."""
    days = raw_indicators_long.select(utc_date("load_ts").alias("_d"), "load_ts")
    # One row per load day (small), read twice: once for the bounds, once for the counts.
    per_day = checkpoint(days.groupBy(F.col("_d").alias("date_day"))
                         .agg(F.count_distinct("load_ts").alias("loads_on_day")))
    bounds = per_day.agg(F.min("date_day").alias("_start"), F.max("date_day").alias("_end"))
    spine = date_spine_between(bounds, "_start", "_end", "day")
    return (spine.join(per_day, "date_day", "left")
            .select("date_day", F.coalesce("loads_on_day", F.lit(0)).cast("long").alias("loads_on_day")))


# ------------------------------------------------------------------ feed diagnostics

OUTLIER_THRESHOLD = 5.0
MAD_SCALE = 0.6745  # makes the median absolute deviation comparable to a standard deviation


def indicator_outliers(stg: DataFrame, threshold: float = OUTLIER_THRESHOLD,
                       accuracy: int = 10_000) -> DataFrame:
    """Observations far from their indicator-year median, by robust z-score.

    Median and median absolute deviation (MAD) per (indicator, year) come from
    mergeable quantile sketches, so a hot group costs one sketch per task.
    ``robust_z = 0.6745 * (value - median) / MAD``; rows with
    ``|robust_z| > threshold`` are returned. Groups whose MAD is 0 flag nothing.
    """
    values = checkpoint(stg.where(F.col("value").isNotNull())
                        .select("country_code", "year", "indicator_code", "value"))
    medians = values.groupBy("indicator_code", "year").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"))
    dev = values.join(medians, ["indicator_code", "year"]).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mads = dev.groupBy("indicator_code", "year").agg(F.percentile_approx("_dev", 0.5, accuracy).alias("mad"))
    scored = dev.join(mads, ["indicator_code", "year"]).withColumn(
        "robust_z", F.when(F.col("mad") > 0, F.lit(MAD_SCALE) * (F.col("value") - F.col("median")) / F.col("mad")))
    return (scored.where(F.abs(F.col("robust_z")) > threshold)
            .select("country_code", "year", "indicator_code", "value", "median", "mad", "robust_z"))


BAND_ORDER = {"Low": 1, "Medium": 2, "High": 3}


def risk_band_stability(raw_indicators_long: DataFrame) -> DataFrame:
    """How risk bands moved between the marts of the two newest loads, per year.

    Rows present in both vintages are compared: ``unchanged`` keeps its band,
    ``riskier`` and ``safer`` move along Low < Medium < High, and
    ``coverage_changed`` moves into or out of 'Insufficient data'.
    """
    loads = newest_loads(raw_indicators_long, 2)
    if len(loads) < 2:
        empty = "year bigint, compared bigint, unchanged bigint, riskier bigint, safer bigint, " \
                "coverage_changed bigint, share_unchanged double"
        return raw_indicators_long.sparkSession.createDataFrame([], empty)
    two = raw_indicators_long.where(F.col("load_ts").isin(loads[0], loads[1]))
    marts = risk_scores_by_vintage(two).select("load_ts", "country_code", "year", "risk_band")
    new = marts.where(F.col("load_ts") == F.lit(loads[0])).select("country_code", "year", F.col("risk_band").alias("_new"))
    old = marts.where(F.col("load_ts") == F.lit(loads[1])).select("country_code", "year", F.col("risk_band").alias("_old"))
    order = F.create_map(*[x for k, v in BAND_ORDER.items() for x in (F.lit(k), F.lit(v))])
    both = new.join(old, ["country_code", "year"])
    o, n = order[F.col("_old")], order[F.col("_new")]
    return both.groupBy("year").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("_new") == F.col("_old")).alias("unchanged"),
        F.count_if(n > o).alias("riskier"),
        F.count_if(n < o).alias("safer"),
        F.count_if((F.col("_new") != F.col("_old")) & (o.isNull() | n.isNull())).alias("coverage_changed"),
    ).withColumn("share_unchanged", F.col("unchanged") / F.col("compared"))


def panel_fill_audit(wide: DataFrame, indicators=None) -> DataFrame:
    """Per indicator and year: missing cells, and how many a carry-forward would fill.

    A missing cell is fillable when the same country's previous existing row
    (however many years back) has a value for that indicator. One window per
    country gives every indicator's previous value; the counts are one grouped
    aggregate over the unpivoted cells.
    """
    indicators = indicators or spec.INDICATOR_NAMES
    w = Window.partitionBy("country_code").orderBy("year")
    prev = wide.select("country_code", "year", *indicators,
                       *[F.lag(c).over(w).alias(f"_prev_{c}") for c in indicators])
    cells = prev.select("year", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).isNull().alias("_missing"),
                 F.col(f"_prev_{c}").isNotNull().alias("_fillable"))
        for c in indicators])).alias("_c")).select("year", "_c.*")
    return cells.groupBy("year", "indicator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_missing")).alias("missing"),
        F.count_if(F.col("_missing") & F.col("_fillable")).alias("fillable"))
