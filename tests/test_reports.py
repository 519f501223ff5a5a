"""Reports on small made-up loads; the expected rows were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from indicata.plans import models, reports
from indicata.sources.tables import COUNTRY_SCHEMA, INDICATORS_SCHEMA

D1, D2, D3 = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3))
GROWTH, DEBT = "NY.GDP.PCAP.KD.ZG", "GC.DOD.TOTL.GD.ZS"
MART = "country_code string, year long, risk_overall_score double, risk_band string, high_risk_flag long"


def rows_of(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def same(df, expected, *columns):
    assert rows_of(df, *columns) == sorted(expected, key=str)


def observations(spark, *rows):
    """Rows of (country, year, code, value, load time)."""
    return spark.createDataFrame([(c, y, code, v, "label", "name", ts, f"run-{ts:%m}") for c, y, code, v, ts in rows], INDICATORS_SCHEMA)


def countries(spark, *rows):
    """Rows of (country, region, income level, latitude, longitude, load time)."""
    return spark.createDataFrame([(c, "", "name", region, income, "", "", lat, lon, ts, f"run-{ts:%m}") for c, region, income, lat, lon, ts in rows], COUNTRY_SCHEMA)


def naive(moment):
    return moment.replace(tzinfo=None)


def test_income_level_history(spark):
    dim = countries(spark, ("A", None, "Basic", 0.0, 0.0, D1), ("A", None, "High", 0.0, 0.0, D1), ("A", None, "High", 0.0, 0.0, D2),
                    ("A", None, None, 0.0, 0.0, D3), ("B", None, None, 0.0, 0.0, D3), ("B", None, None, 0.0, 0.0, D1))
    same(reports.income_level_history(dim), [("A", "High", date(2024, 1, 1), date(2024, 3, 1), 2), ("A", None, date(2024, 3, 1), None, 1),
                                             ("B", None, date(2024, 1, 1), None, 2)])


def test_capital_shift_between_the_two_newest_loads(spark):
    dim = countries(spark, ("A", None, "", 50.0, 0.0, D1), ("A", None, "", 0.0, 0.0, D2), ("A", None, "", 0.0, 90.0, D3), ("A", None, "", 5.0, 90.0, D3),
                    ("B", None, "", 1.0, 1.0, D3), ("C", None, "", None, 1.0, D2), ("C", None, "", 1.0, 1.0, D3))
    found = {r.country_iso3: r for r in reports.capital_shift_distance(dim).collect()}
    assert set(found) == {"A", "C"} and found["C"].distance_km is None
    quarter = 3961 * 3.141592653589793 / 2  # a quarter of the way around the equator
    assert (found["A"].prev_load, found["A"].last_load) == (naive(D2), naive(D3))
    assert found["A"].distance_mi == pytest.approx(quarter) and found["A"].distance_km == pytest.approx(quarter * 1.60934)


def test_load_revisions(spark):
    nan = float("nan")
    raw = observations(spark, ("A", 2020, GROWTH, 1.0, D2), ("A", 2020, GROWTH, 3.0, D2), ("A", 2020, GROWTH, 2.0, D3), ("B", 2020, GROWTH, nan, D2),
                       ("B", 2020, GROWTH, None, D3), ("C", 2020, GROWTH, None, D2), ("C", 2020, GROWTH, 5.0, D3), ("D", 2020, GROWTH, 1.0, D2),
                       ("a", 2020, GROWTH, 4.0, D3), ("E", 2020, GROWTH, 9.0, D1))
    same(reports.load_revision_diff(raw), [("A", 2020, GROWTH, 3.0, 2.0, -1.0, "revised"), ("C", 2020, GROWTH, None, 5.0, None, "revised"),
                                           ("D", 2020, GROWTH, 1.0, None, None, "removed"), ("a", 2020, GROWTH, None, 4.0, None, "added")])


def mart(spark):
    return spark.createDataFrame([
        ("A", 2020, 80.0, "High", 1), ("B", 2020, 80.0, "High", 1), ("C", 2020, 10.0, "Low", 0), ("D", 2020, None, "Insufficient data", None),
        ("A", 2022, 100.0, "High", 1), ("C", 2022, 0.0, "Medium", 0), ("C", 2023, 9.99, "Medium", 0)], MART)


def test_region_summary_keeps_missing_regions_as_a_group(spark):
    stg = models.stg_country(countries(spark, ("A", "North", "", 0.0, 0.0, D1), ("A", "East", "", 0.0, 0.0, D1), ("B", "East", "", 0.0, 0.0, D1), ("C", None, "", 0.0, 0.0, D1)))
    same(reports.region_risk_summary(mart(spark), stg).where("year = 2020"), [("East", 2020, 2, 2, 80.0, 2, 0), (None, 2020, 2, 1, 10.0, 0, 1)])


def test_top_countries_keep_ties(spark):
    same(reports.top_risk_countries(mart(spark), 1), [(2020, "A", 80.0, 1), (2020, "B", 80.0, 1), (2022, "A", 100.0, 1), (2023, "C", 9.99, 1)])
    same(reports.top_risk_countries(mart(spark), 3).where("year = 2020 and country_code = 'C'"), [(2020, "C", 10.0, 3)])


def test_histogram_bounds(spark):
    same(reports.risk_score_histogram(mart(spark)), [(2020, 9, 2), (2020, 2, 1), (2022, 11, 1), (2022, 1, 1), (2023, 1, 1)])


def test_band_transitions_cross_gaps(spark):
    same(reports.risk_band_transitions(mart(spark)), [("C", 2020, 2022, "Low", "Medium")])


def panel(spark):
    """Debt of three countries in 2020 and growth of one in 2021."""
    return models.int_country_year_wide(models.stg_indicators(observations(
        spark, ("A", 2020, DEBT, 10.0, D1), ("B", 2020, DEBT, 20.0, D1), ("C", 2020, DEBT, None, D1), ("A", 2021, GROWTH, 4.0, D1), ("A", 2021, GROWTH, 4.0, D1))))


def test_latest_profile(spark):
    stg = models.stg_country(countries(spark, ("A", "North", "Low", 0.0, 0.0, D1), ("A", None, "High", 0.0, 0.0, D1)))
    same(reports.latest_country_profile(panel(spark), stg), [
        ("A", 2021, "North", "Low", 4.0, None, "Insufficient data", None), ("B", 2020, None, None, None, 100.0, "Insufficient data", None),
        ("C", 2020, None, None, None, None, "Insufficient data", None)])


def test_features_with_attributes_coverage_and_missing_years(spark):
    stg = models.stg_country(countries(spark, ("A", "North", None, 0.0, 0.0, D1), ("A", "North", "Low", 0.0, 0.0, D1), ("Z", None, "", 0.0, 0.0, D1)))
    wide = panel(spark)
    joined = reports.mart_country_year_features(models.int_country_year_features(wide), stg)
    same(joined, [("A", 2020, "North", "Low"), ("A", 2021, "North", "Low"), ("B", 2020, None, None), ("C", 2020, None, None)], "country_code", "year", "region", "income_level")
    coverage = {(r.year, r.indicator): tuple(r)[2:] for r in reports.indicator_coverage(wide).collect()}
    assert len(coverage) == 22 and coverage[2020, "gov_debt_gdp"] == (3, 2, 2 / 3) and coverage[2021, "gov_debt_gdp"] == (1, 0, 0.0)
    missing = reports.missing_country_years(stg, wide)
    same(missing, [("A", y) for y in range(2022, 2026)] + [("Z", y) for y in range(2020, 2026)])


def test_weighted_scores(spark):
    """Percentile scores of two countries are 0 and 100, so the weights can be read off."""
    codes = {"NY.GDP.MKTP.KD.ZG": (5.0, 1.0), "FP.CPI.TOTL.ZG": (1.0, 2.0), DEBT: (1.0, 2.0), "DT.DOD.DECT.GN.ZS": (1.0, 2.0), "DT.TDS.DECT.EX.ZS": (2.0, 1.0)}
    raw = observations(spark, *[(c, 2020, code, v, D1) for code, pair in codes.items() for c, v in zip("AB", pair)])
    wide = models.int_country_year_wide(models.stg_indicators(raw))
    found = reports.weighted_scores(wide)
    same(found, [("A", 0.0, 0.0, 0.0, 2, 50.0, 25.0, 0, 0, 0, "OK"), ("B", 100.0, 100.0, 100.0, 2, 50.0, 75.0, 1, 0, 1, "OK")],
         "country_code", "growth_score", "macro_stress", "risk_internal_weighted", "external_present", "risk_external_weighted", "risk_overall_weighted",
         "high_internal_risk_flag", "high_external_risk_flag", "high_overall_risk_flag", "coverage_flag")


def test_snapshot_as_of_and_union_of_newest_loads(spark):
    from indicata.operators import reshape, snapshot

    raw = observations(spark, ("A", 2020, GROWTH, 1.0, D1), ("A", 2020, GROWTH, 2.0, D3), ("B", 2020, GROWTH, float("nan"), D2), ("B", 2020, GROWTH, float("nan"), D2))
    staged = models.stage_indicators(snapshot.snapshot_as_of(raw, "2024-02-15T00:00:00Z"))
    same(staged, [("B", None, date(2024, 2, 1))] * 2, "country_code", "value", "date_loaded")
    assert snapshot.snapshot_as_of(raw, "2023-02-15T00:00:00Z").count() == 0
    dim = countries(spark, ("A", "North", "Low", 1.0, 2.0, D2))
    both = reshape.union_relations({"dim": snapshot.latest_snapshot(dim), "obs": snapshot.latest_snapshot(raw)})
    assert both.columns == ["_source_relation", *dim.columns, "year", "indicator_code", "value", "indicator_name"]
    same(both, [("dim", "A", 1.0, None, naive(D2)), ("obs", "A", None, 2.0, naive(D3))], "_source_relation", "country_iso3", "capital_lat", "value", "load_ts")


def test_score_drivers_add_up(spark):
    wide = panel(spark)
    found = reports.risk_score_drivers(wide)
    same(found.where("component = 'gov_debt'"), [("A", 2020, "gov_debt", 50.0, 50.0, None), ("A", 2021, "gov_debt", None, 0.0, -50.0),
                                                 ("B", 2020, "gov_debt", 100.0, 100.0, None), ("C", 2020, "gov_debt", None, 0.0, None)])
    assert found.count() == 20


def test_population_weights(spark):
    stg = models.stg_country(countries(spark, ("A", "North", "Low", 0.0, 0.0, D1), ("B", "North", None, 0.0, 0.0, D1), ("B", None, "High", 0.0, 0.0, D1)))
    people = observations(spark, ("A", 2020, "SP.POP.TOTL", 30.0, D1), ("A", 2020, "SP.POP.TOTL", 10.0, D1), ("C", 2020, "SP.POP.TOTL", 10.0, D1),
                          ("B", 2020, "SP.POP.TOTL", float("nan"), D1), ("D", 2020, "SP.POP.TOTL", 5.0, D1), ("A", 2022, GROWTH, 5.0, D1))
    found = reports.population_weighted_risk(mart(spark).where("year = 2020"), stg, people)
    same(found, [("all", "all", 2020, 4, 45.0, 40.0, 30.0, 62.5), ("region", "North", 2020, 2, 30.0, 30.0, 30.0, 80.0), ("region", None, 2020, 2, 15.0, 10.0, 0.0, 10.0),
                 ("income_level", "Low", 2020, 1, 30.0, 30.0, 30.0, 80.0), ("income_level", "High", 2020, 1, 0.0, 0.0, 0.0, None), ("income_level", None, 2020, 2, 15.0, 10.0, 0.0, 10.0)])


def test_rank_correlations(spark):
    rows = [(1.0, 10.0, 1.0, None), (2.0, 1000.0, 1.0, 1.0), (2.0, 20.0, 1.0, None), (4.0, 5.0, 1.0, None), (None, 7.0, 1.0, None)]
    found = reports.indicator_correlations(spark.createDataFrame(rows, "b double, a double, c double, d double"), list("abcd"))
    found = {(r.indicator_a, r.indicator_b): (r.n, r.rank_correlation) for r in found.collect()}
    # Ranks of b: 1, 2.5, 2.5, 4 and of a: 2, 4, 3, 1 among the four rows with both.
    assert found["a", "b"][0] == 4 and found["a", "b"][1] == pytest.approx(-1.5 / (4.5 * 5) ** 0.5)
    assert found["a", "c"] == (5, None) and found["a", "d"] == (1, None) and len(found) == 6


def test_default_column_values(spark):
    raw = observations(spark, ("A", 2020, GROWTH, 1.0, D1), ("A", 2020, DEBT, 1.0, D1), ("A", 2021, DEBT, 1.0, D1))
    same(reports.column_values_or_default(raw, "indicator_code", ["x"]), [(1, DEBT, False), (2, GROWTH, False)])
    same(reports.column_values_or_default(raw, "indicator_code", ["x", "y"], "year < 1900"), [(1, "x", True), (2, "y", True)])
    same(reports.column_values_or_default(None, "indicator_code", ["x"]), [(1, "x", True)])
    with pytest.raises(ValueError):
        reports.column_values_or_default(None, "indicator_code")
