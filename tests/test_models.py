"""The six models on small panels whose results were worked out by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

from indicata.plans import models
from indicata.sources.tables import INDICATORS_SCHEMA

LOAD = datetime(2025, 1, 1, 12, 0, 0)

CODES = {"inflation": "FP.CPI.TOTL.ZG", "gov_debt_gdp": "GC.DOD.TOTL.GD.ZS", "ext_debt_gni": "DT.DOD.DECT.GN.ZS",
         "debt_service_exports": "DT.TDS.DECT.EX.ZS", "reserves_months_imports": "FI.RES.TOTL.MO"}


def _long_rows(panel):
    rows = []
    for country, year, values in panel:
        for (col, code), v in zip(CODES.items(), values):
            rows.append((country, year, code, v, "label", "name", LOAD, "run-1"))
    return rows


def _raw(spark, rows):
    return spark.createDataFrame(rows, INDICATORS_SCHEMA)


# Five countries in 2020 and one in 2022; NULLs sort first in each ranking.
GOLDEN_PANEL = [
    ("AAA", 2020, (1.0, 10.0, 10.0, 5.0, 9.0)),
    ("BBB", 2020, (2.0, None, 20.0, 5.0, 6.0)),
    ("CCC", 2020, (3.0, 30.0, None, None, None)),
    ("DDD", 2020, (4.0, 40.0, 40.0, 20.0, 1.0)),
    ("EEE", 2020, (None, None, None, None, None)),
    ("AAA", 2022, (2.0, 20.0, 20.0, 6.0, 8.0)),
]

GOLDEN_SUBSCORES = {
    ("AAA", 2020): (25, 50, 50, 50, 0), ("BBB", 2020): (50, None, 75, 50, 25),
    ("CCC", 2020): (75, 75, None, None, None), ("DDD", 2020): (100, 100, 100, 100, 50),
    ("EEE", 2020): (None,) * 5, ("AAA", 2022): (0, 0, 0, 0, 100),
}

GOLDEN_MART = {
    ("AAA", 2020): (2, 3, 5, 37.5, 33.3333, 35.4167, 0, "Low"),
    ("BBB", 2020): (1, 3, 4, 50.0, 50.0, 50.0, 0, "Medium"),
    ("CCC", 2020): (2, 0, 2, 75.0, None, 75.0, None, "Insufficient data"),
    ("DDD", 2020): (2, 3, 5, 100.0, 83.3333, 91.6667, 1, "High"),
    ("EEE", 2020): (0, 0, 0, None, None, None, None, "Insufficient data"),
    ("AAA", 2022): (2, 3, 5, 0.0, 33.3333, 16.6667, 0, "Low"),
}


def test_golden_risk_scores(spark):
    wide = models.int_country_year_wide(models.stg_indicators(_raw(spark, _long_rows(GOLDEN_PANEL))))
    subs = models.risk_subscores(wide).collect()
    got = {(r.country_code, r.year): tuple(None if v is None else round(v, 4) for v in
                                            (r.inflation_score, r.gov_debt_score, r.ext_debt_score,
                                             r.debt_service_score, r.reserves_score)) for r in subs}
    assert got == {k: tuple(None if v is None else float(v) for v in vals) for k, vals in GOLDEN_SUBSCORES.items()}
    mart = models.mart_risk_scores(wide).collect()
    got = {(r.country_code, r.year): (r.internal_components, r.external_components, r.overall_components,
                                      None if r.risk_internal_score is None else round(r.risk_internal_score, 4),
                                      None if r.risk_external_score is None else round(r.risk_external_score, 4),
                                      None if r.risk_overall_score is None else round(r.risk_overall_score, 4),
                                      r.high_risk_flag, r.risk_band) for r in mart}
    assert got == GOLDEN_MART


def test_lag_and_target_cross_year_gaps(spark):
    growth = [(2020, 1.0), (2022, 3.0), (2023, None), (2024, 5.0)]
    rows = [("AAA", y, "NY.GDP.PCAP.KD.ZG", v, "label", "name", LOAD, "run-1") for y, v in growth]
    features = models.int_country_year_features(models.int_country_year_wide(models.stg_indicators(_raw(spark, rows))))
    got = {r.year: (r.lag_gdp_pc_growth, r.d_gdp_pc_growth) for r in features.collect()}
    assert got == {2020: (None, None), 2022: (1.0, 2.0), 2023: (3.0, None), 2024: (None, None)}
    targets = {r.year: r.target_gdp_pc_growth_next_year for r in models.mart_targets(features).collect()}
    assert targets == {2020: 3.0, 2023: 5.0}


def test_staging_keeps_only_the_newest_load_of_the_table(spark):
    older, newer = datetime(2024, 1, 1), datetime(2025, 1, 1)
    rows = [("AAA", 2020, "X", 1.0, "l", "n", older, "r1"), ("BBB", 2020, "X", 2.0, "l", "n", older, "r1"),
            ("AAA", 2020, "X", 3.0, "l", "n", newer, "r2"),
            # an older load stored after the newer one is ignored
            ("CCC", 2020, "X", 4.0, "l", "n", datetime(2024, 6, 1), "r3")]
    stg = models.stg_indicators(_raw(spark, rows)).collect()
    assert [(r.country_code, r.value) for r in stg] == [("AAA", 3.0)]


def test_nan_becomes_null_and_max_ignores_it(spark):
    rows = [("AAA", 2020, "FP.CPI.TOTL.ZG", float("nan"), "l", "n", LOAD, "r"),
            ("AAA", 2020, "FP.CPI.TOTL.ZG", 2.0, "l", "n", LOAD, "r"),
            ("BBB", 2020, "FP.CPI.TOTL.ZG", float("nan"), "l", "n", LOAD, "r")]
    wide = {r.country_code: r.inflation for r in
            models.int_country_year_wide(models.stg_indicators(_raw(spark, rows))).collect()}
    assert wide == {"AAA": 2.0, "BBB": None}


def test_empty_input_gives_empty_models(spark):
    empty = spark.createDataFrame([], INDICATORS_SCHEMA)
    assert models.mart_risk_scores(models.int_country_year_wide(models.stg_indicators(empty))).count() == 0
    assert isinstance(models.stg_indicators(empty).schema, T.StructType)
