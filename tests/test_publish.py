"""Releases, and the job from fetched pages to published scores, stopped between its steps."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from indicata.plans import  risk_forecast


def rows(df):
    return Counter(map(tuple, df.collect()))


def made_up_panel(spark, last_year, countries=60):
    """Countries whose risk is lasting, so that the present flag says much about the next one."""
    risk = spark.range(countries).selectExpr("concat('C', id) as country_code", f"explode(sequence(2018L, {last_year}L)) as year", "id").where("(id + year) % 11 != 0")
    risk = risk.selectExpr("country_code", "year", "if(id % 13 = 0, null, bigint((id + if(hash(id, year) % 9 = 0, 1, 0)) % 3 = 0)) as high_risk_flag",
                           "if(id % 3 = 0, 80.0D, 30.0D) + id % 7 as risk_overall_score", "double(null) as risk_internal_score", "double(id % 5) as risk_external_score")
    return risk, risk.selectExpr("country_code", "year", "double(1) as gdp_growth", "double(null) as inflation", "double(2) as ext_debt_gni")


def test_risk_forecasts_beat_the_share_and_never_look_ahead(spark):
    found = {(r["country_code"], r["year"]): r for r in risk_forecast.forecast_high_risk(*made_up_panel(spark, 2023)).collect()}
    risk = {(r["country_code"], r["year"]): r["high_risk_flag"] for r in made_up_panel(spark, 2023)[0].collect()}
    assert found.keys() == risk.keys()
    for (country, year), r in found.items():
        after = min((y for c, y in risk if c == country and y > year), default=None)
        assert (r["high_risk_flag"], r["next_high_risk_flag"]) == (risk[country, year], risk.get((country, after)))
        assert (r["high_risk_probability"] is None) == (year == 2018) and 0 <= (r["high_risk_probability"] or 0) <= 1
    errors = risk_forecast.validation_error(spark.createDataFrame(list(found.values()))).collect()
    assert len(errors) == 4 and all(r["error"] < 0.7 * r["error_of_share"] for r in errors)
    earlier = risk_forecast.forecast_high_risk(*made_up_panel(spark, 2021)).collect()
    assert all(r["high_risk_probability"] == pytest.approx(found[r["country_code"], r["year"]]["high_risk_probability"], abs=1e-9) for r in earlier if r["year"] > 2018)


def test_no_outcomes_give_no_forecast(spark):
    risk, features = made_up_panel(spark, 2018)
    assert {r["high_risk_probability"] for r in risk_forecast.forecast_high_risk(risk, features).collect()} == {None}
    assert risk_forecast.forecast_high_risk(risk.where("false"), features).collect() == []
