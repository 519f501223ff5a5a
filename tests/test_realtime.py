"""Forecasts as each load would have given them; the loads are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone
from threading import Barrier

import pytest

from indicata.plans import realtime
from indicata.sources.tables import INDICATORS_SCHEMA

FIRST, SECOND, THIRD = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3))
GROWTH = "NY.GDP.PCAP.KD.ZG"


def observations(spark, *rows):
    return spark.createDataFrame([(c, y, GROWTH, v, "label", "name", ts, f"run-{ts:%m}") for c, y, v, ts in rows], INDICATORS_SCHEMA)


def found(df):
    return {(r.load_ts.month, r.country_code, r.year): (r.forecast_year, r.model, r.predicted_gdp_pc_growth_next_year, r.reported_gdp_pc_growth, r.error) for r in df.collect()}


def test_loads_without_validation_forecast_the_last_value(spark, tmp_path):
    raw = observations(spark, ("A", 2020, 2.0, FIRST), ("B", 2020, None, FIRST),  # no outcome is known yet
                       ("A", 2020, 2.0, SECOND), ("A", 2021, 3.0, SECOND), ("B", 2021, None, SECOND),
                       ("A", 2021, 2.5, THIRD), ("A", 2022, 4.0, THIRD), ("B", 2021, 1.0, THIRD))
    backtest = realtime.realtime_backtest(raw, str(tmp_path))
    assert found(backtest) == {
        (1, "A", 2020): (2021, "last_value", 2.0, 2.5, -0.5), (1, "B", 2020): (2021, "last_value", None, 1.0, None),
        (2, "A", 2021): (2022, "last_value", 3.0, 4.0, -1.0), (2, "B", 2021): (2022, "last_value", 3.0, None, None)}
    assert [(r.load_ts.month, r.n, r.mae, r.bias) for r in realtime.error_by_load(backtest).orderBy("load_ts").collect()] == [(1, 1, 0.5, -0.5), (2, 1, 1.0, -1.0)]


def test_later_loads_do_not_change_a_forecast(spark, tmp_path):
    old = [(f"C{i}", year, float((i * 7 + year * 3) % 11), FIRST) for i in range(12) for year in range(2019, 2023)]
    new = [(c, year + 1, -v, THIRD) for c, year, v, _ in old]
    one, other = (found(realtime.realtime_backtest(observations(spark, *old, *later), str(tmp_path))) for later in (new, [("C0", 2023, 1e6, THIRD)]))
    assert len(one) == 12 and {k: v[:3] for k, v in one.items()} == {k: (year, model, pytest.approx(p)) for k, (year, model, p, *_) in other.items()}


def test_loads_are_in_work_at_the_same_time(spark, tmp_path, monkeypatch):
    """Each load waits for the other before it is forecast, which never ends if one comes after the other."""
    both, forecasts = Barrier(2, timeout=60), realtime._forecasts_of_load
    monkeypatch.setattr(realtime, "_forecasts_of_load", lambda *args: (both.wait(), forecasts(*args))[1])
    raw = observations(spark, ("A", 2020, 2.0, FIRST), ("B", 2020, 5.0, SECOND), ("A", 2021, 3.0, THIRD))
    assert found(realtime.realtime_backtest(raw, str(tmp_path))) == {
        (1, "A", 2020): (2021, "last_value", 2.0, 3.0, -1.0), (2, "B", 2020): (2021, "last_value", 5.0, None, None)}


def test_fewer_than_two_loads(spark, tmp_path):
    assert realtime.realtime_backtest(observations(spark, ("A", 2020, 1.0, FIRST)), str(tmp_path)).collect() == []
