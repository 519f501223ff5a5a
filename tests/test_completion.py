"""Estimates of panel cells: by hand, without a cell's own value, and better than carrying values forward."""

from __future__ import annotations

import pytest

from indicata import jobs
from indicata.plans import completion, models

SCHEMA = "country_code string, year long, debt double, prices double"


def estimates(spark, rows, indicator="debt"):
    cells = completion.estimate_cells(spark.createDataFrame(rows, SCHEMA), ["debt", "prices"])
    return {(r.country_code, r.year): (r.estimate, r.completed) for r in cells.where(cells.indicator == indicator).collect()}


def test_estimates_lie_between_neighbours(spark):
    rows = [("A", 2020, None, None), ("A", 2021, 10.0, None), ("A", 2022, None, None), ("A", 2024, 40.0, None), ("A", 2025, 70.0, None)]
    assert estimates(spark, rows) == {("A", 2020): (10, 10), ("A", 2021): (40, 10), ("A", 2022): (20, 20), ("A", 2024): (pytest.approx(55), 40), ("A", 2025): (40, 70)}
    assert set(estimates(spark, rows, "prices").values()) == {(None, None)}


def test_countries_without_the_indicator_take_others(spark):
    rows = [(f"C{i}", 2020, float(i), None) for i in range(40)] + [("X", 2020, None, None), ("X", 2021, None, None)]
    found = estimates(spark, rows)
    assert all(5 < found["X", year][0] < 35 for year in (2020, 2021))
    assert None not in [estimate for estimate, _ in found.values()]


@pytest.mark.parametrize("other", ["B", "C", "D", "E"])  # some fall into the half of A, some into the other
def test_only_one_other_cell_is_known(spark, other):
    rows = [("A", 2020, 1.0, None), (other, 2023, 5.0, None)]
    assert estimates(spark, rows) == {("A", 2020): (5, 1), (other, 2023): (1, 5)}
    assert estimates(spark, rows[:1]) == {("A", 2020): (None, 1)}


def test_a_value_does_not_change_its_own_estimate(spark, small_dir):
    wide = jobs.int_country_year_wide(spark, small_dir).toPandas()
    changed = wide.copy()
    known = changed["inflation"].notna()
    picked = changed[known].groupby("country_code").head(1).index[::3]
    for at in picked[:4]:
        changed = wide.copy()
        changed.loc[at, "inflation"] = 1e9
        key = (wide.loc[at, "country_code"], int(wide.loc[at, "year"]))
        before, after = (completion.estimate_cells(spark.createDataFrame(t[["country_code", "year", "inflation"]]).replace(float("nan"), None), ["inflation"])
                         .where("country_code = '%s' and year = %d" % key).first().estimate for t in (wide, changed))
        assert before == after is not None


def test_estimates_beat_carried_values(spark, sf_dir):
    cells = completion.estimate_cells(jobs.int_country_year_wide(spark, sf_dir)).cache()
    errors = completion.estimation_error(cells).where("n >= 200").collect()
    assert len(errors) == 11 and all(r.median_error < r.median_error_carried for r in errors)
    assert cells.where("estimate is null").count() == 0
    panel = completion.completed_wide(cells)
    assert panel.count() * 11 == cells.count() and panel.dropna().count() == panel.count()


def test_repeated_observations_change_nothing(spark, small_dir):
    staged = jobs.stg_indicators(spark, small_dir)
    once, twice = (completion.estimate_cells(models.int_country_year_wide(s)) for s in (staged, staged.union(staged)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
