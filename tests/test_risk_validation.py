"""Shares of weightings against drawn weights, and the validation of scores against counting pairs."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicata.plans import panel_spec as spec
from indicata.plans import risk_validation

PARTS = ", ".join(f"{c} double" for c in spec.RISK_COMPONENTS)


def shares_of(spark, *rows):
    """(low, medium, high) share of each row of five subscores."""
    scored = spark.createDataFrame([(str(i), 2020, *row) for i, row in enumerate(rows)], f"country_code string, year long, {PARTS}")
    mart = scored.select("country_code", "year", F.lit(5).cast("long").alias("overall_components"), F.lit("").alias("risk_band"))
    found = {r.country_code: r for r in risk_validation.weight_sensitivity(scored, mart).collect()}
    return [tuple(found[str(i)][c] for c in ("low_share", "medium_share", "high_share")) for i in range(len(rows))]


def test_shares_of_weightings_equal_drawn_weights(spark):
    rng = np.random.default_rng(0)
    rows = [tuple(None if rng.random() < 0.15 else float(v) for v in rng.uniform(0, 100, 5)) for _ in range(30)]
    rows += [(20.0, 20.0, 90.0, 90.0, 90.0), (40.0, 70.0, 70.0, 0.0, None), (0.0, 0.0, 100.0, None, None), (40.0, 40.0, 40.000001, 70.0, 70.0)]
    for row, found in zip(rows, shares_of(spark, *rows)):
        present = [v for v in row if v is not None]
        if len(present) < 3:
            assert found == (None, None, None)
            continue
        drawn = rng.dirichlet(np.ones(len(present)), 200_000) @ present
        expected = [(drawn < 40).mean(), ((drawn >= 40) & (drawn < 70)).mean(), (drawn >= 70).mean()]
        assert found == pytest.approx(expected, abs=0.006) and sum(found) == pytest.approx(1)


def test_shares_of_rows_within_one_band(spark):
    rows = [(40.0,) * 5, (70.0,) * 5, (39.9, 0.0, 1.0, None, None), (41.0, 69.9, 50.0, 60.0, None), (100.0, 70.0, 99.0, None, None)]
    assert shares_of(spark, *rows) == [(0, 1, 0), (0, 0, 1), (1, 0, 0), (0, 1, 0), (0, 0, 1)]
    ordered, reverse = shares_of(spark, (10.0, 30.0, 50.0, 80.0, 90.0), (90.0, 80.0, 50.0, 30.0, 10.0))
    assert ordered == reverse


def test_score_validation_equals_counting_pairs(spark):
    rng = np.random.default_rng(1)
    keys = [(f"C{i}", year) for i, year in product(range(40), (2020, 2021))] + [("X", 2022)]
    growth = {k: float(rng.normal()) for k in keys}
    scores = {k: [None if rng.random() < 0.2 else float(rng.integers(0, 11) * 10) + 1e-9 * float(rng.random()) for _ in range(6)] for k in keys}
    scores["X", 2022] = [None] * 6
    frame = lambda columns, part: spark.createDataFrame([(*k, *v[part]) for k, v in scores.items()], "country_code string, year long, " + ", ".join(f"{c} double" for c in columns))
    targets = spark.createDataFrame([(*k, v) for k, v in growth.items()], f"country_code string, year long, {spec.TARGET} double")
    names = risk_validation.SCORES
    found = risk_validation.score_validation(targets, frame(names[:3], slice(3)), frame(names[3:], slice(3, 6))).collect()
    expected = {}
    for (j, name), year in product(enumerate(names), (2020, 2021, 2022)):
        rows = [(round(scores[k][j], 6), growth[k] < 0) for k in keys if k[1] == year and scores[k][j] is not None]
        pairs = [(a > b) + (a == b) / 2 for a, event in rows if event for b, other in rows if not other]
        high = [event for value, event in rows if value >= 70]
        expected[name, year] = (len(rows), sum(e for _, e in rows), len(high), sum(high), pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    assert {(r.score, r.year): (r.n, r.events, r.high_risk, r.high_risk_events, r.auc) for r in found} == expected
