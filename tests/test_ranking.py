"""Exact ranks by range partitioning agree with the window; sketches stay in bounds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indicata.operators.ranking import percentile_scores, rows_before
from indicata.operators.sketches import approx_percentile_scores, approx_quantiles

COMPONENTS = {"s_up": ("v", False), "s_down": ("v", True)}


def _by_window(df, descending=False):
    """(rows before, rows of the year) of each key by a plain window."""
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    year = Window.partitionBy("year")
    rows = df.select("k", F.rank().over(year.orderBy(order)).alias("r"), F.count("*").over(year).alias("n"))
    return {r.k: (r.r - 1, r.n) for r in rows.collect()}


def _scores(df):
    return {r.k: (r.s_up, r.s_down) for r in percentile_scores(df, ["k"], "year", COMPONENTS).collect()}


def _panel(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        year = rng.choice([2020, 2021, 2022])
        roll = rng.random()
        # NULLs, heavy ties and one large hot value are all part of the mix
        v = None if roll < 0.15 else (5.0 if roll < 0.45 else round(rng.uniform(-50, 50), 1))
        rows.append((f"E{i:04d}", year, v))
    rows.append(("ONLY", 2030, 1.0))  # a one-row year scores 0, or 100 inverted
    return spark.createDataFrame(rows, "k string, year long, v double")


def test_rows_before_matches_rank_window(spark):
    df = _panel(spark)
    for descending in (False, True):
        found = rows_before(df, ["year"], "v", descending=descending, num_slices=5).collect()
        assert {r.k: (r._before, r._group_rows) for r in found} == _by_window(df, descending)


def test_percentile_scores_match_the_window(spark):
    df = _panel(spark)
    values, found = {r.k: r.v for r in df.collect()}, _scores(df)
    for k, (before, rows) in _by_window(df).items():
        share = before / (rows - 1) if rows > 1 else 0.0
        expected = (None, None) if values[k] is None else (100 * share, 100 * (1 - share))
        assert found[k] == pytest.approx(expected) if values[k] is not None else found[k] == expected
    assert found["ONLY"] == (0.0, 100.0) and len(found) == len(values)


def test_approx_scores_within_one_point_and_monotone(spark):
    df = _panel(spark, n=3000, seed=11)
    exact = _scores(df)
    approx = approx_percentile_scores(df, ["k"], "year", COMPONENTS)
    joined = approx.join(df, "k").collect()
    for r in joined:
        for x, y in zip((r.s_up, r.s_down), exact[r.k]):
            assert (x is None) == (y is None)
            if x is not None:
                assert abs(x - y) <= 1.0
    by_year = {}
    for r in joined:
        if r.v is not None:
            by_year.setdefault(r.year, []).append((r.v, r.s_up, r.s_down))
    for values in by_year.values():
        values.sort()
        for (v1, u1, d1), (v2, u2, d2) in zip(values, values[1:]):
            assert u1 <= u2 and d1 >= d2
            if v1 == v2:
                assert u1 == u2 and d1 == d2


def test_approx_quantiles_rank_bound(spark):
    rng = random.Random(3)
    rows = [("g", rng.randint(0, 10_000) / 10.0) for _ in range(5000)] + [("g", None)] * 50
    df = spark.createDataFrame(rows, "g string, v double")
    out = approx_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).first()
    values = sorted(v for _, v in rows if v is not None)
    n = len(values)
    assert out.n == n
    for q, got in ((0.5, out.p50), (0.9, out.p90)):
        target = -(-int(q * n * 1000) // 1000)
        lo = values.index(got) + 1
        hi = n - values[::-1].index(got)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_range_rank_plan_has_no_single_partition_exchange(spark):
    df = _panel(spark)
    plan = rows_before(df, ["year"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    keys = df.groupBy("year", "v").agg(F.count(F.lit(1)).alias("_w"))
    ranged = keys.repartitionByRange(4, "year", "v")
    assert "rangepartitioning" in ranged._jdf.queryExecution().executedPlan().toString().lower()


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

VALUES = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.0, 2.5, -3.0]), st.floats(-100, 100, allow_nan=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([2020, 2021]), VALUES), min_size=1, max_size=40))
def test_range_rank_equals_window_on_random_input(spark, rows):
    df = spark.createDataFrame([(f"k{i}", y, v) for i, (y, v) in enumerate(rows)], "k string, year long, v double")
    a = {r.k: (r._before, r._group_rows) for r in rows_before(df, ["year"], "v", num_slices=3).collect()}
    assert a == _by_window(df)
