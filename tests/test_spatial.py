"""Nearest neighbour equals the brute-force answer."""

from __future__ import annotations

import math
import random

from indicata.operators.spatial import nearest_neighbors


def _km(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 3961 * math.asin(math.sqrt(h)) * 1.60934


def test_matches_brute_force(spark):
    rng = random.Random(5)
    pts = {f"K{i:03d}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(150)}
    # a dense cluster, a shared location and a far-away point
    pts.update({f"C{i}": (10 + rng.uniform(0, 0.01), 20 + rng.uniform(0, 0.01)) for i in range(20)})
    pts.update({"S1": (1.0, 1.0), "S2": (1.0, 1.0), "S0": (1.0, 1.0), "FAR": (-89.9, 0.0)})
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in pts.items()], "code string, lat double, lon double")
    got = {r.code: (r.nearest_code, r.distance_km) for r in nearest_neighbors(df, "code", "lat", "lon").collect()}
    assert set(got) == set(pts)
    for k, p in pts.items():
        best = min((round(_km(p, q), 9), other) for other, q in pts.items() if other != k)
        assert got[k][0] == best[1], k
        assert abs(got[k][1] - _km(p, pts[best[1]])) < 1e-6
    assert got["S0"][0] == "S1" and got["S1"][0] == "S0" and got["S2"][0] == "S0"


def test_single_point_has_no_neighbour(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0)], "code string, lat double, lon double")
    assert nearest_neighbors(df, "code", "lat", "lon").count() == 0


def test_tight_cluster_among_scattered_points(spark):
    rng = random.Random(9)
    # 600 distinct points inside a few hundred metres, plus scattered ones
    pts = {f"D{i:03d}": (45.0 + rng.uniform(0, 0.004), 7.0 + rng.uniform(0, 0.004)) for i in range(600)}
    pts.update({f"R{i:03d}": (rng.uniform(-70, 70), rng.uniform(-180, 180)) for i in range(200)})
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in pts.items()], "code string, lat double, lon double")
    got = {r.code: r.nearest_code for r in nearest_neighbors(df, "code", "lat", "lon").collect()}
    assert set(got) == set(pts)
    for k, p in pts.items():
        best = min((round(_km(p, q), 9), other) for other, q in pts.items() if other != k)
        assert got[k] == best[1], k
