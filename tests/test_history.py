"""Load history against the loads themselves, and segments against all ways to cut a series."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata import jobs
from indicata.operators import snapshot
from indicata.operators.history import LoadHistory
from indicata.operators.segments import best_cuts, level_segments
from indicata.operators.snapshot import latest_row_per_key
from indicata.sources.tables import INDICATORS_SCHEMA

CONTENT = T.StructType().add("code", "string").add("year", "long").add("value", "double")
T0 = datetime(2025, 1, 1)


def micros(day):
    return int((T0 + timedelta(days=day)).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def made_up_loads():
    rng, rows, loads = random.Random(2), [], {}
    current = [(f"c{k % 7}", k % 5, rng.choice([1.0, None, float("nan"), 2.5])) for k in range(60)]
    for day in range(6):
        if day not in (2, 3):  # two loads repeat the one before
            for _ in range(6):
                current[rng.randrange(len(current))] = (f"c{rng.randrange(7)}", rng.randrange(5), rng.choice([1.0, None, float("nan"), 2.5]))
            current = current[: 60 - day] + current[:day]
        loads[day] = list(current)
        rows += [(*r, T0 + timedelta(days=day)) for r in current]
    return rows, loads


def as_text(rows):
    return Counter(repr(tuple(r)) for r in rows)


def ranges_by_hand(loads):
    counts = {day: as_text(rows) for day, rows in loads.items()}
    days, out = sorted(loads), Counter()
    for content in set().union(*counts.values()):
        start = None
        for k, day in enumerate([*days, None]):
            held = counts[day][content] if day is not None else 0
            if start is not None and (day is None or held != start[1]):
                out[content, start[1], start[0], day] += 1
                start = None
            if start is None and held:
                start = (day, held)
    return out


def found_ranges(history):
    day = lambda t: None if t is None else (t - T0).days
    return Counter((repr(tuple(r)[:3]), r["copies"], day(r["valid_from"]), day(r["valid_to"])) for r in history.ranges().collect())


def test_ranges_and_past_loads_in_any_order_of_arrival(spark):
    rows, loads = made_up_loads()
    table = spark.createDataFrame(rows, "code string, year long, value double, load_ts timestamp")
    expected = ranges_by_hand(loads)
    at_once = LoadHistory(spark, tempfile.mkdtemp(prefix="history-"), CONTENT)
    assert at_once.add(table) == [micros(d) for d in range(6)] and at_once.add(table) == []
    assert found_ranges(at_once) == expected
    assert at_once.changes().where(f"load in ({micros(2)}, {micros(3)})").isEmpty()
    late = LoadHistory(spark, tempfile.mkdtemp(prefix="history-"), CONTENT)
    for days in ([0, 4], [1, 2, 5], [3]):
        assert late.add(table.where(" or ".join(f"load_ts = timestamp'{T0 + timedelta(days=d)}'" for d in days))) == [micros(d) for d in days]
    assert found_ranges(late) == expected
    for day in (0, 3, 5):
        assert as_text(late.restore(micros(day)).collect()) == as_text(loads[day])


def test_history_without_loads(spark):
    history = LoadHistory(spark, tempfile.mkdtemp(prefix="history-"), CONTENT)
    assert history.add(spark.createDataFrame([], "code string, year long, value double, load_ts timestamp")) == []
    assert history.ranges().collect() == []


def all_cuts(n, start=0):
    yield from ([start, *rest] for end in range(start + 2, n - 1) for rest in all_cuts(n, end))
    if n - start >= 2:
        yield [start]


def cut_by_trying(values):
    n = len(values)
    if n < 4:
        return [0]
    s = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    cost = lambda cuts: sum(float(np.var(values[a:b])) * (b - a) + 3 * s * math.log(n) for a, b in zip(cuts, [*cuts[1:], n]))
    tried = [(cost(c), c) for c in all_cuts(n)]
    least = min(c for c, _ in tried)
    return min((len(c), c) for cost_, c in tried if cost_ <= least + 1e-9 * (1 + float(np.var(values)) * n))[1]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 8, 11])
def test_cuts_equal_trying_all(n):
    rng = np.random.default_rng(n)
    steps = np.where(rng.random((60, n)) < 0.25, rng.integers(-9, 9, (60, n)), 0).cumsum(axis=1)
    values = np.concatenate((steps + rng.normal(0, 0.3, (60, n)), steps.astype(float), np.full((1, n), 0.1), np.tile([0.0, 1.0], n)[None, :n]))
    found = [np.flatnonzero(row).tolist() for row in best_cuts(values)]
    assert found == [cut_by_trying(row.tolist()) for row in values]
    assert (best_cuts(values + 1000) == best_cuts(values)).all()


def test_segments_of_series(spark):
    rows = [("a", y, v) for y, v in zip(range(2014, 2022), [1.0, 1.1, 0.9, 1.0, 9.0, 9.1, 8.9, 9.0])]
    rows += [("a", 2030, None), ("a", 2031, float("nan")), ("a", 2032, float("inf")), ("b", 2020, 5.0), ("c", 2020, None)]
    found = level_segments(spark.createDataFrame(rows, "k string, year long, v double"), ["k"], "year", "v").orderBy("k", "first_year").collect()
    assert [tuple(r)[:4] for r in found] == [("a", 2014, 2017, 4), ("a", 2018, 2021, 4), ("b", 2020, 2020, 1)]
    assert [r["level"] for r in found] == pytest.approx([1.0, 9.0, 5.0]) and [r["change"] for r in found] == [None, pytest.approx(8.0), None]


def test_first_update_deals_rows_once(spark):
    """Ranges of loads that came together are read as stored, without a shuffle."""
    rows, loads = made_up_loads()
    history = LoadHistory(spark, tempfile.mkdtemp(prefix="history-"), CONTENT)
    history.add(spark.createDataFrame(rows, "code string, year long, value double, load_ts timestamp"))
    assert "hashpartitioning" not in history.ranges()._jdf.queryExecution().executedPlan().toString()
    assert found_ranges(history) == ranges_by_hand(loads)


def _sorts_before_dealing(frame):
    """Whether the plan sorts rows in the tasks that read them."""
    return "Sort [" in frame._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_newest_rows_are_dealt_before_they_are_sorted(spark):
    rows = [("A", 2020, "x", v, "n", "c", T0 + timedelta(days=d), "r") for d, v in ((0, 1.0), (1, None), (1, 3.0))]
    table = spark.createDataFrame(rows, INDICATORS_SCHEMA)
    newest = latest_row_per_key(table)
    assert [r["value"] for r in newest.collect()] == [3.0] and not _sorts_before_dealing(newest)


def test_a_task_sorts_no_more_rows_of_a_longer_table(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("id % 2500 as k", "id as v")
    newest = snapshot.deduplicate(rows, ["k"], [F.col("v").desc()])
    assert newest.rdd.getNumPartitions() == 50
    assert newest.agg(F.count("*"), F.min("v"), F.max("v")).first() == (2500, 2500, 4999)


def test_breaks_deal_rows_before_they_are_sorted(spark):
    data_dir = tempfile.mkdtemp(prefix="breaks-")
    rows = [("A", 2014 + y, "x", v, "n", "c", T0 + timedelta(days=d), "r") for d in (0, 1) for y, v in enumerate([1.0, 1.1, 0.9, 9.0, 9.1, 8.9 + d])]
    spark.createDataFrame(rows, INDICATORS_SCHEMA).write.parquet(f"{data_dir}/raw_indicators_long.parquet")
    found = jobs.indicator_breaks(spark, data_dir)
    assert [(r["first_year"], r["n_values"]) for r in found.orderBy("first_year").collect()] == [(2014, 3), (2017, 3)]
    assert not _sorts_before_dealing(found)
