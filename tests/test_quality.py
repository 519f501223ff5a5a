"""Every check on an input that passes and one that fails."""

from __future__ import annotations

import time
from collections import Counter
from datetime import date, datetime

from indicata.operators import quality as q


def test_row_checks(spark):
    df = spark.createDataFrame([(0.0, 1.0, "a"), (1.0, 0.0, " "), (0.5, 0.5, None), (None, 2.0, "\t")],
                               "col_a double, col_b double, s string")
    assert q.not_null(df, "s").count() == 1
    assert q.expression_is_true(df, "col_a + col_b = 1").count() == 0
    assert q.expression_is_true(df, "col_a = 0").count() == 2  # NULL passes
    assert q.accepted_range(df, "col_b", 0, 1).count() == 1
    assert q.accepted_range(df, "col_b", 0, 2, inclusive=False).count() == 2
    assert q.not_empty_string(df, "s").count() == 1  # ' ' fails, a tab stays
    assert q.not_empty_string(df, "s", trim_whitespace=False).count() == 0


def test_value_and_key_checks(spark):
    df = spark.createDataFrame([(1, "Paris"), (2, "Rome"), (2, None), (None, "Oslo"), (None, "Oslo")],
                               "id int, city string")
    assert q.not_accepted_values(df, "city", ["Madrid", "Berlin"]).count() == 0
    assert [r.value_field for r in q.not_accepted_values(df, "city", ["Rome"]).collect()] == ["Rome"]
    assert {(r.value_field, r.n_records) for r in q.accepted_values(df, "city", ["Paris", "Rome"]).collect()} == {("Oslo", 2)}
    assert [(r.id, r.n_records) for r in q.unique(df, "id").collect()] == [(2, 2)]
    combos = {(r.id, r.city, r.n_records) for r in q.unique_combination_of_columns(df, ["id", "city"]).collect()}
    assert combos == {(None, "Oslo", 2)}


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert [r.from_field for r in q.relationships(child, "id", parent, "id").collect()] == [4]
    assert q.relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_grouped_checks(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "field string, value int")
    assert [r.field for r in q.at_least_one(df, "value", ["field"]).collect()] == ["b"]
    assert q.at_least_one(df, "value").count() == 0
    assert q.at_least_one(df.where("false"), "value").count() == 1
    const = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "col_a int, field int")
    assert q.not_constant(const, "field").count() == 0
    assert q.not_constant(const, "col_a").count() == 1
    assert q.not_constant(const, "field", ["col_a"]).count() == 0
    share = spark.createDataFrame([(i if i < 5 else None, i if i < 9 else None) for i in range(10)], "p5 int, p9 int")
    assert q.not_null_proportion(share, "p5", 0.5, 0.5).count() == 0
    assert q.not_null_proportion(share, "p9", 0.95).count() == 1


def test_recency(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 9, 1, 0),)], "created_at timestamp")
    assert q.recency(df, "created_at", "DAY", 1, as_of="2026-01-10T00:00:00Z").count() == 0
    assert q.recency(df, "created_at", "HOUR", 1, as_of="2026-01-10T00:00:00Z").count() == 1
    assert q.recency(df.where("false"), "created_at", "DAY", 1, as_of="2026-01-10T00:00:00Z").count() == 0


def test_two_table_checks(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(1, 9), (2, 9), (2, 9)], "x int, y int")
    assert q.cardinality_equality(a, "x", b, "x").count() == 0
    assert q.cardinality_equality(a, "x", b.where("x = 1"), "x").count() == 1
    eq = q.equal_rowcount(a, a).collect()
    assert eq[0].diff_count == 0
    groups = {(r.x_a, r.x_b): r.diff_count for r in q.equal_rowcount(a, b.where("x = 2"), ["x"]).collect()}
    assert groups == {(1, None): None, (2, 2): 0}
    fewer = q.fewer_rows_than(b.where("x = 1"), a).collect()[0]
    assert fewer.row_count_delta == 0
    assert q.fewer_rows_than(a, a).collect()[0].row_count_delta == 1


def test_equality(spark):
    a = spark.createDataFrame([("x", 1.00001), ("y", 2.0), ("y", 2.0)], "id string, f double")
    b = spark.createDataFrame([("x", 1.00002), ("y", 2.0)], "id string, f double")
    assert q.equality(a, b, precision=4).count() == 0
    assert {r.which_diff for r in q.equality(a, b, precision=8).collect()} == {"a_minus_b", "b_minus_a"}


def test_equality_rounds_large_infinite_and_nearly_half_values(spark):
    values = [1e30, float("inf"), float("-inf"), 0.00004999999996, -0.00005, float("nan"), None]
    a = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, f double")
    rounded = {r.id: r.f for r in q.equality(a, a.where("id < 0"), precision=4).collect()}
    assert [rounded[i] for i in (0, 1, 2, 3, 4, 6)] == [1e30, float("inf"), float("-inf"), 0.0, -0.0001, None]
    assert rounded[5] != rounded[5] and q.equality(a, a, precision=4).count() == 0
    assert "Join" not in q.equality(a, a)._jdf.queryExecution().executedPlan().toString()


def test_ordered_checks_without_groups_use_many_tasks(spark):
    rows = spark.range(0, 5000, numPartitions=8).selectExpr("id + if(id >= 4000, 1, 0) as v")
    assert [r.v for r in q.sequential_values(rows, "v").collect()] == [4001]
    ranges = spark.range(3000).selectExpr("id * 10 as lo", "id * 10 + if(id = 1700, 11, 10) as hi")
    found = q.mutually_exclusive_ranges(ranges, "lo", "hi", gaps="not_allowed")
    assert [(r.lower_bound, r.next_lower_bound) for r in found.collect()] == [(17000, 17010)]
    assert q.mutually_exclusive_ranges(ranges.where("lo < 0"), "lo", "hi").count() == 0


def test_range_check_is_linear_in_one_large_group(spark):
    ranges = spark.range(80_000).selectExpr("1 as run", "id * 10 as lo", "id * 10 + 10 as hi")
    start = time.monotonic()
    assert q.mutually_exclusive_ranges(ranges, "lo", "hi", partition_by="run").count() == 0
    assert time.monotonic() - start < 30


def test_sequential_values(spark):
    df = spark.createDataFrame([("a", 2), ("a", 4), ("a", 6), ("b", 1), ("b", 3), ("b", 3)], "g string, v int")
    assert q.sequential_values(df.where("g = 'a'"), "v", 2).count() == 0
    assert q.sequential_values(df, "v", 2, group_by_columns=["g"]).count() == 1
    ts = spark.createDataFrame([(datetime(2024, 1, 1, h),) for h in range(3)], "t timestamp")
    assert q.sequential_values(ts, "t", 1, datepart="HOUR").count() == 0


def test_mutually_exclusive_ranges(spark):
    ok = spark.createDataFrame([(0, 5), (5, 10), (10, None)], "lo int, hi int")
    assert q.mutually_exclusive_ranges(ok.where("hi is not null"), "lo", "hi", gaps="not_allowed").count() == 0
    assert q.mutually_exclusive_ranges(ok, "lo", "hi").count() == 1  # an open end fails
    overlap = spark.createDataFrame([(0, 6), (5, 10)], "lo int, hi int")
    assert q.mutually_exclusive_ranges(overlap, "lo", "hi").count() == 1
    gap = spark.createDataFrame([(0, 4), (5, 10)], "lo int, hi int")
    assert q.mutually_exclusive_ranges(gap, "lo", "hi", gaps="required").count() == 0
    assert q.mutually_exclusive_ranges(gap, "lo", "hi", gaps="not_allowed").count() == 1
    zero = spark.createDataFrame([(1, date(2024, 1, 1), date(2024, 1, 1))], "s int, lo date, hi date")
    assert q.mutually_exclusive_ranges(zero, "lo", "hi", partition_by="s").count() == 1
    assert q.mutually_exclusive_ranges(zero, "lo", "hi", partition_by="s", zero_length_range_allowed=True).count() == 0


def test_quality_report_over_the_models(spark, sf_dir):
    from indicata import jobs

    report = jobs.quality_report(spark, sf_dir).collect()
    assert len(report) == 27
    assert len({(r.model, r.check_name, r.column_name) for r in report}) == 27
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in report)
    orphans = jobs.check_relationships(spark, sf_dir).count()
    got = {(r.model, r.check_name): r.failures for r in report}
    assert got[("stg_indicators", "relationships")] == orphans


def test_one_pass_report_equals_separate_checks(spark, sf_dir):
    from pyspark.sql import functions as F

    from indicata.plans import checks, models
    from indicata.sources import tables

    m = models.build_models(tables.read_indicators(spark, sf_dir), tables.read_countries(spark, sf_dir))
    got = {(r.model, r.check_name, r.column_name): r.failures for r in checks.declared_checks(m).collect()}
    assert len(got) == 27
    stg_c = m["stg_country"]
    for (model, check, column), failures in got.items():
        df = m[model]
        if check == "not_null":
            expected = q.not_null(df, column).count()
        elif check == "unique":
            expected = q.unique(df, column).count()
        elif check == "unique_combination_of_columns":
            expected = q.unique_combination_of_columns(df, column.split(",")).count()
        elif check == "relationships":
            expected = q.relationships(df, column, stg_c, "country_code").count()
        elif column == "year":
            expected = q.expression_is_true(df, F.col("year") >= 2020).count()
        else:
            s = F.col(column)
            expected = q.expression_is_true(df, (s >= 0) & (s <= 100)).count()
        assert failures == expected, (model, check, column)


def test_evaluate_with_filters_and_thresholds(spark):
    from indicata.plans.checks import evaluate

    df = spark.createDataFrame([(1, None), (2, None), (3, "x"), (None, "y")], "id int, s string")
    specs = [
        {"model": "m", "df": df, "check": q.not_null, "column_name": "s", "args": {"column_name": "s"}},
        {"model": "m", "df": df, "check": q.not_null, "column_name": "s", "args": {"column_name": "s"},
         "warn_after": 1, "error_after": 5},
        {"model": "m", "df": df, "check": q.not_null, "column_name": "s", "args": {"column_name": "s"},
         "where": "id >= 3"},
        {"model": "m", "df": df, "check": q.unique, "column_name": "id", "args": {"column_name": "id"}},
    ]
    got = [(r.check_name, r.failures, r.status) for r in evaluate(specs).collect()]
    assert got == [("not_null", 2, "fail"), ("not_null", 2, "warn"), ("not_null", 0, "pass"), ("unique", 0, "pass")]


def test_evaluate_adds_up_row_count_checks(spark):
    from indicata.plans.checks import evaluate

    a, b = spark.range(5), spark.range(8)
    specs = [{"model": "m", "df": df, "check": check, "args": {"compare_model": other}}
             for check, df, other in ((q.equal_rowcount, a, a), (q.equal_rowcount, a, b), (q.fewer_rows_than, a, b), (q.fewer_rows_than, b, a))]
    assert [(r.failures, r.status) for r in evaluate(specs).collect()] == [(0, "pass"), (3, "fail"), (0, "pass"), (3, "fail")]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

CELLS = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.0, float("nan"), None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, max_size=12), st.lists(CELLS, max_size=12))
def test_equality_equals_two_subtracts(spark, rows_a, rows_b):
    schema = "k string, v double"
    a, b = spark.createDataFrame(rows_a, schema), spark.createDataFrame(rows_b, schema)

    def key(rows):
        return Counter(("nan" if isinstance(v, float) and v != v else v, k) for k, v in rows)

    got = q.equality(a, b, compare_columns=["k", "v"])
    ga = key((r.k, r.v) for r in got.where("which_diff = 'a_minus_b'").collect())
    gb = key((r.k, r.v) for r in got.where("which_diff = 'b_minus_a'").collect())
    assert ga == key((r.k, r.v) for r in a.subtract(b).collect())
    assert gb == key((r.k, r.v) for r in b.subtract(a).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=15),
       st.lists(st.sampled_from(["a", "b", "d", None]), max_size=15))
def test_cardinality_equality_equals_two_subtracts(spark, left, right):
    from pyspark.sql import functions as F

    a = spark.createDataFrame([(v,) for v in left], "x string")
    b = spark.createDataFrame([(v,) for v in right], "y string")
    got = Counter(map(tuple, q.cardinality_equality(a, "x", b, "y").collect()))
    ca = a.groupBy("x").agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col("y").alias("x")).agg(F.count(F.lit(1)).alias("num_rows"))
    expected = Counter(map(tuple, ca.subtract(cb).collect())) + Counter(map(tuple, cb.subtract(ca).collect()))
    assert got == expected
