"""Reshaping, unions and generators against fixed cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from indicata.operators import generators, reshape


def test_pivot_fills_missing_cells_and_slugifies(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "blue's"), ("M", "red")], "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue", "blue's"], quote_identifiers=False)
    assert out.columns == ["size", "red", "blue", "blues"]
    got = {r["size"]: (r.red, r.blue, r.blues) for r in out.collect()}
    assert got == {"S": (1, 1, 1), "M": (1, 0, 0)}


def test_unpivot_keeps_nulls_and_booleans(spark):
    df = spark.createDataFrame([(1, "a", True), (2, "b", False), (3, None, None)], "id int, seg string, flag boolean")
    out = reshape.unpivot(df, exclude=["ID"]).collect()
    assert len(out) == 6
    assert {r.value for r in out if r.field_name == "flag"} == {"true", "false", None}


def test_star_and_nullcheck(spark):
    df = spark.createDataFrame([("a", "", 1)], "field_1 string, field_2 string, field_3 int")
    assert reshape.star(df, except_=["FIELD_3"]).columns == ["field_1", "field_2"]
    assert reshape.star(df, except_=["field_1"], prefix="p_").columns == ["p_field_2", "p_field_3"]
    assert reshape.nullcheck_table(df).first() == ("a", None, 1)


def test_union_relations_casts_to_first_seen_type(spark):
    a = spark.createDataFrame([(1, "x", "pi"), (2, "y", "e")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(3, "red", 4), (4, "blue", 7), (5, "green", 13)],
                              "id int, favorite_color string, favorite_number int")
    out = reshape.union_relations({"a": a, "b": b})
    assert out.columns == ["_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert sorted(r.favorite_number for r in out.collect()) == sorted(["pi", "e", "4", "7", "13"])
    with pytest.raises(ValueError):
        reshape.union_relations({"a": a}, include=["id"], exclude=["name"])


def test_union_by_prefix_uses_the_catalog(spark):
    for i in (1, 2, 3):
        spark.createDataFrame([(i, "play")], "user_id int, event string").createOrReplaceTempView(f"data_events_2018010{i}")
    rels = reshape.relations_by_prefix(spark, "DATA_EVENTS_")
    assert reshape.union_relations(rels).count() == 3


def test_generators(spark):
    assert [r[0] for r in generators.generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generators.generate_series(spark, 0)
    days = [r[0] for r in generators.date_spine(spark, "day", date(2018, 1, 1), date(2018, 1, 10)).collect()]
    assert len(days) == 9 and days[-1] == date(2018, 1, 9)
    bounds = spark.createDataFrame([(date(2018, 1, 1), date(2018, 1, 10))], "s date, e date")
    assert generators.date_spine_between(bounds, "s", "e").count() == 9
    same = spark.createDataFrame([(date(2018, 1, 1), date(2018, 1, 1))], "s date, e date")
    assert generators.date_spine_between(same, "s", "e").count() == 0


def test_column_values_order(spark):
    from indicata.plans.reports import column_values

    df = spark.createDataFrame([(c,) for c in "aabbbcd"] + [(None,)], "v string")
    got = [(r.v, r.n, r.position) for r in column_values(df, "v").orderBy("position").collect()]
    assert got[:3] == [("b", 3, 1), ("a", 2, 2), (None, 1, 3)] or got[:2] == [("b", 3, 1), ("a", 2, 2)]
    assert [p for _, _, p in got] == [1, 2, 3, 4, 5]


def test_deduplicate_keeps_rows_with_nulls(spark):
    from pyspark.sql import functions as F

    from indicata.operators.snapshot import deduplicate

    df = spark.createDataFrame([(1, "play", 2), (1, "pause", 1), (2, None, 1)], "user_id int, event string, version int")
    got = sorted(tuple(r) for r in deduplicate(df, ["user_id"], [F.col("version").desc()]).collect())
    assert got == [(1, "play", 2), (2, None, 1)]


def test_column_values_options(spark):
    from pyspark.sql import functions as F

    from indicata.plans.reports import column_values

    df = spark.createDataFrame([(c, "left" if c in "aceg" else "right") for c in "abcdefgh"], "field string, cond string")
    got = [r.field for r in column_values(df, "field", where=F.col("cond") == "left", order_by="value")
           .orderBy("position").collect()]
    assert got == ["a", "c", "e", "g"]
    assert column_values(df, "field", max_records=3).count() == 3


def test_pivot_of_distinct_values(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "x", 2), ("a", "x", 4)], "g string, c string, v int")
    for agg, expected in (("sum", 6), ("count", 2), ("avg", 3.0), ("max", 4)):
        out = reshape.pivot(df, ["g"], "c", ["x"], agg=agg, then_value=F.col("v"), else_value=None, distinct=True)
        assert out.first().x == expected


def test_spine_counts_boundaries(spark):
    hours = generators.date_spine(spark, "hour", datetime(2024, 1, 1, 0, 30), datetime(2024, 1, 1, 2, 10))
    assert hours.count() == 2
    weeks = generators.date_spine(spark, "week", date(2024, 1, 3), date(2024, 1, 9))  # Wednesday to Tuesday
    assert [r[0] for r in weeks.collect()] == [date(2024, 1, 3)]
    assert generators.periods_between("quarter", date(2024, 3, 31), date(2025, 1, 1)) == 4


def test_relations_of_databases_and_temporary_views(spark):
    for name in ("shard_one", "shard_two", "other"):
        spark.sql(f"create database if not exists {name}")
        spark.sql(f"create table if not exists {name}.visits_{name} using parquet as select 1 as n")
    spark.range(3).createOrReplaceTempView("visits_view")
    assert list(reshape.relations_by_pattern(spark, "visits%", database="other")) == ["visits_other"]
    found = reshape.relations_by_pattern(spark, "VISITS_%", schema_pattern="shard%")
    assert list(found) == ["shard_one.visits_shard_one", "shard_two.visits_shard_two"]
    assert reshape.union_relations(found).count() == 2
    assert "visits_view" in reshape.relations_by_prefix(spark, "visits_")
    for name in ("shard_one", "shard_two", "other"):
        spark.sql(f"drop database {name} cascade")


def test_union_by_schema_and_table_patterns(spark):
    from pyspark.sql import types as T

    columns = T.StructType().add("a", "long").add("b", "string")
    for schema, table, rows in (("past_01", "raw_x", "1L as a, 'u' as b"), ("past_02", "raw_x", "2L as a, 3 as c"), ("past_02", "raw_dim", "4L as a"), ("now", "raw_x", "5L as a")):
        spark.sql(f"create database if not exists {schema}")
        spark.sql(f"create or replace view {schema}.{table} as select {rows}")
    read = lambda schema: sorted(map(tuple, reshape.union_by_schema_pattern(spark, schema, "RAW_%", columns, exclude="%_Dim").collect()))
    assert read("PAST%") == read("past___") == [("past_01", "raw_x", 1, "u"), ("past_02", "raw_x", 2, None)]
    assert read("none%") == []
