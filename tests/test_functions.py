"""Scalar column functions against fixed cases."""

from __future__ import annotations

from indicata.functions import columns as fn


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_surrogate_key(spark):
    rows = [("a", "b", "c"), ("a", None, "c"), (None, None, None)]
    got = _one(spark, fn.surrogate_key("c1", "c2", "c3"), rows, "c1 string, c2 string, c3 string")
    assert got[0] == "7b193b3d33184464106f41ddf733783b"
    assert got[1] == "4f32a73dc87b7bbb7a654d8898d58c7e"
    one_null = _one(spark, fn.surrogate_key("c1"), [(None,)], "c1 string")
    assert one_null == ["f14cc5cdce0420f4a5a6b6d9d7b85f39"]


def test_safe_arithmetic(spark):
    schema = "a int, b int, c int"
    assert _one(spark, fn.safe_add("a", "b", "c"), [(1, None, 3), (None, None, None)], schema) == [4, 0]
    assert _one(spark, fn.safe_subtract("a", "b", "c"), [(4, None, 3), (None, None, 2)], schema) == [1, -2]
    got = _one(spark, fn.safe_divide("a", "b"), [(6, 0, 0), (10, 5, 0), (0, 5, 0), (1, None, 0)], schema)
    assert got == [None, 2.0, 0.0, None]


def test_width_bucket(spark):
    rows = [(190000.0,), (399999.99,), (400000.0,), (610000.0,), (600000.0,)]
    got = _one(spark, fn.width_bucket("x", 200000.0, 600000.0, 4), rows, "x double")
    assert got == [0, 2, 3, 5, 5]


def test_haversine(spark):
    rows = [(48.864716, 2.349014, 52.379189, 4.899431)]
    schema = "a double, b double, c double, d double"
    assert round(_one(spark, fn.haversine_distance("a", "b", "c", "d"), rows, schema)[0]) == 267
    assert round(_one(spark, fn.haversine_distance("a", "b", "c", "d", "km"), rows, schema)[0]) == 430


def test_url_rules(spark):
    urls = [("https://www.example.com:8080/path/to?x=1&utm_medium=organic#frag",),
            ("android-app://com.example.app/deep",), ("example.com?utm_medium=cpc",),
            ("www.example.com/a/b/",), ("plainhost",), (None,)]
    schema = "u string"
    assert _one(spark, fn.url_host("u"), urls, schema) == [
        "www.example.com:8080", "com.example.app", "example.com", "www.example.com", "plainhost", None]
    assert _one(spark, fn.url_path("u"), urls, schema) == [
        "path/to", "/com.example.app/deep", "", "a/b/", None, None]
    assert _one(spark, fn.url_parameter("u", "utm_medium"), urls, schema) == [
        "organic#frag", None, "cpc", None, None, None]
    # a plain substring match: 'page=' also matches inside 'per_page='
    assert _one(spark, fn.url_parameter("u", "page"), [("x?per_page=5&page=2",)], schema) == ["5"]


def test_utc_date_ignores_session_zone(spark):
    from datetime import datetime, timezone

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = datetime(2025, 1, 1, 3, 0, tzinfo=timezone.utc)
        got = spark.createDataFrame([(ts,)], "t timestamp").select(fn.utc_date("t")).first()[0]
        assert str(got) == "2025-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_number_coercion(spark):
    rows = [("12.5",), ("",), ("NaN",), ("abc",), (None,), ("2021",), ("2021.0",), ("2023Q2",)]
    assert _one(spark, fn.to_number("s"), rows, "s string")[:5] == [12.5, None, None, None, None]
    assert _one(spark, fn.to_whole_number("s"), rows, "s string")[5:] == [2021, 2021, None]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("2021", "1.5"), ("2021.0", "NaN"), ("2023Q2", "")], "year string, value string")
    got = [tuple(r) for r in fn.coerce_numeric(df, {"year": "bigint", "value": "double"}).collect()]
    assert got == [(2021, 1.5), (2021, None), (None, None)]


def test_command_line_lists_every_job():
    from indicata.__main__ import available_jobs

    names = available_jobs()
    assert "mart_risk_scores" in names and "ingest_run" in names and len(names) >= 84


def test_parameter_ends_at_the_next_separator_only(spark):
    assert _one(spark, fn.url_parameter("u", "page"), [("h/?page=a?page=b",), ("h/?page=&x=1",), ("h/",), (None,)], "u string") == ["a?page=b", None, None, None]


def test_numbers_in_other_notations_are_no_numbers(spark):
    rows = [("2021d",), ("0x1p3",), ("1e3",), (" 7 ",), ("-1.5",), ("99999999999999999999",)]
    assert _one(spark, fn.to_number("s"), rows, "s string") == [None, None, 1000.0, 7.0, -1.5, 1e20]
    assert _one(spark, fn.to_whole_number("s"), rows, "s string") == [None, None, None, 7, None, None]
