"""Ingest from a fetch log: counted attempts, failed runs, filters, idempotent appends.

The pages below are made up for the test; they mimic the feed's envelope shape.
"""

from __future__ import annotations

import json
from collections import Counter
import os
import re
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from indicata.sources import ingest
from indicata.sources.tables import PAGES_SCHEMA

T0 = datetime(2026, 1, 1, 6, 0, 0)


def _country(cid, region_id="R1", lat="1.5"):
    return {"id": cid, "iso2Code": "XX", "name": f"Name {cid}", "capitalCity": "", "latitude": lat,
            "longitude": "2.0", "region": {"id": region_id, "iso2code": "R", "value": "Region"},
            "incomeLevel": {"id": "L", "value": "Low income"}, "lendingType": {"id": "B", "value": "Blend"}}


def _obs(cid, date, code="FP.CPI.TOTL.ZG", value=1.5):
    return {"countryiso3code": cid, "date": date, "value": value, "country": {"id": "x", "value": f"Name {cid}"},
            "indicator": {"id": code, "value": "label"}}


def _body(items, page=1):
    return json.dumps([{"page": page, "pages": 9}, items])


def _log(spark):
    rows = []
    fid = 0

    def add(run, endpoint, page, attempt, status, body, minutes):
        nonlocal fid
        rows.append((fid, run, endpoint, f"https://h/x?page={page}", page, attempt, status,
                     T0 + timedelta(minutes=minutes), 100, body))
        fid += 1

    countries = [_country("AAA"), _country("BBB", lat=""), _country("AGG", region_id="NA"), _country("NOR", region_id="")]
    # run-ok: a 503 then a good retry, a truncated 200 then a good retry, an empty trailing page
    add("run-ok", "country", 1, 1, 200, _body(countries), 0)
    add("run-ok", "indicator", 1, 1, 503, None, 1)
    add("run-ok", "indicator", 1, 2, 200, _body([
        _obs("AAA", "2021"), _obs("AAA", "2021"), _obs("BBB", "2020", value=None),
        _obs("AAA", "2023Q2"), _obs("AAA", "2019"), _obs("AAA", "2021", code="XQ.OTHER"),
        _obs("", "2021"), _obs("ZZZ", "2021"), _obs("BBB", "2022", value="NaN"), _obs(None, "2021")]), 2)
    add("run-ok", "indicator", 2, 1, 200, '[{"page": 2}, [{"countryiso3code": "AAA"', 3)
    add("run-ok", "indicator", 2, 2, 200, _body([_obs("BBB", "2025", value="3.25")], 2), 4)
    add("run-ok", "indicator", 3, 1, 200, _body(None, 3), 5)
    # run-bad: one page fails twice
    add("run-bad", "country", 1, 1, 200, _body(countries), 10)
    add("run-bad", "indicator", 1, 1, 500, None, 11)
    add("run-bad", "indicator", 1, 2, None, None, 12)
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_rows_and_rejects_partition_the_items(spark):
    log = _log(spark)
    countries = ingest.country_rows(log).collect()
    assert sorted(r.country_iso3 for r in countries) == ["AAA", "BBB", "NOR"]
    assert {r.country_iso3: r.capital_lat for r in countries}["BBB"] is None
    assert all(r.load_ts == T0 for r in countries)
    obs = ingest.observation_rows(log).collect()
    assert sorted((r.country_iso3, r.year, r.value) for r in obs) == [
        ("AAA", 2021, 1.5), ("AAA", 2021, 1.5), ("BBB", 2020, None), ("BBB", 2022, None), ("BBB", 2025, 3.25)]
    reasons = Counter((r.country_iso3, r.date, r.reason) for r in ingest.observation_rejects(log).collect())
    assert reasons == Counter([("AAA", "2023Q2", "missing_key"), ("AAA", "2019", "out_of_range"),
                               ("AAA", "2021", "out_of_range"), ("", "2021", "unknown_entity"),
                               ("ZZZ", "2021", "unknown_entity"), (None, "2021", "missing_key")])
    assert len(obs) + sum(reasons.values()) == 11


def test_ingest_is_idempotent(spark):
    log = _log(spark)
    target = tempfile.mkdtemp(prefix="ingest-")
    first = {(r.run_id, r.table_name): (r.outcome, r.rows_appended) for r in ingest.ingest_runs(log, target).collect()}
    assert first == {("run-ok", "raw_country_dim"): ("appended", 3), ("run-ok", "raw_indicators_long"): ("appended", 5),
                     ("run-bad", "raw_country_dim"): ("failed", 0), ("run-bad", "raw_indicators_long"): ("failed", 0)}
    second = {(r.run_id, r.table_name): r.rows_appended for r in ingest.ingest_runs(log, target).collect()}
    assert set(second.values()) == {0}
    assert ingest.read_landing(spark, target, "raw_indicators_long").count() == 5


def test_a_replaced_run_is_what_a_fresh_ingest_gives(spark):
    """A late first attempt turns the only country into an aggregate, so the run has no rows any more."""
    def run(fetch_id, attempt, region):
        pages_ = [(fetch_id, "r", "country", "u", 1, attempt, 200, T0, 1, _body([_country("AAA", region)])),
                  (fetch_id + 1, "r", "indicator", "u", 1, attempt, 200, T0, 1, _body([_obs("AAA", "2021")]))]
        return spark.createDataFrame(pages_, PAGES_SCHEMA)

    target = tempfile.mkdtemp(prefix="ingest-")
    names, late = ("raw_country_dim", "raw_indicators_long"), run(3, 2, "R1")
    ingest.ingest_runs(late, target)
    assert [ingest.read_landing(spark, target, n).count() for n in names] == [1, 1]
    ingest.ingest_runs(late.union(run(1, 1, "NA")), target, replace=True)
    assert [ingest.read_landing(spark, target, n).count() for n in names] == [0, 0]
    assert ingest.read_newest_load(spark, target, names[1]).count() == 0


def test_run_report(spark):
    rep = {(r.run_id, r.endpoint): r for r in ingest.run_report(_log(spark)).collect()}
    ind = rep[("run-ok", "indicator")]
    assert (ind.attempts, ind.pages, ind.failed_attempts, ind.retried_pages, ind.failed_pages, ind.items) == (5, 3, 2, 2, 0, 11)
    assert rep[("run-bad", "country")].run_ok is False and ind.run_ok is True


def test_stream_ingest_equals_batch(spark, small_dir):
    from indicata import jobs

    batch = Counter(map(tuple, jobs.ingest_observation_pages(spark, small_dir).collect()))
    streamed = Counter(map(tuple, jobs.stream_ingest_pages(spark, small_dir).collect()))
    assert streamed == batch and sum(batch.values()) > 0


def test_stream_panel_equals_batch_panel(spark, small_dir):
    from indicata import jobs

    batch = Counter(map(tuple, jobs.int_country_year_wide(spark, small_dir).collect()))
    streamed = Counter(map(tuple, jobs.stream_latest_panel(spark, small_dir).select(
        *jobs.int_country_year_wide(spark, small_dir).columns).collect()))
    assert streamed == batch


def test_stream_ingest_survives_a_stop_between_runs(spark, small_dir):
    import time

    from pyspark.sql import functions as F

    from indicata.sources import tables
    from indicata.streaming.ingest_stream import stream_ingest_pages

    log = tables.read_pages(spark, small_dir)
    runs = [r[0] for r in log.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy("t").collect()]
    source = tempfile.mkdtemp(prefix="pages-stream-")
    target = tempfile.mkdtemp(prefix="landing-stream-")
    # first session: only the first run has arrived
    log.where(F.col("run_id") == runs[0]).coalesce(1).write.parquet(os.path.join(source, "part-a"))
    first = stream_ingest_pages(spark, os.path.join(source, "*"), target).count()
    time.sleep(1.1)
    for i, run in enumerate(runs[1:]):
        log.where(F.col("run_id") == run).coalesce(1).write.parquet(os.path.join(source, f"part-b{i}"))
    final = Counter(map(tuple, stream_ingest_pages(spark, os.path.join(source, "*"), target).collect()))
    batch = Counter(map(tuple, ingest.observation_rows(log).collect()))
    assert final == batch
    assert first <= sum(batch.values())


def test_run_ids_stay_text(spark):
    target = tempfile.mkdtemp(prefix="ingest-")
    log = _log(spark).where("run_id = 'run-ok'").withColumn("run_id", F.lit("007"))
    ingest.ingest_runs(log, target)
    assert {r.run_id for r in ingest.read_newest_load(spark, target, "raw_indicators_long").collect()} == {"007"}
    assert {r.rows_appended for r in ingest.ingest_runs(log, target).collect()} == {0}


@pytest.mark.parametrize("stop", ["first write", "second write", "record"])
def test_a_stopped_ingest_is_made_good_by_the_next(spark, monkeypatch, stop):
    target = tempfile.mkdtemp(prefix="ingest-")
    log, calls, write = _log(spark), [], ingest.write_runs

    def failing(*args):
        calls.append(args)
        if stop == ("first write", "second write")[len(calls) - 1]:
            raise OSError("stopped")
        write(*args)

    def never(*args):
        raise OSError("stopped")

    monkeypatch.setattr(ingest, *(("record_runs", never) if stop == "record" else ("write_runs", failing)))
    with pytest.raises(OSError):
        ingest.ingest_runs(log, target)
    monkeypatch.undo()
    assert ingest.read_landing(spark, target, "raw_indicators_long").count() == 0
    ingest.ingest_runs(log, target)
    assert Counter(map(tuple, ingest.read_landing(spark, target, "raw_indicators_long").collect())) == Counter(map(tuple, ingest.observation_rows(log).collect()))
    assert ingest.read_landing(spark, target, "raw_country_dim").count() == 3


def test_one_run_split_over_two_streams(spark):
    """The second session brings the rest of the run's pages; the result is that of the whole run."""
    from indicata.streaming.ingest_stream import stream_ingest_pages

    log = _log(spark).where("run_id = 'run-ok'")
    source, target = tempfile.mkdtemp(prefix="pages-stream-"), tempfile.mkdtemp(prefix="landing-stream-")
    log.where("page = 1").coalesce(1).write.parquet(f"{source}/part-a")
    assert stream_ingest_pages(spark, f"{source}/*", target).count() == 4
    log.where("page > 1").coalesce(1).write.parquet(f"{source}/part-b")
    final = stream_ingest_pages(spark, f"{source}/*", target).collect()
    assert Counter(map(tuple, final)) == Counter(map(tuple, ingest.observation_rows(log).collect()))
    assert stream_ingest_pages(spark, f"{source}/*", target).count() == 5


def test_saved_feed_is_fetched_page_by_page(spark):
    rows, n = [], 0

    def add(run, endpoint, page, attempt, status, body):
        nonlocal n
        n += 1
        rows.append((n, run, endpoint, "u", page, attempt, status, T0 + timedelta(minutes=n), 1, body))

    def meta(items, pages_):
        return json.dumps([{"pages": pages_}, items])

    for run in ("good", "short", "nameless"):
        add(run, "country", 1, 1, 200, meta([_country("AAA")], 1 if run != "nameless" else None))
        add(run, "indicator", 1, 1, 503, None)
        add(run, "indicator", 1, 2, 200, meta([_obs("AAA", "2021")], 2))
        if run != "short":
            add(run, "indicator", 2, 1, 200, meta([_obs("AAA", "2022")], 9))
            add(run, "indicator", 3, 1, 200, meta([_obs("AAA", "2023")], 9))  # beyond the number of pages
    log, target = spark.createDataFrame(rows, PAGES_SCHEMA), tempfile.mkdtemp(prefix="feed-")
    found = {(r.run_id, r.table_name): tuple(r)[2:] for r in ingest.ingest_saved_feed(log, target).collect()}
    first = T0 + timedelta(minutes=1)
    assert found[("good", "raw_country_dim")] == ("appended", 1, 0, 1, first)
    assert found[("good", "raw_indicators_long")] == ("appended", 2, 1, 2, first)
    assert {v for (run, _), v in found.items() if run != "good"} == {("failed", 0, 0, 0, None)} and len(found) == 6
    assert {r.rows_appended for r in ingest.ingest_saved_feed(log, target).collect()} == {0}


def test_newest_load_read_through_the_manifest(spark):
    from indicata.operators.snapshot import latest_snapshot

    target = tempfile.mkdtemp(prefix="ingest-")
    log = _log(spark)
    ingest.ingest_runs(log, target)
    later = log.where(F.col("run_id") == "run-ok").withColumn("run_id", F.lit("run-ok-2")).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    ingest.ingest_runs(later, target)
    stored = ingest.read_landing(spark, target, "raw_indicators_long")
    via_manifest = ingest.read_newest_load(spark, target, "raw_indicators_long")
    assert Counter(map(tuple, via_manifest.collect())) == Counter(
        map(tuple, latest_snapshot(stored).select(*via_manifest.columns).collect()))
    assert {r.run_id for r in via_manifest.collect()} == {"run-ok-2"}
    plan = via_manifest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan or "PartitionFilters: [run_id" in plan


def test_stream_panel_ignores_late_older_loads_and_resumes(spark, small_dir):
    import time

    from indicata import jobs
    from indicata.sources import tables
    from indicata.streaming.ingest_stream import stream_latest_panel

    raw = tables.read_indicators(spark, small_dir)
    loads = [r[0] for r in raw.select("load_ts").distinct().orderBy("load_ts").collect()]
    # arrival order: everything but the oldest load in time order, then the oldest one late
    arrival = loads[1:] + loads[:1]
    source = tempfile.mkdtemp(prefix="loads-stream-")
    target = tempfile.mkdtemp(prefix="panel-stream-")
    cols = jobs.int_country_year_wide(spark, small_dir).columns
    expected = Counter(map(tuple, jobs.int_country_year_wide(spark, small_dir).collect()))
    half = len(arrival) // 2
    for i, ts in enumerate(arrival[:half]):
        raw.where(F.col("load_ts") == ts).coalesce(1).write.parquet(os.path.join(source, f"load-{i:02d}"))
        time.sleep(1.1)
    stream_latest_panel(spark, os.path.join(source, "*"), target)  # first session stops here
    for i, ts in enumerate(arrival[half:], start=half):
        raw.where(F.col("load_ts") == ts).coalesce(1).write.parquet(os.path.join(source, f"load-{i:02d}"))
        time.sleep(1.1)
    final = stream_latest_panel(spark, os.path.join(source, "*"), target).select(*cols)
    assert Counter(map(tuple, final.collect())) == expected


def _joins_by_sorting(frame):
    return re.findall(r"SortMergeJoin[^\[]*\[([^\]]*)\]", frame._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def no_small_tables(spark):
    """Nothing counts as small enough to be broadcast unless the code says so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_landed_rows_of_a_run_are_not_gathered_in_one_task(spark, no_small_tables):
    target = tempfile.mkdtemp(prefix="landing-")
    ingest.ingest_runs(_log(spark), target)
    rows = ingest.read_landing(spark, target, "raw_indicators_long")
    assert rows.count() > 0 and _joins_by_sorting(rows) == []


def test_rejects_of_a_run_are_not_gathered_in_one_task(spark, no_small_tables):
    prepared = ingest.prepare(_log(spark))
    rejects = ingest.observation_rejects(None, prepared["outcomes"].localCheckpoint(), prepared=prepared)
    assert rejects.count() > 0 and all("country_iso3" in keys for keys in _joins_by_sorting(rejects))


def test_stream_panel_batches_store_only_their_own_rows(spark):
    from indicata.sources.tables import INDICATORS_SCHEMA
    from indicata.streaming.ingest_stream import latest_panel, stream_latest_panel

    source, target = tempfile.mkdtemp(prefix="loads-stream-"), tempfile.mkdtemp(prefix="panel-stream-")
    row = lambda country, code, value, day: (country, 2021, code, value, None, None, T0.replace(day=day), "r")
    files = [[row("AAA", "NY.GDP.PCAP.KD.ZG", 1.0, 2)], [row("BBB", "NY.GDP.PCAP.KD.ZG", 2.0, 2)],
             [row("CCC", "NY.GDP.PCAP.KD.ZG", 9.0, 1)], [row("AAA", "FP.CPI.TOTL.ZG", 3.0, 2)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, INDICATORS_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"file-{i}"))
    stream_latest_panel(spark, os.path.join(source, "*"), target, max_files_per_trigger=1)
    panel = latest_panel(spark, target).orderBy("country_code").select("country_code", "gdp_pc_growth", "inflation").collect()
    assert panel == [("AAA", 1.0, 3.0), ("BBB", 2.0, None)]
    stored = spark.read.parquet(f"{target}/int_country_year_wide").groupBy("batch").count().collect()
    assert [r["count"] for r in stored] == [1, 1, 1]
