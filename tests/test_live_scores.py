"""Risk scores that follow several open runs, against one ingest of the whole log.

The pages below are made up for the test.
"""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from indicata.plans import models
from indicata.sources import ingest
from indicata.sources.tables import PAGES_SCHEMA
from indicata.streaming import live_scores

T0 = datetime(2026, 1, 1)


def _page(run, endpoint, page, hours, value=1.0, status=200, attempt=1):
    item = {"countryiso3code": "AAA", "date": "2021", "value": value, "country": {"value": "A"}, "indicator": {"id": "FP.CPI.TOTL.ZG"}}
    if endpoint == "country":
        item = {"id": "AAA", "name": "A", "region": {"id": "R"}}
    body = json.dumps([{"pages": 2 if endpoint == "indicator" else 1}, [item]]) if status == 200 else None
    return (0, run, endpoint, "u", page, attempt, status, T0 + timedelta(hours=hours), 1, body)


#: "long" begins first, pauses and ends last; "short" is the newest load; "broken" never gets its page.
ARRIVALS = [
    [_page("long", "country", 1, 0), _page("long", "indicator", 1, 0.1), _page("short", "country", 1, 1), _page("short", "indicator", 1, 1.1)],
    [_page("short", "indicator", 2, 2), _page("broken", "country", 1, 2), _page("broken", "indicator", 1, 2.1, status=500)],
    [_page("long", "indicator", 2, 4)],
    [_page("last", "country", 1, 30)],
]


def _scores(log):
    return Counter(map(tuple, models.mart_risk_scores(models.int_country_year_wide(models.stg_indicators(ingest.observation_rows(log)))).collect()))


def test_more_pages_of_an_ingested_run_replace_its_load(spark):
    root = tempfile.mkdtemp(prefix="live-")
    early = spark.createDataFrame([_page("r", "country", 1, 0), _page("r", "indicator", 1, 1)], PAGES_SCHEMA)
    whole = early.union(spark.createDataFrame([_page("r", "indicator", 2, 9, value=3.0)], PAGES_SCHEMA))
    assert Counter(map(tuple, live_scores.close_feed(early, root).collect())) == _scores(early)
    assert live_scores.close_feed(whole, root).count() == 1
    assert ingest.read_landing(spark, f"{root}/landing", "raw_indicators_long").agg(F.sum("value")).first()[0] == 4.0


def test_a_feed_without_runs_has_no_scores(spark):
    assert live_scores.close_feed(spark.createDataFrame([], PAGES_SCHEMA), tempfile.mkdtemp(prefix="live-")).collect() == []
