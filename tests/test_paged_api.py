"""The paged JSON data source, replaying saved pages from a folder.

The pages written here are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from indicata.sources import paged_api


def _folder(good_pages, truncated=(), total=None):
    folder = tempfile.mkdtemp(prefix="pages-")
    for p in good_pages:
        items = [{"countryiso3code": "AAA", "date": "2021", "value": p,
                  "country": {"id": "A", "value": "A"}, "indicator": {"id": "FP.CPI.TOTL.ZG", "value": "x"}}]
        with open(os.path.join(folder, f"page_{p}.json"), "w") as fh:
            json.dump([{"page": p, "pages": total or len(good_pages)}, items], fh)
    for p in truncated:
        with open(os.path.join(folder, f"page_{p}.json"), "w") as fh:
            fh.write('[{"page": %d}, [{"countryiso3code": "AA' % p)
    return folder


def _read(spark, folder, **opts):
    paged_api.register(spark)
    reader = spark.read.format("paged_json").option("url", f"file://{folder}").option("backoff", "0")
    for k, v in opts.items():
        reader = reader.option(k, str(v))
    return reader.load()


def test_failed_pages_are_retried_and_logged(spark):
    folder = _folder([1], truncated=[2], total=3)
    rows = _read(spark, folder, run_id="r2").collect()
    attempts = sorted((r.page, r.attempt, r.status) for r in rows)
    assert attempts == [(1, 1, 200), (2, 1, 200), (2, 2, 200), (3, 1, 404), (3, 2, 404)]
    assert {r.run_id for r in rows} == {"r2"}


def test_read_rows_feed_the_ingest(spark):
    from indicata.sources import ingest

    folder = _folder([1], truncated=[2], total=2)
    log = _read(spark, folder, run_id="r3", endpoint="indicator")
    outcomes = {r.run_id: r.ok for r in ingest.run_outcomes(log).collect()}
    assert outcomes == {"r3": False}


def test_injected_fetcher_is_used(spark):
    # the named fetcher replays the made-up pages; page 2 is missing and answers 404
    folder = _folder([1], total=2)
    rows = _read(spark, folder, run_id="r4", pages=2, fetcher="indicata.sources.paged_api:fetch_once").collect()
    assert sorted((r.page, r.attempt, r.status) for r in rows) == [(1, 1, 200), (2, 1, 404), (2, 2, 404)]
    assert paged_api.load_fetcher("os.path:exists") is os.path.exists


def test_a_later_first_page_ends_at_the_last_page(spark):
    rows = _read(spark, _folder([1, 2, 3], total=3), run_id="r5", first_page=2).collect()
    assert sorted((r.page, r.status) for r in rows) == [(2, 200), (3, 200)]


def test_unknown_page_counts_are_errors(spark):
    for body in ('[{"page": 1}, []]', "[]", "{}", '[{"pages": 0}, []]'):
        with pytest.raises(ValueError):
            paged_api.page_count(body)
    with pytest.raises(Exception, match="could not be fetched"):
        _read(spark, _folder([2])).collect()


def test_attempt_ids_differ():
    ids = {paged_api.attempt_id(run, end, page, attempt) for run in "ab" for end in "ci" for page in range(50) for attempt in (1, 2)}
    assert len(ids) == 400 and min(ids) >= 0
