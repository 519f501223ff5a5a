"""Reading a paged JSON endpoint with Spark: one task per page.

``PagedJsonDataSource`` (format name ``paged_json``) fetches pages
``first_page..last_page`` of an endpoint whose bodies are ``[meta, items]``
arrays. Each page is its own input partition, so pages are fetched in
parallel on the executors, and every HTTP attempt becomes one row with the
fetch-log columns (``run_id, endpoint, url, page, attempt, status,
fetched_at, elapsed_ms, body``). The rows feed the same parsing and ingest as
a stored fetch log.

Retry rule: a failed attempt (status 429, 500, 502, 503 or 504, a timeout or
any other error) is retried after a pause that doubles each time; the default
is two attempts with pauses of 0.8 s and 1.6 s.

Options:
  ``url``        page URL without the ``page`` parameter (required)
  ``endpoint``   label stored with each row (default ``indicator``)
  ``run_id``     run label stored with each row (default: a new UUID)
  ``pages``      number of pages to read; when absent, the first page is
                 fetched on the driver and its ``meta.pages`` names the last
  ``first_page`` first page number (default 1)
  ``attempts``   attempts per page (default 2)
  ``backoff``    first pause in seconds (default 0.8)
  ``timeout``    seconds per attempt (default 60)
  ``fetcher``    optional ``module:function`` taking ``(url, timeout)`` and
                 returning ``(status, body)``; it must be importable on the
                 executors (the built-in one handles http(s) and file URLs)

``file://`` URLs replay saved pages: page ``n`` is read from
``<path>/page_<n>.json`` (a missing file behaves like HTTP 404).
"""

from __future__ import annotations

import hashlib
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from indicata.sources.tables import PAGES_SCHEMA

FETCH_SCHEMA = PAGES_SCHEMA  # one row per attempt, in the fetch-log shape


def page_url(url: str, page: int) -> str:
    """The URL of one page: ``page=<n>`` appended to the query."""
    if url.startswith("file://"):
        return f"{url.rstrip('/')}/page_{page}.json"
    sep = "&" if "?" in url else "?"
    return f"{url}{sep}page={page}"


def fetch_once(url: str, timeout: float) -> tuple[int | None, str | None]:
    """One attempt: ``(status, body)``; status None on timeout or connection error."""
    if url.startswith("file://"):
        path = urllib.parse.urlparse(url).path
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as handle:
            return 200, handle.read()
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, None
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def is_good(status: int | None, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def page_count(body: str) -> int:
    """The number of pages that a page's first element names; ValueError when it names none."""
    parsed = json.loads(body)
    meta = parsed[0] if isinstance(parsed, list) and parsed else None
    pages = str(meta.get("pages")) if isinstance(meta, dict) else ""
    if not pages.isdecimal() or int(pages) < 1:
        raise ValueError("the first page does not say how many pages there are")
    return int(pages)


def attempt_id(run_id: str, endpoint: str, page: int, attempt: int) -> int:
    """A positive 63-bit id of one attempt, different for every run, endpoint, page and attempt."""
    digest = hashlib.blake2b(json.dumps([run_id, endpoint, page, attempt]).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def load_fetcher(spec: str | None):
    """The fetch function named ``module:function``, or the built-in one."""
    if not spec:
        return fetch_once
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch_with_retry(url: str, attempts: int = 2, backoff: float = 0.8, timeout: float = 60.0, fetch=None):
    """Yield one record per attempt until an attempt succeeds or attempts run out."""
    fetch = fetch or fetch_once
    pause = backoff
    for attempt in range(1, attempts + 1):
        started = datetime.now(timezone.utc)
        t0 = time.monotonic()
        status, body = fetch(url, timeout)
        elapsed = int((time.monotonic() - t0) * 1000)
        yield attempt, status, started, elapsed, body
        if is_good(status, body):
            return
        if attempt < attempts:
            time.sleep(pause)
            pause *= 2


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.endpoint = options.get("endpoint", "indicator")
        self.run_id = options.get("run_id") or str(uuid.uuid4())
        self.first = int(options.get("first_page", 1))
        self.attempts = int(options.get("attempts", 2))
        self.backoff = float(options.get("backoff", 0.8))
        self.timeout = float(options.get("timeout", 60))
        self.fetcher = options.get("fetcher")
        pages = options.get("pages")
        self.last = self.first + int(pages) - 1 if pages else self._discover_last_page()

    def _discover_last_page(self) -> int:
        for _, status, _, _, body in fetch_with_retry(page_url(self.url, self.first), self.attempts,
                                                      self.backoff, self.timeout, load_fetcher(self.fetcher)):
            if is_good(status, body):
                return page_count(body)
        raise ValueError(f"the first page of {self.url} could not be fetched")

    def partitions(self):
        return [PagePartition(p) for p in range(self.first, self.last + 1)]

    def read(self, partition: PagePartition):
        url = page_url(self.url, partition.page)
        fetch = load_fetcher(self.fetcher)
        for attempt, status, started, elapsed, body in fetch_with_retry(url, self.attempts, self.backoff,
                                                                        self.timeout, fetch):
            fetch_id = attempt_id(self.run_id, self.endpoint, partition.page, attempt)
            yield (fetch_id, self.run_id, self.endpoint, url, partition.page, attempt, status,
                   started, elapsed, body)


class PagedJsonDataSource(DataSource):
    """Spark data source ``paged_json``: fetch-log rows for every page of an endpoint."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return PagedJsonReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("paged_json")`` available in this session."""
    spark.dataSource.register(PagedJsonDataSource)
