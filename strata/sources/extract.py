"""Paged extraction from a record server, run on the executors.

Each (type, day) slice is one unit of work: request its first search page, then follow the
``next`` links verbatim until there is none.  Slices are spread over tasks, so the number of
partitions bounds the requests in flight; a slice's own pages stay sequential, as paging
requires.  A slice is all-or-nothing: if a page still fails after the retries, or a link
leads back to a page already requested, the slice yields one failure row (the page that
failed) and no pages, and the other slices carry on.

The request itself is a caller-supplied ``fetch(url) -> text`` so that tests and other
transports can stand in for HTTP.  Spark may run a task again, so pages are meant to be
landed once (``strata.sources.sinks.land_raw``) and read back from the landing store.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import (MAX_ATTEMPTS, MAX_ERROR_CHARS, PAGE_SIZE, REQUEST_TIMEOUT_SECS, RETRY_BACKOFF_SECS,
                           STATUS_FAILED, STATUS_SUCCESS)
from strata.functions import request_url
from strata.sources.tables import LANDING_SCHEMA

Fetch = Callable[[str], str]

# Seconds to wait before each further attempt.
RETRY_WAITS = tuple(RETRY_BACKOFF_SECS * n for n in range(1, MAX_ATTEMPTS))


def http_fetch(timeout: float = REQUEST_TIMEOUT_SECS) -> Fetch:
    """GET a URL asking for FHIR JSON; raises on any HTTP or network error."""
    def fetch(url: str) -> str:
        req = urllib.request.Request(url, headers={"Accept": "application/fhir+json"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.read().decode("utf-8")
    return fetch


def _final(error: Exception) -> bool:
    """Whether asking again cannot help: the server refused the request itself (4xx), other than
    for lack of time (408) or too many requests (429)."""
    code = getattr(error, "code", None)
    return isinstance(code, int) and 400 <= code < 500 and code not in (408, 429)


def _asked_wait(error: Exception) -> float:
    """Seconds the server asked to wait, if its answer says so in plain seconds."""
    headers = getattr(error, "headers", None)
    seconds = headers.get("Retry-After", "") if headers else ""
    return float(seconds) if seconds.isdigit() else 0.0


def json_page(fetch: Fetch, url: str, waits: tuple[float, ...] = RETRY_WAITS, sleep: Callable[[float], None] = time.sleep) -> tuple[str, object]:
    """A page's text and its parsed JSON.  An answer that is not JSON (an error page, a reply cut
    short) is as much a failed attempt as a network error; after each but the last, waits for
    the given time or as long as the server asks."""
    pauses = iter(waits)
    for attempt in count(1):
        try:
            text = fetch(url)
            return text, json.loads(text)
        except Exception as error:
            pause = None if _final(error) else next(pauses, None)
            if pause is None:
                raise RuntimeError(f"GET {url} failed after {attempt} attempts: {error}") from error
            sleep(max(pause, _asked_wait(error)))


def first_next_link(doc: object) -> str | None:
    """URL of a parsed page's first link whose relation is exactly 'next'."""
    links = doc.get("link") if isinstance(doc, dict) else None
    found = [x.get("url") for x in links if isinstance(x, dict) and x.get("relation") == "next"] if isinstance(links, list) else []
    return found[0] if found else None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_slice(resource_type: str, batch_date, first_url: str, fetch: Fetch, landing_root: str,
                sleep: Callable[[float], None] = time.sleep) -> list[dict]:
    """All pages of one slice, or one failure row for the page that failed."""
    pages, seen, url, page = [], set(), first_url, 1
    day = batch_date.isoformat() if hasattr(batch_date, "isoformat") else str(batch_date)
    while url:
        extracted = _now()
        try:
            if url in seen:
                raise RuntimeError(f"next link of page {page - 1} returns to an earlier page: {url}")
            seen.add(url)
            body, doc = json_page(fetch, url, sleep=sleep)
        except Exception as exc:
            return [{"resource_type": resource_type, "batch_date": batch_date, "page_number": page,
                     "api_url_or_params": None, "extraction_timestamp": extracted, "save_timestamp": None,
                     "status": STATUS_FAILED, "error_message": str(exc)[:MAX_ERROR_CHARS], "body": None,
                     "source_file": None}]
        pages.append({"resource_type": resource_type, "batch_date": batch_date, "page_number": page,
                      "api_url_or_params": url, "extraction_timestamp": extracted, "save_timestamp": None,
                      "status": STATUS_SUCCESS, "error_message": None, "body": body,
                      "source_file": f"{landing_root.rstrip('/')}/{resource_type}/{day}/page_{page:03d}.json"})
        url = first_next_link(doc)
        page += 1
    return pages


def paged_extract(grid: DataFrame, base_url: str, fetch: Fetch, landing_root: str = "/landing",
                  page_size: int = PAGE_SIZE, parallelism: int | None = None) -> DataFrame:
    """Fetch every page of every (type, day) slice of ``grid`` on the executors.

    Slices are spread over ``parallelism`` tasks (by default one for each core), and each slice's
    pages are passed on when it is complete.

    Returns landing rows with the declared landing schema; a page's save time is the moment its
    slice was complete and handed on to be written."""
    slices = grid.select("resource_type", "batch_date",
                         request_url(base_url, F.col("resource_type"), F.col("batch_date"), page_size)
                         .alias("first_url")).distinct()
    slices = slices.repartition(parallelism or grid.sparkSession.sparkContext.defaultParallelism)
    columns = [f.name for f in LANDING_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                rows = fetch_slice(r.resource_type, r.batch_date, r.first_url, fetch, landing_root)
                saved = _now()
                yield pd.DataFrame([row | {"save_timestamp": saved if row["status"] == STATUS_SUCCESS else None} for row in rows],
                                   columns=columns)

    return slices.mapInPandas(run, LANDING_SCHEMA)
