import datetime as dt
import json
from urllib.error import HTTPError

import pytest

from strata.plans.extraction import ExtractionFailed, raw_extraction_run
from strata.session import new_work_dir
from strata.sources.extract import fetch_slice, first_next_link, json_page, paged_extract

BASE = "https://records.example.test/r4"


def _bundle(ids, next_url=None):
    # made-up search pages for the test
    links = [{"relation": "self", "url": "x"}] + ([{"relation": "next", "url": next_url}] if next_url else [])
    return json.dumps({"resourceType": "Bundle", "link": links,
                       "entry": [{"resource": {"resourceType": "Patient", "id": i}} for i in ids]})


def _first(t, day):
    d = dt.date.fromisoformat(day)
    return (f"{BASE}/{t}?_count=50&_lastUpdated=ge{d}&_lastUpdated=lt{d + dt.timedelta(days=1)}"
            f"&_sort=_lastUpdated")


class FakeServer:
    """Answers from a dict of made-up pages; some URLs fail a given number of times."""

    def __init__(self, pages, failures=None):
        self.pages, self.failures = pages, dict(failures or {})

    def __call__(self, url):
        if self.failures.get(url, 0) > 0:
            self.failures[url] -= 1
            raise OSError("503 Service Unavailable")
        if url not in self.pages:
            raise OSError("404 Not Found")
        return self.pages[url]


def test_next_link_is_first_next_relation():
    assert first_next_link(json.loads(_bundle(["a"], "u2"))) == "u2"
    assert first_next_link(json.loads(_bundle(["a"]))) is None
    assert first_next_link([1]) is None


def test_replies_that_are_not_json_are_asked_for_again():
    answers = iter(["<html>busy</html>", '{"link":', _bundle(["a"])])  # made-up bad replies
    text, doc = json_page(lambda url: next(answers), "u", sleep=lambda s: None)
    assert doc["entry"][0]["resource"]["id"] == "a" and json.loads(text) == doc
    rows = fetch_slice("Patient", dt.date(2024, 1, 1), "u", lambda url: "<html>", "/landing", sleep=lambda s: None)
    assert [r["status"] for r in rows] == ["FAILED"]


def test_refused_requests_are_final_and_waits_are_kept():
    calls, waits = [], []

    def answer(url, code, headers):
        calls.append(url)
        raise HTTPError(url, code, "made-up error", headers, None)
    with pytest.raises(RuntimeError, match="after 1 attempts"):
        json_page(lambda u: answer(u, 404, {}), "gone", sleep=waits.append)
    with pytest.raises(RuntimeError, match="after 3 attempts"):
        json_page(lambda u: answer(u, 429, {"Retry-After": "7"}), "busy", sleep=waits.append)
    assert calls == ["gone"] + ["busy"] * 3 and waits == [7, 7]


def test_slice_follows_links_and_retries():
    u1 = _first("Patient", "2024-01-01")
    server = FakeServer({u1: _bundle(["a"], "p2"), "p2": _bundle(["b"])}, failures={"p2": 2})
    rows = fetch_slice("Patient", dt.date(2024, 1, 1), u1, server, "/landing", sleep=lambda s: None)
    assert [r["page_number"] for r in rows] == [1, 2]
    assert rows[1]["source_file"] == "/landing/Patient/2024-01-01/page_002.json"
    assert all(r["status"] == "SUCCESS" for r in rows)


def test_slice_fails_whole_after_three_attempts():
    u1 = _first("Patient", "2024-01-01")
    server = FakeServer({u1: _bundle(["a"], "p2"), "p2": _bundle(["b"], "p3")}, failures={"p3": 3})
    waits = []
    rows = fetch_slice("Patient", dt.date(2024, 1, 1), u1, server, "/landing", sleep=waits.append)
    assert len(rows) == 1 and rows[0]["status"] == "FAILED" and rows[0]["page_number"] == 3
    assert waits == [2, 4]
    assert "failed after 3 attempts" in rows[0]["error_message"]


def test_cycle_of_links_fails_the_slice():
    u1 = _first("Patient", "2024-01-01")
    server = FakeServer({u1: _bundle(["a"], "p2"), "p2": _bundle(["b"], u1)})
    rows = fetch_slice("Patient", dt.date(2024, 1, 1), u1, server, "/landing", sleep=lambda s: None)
    assert len(rows) == 1 and rows[0]["status"] == "FAILED" and rows[0]["page_number"] == 3


def test_long_error_is_cut():
    def fail(url):
        raise OSError("x" * 1500)
    rows = fetch_slice("Patient", dt.date(2024, 1, 1), "u", fail, "/landing", sleep=lambda s: None)
    assert len(rows[0]["error_message"]) == 1000


def test_extraction_on_executors_lands_and_fails_after_audit(spark):
    pages = {}
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        for t in ("Patient", "Encounter"):
            pages[_first(t, day)] = _bundle([f"{t}-{day}"], f"{t}{day}-2")
            pages[f"{t}{day}-2"] = _bundle([f"{t}-{day}-b"])
    del pages["Encounter2024-01-02-2"]
    runs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3, 21, 30), "schedule", "Patient,Encounter", "", "")],
        "run_id bigint, started_at timestamp, run_kind string, resource_type string, start_date string, "
        "end_date string")
    store, audit_table = new_work_dir(spark, "land"), new_work_dir(spark, "audit")
    with pytest.raises(ExtractionFailed):
        raw_extraction_run(spark, runs, BASE, FakeServer(pages), store, audit_table, parallelism=3)
    audit_rows = spark.read.parquet(audit_table).collect()
    assert sum(r.status == "FAILED" for r in audit_rows) == 1
    assert sum(r.status == "SUCCESS" for r in audit_rows) == 10
    failed = [r for r in audit_rows if r.status == "FAILED"][0]
    assert (failed.resource_type, str(failed.batch_date), failed.page_number) == ("Encounter", "2024-01-02", 2)
    grid_pages = paged_extract(runs.selectExpr("'Patient' as resource_type", "date'2024-01-01' as batch_date"),
                               BASE, FakeServer(pages))
    assert grid_pages.count() == 2
