import datetime as dt
import json

from strata.operators.history import compare_with_served
from strata.sources.extract import fetch_slice
from strata.sources.recorded import recorded_extract

BASE = "https://site7.records.example.test/r4"
ANSWER = "request_url string, base_url string, attempt int, http_status int, body string"


def _first(day):
    d = dt.date.fromisoformat(day)
    return f"{BASE}/Patient?_count=50&_lastUpdated=ge{d}&_lastUpdated=lt{d + dt.timedelta(days=1)}&_sort=_lastUpdated"


def _page(name, following=None):
    # made-up search pages for the test
    links = [{"relation": "next", "url": following}] if following else []
    return json.dumps({"resourceType": "Bundle", "id": name, "link": links})


def test_recorded_slices_come_whole_or_fail_like_live_ones(spark):
    days = [f"2024-01-0{d}" for d in range(1, 8)]
    chain = [_first(days[0]), *[f"{BASE}?p={n}" for n in range(2, 12)]]
    answers = [(u, 1, 200, _page(u, v)) for u, v in zip(chain, [*chain[1:], None])]
    answers += [answers[3],  # a repeated row
                (_first(days[1]), 1, 503, "busy"), (_first(days[1]), 2, 200, "<html>"), (_first(days[1]), 3, 200, _page("late")),
                (_first(days[2]), 1, None, None), (_first(days[2]), 2, 500, "{}"), (_first(days[2]), 3, 429, "{}"), (_first(days[2]), 4, 200, _page("too late")),
                (_first(days[3]), 1, 200, _page("a", "a2")), ("a2", 1, 200, _page("a2", "a3")), ("a3", 1, 200, _page("a3", "a2")),
                (_first(days[4]), 1, 200, _page("b", "nobody")),
                (_first(days[5]), 1, 404, "{}"), (_first(days[5]), 2, 200, _page("after refusal"))]
    recording = spark.createDataFrame([(u, BASE, a, s, b) for u, a, s, b in answers], ANSWER)
    grid = spark.createDataFrame([("Patient", dt.date.fromisoformat(d)) for d in days], "resource_type string, batch_date date")
    rows = recorded_extract(grid, recording, "2024-02-01T00:00:00Z").collect()
    got = {d: sorted((r.page_number, r.status, r.api_url_or_params) for r in rows if str(r.batch_date) == d) for d in days}
    assert got[days[0]] == [(n, "SUCCESS", u) for n, u in enumerate(chain, 1)]
    assert got[days[1]] == [(1, "SUCCESS", _first(days[1]))]
    assert [got[d] for d in days[2:]] == [[(n, "FAILED", None)] for n in (1, 4, 2, 1, 1)]
    assert {r.source_file for r in rows if r.page_number == 11} == {"/landing/site7/Patient/2024-01-01/page_011.json"}

    # live extraction from the same answers ends alike
    tries = {}

    def fetch(url):
        tries[url] = tries.get(url, 0) + 1
        for u, attempt, status, body in answers:
            if (u, attempt) == (url, tries[url]):
                if status == 200:
                    return body
                error = OSError(f"made-up status {status}")
                error.code = status
                raise error
        raise OSError("made-up: never answered")
    for d in days:
        live = fetch_slice("Patient", dt.date.fromisoformat(d), _first(d), fetch, "/landing", sleep=lambda s: None)
        assert [(r["page_number"], r["status"], r["api_url_or_params"]) for r in live] == got[d]


def test_only_objects_are_pages_and_the_greatest_of_several_answers_counts(spark):
    url, one, two = _first("2024-01-01"), _page("a", "further"), _page("b")
    answers = [(url, BASE, 1, 200, "[1]"), (url, BASE, 2, 200, one), (url, BASE, 2, 200, two), (url, BASE, 2, 500, "{}"), (url, BASE, 3, 200, _page("c"))]
    grid = spark.createDataFrame([("Patient", dt.date(2024, 1, 1))], "resource_type string, batch_date date")
    rows = recorded_extract(grid, spark.createDataFrame(answers, ANSWER), "2024-02-01T00:00:00Z").collect()
    assert [(r.base_url, r.page_number, r.status, r.body) for r in rows] == [(BASE, 1, "SUCCESS", two)]


def test_no_requests_or_no_answers_give_no_rows(spark):
    grid = spark.createDataFrame([("Patient", dt.date(2024, 1, 1))], "resource_type string, batch_date date")
    recording = spark.createDataFrame([(_first("2024-01-01"), BASE, 1, 200, _page("a"))], ANSWER)
    assert recorded_extract(grid.limit(0), recording, "2024-02-01T00:00:00Z").count() == 0
    assert recorded_extract(grid, recording.limit(0), "2024-02-01T00:00:00Z").count() == 0


def test_history_compared_with_served_records(spark):
    held = spark.createDataFrame(
        [("Patient", i, v, h) for i, v, h in [("a", 1, "old"), ("a", 2, "h"), ("b", 1, "h"), ("c", 1, "h")]],
        "resource_type string, resource_id string, version long, record_hash string").selectExpr(
        "*", "null resource_json", "null fhir_last_updated", "current_timestamp() extraction_timestamp", "current_timestamp() valid_from")
    served = spark.createDataFrame(
        [("Patient", "a", "h", "2024-01-01"), ("Patient", "a", "z", "unreadable"), ("Patient", "b", "h", "2024-01-01T10:00:00+05:00"),
         ("Patient", "b", "x", "2024-01-01T06:00:00Z"), ("Patient", "", "h", None)],
        "resource_type string, resource_id string, record_hash string, fhir_last_updated string")
    got = {r.resource_id: (r.state, r.version, r.history_hash, r.server_hash) for r in compare_with_served(held, served).collect()}
    assert got == {"a": ("same", 2, "h", "h"), "b": ("differs", 1, "h", "x"), "c": ("unseen", 1, "h", None), "": ("missing", None, None, "h")}
