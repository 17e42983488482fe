"""What is still missing from the servers, its load, and late records in the stored history."""
import datetime as dt
import os
from collections import defaultdict

import pytest
from strata.plans import extraction, landing
from strata.session import new_work_dir
from strata.sources.recorded import extract_slices
from strata.sources.tables import read_table
from tests import brute, brute_records as model
from tests.oracle import normalise, spark_rows

TYPES = ("Patient", "Encounter", "Observation", "Condition")
DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name):
    return brute.read_rows(f"{folder}/{name}.parquet")


def test_late_records_are_spliced_in(spark, folder):
    stored, keys = defaultdict(list), defaultdict(set)
    for r in table(folder, "resource_history"):
        if r["resource_id"] is not None and r["record_hash"] is not None:
            key, extracted = (r["resource_type"], r["resource_id"]), r["extraction_timestamp"].replace(tzinfo=None)
            keys[key].add((brute.instant(r["fhir_last_updated"]) or extracted, extracted, r["record_hash"]))
            stored[key, r["record_hash"]].append(r["version"])
    for r in brute.landed_records(table(folder, "landing_pages")):
        keys[r["resource_type"], r["resource_id"]].add((r["source_time"], r["extraction_timestamp"].replace(tzinfo=None), r["record_hash"]))
    expected = []
    for key, rows in keys.items():
        ordered = sorted(rows)
        kept = [r for i, r in enumerate(ordered) if not i or r[2] != ordered[i - 1][2]]
        for i, (at, extracted, content) in enumerate(kept):
            numbers = [v for v in stored[key, content] if v is not None]
            expected.append((*key, i + 1, content, extracted, at, kept[i + 1][0] if i + 1 < len(kept) else None,
                             min(numbers, default=None), any(r[1] < extracted for r in kept[i + 1:])))
    assert normalise(spark_rows(landing.history_correction(spark, folder))) == normalise(expected)


def test_requests_cover_exactly_the_missing_days(spark, folder):
    servers = {r["base_url"] for r in table(folder, "server_responses")}
    done = set()
    for r in table(folder, "landing_pages"):
        after = dt.datetime.combine(r["batch_date"] + DAY, dt.time())
        if r["status"] == "SUCCESS" and r["extraction_timestamp"].replace(tzinfo=None) >= after:
            done |= {(b, r["resource_type"], r["batch_date"]) for b in servers if (r["api_url_or_params"] or "").startswith((b + "/", b + "?"))}
    wanted = {(b, r[1], r[3]) for r in model.extraction_grid(table(folder, "job_runs")) for b in servers} - done
    expected = []
    for b, kind, day in wanted:
        if (b, kind, day - DAY) not in wanted:
            last = day
            while (b, kind, last + DAY) in wanted:
                last += DAY
            url = f"{b}/{kind}?_count=50&_lastUpdated=ge{day}&_lastUpdated=lt{last + DAY}&_sort=_lastUpdated"
            expected.append((b, kind, day, last, (last - day).days + 1, url))
    assert normalise(spark_rows(landing.catch_up_requests(spark, folder))) == normalise(expected)


def test_catching_up_from_the_servers(spark, folder):
    history, servers = table(folder, "resource_history"), {r["base_url"] for r in table(folder, "server_responses")}
    wanted = []
    for b in servers:
        for kind in TYPES:
            times = [r["extraction_timestamp"] for r in history if r["resource_type"] == kind and r["api_url_or_params"].startswith(f"{b}/{kind}?")]
            day = max(times).date() if times else dt.date(2023, 9, 29)
            while day <= dt.date(2024, 3, 31):
                wanted.append((b, kind, day))
                day += DAY
    as_of = "2024-04-01T00:00:00Z"
    pages = extract_slices(spark.createDataFrame(wanted, "base_url string, resource_type string, batch_date date"),
                           read_table(spark, folder, "server_responses"), as_of)
    path = new_work_dir(spark, "expected-pages")
    pages.coalesce(1).write.parquet(path)
    served = brute.landed_records([r for f in os.listdir(path) if f.endswith(".parquet") for r in brute.read_rows(f"{path}/{f}")])
    before = {(r["resource_type"], r["resource_id"], r["version"]) for r in history}
    merged = brute.load(history, served, dt.datetime(2024, 4, 1))
    expected = [(r["resource_type"], r["resource_id"], r["version"], r["record_hash"], r["fhir_last_updated"]) for r in merged
                if (r["resource_type"], r["resource_id"], r["version"]) not in before]
    work = new_work_dir(spark, "caught-up")
    spark.read.parquet(path).limit(0).write.partitionBy("resource_type", "batch_date").parquet(f"{work}/landing")
    assert normalise(spark_rows(extraction.catch_up_load(spark, folder, work=work))) == normalise(expected)
    assert expected
    failed = spark.read.parquet(f"{work}/audit").filter("status = 'FAILED'").count()
    assert extraction.catch_up_load(spark, folder, work=work).count() == 0
    assert failed and spark.read.parquet(f"{work}/audit").filter("status = 'FAILED'").count() == 2 * failed
