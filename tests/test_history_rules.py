"""The history rule on hand-made loads of one record (contents A, B at source times 1, 2, 3)."""

import datetime as dt
import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import history as hist
from strata.sources.tables import HISTORY_SCHEMA
from tests import brute

T = [dt.datetime(2024, 1, d) for d in (4, 7, 10, 13)]
RECORD_SCHEMA = ("resource_type string, resource_id string, record_hash string, resource_json string, "
                 "fhir_last_updated string, extraction_timestamp timestamp, source_time timestamp, "
                 "source_file string, page_number int, api_url_or_params string, batch_date date")


def _rec(content, at, key="P1", extracted=None):
    # made-up record: content letter plus source time; the hash covers both, like meta does
    flu = f"2024-01-0{at}T00:00:00Z"
    text = f'{{"id":"{key}","meta":{{"lastUpdated":"{flu}"}},"v":"{content}"}}'
    ext = extracted or dt.datetime(2024, 1, at, 12)
    return ("Patient", key, hashlib.sha256(text.encode()).hexdigest(), text, flu, ext,
            dt.datetime(2024, 1, at), f"/landing/s/Patient/2024-01-0{at}/page_001.json", 1, "u", dt.date(2024, 1, at))


def _run_loads(spark, loads):
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for i, batch in enumerate(loads):
        records = spark.createDataFrame(batch, RECORD_SCHEMA)
        new = hist.new_history_versions(history, records, T[i])
        history = spark.createDataFrame(new.union(history).collect(), HISTORY_SCHEMA)
    out = hist.with_validity(history).orderBy("version").collect()
    return [(r.resource_json.split('"v":"')[1][0], r.valid_from, r.valid_to) for r in out]


CASES = [
    ("first load", [[_rec("A", 1)]], [("A", T[0], None)]),
    ("repeat in a batch", [[_rec("A", 1), _rec("A", 1)]], [("A", T[0], None)]),
    ("refetch", [[_rec("A", 1)], [_rec("A", 1, extracted=dt.datetime(2024, 1, 5))]], [("A", T[0], None)]),
    ("change", [[_rec("A", 1)], [_rec("B", 2)]], [("A", T[0], T[1]), ("B", T[1], None)]),
    ("return to old content", [[_rec("A", 1)], [_rec("B", 2)], [_rec("A", 3)]],
     [("A", T[0], T[1]), ("B", T[1], T[2]), ("A", T[2], None)]),
    ("only meta changes", [[_rec("A", 1)], [_rec("A", 2)]], [("A", T[0], T[1]), ("A", T[1], None)]),
    ("absent from a batch", [[_rec("A", 1)], []], [("A", T[0], None)]),
    ("two versions at once", [[_rec("A", 1), _rec("B", 2)]], [("A", T[0], T[0]), ("B", T[0], None)]),
    ("replay of those", [[_rec("A", 1), _rec("B", 2)], [_rec("A", 1), _rec("B", 2)]],
     [("A", T[0], T[0]), ("B", T[0], None)]),
    ("late arrival", [[_rec("B", 2)], [_rec("A", 1)]], [("B", T[0], None)]),
]


@pytest.mark.parametrize("name,loads,want", CASES, ids=[c[0] for c in CASES])
def test_history_scenario(spark, name, loads, want):
    assert _run_loads(spark, loads) == want


def test_null_id_makes_no_rows(spark):
    row = list(_rec("A", 1))
    row[1] = None
    records = spark.createDataFrame([tuple(row)], RECORD_SCHEMA)
    assert hist.new_history_versions(spark.createDataFrame([], HISTORY_SCHEMA), records, T[0]).count() == 0


loads_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from(["P1", "P2"]), st.sampled_from("ABC"), st.integers(1, 4),
                       st.integers(0, 3)), max_size=4),
    min_size=1, max_size=3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(loads_strategy)
def test_random_loads_match_model_and_replay_is_a_no_op(spark, loads):
    history_rows, history = [], spark.createDataFrame([], HISTORY_SCHEMA)
    for i, batch in enumerate(loads):
        rows = [_rec(c, at, key, dt.datetime(2024, 1, at, 12) + dt.timedelta(hours=h)) for key, c, at, h in batch]
        model_recs = [dict(zip(["resource_type", "resource_id", "record_hash", "resource_json", "fhir_last_updated",
                                "extraction_timestamp", "source_time", "source_file", "page_number",
                                "api_url_or_params", "batch_date"], r)) for r in rows]
        want = brute.load(history_rows, model_recs, T[i])
        new = hist.new_history_versions(history, spark.createDataFrame(rows, RECORD_SCHEMA), T[i])
        got = sorted((r.resource_id, r.version, r.record_hash) for r in new.collect())
        assert got == sorted((w["resource_id"], w["version"], w["record_hash"]) for w in want)
        history = spark.createDataFrame(new.union(history).collect(), HISTORY_SCHEMA)
        history_rows = [r.asDict() for r in history.collect()]
        again = hist.new_history_versions(history, spark.createDataFrame(rows, RECORD_SCHEMA), T[i] + dt.timedelta(1))
        assert again.count() == 0
    versions = hist.with_validity(history)
    per_key = versions.groupBy("resource_id").agg(F.count_if("is_current").alias("c"))
    assert all(r.c == 1 for r in per_key.collect())
