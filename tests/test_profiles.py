import datetime as dt
import json

import pytest

from strata.plans import profiles
from strata.session import new_work_dir
from strata.sources.tables import HISTORY_SCHEMA, table_path


def _row(kind, rid, version, **fields):
    at = dt.datetime(2024, 1, 1)
    text = json.dumps({"id": rid, **fields})
    return (text, rid, None, "f", kind, f"{rid}-{version}", at, "u", at, version)


@pytest.fixture(scope="module")
def folder(spark):
    # made-up records for the test
    p = {"subject": {"reference": "Patient/p"}}
    def reading(value, time, **more):
        return {**p, "code": {"coding": [{"code": "hr"}]}, "valueQuantity": {"value": value, "unit": "bpm"}, "effectiveDateTime": time, **more}
    rows = [
        _row("Patient", "p", 1, name=[{"given": ["A", "B"]}, {"given": None}], active=True),
        _row("Patient", "q", 1),
        _row("Encounter", "e1", 1, period={"start": "2024-01-01T00:00:01.500Z"}, **p),
        _row("Encounter", "e2", 1, period={"start": "unknown"}, **p),
        _row("Condition", "c1", 1, onsetDateTime="2024", **p),
        _row("Condition", "c2", 1, onsetDateTime="2024", subject={"reference": "Patient/gone"}),
        _row("Observation", "o1", 1, **reading(1, "2023-01-01")),
        _row("Observation", "o1", 2, **reading(70, "2024-01-01T05:30:03+05:30")),
        _row("Observation", "o2", 1, **reading(72.5, "2024-01-02")),
        _row("Observation", "o3", 1, **reading("73", "2024-01-03")),
        _row("Observation", "o4", 1, **{**reading(5, None), "code": {}}),
    ]
    root = new_work_dir(spark, "profile-tables")
    spark.createDataFrame(rows + rows[:3], HISTORY_SCHEMA).write.parquet(table_path(root, "resource_history"))
    return root


def test_timeline_orders_events_and_measures_gaps(spark, folder):
    rows = sorted(profiles.patient_timeline(spark, folder).collect(), key=lambda r: r.seq)
    assert {r.patient_id for r in rows} == {"p"}
    assert [(r.seq, r.resource_id, r.gap_seconds) for r in rows] == [
        (1, "c1", None), (2, "e1", 1), (3, "o1", 1), (4, "o2", 86397), (5, "o3", 86400), (6, "e2", None), (7, "o4", None)]


def test_latest_measurements_compare_the_last_two(spark, folder):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in profiles.latest_measurements(spark, folder).collect()}
    assert rows == {("p", "hr", "bpm"): (2, dt.datetime(2024, 1, 2), 72.5, 70.0, 2.5),
                    ("p", None, "bpm"): (1, None, 5.0, None, None)}


def test_field_profile_counts_paths_and_kinds(spark, folder):
    rows = {(r.path, r.kind): (r.records, r.occurrences, r.fill_rate)
            for r in profiles.field_profile(spark, folder).filter("resource_type = 'Patient'").collect()}
    assert rows == {("id", "string"): (2, 2, 1.0), ("active", "boolean"): (1, 1, 0.5), ("name", "array"): (1, 1, 0.5),
                    ("name[]", "object"): (1, 2, 0.5), ("name[].given", "array"): (1, 1, 0.5),
                    ("name[].given", "null"): (1, 1, 0.5), ("name[].given[]", "string"): (1, 2, 0.5)}


def test_an_empty_key_is_a_step_of_its_own():
    assert profiles.fields_of({"": {"x": 1, "": None}, "a": {"": [2]}}) == {
        ("", "object"): 1, (".x", "number"): 1, (".", "null"): 1, ("a", "object"): 1, ("a.", "array"): 1, ("a.[]", "number"): 1}


def test_another_spelling_of_a_number_is_no_change(spark, tmp_path):
    from strata.plans import history
    first, *_ = _row("Patient", "p", 1, size=72, meta={"versionId": "1"}), None
    second = (first[0].replace("72", "7.2e1").replace('"1"', '"2"'), *_row("Patient", "p", 2)[1:])
    spark.createDataFrame([first, second], HISTORY_SCHEMA).write.parquet(table_path(str(tmp_path), "resource_history"))
    assert [(r.version, r.meta_only) for r in history.patient_attribute_changes(spark, str(tmp_path)).collect()] == [(2, True)]
