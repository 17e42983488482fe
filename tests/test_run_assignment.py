import datetime as dt

from strata.operators.audit import assign_to_runs


def test_rows_join_the_latest_run_started_before_them(spark):
    d = dt.datetime
    runs = spark.createDataFrame([
        (1, d(2024, 1, 1, 3), "schedule"), (2, d(2024, 1, 2, 3), "schedule"),
        (3, d(2024, 1, 5, 3), "schedule"), (9, d(2024, 1, 3, 0), "manual")],
        "run_id bigint, started_at timestamp, run_kind string")
    rows = spark.createDataFrame([
        ("before every run", d(2024, 1, 1, 2)),
        ("first run's start", d(2024, 1, 1, 3)),
        ("past midnight, still the first run", d(2024, 1, 2, 1)),
        ("second run", d(2024, 1, 2, 3)),
        ("a day with no run of its own", d(2024, 1, 4, 12)),
        ("last run's day, before it starts", d(2024, 1, 5, 2)),
        ("last run", d(2024, 1, 5, 4)),
        ("days after the last run", d(2024, 2, 1)),
        ("no time", None)],
        "label string, extraction_timestamp timestamp")
    assigned = assign_to_runs(rows, runs).collect()
    assert len(assigned) == 7
    got = {r.label: (r.run_id, r.run_started_at) for r in assigned}
    assert got == {
        "first run's start": (1, d(2024, 1, 1, 3)),
        "past midnight, still the first run": (1, d(2024, 1, 1, 3)),
        "second run": (2, d(2024, 1, 2, 3)),
        "a day with no run of its own": (2, d(2024, 1, 2, 3)),
        "last run's day, before it starts": (2, d(2024, 1, 2, 3)),
        "last run": (3, d(2024, 1, 5, 3)),
        "days after the last run": (3, d(2024, 1, 5, 3)),
    }
