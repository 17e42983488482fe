import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from strata.operators import bundles, history as hist
from strata.plans import refresh
from strata.session import new_work_dir
from strata.sources import sinks
from strata.sources.history_store import HistoryStore
from strata.sources.tables import LANDING_COLUMNS, LANDING_SCHEMA, read_history, read_job_runs, read_landing, table_path
from tests import brute
from tests.oracle import normalise, spark_rows


def test_landing_store_round_trip_and_append_only(spark, sf01):
    pages = read_landing(spark, sf01)
    store = new_work_dir(spark, "landing-test")
    sinks.land_raw(pages, store)
    back = sinks.read_landing_store(spark, store, LANDING_SCHEMA)
    assert normalise(spark_rows(back)) == normalise(spark_rows(pages.select(*LANDING_COLUMNS)))
    sinks.land_raw(pages, store)
    twice = sinks.read_landing_store(spark, store, LANDING_SCHEMA)
    assert twice.count() == 2 * pages.count()
    assert any(name.startswith("resource_type=") for name in os.listdir(store))


def test_audit_append_widens_schema(spark, sf01):
    table = new_work_dir(spark, "audit-test")
    from strata.operators import audit
    rows = audit.audit_log(read_landing(spark, sf01))
    # an older audit file, made up for the test: the same rows without the error column
    sinks.append_evolving(rows.limit(5).drop("error_message"), table)
    out = refresh.append_audit_rows(spark, rows, table)
    assert out.count() == rows.count() + 5
    assert out.filter(F.col("error_message").isNotNull()).count() == rows.filter(
        F.col("error_message").isNotNull()).count()


def test_replace_current_table(spark, sf01):
    table = new_work_dir(spark, "replace-test")
    # a table of another schema, made up for the test
    spark.range(3).withColumnRenamed("id", "x").write.parquet(table)
    out = refresh.replace_current_table(spark, sf01, table)
    assert "x" not in out.columns and out.count() > 3


def test_create_or_append_never_replaces(spark, sf01):
    table = new_work_dir(spark, "history-test")
    kind, rows = sinks.create_or_append(read_history(spark, sf01), table)
    assert kind == "created"
    store = HistoryStore(spark, table)
    records = bundles.landed_records(read_landing(spark, sf01))
    new = hist.new_history_versions(store.read(), records, "2024-04-01T00:00:00Z")
    kind2, added = sinks.create_or_append(new, table)
    assert kind2 == "appended" and added > 0
    again = hist.new_history_versions(store.read(), records, "2024-04-02T00:00:00Z")
    assert again.count() == 0
    assert store.read().count() == read_history(spark, sf01).count() + added


def test_history_store_load_reports_counts(spark, sf01):
    store = HistoryStore(spark, new_work_dir(spark, "store"), [table_path(sf01, "resource_history")])
    records = bundles.landed_records(read_landing(spark, sf01))
    first = store.load(records, "2024-04-01T00:00:00Z")
    assert first["inserted"] > 0 and first["superseded"] > 0
    metrics = hist.merge_metrics(hist.scd2_merge(read_history(spark, sf01), records, "2024-04-01T00:00:00Z"),
                                 "2024-04-01T00:00:00Z").collect()
    assert first["inserted"] == sum(r.inserted for r in metrics)
    assert first["superseded"] == sum(r.expired for r in metrics)
    second = store.load(records, "2024-04-02T00:00:00Z")
    assert second == {"inserted": 0, "superseded": 0}


def test_refresh_replay_leaves_tables_unchanged(spark, sf01):
    work = new_work_dir(spark, "refresh-test")
    store = HistoryStore(spark, f"{work}/history", [table_path(sf01, "resource_history")])
    first = refresh.refresh(spark, read_landing(spark, sf01), store, work)
    summary1 = normalise(spark_rows(spark.read.parquet(first.tables["patient_summary"])))
    second = refresh.refresh(spark, read_landing(spark, sf01), store, work, "2024-04-02T00:00:00Z")
    assert second.row_counts["history_appended"] == 0
    assert normalise(spark_rows(spark.read.parquet(second.tables["patient_summary"]))) == summary1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_loads_one_at_a_time(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    land = brute.read_rows(os.path.join(root, "landing_pages.parquet"))
    hist_rows = brute.read_rows(os.path.join(root, "resource_history.parquet"))
    runs = brute.read_rows(os.path.join(root, "job_runs.parquet"))
    want = brute.replay(hist_rows, brute.landed_records(land), runs)
    got = refresh.history_replay_from_landing(spark, root)
    new = got.join(read_history(spark, root).select("resource_type", "resource_id", "version"),
                   ["resource_type", "resource_id", "version"], "left_anti")
    assert normalise(spark_rows(new.select("resource_type", "resource_id", "version", "record_hash",
                                           "valid_from"))) == normalise(
        (r["resource_type"], r["resource_id"], r["version"], r["record_hash"], r["valid_from"]) for r in want)


def test_replay_carries_a_key_across_arrow_batches(spark):
    """The replay walks sorted rows in Arrow batches; with three-row batches a key's rows
    cross batch boundaries, and the versions must not change."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    land = brute.read_rows(os.path.join(root, "landing_pages.parquet"))
    hist_rows = brute.read_rows(os.path.join(root, "resource_history.parquet"))
    runs = brute.read_rows(os.path.join(root, "job_runs.parquet"))
    want = brute.replay(hist_rows, brute.landed_records(land), runs)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        from strata.operators import replay
        got = replay.replayed_versions(read_history(spark, root),
                                       bundles.landed_records(read_landing(spark, root)),
                                       spark.read.parquet(table_path(root, "job_runs")))
        rows = spark_rows(got.select("resource_type", "resource_id", "version", "record_hash", "valid_from"))
    finally:
        spark.conf.set(key, before)
    assert len(want) > 3
    assert normalise(rows) == normalise(
        (r["resource_type"], r["resource_id"], r["version"], r["record_hash"], r["valid_from"]) for r in want)


def test_quarantine_then_load_skips_bad_entries(spark, sf01):
    from tests import brute_landing
    from tests import brute as model
    rows = model.read_rows(os.path.join(sf01, "landing_pages.parquet"))
    out = refresh.quarantine_bad_entries(spark, sf01)
    assert normalise(spark_rows(out)) == normalise(brute_landing.quarantine_bad_entries(rows))
    work = new_work_dir(spark, "quarantine-test")
    store = HistoryStore(spark, f"{work}/history", [table_path(sf01, "resource_history")])
    counts = refresh.load_without_quarantined(spark, read_landing(spark, sf01), store, f"{work}/q")
    assert counts["quarantined"] == out.count()
    assert store.read().count() == read_history(spark, sf01).count() + counts["inserted"]
    assert counts["inserted"] > 0


def test_refresh_of_chosen_types_keeps_other_tables(spark, sf01):
    work = new_work_dir(spark, "refresh-types")
    store = HistoryStore(spark, f"{work}/history", [table_path(sf01, "resource_history")])
    full = refresh.refresh(spark, read_landing(spark, sf01), store, work)
    enc_before = normalise(spark_rows(spark.read.parquet(full.tables["silver_encounter"])))
    again = refresh.refresh(spark, read_landing(spark, sf01), store, work, "2024-04-02T00:00:00Z", types=["Patient"])
    assert "silver_encounter" not in again.row_counts and again.row_counts["silver_patient"] > 0
    assert again.row_counts["history_appended"] == 0
    assert normalise(spark_rows(spark.read.parquet(again.tables["silver_encounter"]))) == enc_before


def test_interrupted_replay_goes_on_after_its_last_completed_load(spark, sf001, monkeypatch):
    inputs = (read_history(spark, sf001), bundles.landed_records(read_landing(spark, sf001)), read_job_runs(spark, sf001))
    want = refresh.replay_loads(*inputs, new_work_dir(spark, "replay-once"))
    store, move = new_work_dir(spark, "replay-twice"), sinks.move_folders

    def move_first(spark, source, target, prefix):
        names = sorted(f for f in os.listdir(urlparse(source).path) if f.startswith(prefix))
        assert len(names) > 2
        move(spark, source, target, names[0])
        raise OSError("interrupted for the test")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="interrupted"):
        patched.setattr(sinks, "move_folders", move_first)
        refresh.replay_loads(*inputs, store)
    assert len([f for f in os.listdir(urlparse(store).path) if f.startswith("load_at=")]) == 1
    got = refresh.replay_loads(*inputs, store)
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))
    assert refresh.replay_loads(*inputs, store).count() == want.count()
