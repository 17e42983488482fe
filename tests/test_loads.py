import pytest
from pyspark.sql import functions as F

from strata.plans import history, refresh
from strata.session import new_work_dir
from strata.sources.history_store import HistoryStore
from strata.sources.tables import read_history, read_landing
from tests.oracle import normalise, spark_rows


def test_every_landed_entry_is_accounted_for(spark, sf001):
    rows = {r.resource_type: r for r in history.load_reconciliation(spark, sf001).collect()}
    pages = read_landing(spark, sf001).filter("status = 'SUCCESS'").groupBy("resource_type").count().collect()
    assert {t: r.pages for t, r in rows.items()} == {r["resource_type"]: r["count"] for r in pages}
    for r in rows.values():
        assert r.entries == r.rejected + r.repeated + r.added + r.unchanged + r.stale
    loaded = history.bronze_history_load(spark, sf001)
    added = loaded.filter(F.col("valid_from") == F.lit(history.LOAD_AS_OF).cast("timestamp")).count()
    assert added == sum(r.added for r in rows.values()) > 0


def test_types_are_stored_apart_as_exact_text(spark, sf001):
    types = ["Patient", "patient", "", " a/b=%ü ", "01"]
    rows = read_history(spark, sf001).limit(1).withColumn("resource_type", F.explode(F.array(*map(F.lit, types))))
    store = HistoryStore(spark, new_work_dir(spark, "layout"))
    assert store.append(rows) == len(types)
    store.append(rows.filter("resource_type = '01'"))
    assert sorted(r.resource_type for r in store.read().collect()) == sorted([*types, "01"])
    assert [r.resource_type for r in store.read(["patient"]).collect()] == ["patient"]
    assert store.read(["Other"]).count() == 0 and len(store.read(["Patient"]).inputFiles()) > 0


def test_partial_refresh_counts_only_refreshed_types(spark, sf001):
    got = refresh.partial_refresh(spark, sf001)
    stored = history.current_versions(spark, sf001).filter("resource_type = 'Patient'").select("resource_id")
    assert normalise(spark_rows(got.select("patient_id"))) == normalise(spark_rows(stored))
    with pytest.raises(ValueError, match="no table"):
        refresh.open_table(spark, "/nowhere", "current", "Patients")
