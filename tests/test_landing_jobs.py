import os

import pytest

from strata.plans import landing
from strata.session import new_work_dir
from tests import brute, brute_landing as model
from tests.oracle import normalise, spark_rows

CASES = [
    ("audit_log", landing.audit_log, model.audit_log),
    ("failed_calls", landing.failed_calls, model.failed_calls),
    ("call_urls", landing.call_urls, model.call_urls),
    ("latest_successful_call", landing.latest_successful_call, model.latest_successful_call),
    ("page_stats", landing.page_stats, model.page_stats),
    ("flatten_bundle", landing.flatten_bundle, model.flatten_bundle),
    ("resource_envelope", landing.resource_envelope, model.resource_envelope),
    ("source_file_lineage", landing.source_file_lineage, model.source_file_lineage),
    ("duplicate_landing_report", landing.duplicate_landing_report, model.duplicate_landing_report),
    ("slice_completeness", landing.slice_completeness, model.slice_completeness),
    ("landing_row_validation", landing.landing_row_validation, model.landing_row_validation),
    ("quarantine_bad_entries", landing.quarantine_bad_entries, model.quarantine_bad_entries),
    ("recent_audit", landing.recent_audit, model.recent_audit),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return brute.read_rows(os.path.join(folder, "landing_pages.parquet"))


@pytest.mark.parametrize("name,job,rule", CASES, ids=[c[0] for c in CASES])
def test_landing_job_matches_model(spark, folder, rows, name, job, rule):
    assert normalise(spark_rows(job(spark, folder))) == normalise(rule(rows))


def test_jobs_fail_on_what_they_find_when_asked_to(spark, sf01):
    table = new_work_dir(spark, "audit")
    failed = landing.ingestion_summary(spark, sf01).agg({"failed_slices": "sum"}).first()[0]
    with pytest.raises(landing.CheckFailed, match=f"^{failed} slice"):
        landing.ingestion_summary(spark, sf01, table, fail=True)
    assert spark.read.parquet(table).count() == landing.audit_log(spark, sf01).count()
    broken = landing.landing_row_validation(spark, sf01).count()
    if broken:
        with pytest.raises(landing.CheckFailed, match=f"^{broken} landed"):
            landing.landing_row_validation(spark, sf01, fail=True)
    else:
        assert landing.landing_row_validation(spark, sf01, fail=True).count() == 0
