import pytest

from strata.plans import history
from tests.oracle import assert_matches

CASES = [
    ("current_versions", history.current_versions, history.CURRENT_VERSIONS_SQL),
    ("snapshot_as_of", history.snapshot_as_of, history.SNAPSHOT_AS_OF_SQL),
    ("history_changes_between", history.history_changes_between, history.HISTORY_CHANGES_BETWEEN_SQL),
    ("daily_change_counts", history.daily_change_counts, history.DAILY_CHANGE_COUNTS_SQL),
    ("preview_history", history.preview_history, history.PREVIEW_HISTORY_SQL),
    ("observation_value_summary", history.observation_value_summary, history.OBSERVATION_VALUE_SUMMARY_SQL),
    ("resource_count_by_reference", history.resource_count_by_reference, history.RESOURCE_COUNT_BY_REFERENCE_SQL),
    ("encounter_observation_counts", history.encounter_observation_counts,
     history.ENCOUNTER_OBSERVATION_COUNTS_SQL),
    ("reference_integrity", history.reference_integrity, history.REFERENCE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_view_matches_sql(spark, sf01, name, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_view_matches_sql_on_odd_rows(spark, name, job, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, root), sql, root)
