import pytest

from strata.plans import history, reports
from tests.oracle import assert_matches

CASES = [
    ("patient_summary", reports.patient_summary, reports.PATIENT_SUMMARY_SQL),
    ("encounter_detail", reports.encounter_detail, reports.ENCOUNTER_DETAIL_SQL),
    ("condition_by_patient", reports.condition_by_patient, reports.CONDITION_BY_PATIENT_SQL),
    ("silver_patient", reports.silver_patient, reports.SILVER_PATIENT_SQL),
    ("silver_encounter", reports.silver_encounter, reports.SILVER_ENCOUNTER_SQL),
    ("silver_observation", reports.silver_observation, reports.SILVER_OBSERVATION_SQL),
    ("silver_condition", reports.silver_condition, reports.SILVER_CONDITION_SQL),
    ("patient_summary_extended", reports.patient_summary_extended, reports.PATIENT_SUMMARY_EXTENDED_SQL),
    ("condition_rollup", reports.condition_rollup, reports.CONDITION_ROLLUP_SQL),
    ("top_patients_by_activity", reports.top_patients_by_activity, reports.TOP_PATIENTS_BY_ACTIVITY_SQL),
    ("as_of_patient_summary", reports.as_of_patient_summary, reports.AS_OF_PATIENT_SUMMARY_SQL),
    ("typed_patient", history.typed_patient, reports.TYPED_PATIENT_SQL),
    ("typed_encounter", history.typed_encounter, reports.TYPED_ENCOUNTER_SQL),
    ("typed_observation", history.typed_observation, reports.TYPED_OBSERVATION_SQL),
    ("typed_condition", history.typed_condition, reports.TYPED_CONDITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf01, name, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, name, job, sql):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, root), sql, root)


def test_hot_reference_split_gives_same_detail_rows(spark, sf01):
    from strata.operators import gold, silver
    from strata.sources.tables import read_history
    from tests.oracle import normalise, spark_rows
    t = silver.silver_tables(read_history(spark, sf01))
    plain = gold.encounter_detail(t["Encounter"], t["Patient"])
    split = gold.encounter_detail(t["Encounter"], t["Patient"], hot_share=0.01)
    assert gold.hot_keys(t["Encounter"], share=0.01).count() > 0
    assert normalise(spark_rows(split)) == normalise(spark_rows(plain))
    cond = gold.condition_by_patient(t["Condition"], t["Patient"], hot_share=0.01)
    assert normalise(spark_rows(cond)) == normalise(spark_rows(gold.condition_by_patient(t["Condition"], t["Patient"])))


def test_results_of_two_folders_stay_apart(spark, sf001, sf01):
    first = reports.silver_patient(spark, sf01)
    other = reports.silver_patient(spark, sf001)
    assert_matches(first, reports.SILVER_PATIENT_SQL, sf01)
    assert_matches(other, reports.SILVER_PATIENT_SQL, sf001)


def test_a_named_target_is_replaced(spark, sf001, sf01, tmp_path):
    reports.silver_patient(spark, sf01, str(tmp_path / "patients"))
    reports.silver_patient(spark, sf001, str(tmp_path / "patients"))
    assert_matches(spark.read.parquet(str(tmp_path / "patients")), reports.SILVER_PATIENT_SQL, sf001)
