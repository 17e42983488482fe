"""Report jobs over the stored history: current-record tables and patient reports.

Each job takes a session and a table folder and returns a DataFrame; nothing is collected.
Jobs that write their result replace the table at ``target``, or write a new one.
The ``*_SQL`` constants state the same results in DuckDB SQL over the folder's tables and
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import gold, history as hist, silver
from strata.session import new_work_dir
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_history


def current_tables(history: DataFrame) -> dict[str, DataFrame]:
    """The four current-record tables built from one history."""
    return silver.silver_tables(history)


def silver_patient(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current patients: names, gender, birth date and active flag as text, with lineage."""
    return written(silver.silver_table(read_history(spark, root), "Patient"), target or new_work_dir(spark, "silver_patient"))


def silver_encounter(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current encounters: status, class, patient reference and period as text, with lineage."""
    return written(silver.silver_table(read_history(spark, root), "Encounter"), target or new_work_dir(spark, "silver_encounter"))


def silver_observation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current observations: status, code, references, quantity and time as text, with lineage."""
    return written(silver.silver_table(read_history(spark, root), "Observation"), target or new_work_dir(spark, "silver_observation"))


def silver_condition(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current conditions: clinical status, code, patient reference and dates as text, with lineage."""
    return written(silver.silver_table(read_history(spark, root), "Condition"), target or new_work_dir(spark, "silver_condition"))


def written(table: DataFrame, path: str) -> DataFrame:
    """Replaces the rows and schema of the table at ``path`` and reads it back."""
    overwrite_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


CHILD_TYPES = ("Encounter", "Observation", "Condition")


def summary_from_history(history: DataFrame, with_latest_observation: bool = False) -> DataFrame:
    """Patient summary from a history: patients from one branch, and the three child counts
    from a single pass over the current child records."""
    patients = silver.silver_table(history, "Patient")
    counts = gold.child_counts_from_current(silver.current_records(history, CHILD_TYPES), with_latest_observation)
    return gold.summary_from_counts(
        patients.select("resource_id", "family_name", "given_name", "gender", "birth_date", "active"),
        counts)


def patient_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per current patient with demographics and counts of the current encounters,
    observations and conditions whose subject is exactly ``Patient/<id>``."""
    return written(summary_from_history(read_history(spark, root)), target or new_work_dir(spark, "patient_summary"))


def encounter_detail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per current encounter with the referenced patient's names and gender."""
    t = current_tables(read_history(spark, root))
    return written(gold.encounter_detail(t["Encounter"], t["Patient"]), target or new_work_dir(spark, "encounter_detail"))


def condition_by_patient(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per current condition with the referenced patient's names."""
    t = current_tables(read_history(spark, root))
    return written(gold.condition_by_patient(t["Condition"], t["Patient"]), target or new_work_dir(spark, "condition_by_patient"))


def patient_summary_extended(spark: SparkSession, root: str) -> DataFrame:
    """The patient summary plus a display name and the latest current observation time."""
    base = summary_from_history(read_history(spark, root), with_latest_observation=True)
    return base.select(*[c for c in base.columns if c != "last_observation_date"],
                       gold.display_name().alias("patient_name"), "last_observation_date")


def condition_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per patient reference: total, active and distinct current conditions, first and last onset."""
    return gold.condition_rollup(silver.silver_table(read_history(spark, root), "Condition"))


def top_patients_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """The ten current patients with the most current child records."""
    return gold.top_patients_by_activity(patient_summary(spark, root), 10)


AS_OF_SUMMARY_INSTANT = "2023-12-01T00:00:00Z"


def as_of_patient_summary(spark: SparkSession, root: str, t: str = AS_OF_SUMMARY_INSTANT) -> DataFrame:
    """The patient summary as the stored history stood at instant ``t``."""
    h = read_history(spark, root).filter(F.col("resource_json").isNotNull())
    snap = hist.snapshot_as_of(hist.with_validity(h, with_json=True), t)
    tables = {typ: silver.project_fields(
        snap.filter(F.col("resource_type") == typ).withColumn("_doc", F.try_parse_json("resource_json")),
        silver.FIELD_MAP[typ]) for typ in silver.FIELD_MAP}
    summary = gold.patient_summary(tables["Patient"], tables["Encounter"], tables["Observation"],
                                   tables["Condition"])
    return summary.select("patient_id", "family_name", "given_name", "encounter_count", "observation_count",
                          "condition_count")


# DuckDB statement of the current records every report starts from.
CURRENT_RECORDS_SQL = """
WITH h AS (SELECT DISTINCT * FROM resource_history
           WHERE resource_id IS NOT NULL AND resource_json IS NOT NULL),
cur AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id
        ORDER BY version DESC NULLS LAST, extraction_timestamp DESC, record_hash DESC NULLS LAST,
                 valid_from DESC, resource_json DESC) = 1)
"""

PATIENT_SUMMARY_SQL = CURRENT_RECORDS_SQL + """,
p AS (SELECT resource_id, json_extract_string(resource_json, '$.name[0].family') AS family_name,
             json_extract_string(resource_json, '$.name[0].given[0]') AS given_name,
             json_extract_string(resource_json, '$.gender') AS gender,
             json_extract_string(resource_json, '$.birthDate') AS birth_date,
             json_extract_string(resource_json, '$.active') AS active
      FROM cur WHERE resource_type = 'Patient'),
c AS (SELECT json_extract_string(resource_json, '$.subject.reference') AS ref, resource_type FROM cur
      WHERE resource_type IN ('Encounter', 'Observation', 'Condition'))
SELECT p.resource_id AS patient_id, family_name, given_name, gender, birth_date, active,
       CAST(count(*) FILTER (WHERE c.resource_type = 'Encounter') AS BIGINT) AS encounter_count,
       CAST(count(*) FILTER (WHERE c.resource_type = 'Observation') AS BIGINT) AS observation_count,
       CAST(count(*) FILTER (WHERE c.resource_type = 'Condition') AS BIGINT) AS condition_count
FROM p LEFT JOIN c ON c.ref = 'Patient/' || p.resource_id
GROUP BY ALL
"""

ENCOUNTER_DETAIL_SQL = CURRENT_RECORDS_SQL + """,
p AS (SELECT 'Patient/' || resource_id AS ref, json_extract_string(resource_json, '$.name[0].family') AS family_name,
             json_extract_string(resource_json, '$.name[0].given[0]') AS given_name,
             json_extract_string(resource_json, '$.gender') AS gender
      FROM cur WHERE resource_type = 'Patient'),
e AS (SELECT resource_id, json_extract_string(resource_json, '$.status') AS status,
             json_extract_string(resource_json, '$.class.code') AS class_code,
             json_extract_string(resource_json, '$.period.start') AS period_start,
             json_extract_string(resource_json, '$.period.end') AS period_end,
             json_extract_string(resource_json, '$.subject.reference') AS patient_ref
      FROM cur WHERE resource_type = 'Encounter')
SELECT e.resource_id AS encounter_id, status, class_code, period_start, period_end, patient_ref,
       family_name, given_name, gender
FROM e LEFT JOIN p ON p.ref = e.patient_ref
"""

CONDITION_BY_PATIENT_SQL = CURRENT_RECORDS_SQL + """,
p AS (SELECT 'Patient/' || resource_id AS ref, json_extract_string(resource_json, '$.name[0].family') AS family_name,
             json_extract_string(resource_json, '$.name[0].given[0]') AS given_name
      FROM cur WHERE resource_type = 'Patient'),
c AS (SELECT resource_id, json_extract_string(resource_json, '$.subject.reference') AS patient_ref,
             json_extract_string(resource_json, '$.code.text') AS code_text,
             json_extract_string(resource_json, '$.clinicalStatus.coding[0].code') AS clinical_status,
             json_extract_string(resource_json, '$.onsetDateTime') AS onset_datetime,
             json_extract_string(resource_json, '$.recordedDate') AS recorded_date
      FROM cur WHERE resource_type = 'Condition')
SELECT c.resource_id AS condition_id, patient_ref, family_name, given_name, code_text, clinical_status,
       onset_datetime, recorded_date
FROM c LEFT JOIN p ON p.ref = c.patient_ref
"""


def _silver_sql(resource_type: str) -> str:
    fields = ",\n       ".join(f"json_extract_string(resource_json, '{path}') AS {name}"
                               for name, path in silver.FIELD_MAP[resource_type])
    return CURRENT_RECORDS_SQL + f"""
SELECT resource_id,
       {fields},
       fhir_last_updated, extraction_timestamp, api_url_or_params, valid_from, record_hash
FROM cur WHERE resource_type = '{resource_type}'
"""


SILVER_PATIENT_SQL = _silver_sql("Patient")
SILVER_ENCOUNTER_SQL = _silver_sql("Encounter")
SILVER_OBSERVATION_SQL = _silver_sql("Observation")
SILVER_CONDITION_SQL = _silver_sql("Condition")

# Text to instant in DuckDB with the same rule: ISO-8601 shapes only, year and year-month
# padded to their first day, offsets converted to UTC.
_INSTANT_SQL = """CASE WHEN regexp_matches({x}, '^[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?)?)?$')
  THEN timezone('UTC', try_cast(CASE length({x}) WHEN 4 THEN {x} || '-01-01' WHEN 7 THEN {x} || '-01' ELSE {x} END
       || CASE WHEN length({x}) <= 10 THEN 'T00:00:00Z' WHEN NOT regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN 'Z' ELSE '' END
       AS TIMESTAMPTZ)) END"""
_DATE_SQL = """CASE WHEN regexp_matches({x}, '^[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}})?)?$')
  THEN try_cast(CASE length({x}) WHEN 4 THEN {x} || '-01-01' WHEN 7 THEN {x} || '-01' ELSE {x} END AS DATE) END"""


def _instant_sql(x: str) -> str:
    return _INSTANT_SQL.format(x=x)


def _date_sql(x: str) -> str:
    return _DATE_SQL.format(x=x)


def _j(path: str) -> str:
    return f"json_extract_string(resource_json, '{path}')"


PATIENT_SUMMARY_EXTENDED_SQL = CURRENT_RECORDS_SQL + f""",
p AS (SELECT resource_id, {_j('$.name[0].family')} AS family_name, {_j('$.name[0].given[0]')} AS given_name,
             {_j('$.gender')} AS gender, {_j('$.birthDate')} AS birth_date, {_j('$.active')} AS active
      FROM cur WHERE resource_type = 'Patient'),
c AS (SELECT {_j('$.subject.reference')} AS ref, resource_type,
             CASE WHEN resource_type = 'Observation' THEN {_instant_sql(_j('$.effectiveDateTime'))} END AS eff
      FROM cur WHERE resource_type IN ('Encounter', 'Observation', 'Condition'))
SELECT p.resource_id AS patient_id, family_name, given_name, gender, birth_date, active,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Encounter') AS BIGINT) AS encounter_count,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Observation') AS BIGINT) AS observation_count,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Condition') AS BIGINT) AS condition_count,
       CASE WHEN given_name IS NULL AND family_name IS NULL THEN NULL
            ELSE concat_ws(' ', given_name, family_name) END AS patient_name,
       max(c.eff) AS last_observation_date
FROM p LEFT JOIN c ON c.ref = 'Patient/' || p.resource_id
GROUP BY ALL
"""

CONDITION_ROLLUP_SQL = CURRENT_RECORDS_SQL + f""",
c AS (SELECT {_j('$.subject.reference')} AS patient_ref, {_j('$.clinicalStatus.coding[0].code')} AS st,
             {_j('$.code.text')} AS code, {_instant_sql(_j('$.onsetDateTime'))} AS onset
      FROM cur WHERE resource_type = 'Condition')
SELECT patient_ref, CAST(count(*) AS BIGINT) AS total_conditions,
       CAST(count(*) FILTER (WHERE st = 'active') AS BIGINT) AS active_conditions,
       CAST(count(DISTINCT code) AS BIGINT) AS distinct_conditions, min(onset) AS first_onset,
       max(onset) AS last_onset
FROM c WHERE patient_ref IS NOT NULL GROUP BY ALL
"""

TOP_PATIENTS_BY_ACTIVITY_SQL = CURRENT_RECORDS_SQL + f""",
c AS (SELECT {_j('$.subject.reference')} AS ref, resource_type FROM cur
      WHERE resource_type IN ('Encounter', 'Observation', 'Condition')),
s AS (SELECT p.resource_id AS patient_id,
             CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Encounter') AS BIGINT) AS encounters,
             CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Observation') AS BIGINT) AS observations,
             CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Condition') AS BIGINT) AS conditions
      FROM cur p LEFT JOIN c ON c.ref = 'Patient/' || p.resource_id WHERE p.resource_type = 'Patient' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY encounters + observations + conditions DESC, patient_id) AS INTEGER) AS rank,
       patient_id, encounters, observations, conditions, encounters + observations + conditions AS total
FROM s ORDER BY rank LIMIT 10
"""

AS_OF_PATIENT_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * FROM resource_history
           WHERE resource_id IS NOT NULL AND version IS NOT NULL AND resource_json IS NOT NULL),
k AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id, version
      ORDER BY extraction_timestamp DESC, record_hash DESC NULLS LAST, valid_from DESC, resource_json DESC NULLS LAST) = 1),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY resource_type, resource_id ORDER BY version) AS valid_to FROM k),
cur AS (SELECT * FROM v WHERE valid_from <= TIMESTAMPTZ '2023-12-01 00:00:00+00'
        AND (valid_to IS NULL OR TIMESTAMPTZ '2023-12-01 00:00:00+00' < valid_to)),
p AS (SELECT resource_id, json_extract_string(resource_json, '$.name[0].family') AS family_name,
             json_extract_string(resource_json, '$.name[0].given[0]') AS given_name FROM cur
      WHERE resource_type = 'Patient'),
c AS (SELECT json_extract_string(resource_json, '$.subject.reference') AS ref, resource_type FROM cur
      WHERE resource_type IN ('Encounter', 'Observation', 'Condition'))
SELECT p.resource_id AS patient_id, family_name, given_name,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Encounter') AS BIGINT) AS encounter_count,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Observation') AS BIGINT) AS observation_count,
       CAST(count(c.ref) FILTER (WHERE c.resource_type = 'Condition') AS BIGINT) AS condition_count
FROM p LEFT JOIN c ON c.ref = 'Patient/' || p.resource_id GROUP BY ALL
"""

TYPED_PATIENT_SQL = CURRENT_RECORDS_SQL + f"""
SELECT resource_id, {_j('$.name[0].family')} AS family_name, {_j('$.name[0].given[0]')} AS given_name,
       {_j('$.gender')} AS gender, {_date_sql(_j('$.birthDate'))} AS birth_date,
       CASE WHEN json_type(json_extract(resource_json, '$.active')) = 'BOOLEAN'
            THEN CAST(json_extract(resource_json, '$.active') AS BOOLEAN) END AS active
FROM cur WHERE resource_type = 'Patient'
"""

TYPED_ENCOUNTER_SQL = CURRENT_RECORDS_SQL + f"""
SELECT resource_id, {_j('$.status')} AS status, {_j('$.class.code')} AS class_code,
       {_j('$.subject.reference')} AS patient_ref, {_instant_sql(_j('$.period.start'))} AS period_start,
       {_instant_sql(_j('$.period.end'))} AS period_end
FROM cur WHERE resource_type = 'Encounter'
"""

TYPED_OBSERVATION_SQL = CURRENT_RECORDS_SQL + f"""
SELECT resource_id, {_j('$.status')} AS status, {_j('$.code.text')} AS code_text,
       {_j('$.subject.reference')} AS patient_ref, {_j('$.encounter.reference')} AS encounter_ref,
       CASE WHEN json_type(json_extract(resource_json, '$.valueQuantity.value')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(resource_json, '$.valueQuantity.value') AS DOUBLE) END AS value_quantity,
       {_j('$.valueQuantity.unit')} AS value_unit, {_instant_sql(_j('$.effectiveDateTime'))} AS effective_datetime
FROM cur WHERE resource_type = 'Observation'
"""

TYPED_CONDITION_SQL = CURRENT_RECORDS_SQL + f"""
SELECT resource_id, {_j('$.clinicalStatus.coding[0].code')} AS clinical_status, {_j('$.code.text')} AS code_text,
       {_j('$.subject.reference')} AS patient_ref, {_instant_sql(_j('$.onsetDateTime'))} AS onset_datetime,
       {_date_sql(_j('$.recordedDate'))} AS recorded_date
FROM cur WHERE resource_type = 'Condition'
"""
