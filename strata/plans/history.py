"""Jobs over the stored history and history loads from the landed pages.

Each job takes a session and a table folder and returns a DataFrame.  Loads append to a folder
beside the stored history (``strata.sources.history_store``), which is itself only read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import FIELD_MAP, PAGE_SIZE
from strata.functions import canonical_json, json_field, json_number, parse_json_text, source_time, utc_date
from strata.operators import bundles, gold, grid, history as hist, paging, quality, silver
from strata.session import new_work_dir
from strata.sources.history_store import HistoryStore
from strata.sources.tables import read_history, read_job_runs, read_landing, table_path

log = logging.getLogger(__name__)

LOAD_AS_OF = "2024-04-01T00:00:00Z"
SNAPSHOT_INSTANT = "2023-12-01T00:00:00Z"
CHANGES_FROM = "2023-11-01T00:00:00Z"
CHANGES_TO = "2023-12-01T00:00:00Z"


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every record in the stored history."""
    cur = hist.current_versions(read_history(spark, root))
    return cur.select("resource_type", "resource_id", "version", "record_hash", "fhir_last_updated",
                      "extraction_timestamp", "valid_from")


def snapshot_as_of(spark: SparkSession, root: str, t: str = SNAPSHOT_INSTANT) -> DataFrame:
    """Each record as the stored history held it at instant ``t``."""
    snap = hist.snapshot_as_of(hist.with_validity(read_history(spark, root)), t)
    return snap.select("resource_type", "resource_id", "version", "record_hash", "valid_from", "valid_to")


def history_changes_between(spark: SparkSession, root: str, t1: str = CHANGES_FROM,
                            t2: str = CHANGES_TO) -> DataFrame:
    """Records added or changed in the stored history between two instants."""
    return hist.changes_between(hist.with_validity(read_history(spark, root)), t1, t2)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per type and load day, records first loaded and records given a new version."""
    return hist.daily_change_counts(read_history(spark, root))


def preview_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of the stored history in key and version order, for a person to read."""
    h = hist.clean_history(read_history(spark, root))
    return h.select("resource_type", "resource_id", "version", "record_hash", "valid_from").orderBy(
        "resource_type", "resource_id", "version").limit(n)


PATIENT_FIELDS = ("family_name", "given_name", "gender", "birth_date", "active")


def version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys whose versions are misnumbered, conflicting or loaded out of order."""
    return hist.version_audit(read_history(spark, root))


def patient_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each new patient version, the reported fields that changed from the version
    before, and whether only metadata changed."""
    h = hist.clean_history(read_history(spark, root).filter(
        (F.col("resource_type") == "Patient") & F.col("resource_json").isNotNull()), with_json=True)
    doc = parse_json_text("resource_json")
    parts = F.map_filter(F.try_variant_get(doc, "$", "map<string,variant>"), lambda k, v: k != "meta")
    body = F.array_sort(F.transform(F.map_keys(parts), lambda k: F.struct(k.alias("k"), canonical_json(parts[k]).alias("v"))))
    fields = dict(FIELD_MAP["Patient"])
    rows = h.select("resource_id", "version",
                    *[json_field(doc, fields[f]).alias(f) for f in PATIENT_FIELDS], body.alias("_body"))
    w = Window.partitionBy("resource_id").orderBy("version")
    prev = rows.select("*", *[F.lag(c).over(w).alias("_p_" + c) for c in (*PATIENT_FIELDS, "_body", "version")])
    has_prev = prev.filter((F.col("version") > 1) & (F.col("_p_version") == F.col("version") - 1))
    changed = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(F.col("_p_" + f)), F.lit(f)) for f in PATIENT_FIELDS]),
                       lambda x: x.isNotNull())
    return has_prev.select("resource_id", "version", changed.alias("changed_fields"),
                           (F.col("_body") == F.col("_p__body")).alias("meta_only"))


def typed_patient(spark: SparkSession, root: str) -> DataFrame:
    """Current patients with birth date as a date and active as a boolean."""
    return silver.typed_table(read_history(spark, root), "Patient")


def typed_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters with the period as UTC timestamps."""
    return silver.typed_table(read_history(spark, root), "Encounter")


def typed_observation(spark: SparkSession, root: str) -> DataFrame:
    """Current observations with the quantity as a double and the time as a UTC timestamp."""
    return silver.typed_table(read_history(spark, root), "Observation")


def typed_condition(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions with onset as a UTC timestamp and recorded date as a date."""
    return silver.typed_table(read_history(spark, root), "Condition")


def _numeric_observations(history: DataFrame) -> DataFrame:
    cur = silver.current_records(history, "Observation")
    return cur.select(json_field("_doc", "$.code.text").alias("code_text"),
                      json_field("_doc", "$.valueQuantity.unit").alias("value_unit"),
                      json_number("_doc", "$.valueQuantity.value").alias("_v")).filter(F.col("_v").isNotNull())


def observation_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of numeric values per observation code and unit."""
    obs = _numeric_observations(read_history(spark, root))
    return obs.groupBy("code_text", "value_unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("_v").alias("min_value"),
        F.max("_v").alias("max_value"), F.avg("_v").alias("mean_value"))


def approx_observation_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of numeric values per code and unit, from
    mergeable quantile summaries (rank error at most n / accuracy)."""
    obs = _numeric_observations(read_history(spark, root))
    return obs.groupBy("code_text", "value_unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("_v", [0.5, 0.9], accuracy).alias("_q")).select(
        "code_text", "value_unit", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


CHILD_TYPES = ("Encounter", "Observation", "Condition")


def _current_children(history: DataFrame) -> DataFrame:
    cur = silver.current_records(history, CHILD_TYPES)
    return cur.select("resource_type", "resource_id", "_doc",
                      json_field("_doc", "$.subject.reference").alias("patient_ref"))


def resource_count_by_reference(spark: SparkSession, root: str) -> DataFrame:
    """Current child records per type and exact patient reference; null references form one group."""
    children = _current_children(read_history(spark, root))
    return children.groupBy("resource_type", "patient_ref").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per child type and reference form, records and how many point to a current patient.
    References are first counted per distinct text, so the patient lookup joins one row per
    reference rather than one per record."""
    history = read_history(spark, root)
    ref = F.col("patient_ref")
    form = (F.when(ref.isNull(), "missing")
            .when(ref.rlike(r"^Patient/[^/]+$"), "relative")
            .when(ref.rlike(r"^Patient/[^/]+/_history/[^/]+$"), "versioned")
            .when(ref.rlike(r"^https?://"), "absolute")
            .otherwise("other"))
    per_ref = _current_children(history).groupBy("resource_type", "patient_ref").agg(F.count(F.lit(1)).alias("_n"))
    patients = silver.current_records(history, "Patient").select(
        F.concat(F.lit("Patient/"), "resource_id").alias("patient_ref")).distinct().withColumn("_hit", F.lit(True))
    flagged = gold.enrich_with_parent(per_ref, patients)
    return flagged.groupBy("resource_type", form.alias("ref_form")).agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).cast("bigint").alias("matched"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Current encounters, observations and conditions whose subject reference names no
    current patient exactly, with the reference's form."""
    history = read_history(spark, root)
    ref = F.col("patient_ref")
    form = (F.when(ref.rlike(r"^Patient/[^/]+$"), "relative")
            .when(ref.rlike(r"^Patient/[^/]+/_history/[^/]+$"), "versioned")
            .when(ref.rlike(r"^https?://"), "absolute")
            .otherwise("other"))
    children = _current_children(history).filter(ref.isNotNull()).select("resource_type", "resource_id",
                                                                          "patient_ref")
    patients = silver.current_records(history, "Patient").select(
        F.concat(F.lit("Patient/"), "resource_id").alias("patient_ref")).distinct()
    return children.join(patients, "patient_ref", "left_anti").select(
        "resource_type", "resource_id", "patient_ref", form.alias("ref_form"))


def encounter_observation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current encounter, its current observations and their distinct codes."""
    history = read_history(spark, root)
    obs = silver.current_records(history, "Observation").select(
        json_field("_doc", "$.encounter.reference").alias("_ref"), json_field("_doc", "$.code.text").alias("_code"))
    per_enc = obs.filter(F.col("_ref").isNotNull()).groupBy("_ref").agg(
        F.count(F.lit(1)).alias("observation_count"), F.countDistinct("_code").alias("distinct_codes"))
    enc = silver.current_records(history, "Encounter").select(
        "resource_id", F.concat(F.lit("Encounter/"), "resource_id").alias("_ref"))
    joined = enc.join(per_enc, "_ref", "left")
    return joined.select(F.col("resource_id").alias("encounter_id"),
                         F.coalesce("observation_count", F.lit(0)).cast("bigint").alias("observation_count"),
                         F.coalesce("distinct_codes", F.lit(0)).cast("bigint").alias("distinct_codes"))


def assign_pages(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pack current records into search pages per type and UTC day of last update, ordered
    by source time then id, as a server would page them.  Positions within a day come from
    a global sort, so a day holding most records is still spread over many tasks."""
    cur = hist.current_versions(read_history(spark, root))
    rows = cur.select("resource_type", "resource_id",
                      source_time("fhir_last_updated", "extraction_timestamp").alias("_st"))
    rows = rows.withColumn("batch_date", utc_date("_st"))
    paged = paging.assign_pages(rows, ["resource_type", "batch_date"], ["_st", "resource_id"], page_size)
    pages = paging.page_members(paged, ["resource_type", "batch_date"], ["resource_id"])
    return pages.select("resource_type", "batch_date", "page_number", "record_count",
                        F.transform("members", lambda x: x["resource_id"]).alias("resource_ids"))


# ---------------------------------------------------------------------------------------
# Loads of the landed pages into the history


def _history_store(spark: SparkSession, root: str) -> HistoryStore:
    """The stored history, with a folder of its own for what a load adds."""
    return HistoryStore(spark, new_work_dir(spark, "history"), [table_path(root, "resource_history")])


def _load_inputs(spark: SparkSession, root: str):
    return read_history(spark, root), bundles.landed_records(read_landing(spark, root))


def bronze_history_load(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Appends every landed record's new versions to the history as one load, logs how many
    versions it inserted and superseded, and returns all versions with validity."""
    store = _history_store(spark, root)
    done = store.load(bundles.landed_records(read_landing(spark, root)), as_of)
    log.info("history load: %d versions inserted, %d superseded", done["inserted"], done["superseded"])
    return hist.with_validity(store.read(), with_json=True).select(*hist.VERSION_COLUMNS)


def load_reconciliation(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Per type, what a load of all landed pages does with each entry, so that none is lost unseen."""
    return hist.load_outcomes(read_history(spark, root), read_landing(spark, root), as_of)


def history_table_layout(spark: SparkSession, root: str) -> DataFrame:
    """The stored history written to a table that keeps each record type's rows apart, read back."""
    store = HistoryStore(spark, new_work_dir(spark, "history"))
    store.append(read_history(spark, root))
    return store.read()


def changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landed keys whose content differs from their current stored version."""
    history, records = _load_inputs(spark, root)
    return hist.changed_keys(records, hist.current_versions(history))


def new_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed contents that are not the current stored version of their key."""
    history, records = _load_inputs(spark, root)
    return hist.new_versions(records, hist.current_versions(history))


def expire_versions(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Stored versions with the current version of every changed key closed at ``as_of``."""
    history, records = _load_inputs(spark, root)
    changed = hist.changed_keys(records, hist.current_versions(history))
    closed = hist.expire_versions(hist.with_validity(history), changed, as_of)
    return closed.select("resource_type", "resource_id", "version", "record_hash", "valid_to", "is_current")


def merge_metrics(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Per type, versions inserted and closed by one load of all landed pages."""
    history, records = _load_inputs(spark, root)
    return hist.merge_metrics(hist.scd2_merge(history, records, as_of, with_json=False), as_of)


WINDOW_RUN_TYPES = "Observation"
WINDOW_RUN_START = "2024-02-14"


def window_history_load(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Loads only the slices a manual run request names (its types and days) and returns the
    versions this appended to the history; other slices are left untouched."""
    runs = read_job_runs(spark, root).filter(
        (F.col("run_kind") == "manual") & (F.trim("resource_type") == WINDOW_RUN_TYPES)
        & (F.trim("start_date") == WINDOW_RUN_START))
    scope = grid.extraction_grid(runs).select("resource_type", "batch_date").distinct()
    landing = read_landing(spark, root).join(scope, ["resource_type", "batch_date"], "left_semi")
    store = _history_store(spark, root)
    store.load(bundles.landed_records(landing), as_of)
    return store.appended().select("resource_type", "resource_id", "version", "record_hash", "fhir_last_updated")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the data rules per rule and type."""
    history = read_history(spark, root)
    return quality.quality_report(read_landing(spark, root), history, silver.current_records(history))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the table folder, used as independent checks.

_CLEAN_SQL = """
WITH h AS (SELECT DISTINCT * FROM resource_history WHERE resource_id IS NOT NULL AND version IS NOT NULL),
k AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id, version
      ORDER BY extraction_timestamp DESC, record_hash DESC NULLS LAST, valid_from DESC, resource_json DESC NULLS LAST) = 1),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY resource_type, resource_id ORDER BY version) AS valid_to FROM k)
"""

CURRENT_VERSIONS_SQL = """
SELECT resource_type, resource_id, version, record_hash, fhir_last_updated, extraction_timestamp, valid_from
FROM resource_history WHERE resource_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY version DESC NULLS LAST,
        extraction_timestamp DESC, record_hash DESC NULLS LAST, valid_from DESC) = 1
"""

SNAPSHOT_AS_OF_SQL = _CLEAN_SQL + """
SELECT resource_type, resource_id, version, record_hash, valid_from, valid_to FROM v
WHERE valid_from <= TIMESTAMPTZ '2023-12-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2023-12-01 00:00:00+00' < valid_to)
"""

HISTORY_CHANGES_BETWEEN_SQL = _CLEAN_SQL + """,
a AS (SELECT * FROM v WHERE valid_from <= TIMESTAMPTZ '2023-11-01 00:00:00+00'
      AND (valid_to IS NULL OR TIMESTAMPTZ '2023-11-01 00:00:00+00' < valid_to)),
b AS (SELECT * FROM v WHERE valid_from <= TIMESTAMPTZ '2023-12-01 00:00:00+00'
      AND (valid_to IS NULL OR TIMESTAMPTZ '2023-12-01 00:00:00+00' < valid_to))
SELECT b.resource_type, b.resource_id, a.version AS version_t1, b.version AS version_t2,
       CASE WHEN a.version IS NULL THEN 'added' ELSE 'changed' END AS change_kind
FROM b LEFT JOIN a USING (resource_type, resource_id)
WHERE a.version IS NULL OR a.record_hash IS DISTINCT FROM b.record_hash
"""

DAILY_CHANGE_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM resource_history WHERE resource_id IS NOT NULL AND version IS NOT NULL)
SELECT resource_type, CAST(timezone('UTC', valid_from) AS DATE) AS load_date,
       CAST(count(*) FILTER (WHERE version = 1) AS BIGINT) AS new_records,
       CAST(count(*) FILTER (WHERE version > 1) AS BIGINT) AS new_versions,
       CAST(count(DISTINCT resource_id) AS BIGINT) AS keys
FROM h GROUP BY ALL
"""

PREVIEW_HISTORY_SQL = _CLEAN_SQL + """
SELECT resource_type, resource_id, version, record_hash, valid_from FROM v
ORDER BY resource_type, resource_id, version LIMIT 5
"""

_CURRENT_JSON_SQL = """
WITH h AS (SELECT DISTINCT * FROM resource_history
           WHERE resource_id IS NOT NULL AND resource_json IS NOT NULL),
cur AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id
        ORDER BY version DESC NULLS LAST, extraction_timestamp DESC, record_hash DESC NULLS LAST,
                 valid_from DESC, resource_json DESC) = 1)
"""

OBSERVATION_VALUE_SUMMARY_SQL = _CURRENT_JSON_SQL + """,
o AS (SELECT json_extract_string(resource_json, '$.code.text') AS code_text,
             json_extract_string(resource_json, '$.valueQuantity.unit') AS value_unit,
             CAST(json_extract(resource_json, '$.valueQuantity.value') AS DOUBLE) AS x
      FROM cur WHERE resource_type = 'Observation'
        AND json_type(json_extract(resource_json, '$.valueQuantity.value')) IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT code_text, value_unit, CAST(count(*) AS BIGINT) AS n, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value
FROM o GROUP BY ALL
"""

RESOURCE_COUNT_BY_REFERENCE_SQL = _CURRENT_JSON_SQL + """
SELECT resource_type, json_extract_string(resource_json, '$.subject.reference') AS patient_ref,
       CAST(count(*) AS BIGINT) AS records
FROM cur WHERE resource_type IN ('Encounter', 'Observation', 'Condition') GROUP BY ALL
"""

ENCOUNTER_OBSERVATION_COUNTS_SQL = _CURRENT_JSON_SQL + """,
o AS (SELECT json_extract_string(resource_json, '$.encounter.reference') AS ref,
             json_extract_string(resource_json, '$.code.text') AS code FROM cur WHERE resource_type = 'Observation')
SELECT e.resource_id AS encounter_id, CAST(count(o.ref) AS BIGINT) AS observation_count,
       CAST(count(DISTINCT o.code) AS BIGINT) AS distinct_codes
FROM cur e LEFT JOIN o ON o.ref = 'Encounter/' || e.resource_id
WHERE e.resource_type = 'Encounter' GROUP BY ALL
"""

REFERENCE_INTEGRITY_SQL = _CURRENT_JSON_SQL + """,
p AS (SELECT DISTINCT 'Patient/' || resource_id AS ref FROM cur WHERE resource_type = 'Patient'),
c AS (SELECT resource_type, json_extract_string(resource_json, '$.subject.reference') AS ref FROM cur
      WHERE resource_type IN ('Encounter', 'Observation', 'Condition'))
SELECT resource_type,
       CASE WHEN c.ref IS NULL THEN 'missing'
            WHEN regexp_matches(c.ref, '^Patient/[^/]+$') THEN 'relative'
            WHEN regexp_matches(c.ref, '^Patient/[^/]+/_history/[^/]+$') THEN 'versioned'
            WHEN regexp_matches(c.ref, '^https?://') THEN 'absolute' ELSE 'other' END AS ref_form,
       CAST(count(*) AS BIGINT) AS records, CAST(count(p.ref) AS BIGINT) AS matched
FROM c LEFT JOIN p ON p.ref = c.ref GROUP BY ALL
"""
