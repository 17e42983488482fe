"""Publishes a full refresh in the SQL catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.config import FIELD_MAP
from strata.operators import audit, bundles, gold, history as hist, silver
from strata.plans.refresh import HOT_SHARE, LOAD_AS_OF
from strata.session import new_work_dir, stored
from strata.sources.catalog import Catalog
from strata.sources.tables import read_history, read_landing

#: The bronze tables are views over this one, which holds the versions of all types as they were loaded.
VERSIONS = "versions"

BRONZE_SQL = f"""
SELECT {", ".join(c for c in hist.VERSION_COLUMNS if c not in ("valid_to", "is_current"))}, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY resource_type, resource_id ORDER BY version) AS valid_to
      FROM bronze.{VERSIONS} WHERE resource_type = '{{type}}')
"""


def publish_refresh(catalog: Catalog, landing: DataFrame, history: DataFrame, as_of: str = LOAD_AS_OF) -> None:
    """Loads landed pages and publishes all layers.

    The audit log and the versions only grow, by the rows that they don't hold yet; ``history`` is where
    the versions start from when the store is new.  Current records and reports are replaced."""
    calls = stored(audit.audit_log(landing), "calls")
    catalog.append("raw", "pipeline_audit_log", calls.limit(0))
    same_call = [calls[c].eqNullSafe(catalog.open("raw", "pipeline_audit_log")[c]) for c in calls.columns]
    catalog.append("raw", "pipeline_audit_log", stored(calls.join(catalog.open("raw", "pipeline_audit_log"), same_call, "left_anti"), "new-calls"))

    catalog.append("bronze", VERSIONS, history.select(*hist.STORED_COLUMNS).limit(0))
    versions = f"bronze.{VERSIONS}"
    if catalog.spark.table(versions).isEmpty():
        catalog.append("bronze", VERSIONS, hist.clean_history(history, with_json=True).select(*hist.STORED_COLUMNS))
    new = hist.new_history_versions(catalog.spark.table(versions), bundles.landed_records(landing), as_of)
    catalog.append("bronze", VERSIONS, stored(new, "new-versions"))
    for kind in FIELD_MAP:
        catalog.view("bronze", kind.lower(), BRONZE_SQL.format(type=kind))
        catalog.replace("silver", kind.lower(), silver.silver_table(catalog.spark.table(versions), kind))

    current = {kind: catalog.open("silver", kind) for kind in FIELD_MAP}
    catalog.replace("gold", "patient_summary", gold.patient_summary(*[current[k] for k in ("Patient", "Encounter", "Observation", "Condition")]))
    catalog.replace("gold", "encounter_detail", gold.encounter_detail(current["Encounter"], current["Patient"], hot_share=HOT_SHARE))
    catalog.replace("gold", "condition_by_patient", gold.condition_by_patient(current["Condition"], current["Patient"], hot_share=HOT_SHARE))


def publish_sql_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publishes a table folder's refresh from ``store`` (a new one by default), and returns what SQL
    users find: every column of every table with its type and how often it is filled."""
    catalog = Catalog(spark, store or new_work_dir(spark, "catalog"))
    publish_refresh(catalog, read_landing(spark, root), read_history(spark, root))
    return stored(catalog.columns(), "columns")
