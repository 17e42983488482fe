"""Jobs that write tables: landing store, audit table, history loads and a full refresh.

Written tables go under the session's shared work folder (see ``strata.session``), each run
in a folder of its own.  The given table folder is only ever read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import FIELD_MAP
from strata.operators import audit, bundles, gold, history as hist, replay, silver
from strata.session import new_work_dir
from strata.sources import sinks
from strata.sources.history_store import HistoryStore
from strata.sources.page_files import attach_lineage, read_page_store
from strata.sources.tables import (HISTORY_SCHEMA, LANDING_SCHEMA, read_history, read_job_runs, read_landing,
                                   table_path)

LOAD_AS_OF = "2024-04-01T00:00:00Z"
# Share of a report's child rows above which a patient reference is joined map-side.
HOT_SHARE = 0.01


def land_raw_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write every landing row into an append-only store partitioned by type and day, and
    read it back for replay: same rows, same columns, bodies byte for byte."""
    store = new_work_dir(spark, "landing")
    sinks.land_raw(read_landing(spark, root), store)
    return sinks.read_landing_store(spark, store, LANDING_SCHEMA)


def append_audit_rows(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append audit rows to an audit table whose earlier files may lack some of their columns,
    and read the whole table back; older rows read a column they never had as null."""
    sinks.append_evolving(rows, table)
    return sinks.read_evolving(spark, table).select(*audit.AUDIT_COLUMNS)


def create_or_append_history(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Create a history table from the stored history, then append one load's new versions.
    A repeat of the load appends nothing."""
    table = new_work_dir(spark, "history")
    sinks.create_or_append(read_history(spark, root), table)
    store = HistoryStore(spark, table)
    records = bundles.landed_records(read_landing(spark, root))
    new = hist.new_history_versions(store.read(), records, as_of)
    sinks.create_or_append(new.select(*hist.STORED_COLUMNS), table)
    return spark.read.schema(HISTORY_SCHEMA).parquet(table).select(*hist.STORED_COLUMNS)


def replace_current_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Replace whatever a current-patient table holds - rows and schema - with the current
    patients built from the stored history, and read it back."""
    patients = silver.silver_table(read_history(spark, root), "Patient")
    sinks.overwrite_table(patients, table)
    return spark.read.parquet(table)


@dataclass
class RefreshResult:
    work_dir: str
    row_counts: dict[str, int]
    tables: dict[str, str]


def refresh(spark: SparkSession, landing: DataFrame, store: HistoryStore, work_dir: str,
            as_of: str = LOAD_AS_OF, types=None) -> RefreshResult:
    """Raw to history to current tables to reports, for all types or the chosen ones.

    One load appends the new versions of the chosen types; their current tables are rebuilt
    from the history and replaced (a type's table is also built when it does not exist yet).
    The reports always read all four current tables, refreshed or not.  Row counts are
    observed during the writes."""
    chosen = list(FIELD_MAP) if types is None else [t for t in FIELD_MAP if t in set(types)]
    counts: dict[str, int] = {}
    tables: dict[str, str] = {}
    records = bundles.landed_records(landing.filter(F.col("resource_type").isin(chosen)))
    counts["history_appended"] = store.load(records, as_of)["inserted"]
    history = store.read()
    current_jobs = {}
    for t in FIELD_MAP:
        name = f"silver_{t.lower()}"
        tables[name] = f"{work_dir}/{name}"
        if t in chosen or not sinks.path_exists(spark, tables[name]):
            current_jobs[name] = (silver.silver_table(history, t), tables[name])
    counts.update(_write_tables(current_jobs))
    cur = {t: open_table(spark, work_dir, "current", t) for t in FIELD_MAP}
    reports = {
        "patient_summary": gold.patient_summary(cur["Patient"], cur["Encounter"], cur["Observation"],
                                                cur["Condition"]),
        "encounter_detail": gold.encounter_detail(cur["Encounter"], cur["Patient"], hot_share=HOT_SHARE),
        "condition_by_patient": gold.condition_by_patient(cur["Condition"], cur["Patient"], hot_share=HOT_SHARE),
    }
    for name in reports:
        tables[name] = f"{work_dir}/{name}"
    counts.update(_write_tables({name: (df, tables[name]) for name, df in reports.items()}))
    return RefreshResult(work_dir, counts, tables)


def _write_tables(jobs: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Replace several tables that do not read one another, as concurrent Spark jobs, and
    return each one's row count.  Small jobs then share the cluster's cores instead of
    waiting for each other; any failure is raised once all have finished."""
    if not jobs:
        return {}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(sinks.overwrite_table, df, path) for name, (df, path) in jobs.items()}
    return {name: f.result() for name, f in futures.items()}


#: Tables that a refresh writes, by layer and name.
LAYERS = {"current": {t.lower(): f"silver_{t.lower()}" for t in FIELD_MAP},
          "reports": {name: name for name in ("patient_summary", "encounter_detail", "condition_by_patient")}}


def open_table(spark: SparkSession, work_dir: str, layer: str, name: str) -> DataFrame:
    """A table that a refresh wrote under ``work_dir``.  Names ignore case; an unknown one is an error."""
    table = LAYERS.get(layer.lower(), {}).get(name.lower())
    if table is None:
        raise ValueError(f"no table {name!r} in layer {layer!r}")
    return spark.read.parquet(f"{work_dir}/{table}")


PARTIAL_TYPES = ("Observation", "Condition")


def partial_refresh(spark: SparkSession, root: str, types=PARTIAL_TYPES) -> DataFrame:
    """Builds the current tables from the stored history, then loads and refreshes only some types.
    Returns the patient summary over all four tables, of which the others stay as they were."""
    work = new_work_dir(spark, "refresh")
    store = HistoryStore(spark, f"{work}/history", [table_path(root, "resource_history")])
    _write_tables({t: (silver.silver_table(store.read(), t), f"{work}/{LAYERS['current'][t.lower()]}") for t in FIELD_MAP})
    refresh(spark, read_landing(spark, root), store, work, types=types)
    return open_table(spark, work, "reports", "patient_summary")


def refresh_from_folder(spark: SparkSession, root: str) -> RefreshResult:
    work = new_work_dir(spark, "refresh")
    store = HistoryStore(spark, f"{work}/history", [table_path(root, "resource_history")])
    return refresh(spark, read_landing(spark, root), store, work)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of history, current tables and reports; returns the patient summary."""
    result = refresh_from_folder(spark, root)
    return open_table(spark, result.work_dir, "reports", "patient_summary")


LAYER_TABLES = ("history_appended", "silver_patient", "silver_encounter", "silver_observation",
                "silver_condition", "patient_summary", "encounter_detail", "condition_by_patient")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows written to every table by a full refresh."""
    result = refresh_from_folder(spark, root)
    rows = [(name, int(result.row_counts.get(name, 0))) for name in LAYER_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def replay_loads(history: DataFrame, records: DataFrame, runs: DataFrame, store: str) -> DataFrame:
    """Loads each scheduled run's records in run order on top of ``history``, and returns it with
    the versions that the loads appended to ``store``.

    All loads are computed in one pass, on top of those the store holds already, and then appended
    one by one, each by moving its finished folder.  So a replay that was interrupted goes on
    after its last completed load when it is started again with the same store."""
    spark = history.sparkSession

    def loaded() -> DataFrame:
        stored_rows = history.select(*hist.STORED_COLUMNS)
        if not sinks.path_exists(spark, store):
            return stored_rows
        return stored_rows.unionByName(spark.read.schema(HISTORY_SCHEMA).parquet(store).select(*hist.STORED_COLUMNS))

    last = None
    if sinks.path_exists(spark, store):
        last = spark.read.schema(HISTORY_SCHEMA).parquet(store).agg(F.max(F.unix_micros("valid_from"))).first()[0]
    new = replay.replayed_versions(loaded(), records, runs, after=last)
    finished = new_work_dir(spark, "replayed")
    sinks.write_counted(new.withColumn("load_at", F.unix_micros("valid_from")), finished, "append", ("load_at",))
    sinks.move_folders(spark, finished, store, "load_at=")
    return loaded()


def history_replay_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """History rebuilt by loading the landed pages run after run on top of the stored one."""
    history = replay_loads(read_history(spark, root), bundles.landed_records(read_landing(spark, root)),
                           read_job_runs(spark, root), new_work_dir(spark, "replay"))
    return hist.with_validity(history, with_json=True).select(*hist.VERSION_COLUMNS)


def load_page_files(spark: SparkSession, folder: str, calls: DataFrame, store: HistoryStore,
                    as_of: str = LOAD_AS_OF) -> DataFrame:
    """Loads pages kept as one file each into the history and returns the versions this added.
    The files hold no URL or time; both come from the audit rows ``calls``, found by the file's path."""
    pages = attach_lineage(read_page_store(spark, folder), calls, as_of, on=["source_file"])
    store.load(bundles.landed_records(pages), as_of)
    return store.appended().select("resource_type", "resource_id", "version", "record_hash", "fhir_last_updated",
                                   "extraction_timestamp", "api_url_or_params", "_source_file")


def load_without_quarantined(spark: SparkSession, landing: DataFrame, store: HistoryStore, quarantine_table: str,
                             as_of: str = LOAD_AS_OF) -> dict:
    """Write the pages and entries that cannot be loaded to their own table, then load the
    remaining records into the history.  Returns the counts of both.

    Landed records already come from readable pages and have an id, so those left to load are
    the ones whose declared type is the requested one."""
    from strata.operators import landing as land
    quarantined = sinks.overwrite_table(land.quarantine_bad_entries(landing), quarantine_table)
    good = bundles.landed_records(landing).filter(F.col("declared_type").eqNullSafe(F.col("resource_type")))
    inserted = store.append(hist.new_history_versions(store.read(), good, as_of))
    return {"quarantined": quarantined, "inserted": inserted}


def quarantine_bad_entries(spark: SparkSession, root: str) -> DataFrame:
    """Set aside unloadable pages and entries in a table of their own, load the rest into a
    history store, and return the quarantine table."""
    work = new_work_dir(spark, "quarantine")
    store = HistoryStore(spark, f"{work}/history", [table_path(root, "resource_history")])
    load_without_quarantined(spark, read_landing(spark, root), store, f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")
