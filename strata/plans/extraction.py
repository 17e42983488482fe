"""The extraction run: requested slices to landed pages and audit rows.

``raw_extraction_run`` asks a reachable record server (or another ``fetch``) for the run requests
in ``job_runs``.  The jobs over a table folder take the servers' answers from its recording,
``server_responses``, instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import RESOURCE_TYPES, STATUS_FAILED, STATUS_SUCCESS
from strata.functions import call_url, utc_date
from strata.operators import audit, bundles, grid as slices, history, landing as land
from strata.plans.history import LOAD_AS_OF
from strata.plans.refresh import refresh
from strata.session import new_work_dir, stored
from strata.sources import sinks
from strata.sources.extract import Fetch, paged_extract
from strata.sources.history_store import HistoryStore
from strata.sources.recorded import extract_slices, recorded_extract
from strata.sources.tables import LANDING_COLUMNS, LANDING_SCHEMA, read_job_runs, read_landing, read_table, table_path


class ExtractionFailed(RuntimeError):
    """Raised after the audit rows are saved when a slice of the run failed or a row is invalid."""


def raw_extraction_run(spark: SparkSession, runs: DataFrame, base_url: str, fetch: Fetch, landing_store: str,
                       audit_table: str, landing_root: str = "/landing", parallelism: int | None = None,
                       landed: DataFrame | None = None) -> DataFrame:
    """Fetch the slices the runs request (skipping slices already complete when ``landed``
    is given), land every page append-only, append the audit rows, and fail the run if any
    slice failed or a landed row breaks a rule - after the audit rows are saved.  Returns this run's landed rows."""
    requested = slices.extraction_grid(runs)
    if landed is not None:
        requested = slices.pending_slices(requested, landed).join(
            requested, ["run_id", "resource_type", "batch_date"], "inner")
    this_run = land_and_audit(paged_extract(requested, base_url, fetch, landing_root, parallelism=parallelism),
                              landing_store, audit_table)
    failed = this_run.filter(F.col("status") == STATUS_FAILED).count()
    if failed:
        raise ExtractionFailed(f"{failed} slice(s) failed; see the audit table at {audit_table}")
    invalid = land.landing_row_validation(this_run).count()
    if invalid:
        raise ExtractionFailed(f"{invalid} landed row(s) break the landing contract")
    return this_run


def land_and_audit(pages: DataFrame, landing_store: str, audit_table: str) -> DataFrame:
    """Appends pages to the landing store and their audit rows to the audit table, and returns
    the landed rows, read back."""
    marker = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    balanced = pages.hint("rebalance", "resource_type", "batch_date")
    sinks.write_counted(balanced.withColumn("extract_run", F.lit(marker)), landing_store, "append",
                        ("resource_type", "batch_date", "extract_run"))
    with_run = T.StructType(list(LANDING_SCHEMA.fields) + [T.StructField("extract_run", T.StringType())])
    this_run = (pages.sparkSession.read.schema(with_run).parquet(landing_store)
                .filter(F.col("extract_run") == marker).select(*LANDING_COLUMNS))
    sinks.append_evolving(audit.audit_log(this_run), audit_table)
    return this_run


def recorded_pages(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Landing rows of every slice that any run requests, from the recorded answers."""
    return requested_pages(spark, root, as_of).select(*LANDING_COLUMNS)


def served_pages(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Each server's pages of every slice that any run requests, from the recorded answers.  A slice that
    can't be had whole is one row, with the page that failed and why."""
    return requested_pages(spark, root, as_of).select(
        "base_url", "resource_type", "batch_date", "page_number", "api_url_or_params", "status", "error_message", "body")


def requested_pages(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return recorded_extract(slices.extraction_grid(read_job_runs(spark, root)), read_table(spark, root, "server_responses"), as_of)


def recorded_runs(spark: SparkSession, root: str) -> DataFrame:
    """Lands and audits the slices of all run requests, from the recorded answers, and returns per
    run its slices, pages and failed slices.  A run with a failed slice is marked failed; the
    others stand, so the job itself goes on."""
    landed = land_and_audit(recorded_pages(spark, root), new_work_dir(spark, "landing"), new_work_dir(spark, "audit"))
    per_slice = landed.groupBy("resource_type", "batch_date").agg(
        F.count_if(F.col("status") == STATUS_SUCCESS).alias("pages"), F.count_if(F.col("status") == STATUS_FAILED).alias("failed_slices"))
    runs = read_job_runs(spark, root)
    totals = slices.extraction_grid(runs).join(per_slice, ["resource_type", "batch_date"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("slices"), F.sum("pages").alias("pages"), F.sum("failed_slices").alias("failed_slices"))
    return runs.select("run_id").join(totals, "run_id", "left").na.fill(0).withColumn("run_failed", F.col("failed_slices") > 0)


#: Days that a first load asks for; later ones start from a type's last load.
FIRST_DAY, LAST_DAY = "2023-09-29", "2024-03-31"


def days_since_last_load(history: DataFrame, servers: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """(base_url, resource_type, batch_date): per server and type the days from that of its latest stored call
    on, or from ``first_day``, up to ``last_day``."""
    calls = history.filter(F.col("resource_type").isin(list(RESOURCE_TYPES)) & F.contains("api_url_or_params", F.lit("?"))).groupBy(
        "resource_type", F.split_part("api_url_or_params", F.lit("?"), F.lit(1)).alias("called")).agg(F.max("extraction_timestamp").alias("last"))
    wanted = servers.select("base_url").distinct().withColumn("resource_type", F.explode(F.array(*[F.lit(t) for t in RESOURCE_TYPES])))
    wanted = wanted.withColumn("called", F.concat_ws("/", "base_url", "resource_type")).join(calls, ["resource_type", "called"], "left")
    start = F.coalesce(utc_date("last"), F.lit(first_day).cast("date"))
    end = F.lit(last_day).cast("date")
    return wanted.withColumn("start", start).filter(F.col("start") <= end).select(
        "base_url", "resource_type", F.explode(F.sequence("start", end)).alias("batch_date"))


def failed_on_record(landed: DataFrame, servers: DataFrame) -> DataFrame:
    """The slices (server, type and day) whose landing rows all tell of failures."""
    called = landed.select("resource_type", "batch_date", "status", call_url("api_url_or_params", "error_message").alias("url"))
    return slices.by_server(called, "url", servers).groupBy("base_url", "resource_type", "batch_date").agg(
        F.bool_and(F.col("status") == STATUS_FAILED).alias("failed")).filter("failed").drop("failed")


def catch_up_load(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF, work: str | None = None) -> DataFrame:
    """Brings the stored history up to date from the servers' recorded answers, rebuilds the current tables and
    reports on it, and returns the versions that this added.

    Pages and failed slices are landed and audited first.  A failed slice adds nothing and doesn't stop the
    others.  Given the ``work`` folder of an earlier run, this one goes on from its history and also asks
    for the slices that failed there."""
    earlier, work = work is not None, work or new_work_dir(spark, "catch-up")
    store = HistoryStore(spark, f"{work}/history", [table_path(root, "resource_history")])
    responses = read_table(spark, root, "server_responses")
    wanted = days_since_last_load(store.read(), responses)
    if earlier:
        wanted = wanted.unionByName(failed_on_record(sinks.read_landing_store(spark, f"{work}/landing", LANDING_SCHEMA), responses)).distinct()
    landed = land_and_audit(extract_slices(stored(wanted, "wanted"), responses, as_of).select(*LANDING_COLUMNS), f"{work}/landing", f"{work}/audit")
    content = [*history.KEY, "version"]
    known = stored(store.appended().select(*content), "known") if sinks.path_exists(spark, f"{work}/history") else None
    refresh(spark, landed, store, work, as_of)
    added = store.appended() if known is None else store.appended().join(known, content, "left_anti")
    return added.select(*content, "record_hash", "fhir_last_updated")


def server_reconciliation(spark: SparkSession, root: str, as_of: str = LOAD_AS_OF) -> DataFrame:
    """Every record of the loaded history or of the servers' whole slices, and whether both agree:
    same, differs, missing (from the history) or unseen (on the servers)."""
    store = HistoryStore(spark, new_work_dir(spark, "history"), [table_path(root, "resource_history")])
    store.load(bundles.landed_records(read_landing(spark, root)), as_of)
    return history.compare_with_served(store.read(), bundles.landed_records(recorded_pages(spark, root, as_of)))
