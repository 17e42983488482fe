"""Jobs over the landing rows: audit log, call reports, page checks and landed records.

Each job takes a session and a table folder and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit, bundles, grid, landing as land, records as rec
from strata.operators.history import current_versions
from strata.session import new_work_dir
from strata.sources import sinks
from strata.sources.tables import read_history, read_job_runs, read_landing, read_table

RAW_WINDOW_TYPES = ("Observation", "Condition")
RAW_WINDOW_START = "2024-02-10"
RAW_WINDOW_END = "2024-02-16"
REQUEST_BASE_URL = "https://records.example.test/r4"


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The nine-column audit log derived from the landing rows, appended to an audit table and
    read back from it."""
    table = new_work_dir(spark, "audit")
    sinks.append_evolving(audit.audit_log(read_landing(spark, root)), table)
    return sinks.read_evolving(spark, table).select(*audit.AUDIT_COLUMNS)


def failed_calls(spark: SparkSession, root: str, resource_type: str | None = None) -> DataFrame:
    """Every failed slice (optionally of one type) with its error text."""
    return audit.failed_calls(read_landing(spark, root), resource_type)


def recent_audit(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent page saves across all runs."""
    return audit.recent_audit(read_landing(spark, root), 20)


def latest_successful_call(spark: SparkSession, root: str) -> DataFrame:
    """Per type, the URL and time of its newest successful call."""
    return audit.latest_successful_call(read_landing(spark, root))


def call_urls(spark: SparkSession, root: str) -> DataFrame:
    """The URL each landed or failed call addressed."""
    return audit.call_urls(read_landing(spark, root))


class CheckFailed(RuntimeError):
    """Raised when a job was asked to fail on what it found."""


def ingestion_summary(spark: SparkSession, root: str, audit_table: str | None = None, fail: bool = False) -> DataFrame:
    """Per scheduled extraction run: pages, types, days and failed slices.

    Given an ``audit_table``, the audit rows are appended to it first.  With ``fail``, failed slices then
    raise an error that names their number."""
    landed = read_landing(spark, root)
    if audit_table:
        sinks.append_evolving(audit.audit_log(landed), audit_table)
    summary = audit.ingestion_summary(landed, read_job_runs(spark, root))
    failed = fail and summary.agg(F.sum("failed_slices")).first()[0]
    if failed:
        raise CheckFailed(f"{failed} slice(s) failed")
    return summary


def page_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per page fetch: whether the body parses, its entry count and next link."""
    return land.page_fetch_stats(read_landing(spark, root))


def flatten_bundle(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every successful page; a page without entries gives one empty row."""
    pages = bundles.successful_pages(read_landing(spark, root))
    flat = bundles.flatten_bundle(pages, ["resource_type", "batch_date", "page_number", "extraction_timestamp",
                                          "source_file"])
    return flat.select("resource_type", "batch_date", "page_number", "extraction_timestamp", "source_file",
                       "entry_pos", F.to_json("_resource").alias("resource_json"))


def resource_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Envelope of every landed entry that has a resource."""
    pages = bundles.successful_pages(read_landing(spark, root))
    flat = bundles.flatten_bundle(pages).filter(F.col("_resource").isNotNull())
    env = bundles.resource_envelope(flat)
    return env.select("resource_type", "resource_id", "declared_type", "fhir_last_updated", "record_hash",
                      "extraction_timestamp", "api_url_or_params", "source_file")


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Site, type, day and page recovered from each landing path and checked against the row."""
    return land.source_file_lineage(read_landing(spark, root))


def duplicate_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Pages landed more than once, with copy count and first and last save."""
    return land.duplicate_landing_report(read_landing(spark, root))


def slice_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch of a slice, whether its pages run from 1 without gaps to a last page."""
    return land.slice_completeness(read_landing(spark, root))


def page_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    """Per slice fetch, how far the next links reach from page 1; cycles and dangling links."""
    return land.page_chain_walk(read_landing(spark, root))


def read_raw_window(spark: SparkSession, root: str, types=RAW_WINDOW_TYPES, start=RAW_WINDOW_START,
                    end=RAW_WINDOW_END) -> DataFrame:
    """Successful pages of the chosen types and days, untransformed."""
    return land.read_raw_window(read_landing(spark, root), types, start, end)


def landing_row_validation(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Landing rows that break the landing contract, with the rules they break.  With ``fail``, any such
    row raises an error."""
    invalid = land.landing_row_validation(read_landing(spark, root))
    if fail and (count := invalid.count()):
        raise CheckFailed(f"{count} landed row(s) break the landing contract")
    return invalid


def quarantine_bad_entries(spark: SparkSession, root: str) -> DataFrame:
    """Unloadable pages and entries, each with a reason."""
    return land.quarantine_bad_entries(read_landing(spark, root))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    return bundles.landed_records(read_landing(spark, root))


def record_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON and content hash of every distinct landed record, with its landing count."""
    return rec.record_hashes(landed_records(spark, root))


def dedupe_versions(spark: SparkSession, root: str) -> DataFrame:
    """One surviving landed row per record and content, with its lineage."""
    return rec.dedupe_versions(landed_records(spark, root))


def latest_landed_per_key(spark: SparkSession, root: str) -> DataFrame:
    """For every landed key, its most recently extracted content."""
    return rec.latest_landed_per_key(landed_records(spark, root))


INCREMENTAL_START = "2024-02-10"
INCREMENTAL_END = "2024-02-16"


def incremental_window(spark: SparkSession, root: str, start=INCREMENTAL_START, end=INCREMENTAL_END) -> DataFrame:
    """Distinct landed contents last updated within a window of days, with their day."""
    return rec.incremental_window(landed_records(spark, root), start, end).select(
        "resource_type", "resource_id", "record_hash", "source_time", "batch_date")


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each record's content history on source time, rebuilt from all landed pages."""
    return rec.version_history(landed_records(spark, root))


def late_version_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed records that arrived after a newer version had already been seen."""
    return rec.late_version_report(landed_records(spark, root), current_versions(read_history(spark, root)))


def refetch_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per type and requested day, how much of what was fetched was new content.  Copies of a
    page that differ only in save time count once; they are merged on small columns plus the
    body hash after the entries are read, so bodies never cross a shuffle."""
    page_key = [c for c in audit.IDENTITY if c != "save_timestamp"] + ["_body_hash"]
    pages = bundles.parse_pages(bundles.successful_pages(audit.with_body_hash(read_landing(spark, root))))
    recs = bundles.resource_envelope(bundles.flatten_parsed(pages.filter(F.col("_doc").isNotNull()), page_key))
    distinct = recs.select(*page_key, "entry_pos", "resource_id", "record_hash").distinct()
    return rec.refetch_overlap(distinct)


def approx_distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patient references per type and requested day."""
    return rec.approx_distinct_subjects(landed_records(spark, root))


def approx_top_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Patient references holding at least 1% of all landed records."""
    return rec.heavy_subjects(landed_records(spark, root), 0.01)


def history_correction(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with all landed records in their true places by source time."""
    return rec.corrected_history(read_history(spark, root), landed_records(spark, root))


def catch_up_requests(spark: SparkSession, root: str) -> DataFrame:
    """The fewest requests that fetch every requested day still missing from a server."""
    servers = read_table(spark, root, "server_responses").select("base_url")
    return grid.catch_up_requests(grid.extraction_grid(read_job_runs(spark, root)), read_landing(spark, root), servers)


def search_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per requested type, declared entry type and search mode ('match', 'include',
    'outcome'): how many entries the successful pages held.  Shows included records and
    server messages that ride along in a type's pages."""
    pages = bundles.successful_pages(read_landing(spark, root))
    parsed = bundles.parse_pages(pages).select(
        "resource_type", F.explode("_entries").alias("_e"))
    mix = parsed.select(
        "resource_type",
        F.try_variant_get("_e", "$.resource.resourceType", "string").alias("declared_type"),
        F.try_variant_get("_e", "$.search.mode", "string").alias("search_mode"))
    return mix.groupBy("resource_type", "declared_type", "search_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"))


def record_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per type and requested day, how long after their last update landed records were fetched."""
    return rec.record_freshness(landed_records(spark, root))


def extraction_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each requested run expanded into its (type, day) slices."""
    return grid.extraction_grid(read_job_runs(spark, root)).drop("started_at")


def unknown_type_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run requests naming types that are not exactly a known type, with the rejected items,
    so a mistyped manual request is reported rather than silently fetching nothing."""
    return grid.unknown_type_requests(read_job_runs(spark, root))


def request_plan(spark: SparkSession, root: str, base_url: str = REQUEST_BASE_URL) -> DataFrame:
    """First request URL and first landing path of every slice of every run."""
    return grid.request_plan(grid.extraction_grid(read_job_runs(spark, root)), base_url)


def pending_slices(spark: SparkSession, root: str) -> DataFrame:
    """For each run, the slices with no successful fetch made after the slice's day ended."""
    return grid.pending_slices(grid.extraction_grid(read_job_runs(spark, root)), read_landing(spark, root))


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same results over the table folder, used as independent checks.

FAILED_CALLS_SQL = """
SELECT resource_type, batch_date, page_number, extraction_timestamp,
       substr(error_message, 1, 1000) AS error_message
FROM (SELECT DISTINCT * FROM landing_pages WHERE status = 'FAILED')
"""

LATEST_SUCCESSFUL_CALL_SQL = """
WITH ok AS (SELECT resource_type, extraction_timestamp, api_url_or_params FROM landing_pages
            WHERE status = 'SUCCESS'),
newest AS (SELECT resource_type, max(extraction_timestamp) AS ts FROM ok GROUP BY resource_type)
SELECT n.resource_type,
       (SELECT max(o.api_url_or_params) FROM ok o
        WHERE o.resource_type = n.resource_type AND o.extraction_timestamp IS NOT DISTINCT FROM n.ts)
           AS api_url_or_params,
       n.ts AS extraction_timestamp,
       strftime(n.ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS extraction_iso
FROM newest n
"""
