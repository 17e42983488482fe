"""Audit-log operators: one row per landed page or failed slice, and reports over them.

Landing rows carry the full page body.  Where a job must treat exact repeats as one row, the
body takes part in the comparison through its SHA-256, so only small columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import STATUS_FAILED, STATUS_SUCCESS
from strata.functions import call_url, content_hash, iso_timestamp, truncate_error
from strata.operators.bundles import entry_count, parse_pages

IDENTITY = ["resource_type", "batch_date", "page_number", "api_url_or_params", "extraction_timestamp",
            "save_timestamp", "status", "error_message", "source_file"]
AUDIT_COLUMNS = ["resource_type", "batch_date", "page_number", "api_url_or_params", "extraction_timestamp",
                 "save_timestamp", "record_count", "status", "error_message"]


def with_body_hash(landing: DataFrame) -> DataFrame:
    """Add ``_body_hash`` so rows can be compared byte for byte without shuffling bodies."""
    return landing.withColumn("_body_hash", content_hash("body"))


def distinct_landing(landing: DataFrame, ignore=(), carry=()) -> DataFrame:
    """Landing rows with exact repeats collapsed, comparing every column except ``ignore``.

    ``carry`` lists columns computed from the body (or ignored columns) to keep; they are
    aggregated map-side, so the shuffle moves only the identity columns and the body hash."""
    keys = [c for c in IDENTITY if c not in ignore] + ["_body_hash"]
    hashed = with_body_hash(landing)
    aggs = [F.first(c).alias(c) for c in carry] or [F.count(F.lit(1)).alias("_copies")]
    return hashed.groupBy(*keys).agg(*aggs)


def audit_log(landing: DataFrame) -> DataFrame:
    """Nine-column audit log: one row per distinct landing row, with the entry count and the
    error text cut to 1,000 characters."""
    counted = parse_pages(landing).withColumn("record_count", F.when(F.col("status") == STATUS_SUCCESS, entry_count()).otherwise(F.lit(0)))
    distinct = distinct_landing(counted, carry=("record_count",))
    return distinct.select(
        "resource_type", "batch_date", "page_number", "api_url_or_params", "extraction_timestamp",
        "save_timestamp", "record_count", "status",
        F.when(F.col("status") != STATUS_SUCCESS, truncate_error("error_message")).alias("error_message"))


def failed_calls(landing: DataFrame, resource_type: str | None = None) -> DataFrame:
    """Distinct failed slices (status exactly FAILED), optionally of one type."""
    failed = landing.filter(F.col("status") == STATUS_FAILED)
    if resource_type is not None:
        failed = failed.filter(F.col("resource_type") == resource_type)
    distinct = distinct_landing(failed)
    return distinct.select("resource_type", "batch_date", "page_number", "extraction_timestamp",
                           truncate_error("error_message").alias("error_message"))


def recent_audit(landing: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent saves; rows without a save time sort last.  Planned as a bounded
    top-k per partition and a final merge of at most n rows per partition."""
    order = [F.col("save_timestamp").desc_nulls_last(), F.col("resource_type").asc(), F.col("batch_date").asc(),
             F.col("page_number").asc(), F.col("extraction_timestamp").desc(), F.col("source_file").asc()]
    cols = ["resource_type", "batch_date", "page_number", "extraction_timestamp", "save_timestamp", "status",
            "source_file"]
    top = landing.select(*cols).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols[:-1])


def latest_successful_call(landing: DataFrame) -> DataFrame:
    """Per type, the newest successful call compared as a time, with its URL (the greatest
    URL among calls at that time) and the time rendered in ISO-8601 UTC."""
    ok = landing.filter(F.col("status") == STATUS_SUCCESS)
    best = ok.groupBy("resource_type").agg(F.max(F.struct("extraction_timestamp", "api_url_or_params")).alias("b"))
    return best.select("resource_type", F.col("b.api_url_or_params").alias("api_url_or_params"),
                       F.col("b.extraction_timestamp").alias("extraction_timestamp"),
                       iso_timestamp("b.extraction_timestamp").alias("extraction_iso"))


def call_urls(landing: DataFrame) -> DataFrame:
    """The URL each call addressed, from the URL column or, for a failure, its error text."""
    keys = ["resource_type", "batch_date", "page_number", "extraction_timestamp", "api_url_or_params",
            "error_message"]
    return landing.select(*keys).distinct().withColumn("call_url", call_url("api_url_or_params", "error_message"))


def ingestion_summary(landing: DataFrame, runs: DataFrame) -> DataFrame:
    """Per scheduled run: pages landed, types, days and failed slices, and whether it failed.

    A landing row belongs to the latest scheduled run started at or before its extraction
    (see ``assign_to_runs``).  Copies of a row that differ only in save time count once; they
    are merged on small columns and the body hash before the rows are assigned."""
    distinct = distinct_landing(landing, ignore=("save_timestamp",))
    assigned = assign_to_runs(distinct, runs)
    return assigned.groupBy("run_id").agg(
        F.count_if(F.col("status") == STATUS_SUCCESS).cast("bigint").alias("pages"),
        F.countDistinct("resource_type").cast("bigint").alias("types"),
        F.countDistinct("batch_date").cast("bigint").alias("days"),
        F.count_if(F.col("status") == STATUS_FAILED).cast("bigint").alias("failed_slices"),
    ).withColumn("run_failed", F.col("failed_slices") > 0)


def scheduled_run_intervals(runs: DataFrame) -> DataFrame:
    """Scheduled runs with the start of the next scheduled run (null for the last).  The run
    table holds one row per requested run - a calendar, not data - so ordering it in one
    task is cheap."""
    sched = runs.filter(F.col("run_kind") == "schedule").select("run_id", "started_at")
    w = Window.orderBy("started_at", "run_id")
    return sched.withColumn("_next_start", F.lead("started_at").over(w))


def assign_to_runs(rows: DataFrame, runs: DataFrame, ts: str = "extraction_timestamp") -> DataFrame:
    """Attach to each row the latest scheduled run started at or before ``ts``; rows before
    every run are dropped.

    The run table holds one row per scheduled run, so its size follows the calendar, not the
    data; the planner broadcasts it when its measured size allows.  Each run interval is expanded to the UTC days it
    touches, which turns the range lookup into an equi-join on the row's day followed by an
    interval check against the one or two runs of that day.  Rows after the last run's day
    belong to the last run; the rows are read once either way."""
    intervals = scheduled_run_intervals(runs)
    days = intervals.withColumn("_day", F.explode(F.sequence(
        F.to_date("started_at"), F.coalesce(F.to_date("_next_start"), F.to_date("started_at")))))
    last_start = intervals.select(F.max("started_at")).scalar()
    last_run = intervals.select(F.max_by("run_id", "started_at")).scalar()
    keyed = rows.withColumn("_day", F.to_date(ts))
    run_cols = days.select("run_id", F.col("started_at").alias("run_started_at"), "_next_start", "_day")
    # One pass over the rows: a row matches the runs of its day; a row of a later day than
    # any run's matches none and belongs to the last run.
    matched = keyed.join(run_cols, "_day", "left")
    in_run = (F.col(ts) >= F.col("run_started_at")) & (
        F.col("_next_start").isNull() | (F.col(ts) < F.col("_next_start")))
    after_last = F.col("run_id").isNull() & (F.col("_day") > F.to_date(last_start))
    cols = list(rows.columns)
    return matched.filter(in_run | after_last).select(
        *cols, F.coalesce("run_id", last_run).alias("run_id"),
        F.coalesce("run_started_at", last_start).alias("run_started_at"))
