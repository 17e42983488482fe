"""Run requests to slices: which (type, day) slices a run asks for, and how to request them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import LOOKBACK_DAYS, RESOURCE_TYPES, STATUS_SUCCESS
from strata.functions import landing_path, request_url, utc_date

_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _type_order():
    return F.create_map(*[x for i, t in enumerate(RESOURCE_TYPES, start=1) for x in (F.lit(t), F.lit(i))])


def _typed_day(text):
    t = F.trim(text)
    return F.when(t.rlike(_DAY), t.try_cast("date"))


def resolve_window(runs: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Per run request: the inclusive day range.  A blank end is the run's UTC day and a
    blank start is end - (lookback - 1); a date that does not read gives null bounds."""
    end_txt, start_txt = F.trim("end_date"), F.trim("start_date")
    end = F.when(F.coalesce(end_txt, F.lit("")) == "", utc_date("started_at")).otherwise(_typed_day(end_txt))
    start = F.when(F.coalesce(start_txt, F.lit("")) == "", F.date_sub(end, lookback - 1)).otherwise(
        _typed_day(start_txt))
    bad = ((F.coalesce(end_txt, F.lit("")) != "") & _typed_day(end_txt).isNull()) | (
        (F.coalesce(start_txt, F.lit("")) != "") & _typed_day(start_txt).isNull())
    return runs.withColumn("_start", F.when(~bad, start)).withColumn("_end", F.when(~bad, end))


def requested_types(col="resource_type"):
    """Comma-separated items, trimmed, kept only if exactly a known type, each once."""
    items = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(items, lambda x: x.isin(list(RESOURCE_TYPES))))


def extraction_grid(runs: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per run, kept type and day, with the type's position in the fixed order.
    A start after the end gives no days; an unreadable date gives no rows for that run."""
    win = resolve_window(runs, lookback)
    days = F.when(F.col("_start") <= F.col("_end"), F.sequence("_start", "_end")).otherwise(
        F.array().cast("array<date>"))
    exploded = (win.select("run_id", "started_at", F.explode(requested_types()).alias("resource_type"),
                           "_start", "_end", days.alias("_days"))
                .select("run_id", "started_at", "resource_type", F.explode("_days").alias("batch_date")))
    return exploded.select("run_id", "resource_type", _type_order()[F.col("resource_type")].cast("int")
                           .alias("type_order"), "batch_date", "started_at")


def unknown_type_requests(runs: DataFrame) -> DataFrame:
    """Runs naming types that are not exactly a known type (unknown or wrongly cased), with
    the rejected items, so a caller can report them instead of losing them silently."""
    items = F.filter(F.transform(F.split(F.coalesce(F.col("resource_type"), F.lit("")), ","), lambda x: F.trim(x)),
                     lambda x: x != "")
    rejected = F.filter(items, lambda x: ~x.isin(list(RESOURCE_TYPES)))
    return runs.select("run_id", "resource_type", rejected.alias("rejected_types")).filter(
        F.size("rejected_types") > 0)


def request_plan(grid: DataFrame, base_url: str, landing_root: str = "/landing") -> DataFrame:
    """First request URL and first landing file of every slice of the grid."""
    return grid.select("run_id", "resource_type", "batch_date",
                       request_url(base_url, F.col("resource_type"), F.col("batch_date")).alias("request_url"),
                       landing_path(landing_root, F.col("resource_type"), F.col("batch_date"), F.lit(1))
                       .alias("landing_path"))


def by_server(calls: DataFrame, url: str, servers: DataFrame) -> DataFrame:
    """The calls with the ``base_url`` of the server that their ``url`` starts with.

    A call looks its server up by every part of the URL that ends before a '/' or '?', so that the join
    is on equal values however many servers there are."""
    whole = F.col(url)
    ends = F.filter(F.sequence(F.lit(1), F.length(whole)), lambda i: F.substring(whole, i, F.lit(1)).isin("/", "?"))
    beginnings = F.array_distinct(F.transform(ends, lambda i: F.substring(whole, F.lit(1), i - 1)))
    return calls.withColumn("base_url", F.explode(beginnings)).join(servers.select("base_url").distinct(), "base_url")


def catch_up_requests(grid: DataFrame, landing: DataFrame, servers: DataFrame) -> DataFrame:
    """The fewest requests for what is still missing: per server (``base_url``) and type, days without a
    successful fetch after their end, neighbouring ones as one range."""
    calls = landing.filter((F.col("status") == STATUS_SUCCESS) & (F.col("extraction_timestamp") >= F.date_add("batch_date", 1).cast("timestamp")))
    called = by_server(calls.select("resource_type", "batch_date", "api_url_or_params").distinct(), "api_url_or_params", servers)
    types_and_days = grid.groupBy("resource_type").agg(F.collect_set("batch_date").alias("days"))  # as many as the calendar has
    slices = servers.select("base_url").distinct().withColumn("resource_type", F.explode(F.array(*[F.lit(t) for t in RESOURCE_TYPES]))).join(
        types_and_days, "resource_type").select("base_url", "resource_type", F.explode("days").alias("batch_date"))
    pending = slices.join(called, ["base_url", "resource_type", "batch_date"], "left_anti")
    in_order = Window.partitionBy("base_url", "resource_type").orderBy("batch_date")
    ranges = pending.withColumn("island", F.date_sub("batch_date", F.row_number().over(in_order))).groupBy("base_url", "resource_type", "island").agg(
        F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day"), F.count("*").alias("days"))
    return ranges.select("base_url", "resource_type", "first_day", "last_day", "days",
                         request_url(F.col("base_url"), "resource_type", "first_day", last_day="last_day").alias("request_url"))


def pending_slices(grid: DataFrame, landing: DataFrame) -> DataFrame:
    """Slices a run still had to fetch: no successful fetch made after the slice's day had
    ended and before the run started.  Landing rows are first reduced to the earliest such
    fetch per slice, so the join sees one small row per slice."""
    ok = landing.filter(F.col("status") == STATUS_SUCCESS).select("resource_type", "batch_date",
                                                                   "extraction_timestamp")
    after_day = ok.filter(F.col("extraction_timestamp") >= F.date_add("batch_date", 1).cast("timestamp"))
    first_after = after_day.groupBy("resource_type", "batch_date").agg(
        F.min("extraction_timestamp").alias("_first_after"))
    joined = grid.join(first_after, ["resource_type", "batch_date"], "left")
    pending = joined.filter(F.col("_first_after").isNull() | (F.col("_first_after") >= F.col("started_at")))
    return pending.select("run_id", "resource_type", "batch_date")
