"""Operators over the landing rows themselves: windows, lineage, copies and completeness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import RESOURCE_TYPES, STATUS_FAILED, STATUS_SUCCESS
from strata.functions import content_hash, is_json_object, landing_path_parts, utc_date
from strata.operators.audit import IDENTITY
from strata.operators.bundles import entry_count, has_next_link, next_link, parse_pages


def _date(value):
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def read_raw_window(landing: DataFrame, types, start, end) -> DataFrame:
    """Successful pages of the chosen types and days (both ends inclusive), untransformed.
    The type and day filters reach the scan, and prune partitions of a partitioned store."""
    s, e = _date(start), _date(end)
    return landing.filter(
        (F.col("status") == STATUS_SUCCESS) & F.col("body").isNotNull()
        & F.col("resource_type").isin(list(types))
        & (F.col("batch_date") >= F.lit(s)) & (F.col("batch_date") <= F.lit(e))
    ).select("resource_type", "batch_date", "page_number", "extraction_timestamp", "source_file", "body")


def source_file_lineage(landing: DataFrame) -> DataFrame:
    """Site, type, day and page parsed from each landing path, checked against the row."""
    keys = ["source_file", "resource_type", "batch_date", "page_number"]
    rows = landing.filter(F.col("source_file").isNotNull()).select(*keys).distinct()
    parts = landing_path_parts("source_file")
    out = rows.select(*keys, *[v.alias(k) for k, v in parts.items()])
    consistent = F.coalesce((F.col("path_type") == F.col("resource_type"))
                            & (F.col("path_date") == F.col("batch_date"))
                            & (F.col("path_page") == F.col("page_number")), F.lit(False))
    return out.withColumn("consistent", consistent)


def page_fetch_stats(landing: DataFrame) -> DataFrame:
    """Per page fetch (URL and extraction time): whether the body is a JSON object, its
    entry count and its next link.  Stats are computed where the page is read; only they
    are shuffled to merge copies of the same fetch."""
    ok_pages = landing.filter(F.col("status") == STATUS_SUCCESS)
    parsed = parse_pages(ok_pages)
    ok = is_json_object("_doc", "body")
    stats = parsed.select(
        "api_url_or_params", "extraction_timestamp", "resource_type", "batch_date", "page_number",
        ok.alias("parse_ok"),
        F.when(ok, entry_count()).otherwise(F.lit(0)).alias("entry_count"),
        F.when(ok, next_link()).alias("next_url"))
    merged = stats.groupBy("api_url_or_params", "extraction_timestamp").agg(
        F.max(F.struct("resource_type", "batch_date", "page_number", "parse_ok", "entry_count", "next_url")).alias("s"))
    return merged.select("api_url_or_params", "extraction_timestamp", "s.*")


def duplicate_landing_report(landing: DataFrame) -> DataFrame:
    """Successful pages landed more than once (equal in every column but the save time, body
    compared byte for byte), with the copy count, first and last save, and whether the last
    copy came a day or more after the first."""
    ok = landing.filter(F.col("status") == STATUS_SUCCESS).withColumn("_body_hash", content_hash("body"))
    keys = [c for c in IDENTITY if c != "save_timestamp"] + ["_body_hash"]
    groups = ok.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                                   F.min("save_timestamp").alias("first_save"),
                                   F.max("save_timestamp").alias("last_save"))
    return groups.filter(F.col("copies") > 1).select(
        "source_file", "extraction_timestamp", "resource_type", "batch_date", "page_number", "copies",
        "first_save", "last_save",
        (F.col("last_save") >= F.col("first_save") + F.expr("INTERVAL 1 DAY")).alias("late"))


def _fetches(landing: DataFrame) -> DataFrame:
    """Successful rows with a landing path, tagged with their fetch: (site, type, requested
    day, UTC day of extraction)."""
    parts = landing_path_parts("source_file")
    ok = landing.filter((F.col("status") == STATUS_SUCCESS) & parts["path_site"].isNotNull())
    return ok.withColumn("site", parts["path_site"]).withColumn("fetch_date", utc_date("extraction_timestamp"))


FETCH_KEY = ["site", "resource_type", "batch_date", "fetch_date"]


def slice_completeness(landing: DataFrame) -> DataFrame:
    """Per fetch of a slice: distinct pages, highest page, gaps, entries over distinct pages,
    and whether it is complete (page 1 present, no gaps, and every copy of the last page
    parses and has no next link)."""
    rows = parse_pages(_fetches(landing))
    ok = is_json_object("_doc", "body")
    per_row = rows.select(*FETCH_KEY, "page_number",
                          F.when(ok, entry_count()).otherwise(F.lit(0)).alias("_n"),
                          (ok & ~has_next_link()).alias("_final"))
    per_page = per_row.groupBy(*FETCH_KEY, "page_number").agg(
        F.max("_n").alias("_n"), F.bool_and("_final").alias("_final"))
    per_fetch = per_page.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.max("page_number").alias("max_page"),
        F.sum("_n").cast("bigint").alias("entries"),
        F.bool_or(F.col("page_number") == 1).alias("_has_first"),
        F.max_by("_final", "page_number").alias("_last_final"))
    gaps = (F.col("max_page") - F.col("pages")).cast("bigint")
    return per_fetch.select(*FETCH_KEY, "pages", "max_page", gaps.alias("gaps"), "entries",
                            (F.col("_has_first") & (gaps == 0) & F.col("_last_final")).alias("complete"))


def landing_row_validation(landing: DataFrame) -> DataFrame:
    """Distinct landing rows that break a rule of the landing contract, with the rules broken
    in a fixed order.  The rules read only small columns, so bodies are compared by hash."""
    rows = landing.withColumn("_body_null", F.col("body").isNull()).withColumn("_body_hash", content_hash("body"))
    distinct = rows.select(*IDENTITY, "_body_hash", "_body_null").distinct()
    s = F.col("status")
    rules = [
        ("unknown_type", ~F.coalesce(F.col("resource_type").isin(list(RESOURCE_TYPES)), F.lit(False))),
        ("bad_status", ~F.coalesce(s.isin(STATUS_SUCCESS, STATUS_FAILED), F.lit(False))),
        ("success_incomplete", (s == STATUS_SUCCESS) & (F.col("_body_null") | F.col("api_url_or_params").isNull()
                                                       | F.col("save_timestamp").isNull()
                                                       | F.col("source_file").isNull())),
        ("failed_with_page", (s == STATUS_FAILED) & (~F.col("_body_null") | F.col("save_timestamp").isNotNull())),
        ("save_before_extraction", F.col("save_timestamp") < F.col("extraction_timestamp")),
        ("bad_page_number", F.col("page_number") < 1),
        ("long_error", F.length("error_message") > 1000),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    out = distinct.select("resource_type", "batch_date", "page_number", "extraction_timestamp", "status",
                          reasons.alias("reasons"))
    return out.filter(F.size("reasons") > 0)


def quarantine_bad_entries(landing: DataFrame) -> DataFrame:
    """Successful pages and entries that cannot be loaded, each with a reason: an unparseable
    page (one row, null position), or an entry whose resource is missing or has no id
    (missing_id), or whose declared type differs from the requested one (type_mismatch).

    Entries are read where the page is; copies of a page (equal but for the save time) are
    merged afterwards on small columns plus the body hash, so no body is shuffled."""
    keys = [c for c in IDENTITY if c != "save_timestamp"] + ["_body_hash"]
    parsed = parse_pages(landing.filter(F.col("status") == STATUS_SUCCESS).withColumn("_body_hash", content_hash("body")))
    flat = parsed.select(*keys, is_json_object("_doc", "body").alias("_ok"), F.posexplode_outer("_entries").alias("entry_pos", "_e"))
    res = F.try_variant_get("_e", "$.resource", "variant")
    reasons = F.filter(F.array(
        F.when(~F.col("_ok"), F.lit("unparseable_page")),
        F.when(F.col("_ok") & F.col("entry_pos").isNotNull() & F.try_variant_get(res, "$.id", "string").isNull(),
               F.lit("missing_id")),
        F.when(F.col("_ok") & F.col("entry_pos").isNotNull()
               & ~F.try_variant_get(res, "$.resourceType", "string").eqNullSafe(F.col("resource_type")),
               F.lit("type_mismatch"))), lambda x: x.isNotNull())
    flagged = flat.select(*keys, F.when(F.col("_ok"), F.col("entry_pos")).alias("entry_pos"),
                          F.explode(reasons).alias("reason")).distinct()
    return flagged.select("resource_type", "batch_date", "page_number", "extraction_timestamp", "source_file",
                          "entry_pos", "reason")


def page_chain_walk(landing: DataFrame) -> DataFrame:
    """Per fetch of a slice with a page 1: follow first 'next' links from page 1, counting
    pages reached and not reached, and flag walks that end in a cycle or at a link naming
    no landed page.  Copies of a page (equal but for the save time) are one page."""
    from strata.operators.chains import walk_chains
    rows = parse_pages(_fetches(landing).withColumn("_body_hash", content_hash("body")))
    ok = is_json_object("_doc", "body")
    rows = rows.select(*FETCH_KEY, "page_number", "extraction_timestamp", "api_url_or_params", "_body_hash",
                       ok.alias("_ok"), F.when(ok, next_link("_doc")).alias("_next"))
    keys = [*FETCH_KEY, "api_url_or_params", "page_number", "extraction_timestamp", "_body_hash"]
    pages = rows.groupBy(*keys).agg(F.first("_ok").alias("_ok"), F.first("_next").alias("_next"))
    totals = pages.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("_pages"))
    nid = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys[:-1]],
                      F.col("_body_hash"))
    pages = pages.withColumn("nid", nid)
    # A link leads to the first page (by page number, time, body) carrying that URL.
    targets = pages.filter(F.col("api_url_or_params").isNotNull()).groupBy(*FETCH_KEY, "api_url_or_params").agg(
        F.min(F.struct("page_number", "extraction_timestamp", "_body_hash", "nid")).alias("_t")).select(
        *FETCH_KEY, F.col("api_url_or_params").alias("_next"), F.col("_t.nid").alias("_target"))
    linked = pages.join(targets, [*FETCH_KEY, "_next"], "left")
    first = pages.filter(F.col("page_number") == 1).groupBy(*FETCH_KEY).agg(
        F.min(F.struct("extraction_timestamp", "api_url_or_params", "_body_hash", "nid")).alias("_s"))
    linked = linked.join(first, FETCH_KEY, "left")
    graph = linked.select(
        *FETCH_KEY, "nid",
        F.when(F.col("_ok"), F.col("_target")).alias("succ"),
        (F.col("_ok") & F.col("_next").isNotNull() & F.col("_target").isNull()).alias("dangling"),
        F.coalesce(F.col("_s.nid") == F.col("nid"), F.lit(False)).alias("is_start"))
    walks = walk_chains(graph, FETCH_KEY)
    out = walks.join(totals, FETCH_KEY, "inner")
    return out.select(*FETCH_KEY, F.col("reached").cast("bigint").alias("reached"),
                      (F.col("_pages") - F.col("reached")).cast("bigint").alias("unreached"), "cycle", "dangling")
