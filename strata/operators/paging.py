"""Packing records into search pages, as a record server pages a search result.

Turns a table export (for example the current versions of the history) into landing pages:
records are ordered within their slice, numbered, cut into pages of ``page_size`` and each
page becomes a ``Bundle`` body with its entries and a ``next`` link on every page but the
last.  Positions come from ``position_within`` (a global sort, so a slice holding most of
the records is still spread over many tasks); a page gathers at most ``page_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import PAGE_SIZE
from strata.functions import landing_path, request_url
from strata.operators.ranking import position_within


def assign_pages(records: DataFrame, group_cols: list[str], order_cols: list[str],
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``position`` (from 0 within the group, in order) and ``page_number`` (from 1)."""
    placed = position_within(records, group_cols, order_cols)
    return placed.withColumn("page_number", (F.floor(F.col("position") / page_size) + 1).cast("int"))


def page_members(paged: DataFrame, group_cols: list[str], payload: list[str]) -> DataFrame:
    """One row per page with its record count and members (structs of ``payload``) in order."""
    members = F.sort_array(F.collect_list(F.struct("position", *payload)))
    return paged.groupBy(*group_cols, "page_number").agg(
        F.count(F.lit(1)).cast("int").alias("record_count"), members.alias("members"))


def pack_bundles(records: DataFrame, base_url: str, landing_root: str = "/landing",
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """Landing rows built from records (``resource_type``, ``resource_id``, ``resource_json``,
    ``source_time``), one search page per row: slices are (type, UTC day of source time),
    ordered by source time then id.  The first page's URL is the slice's search request and
    later pages add ``&page=n``; bodies are built from the canonical record texts."""
    keyed = records.withColumn("batch_date", F.to_date("source_time"))
    groups = ["resource_type", "batch_date"]
    paged = assign_pages(keyed, groups, ["source_time", "resource_id"], page_size)
    pages = page_members(paged, groups, ["resource_json"])
    last = pages.groupBy(*groups).agg(F.max("page_number").alias("_last"))
    pages = pages.join(last, groups, "inner")
    first_url = request_url(base_url, F.col("resource_type"), F.col("batch_date"), page_size)

    def url_of(n):
        return F.when(n == 1, first_url).otherwise(F.concat(first_url, F.lit("&page="), n.cast("string")))

    this_url = url_of(F.col("page_number"))
    next_url = url_of(F.col("page_number") + 1)
    self_link = F.concat(F.lit('{"relation":"self",'), F.substr(F.to_json(F.struct(this_url.alias("url"))), F.lit(2)))
    next_link = F.concat(F.lit(',{"relation":"next",'), F.substr(F.to_json(F.struct(next_url.alias("url"))), F.lit(2)))
    link_json = F.concat(F.lit("["), self_link,
                         F.when(F.col("page_number") < F.col("_last"), next_link).otherwise(F.lit("")), F.lit("]"))
    entries = F.array_join(F.transform("members", lambda m: F.concat(F.lit('{"resource":'), m["resource_json"],
                                                                      F.lit("}"))), ",")
    body = F.concat(F.lit('{"resourceType":"Bundle","type":"searchset","link":'), link_json,
                    F.lit(',"entry":['), entries, F.lit("]}"))
    return pages.select(
        "resource_type", "batch_date", "page_number", this_url.alias("api_url_or_params"),
        F.lit(None).cast("timestamp").alias("extraction_timestamp"),
        F.lit(None).cast("timestamp").alias("save_timestamp"),
        F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error_message"),
        body.alias("body"),
        landing_path(landing_root, F.col("resource_type"), F.col("batch_date"), F.col("page_number"))
        .alias("source_file"))
