"""Search-page operators: parse landed pages, flatten their entries, and derive records.

A landed page is one search result (a JSON ``Bundle``) stored as text.  Each page is parsed
once into a variant; entries, resource fields, the canonical JSON and its hash are all read
from that variant inside one projection, so the work stays in whole-stage code generation
and runs where the page was read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import STATUS_SUCCESS
from strata.functions import (canonical_json, content_hash, is_json_object, json_array,
                              json_field, json_sub, parse_json_text, source_time, too_large)

PAGE_LINEAGE = ["resource_type", "batch_date", "page_number", "extraction_timestamp",
                "api_url_or_params", "source_file"]


def successful_pages(landing: DataFrame) -> DataFrame:
    """Landing rows of successful calls (status exactly SUCCESS)."""
    return landing.filter(F.col("status") == STATUS_SUCCESS)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``_doc``, the parsed body as a variant (null for a body that is not valid JSON), and
    ``_entries``, its top-level ``entry`` array (null when absent).

    A page too large for one variant is split where it is read: its entries are scanned as texts and
    parsed one by one, and ``_doc`` holds its links only."""
    whole = F.from_json("body", "entry array<string>, link array<string>, _corrupt_record string")
    readable = whole["_corrupt_record"].isNull() & F.right("body", F.lit(100)).rlike(r"\}\s*$")
    links = F.concat(F.lit('{"link":['), F.array_join(F.coalesce(whole["link"], F.array().cast("array<string>")), ","), F.lit("]}"))
    large = too_large("body")
    parsed = pages.withColumn("_doc", F.when(large, F.when(readable, F.try_parse_json(links))).otherwise(parse_json_text("body")))
    return parsed.withColumn("_entries", F.when(large, F.when(readable, F.transform(whole["entry"], F.try_parse_json)))
                             .otherwise(json_array("_doc", "$.entry")))


def entry_count():
    """Length of a parsed page's top-level ``entry`` array; 0 when absent, empty or not parseable."""
    return F.coalesce(F.array_size("_entries"), F.lit(0)).cast("int")


def next_link(doc="_doc"):
    """URL of the first ``link`` whose relation is exactly 'next'; null on the last page."""
    links = F.try_variant_get(F.col(doc) if isinstance(doc, str) else doc, "$.link",
                              "array<struct<relation:string,url:string>>")
    return F.get(F.filter(links, lambda x: x["relation"] == "next"), 0)["url"]


def has_next_link(doc="_doc"):
    """Whether a page has a ``link`` with the relation 'next', with or without a URL."""
    relations = F.try_variant_get(F.col(doc) if isinstance(doc, str) else doc, "$.link", "array<struct<relation:string>>")
    return F.coalesce(F.exists(relations, lambda x: F.coalesce(x["relation"] == "next", F.lit(False))), F.lit(False))


def page_stats(pages: DataFrame) -> DataFrame:
    """Per page: whether the body is a JSON object, its entry count and its next link."""
    parsed = parse_pages(pages)
    ok = is_json_object("_doc", "body")
    return parsed.select(
        *[c for c in pages.columns if c != "body"],
        ok.alias("parse_ok"),
        F.when(ok, entry_count()).otherwise(F.lit(0)).alias("entry_count"),
        F.when(ok, next_link()).alias("next_url"),
    )


def flatten_bundle(pages: DataFrame, keep=PAGE_LINEAGE) -> DataFrame:
    """One row per entry of each page, ``entry_pos`` from 0 and the entry's resource as a
    variant ``_resource``.  A page with no entries (absent, empty or unparseable) gives one
    row with null position and resource, so no page disappears from the output."""
    return flatten_parsed(parse_pages(pages), keep)


def flatten_parsed(parsed: DataFrame, keep=PAGE_LINEAGE) -> DataFrame:
    """The same for pages that :func:`parse_pages` has parsed."""
    exploded = parsed.select(*keep, F.posexplode_outer("_entries").alias("entry_pos", "_entry"))
    return exploded.select(*keep, "entry_pos", present(json_sub("_entry", "$.resource")).alias("_resource"))


def present(variant):
    """A variant holding JSON null becomes SQL null, so 'no value' has one representation."""
    return F.when(~F.is_variant_null(variant), variant)


def resource_envelope(entries: DataFrame) -> DataFrame:
    """Envelope columns of each flattened entry: id, declared type, last-updated text, the
    canonical JSON and its SHA-256."""
    others = [c for c in entries.columns if c != "_resource"]
    return entries.select(
        *others,
        json_field("_resource", "$.id").alias("resource_id"),
        json_field("_resource", "$.resourceType").alias("declared_type"),
        json_field("_resource", "$.meta.lastUpdated").alias("fhir_last_updated"),
        canonical_json("_resource").alias("resource_json"),
        "_resource",
    ).withColumn("record_hash", content_hash("resource_json"))


def landed_records(landing: DataFrame, keep=PAGE_LINEAGE) -> DataFrame:
    """Every record in the successful pages: each entry resource with a non-null id (empty
    ids kept), keyed by the page's requested type and the id, with canonical JSON, content
    hash, source time (last-updated instant, else extraction time) and page lineage.

    Pages without entries are kept until the ids are known: to leave them out before, Spark
    would parse every page once more."""
    pages = parse_pages(successful_pages(landing))
    entries = pages.select(*keep, F.posexplode_outer("_entries").alias("entry_pos", "_entry"))
    resources = entries.select(*keep, "entry_pos", present(json_sub("_entry", "$.resource")).alias("_resource"))
    records = resource_envelope(resources.filter(json_field("_resource", "$.id").isNotNull()))
    return records.withColumn("source_time", source_time("fhir_last_updated", "extraction_timestamp"))
