"""Search pages from recorded server answers, in place of live requests.

A recording has one row per answer: ``request_url``, ``base_url`` (the server), ``attempt``,
``http_status`` (null: no answer in time) and ``body``.  The rules are those of live extraction:
failed attempts are repeated, and a slice comes whole or as one failure row.  All slices advance
together, by joins on small columns; bodies are joined once, to the pages of whole slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import MAX_ATTEMPTS, RESOURCE_TYPES, STATUS_FAILED, STATUS_SUCCESS
from strata.functions import is_json_object, landing_path, parse_json_text, request_url, truncate_error
from strata.operators.bundles import next_link
from strata.session import stored
from strata.sources.tables import LANDING_SCHEMA

SLICE = ["base_url", "resource_type", "batch_date"]


def settled_answers(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per URL the ``attempt``, ``next_url`` and ``body`` of its first good answer (the greatest body, if that
    attempt has several), null if there is none within ``max_attempts`` or before the server refused the
    request, and how it ``ended``."""
    status = F.coalesce("http_status", F.lit(0))
    tries = responses.filter(F.col("attempt") <= max_attempts).withColumn("_doc", parse_json_text("body")).select(
        "request_url", "attempt", "http_status", "body", next_link().alias("next_url"),
        (status.between(200, 299) & is_json_object("_doc", "body")).alias("good"),
        (status.between(400, 499) & ~status.isin(408, 429)).alias("refused"))
    per_url = tries.groupBy("request_url").agg(
        F.max(F.when(F.col("good"), F.struct((-F.col("attempt")).alias("order"), "body", "next_url"))).alias("answer"),
        F.min(F.when(F.col("refused"), F.col("attempt"))).alias("refused_at"),
        F.max(F.struct("attempt", "http_status")).alias("last"))
    attempt = -F.col("answer.order")
    in_time = F.col("refused_at").isNull() | (attempt <= F.col("refused_at"))
    ended = F.concat(F.lit("failed after "), F.coalesce("refused_at", "last.attempt").cast("string"), F.lit(" attempts, last status "),
                     F.coalesce(F.col("last.http_status").cast("string"), F.lit("none")))
    return per_url.select("request_url", F.when(in_time, attempt).alias("attempt"), F.when(in_time, F.col("answer.next_url")).alias("next_url"),
                          F.when(in_time, F.col("answer.body")).alias("body"), ended.alias("ended"))


def follow_links(starts: DataFrame, links: DataFrame, by: list[str]) -> DataFrame:
    """Every URL reached from each start (``by``, url), with its ``page_number`` from 1.

    ``links`` (url, next_url) has one row per URL.  Each pass doubles the distance covered, so a
    slice of n pages takes about log2(n) passes.  A URL counts where it is first reached; a pass
    that reaches none anew is the last, so links in a circle end too."""
    pages, distance, before = stored(starts.withColumn("page_number", F.lit(1)), "reached-pages"), 1, 0
    while (reached := pages.count()) > before:
        if distance > 1:
            onward = links.select(F.col("url").alias("next_url"), F.col("next_url").alias("_far"))
            links = stored(links.join(onward, "next_url").select("url", F.col("_far").alias("next_url")), "page-links")
        further = pages.join(links, "url").select(*by, F.col("next_url").alias("url"),
                                                  (F.col("page_number") + distance).alias("page_number"))
        pages = stored(pages.unionByName(further).groupBy(*by, "url").agg(F.min("page_number").alias("page_number")),
                       "reached-pages")
        distance, before = 2 * distance, reached
    return pages


def requested_slices(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """The (type, day) slices of ``grid`` for every recorded server."""
    first, last = grid.agg(F.min("batch_date"), F.max("batch_date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = responses.select("base_url").distinct().withColumn("batch_date", F.explode(days)).withColumn(
        "resource_type", F.explode(F.array(*[F.lit(t) for t in RESOURCE_TYPES])))
    wanted = calendar.join(grid, ["resource_type", "batch_date"], "left_semi")
    return wanted.select(*SLICE)


def recorded_extract(grid: DataFrame, responses: DataFrame, as_of, landing_root: str = "/landing") -> DataFrame:
    """``base_url`` and landing rows of every slice of ``grid`` on every recorded server, as called at ``as_of``."""
    return extract_slices(requested_slices(grid, responses), responses, as_of, landing_root)


def extract_slices(wanted: DataFrame, responses: DataFrame, as_of, landing_root: str = "/landing") -> DataFrame:
    """``base_url`` and landing rows of the wanted slices (server, type and day), as called at ``as_of``: all
    pages of a slice, or one failure row for the page that failed, that nobody recorded, or whose link leads back."""
    starts = wanted.select(*SLICE, request_url(F.rtrim("base_url", F.lit("/")), "resource_type", "batch_date").alias("url"))
    settled = stored(settled_answers(responses), "settled-answers").withColumnRenamed("request_url", "url")
    links = settled.filter("next_url IS NOT NULL").select("url", "next_url")
    reached = follow_links(starts, links, SLICE)
    slices = stored(reached.join(settled.drop("body"), "url", "left").groupBy(*SLICE).agg(
        F.bool_or(F.col("attempt").isNotNull() & F.col("next_url").isNull()).alias("whole"),
        F.min(F.when(F.col("attempt").isNull(), F.struct("page_number", "url", "ended"))).alias("bad"),
        F.max(F.struct("page_number", "next_url")).alias("last")), "slices")

    at = F.lit(as_of).cast("timestamp")
    reason = F.when(F.col("bad").isNotNull(), F.concat(F.lit("GET "), F.col("bad.url"), F.lit(" "), F.coalesce("bad.ended", F.lit("was never answered"))))
    failed = slices.filter(~F.col("whole")).select(
        "base_url", "resource_type", "batch_date", F.coalesce("bad.page_number", F.col("last.page_number") + 1).alias("page_number"),
        at.alias("extraction_timestamp"), F.lit(STATUS_FAILED).alias("status"),
        truncate_error(F.coalesce(reason, F.concat(F.lit("next link returns to an earlier page: "), F.col("last.next_url")))).alias("error_message"))

    site = F.concat(F.lit(landing_root.rstrip("/") + "/"), F.regexp_extract("base_url", r"//([^./:]+)", 1))
    pages = reached.join(slices.filter("whole"), SLICE, "left_semi").join(settled.select("url", "body"), "url")
    landed = pages.select(
        "base_url", "resource_type", "batch_date", "page_number", F.col("url").alias("api_url_or_params"),
        at.alias("extraction_timestamp"), at.alias("save_timestamp"), F.lit(STATUS_SUCCESS).alias("status"), "body",
        F.concat(site, landing_path("", "resource_type", "batch_date", "page_number")).alias("source_file"))
    rows = landed.unionByName(failed, allowMissingColumns=True)
    return rows.select("base_url", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields])
