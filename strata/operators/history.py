"""Type-2 history of records.

The history table is append-only: one row per version of a record, keyed by
(``resource_type``, ``resource_id``, ``version``), with ``valid_from`` the load time.
``valid_to`` and ``is_current`` are derived on read - a version is valid until the next
version's ``valid_from`` - so a load never updates a row in place and is safe to replay.

All per-key work shares one hash partitioning on (``resource_type``, ``resource_id``), so
the windows below reuse a single exchange.  Batches are pre-aggregated to one row per
(key, content hash) before any per-key window, so a record landed many times costs one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import is_json_object, parse_instant, source_time
from strata.operators import bundles
from strata.session import stored

KEY = ["resource_type", "resource_id"]

# Columns stored for each version, in table order.
STORED_COLUMNS = ["resource_json", "resource_id", "fhir_last_updated", "_source_file", "resource_type",
                  "record_hash", "extraction_timestamp", "api_url_or_params", "valid_from", "version"]

# Columns of a history read with validity, in report order.
VERSION_COLUMNS = ["resource_type", "resource_id", "version", "record_hash", "resource_json",
                   "fhir_last_updated", "extraction_timestamp", "api_url_or_params", "_source_file",
                   "valid_from", "valid_to", "is_current"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    raise TypeError(f"unsupported instant: {value!r}")


def _by_key() -> Window:
    return Window.partitionBy(*KEY)


def _version_order(with_json: bool):
    """Order of rows claiming one version: extracted last, then the greater hash, then loaded
    last; the JSON text breaks a remaining tie only where the caller reads the JSON, so
    other callers never scan that column."""
    order = [F.col("extraction_timestamp").desc(), F.col("record_hash").desc_nulls_last(), F.col("valid_from").desc()]
    if with_json:
        order.append(F.col("resource_json").desc_nulls_last())
    return order


def clean_history(history: DataFrame, require_json: bool = False, with_json: bool | None = None) -> DataFrame:
    """Versions with a key and a version number, one row per (key, version).

    Exact repeats of a row (from a replayed load) collapse; should two different rows claim
    the same version, the one extracted last (then the greater hash) is kept."""
    h = history.filter(F.col("resource_id").isNotNull() & F.col("version").isNotNull())
    if require_json:
        h = h.filter(F.col("resource_json").isNotNull())
    use_json = require_json if with_json is None else with_json
    w = _by_key().orderBy(F.col("version").asc(), *_version_order(use_json))
    prev = F.lag("version").over(w)
    return h.withColumn("_prev_version", prev).filter(
        F.col("_prev_version").isNull() | (F.col("_prev_version") != F.col("version"))).drop("_prev_version")


def current_versions(history: DataFrame, require_json: bool = False, with_json: bool | None = None) -> DataFrame:
    """The open (highest) version of every key; a row without a version number counts only
    when its key has no numbered one.  Written as top-1 per key, which Spark plans as a partial
    per-partition limit before the shuffle and a final one after it."""
    h = history.filter(F.col("resource_id").isNotNull())
    if require_json:
        h = h.filter(F.col("resource_json").isNotNull())
    use_json = require_json if with_json is None else with_json
    w = _by_key().orderBy(F.col("version").desc_nulls_last(), *_version_order(use_json))
    return h.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_validity(history: DataFrame, with_json: bool = False) -> DataFrame:
    """History with ``valid_to`` (the next version's ``valid_from``, null for the last) and
    ``is_current`` derived per key."""
    h = clean_history(history, with_json=with_json)
    w = _by_key().orderBy("version")
    return (h.withColumn("valid_to", F.lead("valid_from").over(w))
             .withColumn("is_current", F.col("valid_to").isNull()))


def snapshot_as_of(versions: DataFrame, t) -> DataFrame:
    """Each record as the history held it at instant ``t``: the version with
    valid_from <= t < valid_to.  An empty interval [a, a) never matches."""
    at = _ts(t)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def changes_between(versions: DataFrame, t1, t2) -> DataFrame:
    """Keys whose version at ``t2`` is absent at ``t1`` ('added') or has another hash
    ('changed').  Both snapshots come from one aggregation over the versions."""
    a, b = _ts(t1), _ts(t2)

    def valid_at(t):
        return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))

    snap = versions.groupBy(*KEY).agg(
        F.max(F.when(valid_at(a), F.struct("version", "record_hash"))).alias("v1"),
        F.max(F.when(valid_at(b), F.struct("version", "record_hash"))).alias("v2"))
    changed = snap.filter(F.col("v2").isNotNull() & (
        F.col("v1").isNull() | ~F.col("v1.record_hash").eqNullSafe(F.col("v2.record_hash"))))
    return changed.select(*KEY, F.col("v1.version").alias("version_t1"), F.col("v2.version").alias("version_t2"),
                          F.when(F.col("v1").isNull(), "added").otherwise("changed").alias("change_kind"))


def latest_copy() -> Column:
    """Of the copies of one content: the one extracted last, then from the greatest source file."""
    return F.max(F.struct("extraction_timestamp", "source_file", "page_number", "source_time",
                          "fhir_last_updated", "api_url_or_params", "resource_json"))


def stage_batch(records: DataFrame) -> DataFrame:
    """One row per (key, content hash) of a batch: the copy extracted last, then the one from
    the greatest source file.  Aggregated map-side first, so repeats never reach a shuffle."""
    staged = records.filter(F.col("resource_id").isNotNull()).groupBy(*KEY, "record_hash").agg(
        latest_copy().alias("_s"))
    return staged.select(*KEY, "record_hash", "_s.*")


def _current_for_merge(history: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Current versions of the keys a batch touches.  Restricting the stored history to the
    batch's keys first (a semi-join, broadcast when the batch is small) means the per-key
    window only shuffles the versions of those keys, not the whole history.  Rows without a
    version number cannot be numbered on from and take no part."""
    history = history.filter(F.col("version").isNotNull())
    if keys is not None:
        history = history.join(keys, KEY, "left_semi")
    return current_versions(history).withColumn("source_time", source_time("fhir_last_updated", "extraction_timestamp"))


def new_history_versions(history: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Versions a load of ``records`` at ``as_of`` appends to ``history``.

    Per key, staged rows are ordered by (source time, extraction time, hash).  Rows not after
    the key's current version are stale and skipped; a row whose hash equals the previous one
    (the first compared with the current version) is no change.  The rest are numbered on from
    the current version and stamped ``valid_from = as_of``.  Loading the same batch again
    therefore appends nothing.

    The staged batch is written to the shared work folder first: its keys and its rows are both
    needed, and the pages behind them are parsed only once."""
    return versions_of_staged(history, stored(stage_batch(records), "staged"), as_of)


def versions_of_staged(history: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """The same for a batch that is staged already."""
    return versions_after(_current_for_merge(history, staged.select(*KEY).distinct()), staged, as_of)


def versions_after(cur: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """The same on top of the newest versions ``cur`` (key, version, record_hash, source_time and
    extraction_timestamp), which may hold more records than the batch."""
    cur = cur.select(*KEY, F.col("version").alias("_cur_version"), F.col("record_hash").alias("_cur_hash"),
                     F.col("source_time").alias("_cur_st"), F.col("extraction_timestamp").alias("_cur_ext"))
    joined = staged.join(cur, KEY, "left")
    order = F.struct("source_time", "extraction_timestamp", "record_hash")
    after = F.col("_cur_version").isNull() | (order > F.struct("_cur_st", "_cur_ext", "_cur_hash"))
    fresh = joined.filter(after)
    w = _by_key().orderBy("source_time", "extraction_timestamp", "record_hash")
    prev_hash = F.coalesce(F.lag("record_hash").over(w), F.col("_cur_hash"))
    changed = fresh.withColumn("_prev_hash", prev_hash).filter(
        F.col("_prev_hash").isNull() | (F.col("record_hash") != F.col("_prev_hash")))
    numbered = changed.withColumn(
        "version", F.coalesce(F.col("_cur_version"), F.lit(0)) + F.row_number().over(w))
    return numbered.select(
        "resource_json", "resource_id", "fhir_last_updated", F.col("source_file").alias("_source_file"),
        "resource_type", "record_hash", "extraction_timestamp", "api_url_or_params",
        _ts(as_of).alias("valid_from"), F.col("version").cast("bigint").alias("version"))


def load_outcomes(history: DataFrame, landing: DataFrame, as_of) -> DataFrame:
    """Per requested type, what becomes of every landed entry in one load of ``landing``.

    An entry without an id is rejected.  Of the others, each distinct content of a record is added,
    unchanged (it is the current version already) or stale, and its further copies are repeated.
    The pages are parsed once: one grouping by content counts pages, entries and copies and stages
    the batch, with all entries without an id in one group per type, summed before the shuffle."""
    pages = bundles.parse_pages(bundles.successful_pages(landing)).withColumn(
        "_readable", F.coalesce(is_json_object("_doc", "body"), F.lit(False)))
    entries = bundles.resource_envelope(bundles.flatten_parsed(pages, [*bundles.PAGE_LINEAGE, "_readable"])).withColumn(
        "source_time", source_time("fhir_last_updated", "extraction_timestamp"))
    usable = F.col("resource_id").isNotNull()
    first = F.coalesce("entry_pos", F.lit(0)) == 0
    grouped = entries.withColumn("record_hash", F.when(usable, F.col("record_hash"))).withColumn(
        "resource_json", F.when(usable, F.col("resource_json"))).groupBy(*KEY, "record_hash").agg(
        latest_copy().alias("_s"), F.count_if(first).alias("pages"), F.count_if(first & ~F.col("_readable")).alias("unreadable_pages"),
        F.count("entry_pos").alias("entries"))
    counted = stored(grouped.select(*KEY, "record_hash", "_s.*", "pages", "unreadable_pages", "entries"), "staged")
    staged = counted.filter(usable).drop("pages", "unreadable_pages", "entries")
    content = [*KEY, "record_hash"]
    added = versions_of_staged(history, staged, as_of).select(*content, F.lit("added").alias("_added"))
    current = current_versions(history.join(staged.select(*KEY).distinct(), KEY, "left_semi")).select(
        *content, F.lit("unchanged").alias("_unchanged"))
    outcome = F.when(~usable, "rejected").otherwise(F.coalesce("_added", "_unchanged", F.lit("stale")))
    judged = counted.select(*content, "pages", "unreadable_pages", "entries").join(added, content, "left").join(
        current, content, "left").withColumn("outcome", outcome)

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return judged.groupBy("resource_type").agg(
        total("pages").alias("pages"), total("unreadable_pages").alias("unreadable_pages"), total("entries").alias("entries"),
        total(F.when(~usable, F.col("entries"))).alias("rejected"), total(F.when(usable, F.col("entries") - 1)).alias("repeated"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("added", "unchanged", "stale")])


def scd2_merge(history: DataFrame, records: DataFrame, as_of, with_json: bool = True) -> DataFrame:
    """History after one load: every stored version plus the new ones, with validity."""
    new = new_history_versions(history, records, as_of)
    combined = history.select(*STORED_COLUMNS).unionByName(new)
    merged = with_validity(combined, with_json=with_json)
    return merged.select(*[c for c in VERSION_COLUMNS if c in merged.columns])


def changed_keys(records: DataFrame, current: DataFrame) -> DataFrame:
    """Keys with a current version and at least one record whose hash differs from it."""
    distinct = records.filter(F.col("resource_id").isNotNull()).select(*KEY, "record_hash").distinct()
    cur = current.select(*KEY, F.col("record_hash").alias("_cur_hash"))
    return (distinct.join(cur, KEY, "inner")
            .filter(F.col("record_hash") != F.col("_cur_hash"))
            .select(*KEY).distinct())


def new_versions(records: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct (key, hash) of records that are not their key's current version, including
    keys the history does not hold; content equal to an older, closed version counts."""
    distinct = records.filter(F.col("resource_id").isNotNull()).select(*KEY, "record_hash").distinct()
    return distinct.join(current.select(*KEY, "record_hash"), [*KEY, "record_hash"], "left_anti")


def expire_versions(versions: DataFrame, changed: DataFrame, as_of) -> DataFrame:
    """Close the current version of every changed key at ``as_of``."""
    flagged = versions.join(changed.select(*KEY).withColumn("_changed", F.lit(True)), KEY, "left")
    valid_to = F.when(F.col("is_current") & F.col("_changed"), _ts(as_of)).otherwise(F.col("valid_to"))
    return (flagged.withColumn("valid_to", valid_to)
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("_changed"))


def merge_metrics(versions: DataFrame, as_of) -> DataFrame:
    """Per type, versions a load inserted (valid_from = as_of) and closed (valid_to = as_of)."""
    at = _ts(as_of)
    return versions.groupBy("resource_type").agg(
        F.count_if(F.col("valid_from") == at).cast("bigint").alias("inserted"),
        F.count_if(F.col("valid_to") == at).cast("bigint").alias("expired"))


def compare_with_served(history: DataFrame, served: DataFrame) -> DataFrame:
    """One row per key of the history's current versions or of the ``served`` records: ``same`` or
    ``differs`` by content hash, ``missing`` from the history, or ``unseen`` among the served.

    Of several served contents the one last updated counts, then the greatest hash."""
    server = served.groupBy(*KEY).agg(F.max(F.struct(
        parse_instant("fhir_last_updated").alias("at"), "record_hash", "fhir_last_updated")).alias("_s")).select(
        *KEY, F.col("_s.record_hash").alias("server_hash"), F.col("_s.fhir_last_updated").alias("server_last_updated"), F.lit(True).alias("_served"))
    stored_side = current_versions(history).select(*KEY, "version", F.col("record_hash").alias("history_hash"), F.lit(True).alias("_held"))
    state = (F.when(F.col("_served").isNull(), "unseen").when(F.col("_held").isNull(), "missing")
             .when(F.col("server_hash") == F.col("history_hash"), "same").otherwise("differs"))
    return stored_side.join(server, KEY, "full").select(
        *KEY, state.alias("state"), "version", "history_hash", "server_hash", "server_last_updated")


def daily_change_counts(history: DataFrame) -> DataFrame:
    """Per type and load day: records first loaded, records given a new version, distinct keys."""
    h = history.filter(F.col("resource_id").isNotNull() & F.col("version").isNotNull()).select(
        "resource_type", "resource_id", "version", "valid_from", "record_hash", "_source_file",
        "extraction_timestamp", "fhir_last_updated", "api_url_or_params",
        F.sha2("resource_json", 256).alias("_json_hash")).distinct()
    from strata.functions import utc_date
    return h.groupBy("resource_type", utc_date("valid_from").alias("load_date")).agg(
        F.count_if(F.col("version") == 1).cast("bigint").alias("new_records"),
        F.count_if(F.col("version") > 1).cast("bigint").alias("new_versions"),
        F.countDistinct("resource_id").cast("bigint").alias("keys"))


def version_audit(history: DataFrame) -> DataFrame:
    """Keys whose stored versions break the history's own rules: numbering that does not run
    1..n, two different rows claiming one version, or a version loaded before the one it
    follows.  Rows are compared on small columns and the JSON's hash."""
    h = history.filter(F.col("resource_id").isNotNull() & F.col("version").isNotNull())
    row = F.struct(*[F.col(c) for c in h.columns if c != "resource_json"], F.sha2("resource_json", 256))
    per_version = h.groupBy(*KEY, "version").agg(F.count_distinct(row).alias("_rows"),
                                                F.min("valid_from").alias("_first"),
                                                F.max("valid_from").alias("_last"))
    w = _by_key().orderBy("version")
    ordered = per_version.withColumn("_prev_last", F.lag("_last").over(w))
    per_key = ordered.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("version").alias("first_version"), F.max("version").alias("last_version"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("conflicting_versions"),
        F.count_if(F.col("_first") < F.col("_prev_last")).cast("bigint").alias("out_of_order"))
    out = per_key.withColumn("missing_versions", (F.col("last_version") - F.col("versions")).cast("bigint"))
    bad = ((F.col("first_version") != 1) | (F.col("missing_versions") > 0) | (F.col("conflicting_versions") > 0)
           | (F.col("out_of_order") > 0))
    return out.filter(bad).select(*KEY, "versions", "first_version", "last_version", "missing_versions",
                                  "conflicting_versions", "out_of_order")
