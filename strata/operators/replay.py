"""Replay of many loads in one pass.

Loading the landed pages run after run (each run one load, ``as_of`` its start) is a fold
over each key's rows in run order: a row is kept when it sorts after the key's current
version as of the start of its run and does not repeat the current content.  The rows are
first reduced to one per (run, key, content), map-side, then hash-partitioned by key and
sorted within each partition, and the fold walks each partition's rows in that order in
Arrow batches.  A key's rows are streamed, never gathered into one value, so memory stays
bounded by the batch size however many versions a key has (the sort spills to disk).  This
gives the same versions as the loads applied one at a time, without one job per load.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import source_time
from strata.operators import history as hist
from strata.operators.audit import assign_to_runs

_FOLD_INPUT = ["resource_type", "resource_id", "run_started_at", "source_time", "extraction_timestamp",
               "record_hash", "resource_json", "fhir_last_updated", "api_url_or_params", "source_file",
               "_cv", "_ch", "_cst", "_cext"]


def _micros(batch: pa.RecordBatch, name: str) -> list:
    return pc.cast(batch.column(name), pa.int64()).to_pylist()


def _order(st, ext, h) -> tuple:
    """Sort position of (source time, extraction time, hash), a missing value first."""
    return ((st is not None, st), (ext is not None, ext), (h is not None, h))


def _fold(batches):
    """Keep, per key and in (run, source time, extraction time, hash) order, the rows a
    run-by-run load would append, numbered on from the key's stored version.  The rows of a
    partition arrive sorted by key first, so the state is one key's current version."""
    key = run = base = None
    st = ext = h = None
    v = 0
    for batch in batches:
        rt, rid = batch.column("resource_type").to_pylist(), batch.column("resource_id").to_pylist()
        r, est, eext = _micros(batch, "run_started_at"), _micros(batch, "source_time"), \
            _micros(batch, "extraction_timestamp")
        eh, cv, ch = batch.column("record_hash").to_pylist(), batch.column("_cv").to_pylist(), \
            batch.column("_ch").to_pylist()
        cst, cext = _micros(batch, "_cst"), _micros(batch, "_cext")
        kept, versions = [], []
        for i in range(batch.num_rows):
            if (rt[i], rid[i]) != key:
                key, run = (rt[i], rid[i]), None
                st, ext, h, v = cst[i], cext[i], ch[i], cv[i] or 0
            if run is None or r[i] != run:
                run, base = r[i], (st, ext, h)
            after = base[0] is None or _order(est[i], eext[i], eh[i]) > _order(*base)
            if after and (h is None or (eh[i] is not None and eh[i] != h)):
                v += 1
                st, ext, h = est[i], eext[i], eh[i]
                kept.append(i)
                versions.append(v)
        out = batch.take(pa.array(kept, pa.int64()))
        yield out.append_column("version", pa.array(versions, pa.int64()))


def replayed_versions(history: DataFrame, records: DataFrame, runs: DataFrame, after=None) -> DataFrame:
    """New versions from loading each scheduled run's records in run order on top of history;
    with ``after`` (microseconds since 1970), of the runs started later only."""
    assigned = assign_to_runs(records.filter(F.col("resource_id").isNotNull()), runs)
    if after is not None:
        assigned = assigned.filter(F.unix_micros("run_started_at") > after)
    staged = assigned.groupBy(*hist.KEY, "run_started_at", "record_hash").agg(F.max(F.struct(
        "extraction_timestamp", "source_file", "page_number", "source_time", "fhir_last_updated",
        "api_url_or_params", "resource_json")).alias("_s"))
    rows = staged.select(*hist.KEY, "run_started_at", "record_hash", *[
        F.col(f"_s.{c}").alias(c) for c in ("source_time", "extraction_timestamp", "resource_json",
                                            "fhir_last_updated", "api_url_or_params", "source_file")])
    cur = hist.current_versions(history).select(
        *hist.KEY, F.col("version").alias("_cv"), F.col("record_hash").alias("_ch"),
        source_time("fhir_last_updated", "extraction_timestamp").alias("_cst"),
        F.col("extraction_timestamp").alias("_cext"))
    # Partitioned by key before the join: a sort-merge or broadcast join keeps that
    # partitioning, so each key's rows end up together with one shuffle of the reduced rows.
    joined = rows.repartition(*hist.KEY).join(cur, hist.KEY, "left").select(*_FOLD_INPUT)
    ordered = joined.sortWithinPartitions(*hist.KEY, "run_started_at", "source_time", "extraction_timestamp",
                                          "record_hash")
    schema = T.StructType(joined.schema.fields + [T.StructField("version", T.LongType())])
    out = ordered.mapInArrow(_fold, schema)
    return out.select(
        "resource_json", "resource_id", "fhir_last_updated", F.col("source_file").alias("_source_file"),
        "resource_type", "record_hash", "extraction_timestamp", "api_url_or_params",
        F.col("run_started_at").alias("valid_from"), "version")


def replay_history(history: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """History after replaying every run's load: stored versions plus replayed ones, with validity."""
    new = replayed_versions(history, records, runs)
    combined = history.select(*hist.STORED_COLUMNS).unionByName(new)
    return hist.with_validity(combined, with_json=True).select(*hist.VERSION_COLUMNS)
