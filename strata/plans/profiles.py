"""Jobs that look into the current records: time lines, measurements and the fields they hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import json_field, json_number, parse_instant
from strata.operators import history as hist, silver
from strata.operators.ranking import position_within
from strata.session import stored
from strata.sources.tables import read_history

# Where each type of event says when it began.
EVENT_TIMES = {"Encounter": "$.period.start", "Observation": "$.effectiveDateTime", "Condition": "$.onsetDateTime"}


def _of_current_patients(records: DataFrame, history: DataFrame) -> DataFrame:
    """The rows whose ``patient_ref`` is exactly ``Patient/<id>`` of a current patient, with the id."""
    patients = silver.current_records(history, "Patient").select(
        F.concat(F.lit("Patient/"), "resource_id").alias("patient_ref"), F.col("resource_id").alias("patient_id"))
    return records.join(patients, "patient_ref").drop("patient_ref")


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's current encounters, observations and conditions in order of time, with the
    seconds since the event before.

    Events without a time come last.  Positions come from a global sort and an event finds the one
    before it by position, so a patient with a large share of all events is spread over many tasks."""
    history = read_history(spark, root)
    time = F.coalesce(*[F.when(F.col("resource_type") == t, json_field("_doc", path)) for t, path in EVENT_TIMES.items()])
    events = silver.current_records(history, tuple(EVENT_TIMES)).select(
        "resource_type", "resource_id", parse_instant(time).alias("event_time"),
        json_field("_doc", "$.subject.reference").alias("patient_ref"))
    timed = _of_current_patients(events, history).withColumn("_untimed", F.col("event_time").isNull())
    placed = stored(position_within(timed, ["patient_id"], ["_untimed", "event_time", "resource_type", "resource_id"], "seq")
                    .withColumn("seq", F.col("seq") + 1).drop("_untimed"), "timeline")
    before = placed.select("patient_id", (F.col("seq") + 1).alias("seq"), F.col("event_time").alias("_before"))
    gap = F.floor((F.unix_micros("event_time") - F.unix_micros("_before")) / F.lit(1_000_000).cast("decimal(7,0)"))
    return placed.join(before, ["patient_id", "seq"], "left").select(
        "patient_id", "seq", "resource_type", "resource_id", "event_time", gap.cast("bigint").alias("gap_seconds"))


def latest_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest numeric reading per code and unit, the one before it and the change.

    Only the last two readings of a group are sorted out, a step Spark begins before the shuffle;
    the readings are counted apart, and both results meet as a few rows per group."""
    history = read_history(spark, root)
    group = ["patient_id", "code", "unit"]
    observations = silver.current_records(history, "Observation").select(
        "resource_id", json_field("_doc", "$.subject.reference").alias("patient_ref"),
        json_field("_doc", "$.code.coding[0].code").alias("code"), json_field("_doc", "$.valueQuantity.unit").alias("unit"),
        json_number("_doc", "$.valueQuantity.value").alias("value"),
        parse_instant(json_field("_doc", "$.effectiveDateTime")).alias("time")).filter(F.col("value").isNotNull())
    readings = stored(_of_current_patients(observations, history), "readings")
    newest_first = Window.partitionBy(*group).orderBy(F.col("time").desc_nulls_last(), F.col("resource_id").desc())
    last_two = readings.withColumn("rank", F.row_number().over(newest_first)).filter("rank <= 2").select(
        *group, "rank", "time", "value", F.lit(0).cast("bigint").alias("n"))
    counts = readings.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("double").alias("value"), "n")

    def of_rank(rank: int, column: str):
        return F.max(F.when(F.col("rank") == rank, F.col(column)))
    return last_two.union(counts).groupBy(*group).agg(
        F.sum("n").alias("readings"), of_rank(1, "time").alias("latest_time"), of_rank(1, "value").alias("latest_value"),
        of_rank(2, "value").alias("previous_value")).withColumn("change", F.col("latest_value") - F.col("previous_value"))


def _kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def fields_of(record: dict) -> Counter:
    """How often each (path, kind of value) occurs in a record.  A path joins the keys with '.'
    and has '[]' for a step into an array."""
    found, open_values = Counter(), [(None, record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            found[at, _kind(v)] += 1
            if isinstance(v, (dict, list)):
                open_values.append((at, v))
    return found


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the current records with its kinds of value, how many records hold it, how
    often it occurs and the share of its type's records that hold it.

    Records can nest to any depth, which column functions cannot follow, so tasks count the fields
    of one batch of records at a time; only these counts are shuffled.  A text that is not JSON
    counts as a record without fields."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, occurrences = Counter(), Counter()
            for resource_type, text in zip(*(c.to_pylist() for c in batch.columns)):
                records[resource_type, None, None] += 1
                try:
                    record = json.loads(text)
                except ValueError:
                    record = None
                for (path, kind), n in (fields_of(record) if isinstance(record, dict) else {}).items():
                    records[resource_type, path, kind] += 1
                    occurrences[resource_type, path, kind] += n
            rows = [(*key, n, occurrences[key]) for key, n in records.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    schema = pa.schema([("resource_type", pa.string()), ("path", pa.string()), ("kind", pa.string()),
                        ("records", pa.int64()), ("occurrences", pa.int64())])
    current = hist.current_versions(read_history(spark, root), require_json=True).select("resource_type", "resource_json")
    counts = current.mapInArrow(count, "resource_type string, path string, kind string, records bigint, occurrences bigint")
    totals = counts.groupBy("resource_type", "path", "kind").agg(F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences"))
    all_records = F.max(F.when(F.col("path").isNull(), F.col("records"))).over(Window.partitionBy("resource_type"))
    return totals.withColumn("fill_rate", F.col("records") / all_records).filter("path IS NOT NULL")
