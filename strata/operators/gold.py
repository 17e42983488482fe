"""Reports over current records: per-patient summaries and detail tables.

Children (encounters, observations, conditions) point at a patient through the text
``Patient/<id>``.  Counts are aggregated per reference before joining, which both keeps the
join one-to-one and lets Spark combine map-side, so a patient referenced by a large share of
all records costs one row per map task instead of one per record.  Detail tables keep every
child row: null references skip the join entirely (they can never match and would otherwise
all hash to one task), and AQE splits any remaining hot reference in the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_instant, resource_reference, zero_fill

CHILD_COUNTS = (("Encounter", "encounter_count"), ("Observation", "observation_count"),
                ("Condition", "condition_count"))


def patient_keys(patients: DataFrame, cols=("family_name", "given_name", "gender")) -> DataFrame:
    """Patients keyed by their reference text, with the columns children look up."""
    return patients.select(resource_reference("Patient", "resource_id").alias("patient_ref"), *cols)


def count_by_reference(children: DataFrame, key: str = "patient_ref", name: str = "records") -> DataFrame:
    """Rows per reference, whatever their status; null references form one group."""
    return children.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def child_counts(encounters: DataFrame, observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per non-null patient reference, the number of encounters, observations and conditions,
    from one aggregation over the three child tables."""
    tagged = (encounters.select("patient_ref", F.lit("Encounter").alias("_t"))
              .unionByName(observations.select("patient_ref", F.lit("Observation").alias("_t")))
              .unionByName(conditions.select("patient_ref", F.lit("Condition").alias("_t"))))
    return tagged.filter(F.col("patient_ref").isNotNull()).groupBy("patient_ref").agg(
        *[F.count_if(F.col("_t") == t).cast("bigint").alias(name) for t, name in CHILD_COUNTS])


def child_counts_from_current(children: DataFrame, with_latest_observation: bool = False) -> DataFrame:
    """Per non-null patient reference, counts of current child records by type, from current
    records of several types at once (``resource_type`` and parsed ``_doc`` columns); with
    ``with_latest_observation`` also the latest observation time, in the same aggregation."""
    ref = F.try_variant_get("_doc", "$.subject.reference", "string")
    effective = F.when(F.col("resource_type") == "Observation",
                       parse_instant(F.try_variant_get("_doc", "$.effectiveDateTime", "string")))
    tagged = children.select(ref.alias("patient_ref"), F.col("resource_type").alias("_t"),
                             effective.alias("_effective"))
    aggs = [F.count_if(F.col("_t") == t).cast("bigint").alias(name) for t, name in CHILD_COUNTS]
    if with_latest_observation:
        aggs.append(F.max("_effective").alias("last_observation_date"))
    return tagged.filter(F.col("patient_ref").isNotNull()).groupBy("patient_ref").agg(*aggs)


def join_child_counts(patients: DataFrame, counts: DataFrame) -> DataFrame:
    """Every patient once, with its counts; a patient no child points at gets zeros.  Other
    per-reference columns of ``counts`` are carried as they are."""
    keyed = patients.withColumn("patient_ref", resource_reference("Patient", "resource_id"))
    joined = keyed.join(counts, "patient_ref", "left")
    names = [name for _, name in CHILD_COUNTS]
    extra = [c for c in counts.columns if c != "patient_ref" and c not in names]
    return joined.select(*[c for c in keyed.columns if c != "patient_ref"],
                         *[zero_fill(name).alias(name) for name in names], *extra)


def patient_summary(patients: DataFrame, encounters: DataFrame, observations: DataFrame,
                    conditions: DataFrame) -> DataFrame:
    """One row per current patient: demographics and three counts that are never null."""
    return summary_from_counts(patients, child_counts(encounters, observations, conditions))


def summary_from_counts(patients: DataFrame, counts: DataFrame) -> DataFrame:
    """Patient summary rows from patients and per-reference child counts."""
    joined = join_child_counts(
        patients.select("resource_id", "family_name", "given_name", "gender", "birth_date", "active"), counts)
    extra = [c for c in joined.columns if c not in ("resource_id", "family_name", "given_name", "gender",
                                                     "birth_date", "active", "encounter_count",
                                                     "observation_count", "condition_count")]
    return joined.select(F.col("resource_id").alias("patient_id"), "family_name", "given_name", "gender",
                         "birth_date", "active", "encounter_count", "observation_count", "condition_count", *extra)


def display_name():
    """Given name, a space, family name, skipping a null part; null when both are null."""
    return F.when(F.col("given_name").isNull() & F.col("family_name").isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", "given_name", "family_name"))


def hot_keys(children: DataFrame, key: str = "patient_ref", share: float = 0.01) -> DataFrame:
    """Non-null keys holding at least ``share`` of the children's rows.  At most 1 / share
    keys can qualify, so the result is small by construction and safe to broadcast."""
    counts = children.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = children.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("_n") >= F.lit(share) * total).select(key)


def enrich_with_parent(children: DataFrame, parents: DataFrame, key: str = "patient_ref",
                       hot_share: float | None = None) -> DataFrame:
    """Left join of children to one parent row per key.  Every child row survives once; a null
    or unmatched reference keeps its row with null parent columns.

    Null keys never match, so they are spread rather than sent to one task.  With ``hot_share`` (for children
    read from a written table, which is cheap to scan twice) keys holding at least that
    share of the rows are joined map-side against their few parent rows, broadcast, and only
    the remaining keys go through the shuffle join; without it AQE splits a skewed key's
    partition at run time."""
    extra = [c for c in parents.columns if c != key]
    if hot_share is None:
        # One join.  A null key is replaced by a per-row value that no parent has, so those
        # rows keep their row, spread over the tasks instead of meeting in one.
        spread = F.concat(F.lit("\u0000"), F.xxhash64(*children.columns).cast("string"))
        left = children.withColumn("_jk", F.coalesce(F.col(key), spread))
        right = parents.withColumnRenamed(key, "_jk")
        return left.join(right, "_jk", "left").select(*children.columns, *extra)
    nulls = children.filter(F.col(key).isNull()).select(
        *children.columns, *[F.lit(None).cast(parents.schema[c].dataType).alias(c) for c in extra])
    keyed = children.filter(F.col(key).isNotNull())
    hot = F.broadcast(hot_keys(children, key, hot_share).withColumn("_hot", F.lit(True)))
    flagged = keyed.join(hot, key, "left")
    hot_parents = F.broadcast(parents.join(hot.select(key), key, "left_semi"))
    hot_rows = flagged.filter(F.col("_hot")).drop("_hot").join(hot_parents, key, "left")
    cold_rows = flagged.filter(F.col("_hot").isNull()).drop("_hot").join(parents, key, "left")
    return (hot_rows.select(*children.columns, *extra)
            .unionByName(cold_rows.select(*children.columns, *extra))
            .unionByName(nulls))


def encounter_detail(encounters: DataFrame, patients: DataFrame, hot_share: float | None = None) -> DataFrame:
    """One row per current encounter with the referenced patient's names and gender."""
    enriched = enrich_with_parent(
        encounters.select("resource_id", "status", "class_code", "period_start", "period_end", "patient_ref"),
        patient_keys(patients), hot_share=hot_share)
    return enriched.select(F.col("resource_id").alias("encounter_id"), "status", "class_code", "period_start",
                           "period_end", "patient_ref", "family_name", "given_name", "gender")


def condition_by_patient(conditions: DataFrame, patients: DataFrame, hot_share: float | None = None) -> DataFrame:
    """One row per current condition, any status, with the referenced patient's names."""
    enriched = enrich_with_parent(
        conditions.select("resource_id", "patient_ref", "code_text", "clinical_status", "onset_datetime",
                          "recorded_date"),
        patient_keys(patients, ("family_name", "given_name")), hot_share=hot_share)
    return enriched.select(F.col("resource_id").alias("condition_id"), "patient_ref", "family_name", "given_name",
                           "code_text", "clinical_status", "onset_datetime", "recorded_date")


def patient_summary_extended(patients: DataFrame, encounters: DataFrame, observations: DataFrame,
                             conditions: DataFrame) -> DataFrame:
    """The summary plus a display name (given, space, family) and the latest observation time."""
    base = patient_summary(patients, encounters, observations, conditions)
    return extend_summary(base, observations)


def extend_summary(base: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the display name and the latest observation time to summary rows."""
    latest = (observations.filter(F.col("patient_ref").isNotNull())
              .groupBy("patient_ref")
              .agg(F.max(parse_instant("effective_datetime")).alias("last_observation_date")))
    joined = base.withColumn("patient_ref", resource_reference("Patient", "patient_id")).join(
        latest, "patient_ref", "left")
    name = F.concat_ws(" ", "given_name", "family_name")
    return joined.select(
        *[c for c in base.columns],
        F.when(F.col("given_name").isNull() & F.col("family_name").isNull(), F.lit(None)).otherwise(name)
        .alias("patient_name"),
        "last_observation_date")


def condition_rollup(conditions: DataFrame) -> DataFrame:
    """Per non-null patient reference: total, active and distinct conditions, first and last onset."""
    onset = parse_instant("onset_datetime")
    return conditions.filter(F.col("patient_ref").isNotNull()).groupBy("patient_ref").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_conditions"),
        F.count_if(F.col("clinical_status") == "active").cast("bigint").alias("active_conditions"),
        F.countDistinct("code_text").cast("bigint").alias("distinct_conditions"),
        F.min(onset).alias("first_onset"),
        F.max(onset).alias("last_onset"))


def top_patients_by_activity(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n patients with the most child records, ties broken by id; ranked from 1."""
    total = F.col("encounter_count") + F.col("observation_count") + F.col("condition_count")
    ranked = summary.select(F.col("patient_id"), F.col("encounter_count").alias("encounters"),
                            F.col("observation_count").alias("observations"),
                            F.col("condition_count").alias("conditions"), total.alias("total"))
    top = ranked.orderBy(F.col("total").desc(), F.col("patient_id").asc()).limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("patient_id").asc()))
                      .cast("int").alias("rank"), "patient_id", "encounters", "observations", "conditions", "total")
