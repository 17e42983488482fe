"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, free_name
from strata.session import stored
from strata.sources.tables import read_table

#: Slices of a source's shuffled order; running totals are taken within a slice and added up.
SLICES = 4096

#: Virtual time from which on copies are not told apart by stretches; the budget is used up at about 1.
LATEST = 64.0


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """One row per source: its size in words, and the words that the mix should take from it.

    Sources in code-point order (null last) weigh ``weights`` in turn and share the size of all
    documents.  No target passes ``max_repeats`` times its source's size: what lies above goes
    to the others by weight.  The targets are then ``min(limit, level * weight)`` for one water
    level, which is found from the sources ordered by the level at which each is full."""
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    filling, everything = Window.orderBy("full_at"), Window.partitionBy()
    later = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_source
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("filled", F.sum("limit").over(later)
                    + F.col("full_at") * (F.col("all_weight") - F.sum("weight").over(later)))
        .withColumn("full", F.col("filled") <= F.col("total"))
        .withColumn("level", (F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
                    / F.nullif(F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0)))
        .withColumn("target", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
        .select("source", "source_size", "target")
    )


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and when.

    A source's documents stand in a shuffled order fixed by the seed, repeated up to
    ``max_repeats`` times.  A copy's virtual finish time is the source's words up to its end, divided by
    the source's target.  In the order of finish times over all sources, copies are taken until the
    budget (the size of all documents) is used up: the last one if half of it or more fits.  As all
    clocks then read about 1, each source comes within about a document of its target.

    Returns doc_id, key, source, size, source_size, target, taken (words, repeats counted) and
    times (one per copy taken).  A null text has size 0; a null source is a source of its own;
    repeated rows count as separate documents; an empty table gives no rows."""
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    sized = stored(docs.select(
        "doc_id", "source", key.alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sized = sized.withColumn("slice", F.pmod(F.shiftright("key", 20), F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    offsets = slices.alias("s").join(
        source_targets(sized, weights, max_repeats).alias("t"), F.expr("s.source <=> t.source")
    ).select("s.source", "s.slice", "before", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("upto", F.sum("size").over(within)).alias("d").join(
        offsets.alias("o"), F.expr("d.source <=> o.source AND d.slice = o.slice"))
    finish = [(F.col("before") + F.col("upto") + repeat * F.col("source_size")) / F.nullif("target", F.lit(0.0)) for repeat in range(max_repeats)]
    placed = stored(placed.select("doc_id", "key", "d.source", "size", "source_size", "target", F.array(*finish).alias("times")), "mix-times")
    copies = F.filter("times", lambda t: F.struct(t.alias("time"), F.col("key"), F.col("doc_id")) <= F.col("last"))
    return placed.crossJoin(F.broadcast(_last_taken(placed))).withColumn("times", F.coalesce(copies, F.array().cast("array<double>"))).withColumn(
        "taken", F.size("times") * F.col("size")).drop("last")


def _last_taken(placed: DataFrame) -> DataFrame:
    """One row with the place (time, key, doc_id) of the last copy that fits in the budget.

    Words are first summed over short stretches of time.  Only the stretch in which the budget runs out
    is then gone through copy by copy."""
    place = F.struct("time", "key", "doc_id")
    copies = placed.filter("size > 0").select("size", F.explode("times").alias("time"), "key", "doc_id").withColumn(
        "stretch", F.floor(F.least("time", F.lit(LATEST)) * SLICES))
    budget = placed.select(F.sum("size")).scalar()
    upto = Window.orderBy("stretch")
    stretches = copies.groupBy("stretch").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    full = stretches.filter(F.col("upto") >= budget).agg(F.min_by(F.struct("stretch", (F.col("upto") - F.col("words")).alias("before")), "stretch").alias("f"))
    in_order = Window.orderBy("time", "key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ending = copies.join(F.broadcast(full.select("f.*")), "stretch").withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
    earlier = copies.join(F.broadcast(full.select("f.stretch")).withColumnRenamed("stretch", "full"), F.col("stretch") < F.col("full"))
    return earlier.select(place.alias("p")).unionByName(ending.filter(F.col("middle") <= budget).select(place.alias("p"))).agg(F.max("p").alias("last"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                  seed: int = 17) -> DataFrame:
    """The mixed documents themselves, in the order of their virtual time, with the columns of
    ``docs``.  A document taken n times gives n rows; one without words gives none.  Rows that repeat
    a doc_id and text are each taken as often as the first of them."""
    key, times, time = (free_name(docs, name) for name in ("row_hash", "times", "time"))
    plan = (mixing_plan(docs, weights, max_repeats, seed).filter("size > 0 AND size(times) > 0")
            .groupBy(F.col("key").alias(key)).agg(F.first("times").alias(times)))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text", F.lit(seed)))
    taken = keyed.join(plan, key).withColumn(time, F.explode(times))
    return taken.repartitionByRange(time, key).sortWithinPartitions(time, key).select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken of it."""
    plan = mixing_plan(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")
