"""The trie of all conversation prefixes, as a table of its nodes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import NO_ID
from strata.llm.spans import batch_of
from strata.operators.ranking import position_within
from strata.session import stored

#: Turns in a block: the columns that one ROLLUP goes over.
WIDTH = 8

#: Blocks whose running hash is taken in one go; longer conversations add up several stretches.
STRETCH = 4096

_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
_ENTRY = ["block", "before_a", "before_b"]
_LEVEL = f"{WIDTH} - bit_count(grouping_id())"

_ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each ``WIDTH`` turns of a conversation: t1, t2, ... (hashes and length of the turns, null
    after the last), before (hash of all turns before the block), end (the same with the block's
    own turns), last and reach: turns of this block, one more than it holds if the conversation goes on.

    A turn's two 64-bit hashes cover its position, role and text; those of a prefix are the exclusive or
    over its turns, which any number of tasks can work out together."""
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"), "turn",
                        F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"), F.length(text[1]).alias("chars"))
    placed = position_within(rows, ["conv"], ["turn", "a", "b"]).select(
        "conv", F.floor(F.col("position") / WIDTH).alias("block"), F.struct(
            (F.col("position") % WIDTH).alias("slot"), F.xxhash64("position", "a").alias("a"), F.xxhash64("position", "b").alias("b"), "chars").alias("turn"))
    blocks = placed.groupBy("conv", "block").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"))
    if conversations is not None:
        ids = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv")).distinct()
        blocks = blocks.unionByName(ids.join(rows.select("conv"), "conv", "left_anti").select(
            "conv", F.lit(0).cast("long").alias("block"), F.array().cast(blocks.schema["turns"].dataType).alias("turns"),
            F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))

    blocks = blocks.withColumn("stretch", F.floor(F.col("block") / STRETCH))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = blocks.groupBy("conv", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("block").alias("last"))
    stretches = stretches.select("conv", "stretch", F.max("last").over(Window.partitionBy("conv")).alias("last"), *[
        F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in "ab"])
    within = Window.partitionBy("conv", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    summed = blocks.join(stretches, ["conv", "stretch"])
    for c in "ab":
        summed = summed.withColumn(f"end_{c}", F.bit_xor(c).over(within).bitwiseXOR(F.col(f"earlier_{c}"))).withColumn(
            f"before_{c}", F.col(f"end_{c}").bitwiseXOR(F.col(c)))
    is_last = F.col("block") == F.col("last")
    return summed.select(
        "conv", *_ENTRY, "end_a", "end_b", is_last.alias("last"), F.when(is_last, F.size("turns")).otherwise(WIDTH + 1).alias("reach"),
        *[F.get("turns", F.lit(i)).dropFields("slot").alias(t) for i, t in enumerate(_TURNS)])


def prefix_nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct prefix once: its place (block, before, level and turns), a and b (its hashes), those
    of its parent, conv (least member), n_convs, leaf and saved: characters that its last turn
    takes in all members but one."""
    turns = ", ".join(_TURNS)
    nodes = blocks.sparkSession.sql(f"""
        SELECT {", ".join(_ENTRY)}, {turns}, {_LEVEL} AS level, count(*) AS n_convs, min(conv) AS conv, max(reach) AS reach
        FROM {{blocks}} GROUP BY {", ".join(_ENTRY)}, ROLLUP ({turns})""", blocks=blocks)
    last_turn = F.when(F.col("level") > 0, F.element_at(F.array(*_TURNS), F.greatest("level", F.lit(1))))
    nodes = nodes.withColumn("turn", last_turn).filter("turn IS NOT NULL OR block = 0 AND level = 0")

    def path(c: str):
        value = F.col(f"before_{c}")
        for turn in _TURNS:
            value = value.bitwiseXOR(F.coalesce(F.col(f"{turn}.{c}"), F.lit(0)))
        return value
    return nodes.select(
        *_ENTRY, *_TURNS, "level", *[path(c).alias(c) for c in "ab"],
        *[F.when(F.col("turn").isNotNull(), path(c).bitwiseXOR(F.col(f"turn.{c}"))).alias(f"parent_{c}") for c in "ab"], "conv", "n_convs",
        (F.col("reach") == F.col("level")).cast("long").alias("leaf"),
        F.coalesce((F.col("n_convs") - 1) * F.col("turn.chars"), F.lit(0)).alias("saved"))


def sums_below_blocks(nodes: DataFrame) -> DataFrame:
    """(a, b, children, leaves, saved) of what lies below each prefix that fills its block.

    The sums of a block's subtree are handed to the blocks above it, each time twice as far, so the
    passes grow with the logarithm of the longest conversation."""
    above = nodes.filter(F.col("level") == WIDTH).select(
        F.col("a").alias("before_a"), F.col("b").alias("before_b"),
        F.when(F.col("block") > 0, F.struct(F.col("before_a").alias("a"), F.col("before_b").alias("b"))).alias("up"))
    entry = F.struct(F.col("before_a").alias("a"), F.col("before_b").alias("b")).alias("entry")
    sums = nodes.filter("block > 0").groupBy("before_a", "before_b").agg(
        F.count_if(F.col("level") == 1).alias("children"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    sums = stored(sums.join(above, ["before_a", "before_b"]).select(entry, "up", "children", "leaves", "saved"), "below")
    while not sums.filter("up IS NOT NULL").isEmpty():
        handed = sums.filter("up IS NOT NULL").groupBy(F.col("up").alias("entry")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.select(F.col("entry").alias("up"), F.col("up").alias("further"))
        sums = stored(sums.join(handed, "entry", "left").join(further, "up", "left").select(
            "entry", F.col("further").alias("up"), "children", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "below")
    return sums.select("entry.*", "children", "leaves", F.col("saved").alias("saved_below"))


def ends_digests(blocks: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the ids of the conversations that end at a prefix, in order and
    joined by commas.  The sorted ids pass through the digest one batch at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state, comma = (a, b), hashlib.sha256(), b""
                if conv != NO_ID:
                    state.update(comma + str(conv).encode())
                    comma = b","
            yield batch_of(done, _ENDS)
        if node:
            yield batch_of([(*node, state.hexdigest())], _ENDS)
    ends = blocks.filter("last").select("end_a", "end_b", "conv").repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "conv")
    return ends.mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; a beginning of depth d is the role and text of the first
    d turns by turn (null first, equal ones in an order of their own that all conversations share).
    The conversations that start with it are its members.  Those without turns count at the root
    when ``conversations`` (conv_id) lists them.

    Returns conv_id (least member; with depth it names the node), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (nodes without children in the subtree, itself included), saved_tokens
    (characters that need not be processed again when each node's last turn is processed once,
    summed over the subtree) and ends_sha256 (digest of the members that end here, by id).

    A null role or text counts as empty.  Turns without a conv_id make one conversation, which has a null
    conv_id and no part in digests.  Repeated rows are repeated turns.  Other columns are ignored;
    without any conversation there are no nodes."""
    blocks = stored(conversation_blocks(turns, conversations), "blocks")
    nodes = stored(prefix_nodes(blocks), "prefixes")
    full = nodes.join(sums_below_blocks(nodes), ["a", "b"], "left")
    children = ", ".join(f"count_if(own_level = {i + 1})" for i in range(WIDTH))
    turns_ = ", ".join(_TURNS)
    summed = turns.sparkSession.sql(f"""
        SELECT block * {WIDTH} + {_LEVEL} AS depth, {_LEVEL} AS level, min(own_level) AS own, min_by(a, own_level) AS a, min_by(b, own_level) AS b,
               min_by(parent_a, own_level) AS parent_a, min_by(parent_b, own_level) AS parent_b, min(conv) AS conv, max(n_convs) AS n_convs,
               array({children}, coalesce(sum(children), 0)) AS children,
               sum(leaf + coalesce(leaves, 0)) AS n_leaves, sum(saved + coalesce(saved_below, 0)) AS saved_tokens
        FROM {{nodes}} GROUP BY {", ".join(_ENTRY)}, ROLLUP ({turns_})""", nodes=full.withColumnRenamed("level", "own_level")).filter("own = level")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("parent_conv"))

    def known(c: str):
        return F.nullif(F.col(c), F.lit(NO_ID))
    return (summed.join(parents, ["parent_a", "parent_b"], "left").join(ends_digests(blocks), ["a", "b"], "left").select(
        known("conv").alias("conv_id"), "depth", known("parent_conv").alias("parent_conv_id"), "n_convs",
        F.element_at("children", F.col("level") + 1).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
