"""Following ``next`` links between landed pages with pointer jumping.

Within one fetch of a slice every page has at most one successor (the page whose URL is its
first ``next`` link), so the pages form a functional graph.  Walking it one link per step
would take as many jobs as the longest chain.  Instead each pass doubles the distance every
node knows about (list ranking): after k rounds a node knows the node 2^k links ahead, so
a chain of n pages needs about log2(n) rounds of one join each, over small columns only.
Every round is checkpointed so the plan does not grow with the number of rounds.

Walks that end in a cycle never reach an end node.  For those few nodes two more doubling
passes find the cycle they enter: the image of a node 2^K links ahead (2^K >= pages) is on
its cycle, the least node id seen over 2^K links names the cycle, and a last ranking pass
with cycle nodes as ends measures the tail before the cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import work_root


def _rounds(nodes: DataFrame, group_cols) -> int:
    largest = nodes.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 1
    return max(1, math.ceil(math.log2(largest + 1)) + 1)


def rank_to_end(nodes: DataFrame, rounds: int) -> DataFrame:
    """For nodes (nid, succ), the number of links to the end of the walk (``dist``) and the
    end node (``end``); ``end`` is null when the walk never ends within 2^rounds links."""
    state = nodes.select("nid", F.col("succ").alias("nxt"),
                         F.when(F.col("succ").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
                         F.when(F.col("succ").isNull(), F.col("nid")).alias("end"))
    for _ in range(rounds):
        ahead = state.select(F.col("nid").alias("_n"), F.col("nxt").alias("_nxt"), F.col("dist").alias("_d"),
                             F.col("end").alias("_end"))
        moving = state.filter(F.col("nxt").isNotNull()).join(ahead, F.col("nxt") == F.col("_n"), "left").select(
            "nid", F.col("_nxt").alias("nxt"), (F.col("dist") + F.coalesce("_d", F.lit(0))).alias("dist"), F.col("_end").alias("end"))
        state = moving.unionByName(state.filter(F.col("nxt").isNull())).checkpoint(eager=True)  # ended walks stay as they are
    return state.select("nid", "dist", "end")


def cycle_nodes(nodes: DataFrame, rounds: int) -> DataFrame:
    """Nodes on a cycle, with the cycle's least node id, for nodes whose walk never ends."""
    state = nodes.select("nid", F.col("succ").alias("jump"), F.col("nid").alias("low"))
    for _ in range(rounds):
        ahead = state.select(F.col("nid").alias("_n"), F.col("jump").alias("_j"), F.col("low").alias("_low"))
        joined = state.join(ahead, state["jump"] == ahead["_n"], "inner")
        state = joined.select("nid", F.col("_j").alias("jump"), F.least("low", "_low").alias("low")).checkpoint(
            eager=True)
    on_cycle = state.select(F.col("jump").alias("nid")).distinct()
    lows = state.select("nid", "low")
    return on_cycle.join(lows, "nid", "inner").select("nid", F.col("low").alias("cycle_id"))


def walk_chains(pages: DataFrame, group_cols: list[str]) -> DataFrame:
    """Walk from each group's start page.

    ``pages``: one row per page with ``group_cols``, ``nid`` (unique id), ``succ`` (id of the
    next page or null), ``dangling`` (its link names no page) and ``is_start``.  Returns per
    group with a start: ``reached`` (distinct pages visited), ``cycle`` and ``dangling``."""
    work_root(pages.sparkSession)
    nodes = pages.select(*group_cols, "nid", "succ", "dangling", "is_start").checkpoint(eager=True)
    rounds = _rounds(nodes, group_cols)
    ranked = rank_to_end(nodes.select("nid", "succ"), rounds)
    starts = nodes.filter("is_start").select(*group_cols, "nid").join(ranked, "nid", "inner")

    end_flags = nodes.select(F.col("nid").alias("end"), F.col("dangling").alias("_end_dangling"))
    ended = starts.filter(F.col("end").isNotNull()).join(end_flags, "end", "left").select(
        *group_cols, (F.col("dist") + 1).alias("reached"), F.lit(False).alias("cycle"),
        F.coalesce(F.col("_end_dangling"), F.lit(False)).alias("dangling"))

    looping = nodes.select("nid", "succ").join(ranked.filter(F.col("end").isNull()).select("nid"), "nid",
                                               "left_semi").checkpoint(eager=True)
    if looping.isEmpty():
        return ended
    cycles = cycle_nodes(looping, rounds)
    sizes = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("cycle_len"))
    cut = looping.join(cycles.select("nid", F.lit(True).alias("_on")), "nid", "left").select(
        "nid", F.when(F.col("_on"), F.lit(None)).otherwise(F.col("succ")).alias("succ"))
    tail = rank_to_end(cut, rounds).select("nid", F.col("dist").alias("_tail"), F.col("end").alias("_entry"))
    entry = cycles.select(F.col("nid").alias("_entry"), "cycle_id").join(sizes, "cycle_id", "inner")
    looped = (starts.filter(F.col("end").isNull()).select(*group_cols, "nid")
              .join(tail, "nid", "inner").join(entry, "_entry", "inner")
              .select(*group_cols, (F.col("_tail") + F.col("cycle_len")).alias("reached"),
                      F.lit(True).alias("cycle"), F.lit(False).alias("dangling")))
    return ended.unionByName(looped)
