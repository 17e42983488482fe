"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``, the root being its component's least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    least node it sees, then does the same with its smaller ones.  Links only ever move towards
    smaller nodes and never multiply, paths shorten by about half a pass, and each pass is
    written out, so the plan stays short.  Self-links and repeated links do no harm."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.filter("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct("a", F.col("least").alias("b")))).alias("l")).select("l.*")
        links = stored(small.filter("a != b").distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes: equal when two passes hold the same links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
