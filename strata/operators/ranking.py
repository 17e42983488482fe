"""Exact positions within very large groups without sending a group to one task.

``row_number()`` over a window puts every row of a partition group into one task.  When one
group may hold a large share of all rows (a bulk-load day, say), that task does not scale.
``position_within`` instead sorts globally - Spark range-partitions the rows on the sort
key, splitting a hot group over many tasks - numbers rows inside each task, and adds the
count of the group's rows held by earlier tasks.  The per-task counts are one row per
(task, group), a table bounded by tasks + groups.

The numbered rows are checkpointed (to the session's shared checkpoint folder) before the
counts are taken, so both uses read the same numbering even if a task is retried or the
adaptive planner would split the sorted output differently for each use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row within its group in the given order.  The order
    must be total (unique within a group) for the result to be deterministic."""
    from strata.session import work_root
    work_root(df.sparkSession)
    ordered = df.orderBy(*group_cols, *order_cols)
    tagged = ordered.withColumn("_task", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    tagged = tagged.checkpoint(eager=True)
    per_task = tagged.groupBy("_task", *group_cols).agg(F.min("_local").alias("_first"),
                                                        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(offsets.select("_task", *group_cols, "_first", "_before"), ["_task", *group_cols], "inner")
    pos = F.col("_before") + F.col("_local") - F.col("_first")
    return joined.withColumn(name, pos.cast("bigint")).drop("_task", "_local", "_first", "_before")
