"""Table writers: append-only landing and history, schema-widening audit, replaced reports.

Tables are Parquet folders on shared storage.  Appends only ever add files, so a reader
never sees a row change and a failed job leaves no partial output behind (Spark's output
commit protocol publishes a job's files only when it succeeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds data, asked of the folder's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def move_folders(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the folders of ``source`` whose names start with ``prefix`` into ``target``, one by one
    in the order of their names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm_path(target))
    for name in sorted(f.getPath().getName() for f in fs.listStatus(jvm_path(source))):
        if name.startswith(prefix) and not fs.rename(jvm_path(f"{source}/{name}"), jvm_path(f"{target}/{name}")):
            raise OSError(f"cannot move {source}/{name} to {target}")


def write_observed(df: DataFrame, path: str, mode: str, partition_by=(), metrics=None) -> dict:
    """Write and return metrics observed during the write itself (no second pass): the row
    count under ``rows`` plus any named aggregate expressions given in ``metrics``."""
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(n) for n, e in (metrics or {}).items()]
    observed = df.observe(obs, *exprs)
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return {k: (int(v) if v is not None else 0) for k, v in obs.get.items()}


def write_counted(df: DataFrame, path: str, mode: str, partition_by=()) -> int:
    """Write and return the number of rows written, observed during the write itself."""
    return write_observed(df, path, mode, partition_by)["rows"]


def land_raw(pages: DataFrame, path: str) -> int:
    """Append landing rows, bodies as received, in folders by type and requested day.

    Rows are rebalanced on the folder columns first, so each folder gets few files; the
    adaptive planner splits a folder holding a large share of the rows (a bulk-load day)
    over several tasks instead of sending it to one."""
    balanced = pages.hint("rebalance", "resource_type", "batch_date")
    return write_counted(balanced, path, "append", ("resource_type", "batch_date"))


def read_landing_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landing store back with its declared schema; type and day filters prune folders."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def append_evolving(df: DataFrame, path: str) -> int:
    """Append rows that may carry columns the table has not seen; existing files are kept."""
    return write_counted(df, path, "append")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose later files added columns; older rows read them as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def create_or_append(df: DataFrame, path: str) -> tuple[str, int]:
    """Create the table on first use, append afterwards.  Both are appends, so neither a
    failed nor a wrong existence check can ever replace the table's rows."""
    existed = False
    try:
        existed = path_exists(df.sparkSession, path)
    except Exception:
        existed = True
    rows = write_counted(df, path, "append")
    return ("appended" if existed else "created"), rows


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace a derived table's rows and schema with a freshly built result."""
    return write_counted(df, path, "overwrite")
