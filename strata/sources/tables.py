"""Table folder access and the declared schemas of the pipeline's tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files).  Jobs take the folder as an argument and read what they need; Spark
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("resource_type", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("api_url_or_params", T.StringType()),
    T.StructField("extraction_timestamp", T.TimestampType()),
    T.StructField("save_timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("resource_json", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("fhir_last_updated", T.StringType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("record_hash", T.StringType()),
    T.StructField("extraction_timestamp", T.TimestampType()),
    T.StructField("api_url_or_params", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("version", T.LongType()),
])

JOB_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("resource_type", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("api_url_or_params", T.StringType()),
    T.StructField("extraction_timestamp", T.TimestampType()),
    T.StructField("save_timestamp", T.TimestampType()),
    T.StructField("record_count", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of a table inside a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows of a table folder."""
    return read_table(spark, root, "landing_pages")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resource_history")


def read_job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")
