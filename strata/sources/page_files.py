"""Pages stored one JSON document per file, laid out ``{root}/{Type}/{yyyy-mm-dd}/page_NNN.json``.

Other tools land search pages this way.  Reading them gives landing rows like the landing
store's; their request URL and extraction time come from the audit log (``attach_lineage``).
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import STATUS_SUCCESS
from strata.functions import landing_path_parts
from strata.sources.tables import LANDING_SCHEMA

_FILE_PATTERN = r"/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/page_([0-9]+)\.json$"


def page_file_paths(root: str, types, start, end) -> list[str]:
    """Folder globs of the chosen types and days (both ends inclusive)."""
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    return [f"{root.rstrip('/')}/{t}/{d.isoformat()}/page_*.json" for t in types for d in days]


def read_page_files(spark: SparkSession, root: str, types, start, end) -> DataFrame:
    """One landing row per page file of the window, body as stored.  Missing folders are
    skipped, and a window with no files gives an empty frame with the landing schema."""
    paths = page_file_paths(root, types, start, end)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    existing = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        found = hp.getFileSystem(conf).globStatus(hp)
        if found is not None and len(found) > 0:
            existing.append(p)
    if not existing:
        return spark.createDataFrame([], LANDING_SCHEMA)
    files = spark.read.text(existing, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"))
    return files.select(
        F.regexp_extract("_path", _FILE_PATTERN, 1).alias("resource_type"),
        F.regexp_extract("_path", _FILE_PATTERN, 2).cast("date").alias("batch_date"),
        F.regexp_extract("_path", _FILE_PATTERN, 3).cast("int").alias("page_number"),
        F.lit(None).cast("string").alias("api_url_or_params"),
        F.lit(None).cast("timestamp").alias("extraction_timestamp"),
        F.lit(None).cast("timestamp").alias("save_timestamp"),
        F.lit(STATUS_SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        "body",
        F.col("_path").alias("source_file"))


def read_page_store(spark: SparkSession, root: str) -> DataFrame:
    """One landing row per file ``/landing/{site}/{Type}/{yyyy-mm-dd}/page_N.json`` under ``root``,
    its path from there on in ``source_file``.  Other files are left alone."""
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True).select(
        F.col("value").alias("body"), F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")).alias("_path"))
    inside = F.substring_index(F.url_decode("_path"), urlparse(root).path.rstrip("/"), -1)
    pages = files.select("body", inside.alias("source_file"))
    part = landing_path_parts("source_file")
    known = {"body", "source_file"}
    given = {"resource_type": part["path_type"], "batch_date": part["path_date"], "page_number": part["path_page"],
             "status": F.lit(STATUS_SUCCESS)}
    return pages.filter(part["path_type"].isNotNull()).select(*[
        F.col(f.name) if f.name in known else given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LANDING_SCHEMA.fields])


def attach_lineage(pages: DataFrame, audit: DataFrame, as_of, on=("resource_type", "batch_date", "page_number")) -> DataFrame:
    """Give each page the URL and extraction time of the latest successful call for its
    (type, day, page), or other columns ``on``, in the audit log; without one the URL stays null
    and the time is ``as_of``.  The audit is first reduced to one row per page, so the join is
    one-to-one."""
    ok = audit.filter(F.col("status") == STATUS_SUCCESS)
    w = Window.partitionBy(*on).orderBy(
        F.col("extraction_timestamp").desc(), F.col("api_url_or_params").desc())
    latest = ok.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        *on, F.col("api_url_or_params").alias("_url"),
        F.col("extraction_timestamp").alias("_ext"))
    at = F.lit(as_of).cast("timestamp")
    joined = pages.join(latest, list(on), "left")
    return joined.withColumn("api_url_or_params", F.col("_url")).withColumn(
        "extraction_timestamp", F.coalesce(F.col("_ext"), at)).drop("_url", "_ext").select(
        *[f.name for f in LANDING_SCHEMA.fields])
