import json
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators import bundles
from strata.sources.tables import LANDING_SCHEMA, read_landing

KEYS = ["resource_type", "resource_id", "version", "record_hash", "fhir_last_updated"]


def _land_by_extraction_day(spark, root, folder):
    """Write the landing rows as one file per extraction day, oldest first."""
    rows = read_landing(spark, root).withColumn("_d", F.to_date("extraction_timestamp"))
    days = [r[0] for r in rows.select("_d").distinct().orderBy("_d").collect()]
    for i, d in enumerate(days):
        rows.filter(F.col("_d") == d).drop("_d").coalesce(1).write.parquet(f"{folder}/part-{i:04d}")
        time.sleep(0.01)
    return len(days)


def _land_days(spark, root, folder, days_from, days_to):
    rows = read_landing(spark, root).withColumn("_d", F.to_date("extraction_timestamp"))
    days = [r[0] for r in rows.select("_d").distinct().orderBy("_d").collect()][days_from:days_to]
    for d in days:
        rows.filter(F.col("_d") == d).drop("_d").coalesce(1).write.parquet(f"{folder}/part-{d.isoformat()}")
        time.sleep(0.01)


def _page(kind, day, records):
    body = json.dumps({"resourceType": "Bundle", "entry": [{"resource": {"id": name, "value": value}} for name, value in records]})
    at = day and datetime(2024, 1, day, tzinfo=timezone.utc)
    return kind, None, 1, "url", at, at, "SUCCESS", None, body, f"file-{day}"


def test_pages_are_parsed_once(spark):
    """Spark adds no filter that parses the pages a second time."""
    plan = bundles.landed_records(spark.createDataFrame([_page("A", 1, [])], LANDING_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]
