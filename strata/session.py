"""Spark session defaults and the shared work folder used for written tables.

Written tables (history appends, current-record tables, reports, stream checkpoints) go
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage so that any executor, and any restarted job, can read what another wrote.
Only a local-mode session without a configured folder falls back to a fresh private one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume: UTC and AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local-mode
    session with neither gets a new private folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example an "
            "object-store prefix) so written tables survive executor loss")
    folder = tempfile.mkdtemp(prefix="strata-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared work folder and read back, so that several later
    steps read them without computing them again and a lost executor loses none of them."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the work root that no earlier run used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
