"""The newest version of every record, kept in buckets by key for the next load.

A load needs only the number, hash and times of the newest version of the records it touches.
They are stored apart from the history in a bucketed table, so that a load shuffles its own
records and not the stored ones.  Loads append to the table; of several rows for a record the
highest version counts.  The history stays the only source: what a load that broke off did not
enter here is entered before the next one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import source_time
from strata.operators import history as hist
from strata.sources.sinks import folder_names

NEWEST_SCHEMA = ("resource_type string, resource_id string, version bigint, record_hash string, source_time timestamp, "
                 "extraction_timestamp timestamp, valid_from timestamp")


def newest_fields(versions: DataFrame) -> DataFrame:
    """The columns that the next load compares with."""
    return versions.select(*hist.KEY, "version", "record_hash", source_time("fhir_last_updated", "extraction_timestamp").alias("source_time"),
                           "extraction_timestamp", "valid_from")


class CurrentVersions:
    """A bucketed table under ``path``; ``buckets`` (the session's shuffle partitions by default) holds
    for tables that :meth:`build` writes, and each stays with its own number."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _table(self) -> tuple[str, int] | None:
        """Catalog name and buckets of the newest finished table.  The number stands in its folder's name,
        so that a new session, whose catalog may not know the table, reads it rightly."""
        finished = [n for n in folder_names(self.spark, self.path) if "_SUCCESS" in folder_names(self.spark, f"{self.path}/{n}")]
        if not finished:
            return None
        return self._open(max(finished))

    def _open(self, folder: str) -> tuple[str, int]:
        buckets = int(folder.rsplit("-", 1)[1])
        location = f"{self.path}/{folder}"
        name = "newest_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({NEWEST_SCHEMA}) USING parquet "
                       f"CLUSTERED BY ({', '.join(hist.KEY)}) INTO {buckets} BUCKETS LOCATION '{location}'")
        return name, buckets

    def build(self, history: DataFrame) -> None:
        """Writes the table anew: the first time, or when its files have become many."""
        number = len(folder_names(self.spark, self.path))
        numbered = history.filter(F.col("version").isNotNull())
        self._add(newest_fields(hist.current_versions(numbered)), *self._open(f"table-{number:06d}-{self.buckets}"))

    def _add(self, rows: DataFrame, name: str, buckets: int) -> None:
        (rows.repartition(buckets, *hist.KEY).write.format("parquet").bucketBy(buckets, *hist.KEY).mode("append").saveAsTable(name))

    def read(self) -> DataFrame:
        """One row per record, without a shuffle."""
        name, _ = self._table()
        others = ["record_hash", "source_time", "extraction_timestamp", "valid_from"]
        return self.spark.table(name).groupBy(*hist.KEY).agg(F.max(F.struct("version", *others)).alias("n")).select(*hist.KEY, "n.*")

    def catch_up(self, appended: DataFrame | None, history: DataFrame) -> None:
        """Enters the versions that were ``appended`` to the history since the last time."""
        table = self._table()
        if table is None:
            self.build(history)
        elif appended is not None:
            entered = self.spark.table(table[0])
            last = entered.agg(F.max("valid_from")).first()[0]
            since = F.lit(True) if last is None else F.col("valid_from") >= F.lit(last)
            self._add(newest_fields(appended.filter(since)).join(
                entered.filter(since).select(*hist.KEY, "version"), [*hist.KEY, "version"], "left_anti"), *table)
