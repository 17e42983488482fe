"""The history table as an append-only set of Parquet folders.

A store reads one or more folders as one table - for example an existing history and the
folder that later loads append to - and appends new versions to its own folder only,
one subfolder per record type, so that a job on some types reads only their files.  It never
rewrites a file, so replays and restarts are safe and readers always see whole loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators import history as hist
from strata.session import stored
from strata.sources.current_store import CurrentVersions
from strata.sources.sinks import path_exists, write_observed
from strata.sources.tables import HISTORY_SCHEMA

# Subfolder column: the type in hexadecimal, so that any text, the empty one and types that differ
# only in case get folders of their own on every file system.  The type itself stays in the files.
TYPE_FOLDER = "type_folder"


def type_folder(resource_type: str) -> str:
    return "t" + resource_type.encode().hex().upper()


@dataclass
class HistoryStore:
    spark: SparkSession
    append_path: str
    base_paths: list[str] = field(default_factory=list)
    current: CurrentVersions | None = None

    def read(self, types: list[str] | None = None) -> DataFrame:
        """All versions, or those of the given types (exact text)."""
        return self._read(self.base_paths + [self.append_path] * path_exists(self.spark, self.append_path), types)

    def appended(self) -> DataFrame:
        """The versions that this store's own loads added."""
        return self._read([self.append_path])

    def _read(self, paths: list[str], types: list[str] | None = None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        schema = StructType([*HISTORY_SCHEMA.fields, StructField(TYPE_FOLDER, StringType())])
        rows = reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(p) for p in paths])
        if types is not None:
            folder = F.col(TYPE_FOLDER)  # null in files that are not kept apart
            rows = rows.filter((folder.isNull() | folder.isin([type_folder(t) for t in types])) & F.col("resource_type").isin(types))
        return rows.select(*hist.STORED_COLUMNS)

    def append(self, versions: DataFrame) -> int:
        """Append new versions; returns the number appended."""
        return self._append(versions)["rows"]

    def _append(self, versions: DataFrame, metrics=None) -> dict:
        folder = F.concat(F.lit("t"), F.hex(F.encode("resource_type", "UTF-8")))
        return write_observed(versions.select(*hist.STORED_COLUMNS, folder.alias(TYPE_FOLDER)), self.append_path, "append",
                              (TYPE_FOLDER,), metrics)

    def load(self, records: DataFrame, as_of) -> dict:
        """One load: merge records into the history and append only the new versions.

        Returns the versions inserted and the versions the load superseded, both observed
        while the new versions are written.  Every new version but a key's last supersedes
        the one before it, and so does the first of a key that had a current version; a
        key new to the history starts at version 1.  So superseded = inserted - new keys.

        With ``current``, the batch meets the stored newest versions instead of the history."""
        if self.current is None:
            new = hist.new_history_versions(self.read(), records, as_of)
        else:
            self._enter_current()
            new = hist.versions_after(self.current.read(), stored(hist.stage_batch(records), "staged"), as_of)
        m = self._append(new, {"new_keys": F.count_if(F.col("version") == 1)})
        if self.current is not None:
            self._enter_current()
        return {"inserted": m["rows"], "superseded": m["rows"] - m["new_keys"]}

    def _enter_current(self) -> None:
        appended = self.appended() if path_exists(self.spark, self.append_path) else None
        self.current.catch_up(appended, self.read())
