"""The tables of all layers under their names in Spark's catalog, for people who work in SQL.

``raw`` holds the audit log, ``bronze`` the history by record type, ``silver`` the current records and
``gold`` the reports.  Each layer is a database of the session's catalog; its files lie under one
``store`` folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import RESOURCE_TYPES

TYPE_NAMES = tuple(t.lower() for t in RESOURCE_TYPES)

#: The published tables of each layer.
PUBLISHED = {
    "raw": ("pipeline_audit_log",),
    "bronze": TYPE_NAMES,
    "silver": TYPE_NAMES,
    "gold": ("patient_summary", "encounter_detail", "condition_by_patient"),
}

#: Marks catalog entries made here, with the store that they belong to.
STORE_PROPERTY = "strata.store"


class Catalog:
    """Creates, extends, replaces and opens tables by layer and name.

    A name leads to the store that published last.  Entries that something else made are never
    touched: their name is refused."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store.rstrip("/")
        for layer in PUBLISHED:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.store}/{layer}'")

    def _holds(self, table: str) -> bool:
        """Whether the name leads to this store.  One that leads to another store is set free; its files stay."""
        if not self.spark.catalog.tableExists(table):
            return False
        properties = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        if STORE_PROPERTY not in properties:
            raise ValueError(f"{table} exists and was not published from a store")
        if properties[STORE_PROPERTY] == self.store:
            return True
        kind = "VIEW" if self.spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {kind} {table}")
        return False

    def open(self, layer: str, name: str) -> DataFrame:
        """A published table.  Names ignore case; an unknown one is an error."""
        if name.lower() not in PUBLISHED.get(layer.lower(), ()):
            raise ValueError(f"no table {name!r} in layer {layer!r}")
        return self.spark.table(f"{layer}.{name}")

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Replaces a table's rows and columns."""
        table = f"{layer}.{name}"
        self._holds(table)
        rows.write.mode("overwrite").option("path", f"{self.store}/{layer}/{name}").saveAsTable(table)
        self._mark("TABLE", table)

    def append(self, layer: str, name: str, rows: DataFrame) -> None:
        """Adds rows to a table, which is created on first use.  Columns that it lacks are added to it, and
        read as null in older rows; columns that the rows lack become null in them."""
        table, path = f"{layer}.{name}", f"{self.store}/{layer}/{name}"
        if not self._holds(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}' TBLPROPERTIES ('{STORE_PROPERTY}' = '{self.store}')")
        known = {f.name.lower() for f in self.spark.table(table).schema}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
        given = {c.lower() for c in rows.columns}
        aligned = [F.col(f.name) if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in self.spark.table(table).schema]
        rows.select(*aligned).write.insertInto(table)

    def view(self, layer: str, name: str, query: str) -> None:
        """Publishes a query under a table's name."""
        self._holds(f"{layer}.{name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} TBLPROPERTIES ('{STORE_PROPERTY}' = '{self.store}') AS {query}")

    def _mark(self, kind: str, table: str) -> None:
        self.spark.sql(f"ALTER {kind} {table} SET TBLPROPERTIES ('{STORE_PROPERTY}' = '{self.store}')")

    def columns(self) -> DataFrame:
        """Every column of the published tables: its place, type, the table's rows and those that fill it."""
        return reduce(DataFrame.unionByName, [self._columns_of(layer, name) for layer, names in PUBLISHED.items() for name in names])

    def _columns_of(self, layer: str, name: str) -> DataFrame:
        table = self.open(layer, name)
        counts = table.agg(F.count("*").alias("table_rows"), F.array(*[F.count(F.col(f"`{c}`")) for c in table.columns]).alias("filled"))
        fields = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type")) for f in table.schema])
        return counts.select("table_rows", F.posexplode(F.arrays_zip(fields.alias("field"), "filled")).alias("at", "c")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), (F.col("at") + 1).alias("position"), "c.field.column_name",
            "c.field.data_type", "table_rows", "c.filled")
