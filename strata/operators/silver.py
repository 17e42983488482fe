"""Current-record tables: the open version of each record, flattened by a field map."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import FIELD_MAP, SILVER_TRAILER, TYPED_FIELDS
from strata.functions import json_boolean, json_field, json_literal, json_number, parse_date, parse_instant, parse_json_text
from strata.operators.history import current_versions


def current_records(history: DataFrame, resource_type=None) -> DataFrame:
    """Open version of each record with a JSON document, optionally of one type or a list of
    types, with the document parsed once into ``_doc``.

    Rows without a document are set aside before the highest version is chosen, so a record
    whose newest row lost its document shows its previous version."""
    if resource_type is None:
        h = history
    elif isinstance(resource_type, str):
        h = history.filter(F.col("resource_type") == resource_type)
    else:
        h = history.filter(F.col("resource_type").isin(list(resource_type)))
    cur = current_versions(h, require_json=True)
    return cur.withColumn("_doc", parse_json_text("resource_json"))


def project_fields(records: DataFrame, fields: Iterable[tuple[str, str]]) -> DataFrame:
    """``resource_id``, each mapped field as text in map order, then the lineage columns."""
    return records.select(
        "resource_id",
        *[json_literal("_doc", "resource_json", path).alias(name) for name, path in fields],
        *SILVER_TRAILER,
    )


def silver_table(history: DataFrame, resource_type: str, field_map=FIELD_MAP) -> DataFrame:
    """Current-record table of one type; a type without a map gets only the fixed columns."""
    return project_fields(current_records(history, resource_type), field_map.get(resource_type, ()))


def silver_tables(history: DataFrame, field_map=FIELD_MAP) -> dict[str, DataFrame]:
    return {t: silver_table(history, t, field_map) for t in field_map}


def typed_table(history: DataFrame, resource_type: str, field_map=FIELD_MAP,
                typed_fields=TYPED_FIELDS) -> DataFrame:
    """Current records of one type with dates, instants, numbers and booleans typed.
    Unreadable values become null; other fields stay text."""
    casts = typed_fields.get(resource_type, {})
    cols = [F.col("resource_id")]
    for name, path in field_map.get(resource_type, ()):
        kind = casts.get(name)
        if kind == "date":
            cols.append(parse_date(json_field("_doc", path)).alias(name))
        elif kind == "timestamp":
            cols.append(parse_instant(json_field("_doc", path)).alias(name))
        elif kind == "double":
            cols.append(json_number("_doc", path).alias(name))
        elif kind == "boolean":
            cols.append(json_boolean("_doc", path).alias(name))
        else:
            cols.append(json_literal("_doc", "resource_json", path).alias(name))
    return current_records(history, resource_type).select(*cols)
