"""Constants shared by the pipeline: record types, paging defaults and field maps."""

from __future__ import annotations

# Record types the extractor may request, in the fixed order in which a run processes them.
RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")

# Records requested per search page (the `_count` search parameter).
PAGE_SIZE = 50

# Days fetched per run when no start date is given: end - (LOOKBACK_DAYS - 1) .. end.
LOOKBACK_DAYS = 3

# Per-request HTTP settings used by the paged extractor.
REQUEST_TIMEOUT_SECS = 30
MAX_ATTEMPTS = 3
RETRY_BACKOFF_SECS = 2

# Longest error text kept in the audit log.
MAX_ERROR_CHARS = 1000

# Parameter name for incremental extraction on the record server.
INCREMENTAL_PARAM = "_lastUpdated"

# Status values written by the extractor.
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"

# Field map: record type -> ordered (column, JSON path) pairs projected into current-record tables.
FIELD_MAP: dict[str, tuple[tuple[str, str], ...]] = {
    "Patient": (
        ("family_name", "$.name[0].family"),
        ("given_name", "$.name[0].given[0]"),
        ("gender", "$.gender"),
        ("birth_date", "$.birthDate"),
        ("active", "$.active"),
    ),
    "Encounter": (
        ("status", "$.status"),
        ("class_code", "$.class.code"),
        ("patient_ref", "$.subject.reference"),
        ("period_start", "$.period.start"),
        ("period_end", "$.period.end"),
    ),
    "Observation": (
        ("status", "$.status"),
        ("code_text", "$.code.text"),
        ("patient_ref", "$.subject.reference"),
        ("encounter_ref", "$.encounter.reference"),
        ("value_quantity", "$.valueQuantity.value"),
        ("value_unit", "$.valueQuantity.unit"),
        ("effective_datetime", "$.effectiveDateTime"),
    ),
    "Condition": (
        ("clinical_status", "$.clinicalStatus.coding[0].code"),
        ("code_text", "$.code.text"),
        ("patient_ref", "$.subject.reference"),
        ("onset_datetime", "$.onsetDateTime"),
        ("recorded_date", "$.recordedDate"),
    ),
}

# Lineage columns that follow the mapped fields in every current-record table.
SILVER_TRAILER = (
    "fhir_last_updated",
    "extraction_timestamp",
    "api_url_or_params",
    "valid_from",
    "record_hash",
)

# Fields of each type that the typed tables cast, and to what.
TYPED_FIELDS: dict[str, dict[str, str]] = {
    "Patient": {"birth_date": "date", "active": "boolean"},
    "Encounter": {"period_start": "timestamp", "period_end": "timestamp"},
    "Observation": {"value_quantity": "double", "effective_datetime": "timestamp"},
    "Condition": {"onset_datetime": "timestamp", "recorded_date": "date"},
}
