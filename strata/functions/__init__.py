"""Column functions used across the operators."""

from strata.functions.json import (canonical_json, content_hash, is_json_object, is_json_object_text, json_array,
                                   json_boolean, json_field, json_literal, json_number, json_sub, parse_json_text,
                                   too_large)
from strata.functions.text import (call_url, extract_url, find_url, landing_path, landing_path_parts,
                                   request_url, resource_reference, truncate_error, zero_fill)
from strata.functions.time import iso_timestamp, parse_date, parse_instant, source_time, utc_date

__all__ = [
    "call_url", "canonical_json", "content_hash", "extract_url", "find_url", "is_json_object_text",
    "is_json_object", "iso_timestamp", "json_array", "json_boolean", "json_field", "json_literal",
    "json_number", "json_sub",
    "landing_path", "landing_path_parts", "parse_date", "parse_instant", "parse_json_text", "too_large",
    "request_url", "resource_reference", "source_time", "truncate_error", "utc_date", "zero_fill",
]
