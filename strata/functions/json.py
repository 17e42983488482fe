"""JSON column functions: parse once to a variant, canonical text, content hash, paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Bytes above which a text no longer fits in a variant.
MAX_JSON_BYTES = 128 * 1024 * 1024 - 1024


def too_large(text) -> Column:
    """Whether a text has more bytes than a variant takes."""
    return F.octet_length(_col(text)) > MAX_JSON_BYTES


def parse_json_text(text) -> Column:
    """Parse JSON text to a variant; malformed text and duplicate keys give null.

    The parser stops after the first value, so the text is parsed as the first item of an array
    with an end mark behind it: anything that follows the value breaks the array.  A text too
    large for a variant fails the job, since a null would pass for malformed text."""
    t = _col(text)
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"end"]'))))
    whole = F.transform(listed, lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == "end") & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))[0]
    failure = F.raise_error(F.concat(F.lit("JSON text is too large to parse: "), F.octet_length(t).cast("string"),
                                       F.lit(" bytes, starting with "), F.left(t, F.lit(200))))
    return F.when(too_large(t), failure.cast("string").try_cast("variant")).otherwise(whole)


_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# What a number not yet in canonical form can look like in a variant's text: an exponent, a
# fraction of zero, many zeros behind the point, or more digits than a double has.
_UNUSUAL_NUMBER = r"[0-9]E-?[0-9]|\.0([,}\]]|$)|\.000000|[0-9.]{18}"


def canonical_json(variant) -> Column:
    """Compact JSON of a variant: keys sorted at every depth, array order kept, no whitespace,
    non-ASCII characters unescaped, integral numbers without a fraction or exponent and others
    in the shortest form that reads back as the same double (an exponent only below 1e-6).

    The text stands in an array of one, so that it is written once for all uses."""
    def with_plain_numbers(text: Column) -> Column:
        return F.when(text.rlike(_UNUSUAL_NUMBER), _with_numbers(
            text, lambda t: F.when(t.rlike("[0-9][.E]"), _plain_number(t)).otherwise(t))).otherwise(text)
    return F.transform(F.array(F.to_json(_col(variant))), with_plain_numbers)[0]


def _with_numbers(text: Column, written: Callable[[Column], Column]) -> Column:
    """JSON text with each piece between strings that may be a number as ``written`` gives it.  With escaped backslashes and quotes set aside as control
    characters, which JSON text never holds as such, every second part between quotes is a string."""
    parts = F.split(F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02")), '"')

    def outside_strings(part: Column) -> Column:
        pieces = F.regexp_extract_all(part, F.lit("-?[0-9][0-9.eE+-]*|[^0-9-]+"), F.lit(0))
        return F.array_join(F.transform(pieces, written), "")
    fixed = F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 0, outside_strings(part)).otherwise(part)), '"')
    return F.replace(F.replace(fixed, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def _plain_number(text: Column) -> Column:
    value, size = text.cast("double"), F.abs(text.cast("double"))
    shortest = value.cast("string")
    written_out = F.when(size < 1, shortest.cast("decimal(38,30)").cast("string")).otherwise(shortest.cast("decimal(38,18)").cast("string"))
    return (F.when(size == 0, "0").when(value == F.rint(value), F.format_string("%.0f", value))
            .when(size < 1e-6, F.replace(F.lower(shortest), F.lit(".0e"), F.lit("e")))
            .when(shortest.contains("E"), F.regexp_replace(written_out, "0+$", "")).otherwise(shortest))


def content_hash(text) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null for null."""
    return F.sha2(_col(text), 256)


def json_field(variant, path: str) -> Column:
    """Value at a JSON path as text.  Strings come back unchanged, numbers and booleans as
    their JSON literal, objects and arrays as JSON; a missing step or index gives null."""
    return F.try_variant_get(_col(variant), path, "string")


# Numbers that a variant may write differently from the text it was parsed from.
_REWRITTEN_NUMBER = r"[0-9][eE]|\.[0-9]*0([^0-9]|$)|-0|[0-9.]{18}"


def json_literal(variant, text, path: str) -> Column:
    """As :func:`json_field`, with a number exactly as ``text`` writes it, such as ``72.0`` or ``1e2``.
    A variant keeps only the value of a number, so one that may have been written differently is
    read from the text again, with its numbers in quotes."""
    doc, t = _col(variant), _col(text)
    quoted = _with_numbers(t, lambda piece: F.when(piece.rlike("^-?[0-9]"), F.concat(F.lit('"'), piece, F.lit('"'))).otherwise(piece))
    number = F.schema_of_variant(F.try_variant_get(doc, path, "variant")).rlike(_NUMBER_KIND)
    return F.when(number & t.rlike(_REWRITTEN_NUMBER), F.try_variant_get(F.try_parse_json(quoted), path, "string")).otherwise(
        json_field(doc, path))


def json_number(variant, path: str) -> Column:
    """Numeric value at a path as a double, only when the JSON value is a number."""
    v = F.try_variant_get(_col(variant), path, "variant")
    kind = F.schema_of_variant(v)
    return F.when(kind.rlike(_NUMBER_KIND), F.try_variant_get(v, "$", "double"))


def json_boolean(variant, path: str) -> Column:
    """Boolean value at a path, only when the JSON value is a boolean."""
    v = F.try_variant_get(_col(variant), path, "variant")
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_array(variant, path: str) -> Column:
    """Array of variants at a path; null when absent or not an array."""
    return F.try_variant_get(_col(variant), path, "array<variant>")


def json_sub(variant, path: str) -> Column:
    """Sub-document at a path, as a variant."""
    return F.try_variant_get(_col(variant), path, "variant")


def is_json_object(doc, text) -> Column:
    """True when ``text`` (already parsed into the variant ``doc``) is a JSON object."""
    return _col(doc).isNotNull() & _col(text).rlike(r"^[ \t\r\n]*\{")


def is_json_object_text(text) -> Column:
    """True when the text is a valid JSON object (not an array or scalar, no duplicate keys)."""
    t = _col(text)
    return parse_json_text(t).isNotNull() & t.rlike(r"^[ \t\r\n]*\{")
