"""Time column functions: strict ISO-8601 parsing and UTC rendering."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ISO-8601 shapes accepted as instants: a year, year-month, date, or date-time with optional
# seconds, fraction and a 'Z' or +hh:mm offset.  Anything else is unreadable.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"
)
# Shapes accepted as calendar dates: a year, year-month or full date.
ISO_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO-8601 text to a timestamp.  An offset converts to UTC, no offset means UTC, a bare
    date is its midnight, a year or year-month is its first instant; otherwise null."""
    t = _col(text)
    seconds = F.regexp_replace(t, r"(T[0-9]{2}:[0-9]{2})(Z|[+-]|$)", "$1:00$2")
    cut = F.regexp_replace(seconds, r"(\.[0-9]{6})[0-9]+", "$1")
    day = F.left(F.concat(t, F.lit("-01-01")), F.lit(10))
    in_utc = (F.when(t.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$") & t.contains("T"), cut)
              .when(t.contains("T"), F.concat(cut, F.lit("Z")))
              .otherwise(F.concat(day, F.lit("T00:00:00Z"))))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), in_utc.try_cast("timestamp"))


def parse_date(text) -> Column:
    """'yyyy-mm-dd' as a date; 'yyyy' and 'yyyy-mm' take the first day; otherwise null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def source_time(last_updated, fallback) -> Column:
    """When a record's content was last updated, falling back to when it was fetched."""
    return F.coalesce(parse_instant(last_updated), _col(fallback))


def iso_timestamp(ts) -> Column:
    """Render a timestamp as yyyy-MM-ddTHH:mm:ss.SSSSSSZ in UTC, always six fraction digits."""
    t = _col(ts)
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC") if spark else "UTC"
    if zone not in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        t = F.to_utc_timestamp(t, zone)
    return F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC."""
    t = _col(ts)
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC") if spark else "UTC"
    if zone not in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        t = F.to_utc_timestamp(t, zone)
    return F.to_date(t)
