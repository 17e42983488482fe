"""Text column functions for URLs, references, error text and landing paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.config import INCREMENTAL_PARAM, MAX_ERROR_CHARS, PAGE_SIZE

# Pattern of a landing file path: /<root>/<site>/<Type>/<yyyy-mm-dd>/page_<n>.json
LANDING_PATH_PATTERN = r"^/landing/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/page_([0-9]+)\.json$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_url(text) -> Column:
    """The leading http(s):// run up to the first space; '' when the text does not start so."""
    return F.regexp_extract(_col(text), r"^(https?://[^ ]+)", 1)


def find_url(text) -> Column:
    """The first http(s):// run anywhere in the text, up to a space; null when there is none."""
    found = F.regexp_extract(_col(text), r"(https?://[^ ]+)", 1)
    return F.when(found != "", found)


def call_url(url, error) -> Column:
    """The URL a call addressed: from the URL column, or for a failed call from its error."""
    u = _col(url)
    return F.when(u.isNotNull(), extract_url(u)).otherwise(find_url(error))


def truncate_error(text, n: int = MAX_ERROR_CHARS) -> Column:
    """The first n characters of an error message."""
    return F.substring(_col(text), 1, n)


def resource_reference(resource_type: str, resource_id) -> Column:
    """Relative reference '<Type>/<id>'; null when the id is null."""
    return F.concat(F.lit(resource_type + "/"), _col(resource_id))


def zero_fill(count) -> Column:
    """A missing count becomes 0."""
    return F.coalesce(_col(count), F.lit(0))


def request_url(base: str | Column, resource_type, day, page_size: int = PAGE_SIZE, last_day=None) -> Column:
    """First search request of a (type, day) slice, asking for records updated that day, or up to the
    end of ``last_day``."""
    d = _col(day)
    end = F.date_add(d if last_day is None else _col(last_day), 1)
    return F.format_string(
        f"%s/%s?_count=%d&{INCREMENTAL_PARAM}=ge%s&{INCREMENTAL_PARAM}=lt%s&_sort={INCREMENTAL_PARAM}",
        F.lit(base.rstrip("/")) if isinstance(base, str) else base, _col(resource_type), F.lit(page_size),
        F.date_format(d, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"))


def landing_path(root: str, resource_type, day, page) -> Column:
    """Landing file of one page; the page number is padded to at least three digits."""
    return F.format_string("%s/%s/%s/page_%03d.json", F.lit(root.rstrip("/")), _col(resource_type),
                           F.date_format(_col(day), "yyyy-MM-dd"), _col(page))


def landing_path_parts(path) -> dict[str, Column]:
    """Site, type, day and page recovered from a landing path; all null when it does not match."""
    p = _col(path)
    ok = p.rlike(LANDING_PATH_PATTERN)
    return {
        "path_site": F.when(ok, F.regexp_extract(p, LANDING_PATH_PATTERN, 1)),
        "path_type": F.when(ok, F.regexp_extract(p, LANDING_PATH_PATTERN, 2)),
        "path_date": F.when(ok, F.regexp_extract(p, LANDING_PATH_PATTERN, 3).try_cast("date")),
        "path_page": F.when(ok, F.regexp_extract(p, LANDING_PATH_PATTERN, 4).try_cast("int")),
    }
