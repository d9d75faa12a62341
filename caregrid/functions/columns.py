"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip() sees it: Unicode spaces plus
# the ASCII file, group, record and unit separators, which Java's \s misses.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Text that spreadsheet-style CSV readers treat as a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "None", "null", "NULL", "NaN", "nan", "#N/A", "<NA>")

# Mean Earth radius used for every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, tabs and newlines included."""
    return F.regexp_replace(col_(c), _OUTER_SPACE, "")


def empty_to_null(c: str | Column) -> Column:
    """Keep text as it is, but turn the empty string into NULL."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    """Strip surrounding white space; what is left empty becomes NULL."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def null_tokens_to_null(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Map the usual missing-value spellings to NULL, leaving other text alone."""
    c = col_(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def official_name(*parts: str | Column) -> Column:
    """Strip each name part, drop blank ones and join the rest with spaces."""
    cleaned = [blank_to_null(p) for p in parts]
    joined = F.concat_ws(" ", *cleaned)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def clip_columns(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut string columns to a maximum number of characters.

    Columns that are missing or not strings are left alone.
    """
    types = dict(df.dtypes)
    out = df
    for name, width in widths.items():
        if types.get(name) == "string":
            out = out.withColumn(name, F.substring(F.col(name), 1, width))
    return out


def utc_midnight(d: Column) -> Column:
    """The instant of UTC midnight on a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))


def parse_date_utc(c: str | Column, formats: Iterable[tuple[str, str]]) -> Column:
    """Parse text to the UTC midnight of a date; unparseable text gives NULL.

    ``formats`` pairs a regular expression the whole value must match with the
    datetime pattern that reads it; the first matching pair wins.
    """
    c = col_(c)
    out = F.lit(None).cast("timestamp")
    for regex, pattern in reversed(list(formats)):
        parsed = F.to_date(F.try_to_timestamp(c, F.lit(pattern)))
        out = F.when(c.rlike(regex), utc_midnight(parsed)).otherwise(out)
    return out


# Date forms accepted in registry files: MM/DD/YYYY as released, and ISO dates.
REGISTRY_DATE_FORMATS = (
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
)


def parse_timestamp_utc(c: str | Column) -> Column:
    """Parse the seed list's date and date-time forms as UTC instants.

    Accepted, per row: ``YYYY-MM-DD``, ``MM/DD/YYYY``, ``YYYY-MM-DD HH:MM:SS``
    and ``YYYY-MM-DDTHH:MM:SSZ``. Anything else is NULL.
    """
    c = col_(c)
    date_forms = parse_date_utc(c, REGISTRY_DATE_FORMATS)
    # An explicit zone makes the parse independent of the session time zone.
    with_space = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    with_t = F.try_to_timestamp(F.regexp_replace(c, "Z$", "+0000"),
                                F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return (
        F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), with_space)
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), with_t)
        .otherwise(date_forms)
    )


def preferred(arr: str | Column, predicate) -> Column:
    """First element matching ``predicate``, else the first element, else NULL."""
    arr = col_(arr)
    return F.coalesce(F.get(F.filter(arr, predicate), 0), F.get(arr, 0))


def site_origin(url: str | Column) -> Column:
    """``scheme://authority/`` of a URL, scheme lower-cased, authority as written.

    A URL without ``://`` gives NULL.
    """
    url = col_(url)
    scheme = F.regexp_extract(url, r"^([^:/?#]+)://", 1)
    authority = F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)
    return F.when(url.rlike(r"^[^:/?#]+://"),
                  F.concat(F.lower(scheme), F.lit("://"), authority, F.lit("/")))


def url_host(url: str | Column) -> Column:
    """Host of a URL without user info and port, lower-cased."""
    authority = F.regexp_extract(col_(url), r"^[^:/?#]+://([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(no_user, r":\d*$", "")
    return F.when(col_(url).rlike(r"^[^:/?#]+://"), F.lower(host))


def url_path(url: str | Column) -> Column:
    """Path of an absolute URL (without query or fragment); '' when it has none."""
    return F.regexp_extract(col_(url), r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)


def safe_name(c: str | Column) -> Column:
    """Replace every character but letters, digits, '-', '.' and '_' with '_'."""
    return F.regexp_replace(col_(c), r"[^\p{L}\p{N}._-]", "_")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of EARTH_RADIUS_KM."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
