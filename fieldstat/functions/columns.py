"""Column expressions shared by the silver, gold and mart builders.

All helpers return Catalyst expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_GIVEN = "Non renseigne"  # display value of a missing label or geography level
USABLE_STATUSES = ("completed", "submitted", "validated")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_or_null(c: str | Column) -> Column:
    """The text itself when it parses as JSON, else null."""
    c = col(c)
    return F.when(F.try_parse_json(c).isNotNull(), c)


def json_text(c: str | Column, key: str) -> Column:
    """Value of a top-level key of a JSON object as text; null when absent or unparsable."""
    return F.try_variant_get(F.try_parse_json(col(c)), f"$.{key}", "string")


def json_array_size(c: str | Column) -> Column:
    """Number of elements when the text is a JSON array, else null."""
    return F.json_array_length(col(c))


def json_string_array(c: str | Column) -> Column:
    """A JSON array of strings as ``array<string>``; null when not an array."""
    c = col(c)
    return F.when(F.json_array_length(c).isNotNull(), F.from_json(c, "array<string>"))


def geography_key(l1: str | Column, l2: str | Column, l3: str | Column) -> Column:
    """MD5 of the three levels joined by '|', a null level written '~'."""
    parts = [F.coalesce(col(c), F.lit("~")) for c in (l1, l2, l3)]
    return F.md5(F.concat_ws("|", *parts))


def geography_key_or_unknown(l1: str | Column, l2: str | Column, l3: str | Column) -> Column:
    all_null = col(l1).isNull() & col(l2).isNull() & col(l3).isNull()
    return F.when(all_null, F.lit("UNKNOWN")).otherwise(geography_key(l1, l2, l3))


def date_key(d: str | Column) -> Column:
    """yyyymmdd integer of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is null or zero."""
    num, den = col(num), col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end (microsecond precision) as double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1e6)
