"""Value conversions used by the projections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_time(instant: Column) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def as_bigint(text: Column) -> Column:
    """Text holding an integer as BIGINT; anything else (fractions, words) is NULL."""
    return F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


# A date-time as written in the feeds: local date and time, optional fraction,
# optional offset or Z.  Only the local part is kept; it is never converted.
_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def local_date_time(text: Column) -> Column:
    """The local date-time written in ``text``, its offset or ``Z`` dropped."""
    local = F.concat_ws(" ", F.regexp_extract(text, _DATE_TIME, 1), F.regexp_extract(text, _DATE_TIME, 2))
    return F.when(text.rlike(_DATE_TIME), local.try_cast("timestamp_ntz"))


def last_element(array: Column) -> Column:
    """Last element of an array; NULL for a NULL or empty array."""
    return F.try_element_at(array, F.lit(-1))


def first_or_null_text(array: Column) -> Column:
    """First element, or the text 'null' when the array is NULL or empty."""
    return F.when(F.coalesce(F.size(array), F.lit(0)) > 0, F.get(array, 0)).otherwise(F.lit("null"))


def size_of(array: Column) -> Column:
    """The number of elements; 0 for NULL, whatever the session's ANSI setting."""
    return F.when(array.isNotNull(), F.size(array)).otherwise(F.lit(0))
