"""Strict date parsing and arithmetic on timezone-naive timestamps.

``timestampdiff`` and ``date_trunc`` convert through the session time zone, so they return wrong
results around daylight-saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    day,
    hour,
    last_day,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    substring,
    translate,
    when,
    year,
)

from emberbook.functions.columns import ColumnOrName, as_column
from emberbook.functions.text import full_match

# The register's placeholder for an unknown date.
UNKNOWN_DATE = date(1753, 1, 1)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def real_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_known_date(text: Column) -> Column:
    """Parse a date, returning null if it is invalid or the ``UNKNOWN_DATE`` placeholder."""
    return nullif(real_date(text), date_literal(UNKNOWN_DATE))


def real_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``.SSS``, returning null if invalid."""
    matches_format = full_match(text, rf"{DATE_PATTERN} {TIME_PATTERN}(\.[0-9]{{3}})?")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    elapsed_micros = micros_between(timestamp_literal(datetime.min), timestamp)
    return call_function("div", elapsed_micros, lit(to_micros(bucket_size)))


def hour_start(timestamp: ColumnOrName) -> Column:
    parts = (extract(timestamp) for extract in (year, month, day, hour))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def month_bounds(label: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last day of a ``yyyy-MM`` month."""
    first_day = as_column(label).cast("date")
    return first_day, last_day(first_day)


def format_file_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd-HH-mm-ss`` for use in file names."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " :", "--")
