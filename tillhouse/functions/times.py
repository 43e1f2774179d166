"""Column expressions for timezone-naive timestamps.

Every timestamp in the warehouse is a `timestamp_ntz`. Spark's `date_format`, `date_trunc` and
`timestampdiff` convert such values through the session time zone, which shifts those that fall into a
daylight-saving gap, so these expressions avoid those functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    lit,
    month,
    nullif,
    regexp_extract,
    substring,
    to_date,
    trunc,
    when,
    year,
)

# Matches a date, or a timestamp with optional fractional seconds and offset. The capture group excludes the offset.
ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def timestamp_ntz_literal(text: str | None) -> Column:
    """Return a `timestamp_ntz` literal, independent of the session time zone."""
    return lit(text).cast("timestamp_ntz")


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse an ISO-8601 string as `timestamp_ntz`, discarding any offset. Return null if invalid."""
    return nullif(regexp_extract(text, ISO_TIME, 1), lit("")).try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse like `parse_timestamp_ntz`, but return null unless the string ends in Z."""
    return when(text.endswith("Z"), parse_timestamp_ntz(text))


def calendar_parts(ts: Column) -> dict[str, Column]:
    return {
        "year": year(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
        "date": to_date(ts),
        "time": substring(ts.cast("string"), 12, 8),
    }


def truncate_to_month(ts: Column | str) -> Column:
    """Return the first day of the month containing `ts`."""
    return trunc(to_date(ts), "month")


def truncate_to_week(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return trunc(to_date(ts), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def time_bucket(ts: Column, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing `ts`."""
    return floor(
        seconds_between(timestamp_ntz_literal("1970-01-01"), ts) / bucket_seconds
    )
