"""UTC date helpers and strict ISO 8601 conversion, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from apptally.functions.text import empty_to_null

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_DATETIME_PATTERN = (
    rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
)
_TIMESTAMP_PATTERN = (
    rf"\A({_LOCAL_DATETIME_PATTERN})(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def day_or_today(day: date | None) -> date:
    """Return `day`, defaulting to the current UTC date."""
    return day or datetime.now(UTC).date()


def time_bucket_index(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `instant`, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(time_bucket_index(instant, SECONDS_PER_DAY).cast("int"))


def is_on_utc_day(instant: Column, day: date) -> Column:
    """Express `utc_date(instant) == day` as a range filter that allows Parquet data skipping."""
    midnight = datetime.combine(day, time(), UTC)
    return (instant >= lit(midnight)) & (instant < lit(midnight + timedelta(days=1)))


def iso_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` date; null for the looser formats that a cast would accept."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`, defaulting to UTC; null if invalid."""
    local_time = empty_to_null(regexp_extract(text, _TIMESTAMP_PATTERN, 1))
    local_micros = unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    sign = substring(text, -6, 1)
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    abs_offset = (hours * 60 + minutes) * 60 * MICROS_PER_SECOND
    offset = when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return timestamp_micros(local_micros - offset)


def iso_text(instant: Column) -> Column:
    """`instant` like `2024-01-30T23:59:59.120000+00:00`, without the fraction if that is zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(utc_time, lit(" "), lit("T")),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )
