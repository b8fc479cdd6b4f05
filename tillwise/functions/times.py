"""Date and time expressions. All timestamps are ``timestamp_ntz``, so results never depend on the session time zone."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    extract,
    floor,
    hour,
    instr,
    left,
    lit,
    make_date,
    make_dt_interval,
    month,
    replace,
    substr,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# Hour ranges as (start inclusive, end exclusive).
MORNING_HOURS = (6, 12)
NIGHT_HOURS = (18, 24)

DEFAULT_TIME_FORMATS = ("M/d/yyyy H:mm",)
TIME_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    **{letter: r"\d\d?" for letter in "MdHhms"},
    **{letter * 2: r"\d\d" for letter in "yMdHhms"},
}

# Anchored regex for M/d/yyyy H:mm, with a %s placeholder for the day-of-month pattern.
INVOICE_TIME_PATTERN = (
    r"\A(?:1[0-2]|0?[1-9])/(?:%s)/(?!0000)\d{4} (?:2[0-3]|[01]?\d):[0-5]\d\z"
)
ALWAYS_VALID_DAY_PATTERN = r"1\d|2[0-8]|0?[1-9]"
MONTH_END_DAY_PATTERN = "29|30|31"


def is_invoice_time(text: Column) -> Column:
    """Whether the whole text is ``M/d/yyyy H:mm`` and names a real day. Only a month's last days need parsing."""
    is_valid_month_end = (
        text.rlike(INVOICE_TIME_PATTERN % MONTH_END_DAY_PATTERN)
        & parse_valid_invoice_time(text).isNotNull()
    )
    return (
        text.rlike(INVOICE_TIME_PATTERN % ALWAYS_VALID_DAY_PATTERN) | is_valid_month_end
    )


def parse_valid_invoice_time(text: Column) -> Column:
    """Parse a string validated by ``is_invoice_time`` by moving the year to the front and casting."""
    space_pos = instr(text, " ")
    year = substr(text, space_pos - 4, lit(4))
    month_and_day = replace(left(text, space_pos - 6), lit("/"), lit("-"))
    return concat(year, lit("-"), month_and_day, substr(text, space_pos)).try_cast(
        "timestamp_ntz"
    )


def invoice_time(text: Column, *time_formats: str) -> Column:
    """Parse by the first of some Spark patterns that the whole text fits, by default ``M/d/yyyy H:mm``.

    Anything but a real day and time gives null.
    """
    return coalesce(
        *(
            _parse_with_format(text, time_format)
            for time_format in time_formats or DEFAULT_TIME_FORMATS
        )
    )


def _parse_with_format(text: Column, time_format: str) -> Column:
    if time_format in DEFAULT_TIME_FORMATS:
        return when(is_invoice_time(text), parse_valid_invoice_time(text))
    # Validate with a regex, because Spark's parser also accepts signs, extra zeros and the year 0.
    format_regex = "".join(
        TIME_FIELD_PATTERNS.get(
            token, ".*" if token[0].isalpha() or token[0] in "'[" else re.escape(token)
        )
        for token, _ in re.findall(r"('[^']*'|\[.*\]|(.)\2*)", time_format)
    )
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    ntz_timestamp = timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    return when(text.rlike(rf"\A{format_regex}\z"), ntz_timestamp)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the local time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_days(timestamp: Column, days: int | Column) -> Column:
    """Shift a timestamp by a number of 24-hour days, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour days elapsed, which can be one less than the calendar date difference."""
    return extract(lit("DAY"), end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return trunc(timestamp.cast("date"), "month")


def to_month_index(date: Column) -> Column:
    """Convert a date to a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + month(date) - 1


def from_month_index(month_index: Column) -> Column:
    """Convert an index from ``to_month_index`` to the first day of that month."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def is_in_hour_range(timestamp: Column, hours: tuple[int, int]) -> Column:
    """Check whether the wall-clock hour falls in the half-open range ``hours``."""
    return hour(timestamp).between(hours[0], hours[1] - 1)


def daypart(timestamp: Column) -> Column:
    """Classify a timestamp as ``morning``, ``night`` or ``other``."""
    return (
        when(is_in_hour_range(timestamp, MORNING_HOURS), "morning")
        .when(is_in_hour_range(timestamp, NIGHT_HOURS), "night")
        .otherwise("other")
    )
