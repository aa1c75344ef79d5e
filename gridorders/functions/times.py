"""Date and TIMESTAMP_NTZ expressions, independent of the session time zone and daylight saving."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_add,
    explode,
    floor,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    sequence,
    substring,
    to_date,
    transform,
    trunc,
    when,
)

# yyyy-MM-dd or yyyy/MM/dd, optionally followed by one space and HH:mm:ss.
_YEAR_FIRST = (
    r"\A(?!0000)\d{4}([-/])\d\d\1\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)

# Supported date format fields and the regex for each.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"[01]\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
    "SSSSSS": r"\d{6}",
}


def timestamp_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Build a date literal."""
    return lit(day.isoformat()).cast("date")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal with microsecond precision."""
    return make_dt_interval(
        days=lit(duration.days),
        secs=lit(f"{duration.seconds}.{duration.microseconds:06d}").cast(
            "decimal(18,6)"
        ),
    )


def parse_year_first(text: Column) -> Column:
    """Parse a year-first date with an optional time; null for other formats or invalid dates."""
    normalized = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_YEAR_FIRST), normalized.try_cast("timestamp_ntz"))


def _parse_format(text: Column, fmt: str) -> Column:
    pattern, fields = "", {}
    for match in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", fmt):
        if not match[2]:
            pattern += re.escape(match[1] or match[0])
        elif match[0] in _FIELD_PATTERNS:
            pattern += f"(?<{match[0]}>{_FIELD_PATTERNS[match[0]]})"
            fields[match[2]] = f"${{{match[0]}}}"
        else:
            raise ValueError(
                f"The date form {fmt} has {match[0]}; use {', '.join(_FIELD_PATTERNS)}"
            )
    if not fields.keys() >= set("yMd"):
        raise ValueError(f"The date form {fmt} needs yyyy, MM and dd")
    replacement = "{y}-{M}-{d} {H}:{m}:{s}.{S}".format_map(
        dict.fromkeys("HmsS", "00") | fields
    )
    full_pattern = rf"\A{pattern}\z"
    normalized = when(
        text.rlike(full_pattern), regexp_replace(text, full_pattern, replacement)
    )
    return normalized.try_cast("timestamp_ntz")


def parse_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a TIMESTAMP_NTZ using the first fully matching format, such as "yyyy-MM-dd'T'HH:mm".

    Missing time fields default to zero. Unmatched text and invalid dates return null.
    """
    return coalesce(*(_parse_format(text, fmt) for fmt in formats))


def date_pushdown_filter(text: Column, day: date) -> Column:
    """Build a string predicate that keeps every year-first date on or after `day`.

    Unlike a filter on parsed timestamps, it is pushed down to the scan to skip older row groups.
    """
    iso_date = day.isoformat()
    slash_date = iso_date.replace("-", "/")
    return ((text >= iso_date) & (text < f"{day.year:04d}/")) | (text >= slash_date)


def from_epoch_microseconds(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to TIMESTAMP_NTZ."""
    return (
        timestamp_literal(date(1970, 1, 1))
        + interval_literal(timedelta(microseconds=1)) * microseconds
    )


def from_epoch_nanoseconds(nanoseconds: Column) -> Column:
    """Convert epoch nanoseconds to TIMESTAMP_NTZ, flooring to microseconds even before 1970."""
    truncated_micros = call_function("div", nanoseconds, lit(1000))
    return from_epoch_microseconds(
        truncated_micros - (nanoseconds % 1000 < 0).cast("long")
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the wall-clock time from `start` to `end` as a fractional number of `unit`s."""
    return (end - start).cast("decimal(18,6)").cast("double") / unit.total_seconds()


def time_bucket(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the tumbling window of size `length` that contains `timestamp`."""
    seconds = (timestamp - timestamp_literal(date.min)).cast("long")
    return floor(seconds / int(length.total_seconds()))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(to_date(timestamp), "month")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    offsets = sequence(lit(0), lit((end - start).days))
    return explode(
        transform(offsets, lambda offset: date_add(calendar_day(start), offset))
    )
