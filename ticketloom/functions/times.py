"""Helpers for epoch timestamps and UTC dates.

The tracker stores epoch microseconds. These helpers use integer arithmetic on them, so filters
are pushed down to the file scan and results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

SECONDS_PER_HOUR = HOUR // SECOND
SECONDS_PER_DAY = DAY // SECOND
MILLIS_PER_HOUR = HOUR // MILLISECOND
MILLIS_PER_DAY = DAY // MILLISECOND

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Sentinel that sorts before any real timestamp.
MIN_EPOCH_MICROS = -(2**62)

CALENDAR_PARTS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "week": F.weekofyear,
    "day": F.dayofmonth,
}


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds."""
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=1)


def days_since_epoch(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - EPOCH.date()).days


def day_start_micros(day: date) -> int:
    """Return the start of ``day`` (UTC midnight) in epoch microseconds."""
    return days_since_epoch(day) * DAY


def day_end_micros(day: date) -> int:
    """Return the exclusive end of ``day`` (the next UTC midnight) in epoch microseconds."""
    return day_start_micros(day) + DAY


def last_finished_day(as_of: datetime, until: date | None = None) -> date:
    """Return ``until``, defaulting to the day before ``as_of``. Raise ValueError if that day has not ended."""
    yesterday = to_utc(as_of).date() - timedelta(days=1)
    if until is not None and until > yesterday:
        raise ValueError(
            f"{until} is not over yet; the last finished day is {yesterday}"
        )
    return until or yesterday


def floor_div(value: ColumnOrName, unit: int) -> Column:
    """Floor-divide ``value`` by ``unit`` without casting to double."""
    value, divisor = as_column(value), F.lit(unit)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def epoch_day(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to UTC days since 1970-01-01."""
    return floor_div(micros, DAY).cast("int")


def epoch_millis(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to epoch milliseconds, rounding down."""
    return floor_div(micros, MILLISECOND)


def epoch_seconds(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down."""
    return floor_div(micros, SECOND)


def truncated_timestamp(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(epoch_seconds(micros))


def utc_date(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(micros))


def week_start(micros: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing the given epoch microseconds."""
    return F.trunc(utc_date(micros), "week")


def age_seconds(micros: ColumnOrName, as_of: datetime) -> Column:
    """Return the seconds elapsed from epoch microseconds to ``as_of``, flooring both to whole seconds first."""
    return F.lit(to_epoch_micros(as_of) // SECOND) - epoch_seconds(micros)


def calendar_parts(date_col: Column, prefix: str) -> dict[str, Column]:
    """Extract calendar year, quarter, month, ISO week and day of month as ``<prefix>_<part>`` columns."""
    return {
        f"{prefix}_{part}": extract(date_col)
        for part, extract in CALENDAR_PARTS.items()
    }
