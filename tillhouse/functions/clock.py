"""Date, timestamp and duration expressions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    quarter,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tillhouse.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC, not local time."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    days = floor(unix_seconds(column(timestamp)) / SECONDS_PER_UNIT["day"])
    return date_from_unix_date(days.cast("int"))


def utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a TIMESTAMP_NTZ."""
    return timestamp_add("microsecond", unix_micros(column(timestamp)), _epoch_ntz())


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like `2024-01-05 10:00:00.25+00`, without trailing fractional zeros."""
    return concat(utc_timestamp_ntz(timestamp).cast("string"), lit("+00"))


def add_time(timestamp: ColumnOrName, amount: Column | int, unit: str) -> Column:
    """Add `amount` units to a timestamp using the UTC calendar, where every day has 24 hours."""
    validate_time_unit(unit)
    amount = lit(amount).cast("bigint")
    if unit in SECONDS_PER_UNIT:
        micros_per_unit = SECONDS_PER_UNIT[unit] * MICROS_PER_SECOND
        return timestamp_micros(
            unix_micros(column(timestamp)) + amount * micros_per_unit
        )
    since_epoch = (
        timestamp_add(unit, amount, utc_timestamp_ntz(timestamp)) - _epoch_ntz()
    )
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def whole_units_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Count the whole units that `add_time` can add to `start` without exceeding a later `end`."""
    validate_time_unit(unit)
    if unit in SECONDS_PER_UNIT:
        micros_per_unit = SECONDS_PER_UNIT[unit] * MICROS_PER_SECOND
        return call_function("div", _micros_between(start, end), lit(micros_per_unit))
    months = month_number(utc_date(end)) - month_number(utc_date(start))
    units = floor(months / MONTHS_PER_UNIT[unit])
    return when(add_time(start, units, unit) > column(end), units - 1).otherwise(units)


def validate_time_unit(unit: str) -> None:
    """Raise ValueError if `unit` is not a supported time unit."""
    valid_units = [*SECONDS_PER_UNIT, *MONTHS_PER_UNIT]
    if unit not in valid_units:
        raise ValueError(f"unit must be one of {', '.join(valid_units)}, not {unit!r}")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed hours as an unrounded double, negative if `end` precedes `start`."""
    return _micros_between(start, end) / MICROS_PER_HOUR


def rounded_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute elapsed hours in decimal arithmetic, rounding half away from zero to one place."""
    hours = _micros_between(start, end).cast("decimal(20,0)") / MICROS_PER_HOUR
    return hours.cast("decimal(12,1)")


def to_date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    date_col = column(date_col)
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_number(date_col: ColumnOrName) -> Column:
    """Return a date's month as a sequential index that continues across years."""
    return year(column(date_col)) * 12 + month(column(date_col))


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. `2024-03`."""
    return substring(column(date_col).cast("string"), 1, 7)


def year_quarter(date_col: ColumnOrName) -> Column:
    """Format a date as quarter and year, e.g. `Q1 2024`."""
    date_col = column(date_col)
    return concat(lit("Q"), quarter(date_col), lit(" "), year(date_col))


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(column(end)) - unix_micros(column(start))
