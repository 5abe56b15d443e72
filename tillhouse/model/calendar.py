"""The reporting calendar: the date range covered by the date dimension and daily snapshots."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.clock import (
    to_date_key,
    instant,
    utc_date,
    year_month,
    year_quarter,
)
from tillhouse.functions.columns import ColumnOrName, column

# Public holidays in Nigeria, as observed by the retail chain.
PUBLIC_HOLIDAYS = """
    2023-01-01 2023-01-02 2023-04-07 2023-04-10 2023-04-21 2023-05-01
    2023-06-12 2023-06-28 2023-06-29 2023-10-01 2023-12-25 2023-12-26
    2024-01-01 2024-03-29 2024-04-01 2024-04-10 2024-04-11
    2024-05-01 2024-06-12 2024-10-01 2024-12-25 2024-12-26
    2025-01-01 2025-01-29 2025-04-18 2025-04-21 2025-05-01
    2025-06-06 2025-06-12 2025-10-01 2025-12-25 2025-12-26
"""


@dataclass(frozen=True)
class Calendar:
    """The date range from `first` to `last`, inclusive."""

    first: date = date(2023, 1, 1)
    last: date = date(2025, 12, 31)
    holidays: tuple[date, ...] = tuple(map(date.fromisoformat, PUBLIC_HOLIDAYS.split()))

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Check that a timestamp is in range, using a predicate that can be pushed down to Parquet."""
        bounds = (self.first, self.last + timedelta(days=1))
        start, end = (instant(datetime.combine(day, time())) for day in bounds)
        return (column(timestamp) >= start) & (column(timestamp) < end)

    def day_of(self, timestamp: ColumnOrName) -> Column:
        """Return a timestamp's UTC date, or null if it is outside the calendar."""
        return when(self.covers(timestamp), utc_date(timestamp))

    def key_of(self, timestamp: ColumnOrName) -> Column:
        """Compute a timestamp's date dimension key, saving fact tables a join per date column."""
        return to_date_key(self.day_of(timestamp))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. Weeks are ISO weeks, and `day_of_week` starts at 0 for Sunday."""
        day = col("calendar_date")
        weekday = dayofweek(day) - 1
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        dates = date_add(lit(self.first), col("id").cast("int"))
        return offsets.select(dates.alias("calendar_date")).select(
            to_date_key(day).alias("date_key"),
            day,
            year(day).alias("year"),
            quarter(day).alias("quarter"),
            month(day).alias("month_number"),
            date_format(day, "MMMM").alias("month_name"),
            date_format(day, "MMM").alias("month_abbr"),
            weekofyear(day).alias("week_of_year"),
            dayofmonth(day).alias("day_of_month"),
            weekday.alias("day_of_week"),
            date_format(day, "EEEE").alias("day_name"),
            weekday.isin(0, 6).alias("is_weekend"),
            day.isin(*self.holidays).alias("is_public_holiday"),
            year_month(day).alias("year_month"),
            year_quarter(day).alias("year_quarter"),
        )


CALENDAR = Calendar()
