"""Helpers for calendar months, lookback periods and date intervals. Interval bounds are inclusive."""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_before(day: date) -> date:
    """Return the date one day before `day`."""
    return day - timedelta(days=1)


def months_before(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month_end = Month(year, month_index + 1).last
    return month_end.replace(day=min(day.day, month_end.day))


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a date's year and month as a yyyyMM integer, such as 202402."""
    return F.year(date_col) * 100 + F.month(date_col)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, matching the warehouse's timestamp type. Dates convert to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in `dates`. With hundreds of dates, parsing SQL is faster than calling `isin`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{date_col} IN ({date_literals})") if dates else F.lit(False)


def runs_on(date_col: str = "sale_day") -> Column:
    """Check whether the date is in [`start_date`, `end_date`]. Null or reversed bounds never match."""
    return F.col(date_col).between(F.col("start_date"), F.col("end_date"))


def overlaps(first_day: Column | date, last_day: Column | date) -> Column:
    """Check whether [`start_date`, `end_date`] overlaps [`first_day`, `last_day`]."""
    start = F.col("start_date")
    end = F.col("end_date")
    return (start <= last_day) & (end >= first_day) & (start <= end)


def months_spanned(first_day: Column, last_day: Column) -> Column:
    """Return the start of each month in which [`start_date`, `end_date`] overlaps [`first_day`, `last_day`]."""
    start = F.trunc(F.greatest("start_date", first_day), "month")
    end = F.least("end_date", last_day)
    return F.when(
        overlaps(first_day, last_day),
        F.sequence(start, end, F.expr("INTERVAL 1 MONTH")),
    )


def includes_day(day_mask: Column | str, date_col: Column | str = "sale_day") -> Column:
    """Check whether the date's day of month is set in a `Month.days_between` bitmask. A null mask counts as empty."""
    return F.coalesce(F.getbit(day_mask, F.dayofmonth(date_col)) == 1, F.lit(False))


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month. Its predicates are plain date ranges, so they are pushed down to the Parquet scan."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> "Month":
        """Return the month containing `day`."""
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a month in yyyy-MM format."""
        return cls.of(datetime.strptime(text, "%Y-%m"))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def first(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    def contains(self, date_col: str) -> Column:
        """Check whether the date column falls in this month."""
        return F.col(date_col).between(self.first, self.last)

    def holds_an_end(self) -> Column:
        """Check whether `start_date` or `end_date` falls in this month."""
        return self.contains("start_date") | self.contains("end_date")

    def overlaps(self) -> Column:
        """Check whether [`start_date`, `end_date`] overlaps this month."""
        return overlaps(self.first, self.last)

    def days_between(self) -> Column:
        """Return a bitmask of this month's days in [`start_date`, `end_date`], with one bit per day.

        `bit_or` merges any number of overlapping intervals into one mask, so checking whether a day is covered
        becomes a lookup with no join fan-out.
        """
        first_day = F.dayofmonth(F.greatest("start_date", F.lit(self.first)))
        last_day = F.dayofmonth(F.least("end_date", F.lit(self.last)))
        one = F.lit(1).cast("long")
        day_mask = F.call_function("shiftleft", one, last_day + 1) - F.call_function(
            "shiftleft", one, first_day
        )
        return F.when(self.overlaps(), day_mask).otherwise(0)
