"""Date attribute expressions and the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    format_string,
    get,
    lit,
    month,
    quarter,
    rpad,
    weekday,
    weekofyear,
    year,
)

# Month and day names are padded with spaces to the length of the longest one.
NAME_WIDTH = 9
# Seasons starting in December, March, June and September, respectively.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: str) -> Column:
    """Convert a column of integer yyyymmdd keys to dates."""
    return expr(
        f"make_date(floor({key} / 10000), pmod({key}, 10000) div 100, pmod({key}, 100))"
    )


def age_years(birth_date: Column | str, as_of: date) -> Column:
    """Return age in completed years. In non-leap years, 29 February birthdays fall on 1 March."""
    return ((date_key(lit(as_of)) - date_key(birth_date)) / 10000).cast("int")


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded to ``NAME_WIDTH``."""
    return rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " ")


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name, right-padded to ``NAME_WIDTH``."""
    return rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " ")


def quarter_label(date_col: Column | str) -> Column:
    """Return the quarter label, 'Q1' to 'Q4'."""
    return format_string("Q%d", quarter(date_col))


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return iso_weekday(date_col) >= 6


def season(date_col: Column | str) -> Column:
    """Return the meteorological season in the northern hemisphere."""
    return get(lit(list(SEASONS)), (month(date_col) % 12 / 3).cast("int"))


@dataclass(frozen=True)
class Calendar:
    """The reporting date range, from ``first`` to ``last`` inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the calendar ends on {self.last}, before it begins")

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, date_col: str) -> Column:
        """Return whether ``date_col`` falls within the calendar's date range."""
        return expr(f"{date_col} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, keyed by ``date_id``."""
        date_col = "full_date"
        dates_df = spark.range(self.length, numPartitions=1).selectExpr(
            f"date_add(DATE '{self.first}', int(id)) AS {date_col}"
        )
        return dates_df.select(
            date_key(date_col).alias("date_id"),
            date_col,
            year(date_col).alias("year"),
            quarter_label(date_col).alias("quarter"),
            month(date_col).alias("month"),
            month_name(date_col).alias("month_name"),
            dayofmonth(date_col).alias("day_of_month"),
            iso_weekday(date_col).alias("day_of_week"),
            day_name(date_col).alias("day_name"),
            weekofyear(date_col).alias("week_of_year"),
            is_weekend(date_col).alias("is_weekend"),
            season(date_col).alias("season"),
        )
