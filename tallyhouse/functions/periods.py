"""Reporting period helpers.

A month is represented by its first day. Other formats are used only for input and output.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_format,
    last_day,
    lit,
    lower,
    make_date,
    monthname,
    when,
)

from tallyhouse.datasets import validate_names

# Relative windows and the number of months that each covers.
RELATIVE_WINDOWS = {
    "LAST_MONTH": 1,
    "LAST_3_MONTHS": 3,
    "LAST_6_MONTHS": 6,
    "LAST_9_MONTHS": 9,
    "LAST_12_MONTHS": 12,
}

_PERIOD_PATTERN = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
_SHORT_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def window_months(window: str, as_of: date | None = None) -> list[date]:
    """Return a relative window's months, newest first, excluding the open ``as_of`` month."""
    validate_names("window", [window], RELATIVE_WINDOWS)
    as_of = as_of or date.today()
    return [
        shift_month(as_of, -offset) for offset in range(1, RELATIVE_WINDOWS[window] + 1)
    ]


def format_period(month: date) -> str:
    """Format a month as the source system's ``yyyyMM`` period."""
    return f"{month.year:04d}{month.month:02d}"


def relative_periods(window: str, as_of: date | None = None) -> list[str]:
    """Return a relative window's ``yyyyMM`` periods, as literals that allow predicate pushdown."""
    return [format_period(month) for month in window_months(window, as_of)]


def is_valid_period(period: Column) -> Column:
    return period.rlike(_PERIOD_PATTERN)


def period_begin(period: Column) -> Column:
    """Return the first day of a ``yyyyMM`` period, or null if the period is invalid."""
    year = period.substr(1, 4).cast("int")
    month = period.substr(5, 2).cast("int")
    return when(is_valid_period(period), make_date(year, month, lit(1)))


def month_index(month: Column | str) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    return F.year(month) * 12 + F.month(month) - 1


def add_period_bounds(df: DataFrame) -> DataFrame:
    """Add ``period_begin`` and ``period_end``, both null where ``period`` is not a valid month."""
    with_period_begin = df.withColumn("period_begin", period_begin(col("period")))
    return with_period_begin.withColumn("period_end", last_day("period_begin"))


def add_procurement_month(procurement: DataFrame) -> DataFrame:
    """Add ``period_begin`` from a year and case-insensitive three-letter month; null if invalid."""
    year = col("transaction_year")
    month = array_position(lit(_SHORT_MONTHS), lower("transaction_month")).cast("int")
    is_valid = (month > 0) & year.between(date.min.year, date.max.year)
    return procurement.withColumn(
        "period_begin", when(is_valid, make_date(year, month, lit(1)))
    )


def add_month_labels(df: DataFrame) -> DataFrame:
    """Add the year, the full month name and the short month name of ``period_begin``."""
    return df.withColumns(
        {
            "period_year": F.year("period_begin"),
            "period_month": date_format("period_begin", "MMMM"),
            "short_month": monthname("period_begin"),
        }
    )


def add_audit_timestamps(df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Set ``created`` and ``updated`` to a literal timestamp, so task retries are deterministic."""
    timestamp = lit((run_ts or datetime.now()).isoformat()).cast("timestamp_ntz")
    return df.withColumns({"created": timestamp, "updated": timestamp})
