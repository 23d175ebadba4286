"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    isnull,
    lit,
    month,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    transform,
    trunc,
    unix_seconds,
    year,
    zip_with,
)

MONTH = "transaction_month"
SECONDS_PER_DAY = 86_400


def truncate_to_month(column: Column | str = "transaction_date") -> Column:
    """Truncate a date to the first of the month, aliased as ``transaction_month``; null if the date is null."""
    return trunc(column, "month").alias(MONTH)


def in_days(column: str, days: Collection[date | None]) -> Column:
    """Return true where ``column`` is in ``days``. A None entry matches null dates."""
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(day for day in days if day)
    )
    is_listed = expr(f"{column} IN ({date_literals})" if date_literals else "false")
    return is_listed | isnull(column) if None in days else is_listed


def in_months(months: Collection[date | None]) -> Column:
    """Return true where ``transaction_month`` is in ``months``. A None entry matches null months."""
    return in_days(MONTH, months)


def month_index(column: Column | str) -> Column:
    """Return the number of months since year zero, so consecutive calendar months differ by one."""
    return year(column) * 12 + month(column)


def explode_months(start: Column | str, end: Column | str) -> Column:
    """Generate one row for the first day of each month from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), month_index(end) - month_index(start))
    return explode(
        transform(offsets, lambda offset: add_months(trunc(start, "month"), offset))
    )


def days_until(as_of: date, column: Column | str) -> Column:
    """Return the number of days from ``column`` to ``as_of``; negative for dates after ``as_of``."""
    return datediff(lit(as_of), column)


def is_on_or_before(cutoff_date: date) -> Column:
    """Return true for transactions on or before ``cutoff_date``. Null dates do not pass the filter."""
    return col("transaction_date") <= lit(cutoff_date)


def is_dated() -> Column:
    """Return true where ``transaction_date`` is not null."""
    return col("transaction_date").isNotNull()


def instant(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds; null for None."""
    return timestamp_micros(lit(micros).cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def collect_transaction_dates() -> Column:
    """Collect a group's distinct transaction dates into a sorted ``days`` array; at most one per calendar day."""
    return sort_array(collect_set("transaction_date")).alias("days")


def day_gaps(dates: str) -> Column:
    """Return the gaps in days between consecutive dates of a sorted, non-empty array."""
    gap_count = size(dates) - 1
    return zip_with(
        F.slice(dates, 2, gap_count),
        F.slice(dates, 1, gap_count),
        lambda a, b: datediff(a, b),
    )
