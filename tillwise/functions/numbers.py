"""Money and ratio expressions that give the same result with ANSI mode on or off."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    lit,
    struct,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money_total(
    amount: Column | str = "transaction_amount", where: Column | None = None
) -> Column:
    """Return the exact sum of ``amount`` over the rows matching ``where``; 0 if there are none."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def count_total(count: Column | str, where: Column | None = None) -> Column:
    """Return the sum of partial counts over the rows matching ``where``; 0 if there are none."""
    filtered_count = (
        _to_column(count) if where is None else when(where, _to_column(count))
    )
    return coalesce(F.sum(filtered_count), lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double; null if ``divisor`` is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the exact quotient truncated toward zero; null if ``divisor`` is 0."""
    return call_function(
        "div", _to_column(dividend), when(_to_column(divisor) != 0, _to_column(divisor))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at 0 or 1 and never yield NaN."""
    return 1 / (1 + exp(-log_odds))


def quantile_position(fraction: Fraction, count: Column | str) -> Column:
    """Compute ``ceil(fraction * count)`` with integer arithmetic, since floating point could be off by one."""
    scaled = _to_column(count).cast("bigint") * fraction.numerator + (
        fraction.denominator - 1
    )
    return integer_divide(scaled, lit(fraction.denominator))


def leader(
    name: Column | str, amount: Column | str, where: Column | None = None
) -> Column:
    """Return the ``name`` with the highest ``amount`` in a group (argmax), breaking ties by ascending name."""
    sort_key = struct(
        (-_to_column(amount)).alias("rank"), _to_column(name).alias("name")
    )
    return F.min(sort_key if where is None else when(where, sort_key))["name"]
