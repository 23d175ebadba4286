"""Exact ranks and quantiles for groups that are too large to sort in one task.

First count rows per value with :func:`build_histogram`. Then rank the values within each group using either
ranking function, and select quantiles with :func:`compute_quantiles` or :func:`value_at_quantile`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from tillwise.functions.numbers import quantile_position
from tillwise.sources.scratch import checkpointed

MEDIAN = Fraction(1, 2)

_BUCKETS_PER_LOG_UNIT = 256


def log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving bucket about 0.4% wide; all 38-digit numbers fit in 45,000 buckets."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def build_histogram(df: DataFrame, by: Sequence[str], value: Column | str) -> DataFrame:
    """Return each distinct ``value`` per group, with its row count as ``ties``."""
    value_col = col(value) if isinstance(value, str) else value
    return df.groupBy(*by, value_col.alias("value")).agg(count("*").alias("ties"))


def rank_whole_numbers(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the row count ``below`` each value and the group ``total`` to :func:`build_histogram` output, ignoring nulls.

    Intended for days, counts and truncated amounts, which have low cardinality regardless of group size:
    days are bounded by the calendar, and k distinct natural numbers sum to at least k(k-1)/2.
    """
    window = Window.partitionBy(*by).orderBy("value")
    non_null_count = when(isnotnull("value"), col("ties"))
    cumulative_count = F.sum(non_null_count).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(non_null_count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {"below": cumulative_count - non_null_count, "total": total}
    )


def rank_values(
    counts: DataFrame, by: Sequence[str], band: Column | None = None
) -> DataFrame:
    """Rank like :func:`rank_whole_numbers`, but for non-null values of any cardinality.

    A running total over a whole group would run in one task, so it is computed within bands of adjacent
    values and then across the bounded set of band totals. ``band`` may be any expression that is
    monotonically non-decreasing in the value.
    """
    banded = counts.withColumn(
        "band", log_bucket(col("value")) if band is None else band
    )
    group_window = Window.partitionBy(*by)
    band_offsets = (
        banded.groupBy(*by, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *(col(name).alias(f"_{name}") for name in (*by, "band")),
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_window = (
        Window.partitionBy(*by, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_ranks = banded.withColumn(
        "below", F.sum("ties").over(band_window) - col("ties")
    )
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in (*by, "band")]
    return local_ranks.join(band_offsets, join_condition).select(
        *by, "value", "ties", (col("below_band") + col("below")).alias("below"), "total"
    )


def value_at_quantile(quantile: Fraction) -> Column:
    """Return an aggregate that selects the ranked value at position ``ceil(quantile * total)`` in ascending order."""
    reaches_quantile = col("below") + col("ties") >= quantile_position(
        quantile, "total"
    )
    return F.min(when(reaches_quantile, col("value")))


def compute_quantiles(
    ranked: DataFrame, by: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Aggregate ranked values to one row per group, with a column for each named quantile."""
    return ranked.groupBy(*by).agg(
        *(
            value_at_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each named amount, excluding the current row. Keys must not be null.

    Rows are split into range partitions of similar size. Sums are computed within each partition and then across
    partition totals, so groups may be of any size. If ``by`` is empty, all rows form one group.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    range_key = [*by, "_range"]

    def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    group_window = Window.partitionBy(*by).orderBy("_range")
    range_window = Window.partitionBy(*range_key).orderBy(*order)
    range_totals = partitioned.groupBy(*range_key).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = range_totals.select(
        *range_key, *(sum_preceding(name, group_window).alias(name) for name in amounts)
    )
    running_totals = (
        (col(name) + sum_preceding(amount, range_window)).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned.join(offsets, range_key).select(*df.columns, *running_totals)
