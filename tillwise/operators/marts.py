"""Member facts (recency, frequency, spend) and the monthly marts built on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from tillwise.functions.dates import MONTH, days_until, truncate_to_month
from tillwise.functions.numbers import integer_divide
from tillwise.operators.layout import reduce_by_range
from tillwise.operators.ranks import (
    MEDIAN,
    build_histogram,
    rank_whole_numbers,
    value_at_quantile,
)

AFFILIATION_GRAIN = (MONTH, "affiliation_type")
MERCHANT_GRAIN = (*AFFILIATION_GRAIN, "merchant_category", "merchant_name")

# Each member metric and the type of its statistics. Spend needs 64 bits: sums pass 32.
METRIC_TYPES = {"recency": "int", "frequency": "int", "monetary": "bigint"}

SALES_PER_TASK = 1_000_000


def value_metrics(as_of: date) -> list[Column]:
    """Recency, frequency and spend of a group of transactions. Spend is summed exactly, then truncated."""
    return [
        days_until(as_of, F.max("transaction_date")).alias("recency"),
        count("transaction_id").alias("frequency"),
        F.sum("transaction_amount").cast("bigint").alias("monetary"),
    ]


def build_member_facts(
    transactions: DataFrame, as_of: date, grain: Sequence[str] = MERCHANT_GRAIN
) -> DataFrame:
    """The value metrics of each member per group of ``grain``; undated sales form a null month.

    Transactions that have a ``transaction_month`` keep it, and with it any partitioning by that column.
    """
    monthly = (
        transactions
        if MONTH in transactions.columns
        else transactions.withColumn(MONTH, truncate_to_month())
    )
    return monthly.groupBy("gid", *grain).agg(*value_metrics(as_of))


def build_range_partitioned_facts(
    transactions: DataFrame, as_of: date, sales_per_task: int = SALES_PER_TASK
) -> DataFrame:
    """:func:`member_facts` per merchant, cut into ranges of month and member by the shuffle that groups the sales."""
    # Ids are only counted, so their text need not travel.
    counted = when(isnotnull("transaction_id"), True).alias("transaction_id")
    key = ["gid", *(name for name in MERCHANT_GRAIN if name != MONTH)]
    sales = transactions.select(
        truncate_to_month(), *key, counted, "transaction_date", "transaction_amount"
    )
    return reduce_by_range(
        sales, key, lambda rows: build_member_facts(rows, as_of), sales_per_task
    )


def roll_up_facts(
    facts: DataFrame, grain: Sequence[str] = AFFILIATION_GRAIN
) -> DataFrame:
    """Member facts at a coarser grain. Truncated amounts are added, so all grains have equal totals."""
    combine = {"recency": F.min, "frequency": F.sum, "monetary": F.sum}
    return facts.groupBy("gid", *grain).agg(
        *(how(metric).alias(metric) for metric, how in combine.items())
    )


def _sales_measures(
    members: Column, transactions: Column, amount: Column
) -> list[Column]:
    return [
        members.alias("unique_member_count"),
        transactions.alias("total_transaction_count"),
        amount.alias("total_transaction_amount"),
        integer_divide(amount, transactions).alias("avg_transaction_amount"),
        integer_divide(amount, members).alias("avg_member_amount"),
    ]


def build_sales_mart(
    facts: DataFrame, grain: Sequence[str], one_row_per_member: bool = False
) -> DataFrame:
    """Members, transactions, amount and the two truncated averages of each group.

    Set ``one_row_per_member`` when ``grain`` is the facts' own. Members are then counted without being
    shuffled, and only one partial result per task and group leaves the scan.
    """
    members = count("*") if one_row_per_member else count_distinct("gid")
    return facts.groupBy(*grain).agg(
        *_sales_measures(members, F.sum("frequency"), F.sum("monetary"))
    )


def summarise_metrics(
    facts: DataFrame, grain: Sequence[str], metrics: Iterable[str] = METRIC_TYPES
) -> DataFrame:
    """One row of statistics per group and ``metric``, from facts that have one row per member and group.

    Members are counted per value rather than put into a quantile sketch. That makes the median exact, and
    spreads a large group over all tasks, where one task would have to merge a sketch from every other.
    """
    by = [*grain, "metric"]
    values = facts.unpivot(list(grain), list(metrics), "metric", "value")
    ranked = rank_whole_numbers(build_histogram(values, by, "value"), by)
    return ranked.groupBy(*by).agg(
        F.sum("ties").alias("unique_member_count"),
        F.max("total").alias("count"),
        F.sum(col("value") * col("ties")).alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        value_at_quantile(MEDIAN).alias("median"),
    )


def build_statistics_mart(
    summary: DataFrame, grain: Sequence[str], metric: str
) -> DataFrame:
    """The truncated mean, extremes and lower median of one metric over each group's members."""
    kind = METRIC_TYPES[metric]
    return summary.filter(col("metric") == metric).select(
        *grain,
        "unique_member_count",
        integer_divide("sum", "count").cast(kind).alias(f"avg_{metric}"),
        *(
            col(name).cast(kind).alias(f"{name}_{metric}")
            for name in ("min", "max", "median")
        ),
    )


def build_sales_mart_from_summary(
    summary: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """:func:`sales_mart` from the sums that a summary already holds, without another pass over the facts."""
    frequency, monetary = (
        F.max(when(col("metric") == metric, col("sum")))
        for metric in ("frequency", "monetary")
    )
    return summary.groupBy(*grain).agg(
        *_sales_measures(F.max("unique_member_count"), frequency, monetary)
    )


def build_date_range_mart(transactions: DataFrame) -> DataFrame:
    """The first and last day with a transaction in each month."""
    day = col("transaction_date")
    return transactions.groupBy(truncate_to_month(day)).agg(
        F.min(day).alias("start_date"), F.max(day).alias("end_date")
    )


def age_facts(facts: DataFrame, days: int) -> DataFrame:
    """The same facts for an as-of date that is ``days`` later."""
    return facts.withColumn("recency", col("recency") + days)


def age_summary(summary: DataFrame, days: int) -> DataFrame:
    """The same summary for an as-of date that is ``days`` later."""
    shift = when(col("metric") == "recency", days).otherwise(0)
    moved = {name: col(name) + shift for name in ("min", "max", "median")}
    return summary.withColumns({**moved, "sum": col("sum") + col("count") * shift})
