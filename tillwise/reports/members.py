"""Member-level reports: rolling value, share of wallet, win-back audiences and purchase intervals.

Every report first aggregates a member's transactions by day, month or merchant. This limits skew: rows per
member are bounded by the number of dates or merchants, even for the house card.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    get,
    isnotnull,
    last_day,
    lead,
    lit,
    size,
    sort_array,
    trunc,
    when,
)

from tillwise.functions.dates import (
    MONTH,
    is_on_or_before,
    days_until,
    explode_months,
    day_gaps,
    truncate_to_month,
    collect_transaction_dates,
)
from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    leader,
    money_total,
    quantile_position,
    safe_divide,
)
from tillwise.labels import IN_GROUP, OTHER
from tillwise.operators.ranks import MEDIAN
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger

# Minimum number of in-group purchase days for a member to count as a regular in a category.
MIN_REGULAR_PURCHASE_DAYS = 3


def compute_rolling_value(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end recency and trailing three-month activity, starting from each member's first purchase."""
    active_months = (
        transactions.filter(is_on_or_before(as_of))
        .groupBy("gid", truncate_to_month())
        .agg(
            F.max("transaction_date").alias("last_day"),
            count("transaction_id").alias("frequency"),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    next_active = lead(MONTH).over(Window.partitionBy("gid").orderBy(MONTH))
    snapshots = active_months.withColumn(
        "idle_until", coalesce(date_sub(next_active, 1), lit(as_of))
    ).select("*", explode_months(MONTH, "idle_until").alias("snapshot_month"))
    trailing_window = (
        Window.partitionBy("gid").orderBy("snapshot_month").rowsBetween(-2, 0)
    )
    frequency, amount = (
        F.sum(when(col("snapshot_month") == col(MONTH), col(name)).otherwise(0)).over(
            trailing_window
        )
        for name in ("frequency", "amount")
    )
    return snapshots.select(
        "gid",
        "snapshot_month",
        datediff(last_day("snapshot_month"), "last_day").alias("recency"),
        frequency.alias("frequency_3m"),
        amount.cast(MONEY_TOTAL_TYPE).alias("amount_3m"),
    )


def compute_wallet_share(transactions: DataFrame) -> DataFrame:
    """Compute the in-group share of spend and the top competitor for each member and category."""
    in_group = col("affiliation_type") == IN_GROUP
    spend_by_rival = transactions.groupBy(
        "gid", "merchant_category", when(~in_group, col("merchant_name")).alias("rival")
    ).agg(F.sum("transaction_amount").alias("amount"))
    is_rival = isnotnull("rival")
    total_amount = money_total("amount")
    in_group_amount = money_total("amount", ~is_rival)
    return spend_by_rival.groupBy("gid", "merchant_category").agg(
        total_amount.alias("total_amount"),
        in_group_amount.alias("in_group_amount"),
        safe_divide(in_group_amount, total_amount).alias("in_group_share"),
        leader("rival", "amount", is_rival).alias("top_rival"),
        F.max(when(is_rival, col("amount")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("rival_amount"),
    )


def build_win_back_audience(transactions: DataFrame, as_of: date) -> DataFrame:
    """Find former regulars in each category who bought only from competitors in the last three calendar months."""
    in_group = col("affiliation_type") == IN_GROUP
    lookback_start = add_months(trunc(lit(as_of), "month"), -2)
    is_relevant = (col("merchant_category") != OTHER) & (
        in_group | (col("transaction_date") >= lookback_start)
    )
    spend_by_day_or_rival = (
        transactions.filter(is_on_or_before(as_of) & is_relevant)
        .groupBy(
            "gid",
            "merchant_category",
            when(in_group, col("transaction_date")).alias("day"),
            when(~in_group, col("merchant_name")).alias("rival"),
        )
        .agg(F.sum("transaction_amount").alias("amount"))
    )
    is_rival = isnotnull("rival")
    members = spend_by_day_or_rival.groupBy("gid", "merchant_category").agg(
        count("day").alias("in_group_days"),
        F.max("day").alias("last_in_group_date"),
        money_total("amount", ~is_rival).alias("in_group_amount"),
        money_total("amount", is_rival).alias("recent_outside_amount"),
        leader("rival", "amount", is_rival).alias("top_rival"),
    )
    has_churned = (col("last_in_group_date") < lookback_start) & isnotnull("top_rival")
    return members.filter(
        (col("in_group_days") >= MIN_REGULAR_PURCHASE_DAYS) & has_churned
    )


def purchase_gaps(transactions: DataFrame, as_of: date) -> DataFrame:
    """Summarize the gaps between purchase days per member and category, and flag overdue purchases."""
    purchase_dates = (
        transactions.filter(is_on_or_before(as_of))
        .groupBy("gid", "merchant_category")
        .agg(collect_transaction_dates())
    )
    recency = days_until(as_of, array_max("days"))
    with_gaps = purchase_dates.select(
        "gid", "merchant_category", "days", sort_array(day_gaps("days")).alias("gaps")
    )
    gap_count = size("gaps")
    median_gap = get("gaps", (quantile_position(MEDIAN, gap_count) - 1).cast("int"))
    return with_gaps.select(
        "gid",
        "merchant_category",
        size("days").cast("bigint").alias("purchase_days"),
        safe_divide(datediff(array_max("days"), array_min("days")), gap_count).alias(
            "avg_gap"
        ),
        median_gap.alias("median_gap"),
        array_max("gaps").alias("max_gap"),
        recency.alias("recency"),
        (recency > 2 * median_gap).alias("overdue"),
    )


def run_member_rolling_value(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report month-end snapshots of each member's recency, frequency and spend, including inactive months."""
    return compute_rolling_value(read_ledger(spark, data_dir), as_of)


def run_wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the group's share of each member's spend per category."""
    return compute_wallet_share(read_ledger(spark, data_dir))


def run_win_back_audience(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report the members to target in a win-back campaign, with the top competitor for each."""
    return build_win_back_audience(read_ledger(spark, data_dir), as_of)


def run_purchase_gaps(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report each member's purchase intervals per category, for scheduling reminders."""
    return purchase_gaps(read_ledger(spark, data_dir), as_of)
