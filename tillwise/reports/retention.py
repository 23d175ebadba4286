"""Member acquisition, retention and churn reports by cohort, merchant and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillwise.functions.dates import (
    MONTH,
    is_on_or_before,
    explode_months,
    day_gaps,
    month_index,
    truncate_to_month,
    collect_transaction_dates,
)
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, money_total, safe_divide
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def _fill_missing_months(monthly: DataFrame, group_col: str, as_of: date) -> DataFrame:
    """Fill missing months with zeros, from each group's first month through ``as_of``."""
    measures = [name for name in monthly.columns if name not in (group_col, MONTH)]
    next_active = lead(MONTH).over(Window.partitionBy(group_col).orderBy(MONTH))
    exploded = monthly.withColumn(
        "idle_until", coalesce(date_sub(next_active, 1), lit(as_of))
    ).select("*", explode_months(MONTH, "idle_until").alias("month"))
    is_source_month = col("month") == col(MONTH)
    return exploded.select(
        group_col,
        col("month").alias(MONTH),
        *(
            when(is_source_month, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def compute_cohort_retention(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by the month of first purchase."""
    member_months = (
        transactions.filter(is_on_or_before(as_of))
        .groupBy("gid", truncate_to_month())
        .agg(money_total().alias("amount"))
    )
    monthly = (
        member_months.withColumn(
            "cohort_month", F.min(MONTH).over(Window.partitionBy("gid"))
        )
        .groupBy("cohort_month", MONTH)
        .agg(
            count("*").alias("active_members"),
            money_total("amount").alias("total_amount"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy(MONTH)
    cohort_size = first("active_members").over(cohort_window)
    return _fill_missing_months(monthly, "cohort_month", as_of).select(
        "cohort_month",
        (month_index(MONTH) - month_index("cohort_month")).alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_members",
        safe_divide("active_members", cohort_size).alias("retention"),
        col("total_amount").cast(MONEY_TOTAL_TYPE),
        safe_divide(F.sum("total_amount").over(cohort_window), cohort_size).alias(
            "cumulative_per_member"
        ),
    )


def compute_member_lifecycle(transactions: DataFrame, as_of: date) -> DataFrame:
    """Count new, retained, returning and lost members per merchant and month."""
    visits = (
        transactions.filter(is_on_or_before(as_of))
        .select("merchant_name", "gid", truncate_to_month())
        .distinct()
    )
    previous_visit = lag(MONTH).over(
        Window.partitionBy("merchant_name", "gid").orderBy(MONTH)
    )
    month_gap = col("months_away")
    monthly = (
        visits.withColumn(
            "months_away", month_index(MONTH) - month_index(previous_visit)
        )
        .groupBy("merchant_name", MONTH)
        .agg(
            count("*").alias("active_members"),
            count_if(month_gap.isNull()).alias("new_members"),
            count_if(month_gap == 1).alias("retained_members"),
            count_if(month_gap > 1).alias("returning_members"),
        )
    )
    previous_active_count = lag("active_members", 1, 0).over(
        Window.partitionBy("merchant_name").orderBy(MONTH)
    )
    return _fill_missing_months(monthly, "merchant_name", as_of).withColumn(
        "lost_members", previous_active_count - col("retained_members")
    )


def count_rolling_active_members(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute exact daily counts of members with a purchase in the trailing 1, 7 and 30 days.

    Each purchase day starts an active interval that ends after the window length or at the next purchase day.
    A member's intervals never overlap, so a running total of start and end events counts distinct members
    without exploding each purchase into every window that contains it.
    """
    max_span = max(ACTIVITY_WINDOW_DAYS)
    members = (
        transactions.filter(is_on_or_before(as_of))
        .groupBy("affiliation_type", "gid")
        .agg(collect_transaction_dates())
    )
    day_and_gap = arrays_zip(col("days").alias("day"), day_gaps("days").alias("gap"))
    intervals = (
        members.select("affiliation_type", inline(day_and_gap))
        .groupBy("affiliation_type", "day", least("gap", lit(max_span)).alias("gap"))
        .agg(count("*").alias("members"))
    )
    events = [
        struct(lit(span).alias("span"), day.alias("event_date"), delta.alias("change"))
        for span in ACTIVITY_WINDOW_DAYS
        for day, delta in (
            (col("day"), col("members")),
            (date_add("day", least("gap", lit(span))), -col("members")),
        )
    ]
    daily_deltas = (
        intervals.select("affiliation_type", inline(array(*events)))
        .filter(col("event_date") <= lit(as_of))
        .groupBy("affiliation_type", "event_date")
        .agg(
            *(
                expr(f"sum(if(span = {span}, change, 0)) AS change_{span}")
                for span in ACTIVITY_WINDOW_DAYS
            )
        )
    )
    running_window = Window.partitionBy("affiliation_type").orderBy("event_date")
    counts = {
        f"members_{span}d": F.sum(f"change_{span}").over(running_window)
        for span in ACTIVITY_WINDOW_DAYS
    }
    valid_until = coalesce(
        date_sub(lead("event_date").over(running_window), 1), lit(as_of)
    )
    running_totals = daily_deltas.withColumns(
        {**counts, "days_held": datediff(valid_until, "event_date")}
    )
    return running_totals.withColumn(
        "offset", explode(sequence(lit(0), "days_held"))
    ).select(
        "affiliation_type",
        date_add("event_date", "offset").alias("activity_date"),
        *counts,
    )


def run_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report retention and cumulative spend per monthly cohort."""
    return compute_cohort_retention(read_ledger(spark, data_dir), as_of)


def run_member_lifecycle(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report monthly member acquisition and churn per merchant."""
    return compute_member_lifecycle(read_ledger(spark, data_dir), as_of)


def run_rolling_active_members(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Report daily, weekly and monthly active members by affiliation type."""
    return count_rolling_active_members(read_ledger(spark, data_dir), as_of)
