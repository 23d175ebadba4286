"""Detect stored transactions that pass the quality rules but distort the data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tillwise.functions.dates import MONTH, is_dated, month_index, truncate_to_month
from tillwise.functions.keys import prepend_key_hash
from tillwise.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, leader, safe_divide
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranks import (
    MEDIAN,
    build_histogram,
    compute_quantiles,
    rank_values,
    rank_whole_numbers,
)
from tillwise.plans.transactions import read_ledger
from tillwise.sources.scratch import checkpointed


def find_redated_transactions(transactions: DataFrame) -> DataFrame:
    """Return sales stored under multiple dates, with the total amount of all versions except the latest."""
    date_col = col("transaction_date")
    sales = (
        transactions.filter(isnotnull("transaction_id") & is_dated())
        .groupBy(*prepend_key_hash(["gid", "transaction_id"]))
        .agg(
            count("*").alias("date_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.max(struct("_ingest_dt", date_col, "transaction_amount")).alias(
                "standing"
            ),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    return sales.filter("date_count > 1").select(
        "gid",
        "transaction_id",
        "date_count",
        "first_date",
        "last_date",
        col("standing.transaction_date").alias("standing_date"),
        (col("amount") - col("standing.transaction_amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("surplus_amount"),
        (month_index("first_date") != month_index("last_date")).alias("crosses_month"),
    )


def find_amount_outliers(transactions: DataFrame, deviations: int = 20) -> DataFrame:
    """Return transactions more than ``deviations`` median absolute deviations above their merchant's median.

    Both medians are exact and are computed from a single histogram of amounts, so the transactions
    themselves are scanned twice and never shuffled.
    """
    merchant_key = ["merchant_name"]
    histogram = checkpointed(
        build_histogram(transactions, merchant_key, "transaction_amount")
    )
    medians = compute_quantiles(
        rank_values(histogram, merchant_key), merchant_key, {"median_amount": MEDIAN}
    )
    abs_deviations = join_lookup(histogram, medians, merchant_key).withColumn(
        "value", F.abs(col("value") - col("median_amount")).cast(MONEY_TYPE)
    )
    group_cols = [*merchant_key, "median_amount"]
    merchant_stats = compute_quantiles(
        rank_values(abs_deviations, group_cols),
        group_cols,
        {"median_deviation": MEDIAN},
    )
    threshold = col("median_amount") + deviations * col("median_deviation")
    candidates = transactions.select(
        *TRANSACTION_KEY, *merchant_key, "transaction_amount"
    )
    return (
        join_lookup(
            candidates,
            merchant_stats.filter("median_deviation > 0"),
            merchant_key,
            "inner",
        )
        .filter(col("transaction_amount") > threshold)
        .select(*candidates.columns, "median_amount", "median_deviation")
    )


def find_shared_card_suspects(
    transactions: DataFrame, times_median: int = 10
) -> DataFrame:
    """Return member IDs whose monthly purchase count is at least ``times_median`` times that month's median."""
    member_month_key = ["gid", MONTH]
    dated_sales = transactions.filter(is_dated()).withColumn(MONTH, truncate_to_month())
    member_totals = checkpointed(
        dated_sales.groupBy(*member_month_key).agg(
            count("*").alias("purchase_count"),
            F.sum("transaction_amount").alias("amount"),
        )
    )
    ranked = rank_whole_numbers(
        build_histogram(member_totals, [MONTH], "purchase_count"), [MONTH]
    )
    medians = compute_quantiles(ranked, [MONTH], {"median_count": MEDIAN})
    monthly_stats = medians.join(
        member_totals.groupBy(MONTH).agg(F.sum("amount").alias("month_amount")), MONTH
    )
    suspects = join_lookup(member_totals, monthly_stats, [MONTH]).filter(
        col("purchase_count") >= times_median * col("median_count")
    )

    date_col = "transaction_date"
    place_col = "place_name"
    activity_stats = (
        join_lookup(
            dated_sales.select(*member_month_key, date_col, place_col),
            suspects.select(*member_month_key),
            member_month_key,
            "left_semi",
        )
        .groupingSets(
            [[*member_month_key, date_col], [*member_month_key, place_col]],
            *member_month_key,
            date_col,
            place_col,
        )
        .agg(count("*").alias("rows"))
        .groupBy(*member_month_key)
        .agg(
            count(place_col).alias("place_count"),
            leader(date_col, "rows", isnotnull(date_col)).alias("busiest_date"),
            F.max(when(isnotnull(date_col), col("rows"))).alias("busiest_count"),
        )
    )
    return suspects.join(activity_stats, member_month_key).select(
        *member_month_key,
        "purchase_count",
        "median_count",
        "place_count",
        "busiest_date",
        "busiest_count",
        safe_divide("amount", "month_amount").alias("amount_share"),
    )


def run_redated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are double-counted because a date correction created a new transaction key."""
    return find_redated_transactions(read_ledger(spark, data_dir))


def run_amount_outliers(
    spark: SparkSession, data_dir: str, deviations: int = 20
) -> DataFrame:
    """Flag transactions far above their merchant's median amount."""
    return find_amount_outliers(read_ledger(spark, data_dir), deviations)


def run_shared_card_suspects(
    spark: SparkSession, data_dir: str, times_median: int = 10
) -> DataFrame:
    """Find member IDs that are likely shared, such as house cards, and their share of monthly sales."""
    return find_shared_card_suspects(read_ledger(spark, data_dir), times_median)
