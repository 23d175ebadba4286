"""Cross-merchant reports: audience overlap, frequent itemsets and merchant switching."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lag,
    lit,
    size,
    sort_array,
)

from tillwise.functions.dates import MONTH, is_dated, truncate_to_month
from tillwise.functions.numbers import leader, money_total, safe_divide
from tillwise.operators.baskets import (
    filter_named_merchants,
    build_baskets,
    count_co_occurrences,
)
from tillwise.operators.joins import Lookup
from tillwise.plans.transactions import read_ledger
from tillwise.sources.scratch import checkpointed


def compute_merchant_overlap(transactions: DataFrame) -> DataFrame:
    """Compute the monthly shared member count, Jaccard index and lift for merchant pairs that share members."""
    baskets = checkpointed(
        build_baskets(
            filter_named_merchants(transactions.filter(is_dated())), truncate_to_month()
        ).drop("gid")
    )
    audiences = (
        baskets.select(MONTH, explode("merchants").alias("merchant"))
        .groupBy(MONTH, "merchant")
        .count()
    )
    monthly_totals = baskets.groupBy(MONTH).agg(count("*").alias("all_members"))
    audience_lookup = Lookup.of(audiences, [MONTH, "merchant"])
    pairs = checkpointed(count_co_occurrences(baskets, [MONTH]))
    for side in "ab":
        joined = audience_lookup.join_to(
            pairs.withColumn("merchant", col(f"merchant_{side}"))
        )
        pairs = joined.withColumnRenamed("count", f"members_{side}")
    shared, members_a, members_b = map(col, ("shared", "members_a", "members_b"))
    return (
        Lookup.of(monthly_totals, [MONTH])
        .join_to(pairs)
        .select(
            MONTH,
            "merchant_a",
            "merchant_b",
            members_a,
            members_b,
            shared.alias("shared_members"),
            safe_divide(shared, members_a + members_b - shared).alias("jaccard"),
            safe_divide(
                shared.cast("double") * col("all_members"),
                members_a.cast("double") * members_b,
            ).alias("lift"),
        )
    )


def mine_frequent_merchant_sets(
    transactions: DataFrame,
    min_share: Fraction = Fraction(1, 100),
    min_baskets: int = 5,
) -> DataFrame:
    """Mine all frequent merchant sets from members' monthly baskets using parallel FP-growth."""
    purchases = filter_named_merchants(transactions.filter(is_dated()))
    baskets = checkpointed(
        build_baskets(purchases, truncate_to_month()).select("merchants")
    )
    total_baskets = baskets.count()
    min_count = max(math.ceil(min_share * total_baskets), min_baskets)
    # FPGrowth uses ceil(minSupport * count); subtract 0.5 so floating-point error cannot raise the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(total_baskets, 1))
    itemsets = (
        FPGrowth(itemsCol="merchants", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("merchants"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        safe_divide("freq", lit(total_baskets)).alias("basket_share"),
    )


def compute_merchant_switching(transactions: DataFrame) -> DataFrame:
    """Aggregate transitions between members' top merchants in consecutive months, per category."""
    partition_cols = ["gid", "merchant_category"]
    spend = (
        transactions.filter(is_dated())
        .groupBy(*partition_cols, truncate_to_month(), "merchant_name")
        .agg(F.sum("transaction_amount").alias("amount"))
    )
    # Each key has at most one row per month and merchant. One shuffle serves both the aggregation and the window.
    top_merchants = (
        spend.repartition(*partition_cols)
        .groupBy(*partition_cols, MONTH)
        .agg(
            leader("merchant_name", "amount").alias("to_merchant"),
            F.max("amount").alias("amount"),
        )
    )
    window = Window.partitionBy(*partition_cols).orderBy(MONTH)
    lag_cols = {
        "from_merchant": lag("to_merchant").over(window),
        "from_month": lag(MONTH).over(window),
    }
    return (
        top_merchants.withColumns(lag_cols)
        .filter(add_months("from_month", 1) == col(MONTH))
        .groupBy(MONTH, "merchant_category", "from_merchant", "to_merchant")
        .agg(
            count("*").alias("member_count"),
            money_total("amount").alias("total_amount"),
        )
    )


def run_merchant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly audience overlap between merchants."""
    return compute_merchant_overlap(read_ledger(spark, data_dir))


def run_frequent_merchant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent merchant sets as candidates for joint offers."""
    return mine_frequent_merchant_sets(read_ledger(spark, data_dir))


def run_merchant_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly member switching between merchants within each category."""
    return compute_merchant_switching(read_ledger(spark, data_dir))
