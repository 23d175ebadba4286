"""Sales by merchant and month: subtotals, growth, market share, top members and concentration."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    greatest,
    grouping,
    inline,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
    year,
)

from tillwise.functions.dates import MONTH, is_dated, month_index, truncate_to_month
from tillwise.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    quantile_position,
    safe_divide,
)
from tillwise.operators import marts
from tillwise.operators.ranks import build_histogram, rank_values
from tillwise.operators.tasks import estimate_task_count
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger

ROLLUP_GRAINS = {
    "total": (),
    "month": (MONTH,),
    "month_affiliation": (MONTH, "affiliation_type"),
    "month_category": (MONTH, "merchant_category"),
    "month_category_merchant": (MONTH, "merchant_category", "merchant_name"),
    "category_merchant": ("merchant_category", "merchant_name"),
}
ROLLUP_SALES_PER_TASK = 250_000


def build_sales_rollup(
    facts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Roll up merchant facts into sales measures at six grains, with distinct member counts at each.

    Facts are first repartitioned by member; rows per member are bounded by the number of months and merchants.
    Their six copies are then aggregated within each task, whereas grouping sets with a distinct count would
    shuffle them all. Each task holds one group per member and subtotal, many times the bytes Spark uses to size
    it, so set ``num_partitions`` explicitly for large inputs.
    """
    grain = ("grain", *marts.MERCHANT_GRAIN)
    grain_structs = [
        struct(
            lit(name).alias("grain"),
            *(
                when(lit(column in grain_cols), col(column)).alias(column)
                for column in marts.MERCHANT_GRAIN
            ),
        )
        for name, grain_cols in ROLLUP_GRAINS.items()
    ]
    by_member = (
        facts.repartition(num_partitions, "gid")
        if num_partitions
        else facts.repartition("gid")
    )
    exploded = by_member.select(
        "gid", *marts.METRIC_TYPES, inline(array(*grain_structs))
    )
    return marts.build_sales_mart(
        marts.roll_up_facts(exploded, grain), grain, one_row_per_member=True
    )


def sales_growth(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's monthly sales, month-on-month and year-on-year growth, and year-to-date total."""
    monthly = (
        transactions.filter(is_dated())
        .groupBy("merchant_name", truncate_to_month())
        .agg(money_total().alias("total_amount"))
    )
    month_window = Window.partitionBy("merchant_name").orderBy(month_index(MONTH))
    month_ago, year_ago = (
        F.max("total_amount").over(month_window.rangeBetween(-lag, -lag))
        for lag in (1, 12)
    )
    ytd_window = Window.partitionBy("merchant_name", year(MONTH)).orderBy(MONTH)
    return monthly.withColumns(
        {
            "previous_month_amount": month_ago,
            "previous_year_amount": year_ago,
            "month_growth": safe_divide(col("total_amount") - month_ago, month_ago),
            "year_growth": safe_divide(col("total_amount") - year_ago, year_ago),
            "year_to_date_amount": F.sum("total_amount").over(ytd_window),
        }
    )


def compute_category_market_share(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's monthly share of category spend and members, and its rank by spend."""
    category_cols = [MONTH, "merchant_category"]
    merchant_cols = [*category_cols, "merchant_name"]
    totals = (
        transactions.filter(is_dated())
        .withColumn(MONTH, truncate_to_month())
        .groupingSets([merchant_cols, category_cols], *merchant_cols)
        .agg(
            money_total().alias("total_amount"),
            count_distinct("gid").alias("member_count"),
            (grouping("merchant_name") == 1).alias("is_category"),
        )
    )
    category_window = Window.partitionBy(*category_cols)

    def share_of(measure: str) -> Column:
        return safe_divide(
            measure, F.max(when(col("is_category"), col(measure))).over(category_window)
        )

    return (
        totals.withColumns(
            {
                "amount_share": share_of("total_amount"),
                "member_share": share_of("member_count"),
            }
        )
        .filter("NOT is_category")
        .drop("is_category")
        .withColumn(
            "amount_rank", rank().over(category_window.orderBy(desc("total_amount")))
        )
    )


def get_top_members(transactions: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` members by spend per merchant and month, with their share of its sales.

    Spark applies the limit in each task before the ranking shuffle, so no task receives all of a merchant's
    members. To keep that optimization, merchant totals are aggregated separately instead of over the window.
    """
    group_cols = [MONTH, "merchant_name"]
    dated = transactions.filter(is_dated()).withColumn(MONTH, truncate_to_month())
    member_totals = dated.groupBy(*group_cols, "gid").agg(
        money_total().alias("total_amount"),
        F.count("transaction_id").alias("frequency"),
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("total_amount"), "gid")
    top_members = member_totals.withColumn(
        "member_rank", row_number().over(window)
    ).filter(col("member_rank") <= count)
    merchant_totals = dated.groupBy(*group_cols).agg(
        money_total().alias("merchant_amount")
    )
    return top_members.join(merchant_totals, group_cols).select(
        *group_cols,
        "member_rank",
        "gid",
        "total_amount",
        "frequency",
        safe_divide("total_amount", "merchant_amount").alias("amount_share"),
    )


def compute_spend_concentration(transactions: DataFrame) -> DataFrame:
    """Compute the exact top 1% share, top 20% share and Gini coefficient of member spend."""
    group_cols = [MONTH, "affiliation_type"]
    member_spend = (
        transactions.filter(is_dated())
        .groupBy(truncate_to_month(), "affiliation_type", "gid")
        .agg(F.sum("transaction_amount").alias("spend"))
    )
    spend, ties, count_below, member_count = map(
        col, ("value", "ties", "below", "total")
    )
    total_amount = F.sum(spend * ties)

    def top_share(fraction: Fraction) -> Column:
        remaining_slots = quantile_position(fraction, member_count) - (
            member_count - count_below - ties
        )
        return safe_divide(
            F.sum(spend * greatest(lit(0), least(ties, remaining_slots))), total_amount
        )

    # Sum of the Gini weights (2i - n - 1) over the ranks occupied by tied spend values.
    weight = ties.cast("double") * (2 * count_below + ties - member_count)
    return (
        rank_values(build_histogram(member_spend, group_cols, "spend"), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(ties).alias("member_count"),
            total_amount.cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            top_share(Fraction(1, 100)).alias("top_1_share"),
            top_share(Fraction(1, 5)).alias("top_20_share"),
            safe_divide(
                F.sum(weight * spend.cast("double")) / F.sum(ties), total_amount
            ).alias("gini"),
        )
    )


def run_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales measures and all their subtotals in one table."""
    ledger = read_ledger(spark, data_dir)
    num_partitions = estimate_task_count(spark, ledger.count(), ROLLUP_SALES_PER_TASK)
    return build_sales_rollup(
        marts.build_range_partitioned_facts(ledger, LEDGER_CLOSE.as_of), num_partitions
    )


def run_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-on-month and year-on-year growth per merchant."""
    return sales_growth(read_ledger(spark, data_dir))


def run_category_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's monthly market share and rank within its category."""
    return compute_category_market_share(read_ledger(spark, data_dir))


def run_top_members_per_merchant(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report the highest-spending members per merchant and month."""
    return get_top_members(read_ledger(spark, data_dir), count)


def run_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of member spend by month and affiliation type."""
    return compute_spend_concentration(read_ledger(spark, data_dir))
