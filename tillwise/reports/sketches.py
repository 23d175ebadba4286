"""Approximate reports. Each task aggregates its rows into fixed-size sketches, and only those are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    forall,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
)

from tillwise.functions.dates import MONTH, is_dated, truncate_to_month
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, money_total
from tillwise.operators.baskets import filter_named_merchants
from tillwise.operators.feeds import invoice_rows, normalise_receipts
from tillwise.operators.joins import join_lookup
from tillwise.operators.ranks import add_running_totals
from tillwise.plans.transactions import read_ledger
from tillwise.sources.readers import Sources
from tillwise.sources.scratch import checkpointed
from tillwise.sources.store import TableStore

# 2**14 registers or samples give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# Block size for the merchant self-join. All merchant pairs from two blocks are computed together.
_MERCHANTS_PER_BLOCK = 64

PERIODS = ("month", "quarter", "year")
PERCENT_LEVELS = (10, 25, 50, 75, 90, 99)
# Doubles preserve cent precision for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 1e13

# The frequent-items sketch is accurate to within 0.1% of a load's row count. A 0.75% threshold therefore
# reports every id with at least 1% of the rows and none with less than 0.5%.
MAX_TRACKED_IDS = 4096
HEAVY_HITTER_THRESHOLD = 0.0075


def build_reach_sketches(transactions: DataFrame) -> DataFrame:
    """Aggregate a row count and a mergeable HyperLogLog sketch of member ids per month and merchant."""
    return (
        transactions.filter(is_dated())
        .groupBy(truncate_to_month(), "merchant_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("gid", SKETCH_BITS).alias("members"),
        )
    )


def estimate_member_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per period and merchant. A null ``merchant_name`` marks the period total."""
    period_structs = [
        struct(
            lit(grain).alias("period_kind"), trunc(MONTH, grain).alias("period_start")
        )
        for grain in PERIODS
    ]
    period_cols = ["period_kind", "period_start"]
    return (
        sketches.select("*", inline(array(*period_structs)))
        .groupingSets(
            [[*period_cols, "merchant_name"], period_cols],
            *period_cols,
            "merchant_name",
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
        )
    )


def estimate_spend_quantiles(
    transactions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate member spend percentiles per month and category, with relative rank error ``1 / accuracy``.

    The sketch stores doubles, which lose precision beyond fifteen digits. Member spend is rescanned to
    recover the exact decimal values only for groups with an estimate that large.
    """
    group_cols = [MONTH, "merchant_category"]
    member_spend = (
        transactions.filter(is_dated())
        .groupBy(truncate_to_month(), "merchant_category", "gid")
        .agg(money_total().alias("spend"))
    )
    spend_as_double = col("spend").cast("double")
    estimates = percentile_approx(
        spend_as_double, [level / 100 for level in PERCENT_LEVELS], accuracy
    )
    stats_df = checkpointed(
        member_spend.groupBy(*group_cols).agg(
            count("*").alias("member_count"), estimates.alias("estimates")
        )
    )

    is_precise = forall(
        "estimates", lambda estimate: F.abs(estimate) < _DOUBLE_PRECISION_LIMIT
    )
    quantiles_df = stats_df.filter(is_precise).select(
        *group_cols, "member_count", col("estimates").cast(f"array<{MONEY_TOTAL_TYPE}>")
    )
    if not (imprecise_df := stats_df.filter(~is_precise)).isEmpty():
        conditions = (
            spend_as_double >= col("estimates")[i] for i in range(len(PERCENT_LEVELS))
        )
        decimal_values = array(
            *(F.min(when(condition, col("spend"))) for condition in conditions)
        )
        quantiles_df = quantiles_df.union(
            join_lookup(member_spend, imprecise_df, group_cols, "inner")
            .groupBy(*group_cols, "member_count")
            .agg(decimal_values)
        )
    level_values = arrays_zip(
        lit(list(PERCENT_LEVELS)).alias("percent_level"),
        col("estimates").alias("spend_value"),
    )
    return quantiles_df.select("*", inline(level_values)).select(
        *group_cols, "percent_level", "member_count", "spend_value"
    )


def find_heavy_hitters(feed_df: DataFrame) -> DataFrame:
    """Return member ids that account for about 1% or more of a load, with their estimated row counts."""
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    load_stats = (
        feed_df.filter(isnotnull("gid"))
        .groupBy("source_feed", "_ingest_dt")
        .agg(
            count("*").alias("load_rows"),
            expr(f"approx_top_k(gid, {top_k}, {MAX_TRACKED_IDS})").alias("leaders"),
        )
    )
    return (
        load_stats.select("*", inline("leaders").alias("gid", "row_estimate"))
        .filter(col("row_estimate") >= HEAVY_HITTER_THRESHOLD * col("load_rows"))
        .select("source_feed", "_ingest_dt", "gid", "load_rows", "row_estimate")
    )


def estimate_audience_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each merchant pair, using one theta sketch per merchant.

    Transactions are scanned once. The remaining work is linear in the number of output rows and is
    distributed across tasks by a self-join on pairs of merchant blocks.
    """
    sketches = checkpointed(
        filter_named_merchants(transactions)
        .groupBy("merchant_name")
        .agg(theta_sketch_agg("gid", SKETCH_BITS).alias("members"))
    )
    indexed = add_running_totals(sketches, [], ["merchant_name"], place=lit(1))
    blocks = indexed.selectExpr(
        "merchant_name", "members", f"place div {_MERCHANTS_PER_BLOCK}"
    )
    left_df, right_df = (
        blocks.toDF(f"merchant_{side}", f"members_{side}", f"block_{side}")
        for side in "ab"
    )
    last_block = lit(sketches.count() // _MERCHANTS_PER_BLOCK)
    join_keys = ["block_a", "block_b"]
    union_size = theta_sketch_estimate(
        theta_union("members_a", "members_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("members_a", "members_b")
    )
    return (
        left_df.withColumn("block_b", explode(sequence("block_a", last_block)))
        .join(
            right_df.withColumn("block_a", explode(sequence(lit(0), "block_b"))).hint(
                "merge"
            ),
            join_keys,
        )
        .filter("merchant_a < merchant_b")
        .select(
            "merchant_a",
            "merchant_b",
            union_size.alias("union_estimate"),
            least(intersection_size, union_size).alias("shared_estimate"),
        )
    )


def run_approx_member_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly member sketches, and merge them to estimate reach per month, quarter and year."""
    sketches = build_reach_sketches(read_ledger(spark, data_dir))
    return estimate_member_reach(
        TableStore(spark, output_dir).publish("member_reach_summaries", sketches)
    )


def run_approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend percentiles per month and category for setting tier thresholds."""
    return estimate_spend_quantiles(read_ledger(spark, data_dir))


def run_approx_heavy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters across all rows of each load, as an early warning of house cards and placeholder ids."""
    sources = Sources.under(data_dir)
    receipts = sources.receipts.read(spark)
    invoices = sources.invoices.read(spark)
    return find_heavy_hitters(
        normalise_receipts(receipts).unionByName(invoice_rows(invoices))
    )


def run_approx_merchant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap between merchant pairs for planning joint campaigns."""
    return estimate_audience_overlap(read_ledger(spark, data_dir))
