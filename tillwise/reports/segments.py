"""Member RFM (recency, frequency, monetary) scoring and campaign segmentation."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tillwise.functions.dates import is_on_or_before
from tillwise.functions.numbers import money_total, safe_divide
from tillwise.labels import IN_GROUP
from tillwise.operators.marts import METRIC_TYPES, value_metrics
from tillwise.operators.ranks import build_histogram, compute_quantiles, rank_values
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.transactions import read_ledger
from tillwise.sources.scratch import checkpointed
from tillwise.sources.store import TableStore

MAX_SCORE = 5
SCORE_COLUMNS = tuple(f"{metric}_score" for metric in METRIC_TYPES)
PREVIOUS_HALF_YEAR_END = date(2024, 12, 31)


def compute_member_values(
    transactions: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Compute each member's RFM metrics and any extra aggregates from dated transactions up to ``as_of``."""
    return (
        transactions.filter(is_on_or_before(as_of))
        .groupBy("gid")
        .agg(*value_metrics(as_of), *extra_aggs)
    )


def _ranking_value(metric: str) -> Column:
    """Return the metric as a bigint, negating recency so that higher is always better."""
    value = col(metric).cast("bigint")
    return -value if metric == "recency" else value


def _segment_label() -> Column:
    recency, frequency, monetary = map(col, SCORE_COLUMNS)
    return (
        when(least(recency, frequency, monetary) >= 4, "best")
        .when(least(recency, frequency) >= 3, "loyal")
        .when(recency >= 3, "occasional")
        .when(greatest(frequency, monetary) >= 3, "at_risk")
        .otherwise("dormant")
    )


def compute_quintile_boundaries(member_metrics: DataFrame) -> DataFrame:
    """Compute exact quintile boundaries per ``metric``, ranking in buckets so that no task holds all values."""
    unpivoted = member_metrics.unpivot(
        [],
        [_ranking_value(metric).alias(metric) for metric in METRIC_TYPES],
        "metric",
        "merit",
    )
    quantile_levels = {
        f"step_{step}": Fraction(step, MAX_SCORE) for step in range(1, MAX_SCORE)
    }
    return compute_quantiles(
        rank_values(build_histogram(unpivoted, ["metric"], "merit"), ["metric"]),
        ["metric"],
        quantile_levels,
    )


def score_members(member_metrics: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each metric and a ``segment`` column.

    A score is ``1 + floor(5w/n)``, where ``w`` of ``n`` members rank strictly lower. That equals one plus
    the number of exact quintile boundaries a member exceeds, so scoring needs only the twelve collected
    boundaries and avoids sorting or joining the members.
    """
    member_metrics = checkpointed(member_metrics)
    quintiles = {
        metric: bounds
        for metric, *bounds in compute_quintile_boundaries(member_metrics).collect()
    }
    scores = {
        score_col: sum(
            (
                (_ranking_value(metric) > bound).cast("int")
                for bound in quintiles.get(metric, ())
            ),
            lit(1),
        )
        for metric, score_col in zip(METRIC_TYPES, SCORE_COLUMNS, strict=True)
    }
    return member_metrics.withColumns(scores).withColumn("segment", _segment_label())


def summarise_segments(members: DataFrame) -> DataFrame:
    """Aggregate member count and share, average recency and frequency, and spend per segment."""
    segments = members.groupBy("segment").agg(
        count("*").alias("member_count"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        money_total("total_amount").alias("total_amount"),
        money_total("in_group_amount").alias("in_group_amount"),
    )
    global_window = Window.partitionBy()
    share = safe_divide(
        "member_count", F.sum("member_count").over(global_window)
    ).alias("member_share")
    return segments.select("segment", "member_count", share, *segments.columns[2:])


def compute_segment_migration(
    transactions: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count member transitions between segments, scoring the two dates independently."""
    from_segments, to_segments = (
        score_members(compute_member_values(transactions, as_of)).select(
            "gid", col("segment").alias(name)
        )
        for name, as_of in (("from_segment", from_date), ("to_segment", to_date))
    )
    transitions = (
        to_segments.join(from_segments, "gid", "left")
        .fillna("absent", "from_segment")
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("member_count"))
    )
    from_segment_size = F.sum("member_count").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "from_share", safe_divide("member_count", from_segment_size)
    )


def assign_control_group(
    members: DataFrame, seed: int, sample_fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign exactly ``ceil(sample_fraction * n)`` of each segment's ``n`` members to the control group.

    Members with the lowest hashes of seed and member id are selected. Sampling within a segment is
    therefore independent of purchase history, row order and partitioning.
    """
    member_hash = xxhash64(lit(seed).cast("bigint"), "gid")
    hash_bucket = shiftright("value", 48)
    ranked = rank_values(
        build_histogram(members, ["segment"], member_hash), ["segment"], hash_bucket
    )
    cutoffs = compute_quantiles(ranked, ["segment"], {"limit": sample_fraction})
    conditions = [
        when(col("segment") == segment, member_hash <= cutoff)
        for segment, cutoff in cutoffs.collect()
    ]
    return members.select(
        "gid", "segment", coalesce(*conditions, lit(False)).alias("in_control")
    )


def run_member_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Score every member from 1 to 5 on recency, frequency and spend over their whole history."""
    return score_members(
        compute_member_values(read_ledger(spark, data_dir), as_of)
    ).drop("segment")


def run_member_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = LEDGER_CLOSE.as_of,
) -> DataFrame:
    """Publish each member's scores and segment for campaigns, and return a summary per segment."""
    member_metrics = compute_member_values(
        read_ledger(spark, data_dir),
        as_of,
        money_total().alias("total_amount"),
        money_total(where=col("affiliation_type") == IN_GROUP).alias("in_group_amount"),
    )
    return summarise_segments(
        TableStore(spark, output_dir).publish(
            "member_segments", score_members(member_metrics)
        )
    )


def run_segment_migration(
    spark: SparkSession,
    data_dir: str,
    since: date = PREVIOUS_HALF_YEAR_END,
    as_of: date = LEDGER_CLOSE.as_of,
) -> DataFrame:
    """Count member transitions between segments from ``since`` to ``as_of``."""
    return compute_segment_migration(read_ledger(spark, data_dir), since, as_of)


def run_member_control_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, as_of: date = LEDGER_CLOSE.as_of
) -> DataFrame:
    """Flag a deterministic 10% sample, stratified by segment, as the control group for campaign measurement."""
    return assign_control_group(
        score_members(compute_member_values(read_ledger(spark, data_dir), as_of)), seed
    )
