"""Incremental sessionization of a transaction stream into member activity spells (sessions)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    spark_partition_id,
    trunc,
)

from tillwise.functions.dates import is_dated
from tillwise.functions.numbers import money_total
from tillwise.operators.layout import rebalance_and_sort
from tillwise.operators.tasks import estimate_task_count
from tillwise.sources.store import PendingSnapshot, TableStore
from tillwise.streaming.runner import drain

SPELLS = "member_spells"
END_MONTH = "end_month"

# A spell ends after more than this many days without a purchase.
MAX_GAP_DAYS = 30

ROWS_PER_TASK = 250_000
# Salt buckets: one member's purchases on one day are aggregated by up to this many tasks.
_BUCKETS_PER_DAY = 64


def merge_spells(spells_df: DataFrame) -> DataFrame:
    """Merge each member's spells that overlap or are at most ``MAX_GAP_DAYS`` apart."""
    member_window = Window.partitionBy("gid").orderBy("start_date", "end_date")
    previous_max_end = F.max("end_date").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_df.withColumn(
            "breaks", datediff("start_date", previous_max_end) > MAX_GAP_DAYS
        )
        .withColumn("spell", count_if("breaks").over(member_window))
        .groupBy("gid", "spell")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("purchase_count").alias("purchase_count"),
            money_total("total_amount").alias("total_amount"),
        )
        .drop("spell")
    )


def member_spells(transactions: DataFrame, store: TableStore) -> DataFrame:
    """Update and return one row per spell, including open spells. A late row may extend a spell or merge two.

    Each batch is pre-aggregated to a few spells per member and day, so the number of days bounds the row
    count even for a hot key such as the house card. Spells that ended too long before the batch's earliest
    date are not read. The task count scales with the batch size to keep tasks from growing.
    """
    drain(transactions.filter(is_dated()), store, SPELLS, _extend_spells)
    return store.read(SPELLS).drop(END_MONTH)


def _build_single_day_spells(batch: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate purchases into single-day spells per member and salt bucket.

    Repartitions first: most members buy once a day, so map-side aggregation would only hold a whole
    input split in memory.
    """
    salted_key = ("gid", "start_date", "share")
    salt = spark_partition_id() % _BUCKETS_PER_DAY
    return (
        batch.select(
            "gid",
            col("transaction_date").alias("start_date"),
            salt.alias("share"),
            "transaction_amount",
        )
        .repartition(num_partitions, *salted_key)
        .groupBy(*salted_key)
        .agg(count("*").alias("purchase_count"), money_total().alias("total_amount"))
        .withColumn("end_date", col("start_date"))
        .drop("share")
    )


def _extend_spells(batch: DataFrame, draft: PendingSnapshot) -> None:
    row_count, min_date = batch.agg(
        count("*"), F.min("transaction_date") if SPELLS in draft else lit(None)
    ).first()
    spells_df = _build_single_day_spells(
        batch, estimate_task_count(draft.spark, row_count, ROWS_PER_TASK)
    )
    affected_months = set()
    if min_date:
        first_month = (min_date - timedelta(MAX_GAP_DAYS)).replace(day=1)
        affected_months = {
            month for month in draft.partitions(SPELLS) if month >= first_month
        }
        existing_df = draft.read(SPELLS, affected_months).drop(END_MONTH)
        spells_df = spells_df.unionByName(existing_df)
        row_count = row_count + existing_df.count()
    repartitioned_df = spells_df.repartition(
        estimate_task_count(draft.spark, row_count, ROWS_PER_TASK), "gid"
    )
    merged_df = merge_spells(repartitioned_df).withColumn(
        END_MONTH, trunc("end_date", "month")
    )
    draft.replace(
        SPELLS,
        rebalance_and_sort(merged_df, END_MONTH, "gid"),
        END_MONTH,
        only=affected_months,
    )
