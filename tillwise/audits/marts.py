"""Reconcile published fact tables and data marts with their source transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, count_total, money_total
from tillwise.parameters import LEDGER_CLOSE
from tillwise.plans.reporting import (
    DATE_RANGE,
    GRAINS,
    fact_table_name,
    refresh_marts,
    sales_table_name,
)
from tillwise.plans.transactions import read_ledger
from tillwise.sources.store import Snapshot, TableStore

# Maps each aggregate table to its (transaction count, amount) columns.
TOTAL_COLUMNS_BY_TABLE = {
    **{fact_table_name(grain): ("frequency", "monetary") for grain in GRAINS},
    **{
        sales_table_name(grain): ("total_transaction_count", "total_transaction_amount")
        for grain in GRAINS
    },
}


def reconcile_marts(transactions: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compare reported counts and amounts with the source transactions for each table and month.

    Counts must match exactly. Amounts are truncated once per merchant fact row, so a table may under-report
    by less than one unit per such row. Any other difference means the table is stale or incomplete.
    """
    mart_col = explode(lit(list(TOTAL_COLUMNS_BY_TABLE))).alias("mart")
    source_totals = transactions.groupBy(truncate_to_month()).agg(
        count("transaction_id").alias("actual_count"),
        money_total().alias("actual_amount"),
    )
    truncation_counts = (
        snapshot.read(fact_table_name("merchant"))
        .groupBy(MONTH)
        .agg(count("*").alias("truncations"))
    )
    dfs = [source_totals.select(mart_col, "*"), truncation_counts.select(mart_col, "*")]
    for table_name, columns in TOTAL_COLUMNS_BY_TABLE.items():
        reported = snapshot.read(table_name).select(lit(table_name), MONTH, *columns)
        dfs.append(reported.toDF("mart", MONTH, "reported_count", "reported_amount"))

    missing_count = count_total("actual_count") - count_total("reported_count")
    missing_amount = (
        money_total("actual_amount") - count_total("reported_amount")
    ).cast(MONEY_TOTAL_TYPE)
    within_tolerance = (missing_amount == 0) | (
        (missing_amount > 0) & (missing_amount < count_total("truncations"))
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy("mart", MONTH)
        .agg(
            count_total("reported_count").alias("reported_count"),
            missing_count.alias("missing_count"),
            count_total("reported_amount").alias("reported_amount"),
            missing_amount.alias("missing_amount"),
            ((missing_count == 0) & within_tolerance).alias("reconciles"),
        )
    )


def run_mart_reconciliation(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Reconcile stored marts with the ledger, building them first if none exist in ``marts_dir``."""
    ledger = read_ledger(spark, data_dir)
    store = TableStore(spark, marts_dir)
    if DATE_RANGE not in store.snapshot():
        refresh_marts(ledger, store, LEDGER_CLOSE)
    return reconcile_marts(ledger, store.snapshot())
