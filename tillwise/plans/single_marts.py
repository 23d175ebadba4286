"""Standalone jobs that build a single fact table or mart, for teams that need only that table.

Each job aggregates the ledger, overwrites its table in the store and returns the stored rows. Spark prunes
the metrics that a mart does not use, along with their source columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import MONTH
from tillwise.operators import marts
from tillwise.operators.layout import rebalance_and_sort
from tillwise.parameters import LEDGER_CLOSE, ReportingRun
from tillwise.plans.reporting import (
    DATE_RANGE,
    FINEST_GRAIN,
    GRAINS,
    fact_table_name,
    sales_table_name,
    with_run_timestamp,
    statistics_table_name,
)
from tillwise.plans.transactions import read_ledger
from tillwise.sources.store import TableStore


def _facts(transactions: DataFrame, grain: str, run: ReportingRun) -> DataFrame:
    facts = marts.build_member_facts(transactions, run.as_of)
    return facts if grain == FINEST_GRAIN else marts.roll_up_facts(facts, GRAINS[grain])


def publish_facts(
    transactions: DataFrame, store: TableStore, run: ReportingRun, grain: str
) -> DataFrame:
    """Publish the member fact table for a grain in ``GRAINS``, partitioned by month."""
    facts = with_run_timestamp(_facts(transactions, grain, run), run)
    return store.publish(
        fact_table_name(grain), rebalance_and_sort(facts, MONTH, "gid"), MONTH
    )


def publish_sales(
    transactions: DataFrame, store: TableStore, run: ReportingRun, grain: str
) -> DataFrame:
    """Publish the sales mart for a grain in ``GRAINS``."""
    mart_df = marts.build_sales_mart(
        _facts(transactions, grain, run), GRAINS[grain], one_row_per_member=True
    )
    return store.publish(sales_table_name(grain), with_run_timestamp(mart_df, run))


def publish_statistics(
    transactions: DataFrame,
    store: TableStore,
    run: ReportingRun,
    grain: str,
    metric: str,
) -> DataFrame:
    """Publish the statistics mart for one metric at a grain in ``GRAINS``."""
    grain_columns = GRAINS[grain]
    if metric == "monetary":
        facts = _facts(transactions, grain, run)
    else:
        # Only monetary is truncated per merchant, so the other metrics can skip the merchant-grain shuffle.
        facts = marts.build_member_facts(transactions, run.as_of, grain_columns)
    mart_df = marts.build_statistics_mart(
        marts.summarise_metrics(facts, grain_columns, [metric]), grain_columns, metric
    )
    return store.publish(
        statistics_table_name(metric, grain), with_run_timestamp(mart_df, run)
    )


def run_member_month_merchant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish recency, frequency and monetary (RFM) metrics per member, month and merchant."""
    return publish_facts(
        read_ledger(spark, data_dir), TableStore(spark, output_dir), run, "merchant"
    )


def run_member_month_affiliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish recency, frequency and monetary (RFM) metrics per member, month and affiliation."""
    return publish_facts(
        read_ledger(spark, data_dir), TableStore(spark, output_dir), run, "affiliation"
    )


def run_monthly_sales_merchant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish member and transaction counts with total and average amounts, per month and merchant."""
    return publish_sales(
        read_ledger(spark, data_dir), TableStore(spark, output_dir), run, "merchant"
    )


def run_monthly_sales_affiliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish member and transaction counts with total and average amounts, per month and affiliation."""
    return publish_sales(
        read_ledger(spark, data_dir), TableStore(spark, output_dir), run, "affiliation"
    )


def run_recency_stats_merchant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' days since last purchase, per month and merchant."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "merchant", "recency"
    )


def run_frequency_stats_merchant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' transaction counts, per month and merchant."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "merchant", "frequency"
    )


def run_monetary_stats_merchant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' spend, per month and merchant."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "merchant", "monetary"
    )


def run_recency_stats_affiliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' days since last purchase, per month and affiliation."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "affiliation", "recency"
    )


def run_frequency_stats_affiliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' transaction counts, per month and affiliation."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "affiliation", "frequency"
    )


def run_monetary_stats_affiliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the mean, min, max and median of members' spend, per month and affiliation."""
    store = TableStore(spark, output_dir)
    return publish_statistics(
        read_ledger(spark, data_dir), store, run, "affiliation", "monetary"
    )


def run_month_date_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the first and last transaction date of each month. This table has no run timestamp column."""
    date_ranges = marts.build_date_range_mart(read_ledger(spark, data_dir))
    return TableStore(spark, output_dir).publish(DATE_RANGE, date_ranges)
