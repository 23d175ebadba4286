"""SCD Type 2 history and point-in-time queries for sales, preserving the versions that the upsert overwrites."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, row_number, struct

from tillwise.functions.keys import KEY_HASH, prepend_key_hash
from tillwise.operators import quality
from tillwise.operators.feeds import TRANSACTION_KEY, read_sales
from tillwise.sources.readers import Sources
from tillwise.sources.store import TableStore

HISTORY = "transaction_history"

# The last quarter end before the feeds' close date.
PREVIOUS_QUARTER_END = date(2025, 9, 30)


def transaction_history(sales: DataFrame) -> DataFrame:
    """Return one row per version of each sale, valid from the load that introduced it until the next change.

    Rows are deduplicated per sale and load before the shuffle, so the size of each window partition is
    bounded by the number of loads.
    """
    state_per_load = (
        quality.filter_valid_rows(sales)
        .groupBy(
            *prepend_key_hash(TRANSACTION_KEY), col("_ingest_dt").alias("valid_from")
        )
        .agg(F.max(struct("transaction_amount", "place_name")).alias("state"))
    )
    version_window = Window.partitionBy(KEY_HASH, *TRANSACTION_KEY).orderBy(
        "valid_from"
    )
    is_change = ~col("state").eqNullSafe(lag("state").over(version_window))
    return (
        state_per_load.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            *TRANSACTION_KEY,
            row_number().over(version_window).alias("version_no"),
            "state.*",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def get_transactions_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each sale valid at the end of ``as_of`` (UTC), excluding sales first loaded later."""
    end_of_day = lit(datetime.combine(as_of, time.max, UTC))
    still_valid = isnull("valid_to") | (col("valid_to") > end_of_day)
    return history.filter((col("valid_from") <= end_of_day) & still_valid)


def run_transaction_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the version history of every sale, so that transactions can be queried as of any load."""
    history = transaction_history(read_sales(spark, Sources.under(data_dir)))
    return TableStore(spark, output_dir).publish(HISTORY, history)


def run_transactions_as_of(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    as_of: date = PREVIOUS_QUARTER_END,
) -> DataFrame:
    """Return a point-in-time view of the sales, to reproduce a report from that date.

    The history is read from ``history_dir`` if given, and otherwise derived from the feeds.
    """
    if history_dir:
        return get_transactions_as_of(
            TableStore(spark, history_dir).read(HISTORY), as_of
        )
    return get_transactions_as_of(
        transaction_history(read_sales(spark, Sources.under(data_dir))), as_of
    )
