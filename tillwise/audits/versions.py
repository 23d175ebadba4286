"""Audits of conflicting versions of a sale: within a load, across feeds, and after a void or month close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    isnull,
    last_day,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.dates import is_dated, truncate_to_month, utc_date
from tillwise.functions.keys import KEY_HASH, prepend_key_hash
from tillwise.functions.numbers import money_total
from tillwise.operators.feeds import TRANSACTION_KEY, is_receipt, read_sales
from tillwise.operators.joins import join_lookup
from tillwise.operators.quality import passes_all, filter_valid_rows
from tillwise.operators.versions import greatest_per_key
from tillwise.sources.readers import Sources

# A month closes at 00:00 UTC on this day of the next month.
CLOSING_DAY = 8


def find_upsert_conflicts(sales: DataFrame) -> DataFrame:
    """Find sales whose latest load has conflicting amounts or places, resolved only by the tie-breaker.

    Duplicates within a load are rare. Counting by key hash finds them first, so all other sales
    skip the three shuffles of the exact comparison.
    """
    valid_sales = filter_valid_rows(sales).withColumn(
        KEY_HASH, xxhash64(*TRANSACTION_KEY)
    )
    duplicates = (
        valid_sales.groupBy(KEY_HASH, "_ingest_dt")
        .count()
        .filter("count > 1")
        .select(KEY_HASH)
        .distinct()
    )
    load_stats = (
        join_lookup(valid_sales, duplicates, [KEY_HASH], "left_semi")
        .groupBy(*TRANSACTION_KEY, "_ingest_dt")
        .agg(
            count("*").alias("tied_rows"),
            count_distinct(struct("transaction_amount", "place_name")).alias(
                "variant_count"
            ),
            F.min("transaction_amount").alias("min_amount"),
            F.max("transaction_amount").alias("max_amount"),
            (bool_or(is_receipt()) & bool_or(~is_receipt())).alias("both_feeds"),
        )
    )
    return greatest_per_key(load_stats, TRANSACTION_KEY, ["_ingest_dt"]).filter(
        "variant_count > 1"
    )


def match_feeds(sales: DataFrame) -> DataFrame:
    """Match the latest valid version of each receipt to the latest valid invoice by number and date.

    A single aggregation over both feeds selects both sides, avoiding two deduplications and a join.
    """
    version = struct("_ingest_dt", col("transaction_amount").alias("amount"), "gid")
    pairs = (
        filter_valid_rows(sales)
        .filter(isnotnull("transaction_id") & is_dated())
        .groupBy(
            col("transaction_id").alias("rec_no"),
            col("transaction_date").alias("data_date"),
        )
        .agg(
            F.max(when(is_receipt(), version)).alias("receipt"),
            F.max(when(~is_receipt(), version)).alias("invoice"),
        )
    )
    receipt = col("receipt")
    invoice = col("invoice")
    status = (
        when(invoice.isNull(), "no_invoice")
        .when(invoice["gid"] != receipt["gid"], "other_member")
        .when(invoice["amount"] != receipt["amount"], "other_amount")
        .otherwise("same")
    )
    return pairs.filter(receipt.isNotNull()).select(
        "rec_no",
        "data_date",
        receipt["gid"].alias("mid"),
        receipt["amount"].alias("receipt_amount"),
        invoice["gid"].alias("gid"),
        invoice["amount"].alias("invoice_amount"),
        status.alias("match_status"),
    )


def find_unapplied_voids(sales: DataFrame) -> DataFrame:
    """Find sales that remain stored although a later load voided them with a zero or negative amount.

    These voids fail the amount quality rule, so ingestion drops them and the marts still count the sale.
    """
    amount = col("transaction_amount")
    stored_version = F.max(when(passes_all(), struct("_ingest_dt", amount)))
    return (
        sales.filter(passes_all() | (amount <= 0))
        .groupBy(*prepend_key_hash(TRANSACTION_KEY))
        .agg(
            stored_version["transaction_amount"].alias("stored_amount"),
            stored_version["_ingest_dt"].alias("stored_at"),
            F.max(when(amount <= 0, col("_ingest_dt"))).alias("voided_at"),
        )
        .filter("voided_at > stored_at")
        .drop(KEY_HASH)
    )


def compute_sales_restatement(sales: DataFrame) -> DataFrame:
    """Compute each month's sales as of month close, plus subsequent late arrivals and corrections."""
    closing_date = date_add(last_day("transaction_date"), CLOSING_DAY)
    version = struct("_ingest_dt", col("transaction_amount").alias("amount"))
    amounts = (
        filter_valid_rows(sales)
        .filter(is_dated())
        .groupBy(*prepend_key_hash(TRANSACTION_KEY))
        .agg(
            F.max(when(utc_date("_ingest_dt") < closing_date, version))["amount"].alias(
                "closing"
            ),
            F.max(version)["amount"].alias("final"),
        )
    )
    is_late = isnull("closing")
    return amounts.groupBy(truncate_to_month()).agg(
        count("closing").alias("closing_count"),
        money_total("closing").alias("closing_amount"),
        count_if(is_late).alias("late_count"),
        money_total("final", is_late).alias("late_amount"),
        money_total(col("final") - col("closing")).alias("correction_amount"),
        money_total("final").alias("final_amount"),
    )


def run_upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions whose stored values were chosen by the upsert tie-breaker."""
    return find_upsert_conflicts(read_sales(spark, Sources.under(data_dir)))


def run_cross_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that the two feeds report under different members or amounts."""
    return match_feeds(read_sales(spark, Sources.under(data_dir)))


def run_unapplied_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the voided sales that the marts still count."""
    return find_unapplied_voids(read_sales(spark, Sources.under(data_dir)))


def run_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between each month's closing and final figures."""
    return compute_sales_restatement(read_sales(spark, Sources.under(data_dir)))
