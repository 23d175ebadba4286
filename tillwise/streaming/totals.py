"""Incremental aggregates over the feeds, in which a correction supersedes the previous version of a sale.

Each job takes a stream and a store, processes the data that arrived since its last run, and returns the
stored result. Totals are updated by the delta between a sale's old and new versions; historical sales are
never re-aggregated.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull, when

from tillwise.concurrency import run_concurrently
from tillwise.functions.dates import MONTH, days_until, is_dated, utc_date
from tillwise.functions.numbers import count_total, money_total
from tillwise.operators import quality
from tillwise.operators.exclusions import without_erased
from tillwise.operators.feeds import is_sale, normalise_receipts
from tillwise.operators.layout import rebalance_and_sort
from tillwise.operators.rules import RuleList, label_sales
from tillwise.operators.versions import VERSION_ORDER
from tillwise.sources.store import PendingSnapshot, TableStore
from tillwise.streaming.runner import drain
from tillwise.streaming.state import (
    IncomingBatch,
    update_current_versions,
    amount_delta,
    compute_member_deltas,
    add_deltas_to_stored_totals,
    define_running_totals_table,
)

QUALITY_COUNTS = "quality_counts"
MEMBER_MONTHS = "member_months"
MONTHLY_SALES = "monthly_sales"
DAILY_SALES = "daily_sales"
LATE_RECEIPTS = "late_receipts"

# Rows ingested more than this many days after the transaction date are excluded from daily sales.
CUTOFF_DAYS = 14

_AMOUNT_VERSION_COLUMNS = ("_ingest_dt", "transaction_amount")

MEMBER_MONTH_TOTALS = define_running_totals_table(
    MEMBER_MONTHS, ["gid", MONTH], last_date=F.max, frequency=F.sum, amount=money_total
)
_MERCHANT_MEMBER_TOTALS = define_running_totals_table(
    "merchant_members",
    [MONTH, "gid", "merchant_name"],
    sales=F.sum,
    numbered_sales=count_total,
    amount=money_total,
)
_DAILY_MEMBER_TOTALS = define_running_totals_table(
    "day_members",
    ["transaction_date", MONTH, "gid"],
    receipts=F.sum,
    amount=money_total,
)


def quality_counts(sales: DataFrame, store: TableStore) -> DataFrame:
    """Count passing and failing rows per feed, load and quality rule.

    There are only a few counters per load, so they are kept in Spark's streaming aggregation state and
    each batch overwrites the whole table.
    """
    counts_df = quality.rule_counts(sales, ["source_feed", "_ingest_dt"])
    drain(
        counts_df,
        store,
        QUALITY_COUNTS,
        lambda batch, draft: draft.replace(QUALITY_COUNTS, batch),
        mode="complete",
    )
    return store.read(QUALITY_COUNTS)


def member_month_value(sales: DataFrame, store: TableStore, as_of: date) -> DataFrame:
    """Update and return recency, frequency and monetary value (RFM) per member and month.

    The table stores the last transaction date and the exact amount, so it remains valid for any later ``as_of``.
    Members erased from the store are excluded.
    """
    drain(
        quality.filter_valid_rows(sales),
        store,
        MEMBER_MONTHS,
        _update_member_month_totals,
    )
    return read_stored_member_value(store, as_of)


def read_stored_member_value(store: TableStore, as_of: date) -> DataFrame:
    """Return the stored result of :func:`member_month_value` without reading the feeds."""
    return MEMBER_MONTH_TOTALS.read(store.snapshot()).select(
        "gid",
        MONTH,
        days_until(as_of, "last_date").alias("recency"),
        "frequency",
        col("amount").cast("bigint").alias("monetary"),
    )


def _update_member_month_totals(batch: DataFrame, draft: PendingSnapshot) -> None:
    incoming = IncomingBatch.of(without_erased(batch, draft))
    deltas_df = update_current_versions(
        draft, incoming, _AMOUNT_VERSION_COLUMNS
    ).select(
        "gid",
        MONTH,
        col("transaction_date").alias("last_date"),
        (isnull("before") & isnotnull("transaction_id"))
        .cast("bigint")
        .alias("frequency"),
        amount_delta().alias("amount"),
    )
    MEMBER_MONTH_TOTALS.upsert(draft, deltas_df, incoming.months)


def monthly_sales(sales: DataFrame, store: TableStore, rules: RuleList) -> DataFrame:
    """Update and return the member count, transaction count and total amount per month and merchant.

    A correction may reassign a sale to another merchant. Sales are therefore also counted per member, so
    a merchant's member count can be decremented when a member has no sales left there.
    """
    drain(
        quality.filter_valid_rows(sales),
        store,
        MONTHLY_SALES,
        partial(_update_monthly_sales, rules),
    )
    return store.read(MONTHLY_SALES)


def _update_monthly_sales(
    rules: RuleList, batch: DataFrame, draft: PendingSnapshot
) -> None:
    incoming = IncomingBatch.of(batch)
    labelled_batch = replace(incoming, rows=label_sales(incoming.rows, rules))
    changes_df = update_current_versions(
        draft, labelled_batch, [*VERSION_ORDER, "source_feed", "merchant_name"]
    )
    # Each change yields up to two signed rows: -1 retracts the old version from its merchant, +1 adds the new one.
    signed_sales_df = changes_df.selectExpr(
        "*", "stack(2, -1, before, 1, after) AS (sign, sale)"
    ).filter("sale IS NOT NULL")
    sign = col("sign")
    deltas_df = signed_sales_df.select(
        MONTH,
        "sale.merchant_name",
        "gid",
        sign.alias("sales"),
        when(isnotnull("transaction_id"), sign).alias("numbered_sales"),
        (sign * col("sale.transaction_amount")).alias("amount"),
    )
    merchant_deltas_df = compute_member_deltas(
        draft, _MERCHANT_MEMBER_TOTALS, incoming, deltas_df, "sales"
    ).selectExpr(
        MONTH,
        "merchant_name",
        "members AS member_count",
        "numbered_sales AS transaction_count",
        "amount AS total_amount",
    )
    merchant_totals_df = add_deltas_to_stored_totals(
        draft, MONTHLY_SALES, merchant_deltas_df, MONTH, "merchant_name"
    ).filter("member_count > 0")
    max_rows_by_month = {month: 2 * count for month, count in incoming.months.items()}
    run_concurrently(
        draft.spark,
        lambda: _MERCHANT_MEMBER_TOTALS.upsert(draft, deltas_df, max_rows_by_month),
        lambda: draft.replace(MONTHLY_SALES, merchant_totals_df),
    )


def daily_sales(receipts: DataFrame, store: TableStore) -> DataFrame:
    """Update and return daily point-of-sale totals, quarantining rows past the cutoff in ``late_receipts``.

    Lateness is based on each row's ingestion timestamp. A watermark would make it depend on arrival order.
    """
    sales = quality.filter_valid_rows(
        normalise_receipts(receipts.filter(is_sale()))
    ).filter(is_dated())
    drain(sales, store, DAILY_SALES, _update_daily_sales)
    return store.read(DAILY_SALES).drop(MONTH)


def _update_daily_sales(batch: DataFrame, draft: PendingSnapshot) -> None:
    incoming = IncomingBatch.of(batch)
    is_late = datediff(utc_date("_ingest_dt"), "transaction_date") > CUTOFF_DAYS
    late_df, changes_df = run_concurrently(
        draft.spark,
        lambda: draft.append(
            LATE_RECEIPTS,
            rebalance_and_sort(incoming.rows.filter(is_late), MONTH),
            MONTH,
        ),
        lambda: update_current_versions(
            draft,
            replace(incoming, rows=incoming.rows.filter(~is_late)),
            _AMOUNT_VERSION_COLUMNS,
        ),
    )

    deltas_df = changes_df.select(
        *_DAILY_MEMBER_TOTALS.key,
        isnull("before").cast("bigint").alias("receipts"),
        amount_delta().alias("amount"),
    )
    date_exprs = "transaction_date AS data_date", MONTH
    daily_deltas_df = (
        compute_member_deltas(
            draft, _DAILY_MEMBER_TOTALS, incoming, deltas_df, "receipts"
        )
        .selectExpr(
            *date_exprs,
            "receipts AS receipt_count",
            "members AS member_count",
            "amount AS total_amount",
        )
        .unionByName(
            late_df.selectExpr(*date_exprs, "1 AS late_rows"), allowMissingColumns=True
        )
    )
    daily_totals_df = add_deltas_to_stored_totals(
        draft, DAILY_SALES, daily_deltas_df, "data_date", MONTH
    )
    run_concurrently(
        draft.spark,
        lambda: _DAILY_MEMBER_TOTALS.upsert(draft, deltas_df, incoming.months),
        lambda: draft.replace(DAILY_SALES, daily_totals_df),
    )
