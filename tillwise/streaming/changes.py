"""Append-only logs that emit each change or distinct record exactly once for downstream consumers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tillwise.functions.dates import MONTH, instant, truncate_to_month
from tillwise.functions.keys import prepend_key_hash
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.layout import rebalance_and_sort
from tillwise.operators.quality import filter_valid_rows
from tillwise.sources.store import PendingSnapshot, TableStore
from tillwise.streaming.runner import drain
from tillwise.streaming.state import IncomingBatch

log = logging.getLogger(__name__)

CHANGE_LOG = "change_log"
OUT_OF_ORDER = "out_of_order_sales"
DISTINCT_INVOICES = "distinct_invoices"

# Deduplication key for invoice records.
RECORD_COLUMNS = ("invoice_number", "gid", "place_name", "invoice_date", "amount")


def change_feed(sales: DataFrame, store: TableStore) -> DataFrame:
    """Log an insert for each new sale and an update for each load that changes its amount.

    The log also serves as state, since a sale's latest entry holds its current amount. Loads should arrive
    complete and in ingestion timestamp order. Published entries are immutable, so rows no newer than a
    published load are quarantined in ``out_of_order_sales`` and counted under that key in the snapshot's ``notes``.
    """
    drain(filter_valid_rows(sales), store, CHANGE_LOG, _append_to_change_log)
    return store.read(CHANGE_LOG).drop(MONTH)


def _quarantine_out_of_order_rows(
    batch: DataFrame, draft: PendingSnapshot
) -> DataFrame:
    """Quarantine rows at or before the published high-water mark and return the newer rows."""
    ingest_micros = unix_micros("_ingest_dt")
    high_water_mark = draft.notes.get("newest_load_micros")
    min_micros, max_micros = batch.agg(
        F.min(ingest_micros), greatest(F.max(ingest_micros), lit(high_water_mark))
    ).first()
    draft.notes["newest_load_micros"] = max_micros
    if high_water_mark is None or min_micros is None or min_micros > high_water_mark:
        return batch
    is_late = col("_ingest_dt") <= instant(high_water_mark)
    late_df = draft.append(
        OUT_OF_ORDER,
        rebalance_and_sort(
            batch.filter(is_late).withColumn(MONTH, truncate_to_month()), MONTH
        ),
        MONTH,
    )
    draft.notes[OUT_OF_ORDER] = draft.notes.get(OUT_OF_ORDER, 0) + late_df.count()
    log.warning(
        "%d rows so far came out of stamp order and were set aside",
        draft.notes[OUT_OF_ORDER],
    )
    return batch.filter(~is_late)


def _append_to_change_log(batch: DataFrame, draft: PendingSnapshot) -> None:
    incoming = IncomingBatch.of(_quarantine_out_of_order_rows(batch, draft))
    entry_key = [*TRANSACTION_KEY, MONTH, "_ingest_dt"]
    amounts_df = incoming.rows.groupBy(*entry_key).agg(
        F.max("transaction_amount").alias("new_amount"), lit(False).alias("is_logged")
    )
    if CHANGE_LOG in draft:
        logged_df = incoming.recall(draft, CHANGE_LOG, TRANSACTION_KEY)
        amounts_df = amounts_df.unionByName(
            logged_df.select(*entry_key, "new_amount", lit(True).alias("is_logged"))
        )
    transaction_window = Window.partitionBy(*prepend_key_hash(TRANSACTION_KEY)).orderBy(
        "_ingest_dt"
    )
    changes_df = (
        amounts_df.withColumn("old_amount", lag("new_amount").over(transaction_window))
        .filter("NOT is_logged AND old_amount IS DISTINCT FROM new_amount")
        .withColumn(
            "change_type", when(isnull("old_amount"), "insert").otherwise("update")
        )
        .select(*entry_key, "change_type", "old_amount", "new_amount")
    )
    draft.append(CHANGE_LOG, incoming.in_state_order(changes_df), MONTH)


def deduplicate_invoices(invoices: DataFrame, store: TableStore) -> DataFrame:
    """Keep the first occurrence of each invoice record, regardless of how late its duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a record to one task. An aggregation
    combines them map-side, before the shuffle.
    """
    drain(invoices, store, DISTINCT_INVOICES, _append_new_invoices)
    return store.read(DISTINCT_INVOICES).drop(MONTH)


def _append_new_invoices(batch: DataFrame, draft: PendingSnapshot) -> None:
    incoming = IncomingBatch.of(batch, "invoice_date")
    candidates_df = incoming.rows.withColumn("is_new", lit(True))
    if DISTINCT_INVOICES in draft:
        existing_df = incoming.recall(draft, DISTINCT_INVOICES, RECORD_COLUMNS).select(
            *RECORD_COLUMNS, MONTH
        )
        candidates_df = candidates_df.unionByName(
            existing_df.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
    new_invoices_df = (
        candidates_df.groupBy(*RECORD_COLUMNS, MONTH)
        .agg(F.min(struct("is_new", "_ingest_dt", "_source_file")).alias("earliest"))
        .filter("earliest.is_new")
        .select(*RECORD_COLUMNS, "earliest._source_file", "earliest._ingest_dt", MONTH)
    )
    draft.append(DISTINCT_INVOICES, incoming.in_state_order(new_invoices_df), MONTH)
