"""Interval join of the invoice and detail streams, independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    collect_set,
    isnotnull,
    least,
    lit,
    unix_micros,
)

from tillwise.functions.dates import utc_date
from tillwise.operators.joins import join_lookup
from tillwise.operators.layout import rebalance_and_sort
from tillwise.operators.overrides import select_override_lines
from tillwise.sources.store import PendingSnapshot, TableStore
from tillwise.streaming.runner import drain

MARKS = "marks"
MATCHED_INVOICES = "matched_invoices"
LOAD_DAY = "load_day"

# An override line may arrive one weekly load early or late; allow one extra day of tolerance.
MATCH_WINDOW = timedelta(hours=192)

INVOICE_COLUMNS = ("invoice_number", "gid", "invoice_date", "amount", "_ingest_dt")


def override_match(
    invoices: DataFrame, details: DataFrame, store: TableStore
) -> DataFrame:
    """Return every invoice row with the ingestion timestamp of its earliest matching override line.

    A line matches if it was ingested within ``MATCH_WINDOW`` of the invoice. A stream-stream outer join
    would buffer unmatched invoices until the watermark passes and drop late data. Instead, invoices are
    written immediately, and a later override rewrites only the load-day partitions in its match window.
    """
    combined_df = invoices.select(
        *INVOICE_COLUMNS, lit(False).alias("is_mark")
    ).unionByName(
        select_override_lines(details).withColumn("is_mark", lit(True)),
        allowMissingColumns=True,
    )
    drain(
        combined_df.withColumn(LOAD_DAY, utc_date("_ingest_dt")),
        store,
        MATCHED_INVOICES,
        _match_invoice_batch,
    )
    return store.read(MATCHED_INVOICES).drop(LOAD_DAY)


def _match_invoice_batch(batch: DataFrame, draft: PendingSnapshot) -> None:
    day_offsets = range(-MATCH_WINDOW.days, MATCH_WINDOW.days + 1)
    affected_days = {
        day + timedelta(offset)
        for (day,) in batch.select(LOAD_DAY).distinct().collect()
        for offset in day_offsets
    }

    new_overrides_df = batch.filter("is_mark").select(
        "invoice_number", "_ingest_dt", LOAD_DAY
    )
    draft.append(MARKS, rebalance_and_sort(new_overrides_df, LOAD_DAY), LOAD_DAY)
    # The collected set is bounded: each invoice number has at most one timestamp per load.
    overrides_df = (
        draft.read(MARKS, affected_days)
        .groupBy("invoice_number")
        .agg(collect_set("_ingest_dt").alias("stamps"))
    )

    candidates_df = batch.filter("NOT is_mark").select(
        *INVOICE_COLUMNS,
        lit(None).cast("timestamp").alias("detail_ingest_dt"),
        LOAD_DAY,
    )
    if MATCHED_INVOICES in draft:
        candidates_df = candidates_df.unionByName(
            draft.read(MATCHED_INVOICES, affected_days).drop("overridden")
        )

    window_micros = MATCH_WINDOW // timedelta(microseconds=1)
    timestamps_in_window = F.filter(
        "stamps",
        lambda ts: F.abs(unix_micros(ts) - unix_micros("_ingest_dt")) <= window_micros,
    )
    matched_df = (
        join_lookup(candidates_df, overrides_df, ["invoice_number"])
        .withColumn(
            "detail_ingest_dt",
            least("detail_ingest_dt", array_min(timestamps_in_window)),
        )
        .select(
            *INVOICE_COLUMNS,
            isnotnull("detail_ingest_dt").alias("overridden"),
            "detail_ingest_dt",
            LOAD_DAY,
        )
    )
    draft.replace(
        MATCHED_INVOICES,
        rebalance_and_sort(matched_df, LOAD_DAY),
        LOAD_DAY,
        only=affected_days,
    )
