"""Process member erasure requests across the transactions, facts, marts and member value stream."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwise.concurrency import run_concurrently
from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.functions.numbers import MONEY_TOTAL_TYPE, count_total
from tillwise.operators.exclusions import erase_from_store
from tillwise.parameters import FEEDS_CLOSE, ReportingRun
from tillwise.plans.ingestion import Ingestion
from tillwise.plans.reporting import compute_control_totals
from tillwise.plans.scheduled import MARTS, ingest_and_report, report
from tillwise.plans.transactions import (
    INGESTED,
    TRANSACTION_TABLE,
    TRANSACTIONS,
    publish_transactions,
    read_transactions,
    seed_transactions,
)
from tillwise.sources.readers import Sources
from tillwise.sources.scratch import materialize
from tillwise.sources.store import TableStore
from tillwise.streaming import jobs, totals

log = logging.getLogger(__name__)

# Name of the warehouse's child store for the member value stream.
MEMBER_VALUE = "member_value"


def get_members_to_erase(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw, unnormalised ``gid`` of every erasure request made at or before ``cutoff``."""
    return requests.filter(col("requested_at") <= lit(cutoff)).select("gid")


def erase_members(
    members: DataFrame,
    transaction_store: TableStore,
    mart_store: TableStore,
    run: ReportingRun,
    stream_stores: Sequence[TableStore] = (),
) -> list[str]:
    """Delete the members' data from the stores and exclude them from all future runs.

    ``stream_stores`` hold the member value stream. Each step detects its own pending work, so an interrupted
    erasure is safe to rerun. Old versions written through these store instances are purged. Folders from earlier
    runs are returned, and the erasure is complete only once the operator has deleted them.
    """
    if invalid_roots := [
        stream_store.root
        for stream_store in stream_stores
        if totals.MEMBER_MONTHS not in stream_store.snapshot()
    ]:
        raise FileNotFoundError(f"no member value stream in {', '.join(invalid_roots)}")
    erase_from_store(transaction_store, members, [TRANSACTION_TABLE])
    publish_transactions(transaction_store)
    for stream_store in stream_stores:
        erase_from_store(stream_store, members, [totals.MEMBER_MONTH_TOTALS])
    report(transaction_store, mart_store, run)
    return [
        folder
        for store in (transaction_store, mart_store, *stream_stores)
        for folder in store.purge()
    ]


def _compute_table_totals(
    transaction_store: TableStore,
    mart_store: TableStore,
    stream_store: TableStore,
    run: ReportingRun,
) -> DataFrame:
    """Return the row count (``rows``) and control total (``total``) per stored table and month."""

    def aggregate_by_month(
        table_name: str, df: DataFrame, amount_column: str
    ) -> DataFrame:
        return df.groupBy(lit(table_name), MONTH).agg(
            count("*"), F.sum(amount_column).cast(MONEY_TOTAL_TYPE)
        )

    transaction_totals = aggregate_by_month(
        TRANSACTIONS,
        read_transactions(transaction_store).withColumn(MONTH, truncate_to_month()),
        "transaction_amount",
    )
    stream_totals = aggregate_by_month(
        "stream_member_month_value",
        totals.read_stored_member_value(stream_store, run.as_of),
        "monetary",
    )
    mart_totals = compute_control_totals(mart_store.snapshot()).drop("_ingest_dt")
    return (
        transaction_totals.union(stream_totals)
        .union(mart_totals)
        .toDF("table_name", MONTH, "rows", "total")
    )


def run_member_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = FEEDS_CLOSE,
    flow_version: int = 0,
) -> DataFrame:
    """Refresh the warehouse, apply due erasure requests, and return each table's row counts before and after.

    A new warehouse is seeded from the ledger.
    """
    sources = Sources.under(data_dir)
    warehouse = TableStore(spark, output_dir)
    members = get_members_to_erase(sources.erasure_requests.read(spark), run.stamp)
    transaction_store, mart_store, stream_store = map(
        warehouse.child, (INGESTED, MARTS, MEMBER_VALUE)
    )
    if TRANSACTIONS not in transaction_store.snapshot():
        seed_transactions(transaction_store, sources.ledger.read(spark))
    run_concurrently(
        spark,
        lambda: ingest_and_report(
            Ingestion(sources, transaction_store, flow_version), mart_store, run
        ),
        lambda: jobs.member_month_value(sources, stream_store, run.as_of),
    )
    counts_before = materialize(
        _compute_table_totals(transaction_store, mart_store, stream_store, run).select(
            "table_name", MONTH, col("rows").alias("had")
        )
    )
    if stale_folders := erase_members(
        members, transaction_store, mart_store, run, [stream_store]
    ):
        log.warning(
            "delete these folders of earlier runs to complete the erasure: %s",
            " ".join(stale_folders),
        )
    return (
        counts_before.unionByName(
            _compute_table_totals(transaction_store, mart_store, stream_store, run),
            allowMissingColumns=True,
        )
        .groupBy("table_name", MONTH)
        .agg(
            count_total("had").alias("rows_before"),
            count_total("rows").alias("rows_after"),
            F.max("total").alias("control_total"),
        )
    )
