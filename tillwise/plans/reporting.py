"""Reporting job that builds two member fact tables and nine monthly marts and publishes them together."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.concurrency import run_concurrently
from tillwise.functions.dates import MONTH, in_months
from tillwise.operators import marts
from tillwise.parameters import LEDGER_CLOSE, ReportingRun
from tillwise.plans.transactions import TRANSACTIONS, read_ledger, read_transactions
from tillwise.sources import schemas
from tillwise.sources.catalog import expose_as_views
from tillwise.sources.readers import CATALOG_PREFIX, Source
from tillwise.sources.store import PendingSnapshot, Partition, Snapshot, TableStore

log = logging.getLogger(__name__)

# Each grain has a member fact table, a sales mart and three statistics marts. To add a grain, add an entry
# here whose columns include the month and are a subset of the finest grain.
FINEST_GRAIN = "merchant"
GRAINS = {FINEST_GRAIN: marts.MERCHANT_GRAIN, "affiliation": marts.AFFILIATION_GRAIN}
DATE_RANGE = "month_date_range"


def fact_table_name(grain: str) -> str:
    """Return the name of the member fact table for a grain."""
    return f"member_month_{grain}"


def sales_table_name(grain: str) -> str:
    """Return the name of the sales mart for a grain."""
    return f"monthly_sales_{grain}"


def statistics_table_name(metric: str, grain: str) -> str:
    """Return the name of the statistics mart for a metric and grain."""
    return f"{metric}_stats_{grain}"


# Maps each of the eleven published tables to the expression summed for its control total.
CONTROL_TOTALS = {
    **{fact_table_name(grain): "monetary" for grain in GRAINS},
    **{sales_table_name(grain): "total_transaction_amount" for grain in GRAINS},
    **{
        statistics_table_name(metric, grain): f"avg_{metric}"
        for grain in GRAINS
        for metric in marts.METRIC_TYPES
    },
    DATE_RANGE: "datediff(end_date, start_date)",
}
PUBLISHED_TABLES = tuple(CONTROL_TOTALS)


def with_run_timestamp(df: DataFrame, run: ReportingRun) -> DataFrame:
    """Add the run timestamp as the ``_ingest_dt`` column."""
    return df.withColumn("_ingest_dt", lit(run.stamp))


@dataclass(frozen=True)
class _MartRefresh:
    """Writes all reporting tables from ``transactions``, reusing stored results for the ``carried`` months.

    ``dates`` is any DataFrame with the same transaction dates. All versions of a sale have the same date,
    so the date range mart can be built without deduplicating them.
    """

    draft: PendingSnapshot
    run: ReportingRun
    transactions: DataFrame
    dates: DataFrame
    carried: Collection[Partition] = ()

    def write(self) -> None:
        schemas.check_schema(
            self.transactions.schema,
            schemas.REPORTED_TRANSACTIONS,
            "the transaction table",
        )
        run_concurrently(self.draft.spark, self._member_tables, self._date_range)
        self.draft.notes.update(
            as_of=self.run.as_of.isoformat(), stamp=self.run.stamp.isoformat()
        )

    def _member_tables(self) -> None:
        base_facts = self._facts(
            FINEST_GRAIN,
            marts.build_range_partitioned_facts(self.transactions, self.run.as_of),
        )
        # The merchant count bounds the rows per member and month, so one shuffle serves both roll-up and file layout.
        partitioned_facts = base_facts.repartitionByRange(MONTH, "gid")

        def write_grain(grain: str) -> None:
            facts = (
                base_facts
                if grain == FINEST_GRAIN
                else self._facts(
                    grain, marts.roll_up_facts(partitioned_facts, GRAINS[grain])
                )
            )
            self._marts(grain, facts)

        run_concurrently(
            self.draft.spark, *(partial(write_grain, grain) for grain in GRAINS)
        )

    def _facts(self, grain: str, recomputed_facts: DataFrame) -> DataFrame:
        """Write a fact table and read back its recomputed months. Unchanged months are copied without a shuffle."""
        table_name = fact_table_name(grain)
        all_facts = self._with_carried(table_name, recomputed_facts, marts.age_facts)
        self.draft.replace(
            table_name,
            with_run_timestamp(all_facts, self.run).sortWithinPartitions(MONTH, "gid"),
            MONTH,
        )
        return self.draft.read(
            table_name, self.draft.partitions(table_name) - set(self.carried)
        )

    def _marts(self, grain: str, recomputed_facts: DataFrame) -> None:
        """Aggregate the facts into a small summary in one scan, then build the grain's four marts from it."""
        grain_columns = GRAINS[grain]
        summary_table = f"summary_{grain}"
        recomputed_summary = marts.summarise_metrics(recomputed_facts, grain_columns)
        summary = self.draft.replace(
            summary_table,
            self._with_carried(summary_table, recomputed_summary, marts.age_summary),
        )

        def write_sales() -> None:
            mart_df = marts.build_sales_mart_from_summary(summary, grain_columns)
            self.draft.replace(
                sales_table_name(grain), with_run_timestamp(mart_df, self.run)
            )

        def write_statistics(metric: str) -> None:
            mart_df = marts.build_statistics_mart(summary, grain_columns, metric)
            self.draft.replace(
                statistics_table_name(metric, grain),
                with_run_timestamp(mart_df, self.run),
            )

        statistics_tasks = (
            partial(write_statistics, metric) for metric in marts.METRIC_TYPES
        )
        run_concurrently(self.draft.spark, write_sales, *statistics_tasks)

    def _date_range(self) -> None:
        self.draft.replace(
            DATE_RANGE,
            self._with_carried(DATE_RANGE, marts.build_date_range_mart(self.dates)),
        )

    def _with_carried(
        self,
        table_name: str,
        recomputed_df: DataFrame,
        shift_recency: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> DataFrame:
        """Append a stored table's unchanged months, adjusted to the new as-of date by ``shift_recency`` if given."""
        if not self.carried:
            return recomputed_df
        stored_df = self.draft.read(table_name).filter(in_months(self.carried))
        if shift_recency:
            stored_df = shift_recency(
                stored_df,
                (self.run.as_of - date.fromisoformat(self.draft.notes["as_of"])).days,
            )
        return recomputed_df.unionByName(stored_df.select(*recomputed_df.columns))


def refresh_marts(
    transactions: DataFrame, store: TableStore, run: ReportingRun
) -> Snapshot:
    """Fully refresh all eleven tables from any transactions DataFrame."""
    with store.update() as pending:
        _MartRefresh(pending, run, transactions, dates=transactions).write()
        pending.notes.pop("built_from", None)
    return store.snapshot()


def refresh_changed_months(
    transaction_store: TableStore, mart_store: TableStore, run: ReportingRun
) -> Snapshot:
    """Incrementally refresh all eleven tables from the transaction table in ``transaction_store``.

    The marts' metadata records which source folders they were built from. Only months whose folders
    have changed since then, across any number of ingestion runs, are recomputed. For the other months,
    recency is shifted to the new as-of date without reading transactions.
    """
    source_snapshot = transaction_store.snapshot()
    mart_snapshot = mart_store.snapshot()
    expected_metadata = (
        source_snapshot.folders(TRANSACTIONS),
        run.as_of.isoformat(),
        run.stamp.isoformat(),
    )
    has_all_grains = all(fact_table_name(grain) in mart_snapshot for grain in GRAINS)
    if (
        has_all_grains
        and tuple(map(mart_snapshot.notes.get, ("built_from", "as_of", "stamp")))
        == expected_metadata
    ):
        return mart_snapshot
    with mart_store.update() as pending:
        previous_folders = pending.notes.get("built_from", ()) if has_all_grains else ()
        changed_months = source_snapshot.partitions_changed_since(
            TRANSACTIONS, previous_folders
        )
        unchanged_months = source_snapshot.partitions(TRANSACTIONS) - changed_months
        log.info(
            "aggregating %d months, carrying over %d",
            len(changed_months),
            len(unchanged_months),
        )
        _MartRefresh(
            pending,
            run,
            read_transactions(source_snapshot, changed_months),
            source_snapshot.read(TRANSACTIONS, changed_months),
            unchanged_months,
        ).write()
        pending.notes["built_from"] = source_snapshot.folders(TRANSACTIONS)
    return mart_store.snapshot()


def publish_marts(store: TableStore, database: str | None = None) -> None:
    """Register all eleven tables as catalog views in ``database``, defaulting to the last one used, if any."""
    snapshot = store.snapshot()
    if target_database := database or snapshot.notes.get("database"):
        expose_as_views(snapshot, PUBLISHED_TABLES, target_database)
    if target_database != snapshot.notes.get("database"):
        with store.update() as pending:
            pending.notes["database"] = target_database


def refresh_from_catalog(
    source_table: str, store: TableStore, run: ReportingRun, database: str | None = None
) -> None:
    """Rebuild and publish all eleven tables from the transactions in the table or view named ``source_table``."""
    refresh_marts(
        Source(CATALOG_PREFIX + source_table, schemas.REPORTED_TRANSACTIONS).read(
            store.spark
        ),
        store,
        run,
    )
    publish_marts(store, database)


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, control total and run timestamp per stored table and month, for reconciliation."""
    measure_dfs = []
    for table_name, total_expr in CONTROL_TOTALS.items():
        timestamp_expr = "timestamp(NULL)" if table_name == DATE_RANGE else "_ingest_dt"
        measure_dfs.append(
            snapshot.read(table_name).selectExpr(
                f"'{table_name}' AS mart",
                MONTH,
                f"{total_expr} AS total",
                f"{timestamp_expr} AS stamp",
            )
        )
    return (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("mart", MONTH)
        .agg(
            count("*").alias("row_count"),
            F.sum("total").alias("control_total"),
            F.max("stamp").alias("_ingest_dt"),
        )
    )


def run_refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Rebuild all fact tables and marts from the ledger, and return their control totals."""
    return compute_control_totals(
        refresh_marts(read_ledger(spark, data_dir), TableStore(spark, output_dir), run)
    )
