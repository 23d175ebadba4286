"""End-to-end scheduled job: ingest new loads, then refresh the fact tables and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import MONTH
from tillwise.operators.marts import MERCHANT_GRAIN, METRIC_TYPES
from tillwise.parameters import FEEDS_CLOSE, LEDGER_CLOSE, ReportingRun
from tillwise.plans import reporting
from tillwise.plans.ingestion import Ingestion
from tillwise.plans.transactions import INGESTED, TRANSACTIONS, seed_transactions
from tillwise.sources.readers import Sources
from tillwise.sources.store import Snapshot, TableStore

# Name of the warehouse's child store for the fact tables and marts.
MARTS = "marts"


def ingest_and_report(
    ingestion: Ingestion, mart_store: TableStore, run: ReportingRun
) -> Snapshot:
    """Run ingestion and, if it succeeds, refresh the marts.

    Each stage detects its own pending work, so the job is safe to rerun after a failure during or
    between stages.
    """
    ingestion.run()
    return report(ingestion.store, mart_store, run)


def report(
    transaction_store: TableStore,
    mart_store: TableStore,
    run: ReportingRun,
    database: str | None = None,
) -> Snapshot:
    """Incrementally refresh the marts from the transaction table and update their catalog views, if any."""
    snapshot = reporting.refresh_changed_months(transaction_store, mart_store, run)
    reporting.publish_marts(mart_store, database)
    return snapshot


def _join_mart_columns(
    df: DataFrame, mart_df: DataFrame, join_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Left join ``columns`` from another mart, using null-safe equality so that rows with a null month match."""
    joined_df = df.join(
        mart_df, [df[key].eqNullSafe(mart_df[key]) for key in join_keys], "left"
    )
    return joined_df.select(df["*"], *(mart_df[name] for name in columns))


def build_merchant_overview(snapshot: Snapshot) -> DataFrame:
    """Join the merchant sales mart with the average member metrics and each month's date range."""
    overview = snapshot.read(reporting.sales_table_name("merchant"))
    for metric in METRIC_TYPES:
        statistics = snapshot.read(reporting.statistics_table_name(metric, "merchant"))
        overview = _join_mart_columns(
            overview, statistics, MERCHANT_GRAIN, f"avg_{metric}"
        )
    overview = _join_mart_columns(
        overview, snapshot.read(reporting.DATE_RANGE), [MONTH], "start_date", "end_date"
    )
    return overview.select(
        *(name for name in overview.columns if name != "_ingest_dt"), "_ingest_dt"
    )


def run_feeds_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = FEEDS_CLOSE,
    flow_version: int = 0,
) -> DataFrame:
    """Ingest the raw feeds, refresh all fact tables and marts, and return the merchant overview."""
    warehouse = TableStore(spark, output_dir)
    ingestion = Ingestion(
        Sources.under(data_dir), warehouse.child(INGESTED), flow_version
    )
    return build_merchant_overview(
        ingest_and_report(ingestion, warehouse.child(MARTS), run)
    )


def run_refresh_marts_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: ReportingRun = FEEDS_CLOSE,
    flow_version: int = 0,
) -> DataFrame:
    """Merge the feeds into the ledger, refresh the affected months, and return the merchant facts.

    The first run seeds the warehouse with a copy of the ledger and builds the marts as of the ledger's close date.
    """
    sources = Sources.under(data_dir)
    warehouse = TableStore(spark, output_dir)
    ingestion = Ingestion(sources, warehouse.child(INGESTED), flow_version)
    mart_store = warehouse.child(MARTS)
    if TRANSACTIONS not in ingestion.store.snapshot():
        seed_transactions(ingestion.store, sources.ledger.read(spark))
        reporting.refresh_changed_months(ingestion.store, mart_store, LEDGER_CLOSE)
    return ingest_and_report(ingestion, mart_store, run).read(
        reporting.fact_table_name("merchant")
    )
