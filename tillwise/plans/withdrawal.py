"""Roll back a faulty load from the transaction table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, to_json, when

from tillwise.functions.dates import MONTH, in_months, truncate_to_month
from tillwise.labels import INVOICE_FEED
from tillwise.operators.exclusions import Load, record_withdrawal, withdrawn_loads
from tillwise.operators.feeds import TRANSACTION_KEY, union_sales_feeds
from tillwise.operators.joins import Lookup
from tillwise.operators.rules import RuleList
from tillwise.parameters import LEDGER_CLOSE, ReportingRun
from tillwise.plans.ingestion import Ingestion, Run
from tillwise.plans.scheduled import MARTS, ingest_and_report, report
from tillwise.plans.transactions import (
    FROM_INVOICE,
    FROM_RECEIPT,
    INGESTED,
    PRECEDENCE,
    TRANSACTION_TABLE,
    TRANSACTIONS,
    publish_transactions,
    read_seed,
    read_transactions,
    seed_transactions,
)
from tillwise.sources.readers import Sources
from tillwise.sources.store import PendingSnapshot, Snapshot, TableStore

_SALE_KEY = "_sale"


def withdraw_load(job: Ingestion, load: Load) -> DataFrame:
    """Roll back ``load``, exclude it from all later runs, and return the sales that changed.

    Each affected sale falls back to its highest remaining version in the feeds or the seed, labelled using
    the job's rules. The withdrawal is atomic and idempotent.
    """
    before = job.store.snapshot()
    is_affected = _is_affected(before, load)
    if load not in withdrawn_loads(before):
        run = Run(job, RuleList.load(job.sources.rules.read(before.spark)))
        with job.store.update() as draft:
            record_withdrawal(draft, load)
            if _supplies_overrides(before, load):
                draft.notes["newest_load"] = None
            _recompute_affected_sales(run, draft, is_affected)
    publish_transactions(job.store)
    return _diff_sales(before, job.store.snapshot(), is_affected)


def _supplies_overrides(snapshot: Snapshot, load: Load) -> bool:
    """Return whether this is the latest invoice load, whose detail lines also override invoices from other loads."""
    micros = snapshot.notes.get("newest_load")
    latest_load_date = (
        micros is not None and datetime.fromtimestamp(micros // 1_000_000, UTC).date()
    )
    return load.feed == INVOICE_FEED and load.day == latest_load_date


def _is_affected(snapshot: Snapshot, load: Load) -> Column:
    is_from_feed = col(PRECEDENCE) == (
        FROM_INVOICE if load.feed == INVOICE_FEED else FROM_RECEIPT
    )
    return (
        is_from_feed
        if _supplies_overrides(snapshot, load)
        else is_from_feed & load.has_stamp()
    )


def _with_sale_key(sales: DataFrame) -> DataFrame:
    """Add a null-safe join key by serializing the transaction key to a single JSON string."""
    return sales.withColumn(_SALE_KEY, to_json(struct(*TRANSACTION_KEY)))


def _recompute_affected_sales(
    run: Run, draft: PendingSnapshot, is_affected: Column
) -> None:
    """Replace each affected row with its highest version that has not been excluded, if any."""
    spark, job = draft.spark, run.job
    months = {
        month
        for (month,) in draft.read(TRANSACTIONS)
        .filter(is_affected)
        .select(MONTH)
        .distinct()
        .collect()
    }
    if not months:
        return
    current = TRANSACTION_TABLE.read(draft, months)
    affected_keys = Lookup.of(
        _with_sale_key(current.filter(is_affected)).select(_SALE_KEY), [_SALE_KEY]
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return affected_keys.few_matches(
            _with_sale_key(df.filter(in_months(months)))
        ).drop(_SALE_KEY)

    sales = union_sales_feeds(
        job.sources.receipts.read(spark),
        job.sources.invoices.read(spark),
        job.own_chain.merchant_name,
    )
    feed_versions = run.changes(
        run.admitted(
            filter_affected(sales.withColumn(MONTH, truncate_to_month())), draft
        ),
        draft,
    )
    seed_versions = filter_affected(read_seed(draft, current.schema, months))
    replacements = TRANSACTION_TABLE.merge(
        seed_versions.unionByName(feed_versions.withColumn(MONTH, truncate_to_month()))
    )
    TRANSACTION_TABLE.rewrite(
        draft, current.filter(~is_affected).unionByName(replacements), months
    )


def _diff_sales(before: Snapshot, after: Snapshot, is_affected: Column) -> DataFrame:
    """Return removed or changed sales with their ``outcome``, ``withdrawn_amount`` and current values."""
    months = after.partitions_changed_since(TRANSACTIONS, before.folders(TRANSACTIONS))
    old = TRANSACTION_TABLE.read(before, months).filter(is_affected)
    new = read_transactions(after, months)
    values = struct(*(name for name in new.columns if name not in TRANSACTION_KEY))
    diff = _with_sale_key(old).select(_SALE_KEY, *TRANSACTION_KEY, values.alias("old"))
    remaining = Lookup.of(diff.select(_SALE_KEY), [_SALE_KEY]).few_matches(
        _with_sale_key(new)
    )
    diff = diff.join(
        remaining.select(_SALE_KEY, values.alias("new")), _SALE_KEY, "left"
    ).filter("NOT old <=> new")
    outcome = when(isnull("new"), "removed").otherwise("restored").alias("outcome")
    return diff.select(
        *TRANSACTION_KEY,
        outcome,
        col("old.transaction_amount").alias("withdrawn_amount"),
        "new.*",
    )


def run_load_withdrawal(
    spark: SparkSession,
    data_dir: str,
    feed: str = INVOICE_FEED,
    day: date = date(2025, 7, 14),
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
    flow_version: int = 0,
) -> DataFrame:
    """Refresh the warehouse, withdraw the load for ``feed`` on ``day``, and return the sales that changed.

    A new warehouse is first seeded from the ledger.
    """
    sources = Sources.under(data_dir)
    warehouse = TableStore(spark, output_dir)
    load = Load(feed, day)
    job = Ingestion(sources, warehouse.child(INGESTED), flow_version)
    marts = warehouse.child(MARTS)
    if TRANSACTIONS not in job.store.snapshot():
        seed_transactions(job.store, sources.ledger.read(spark))
    ingest_and_report(job, marts, run)
    changed = withdraw_load(job, load)
    report(job.store, marts, run)
    return changed
