"""Maintenance jobs for the transaction table: repartitioning, compaction and relabelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.functions.numbers import count_total, money_total
from tillwise.labels import IN_GROUP, OWN_STORE
from tillwise.operators.layout import rebalance_and_sort
from tillwise.operators.rules import MERCHANT_COLUMNS, RuleList
from tillwise.parameters import LEDGER_CLOSE, ReportingRun
from tillwise.plans import ingestion, reporting
from tillwise.plans.scheduled import MARTS
from tillwise.plans.transactions import (
    INGESTED,
    TRANSACTIONS,
    compact_transactions,
    publish_transactions,
    read_ledger,
    read_transactions,
    revise_transactions,
    seed_transactions,
)
from tillwise.sources import schemas
from tillwise.sources.catalog import new_database
from tillwise.sources.readers import Sources
from tillwise.sources.store import TableStore

RELABELLED = "relabelled_transactions"


def compute_month_checksums(transactions: DataFrame) -> DataFrame:
    """Compute control totals per ``transaction_month`` to detect rows, amounts, nulls or text lost in a copy."""
    return transactions.groupBy(MONTH).agg(
        count("*").alias("row_count"),
        count_distinct("gid").alias("member_count"),
        money_total().alias("total_amount"),
        count_if(isnull("place_name")).alias("null_places"),
        count_total(char_length("place_name")).alias("place_characters"),
    )


def relabel(
    transactions: DataFrame, rules: RuleList, own_chain: str = OWN_STORE
) -> DataFrame:
    """Relabel all transactions using ``rules``, keeping the previous labels in the ``old`` struct.

    Receipts, whose place name is ``own_chain``, keep their labels. In-group rows stay in-group, because
    the affiliation may come from an override whose detail lines are no longer available.
    """
    unlabelled = transactions.withColumn("old", struct(*MERCHANT_COLUMNS)).drop(
        *MERCHANT_COLUMNS
    )
    was_in_group = col("old.affiliation_type") == IN_GROUP
    return (
        rules.label(unlabelled, exempt=when(col("place_name") == own_chain, col("old")))
        .withColumn(
            "affiliation_type",
            when(was_in_group, IN_GROUP).otherwise(col("affiliation_type")),
        )
        .select(*transactions.columns, "old")
    )


def relabel_stored_transactions(
    store: TableStore, rules: RuleList, own_chain: str = OWN_STORE
) -> DataFrame:
    """Relabel the stored transaction table and its seed, and return the rows whose labels changed.

    Changed rows are also saved as an audit trail, with their previous merchant and affiliation. Months with
    no changes are not rewritten, so the next mart refresh skips them.
    """
    with store.update() as draft:
        stored = read_transactions(draft)
        schemas.check_schema(
            stored.schema, schemas.TRANSACTIONS, "the transaction table"
        )
        changed = relabel(stored, rules, own_chain).filter(
            ~col("old").eqNullSafe(struct(*MERCHANT_COLUMNS))
        )
        old_labels = (
            col("old")[name].alias(f"old_{name}")
            for name in ("merchant_name", "affiliation_type")
        )
        audit_trail = rebalance_and_sort(
            changed.select(*stored.columns, *old_labels, truncate_to_month()), MONTH
        )
        audit_trail = draft.replace(RELABELLED, audit_trail, MONTH)
        months = draft.partitions(RELABELLED)
        revise_transactions(
            draft,
            lambda df: relabel(df, rules, own_chain).drop("old"),
            months,
            rules.is_short,
        )
    publish_transactions(store)
    return audit_trail.drop(MONTH)


def run_ledger_month_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger partitioned by month and sorted by member, and return checksums of the written copy."""
    store = TableStore(spark, output_dir)
    seed_transactions(store, read_ledger(spark, data_dir))
    return compute_month_checksums(store.read(TRANSACTIONS))


def run_ledger_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the pending changes of the transaction table in ``store_dir``, and return its checksums.

    If the table does not exist yet, the feeds are first merged into a copy of the ledger.
    """
    store = TableStore(spark, store_dir)
    if TRANSACTIONS not in store.snapshot():
        ingestion.run_ingest_merge_into_ledger(spark, data_dir, store.root)
    compact_transactions(store)
    return compute_month_checksums(
        read_transactions(store).withColumn(MONTH, truncate_to_month())
    )


def run_ledger_reclassify(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Relabel the transaction table in ``store_dir`` using the current rules, and return the rows that changed.

    If the table does not exist yet, it is first seeded from the ledger.
    """
    sources = Sources.under(data_dir)
    store = TableStore(spark, store_dir)
    rules = RuleList.load(sources.rules.read(spark))
    if TRANSACTIONS not in store.snapshot():
        seed_transactions(store, sources.ledger.read(spark))
    return relabel_stored_transactions(store, rules)


def run_catalog_marts(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    database: str | None = None,
    output_dir: str | None = None,
    run: ReportingRun = LEDGER_CLOSE,
) -> DataFrame:
    """Publish the marts of a named transaction table before and after relabelling it, and return both sales marts.

    If the warehouse has no transaction table yet, it is first seeded from the ledger. The table is published as
    ``table_name`` and the marts in ``database``; both default to new databases.
    """
    sources = Sources.under(data_dir)
    warehouse = TableStore(spark, output_dir)
    rules = RuleList.load(sources.rules.read(spark))
    store = warehouse.child(INGESTED)
    table_name = table_name or f"{new_database(spark, 'ledger')}.{TRANSACTIONS}"
    database = database or new_database(spark, MARTS)
    if TRANSACTIONS not in store.snapshot():
        seed_transactions(store, sources.ledger.read(spark))
    publish_transactions(store, table_name)

    def refresh_and_read_mart(refresh_no: int) -> DataFrame:
        reporting.refresh_from_catalog(
            table_name, warehouse.child(MARTS), run, database
        )
        query = f"SELECT {refresh_no} AS refresh_no, * EXCEPT (_ingest_dt) FROM IDENTIFIER(:mart)"
        return spark.sql(
            query, {"mart": f"{database}.{reporting.sales_table_name('merchant')}"}
        )

    before = refresh_and_read_mart(1)
    relabel_stored_transactions(store, rules)
    return before.unionByName(refresh_and_read_mart(2))
