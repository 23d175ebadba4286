"""Ingestion steps exposed as standalone batch jobs, for inspection and for other consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwise.concurrency import run_concurrently
from tillwise.operators import overrides, quality
from tillwise.operators.feeds import read_sales, union_sales_feeds
from tillwise.operators.rules import (
    MERCHANT_COLUMNS,
    RuleList,
    label_sales,
    build_merchant_lookup,
)
from tillwise.operators.versions import deduplicate_sales
from tillwise.sources import schemas
from tillwise.sources.readers import Sources
from tillwise.sources.store import Snapshot, TableStore


def classify_places(invoices: DataFrame, rules: RuleList) -> DataFrame:
    """Return each distinct seller name with its merchant labels and row count, matching each name only once."""
    places = invoices.groupBy("place_name").agg(count("*").alias("invoice_rows"))
    return rules.label(places).select("place_name", *MERCHANT_COLUMNS, "invoice_rows")


def enrich_invoices(
    invoices: DataFrame, details: DataFrame, rules: RuleList
) -> DataFrame:
    """Add merchant labels to every raw invoice and apply the affiliation overrides from the latest load."""
    override_lookup = overrides.build_override_lookup(
        overrides.get_latest_load_overrides(details, invoices)
    )
    return overrides.apply_override(invoices, override_lookup, rules.label)


def unify_transactions(
    receipts: DataFrame, invoices: DataFrame, details: DataFrame, rules: RuleList
) -> DataFrame:
    """Build the transaction table that a single ingestion run over the complete feeds would write."""
    valid_sales = quality.filter_valid_rows(union_sales_feeds(receipts, invoices))
    override_lookup = overrides.build_sales_override_lookup(
        overrides.get_latest_load_overrides(details, invoices)
    )
    latest_sales = overrides.apply_override(
        valid_sales,
        override_lookup,
        lambda df: label_sales(deduplicate_sales(df), rules),
    )
    return latest_sales.select(*schemas.TRANSACTIONS.names)


def quarantine_sales(
    sales: DataFrame,
    store: TableStore,
    rules: quality.QualityRules = quality.SALE_RULES,
) -> Snapshot:
    """Apply the data quality rules and publish the ``accepted``, ``quarantined`` and ``rule_counts`` tables."""
    with store.update() as pending:
        run_concurrently(
            store.spark,
            lambda: pending.replace(
                "accepted", quality.filter_valid_rows(sales, rules)
            ),
            lambda: pending.replace(
                "quarantined", quality.filter_rejected_rows(sales, rules)
            ),
            lambda: pending.replace(
                "rule_counts", quality.rule_counts(sales, rules=rules)
            ),
        )
    return store.snapshot()


def run_feeds_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds' schemas and normalise them to a common schema, keeping every version of each sale."""
    return read_sales(spark, Sources.under(data_dir))


def run_place_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every invoice seller name to a merchant using the current rule list."""
    sources = Sources.under(data_dir)
    return classify_places(
        sources.invoices.read(spark), RuleList.load(sources.rules.read(spark))
    )


def run_merchant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merchant's labels under both the current and the next rule list."""
    sources = Sources.under(data_dir)
    current_lookup, next_lookup = (
        build_merchant_lookup(source.read(spark)).select(
            lit(name).alias("rule_list"), "*"
        )
        for name, source in (("current", sources.rules), ("next", sources.next_rules))
    )
    return current_lookup.unionByName(next_lookup)


def run_einvoice_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply merchant labels and overrides to every raw invoice, without dropping or duplicating rows."""
    sources = Sources.under(data_dir)
    rules = RuleList.load(sources.rules.read(spark))
    return enrich_invoices(
        sources.invoices.read(spark), sources.details.read(spark), rules
    )


def run_override_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice numbers that ingestion would currently override as in-group, to debug missing overrides."""
    sources = Sources.under(data_dir)
    return overrides.get_latest_load_overrides(
        sources.details.read(spark), sources.invoices.read(spark)
    )


def run_ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of a replay as a batch query, without modifying the table or its checkpoints."""
    sources = Sources.under(data_dir)
    feeds = (
        feed.read(spark)
        for feed in (sources.receipts, sources.invoices, sources.details)
    )
    return unify_transactions(*feeds, RuleList.load(sources.rules.read(spark)))


def run_quality_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected sales to separate tables, and return the rejected rows with their rule results."""
    sales = read_sales(spark, Sources.under(data_dir))
    return quarantine_sales(sales, TableStore(spark, output_dir)).read("quarantined")
