"""Normalise POS receipts and e-invoices to a common schema. All transformations support batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.labels import INVOICE_FEED, OWN_STORE, RECEIPT_FEED, SALE_JOB_ID
from tillwise.sources.readers import Sources

# Business key of a sale across both feeds. Comparison is null-safe, and a corrected date counts as a new sale.
TRANSACTION_KEY = ("gid", "transaction_id", "transaction_date")

SALE_COLUMNS = (
    "source_feed",
    *TRANSACTION_KEY,
    "transaction_amount",
    "place_name",
    "_source_file",
    "_ingest_dt",
)


def is_receipt() -> Column:
    """Return a predicate matching normalised rows from the POS receipt feed."""
    return col("source_feed") == RECEIPT_FEED


def is_sale() -> Column:
    """Return a predicate matching POS sales; the feed also contains voids, counts and other job types."""
    return col("job_id") == SALE_JOB_ID


def _to_common_schema(feed: DataFrame, *columns: Column | str) -> DataFrame:
    return feed.select(*columns, "_source_file", "_ingest_dt").toDF(*SALE_COLUMNS)


def normalise_receipts(receipts: DataFrame, chain: str = OWN_STORE) -> DataFrame:
    """Map POS records of all types to the common schema, with the retailer's own ``chain`` as ``place_name``."""
    return _to_common_schema(
        receipts,
        lit(RECEIPT_FEED),
        "mid",
        "rec_no",
        "data_date",
        "total_sm_of_mny",
        lit(chain),
    )


def invoice_rows(invoices: DataFrame) -> DataFrame:
    """Map invoices to the common schema."""
    return _to_common_schema(
        invoices,
        lit(INVOICE_FEED),
        "gid",
        "invoice_number",
        "invoice_date",
        "amount",
        "place_name",
    )


def union_sales_feeds(
    receipts: DataFrame, invoices: DataFrame, chain: str = OWN_STORE
) -> DataFrame:
    """Union all versions of the sales in both feeds, without cleaning or deduplication."""
    return normalise_receipts(receipts.filter(is_sale()), chain).unionByName(
        invoice_rows(invoices)
    )


def read_sales(spark: SparkSession, sources: Sources) -> DataFrame:
    """Batch-read both feeds and combine them with :func:`union_sales_feeds`."""
    return union_sales_feeds(sources.receipts.read(spark), sources.invoices.read(spark))


def stream_sales(
    spark: SparkSession,
    sources: Sources,
    files_per_batch: int | None = None,
    chain: str = OWN_STORE,
) -> DataFrame:
    """Read both feeds as streams and combine them with :func:`union_sales_feeds`."""
    receipts = sources.receipts.stream(spark, files_per_batch)
    return union_sales_feeds(
        receipts, sources.invoices.stream(spark, files_per_batch), chain
    )
