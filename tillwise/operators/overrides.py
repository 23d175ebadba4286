"""In-group overrides: invoices issued through the group's own service are labelled as in-group."""

from __future__ import annotations

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros, when

from tillwise.functions.dates import instant
from tillwise.labels import FIRST_LINE, IN_GROUP, INVOICE_FEED
from tillwise.operators.joins import Lookup


class OverrideScope(StrEnum):
    """Which detail lines may override an invoice.

    ``LATEST_LOAD`` uses the lines from the latest invoice load. This works with one run per load but misses
    older overrides during a backfill or replay. ``SAME_LOAD`` uses the lines from each invoice's own load,
    so the result does not depend on how loads are batched into runs.
    """

    LATEST_LOAD = "latest_load"
    SAME_LOAD = "same_load"


def select_override_lines(details: DataFrame) -> DataFrame:
    """Select the invoice number and ingestion timestamp of each override line, including duplicates."""
    is_override = (col("seq_number") == FIRST_LINE) & isnotnull("invoice_number")
    return details.filter(is_override).select("invoice_number", "_ingest_dt")


def newest_load(feed: DataFrame, known_load_ts: int | None = None) -> int | None:
    """Return the timestamp of the feed's latest load in epoch microseconds, or None if the feed is empty.

    Pass the timestamp of an existing load as ``known_load_ts`` to let the scan skip older row groups.
    """
    recent = (
        feed
        if known_load_ts is None
        else feed.filter(col("_ingest_dt") >= instant(known_load_ts))
    )
    return recent.agg(unix_micros(F.max("_ingest_dt"))).first()[0]


def get_load_overrides(details: DataFrame, load_ts: int | None) -> DataFrame:
    """Return the distinct invoice numbers overridden in one load. A literal timestamp allows predicate pushdown."""
    return (
        select_override_lines(details)
        .filter(col("_ingest_dt") == instant(load_ts))
        .select("invoice_number")
        .distinct()
    )


def get_latest_load_overrides(details: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the distinct invoice numbers overridden in the latest invoice load."""
    return get_load_overrides(details, newest_load(invoices))


def get_same_load_overrides(details: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the distinct overridden invoice numbers and timestamps within the ingestion range of ``invoices``."""
    ingest_range = invoices.agg(
        unix_micros(F.min("_ingest_dt")), unix_micros(F.max("_ingest_dt"))
    ).first()
    return (
        select_override_lines(details)
        .filter(col("_ingest_dt").between(*map(instant, ingest_range)))
        .distinct()
    )


def build_override_lookup(overrides: DataFrame) -> Lookup:
    """Materialize already deduplicated overrides as a lookup, using all their columns as the join key."""
    return Lookup.of(overrides.withColumn("overridden", lit(True)), overrides.columns)


def build_sales_override_lookup(overrides: DataFrame) -> Lookup:
    """Adapt :func:`build_override_lookup` to the common sales schema, where only invoices can be overridden."""
    renamed = overrides.withColumnRenamed("invoice_number", "transaction_id")
    return build_override_lookup(renamed.withColumn("source_feed", lit(INVOICE_FEED)))


def apply_override(
    df: DataFrame, overrides: Lookup, add_labels: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label rows, set overridden ones to in-group and add an ``overridden`` flag. No rows are dropped or duplicated.

    Labels are added after the join, so they are computed once and never shuffled.
    """
    is_invoice = (
        col("source_feed") == INVOICE_FEED
        if "source_feed" in overrides.key
        else lit(True)
    )
    labelled = add_labels(
        overrides.join_to_few(df, is_invoice).select(*df.columns, "overridden")
    )
    is_overridden = isnotnull("overridden")
    affiliation = when(is_overridden, IN_GROUP).otherwise(col("affiliation_type"))
    columns = (name for name in labelled.columns if name != "overridden")
    return labelled.withColumn("affiliation_type", affiliation).select(
        *columns, is_overridden.alias("overridden")
    )
