"""Entry points that connect the streaming jobs to their sources.

Each job processes the data that arrived since its last run, writes to its own store and returns the stored result.
To resume a stopped or failed job, call it again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame

from tillwise.operators.feeds import stream_sales
from tillwise.operators.rules import RuleList
from tillwise.parameters import ReportingRun
from tillwise.sources.readers import Sources
from tillwise.sources.store import TableStore
from tillwise.streaming import changes, matching, spells, totals


def _track_validated_files(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to record in its store which source files it has already validated."""

    @wraps(job)
    def wrapper(sources: Sources, store: TableStore, *args, **kwargs) -> DataFrame:
        with sources.checked_once(store.spark, store.root):
            return job(sources, store, *args, **kwargs)

    return wrapper


@_track_validated_files
def quality_counts(sources: Sources, store: TableStore) -> DataFrame:
    """Count the rows that pass and fail each quality rule, per feed and load."""
    return totals.quality_counts(stream_sales(store.spark, sources), store)


@_track_validated_files
def member_month_value(
    sources: Sources, store: TableStore, as_of: date | None = None
) -> DataFrame:
    """Update each member's monthly recency, frequency and monetary value (RFM); ``as_of`` defaults to today."""
    return totals.member_month_value(
        stream_sales(store.spark, sources), store, ReportingRun.resolve(as_of).as_of
    )


@_track_validated_files
def monthly_sales(sources: Sources, store: TableStore) -> DataFrame:
    """Update monthly sales per merchant, including corrections that reassign a sale to another merchant."""
    rules = RuleList.load(sources.rules.read(store.spark))
    return totals.monthly_sales(stream_sales(store.spark, sources), store, rules)


@_track_validated_files
def daily_sales(sources: Sources, store: TableStore) -> DataFrame:
    """Update daily point-of-sale totals, quarantining rows ingested after the two-week cutoff."""
    return totals.daily_sales(sources.receipts.stream(store.spark), store)


@_track_validated_files
def change_feed(sources: Sources, store: TableStore) -> DataFrame:
    """Publish each new sale and each changed amount exactly once."""
    return changes.change_feed(stream_sales(store.spark, sources), store)


@_track_validated_files
def drop_redeliveries(sources: Sources, store: TableStore) -> DataFrame:
    """Deduplicate invoice records, regardless of how late the duplicates arrive."""
    return changes.deduplicate_invoices(sources.invoices.stream(store.spark), store)


@_track_validated_files
def override_match(sources: Sources, store: TableStore) -> DataFrame:
    """Match invoices with in-group override lines, which may arrive one load early or late."""
    return matching.override_match(
        sources.invoices.stream(store.spark), sources.details.stream(store.spark), store
    )


@_track_validated_files
def member_spells(sources: Sources, store: TableStore) -> DataFrame:
    """Sessionize ledger transactions into activity spells per member."""
    return spells.member_spells(sources.ledger.stream(store.spark), store)


ALL_JOBS = (
    quality_counts,
    member_month_value,
    monthly_sales,
    daily_sales,
    change_feed,
    drop_redeliveries,
    override_match,
    member_spells,
)
