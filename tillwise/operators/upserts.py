"""Merge-on-read upserts for month-partitioned tables, at a cost proportional to the volume of changes.

A weekly load mostly affects one month, but includes a few late-arriving rows and corrections for about six
others. Rewriting all those partitions would cost many times more than the load itself. Their changes are instead
stored alongside them as *pending* and merged on read. A month is rewritten only once enough changes accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.functions.dates import MONTH
from tillwise.operators.layout import (
    rebalance_and_sort,
    range_partition_and_sort,
    reduce_by_range,
)
from tillwise.operators.packing import RangeReducer
from tillwise.operators.versions import split_merge_candidates
from tillwise.sources.store import PendingSnapshot, Partition, Snapshot

# Compaction threshold: rewrite a month when its ratio of pending to merged changes reaches this value.
MERGE_SHARE = 0.1
# A month with more rows than this is likely to span several files, so it is range-partitioned by key.
ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that exposes one row per key to readers.

    Attributes:
        key: The columns that identify a row. They must determine its ``transaction_month``.
        merge: Reduces rows to one per key, preserving the schema. It must be commutative and associative,
            like summing or keeping the latest version.
        order: The columns by which files are sorted.
        keeps_most_rows: Whether most keys occur only once, so that merging before repartitioning for the write
            would shuffle the same rows twice. If set, ``merge`` must also group by month.
        merge_range: The equivalent of ``merge`` for one task's key range. Enables a packed shuffle for such tables.
    """

    name: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()
    keeps_most_rows: bool = False
    merge_range: RangeReducer | None = None

    def pending(self, tables: Snapshot) -> dict[Partition, int]:
        """Return an upper bound on the pending change count for each month that has pending changes."""
        counts = self._counts(tables, "pending")
        return {
            month: counts[str(month)]
            for month in tables.partitions(self.name)
            if str(month) in counts
        }

    def read(
        self, tables: Snapshot, months: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only the given ``months``, merging in pending changes.

        Months without pending changes are a plain scan. In the others, only rows that may have changed
        are shuffled.
        """
        selected_months = (
            tables.partitions(self.name) if months is None else set(months)
        )
        pending_counts = {
            month: count
            for month, count in self.pending(tables).items()
            if month in selected_months
        }
        compacted = tables.read(self.name, selected_months - pending_counts.keys())
        if not pending_counts:
            return compacted
        rows = tables.read(self.name, pending_counts)
        changes = tables.additions(self.name, pending_counts)
        merge_candidates, unchanged = split_merge_candidates(
            rows, changes, self.key, pending_counts
        )
        return compacted.unionByName(unchanged).unionByName(
            self.merge(merge_candidates)
        )

    def upsert(
        self,
        snapshot: PendingSnapshot,
        changes: DataFrame,
        change_counts: Mapping[Partition, int],
        merge_share: float = MERGE_SHARE,
    ) -> None:
        """Upsert ``changes``, given an upper bound on their row count per month in ``change_counts``.

        Existing rows are read and rewritten only in months where the ratio of pending to merged changes
        reaches ``merge_share``; 0 merges every change immediately.
        """
        merged_counts = self._counts(snapshot, "merged")
        pending_counts = self._counts(snapshot, "pending")
        for month, count in change_counts.items():
            pending_counts[str(month)] = pending_counts.get(str(month), 0) + count
        months_to_compact = {
            month
            for month in change_counts
            if pending_counts[str(month)]
            >= merge_share * merged_counts.get(str(month), 0)
        }
        rows = (
            snapshot.read(self.name, months_to_compact).unionByName(changes)
            if self.name in snapshot
            else changes
        )
        self._merge_into(snapshot, rows, months_to_compact)

    def compact(self, snapshot: PendingSnapshot) -> None:
        """Merge all pending changes now, so that every read is a plain scan."""
        months = self.pending(snapshot)
        self._merge_into(snapshot, snapshot.read(self.name, months), months)

    def revise(
        self,
        snapshot: PendingSnapshot,
        transform: Callable[[DataFrame], DataFrame],
        months: Collection[Partition],
        preserves_order: bool,
    ) -> None:
        """Apply ``transform`` to the given ``months``. It may drop rows and modify any non-key column.

        If ``preserves_order`` is set, months without pending changes keep their layout and need no shuffle.
        """
        presorted_months = (
            set(months) - self.pending(snapshot).keys() if preserves_order else set()
        )
        if remaining_months := set(months) - presorted_months:
            self.rewrite(
                snapshot,
                transform(self.read(snapshot, remaining_months)),
                remaining_months,
            )
        snapshot.revise(self.name, transform, MONTH, presorted_months)

    def restart(
        self, snapshot: PendingSnapshot, row_counts: Mapping[Partition, int]
    ) -> None:
        """Reset the table metadata after a full overwrite, recording each month's new row count."""
        snapshot.notes[self.name] = {
            "merged": {str(month): count for month, count in row_counts.items()}
        }

    def rewrite(
        self, snapshot: PendingSnapshot, rows: DataFrame, months: Collection[Partition]
    ) -> None:
        """Overwrite ``months`` with ``rows``, which must be unique by key. Rows for other months are appended."""
        is_large = any(
            count > ROWS_PER_FILE for count in self._settle(snapshot, months)
        )
        sorted_rows = (
            range_partition_and_sort(rows, self.key, *self.order)
            if is_large
            else rebalance_and_sort(rows, MONTH, *self.order)
        )
        snapshot.replace(self.name, sorted_rows, MONTH, only=months)

    def _merge_into(
        self, snapshot: PendingSnapshot, rows: DataFrame, months: Collection[Partition]
    ) -> None:
        """Merge ``rows`` by key and write them as in :meth:`rewrite`."""
        estimated_rows = sum(
            self._counts(snapshot, kind).get(str(month), 0)
            for kind in ("merged", "pending")
            for month in months
        )
        if self.keeps_most_rows and estimated_rows > ROWS_PER_FILE:
            self._settle(snapshot, months)
            merged = reduce_by_range(
                rows, self.key, self.merge, ROWS_PER_FILE, self.merge_range
            )
            snapshot.replace(
                self.name,
                merged.sortWithinPartitions(MONTH, *self.order),
                MONTH,
                only=months,
            )
        else:
            self.rewrite(snapshot, self.merge(rows), months)

    def _settle(
        self, snapshot: PendingSnapshot, months: Collection[Partition]
    ) -> list[int]:
        """Mark the pending changes in ``months`` as merged and return each month's updated merged count."""
        merged_counts = self._counts(snapshot, "merged")
        pending_counts = self._counts(snapshot, "pending")
        for month in map(str, months):
            merged_counts[month] = merged_counts.get(month, 0) + pending_counts.pop(
                month, 0
            )
        return [merged_counts[str(month)] for month in months]

    def _counts(self, tables: Snapshot, kind: str) -> dict[str, int]:
        """Return the merged or pending change counts per month from the metadata published with the table."""
        return tables.notes.setdefault(self.name, {}).setdefault(kind, {})
