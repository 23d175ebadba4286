"""Keyed state for streams that accept arbitrarily late data.

Without a watermark, state grows with the full history. It is therefore stored in Parquet tables
partitioned by month and committed atomically with the job's results. The tables are sorted by day or by member,
and each batch pushes down day and member predicates, so a few late rows read only a few pages of their partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from tillwise.functions.dates import MONTH, in_days, in_months, truncate_to_month
from tillwise.functions.keys import prepend_key_hash
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.layout import rebalance_and_sort, reduce_by_range
from tillwise.operators.upserts import ROWS_PER_FILE, KeyedTable
from tillwise.operators.versions import split_merge_candidates
from tillwise.sources.store import PendingSnapshot, Partition

VERSION_LOG = "version_log"
_LOG_SORT_COLUMNS = ("transaction_date", "gid", "transaction_id")

# For months with at most this many incoming rows, member IDs are pushed down to the scan as an IN filter.
SMALL_BATCH_THRESHOLD = 1000


@dataclass(frozen=True)
class IncomingBatch:
    """A micro-batch with its ``transaction_month`` column, and its row counts per day in ``days``."""

    rows: DataFrame
    day: str
    days: dict[Partition, int]

    @classmethod
    def of(cls, batch: DataFrame, day: str = "transaction_date") -> IncomingBatch:
        """Wrap a batch, deriving its month column and daily row counts from the ``day`` column."""
        return cls(
            batch.withColumn(MONTH, truncate_to_month(day)),
            day,
            dict(batch.groupBy(day).count().collect()),
        )

    @cached_property
    def months(self) -> dict[Partition, int]:
        """Row counts per month."""
        month_counts = Counter()
        for day, count in self.days.items():
            month_counts[day and day.replace(day=1)] += count
        return dict(month_counts)

    def recall(
        self, draft: PendingSnapshot, table: str, key: Sequence[str]
    ) -> DataFrame:
        """Read a superset of the table's rows that match this batch on ``key``, which must include ``gid``.

        Only the batch's month partitions are read. Months with few incoming rows are also filtered by member ID.
        """
        low_volume_months = {
            month
            for month, count in self.months.items()
            if count <= SMALL_BATCH_THRESHOLD
        }
        existing_df = draft.read(table, self.months.keys() - low_volume_months)
        if low_volume_months & draft.partitions(table):
            member_rows = (
                self.rows.filter(in_months(low_volume_months))
                .select(F.hex("gid"))
                .dropna()
                .distinct()
                .collect()
            )
            gid_literals = "".join(
                f", string(X'{gid_hex}')" for (gid_hex,) in member_rows
            )
            existing_df = existing_df.unionByName(
                draft.read(table, low_volume_months).filter(
                    f"gid IS NULL OR gid IN (''{gid_literals})"
                )
            )
        return self.narrow(existing_df, key)

    def narrow(self, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Prefilter ``existing_df`` to a superset of the rows matching this batch on ``key``, to reduce the shuffle."""
        filtered_df = (
            existing_df.filter(in_days(self.day, self.days))
            if self.day in key
            else existing_df
        )
        candidates_df, _ = split_merge_candidates(
            filtered_df, self.rows, key, self.months
        )
        return candidates_df

    def in_state_order(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing to a log that :meth:`recall` reads."""
        return rebalance_and_sort(rows, MONTH, self.day, "gid")


def update_current_versions(
    draft: PendingSnapshot,
    incoming: IncomingBatch,
    version_columns: Sequence[Column | str],
) -> DataFrame:
    """Log and return the sales whose current version is changed by the batch.

    ``version_columns`` lists the columns of a version in order of precedence. The result contains the
    key, the month and the structs ``before`` (null for a new sale) and ``after``. The log is
    append-only, so a batch never writes more rows than it contains.
    """
    key = [*TRANSACTION_KEY, MONTH]
    candidates = incoming.rows.select(
        *key, struct(*version_columns).alias("after"), lit(False).alias("is_logged")
    )
    if VERSION_LOG in draft:
        logged_df = incoming.recall(draft, VERSION_LOG, TRANSACTION_KEY)
        candidates = candidates.unionByName(
            logged_df.select(*key, "after", lit(True).alias("is_logged"))
        )
    if sum(incoming.days.values()) <= ROWS_PER_FILE:
        return draft.append(
            VERSION_LOG,
            incoming.in_state_order(
                _compute_version_changes(candidates, prepend_key_hash(key))
            ),
            MONTH,
        )
    changes_df = reduce_by_range(
        candidates,
        _LOG_SORT_COLUMNS,
        partial(_compute_version_changes, key=[MONTH, *_LOG_SORT_COLUMNS]),
        ROWS_PER_FILE,
    )
    return draft.append(
        VERSION_LOG, changes_df.sortWithinPartitions(MONTH, *_LOG_SORT_COLUMNS), MONTH
    )


def _compute_version_changes(
    candidates: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    versions_df = candidates.groupBy(*key).agg(
        F.max(when(col("is_logged"), col("after"))).alias("before"),
        F.max("after").alias("after"),
    )
    return versions_df.filter("NOT after <=> before").select(
        *TRANSACTION_KEY, MONTH, "before", "after"
    )


def amount_delta() -> Column:
    """Return the change in transaction amount for a row from :func:`update_current_versions`."""
    return col("after.transaction_amount") - coalesce(
        "before.transaction_amount", lit(0)
    )


def define_running_totals_table(
    name: str, key: Sequence[str], **measures: Callable[[str], Column]
) -> KeyedTable:
    """Define a table that merges deltas into one row per key, using one aggregate function per measure."""

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(
            *(
                agg_func(measure).alias(measure)
                for measure, agg_func in measures.items()
            )
        )

    return KeyedTable(
        name, key, aggregate_by_key, order=[column for column in key if column != MONTH]
    )


def compute_member_deltas(
    draft: PendingSnapshot,
    table: KeyedTable,
    incoming: IncomingBatch,
    deltas_df: DataFrame,
    count: str,
) -> DataFrame:
    """Sum by key the deltas about to be applied to a table of per-member running totals.

    ``members`` is 1 where the deltas raise the ``count`` measure above zero, and -1 where they reduce it to zero.
    """
    measures = [name for name in deltas_df.columns if name not in table.key]
    combined_df = deltas_df.withColumn("had", lit(0))
    if table.name in draft:
        existing_df = incoming.recall(
            draft, table.name, [name for name in table.key if name in TRANSACTION_KEY]
        )
        combined_df = combined_df.unionByName(
            existing_df.select(*table.key, col(count).alias("had")),
            allowMissingColumns=True,
        )
    aggregated_df = combined_df.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in (*measures, "had"))
    )
    return aggregated_df.filter(isnotnull(count)).withColumn(
        "members", expr(f"int(had + {count} > 0) - int(had > 0)")
    )


def add_deltas_to_stored_totals(
    draft: PendingSnapshot, table: str, deltas_df: DataFrame, *key: str
) -> DataFrame:
    """Return a small table's totals after adding ``deltas_df``, which must have the same columns as the table."""
    combined_df = (
        deltas_df.unionByName(draft.read(table)) if table in draft else deltas_df
    )
    measures = (name for name in deltas_df.columns if name not in key)
    return combined_df.groupBy(*key).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    )
