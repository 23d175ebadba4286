"""Deduplication of versioned records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64

from tillwise.functions.dates import in_months
from tillwise.functions.keys import KEY_HASH, prepend_key_hash
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.joins import keys_fit_broadcast
from tillwise.operators.packing import RangeReducer

# The latest load takes precedence. The other columns break ties, so the result is independent of arrival order.
VERSION_ORDER = ("_ingest_dt", "transaction_amount", "place_name", "_source_file")


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Null keys compare equal and null values rank lowest.

    Spark plans a top-1 window filter with a partial limit before the shuffle, so each task emits at
    most one row per key, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*prepend_key_hash(key)).orderBy(
        *(desc(column) for column in order)
    )
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def make_range_deduplicator(key: Sequence[str], order: Sequence[str]) -> RangeReducer:
    """:func:`greatest_per_key` for a task that already holds all versions of its keys."""

    def deduplicate(rows: pa.Table) -> pa.Table:
        sorted_indices = pc.sort_indices(
            rows, [(name, "descending") for name in order], null_placement="at_end"
        )
        ranked_keys = (
            rows.select(list(key))
            .take(sorted_indices)
            .append_column("_rank", pa.array(np.arange(len(rows))))
        )
        min_ranks = ranked_keys.group_by(list(key), use_threads=False).aggregate(
            [("_rank", "min")]
        )
        return rows.take(
            np.sort(sorted_indices.take(min_ranks["_rank_min"]).to_numpy())
        )

    return deduplicate


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Return the latest version of each sale. The final tie-breaker prefers receipts, since 'pos' > 'einvoice'."""
    return greatest_per_key(sales, TRANSACTION_KEY, [*VERSION_ORDER, "source_feed"])


def split_merge_candidates(
    existing: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    change_counts: Mapping[date | None, int],
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that may share a key with ``changes`` and unaffected rows, without a shuffle.

    Both tables must only contain months in ``change_counts``, an upper bound on changes per ``transaction_month``.
    Key hashes are broadcast for as many months as fit, starting with those that have the fewest changes. In the
    remaining months, every row is a merge candidate.
    """
    sorted_months = sorted(change_counts, key=change_counts.get)
    running_totals = zip(
        sorted_months,
        accumulate(change_counts[month] for month in sorted_months),
        strict=True,
    )
    full_merge_months = {
        month
        for month, total in running_totals
        if not keys_fit_broadcast(existing.sparkSession, total)
    }
    in_broadcast_months = in_months(change_counts.keys() - full_merge_months)

    key_hashes = broadcast(
        changes.filter(in_broadcast_months).select(xxhash64(*key).alias(KEY_HASH))
    )
    probe_rows = existing.filter(in_broadcast_months)
    join_condition = xxhash64(*key) == col(KEY_HASH)
    merge_candidates = probe_rows.join(
        key_hashes, join_condition, "left_semi"
    ).unionByName(existing.filter(in_months(full_merge_months)))
    return merge_candidates, probe_rows.join(key_hashes, join_condition, "left_anti")
