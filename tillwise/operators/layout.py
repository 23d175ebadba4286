"""Repartition and sort rows before writing them to a date-partitioned table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    monotonically_increasing_id,
    struct,
)

from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.joins import Lookup, fits_broadcast
from tillwise.operators.packing import MAX_RANGES, RangeReducer, range_partition_packed
from tillwise.operators.rules import MERCHANT_COLUMNS
from tillwise.operators.tasks import estimate_task_count

# High enough that dates rarely collide in a shuffle partition, and well below the 2,000-partition limit
# up to which Spark tracks individual block sizes and can detect skewed months.
_DATE_PARTITIONS = 128

# Columns that are constant across all transactions for a given merchant and source file.
_DICTIONARY_COLUMNS = (*MERCHANT_COLUMNS, "_source_file", "_ingest_dt")

# Up to this row count, the Python worker startup cost of packing outweighs the shuffle savings.
FEW_ROWS = 500_000
_TRANSACTIONS_PER_TASK = 500_000


def rebalance_and_sort(rows: DataFrame, partition_col: str, *order: str) -> DataFrame:
    """Rebalance and sort rows so that each table partition is written as a few sorted files.

    Unlike a repartition on the same column, a rebalance splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", _DATE_PARTITIONS, partition_col).sortWithinPartitions(
        partition_col, *order
    )


def range_partition_and_sort(
    rows: DataFrame, key: Sequence[str], *order: str
) -> DataFrame:
    """Range-partition by ``transaction_month`` and ``key``, then sort each partition by month and ``order``."""
    return _range_partition(rows, key).sortWithinPartitions(MONTH, *order)


def reduce_by_range(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
    range_reducer: RangeReducer | None = None,
) -> DataFrame:
    """Apply ``reducer``, which groups by ``transaction_month`` and ``key``, and range-partition on those columns.

    Rows are partitioned first so that one shuffle serves both the aggregation and the file layout. If a key
    exceeds ``rows_per_task``, they are aggregated first instead, to benefit from map-side partial aggregation.

    If ``range_reducer``, the per-task equivalent of ``reducer``, is given, large tables are shuffled as compressed blocks.
    """
    row_count, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k(xxhash64({MONTH}, {', '.join(key)}), 1)"
    ).first()
    if any(frequency > rows_per_task for _, frequency in top_keys):
        return _range_partition(reducer(rows), key)
    num_partitions = estimate_task_count(rows.sparkSession, row_count, rows_per_task)
    if range_reducer and _should_pack(row_count, num_partitions):
        return range_partition_packed(
            rows, [MONTH, *key], row_count, num_partitions, range_reducer
        )
    # Spark would drop a constant key column from the grouping and add a second shuffle. Passing the keys
    # through a generator hides constants from the optimiser.
    value_cols = (name for name in rows.columns if name not in (MONTH, *key))
    keyed = rows.select(*value_cols, inline(array(struct(MONTH, *key)))).select(
        *rows.columns
    )
    return reducer(_range_partition(keyed, key, num_partitions))


def _should_pack(count: int, num_partitions: int) -> bool:
    return count > FEW_ROWS and num_partitions <= MAX_RANGES


def _range_partition(
    rows: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by month and ``key``.

    String columns are placed last for the shuffle, with string keys at the very end, so that rows share
    prefixes and compress better.
    """
    dtypes = dict(rows.dtypes)
    reordered = rows.select(
        *sorted(dtypes, key=lambda name: (dtypes[name] == "string", name in key))
    )
    partitioned = (
        reordered.repartitionByRange(num_partitions, MONTH, *key)
        if num_partitions
        else reordered.repartitionByRange(MONTH, *key)
    )
    return partitioned.select(*rows.columns)


def by_month_and_member(transactions: DataFrame) -> DataFrame:
    """Add ``transaction_month``, range-partition by month and transaction key, and sort by month and member.

    Each file then covers a narrow range of members, so filtering by member skips most row groups. Partitioning
    on the full transaction key lets the house card, a hot key, span as many tasks as needed.
    """
    rows = transactions.withColumn(MONTH, truncate_to_month())
    row_count = rows.count()
    num_partitions = estimate_task_count(
        rows.sparkSession, row_count, _TRANSACTIONS_PER_TASK
    )
    if _should_pack(row_count, num_partitions):
        partitioned = range_partition_packed(
            rows, [MONTH, *TRANSACTION_KEY], row_count, num_partitions
        )
    else:
        dict_cols = [name for name in _DICTIONARY_COLUMNS if name in rows.columns]
        partitioned = _shuffle_dictionary_encoded(
            rows, dict_cols, lambda df: _range_partition(df, TRANSACTION_KEY)
        )
    return partitioned.sortWithinPartitions(MONTH, "gid")


def _shuffle_dictionary_encoded(
    rows: DataFrame, columns: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle``, dictionary-encoding ``columns`` during it if their distinct values can be broadcast."""
    if not columns:
        return shuffle(rows)
    distinct_values = rows.select(*columns).distinct()
    dictionary = Lookup.of(
        distinct_values.withColumn("_code", monotonically_increasing_id()), ["_code"]
    )
    if not fits_broadcast(rows.sparkSession, dictionary.size):
        return shuffle(rows)
    # Join on a struct for null-safe equality.
    join_key = struct(*columns).alias("_values")
    encoded = rows.select("*", join_key).join(
        broadcast(dictionary.rows.select(join_key, "_code")), "_values"
    )
    return dictionary.join_to(
        shuffle(encoded.drop("_values", *columns)), "inner"
    ).select(*rows.columns)
