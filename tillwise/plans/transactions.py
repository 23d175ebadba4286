"""The stored transaction table: one row per sale, partitioned by month and sorted by member.

The date is part of the transaction key, so a sale never changes partition and an upsert touches no other month.
The ledger used to initialize the table is also retained as its *seed*, because no feed can reproduce those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType, StructType

from tillwise.functions.dates import MONTH, truncate_to_month
from tillwise.operators.feeds import TRANSACTION_KEY
from tillwise.operators.joins import keys_fit_broadcast
from tillwise.operators.layout import by_month_and_member
from tillwise.operators.upserts import MERGE_SHARE, KeyedTable
from tillwise.operators.versions import (
    VERSION_ORDER,
    make_range_deduplicator,
    greatest_per_key,
)
from tillwise.sources import schemas
from tillwise.sources.catalog import define_view, select_from_folders
from tillwise.sources.readers import CATALOG_PREFIX, Source, Sources
from tillwise.sources.store import (
    PendingSnapshot,
    Partition,
    Snapshot,
    TableStore,
    create_empty_dataframe,
)

TRANSACTIONS = "transactions"
SEED = "seed"

# The store within a warehouse folder that holds the table.
INGESTED = "ingested"

# The final tie-breaker between versions. It is stored with each row, hidden from readers, so that ties
# resolve the same way whether or not both versions arrive in the same batch.
PRECEDENCE = "_precedence"
FROM_INVOICE, FROM_RECEIPT, FROM_LEDGER = range(3)

TRANSACTION_TABLE = KeyedTable(
    TRANSACTIONS,
    TRANSACTION_KEY,
    merge=partial(
        greatest_per_key,
        key=[*TRANSACTION_KEY, MONTH],
        order=[*VERSION_ORDER, PRECEDENCE],
    ),
    order=["gid"],
    keeps_most_rows=True,
    merge_range=make_range_deduplicator(TRANSACTION_KEY, [*VERSION_ORDER, PRECEDENCE]),
)


def read_transactions(
    source: TableStore | Snapshot, months: Collection[Partition] | None = None
) -> DataFrame:
    """Read the current version of each stored sale, optionally limited to ``months``."""
    snapshot = source.snapshot() if isinstance(source, TableStore) else source
    return TRANSACTION_TABLE.read(snapshot, months).drop(MONTH, PRECEDENCE)


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read transactions from ``table:NAME``, a warehouse folder's ingested table, or a data folder's ledger."""
    if location.startswith(CATALOG_PREFIX):
        return Source(location, schemas.TRANSACTIONS).read(spark)
    ingested = TableStore(spark, f"{location}/{INGESTED}").snapshot()
    return (
        read_transactions(ingested)
        if TRANSACTIONS in ingested
        else Sources.under(location).ledger.read(spark)
    )


def get_pending_version_counts(snapshot: Snapshot) -> dict[Partition, int]:
    """Return an upper bound on the number of unmerged versions for each month that has any."""
    return TRANSACTION_TABLE.pending(snapshot)


def seed_transactions(store: TableStore, ledger: DataFrame) -> None:
    """Overwrite the table and its seed with a copy of ``ledger``, which must have one row per key."""
    schemas.check_schema(ledger.schema, schemas.TRANSACTIONS, "the ledger")
    with store.update() as draft:
        _overwrite_transactions(
            draft,
            ledger.select(
                *schemas.TRANSACTIONS.names, lit(FROM_LEDGER).alias(PRECEDENCE)
            ),
        )
        _save_as_seed(draft)


def _save_as_seed(draft: PendingSnapshot) -> None:
    draft.share(SEED, TRANSACTIONS)
    draft.notes[SEED] = deepcopy(draft.notes[TRANSACTIONS])


def reset_transactions(draft: PendingSnapshot, schema: StructType) -> None:
    """Reset the table to the full seed, if any, using ``schema``. New columns are null in seeded rows."""
    storage_schema = (
        StructType(list(schema)).add(PRECEDENCE, IntegerType()).add(MONTH, DateType())
    )
    if draft.notes.pop("seeded", False):
        # Legacy stores have no separate seed, so only the seeded rows still in the table can be recovered.
        _overwrite_transactions(
            draft, draft.read(TRANSACTIONS).filter(col(PRECEDENCE) == FROM_LEDGER)
        )
        _save_as_seed(draft)
    if SEED not in draft:
        draft.declare(TRANSACTIONS, storage_schema)
        TRANSACTION_TABLE.restart(draft, {})
    elif draft.schema(SEED).names == storage_schema.names:
        draft.share(TRANSACTIONS, SEED)
        draft.notes[TRANSACTIONS] = deepcopy(draft.notes[SEED])
    else:
        _overwrite_transactions(draft, read_seed(draft, storage_schema))


def read_seed(
    snapshot: Snapshot, schema: StructType, months: Collection[Partition] | None = None
) -> DataFrame:
    """Read the seed with the columns of ``schema``, optionally limited to ``months``; empty if there is no seed."""
    df = create_empty_dataframe(snapshot.spark, schema)
    if SEED in snapshot:
        df = df.unionByName(snapshot.read(SEED, months), allowMissingColumns=True)
    return df.select(*schema.names)


def revise_transactions(
    draft: PendingSnapshot,
    transform: Callable[[DataFrame], DataFrame],
    months: Collection[Partition],
    preserves_order: bool = False,
) -> None:
    """Apply ``transform`` to the given ``months``, and also to the seed so that a replay does not undo it.

    If ``preserves_order`` is set, months that are already merged are not shuffled again.
    """
    matches_seed = SEED in draft and draft.folders(SEED) == draft.folders(TRANSACTIONS)
    TRANSACTION_TABLE.revise(draft, transform, months, preserves_order)
    if matches_seed:
        _save_as_seed(draft)
    elif SEED in draft:
        draft.replace(SEED, by_month_and_member(transform(draft.read(SEED))), MONTH)


def publish_transactions(store: TableStore, view_name: str | None = None) -> None:
    """Publish the table's current rows as a catalog view. ``view_name`` defaults to the last published name.

    Every job that modifies the table calls this on completion, so SQL users never see partial results.
    """
    snapshot = store.snapshot()
    if view := view_name or snapshot.notes.get("view"):
        define_view(store.spark, view, _current_rows_sql(snapshot))
    if view != snapshot.notes.get("view"):
        with store.update() as draft:
            draft.notes["view"] = view


def _current_rows_sql(snapshot: Snapshot) -> str:
    """Build the SQL equivalent of :func:`read_transactions`, ranking only keys that have a pending version."""
    select = partial(select_from_folders, snapshot, TRANSACTIONS, without=[MONTH])
    columns = ", ".join(
        name
        for name in snapshot.schema(TRANSACTIONS).names
        if name not in (MONTH, PRECEDENCE)
    )
    pending = get_pending_version_counts(snapshot)
    merged_sql = select(
        snapshot.folders(
            TRANSACTIONS, snapshot.partitions(TRANSACTIONS) - pending.keys()
        )
    )
    if not pending:
        return f"SELECT {columns} FROM ({merged_sql})"
    key = ", ".join(TRANSACTION_KEY)
    order = ", ".join(f"{name} DESC" for name in (*VERSION_ORDER, PRECEDENCE))
    # Without a hint, Spark relies on size estimates and may shuffle entire pending months to join a few changed keys.
    hint = (
        "/*+ BROADCAST(changed) */"
        if keys_fit_broadcast(snapshot.spark, sum(pending.values()))
        else ""
    )
    return f"""
        WITH stored AS ({select(snapshot.folders(TRANSACTIONS, pending))}),
        changed AS (SELECT xxhash64({key}) AS key_hash FROM ({select(snapshot.added_folders(TRANSACTIONS, pending))})),
        contested AS (
            SELECT {hint} *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS version_rank
            FROM stored LEFT SEMI JOIN changed ON xxhash64({key}) = key_hash
        )
        SELECT {columns} FROM ({merged_sql})
        UNION ALL SELECT {hint} {columns} FROM stored LEFT ANTI JOIN changed ON xxhash64({key}) = key_hash
        UNION ALL SELECT {columns} FROM contested WHERE version_rank = 1
    """


def upsert_transactions(
    draft: PendingSnapshot,
    changes: DataFrame,
    change_counts: Mapping[Partition, int],
    merge_share: float = MERGE_SHARE,
) -> None:
    """Insert new sales and replace existing ones with higher versions; stale changes have no effect.

    ``change_counts`` is the number of rows in ``changes`` per month.
    """
    TRANSACTION_TABLE.upsert(
        draft,
        changes.withColumn(MONTH, truncate_to_month()),
        change_counts,
        merge_share,
    )


def compact_transactions(store: TableStore) -> set[Partition]:
    """Merge all pending versions and return the months that were rewritten."""
    months = set(get_pending_version_counts(store.snapshot()))
    if months:
        with store.update() as draft:
            TRANSACTION_TABLE.compact(draft)
    publish_transactions(store)
    return months


def _overwrite_transactions(draft: PendingSnapshot, df: DataFrame) -> None:
    stored = draft.replace(TRANSACTIONS, by_month_and_member(df), MONTH)
    TRANSACTION_TABLE.restart(draft, dict(stored.groupBy(MONTH).count().collect()))
