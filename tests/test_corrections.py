"""Test corrections to stored data: replays, load withdrawal, relabelling and member erasure."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.rows import RULES, make_source_df, sale, stamp
from tillwise.parameters import FEEDS_CLOSE
from tillwise.plans.reporting import refresh_from_catalog
from tillwise.plans.transactions import (
    TRANSACTIONS,
    get_pending_version_counts,
    read_transactions,
)
from tillwise.sources.schemas import SchemaMismatch

JULY = date(2025, 7, 1)
SEEDED = {f"S{index}": 50 for index in range(5)}


def collect_by_transaction_id(df, column: str = "transaction_amount") -> dict:
    return dict(df.select("transaction_id", column).collect())


def test_refresh_writes_no_marts_on_missing_table_or_schema_mismatch(spark, store):
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        refresh_from_catalog("no_such_table", store, FEEDS_CLOSE)
    make_source_df(spark, "ledger", [sale()]).drop("gid").createOrReplaceTempView(
        "without_members"
    )
    with pytest.raises(SchemaMismatch, match="gid is missing"):
        refresh_from_catalog("without_members", store, FEEDS_CLOSE)
    assert store.snapshot().number == 0


def find_files_with_gid(gid: str, root_dir: Path) -> set[Path]:
    tables = {path: pq.ParquetFile(path).read() for path in root_dir.rglob("*.parquet")}
    return {
        path
        for path, table in tables.items()
        if "gid" in table.column_names and gid in table["gid"].to_pylist()
    }
