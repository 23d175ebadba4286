"""Test that table writes and updates avoid unnecessary shuffling."""

import pytest
from pyspark.sql.functions import expr

from tests.compare import to_sorted_rows
from tests.rows import make_source_df, sale
from tillwise.functions.dates import MONTH
from tillwise.operators import layout
from tillwise.operators.joins import BROADCAST_SETTING
from tillwise.plans.transactions import TRANSACTIONS, read_transactions
from tillwise.streaming import state


@pytest.mark.parametrize(
    ("broadcast_bytes", "labels_travel"), [(10_000, False), (0, True)]
)
def test_ledger_shuffle_excludes_labels_when_broadcastable(
    spark, configure, shuffles, broadcast_bytes, labels_travel
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    ledger_df = make_source_df(
        spark,
        "ledger",
        [
            sale(),
            sale(),
            sale(merchant=None),
            sale(merchant=""),
            sale(on=None, file=None),
        ],
    )
    partitioned_df = layout.by_month_and_member(ledger_df)
    assert ["merchant_name" in columns for columns in shuffles(partitioned_df)] == [
        labels_travel
    ]
    assert to_sorted_rows(partitioned_df.drop(MONTH)) == to_sorted_rows(ledger_df)


@pytest.mark.parametrize(("copies", "expected_shuffles"), [(10, 1), (500, 2)])
def test_preaggregates_before_range_partitioning_only_when_skewed(
    spark, shuffles, copies, expected_shuffles
):
    df = spark.range(1, 1001).selectExpr(f"greatest(id, {copies}) AS key")
    df = df.withColumn(MONTH, expr("if(key % 2 = 0, NULL, DATE '2025-07-01')"))
    counts_df = layout.reduce_by_range(
        df, ["key"], lambda input_df: input_df.groupBy(MONTH, "key").count(), 100
    )
    assert len(shuffles(counts_df)) == expected_shuffles
    assert dict(counts_df.drop(MONTH).collect()) == dict.fromkeys(
        range(copies, 1001), 1
    ) | {copies: copies}


def test_large_batch_is_written_to_version_log_with_one_shuffle(
    spark, store, monkeypatch, write_plans, shuffles
):
    monkeypatch.setattr(state, "ROWS_PER_FILE", 2)
    for amounts in [(1, 5, 3), (2, 4, 3)]:
        rows = [
            sale(number=number, amount=amount)
            for number, amount in zip([None, "B", "C"], amounts, strict=True)
        ]
        with store.update() as txn:
            batch = state.IncomingBatch.of(make_source_df(spark, "ledger", rows))
            changes_df = state.update_current_versions(
                txn, batch, ["transaction_amount"]
            )
    assert to_sorted_rows(
        changes_df.select("transaction_id", "before.*", "after.*")
    ) == [(None, 1, 2)]
    assert [len(shuffles(df)) for df in write_plans[state.VERSION_LOG]] == [1, 1]
