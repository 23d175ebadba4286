"""Test random batches of upserts into a keyed table against a reference dictionary."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import to_sorted_rows
from tests.rows import make_source_df, sale
from tillwise.functions.dates import MONTH
from tillwise.operators import upserts
from tillwise.operators.joins import BROADCAST_SETTING
from tillwise.plans import transactions
from tillwise.streaming.state import define_running_totals_table

MONTHS = [None, date(2025, 5, 1), date(2025, 6, 1)]
MEMBERS = [None, "", *map(str, range(30))]
TABLE = define_running_totals_table("points", ["gid", MONTH], points=F.sum)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 150, 10_000], ids=["no month fits", "some fit", "all fit"]
)
def test_reads_apply_pending_and_merged_changes_exactly_once(
    spark, store, configure, broadcast_bytes
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    rng = random.Random(0)
    expected = Counter()
    pending_month_counts = []

    def assert_table_matches(months: list[date | None]) -> None:
        expected_rows = [
            (*key, points) for key, points in expected.items() if key[1] in months
        ]
        assert Counter(to_sorted_rows(TABLE.read(store.snapshot(), months))) == Counter(
            expected_rows
        )

    for sizes in [(100, 100, 0), (2, 6, 100), (1, 6, 4), (0, 3, 3)]:
        counts_by_month = {
            month: size for month, size in zip(MONTHS, sizes, strict=True) if size
        }
        changes = [
            (rng.choice(MEMBERS), month, rng.randint(-5, 5))
            for month in Counter(counts_by_month).elements()
        ]
        with store.update() as draft:
            TABLE.upsert(
                draft,
                spark.createDataFrame(
                    changes, f"gid string, {MONTH} date, points bigint"
                ),
                counts_by_month,
            )
        for gid, month, points in changes:
            expected[gid, month] += points
        assert_table_matches(MONTHS)
        pending_month_counts.append(len(TABLE.pending(store.snapshot())))
    assert pending_month_counts == [0, 2, 2, 3]
    assert_table_matches([None])

    with store.update() as draft:
        TABLE.compact(draft)
    assert_table_matches(MONTHS)
    assert TABLE.pending(store.snapshot()) == {}
    assert len(store.snapshot().folders(TABLE.name)) == len(MONTHS)


def test_large_upsert_merges_and_repartitions_in_one_shuffle(
    spark, store, monkeypatch, write_plans, shuffles
):
    monkeypatch.setattr(upserts, "ROWS_PER_FILE", 20)
    rng, expected = random.Random(0), {}
    for sizes in [(60, 60, 60), (60, 2, 60)]:
        counts_by_month = dict(zip(MONTHS, sizes, strict=True))
        batch = []
        for month in Counter(counts_by_month).elements():
            transaction_id = rng.choice(MEMBERS)
            version = (rng.randrange(3), rng.randrange(100))
            batch.append(
                sale(
                    on=month, number=transaction_id, load=version[0], amount=version[1]
                )
            )
            expected[transaction_id, month] = max(
                version, expected.get((transaction_id, month), version)
            )
        changes = make_source_df(spark, "ledger", batch).withColumn(
            transactions.PRECEDENCE, lit(0)
        )
        with store.update() as draft:
            transactions.upsert_transactions(draft, changes, counts_by_month)
    actual = transactions.read_transactions(store).select(
        "transaction_id", "transaction_date", "transaction_amount"
    )
    assert Counter(to_sorted_rows(actual)) == Counter(
        (*key, amount) for key, (_, amount) in expected.items()
    )
    assert transactions.get_pending_version_counts(store.snapshot()) == {MONTHS[1]: 2}
    assert [len(shuffles(df)) for df in write_plans[transactions.TRANSACTIONS]] == [
        1,
        1,
    ]
