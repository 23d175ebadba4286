"""Test that large tables are shuffled as compressed blocks without altering their rows."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.rows import money, stamp
from tillwise.operators import layout, packing, upserts
from tillwise.operators.versions import make_range_deduplicator, greatest_per_key
from tillwise.plans import scheduled
from tillwise.plans.transactions import TRANSACTIONS, read_ledger


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_packed_shuffle_preserves_rows_and_colocates_equal_keys(
    spark, configure, monkeypatch, count
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 200,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    monkeypatch.setattr(packing, "PORTION_BYTES", 15_000)
    # The invalid UTF-8 is synthetic test data.
    df = spark.range(0, count, 1, 2).selectExpr(
        "elt(int(id % 6) + 1, NULL, '', '集團', '𠀀', string(X'FF00'), string(id % 500)) AS name",
        "if(id % 5 = 0, NULL, date_add(DATE '1500-01-01', int(id % 7))) AS day",
        "if(id % 9 = 0, NULL, CAST(9999999999999999.99 - id AS DECIMAL(18, 2))) AS amount",
        "timestamp_micros(1762059600000001 + id * 7000000) AS stamp",
        "1 AS constant",
    )
    partitioned_df = packing.range_partition_packed(
        df, ["constant", "name", "day"], count, 4
    )
    lossless_exprs = [
        "hex(name) AS name",
        "unix_date(day) AS day",
        "amount",
        "unix_micros(stamp)",
        "constant",
    ]
    assert Counter(
        to_sorted_rows(partitioned_df.selectExpr(*lossless_exprs))
    ) == Counter(to_sorted_rows(df.selectExpr(*lossless_exprs)))
    keys_df = partitioned_df.selectExpr(
        "spark_partition_id() AS part",
        "(nvl(hex(name), '') || nvl2(name, '.', ''), day) AS key",
    )
    keys_df = keys_df.selectExpr(
        "part", "(key.col1, nvl(unix_date(key.day), -999999)) AS key"
    )
    partition_stats = sorted(
        keys_df.groupBy("part").agg(F.min("key"), F.max("key"), F.count("*")).collect()
    )
    assert all(
        previous[2] < current[1] for previous, current in pairwise(partition_stats)
    )
    assert all(size <= 1000 for *_, size in partition_stats)


def test_range_deduplication_matches_window_deduplication(spark):
    rng = random.Random(0)
    texts = [None, "", "a", "a ", "A", "Ａ", "𠀀"]
    choices = [
        texts,
        [None, *range(40)],
        [None, stamp(0), stamp(1)],
        [None, *map(money, (-1, 2, 10))],
        texts,
    ]
    versions = [tuple(map(rng.choice, choices)) for _ in range(2000)]
    df = spark.createDataFrame(
        versions,
        "gid string, no int, stamp timestamp, amount decimal(18, 2), place string",
    )
    key_cols = df.columns[:2]
    order_cols = df.columns[2:]
    deduplicated_df = packing.range_partition_packed(
        df, key_cols, len(versions), 5, make_range_deduplicator(key_cols, order_cols)
    )
    assert Counter(to_sorted_rows(deduplicated_df)) == Counter(
        to_sorted_rows(greatest_per_key(df, key_cols, order_cols))
    )


def test_large_ledger_uses_packed_shuffle_for_initial_load_and_merge(
    spark, tmp_path, awkward_dir, monkeypatch, write_plans, shuffles
):
    def refresh_and_collect(output_dir: str) -> list[Counter]:
        facts_df = scheduled.run_refresh_marts_incrementally(
            spark, awkward_dir, output_dir
        )
        return [
            Counter(to_sorted_rows(df))
            for df in (facts_df, read_ledger(spark, output_dir))
        ]

    expected = refresh_and_collect(str(tmp_path / "plain"))
    write_plans.clear()
    monkeypatch.setattr(layout, "FEW_ROWS", 0)
    monkeypatch.setattr(upserts, "ROWS_PER_FILE", 100)
    assert refresh_and_collect(str(tmp_path / "packed")) == expected
    assert [shuffles(df) for df in write_plans[TRANSACTIONS]] == [
        [{packing.RANGE_ID, "block"}]
    ] * 2
