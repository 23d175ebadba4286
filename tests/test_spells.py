"""Test that member activity spells are computed in partitions of bounded size."""

import re
from datetime import date

import pytest

from tests.compare import to_sorted_rows
from tests.rows import append_source_files, member, sale
from tillwise.streaming import spells


@pytest.mark.parametrize("members", [4, 8])
def test_partition_count_scales_with_rows_and_stored_spells(
    spark, store, tmp_path, monkeypatch, write_plans, capsys, members
):
    monkeypatch.setattr(spells, "ROWS_PER_TASK", 1, raising=False)
    for day in ("2025-01-05", "2025-01-20"):
        for _ in range(2):
            sources = append_source_files(
                tmp_path, ledger=[sale(member(index), day) for index in range(members)]
            )
        spells_df = spells.member_spells(sources.ledger.stream(spark), store)
    assert (
        to_sorted_rows(spells_df.drop("gid"))
        == [(date(2025, 1, 5), date(2025, 1, 20), 4, 400)] * members
    )
    write_plans[spells.SPELLS][-1].explain()
    partition_counts = re.findall(
        r"hashpartitioning\(gid#.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert list(map(int, partition_counts)) == [
        max(parallelism, 3 * members),
        max(parallelism, 2 * members),
    ]
