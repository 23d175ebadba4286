"""Test that approximate and sampled reports match exact results within their stated error bounds."""

import math
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import run_duckdb_query, to_sorted_rows
from tests.rows import make_source_df, money, sale
from tillwise.reports import segments, sketches, sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_member_reach_is_within_error_bounds(spark, data_dir):
    exact = run_duckdb_query(data_dir, sql.EXACT_MEMBER_REACH_SQL)
    for actual, expected in zip(
        to_sorted_rows(sketches.run_approx_member_reach(spark, data_dir)),
        to_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert is_close(actual[4], expected[4], expected[4])


def test_value_quantiles_are_within_rank_error_bounds(spark, data_dir):
    spends_by_group = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_duckdb_query(data_dir, sql.SORTED_SPENDS_SQL))
    }
    actual = to_sorted_rows(sketches.run_approx_value_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group, percentile)
        for group in spends_by_group
        for percentile in sketches.PERCENT_LEVELS
    ]
    for month, category, percentile, member_count, value in actual:
        sorted_spends = spends_by_group[month, category]
        rank = -(-member_count * percentile // 100)
        tolerance = math.ceil(member_count / 1000)
        assert member_count == len(sorted_spends)
        assert value in sorted_spends[max(0, rank - 1 - tolerance) : rank + tolerance]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in to_sorted_rows(
            run_duckdb_query(data_dir, sql.MEMBER_ROWS_PER_LOAD_SQL)
        )
    }
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(sketches.run_approx_heavy_members(spark, data_dir))
    }
    assert {
        key
        for key, (load_size, row_count) in exact.items()
        if row_count >= 0.01 * load_size
    } <= set(actual)
    for key, (load_size, estimate) in actual.items():
        assert load_size == exact[key][0]
        assert exact[key][1] >= 0.005 * load_size >= abs(estimate - exact[key][1])


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "'pos' AS source_feed",
        "timestamp_seconds(0) AS _ingest_dt",
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 210 = 1 THEN 'light' ELSE string(id) END AS gid",
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(df).collect()
    assert heavy_hitter.gid == "heavy"
    assert abs(heavy_hitter.row_estimate - 4000) <= 400


def test_audience_overlap_is_within_error_bounds(spark, data_dir):
    audiences = {
        name: set(gids)
        for name, gids in to_sorted_rows(run_duckdb_query(data_dir, sql.AUDIENCES_SQL))
    }
    actual = to_sorted_rows(sketches.run_approx_merchant_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, overlap_estimate in actual:
        union_size = len(audiences[a] | audiences[b])
        assert is_close(union_estimate, union_size, union_size) and is_close(
            overlap_estimate, len(audiences[a] & audiences[b]), union_size
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    id_ranges = {"a": (0, 300_000), "b": (200_000, 400_000), "c": (500_000, 500_010)}
    a_df, b_df, c_df = (
        spark.range(*bounds).selectExpr(
            f"'{name}' AS merchant_name", "string(id) AS gid"
        )
        for name, bounds in id_ranges.items()
    )
    actual = to_sorted_rows(
        sketches.estimate_audience_overlap(a_df.union(b_df).union(c_df))
    )
    expected = [(400_000, 100_000), (300_010, 0), (200_010, 0)]
    for (*_, union_estimate, overlap_estimate), (union_size, overlap_size) in zip(
        actual, expected, strict=True
    ):
        assert is_close(union_estimate, union_size, union_size) and is_close(
            overlap_estimate, overlap_size, union_size
        )


def test_control_group_samples_ten_percent_of_each_segment(spark, data_dir):
    actual = to_sorted_rows(segments.run_member_control_sample(spark, data_dir))
    expected_segments = run_duckdb_query(data_dir, sql.SEGMENTED_MEMBERS_SQL).select(
        ["gid", "segment"]
    )
    assert [row[:2] for row in actual] == to_sorted_rows(expected_segments)
    segment_sizes = Counter(row[1] for row in actual)
    control_sizes = Counter(row[1] for row in actual if row[2])
    assert control_sizes == {
        segment: math.ceil(size / 10) for segment, size in segment_sizes.items()
    }


def test_control_group_depends_on_seed_not_partitioning(spark):
    members_df = spark.range(2000).selectExpr(
        "string(id) AS gid", "string(id % 3) AS segment"
    )
    baseline = to_sorted_rows(segments.assign_control_group(members_df, seed=1))
    assert (
        to_sorted_rows(segments.assign_control_group(members_df.repartition(5), seed=1))
        == baseline
    )
    overlap = sum(
        a[2] and b[2]
        for a, b in zip(
            baseline, to_sorted_rows(segments.assign_control_group(members_df, seed=2))
        )
    )
    assert 5 <= overlap <= 40


def test_spend_quantiles_preserve_decimal_precision(spark):
    spends = {
        "large": money("1234567890123456.78"),
        "middle": money("9999999999999.99"),
        "small": money("0.07"),
    }
    ledger_df = make_source_df(
        spark,
        "ledger",
        [sale(amount=amount, category=name) for name, amount in spends.items()],
    )
    quantiles_df = sketches.estimate_spend_quantiles(ledger_df).select(
        "merchant_category", "spend_value"
    )
    assert to_sorted_rows(quantiles_df) == sorted(
        list(spends.items()) * len(sketches.PERCENT_LEVELS)
    )
