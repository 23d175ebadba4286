"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tests.compare import to_sorted_rows
from tillwise.models.similarity import recommend_merchants
from tillwise.operators import baskets, graphs, ranks
from tillwise.operators.joins import join_group_columns, join_lookup
from tillwise.operators.neighbours import find_nearest_neighbours
from tillwise.reports.merchants import compute_merchant_overlap

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize("rank", [ranks.rank_values, ranks.rank_whole_numbers])
@few_examples
@given(
    st.lists(st.integers(-3, 3) | st.integers(-(2**62), 2**62), min_size=1, max_size=60)
)
@example([10**9 + step for step in range(30)] + [0, 0, -1])
def test_ranks_and_quantiles_are_exact(spark, rank, values):
    df = spark.createDataFrame(
        [(None, value) for value in values] + [("b", 5)], "g string, v bigint"
    )
    ranked_df = rank(ranks.build_histogram(df, ["g"], "v"), ["g"])
    expected = {
        (None, v, values.count(v), sum(other < v for other in values), len(values))
        for v in values
    }
    assert set(to_sorted_rows(ranked_df)) == expected | {("b", 5, 1, 0, 1)}
    fractions = {"tenth": Fraction(1, 10), "median": ranks.MEDIAN, "all": Fraction(1)}
    quantiles = [
        sorted(values)[math.ceil(fraction * len(values)) - 1]
        for fraction in fractions.values()
    ]
    assert to_sorted_rows(ranks.compute_quantiles(ranked_df, ["g"], fractions)) == [
        (None, *quantiles),
        ("b", 5, 5, 5),
    ]


def make_skewed_df(spark):
    return spark.range(30_000, numPartitions=16).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 WHEN 3 THEN 7 ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS found")
    assert to_sorted_rows(join_lookup(df, lookup_df, ["key"], how)) == to_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = join_lookup(make_skewed_df(spark), spark.range(10).toDF("key"), ["key"])
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 30_000 / 3


def test_co_occurrence_counts_baskets_larger_than_part_size(spark):
    rng = random.Random(0)
    names = [f"m{index:03}" for index in range(baskets.PART_SIZE * 2 + 3)]
    input_baskets = [
        sorted(rng.sample(names, rng.randint(1, 6))) for _ in range(150)
    ] * 2 + [names]
    pairs_df = baskets.count_co_occurrences(
        spark.createDataFrame(
            [(basket,) for basket in input_baskets], "merchants array<string>"
        )
    )
    assert to_sorted_rows(pairs_df) == [
        (a, b, sum(a in basket and b in basket for basket in input_baskets))
        for a, b in combinations(names, 2)
    ]


def test_overlap_and_recommendations_scale_to_many_sparse_merchants(spark):
    purchases_df = spark.range(40_000).selectExpr(
        "string(id div 2) AS gid",
        "string((id + 1) div 2 % 20000) AS merchant_name",
        "DATE '2025-01-10' AS transaction_date",
    )
    overlap_df = (
        compute_merchant_overlap(purchases_df)
        .groupBy("members_a", "members_b", "shared_members")
        .count()
    )
    assert overlap_df.collect() == [(2, 2, 1, 20_000)]
    assert recommend_merchants(purchases_df, date(2025, 3, 31)).count() == 3 * 20_000


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    components = [
        [f"chain{index:04}" for index in range(600)],
        ["", "pair"],
        ["hub", *map(str, range(500))],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        ("", "pair"),
        ("pair", ""),
        ("loop", "loop"),
    ]
    edges += [(spoke, "hub") for spoke in components[2]]
    labels = dict(
        graphs.connected_components(
            spark.createDataFrame(edges, ["source", "target"])
        ).collect()
    )
    assert sorted(labels) == sorted(
        node for component in components for node in component
    )
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_dense_power_iteration(spark, iterations):
    nodes = ["", "+", "sink", "source", "alone"]
    edges = [("", "+", 3), ("+", "", 1), ("+", "sink", 2), ("source", "", 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(5, 1 / 5)
    for _ in range(iterations):
        expected = 0.15 / 5 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result_df = graphs.page_rank(
        spark.createDataFrame([(node,) for node in nodes], ["node"]),
        spark.createDataFrame(edges, ["source", "target", "weight"]),
        iterations,
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-12
    )


def make_profiles_df(spark, vectors: list[dict]):
    rows = [
        (str(index), *entry)
        for index, vector in enumerate(vectors)
        for entry in vector.items()
    ]
    return spark.createDataFrame(rows, "id string, feature bigint, weight double")


@pytest.mark.parametrize("size", [0, 1, 3])
def test_neighbours_include_all_other_profiles_when_fewer_than_k(spark, size):
    neighbours_df = find_nearest_neighbours(
        make_profiles_df(spark, [{index: 1.0} for index in range(size)]), 5
    )
    expected = [
        (str(a), str(b), 0.0) for a in range(size) for b in range(size) if a != b
    ]
    assert (
        to_sorted_rows(neighbours_df.select("id", "neighbour", "similarity"))
        == expected
    )


def test_proportional_profiles_are_neighbours_when_spanning_multiple_blocks(spark):
    vectors = [{1: 2.0 * scale, 2: 1.0 * scale} for scale in range(1, 501)] + [{3: 1.0}]
    neighbours = find_nearest_neighbours(
        make_profiles_df(spark, vectors), 5, block_size=32
    ).collect()
    assert Counter(row.id for row in neighbours) == dict.fromkeys(
        map(str, range(501)), 5
    )
    assert len(
        {(row.id, row.neighbour) for row in neighbours if row.id != row.neighbour}
    ) == len(neighbours)
    assert all(
        row.similarity == pytest.approx(float(row.id != "500")) for row in neighbours
    )


def test_neighbours_do_not_depend_on_partitioning(spark, configure):
    rng = random.Random(4)
    profiles_df = make_profiles_df(
        spark,
        [
            {feature: rng.random() for feature in rng.sample(range(9), 3)}
            for _ in range(700)
        ],
    )
    results = []
    for num_partitions in (2, 7):
        configure(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        results.append(
            to_sorted_rows(
                find_nearest_neighbours(
                    profiles_df.repartition(num_partitions), 5, block_size=32
                )
            )
        )
    assert results[0] == results[1]


def test_running_totals_match_window_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id", "if(id % 5 = 0, id % 3, -1) AS team")
    result_df = ranks.add_running_totals(
        df, ["team"], [desc("id")], place=lit(1), earlier=col("id")
    )
    window = "OVER (PARTITION BY team ORDER BY id DESC)"
    assert to_sorted_rows(result_df) == to_sorted_rows(
        df.selectExpr("*", f"count(*) {window} - 1", f"sum(id) {window} - id")
    )


def test_join_group_columns_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 40}
    )
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS team")
    joined_df = join_group_columns(
        df, df.groupBy("team").agg(count("*").alias("members")), "team"
    )
    expected_df = df.selectExpr("id", "count(*) OVER (PARTITION BY team)")
    assert to_sorted_rows(joined_df.select("id", "members")) == to_sorted_rows(
        expected_df
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4000
    )
