"""Build per-member merchant baskets and count merchant co-occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, size, sort_array

from tillwise.labels import OTHER

# Baskets are split into chunks of this many merchants to distribute pair generation for large baskets across tasks.
PART_SIZE = 64


def filter_named_merchants(transactions: DataFrame) -> DataFrame:
    """Exclude the catch-all merchant, which represents thousands of unrelated shops."""
    return transactions.filter(col("merchant_name") != OTHER)


def build_baskets(transactions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect sorted distinct ``merchants`` per member and group. Array size is bounded by the number of merchants."""
    merchants = sort_array(collect_set("merchant_name"))
    return transactions.groupBy("gid", *group_cols).agg(merchants.alias("merchants"))


def count_co_occurrences(
    member_baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the baskets ``shared`` by each co-occurring merchant pair, where ``merchant_a < merchant_b``.

    Identical baskets are pre-aggregated, and pair counts are combined map-side. The cost scales with the
    number of observed pairs rather than the number of merchants.
    """
    basket_counts = (
        member_baskets.filter(size("merchants") > 1)
        .groupBy(*group_cols, "merchants")
        .count()
    )
    chunk_pairs = (
        basket_counts.selectExpr(
            "*", f"explode(sequence(1, size(merchants), {PART_SIZE})) AS a"
        )
        .selectExpr("*", f"explode(sequence(a, size(merchants), {PART_SIZE})) AS b")
        .select(
            *group_cols,
            "count",
            *(F.slice("merchants", col(side), PART_SIZE).alias(side) for side in "ab"),
        )
        .repartition("a", "b")
    )
    return (
        chunk_pairs.withColumn("merchant_a", explode("a"))
        .withColumn("merchant_b", explode("b"))
        .filter("merchant_a < merchant_b")
        .groupBy(*group_cols, "merchant_a", "merchant_b")
        .agg(F.sum("count").alias("shared"))
    )
