"""An inverted index over signature sets that generates enough candidate pairs to connect all similar sets.

Each set is represented by its symmetric difference from a centroid (``marks``). Its *excess* is the size of that
difference minus ``(1 - t) / (1 + t)`` times the set size. For any centroid, two sets have Jaccard similarity at
least ``t`` if and only if their excesses sum to at most twice the overlap of their differences.

The index starts with an empty centroid, so each difference is the set itself. Sets in oversized buckets are
then reindexed against their own centroid, from which near duplicates have small, mostly disjoint differences.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.graphs import connected_components
from tillwise.operators.joins import join_group_columns
from tillwise.sources.scratch import checkpointed, materialize

# A bucket is oversized if each of its sets could require more than this many comparisons.
LARGE_BUCKET_SIZE = 32

# Tolerance that prevents rounding errors from pruning a pair exactly at the threshold.
_EPSILON = 1e-9
_TILE_ROWS = 256


def length_partition(size: Column, threshold: float) -> Column:
    """Partition by set size so that sets with similarity >= ``threshold`` fall in the same or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def index_sets(
    sets: DataFrame, threshold: float, large_bucket_size: int = LARGE_BUCKET_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Index sets (``id``, ``size``, ``signatures``) and return the postings and initial candidate pairs.

    Similar sets either share a bucket or are connected by initial pairs that meet the threshold. Oversized buckets
    with the same leader form a cluster (``crowd``), which is split as long as that halves its comparisons.
    """
    postings = _build_signature_postings(sets, threshold)
    final_postings = []
    initial_pairs = []
    is_oversized = col("outsiders") > large_bucket_size
    for level in count():
        initial_pairs.append(postings.select("id", "leader"))
        final_postings.append(postings.filter(~is_oversized))
        oversized = postings.filter(is_oversized).withColumn("crowd", col("leader"))
        if oversized.isEmpty():
            break
        diffs = _compare_to_centroids(oversized, sets, threshold)
        initial_pairs.append(diffs.select("id", "hub.id"))
        unsplit, postings = _choose_cheaper_postings(
            oversized, _build_difference_postings(diffs, level)
        )
        final_postings.append(unsplit)
    return reduce(DataFrame.unionByName, final_postings), reduce(
        DataFrame.union, initial_pairs
    ).toDF("source", "target")


def _excess(diff_size: Column, threshold: float) -> Column:
    return (diff_size - col("size") * (1 - threshold) / (1 + threshold)).alias("excess")


def _build_signature_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings bucketed by signature and length partition, keeping only shared buckets.

    Uses prefix filtering: similar sets must share one of their rarest signatures, so only those are indexed, in
    the set's own partition and the next. ``rest`` counts the signatures from the indexed one onward.
    ``typicality`` is highest for the set with the most frequent signatures, i.e. the least edited near duplicate.
    """
    entries = sets.select("id", "size", explode("signatures").alias("signature"))
    counts = (
        entries.groupBy("signature")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("members"), "signature")
    avg_frequency = F.sum("members").over(Window.partitionBy("id")) / col("size")
    metrics = {"rest": row_number().over(frequency_window), "typicality": avg_frequency}
    ranked = join_group_columns(entries, counts, "signature").withColumns(metrics)
    partition = length_partition(col("size"), threshold)
    bucket = explode(
        array(xxhash64("signature", partition), xxhash64("signature", partition + 1))
    )
    prefix_entries = ranked.filter(
        col("rest") >= col("size") * threshold - _EPSILON
    ).withColumn("bucket", bucket)
    initial_cols = {
        "crowd": lit(""),
        "excess": _excess(col("size"), threshold),
        "is_outsider": lit(True),
    }
    return _filter_shared_buckets(prefix_entries.withColumns(initial_cols))


def _compare_to_centroids(
    oversized: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Compute each set's centroid difference (``marks``), ``excess`` and its cluster's minimum-excess set (``hub``).

    The centroid holds the signatures found in a majority of the cluster, so it is at most twice the mean set size.
    """
    memberships = checkpointed(oversized.select("crowd", "id").distinct())
    with_counts = join_group_columns(
        memberships,
        memberships.groupBy("crowd").agg(F.count("*").alias("members")),
        "crowd",
    )
    cluster_sets = materialize(with_counts.join(sets.hint("merge"), "id"))
    frequencies = (
        cluster_sets.withColumn("signature", explode("signatures"))
        .groupBy("crowd", "members", "signature")
        .count()
    )
    centroid = collect_list(when(expr("2 * count > members"), col("signature"))).alias(
        "centre"
    )
    with_centroids = join_group_columns(
        cluster_sets.drop("members"),
        frequencies.groupBy("crowd", "members").agg(centroid),
        "crowd",
    )
    symmetric_diff = concat(
        array_except("signatures", "centre"), array_except("centre", "signatures")
    )
    diffs = with_centroids.withColumn("marks", symmetric_diff).select(
        "crowd", "id", "marks", _excess(F.size("marks"), threshold)
    )
    diffs = materialize(diffs)
    hubs = diffs.groupBy("crowd").agg(
        F.count("*").alias("members"), F.min(struct("excess", "id")).alias("hub")
    )
    return materialize(join_group_columns(diffs, hubs, "crowd").drop("members"))


def _build_difference_postings(diffs: DataFrame, level: int) -> DataFrame:
    """Build postings for the rarest signatures in each set's difference from its cluster centroid.

    Similar sets with disjoint differences are both similar to the hub, so they need no bucket. Neither do two
    sets whose excess alone proves them similar to the hub; all other sets are flagged ``is_outsider``.
    """
    is_outsider = (expr("excess + hub.excess") > -_EPSILON).alias("is_outsider")
    bucket = xxhash64(lit(level), "crowd", "mark").alias("bucket")
    entries = diffs.withColumn("mark", explode("marks")).select(
        "crowd", "id", "excess", is_outsider, bucket
    )
    counts = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("excess").alias("least_excess")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("crowd", "id").orderBy(desc("members"), "bucket")
    )
    ranked = join_group_columns(
        entries, counts.filter("members > 1"), "bucket"
    ).withColumn("rest", frequency_rank)
    prefix_entries = ranked.filter(expr("excess + least_excess - 2 * rest") <= _EPSILON)
    return _filter_shared_buckets(
        prefix_entries.withColumn("typicality", -col("excess"))
    )


def _filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep shared buckets with an ``is_outsider`` posting, adding counts and the most typical set as ``leader``."""
    postings = checkpointed(
        postings.select(
            "bucket", "crowd", "id", "excess", "rest", "typicality", "is_outsider"
        )
    )
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("members"),
        count_if("is_outsider").alias("outsiders"),
        F.max(struct("typicality", "id"))["id"].alias("leader"),
    )
    shared_buckets = buckets.filter("members > 1 AND outsiders > 0")
    return materialize(
        join_group_columns(
            postings.drop("typicality", "is_outsider"), shared_buckets, "bucket"
        )
    )


def _choose_cheaper_postings(
    coarse: DataFrame, refined: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep a cluster's ``refined`` postings if they at least halve the comparisons, otherwise its ``coarse`` ones."""
    combined = coarse.selectExpr(
        "crowd", "struct(*) AS posting", "false AS is_finer", "outsiders AS saved"
    )
    combined = combined.union(
        refined.selectExpr("crowd", "struct(*)", "true", "-2 * outsiders")
    )
    clusters = combined.groupBy("crowd").agg(
        F.count("*").alias("members"), (F.sum("saved") >= 0).alias("is_split")
    )
    selected = materialize(
        join_group_columns(combined, clusters, "crowd").filter("is_finer = is_split")
    )
    return selected.filter("NOT is_finer").select("posting.*"), selected.filter(
        "is_finer"
    ).select("posting.*")


def find_unlinked_candidate_pairs(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Return same-bucket pairs that ``links`` do not yet connect and that could still meet the threshold."""
    components = connected_components(links).toDF("id", "label")
    labelled = postings.select("bucket", "members", "id", "excess", "rest").join(
        components, "id", "left"
    )
    labelled = checkpointed(labelled.withColumn("label", coalesce("label", "id")))
    component_sizes = labelled.groupBy("bucket", "members", "label").count()
    largest = component_sizes.groupBy("bucket", "members").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    outside_largest = join_group_columns(
        labelled.drop("members"), largest, "bucket"
    ).filter("label != largest")

    num_tiles = ceil(col("members") / _TILE_ROWS)
    left = outside_largest.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    ).alias("one")
    right = labelled.withColumn("tile", pmod(xxhash64("id"), num_tiles)).alias("other")
    could_match = (
        expr("one.excess + other.excess - 2 * least(one.rest, other.rest)") <= _EPSILON
    )
    pairs = left.join(right, ["bucket", "tile"]).filter(
        expr("one.label != other.label") & could_match
    )
    return pairs.selectExpr(
        "least(one.id, other.id) AS source", "greatest(one.id, other.id) AS target"
    )
