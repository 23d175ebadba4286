"""Approximate nearest neighbour search by cosine similarity, for sparse profiles with positive weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillwise.operators.ranks import add_running_totals
from tillwise.sources.scratch import checkpointed

NUM_ORDERINGS = 3
BLOCK_SIZE = 1024

_SIGNATURE_LENGTH = 12


def find_nearest_neighbours(
    feature_weights: DataFrame,
    k: int,
    num_orderings: int = NUM_ORDERINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each profile as ``id, rank, neighbour, similarity``.

    ``feature_weights`` has one ``weight`` per ``id`` and ``feature`` (bigint); the feature set must be bounded.
    Profiles are sorted by weighted MinHash signature, which places similar profiles close together, and
    compared within blocks of consecutive rows. Multiple independent orderings compensate for pairs split by
    block boundaries. The fixed block size keeps the cost linear and avoids skew from identical profiles.
    Boundaries depend only on the sort order, so results are the same on any cluster. Similarities are exact;
    more orderings or larger blocks improve recall.
    """
    signatures = array(
        *(_minhash_signature(ordering) for ordering in range(1, num_orderings + 1))
    )
    # Repartition by id first to avoid shuffling each profile's many partial MinHash aggregates.
    profiles = (
        feature_weights.repartition("id")
        .groupBy("id")
        .agg(
            collect_list(struct("feature", "weight")).alias("entries"),
            signatures.alias("signatures"),
        )
    )
    exploded_profiles = checkpointed(
        profiles.selectExpr(
            "id",
            "entries.feature AS features",
            "entries.weight AS weights",
            "posexplode(signatures) AS (ordering, signature)",
        )
    )
    # Assign the remaining rows to the last full block to avoid an undersized block.
    last_block = max(0, exploded_profiles.count() // num_orderings // block_size - 1)
    candidates = (
        add_running_totals(
            exploded_profiles, ["ordering"], ["signature", "id"], place=lit(1)
        )
        .selectExpr(
            "ordering",
            f"least(place div {block_size}, {last_block}) AS block",
            "id",
            "features",
            "weights",
        )
        .groupBy("ordering", "block")
        .applyInPandas(
            _make_block_search(k), "id string, neighbour string, similarity double"
        )
    )
    sorted_candidates = sort_array(
        collect_list(struct("similarity", "neighbour")), asc=False
    )
    candidates_by_id = candidates.groupBy("id").agg(sorted_candidates.alias("found"))
    ranked = candidates_by_id.select(
        "*", posexplode(F.slice(array_distinct("found.neighbour"), 1, k))
    )
    return ranked.select(
        "id",
        (col("pos") + 1).alias("rank"),
        col("col").alias("neighbour"),
        expr("found[array_position(found.neighbour, col) - 1].similarity").alias(
            "similarity"
        ),
    )


def _minhash_signature(seed: int) -> Column:
    """Build a weighted MinHash signature, sampling features with probability proportional to squared weight.

    Each sample is an exponential race over feature hashes, so similar profiles tend to select the same features.
    """

    def sample_feature(position: int) -> Column:
        uniform = f"(shiftrightunsigned(xxhash64({seed}, {position}, feature), 12) + 0.5D) / pow(2, 52)"
        return expr(f"max_by(hash(feature), weight * weight / -ln({uniform}))")

    return array(*map(sample_feature, range(1, _SIGNATURE_LENGTH + 1)))


def _make_block_search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the top ``k`` search for one block as a closure, so executors do not need this package installed."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids = block["id"].to_numpy()
        row_indices = np.arange(len(block))
        features, col_indices = np.unique(
            np.concatenate(block["features"].to_list()), return_inverse=True
        )
        vectors = np.zeros((len(block), len(features)))
        vectors[row_indices.repeat(block["features"].map(len)), col_indices] = (
            np.concatenate(block["weights"].to_list())
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        similarities = vectors @ vectors.T
        similarities[row_indices, row_indices] = -np.inf
        matches = []
        for _ in range(min(k, len(block) - 1)):
            nearest = similarities.argmax(axis=1)
            matches.append(
                (ids, ids[nearest], similarities[row_indices, nearest].clip(max=1))
            )
            similarities[row_indices, nearest] = -np.inf
        return pd.DataFrame(
            dict(
                zip(
                    ("id", "neighbour", "similarity"),
                    map(np.concatenate, zip(*matches)),
                )
            )
        )

    return search_block
