"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a contiguous range of
fingerprints and stores their common bits, so one comparison can prune the whole range (Tang et al., EDBT 2015).
Levels above the fixed-size blocks are DataFrames traversed with joins; levels within a block are task-local arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bitwise_not,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from tillwise.llm.arrays import enable_heap_reuse
from tillwise.operators.ranks import add_running_totals
from tillwise.sources.scratch import materialize

BLOCK_SIZE = 8192

_TABLE_FAN_OUT = 16
_ARRAY_FAN_OUT = 4
_PROBES_PER_BATCH = 1 << 14


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting ``fingerprint`` values within Hamming distance ``max_distance``.

    Only a spanning forest is emitted for each pair of blocks, so a cluster of similar fingerprints
    does not produce an edge for every pair.
    """
    ranked_df = add_running_totals(
        with_gray_rank(fingerprints.select("fingerprint").distinct()),
        [],
        ["rank"],
        place=lit(1),
    )
    blocks = materialize(
        ranked_df.groupBy(expr(f"place div {block_size}").alias("node")).agg(
            sort_array(collect_list(struct("rank", "fingerprint")))[
                "fingerprint"
            ].alias("members"),
            bit_and("fingerprint").alias("ones"),
            bit_and(bitwise_not("fingerprint")).alias("zeros"),
        )
    )
    return (
        _find_candidate_block_pairs(blocks.drop("members"), max_distance)
        .join(blocks.selectExpr("node AS a", "members AS probes").hint("merge"), "a")
        .join(blocks.selectExpr("node AS b", "members").hint("merge"), "b")
        .mapInArrow(
            partial(_link_blocks, max_distance=max_distance),
            "source bigint, target bigint",
        )
    )


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add each ``fingerprint``'s ``rank`` in reflected Gray code order, starting at the minimum signed 64-bit value."""
    df = df.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})"))
    return df.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs (``a``, ``b``), with a <= b, not pruned by their own or their ancestors' common bits."""
    parent_id = expr(f"node div {_TABLE_FAN_OUT}")
    levels, num_nodes = [blocks], blocks.count()
    while num_nodes > 1:
        common_bits = (
            bit_and(col_name).alias(col_name) for col_name in ("ones", "zeros")
        )
        levels.append(levels[-1].groupBy(parent_id.alias("node")).agg(*common_bits))
        num_nodes = -(-num_nodes // _TABLE_FAN_OUT)

    pairs = levels.pop().selectExpr("node AS a", "node AS b")
    for level in reversed(levels):
        children = level.select(parent_id, "node", "ones", "zeros")
        for side in "ab":
            pairs = pairs.join(
                children.toDF(side, f"{side}_child", f"{side}_ones", f"{side}_zeros"),
                side,
            )
        is_candidate = (
            expr("bit_count(a_ones & b_zeros | a_zeros & b_ones)") <= max_distance
        )
        pairs = pairs.filter(expr("a_child <= b_child") & is_candidate).selectExpr(
            "a_child AS a", "b_child AS b"
        )
    return pairs


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    enable_heap_reuse()
    for batch in batches:
        for block_pair in zip(batch["probes"], batch["members"], strict=True):
            probes, members = (
                block.values.to_numpy().view(np.uint64) for block in block_pair
            )
            edges = np.array(
                list(
                    _build_spanning_forest(
                        _search_block_tree(probes, members, max_distance)
                    )
                ),
                np.uint64,
            ).view(np.int64)
            if len(edges):
                yield pa.record_batch({"source": edges[:, 0], "target": edges[:, 1]})


def _build_block_tree(members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a block's tree as (masks, bit patterns) per level, root first, with one row per parent.

    A node's mask selects the bits common to its members but not to its parent's, so the masks along a
    root-to-leaf path cover each bit exactly once. The tree is padded by repeating the last member.
    """
    num_leaves = 1
    while num_leaves < len(members):
        num_leaves *= _ARRAY_FAN_OUT
    ones = np.pad(members, (0, num_leaves - len(members)), mode="edge")
    zeros, levels = ~ones, []
    while len(ones) > 1:
        child_ones = ones.reshape(-1, _ARRAY_FAN_OUT)
        child_zeros = zeros.reshape(-1, _ARRAY_FAN_OUT)
        ones = np.bitwise_and.reduce(child_ones, axis=1)
        zeros = np.bitwise_and.reduce(child_zeros, axis=1)
        levels.append(
            ((child_ones | child_zeros) & ~(ones | zeros)[:, None], child_ones)
        )
    return [((ones | zeros)[:, None], ones[:, None]), *reversed(levels)]


def _search_block_tree(
    probes: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield matching (probe, member) pairs, pruning nodes whose cumulative distance exceeds ``max_distance``."""
    levels = _build_block_tree(members)
    stack = [
        (0, probes, np.zeros(len(probes), np.intp), np.zeros(len(probes), np.uint8))
    ]
    while stack:
        depth, probes, parents, distances = stack.pop()
        masks, patterns = (bits.take(parents, axis=0) for bits in levels[depth])
        distances = (
            distances[:, None] + np.bitwise_count((probes[:, None] ^ patterns) & masks)
        ).ravel()
        candidates = np.flatnonzero(distances <= max_distance)
        probe_idx, child_idx = np.divmod(candidates, masks.shape[1])
        probes = probes[probe_idx]
        nodes = parents[probe_idx] * _ARRAY_FAN_OUT + child_idx
        distances = distances[candidates]
        if depth + 1 == len(levels):
            in_bounds = nodes < len(members)
            yield from zip(
                probes[in_bounds].tolist(),
                members[nodes[in_bounds]].tolist(),
                strict=True,
            )
            continue
        for start in range(0, len(candidates), _PROBES_PER_BATCH):
            chunk = slice(start, start + _PROBES_PER_BATCH)
            stack.append((depth + 1, probes[chunk], nodes[chunk], distances[chunk]))


def _build_spanning_forest(
    edges: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield the edges whose endpoints are not already connected, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for source, target in edges:
        if (source_root := find_root(source)) != (target_root := find_root(target)):
            parents[source_root] = target_root
            yield source, target
