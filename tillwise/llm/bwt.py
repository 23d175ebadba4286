"""Build and merge per-shard Burrows-Wheeler transforms (BWTs) of string collections.

Each shard's suffixes are sorted once. Merging only computes how the shards' rows interleave, by refining
blocks of tied rows (Holt and McMillan, 2014). The pass that separates two adjacent rows gives the length
of their longest common prefix, or LCP (Egidi and Manzini, 2017).

Symbols are byte values plus one. Each string ends with the terminator 0, and terminators never compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwise.llm.arrays import changes, lengths_to_offsets

SYMBOL_DTYPE = np.dtype("<u2")

_SYMBOL_BITS = 9
_PREFIX_SYMBOLS = 7


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of concatenated strings: the symbol preceding each suffix, in sorted suffix order."""
    symbols = np.insert(data.astype(SYMBOL_DTYPE) + 1, offsets[1:], 0)
    return symbols[_build_suffix_array(symbols) - 1]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by a fixed-length prefix, then break ties by prefix doubling."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _PREFIX_SYMBOLS))
    prefix_keys = np.zeros(size, np.int64)
    active = np.ones(size, bool)
    for offset in range(_PREFIX_SYMBOLS):
        symbol = padded[offset : offset + size]
        active &= symbol > 0
        prefix_keys = prefix_keys << _SYMBOL_BITS | symbol * active
    suffix_array = np.argsort(prefix_keys, kind="stable")
    block_ids = np.empty(size, np.int64)
    tied = _split(
        block_ids,
        suffix_array,
        np.arange(size),
        changes(prefix_keys[suffix_array]) | ~active[suffix_array],
    )
    depth = _PREFIX_SYMBOLS
    positions = np.flatnonzero(tied)
    while len(positions):
        suffixes = suffix_array[positions]
        keys = block_ids[suffixes] * size + block_ids[suffixes + depth]
        order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[order]
        positions = positions[
            _split(block_ids, suffixes, positions, changes(keys[order]))
        ]
        depth *= 2
    return suffix_array


def _split(
    block_ids: np.ndarray,
    items: np.ndarray,
    positions: np.ndarray,
    is_block_start: np.ndarray,
) -> np.ndarray:
    """Set each sorted item's block id to its block's start position, in place, and return a mask of tied items."""
    block_ids[items] = np.maximum.accumulate(positions * is_block_start)
    return ~(is_block_start & np.append(is_block_start[1:], True))


def doubling_depths(depth: int) -> list[int]:
    """Return the shortest sequence from 1 to ``depth`` in which each value is at most twice the previous one."""
    return [1] if depth == 1 else [*doubling_depths((depth + 1) // 2), depth]


@dataclass(frozen=True)
class ShardedBwt:
    """Per-shard BWTs with rows numbered consecutively across shards.

    ``first`` holds the first symbol of each row's suffix. ``earlier`` (the LF mapping) and ``later`` (its inverse)
    point to the suffixes starting one symbol before and after. All three are derived from the BWTs alone.
    """

    first: np.ndarray
    later: np.ndarray
    earlier: np.ndarray

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray]) -> ShardedBwt:
        """Build the LF mapping: a symbol's k-th occurrence in a BWT maps to the k-th suffix starting with it."""
        starts = lengths_to_offsets([len(bwt) for bwt in transforms])
        links = [
            start + np.argsort(bwt, kind="stable")
            for start, bwt in zip(starts, transforms, strict=False)
        ]
        inverse_lf = np.concatenate(links)
        lf = np.empty_like(inverse_lf)
        lf[inverse_lf] = np.arange(len(inverse_lf))
        return cls(np.concatenate(transforms)[inverse_lf], inverse_lf, lf)

    def interleave(self, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged row order up to the final depth, and each row's LCP length with the previous row.

        ``depths`` must increase from 1, at most doubling at each step. Each pass refines only the tied blocks.
        Rows are already sorted within a shard, so a pass merges one sorted run per shard instead of re-sorting.
        LCP lengths are rounded down to a listed depth, so they are exact if every depth is listed.
        """
        size = len(self.first)
        merged = np.argsort(self.first, kind="stable")
        is_block_start = changes(self.first[merged]) | (self.first[merged] == 0)
        lcp = (~is_block_start).astype(np.int32)
        block_ids = np.empty(size, np.int64)
        is_tied = np.empty(size, bool)
        is_tied[merged] = tied = _split(
            block_ids, merged, np.arange(size), is_block_start
        )
        positions = np.flatnonzero(tied)
        jump_table = self.later
        for prev_depth, depth in pairwise(depths):
            successors = self._hop(jump_table, prev_depth, depth - prev_depth)
            rows = np.flatnonzero(is_tied)
            keys = block_ids[rows] * size + block_ids[successors[rows]]
            # For 64-bit keys, NumPy's stable sort merges existing ascending runs.
            order = np.argsort(keys, kind="stable")
            merged[positions] = rows = rows[order]
            is_block_start = changes(keys[order])
            lcp[positions[~is_block_start]] = depth
            is_tied[rows] = tied = _split(block_ids, rows, positions, is_block_start)
            positions = positions[tied]
            jump_table = jump_table[successors]
        return merged, lcp

    def _hop(self, jump_table: np.ndarray, depth: int, step: int) -> np.ndarray:
        """Return the row mapping that advances ``step`` symbols, given a ``jump_table`` that advances ``depth``."""
        if step == 1:
            return self.later
        for _ in range(depth - step):
            jump_table = self.earlier[jump_table]
        return jump_table

    def in_text_order(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Reorder per-row values by suffix start position, following the LF mapping from the end of each string."""
        longest_first = np.argsort(-lengths)
        rows = np.flatnonzero(self.first == 0)[longest_first]
        ends = lengths_to_offsets(lengths + 1)[1:][longest_first] - 1
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max() + 1), side="right"
        )
        reordered = np.empty_like(values)
        for offset, count in enumerate(active_counts.tolist()):
            rows = rows[:count]
            reordered[ends[:count] - offset] = values[rows]
            rows = self.earlier[rows]
        return reordered
