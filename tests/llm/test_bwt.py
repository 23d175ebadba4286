"""Tests for the Burrows-Wheeler transform (BWT) and shard merging against a naive suffix sort."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import bwt
from tillwise.llm.arrays import lengths_to_offsets

STRINGS = st.one_of(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes),
    st.builds(
        lambda pattern, repeats: pattern * repeats,
        st.binary(max_size=3),
        st.integers(0, 20),
    ),
)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def compute_bwt(strings):
    return bwt.transform(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets([len(string) for string in strings]),
    )


def sorted_suffixes(strings):
    return sorted(
        (string[start:], i, start)
        for i, string in enumerate(strings)
        for start in range(len(string) + 1)
    )


def test_bwt_matches_known_example():
    assert (
        bytes(
            symbol - 1 if symbol else ord("$")
            for symbol in compute_bwt([b"banana"]).tolist()
        )
        == b"annb$aa"
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(STRINGS, min_size=1, max_size=6))
def test_bwt_matches_naive_suffix_sort(strings):
    expected = [
        strings[i][start - 1] + 1 if start else 0
        for _, i, start in sorted_suffixes(strings)
    ]
    assert compute_bwt(strings).tolist() == expected


@settings(deadline=None, database=None, derandomize=True)
@given(
    SHARDS,
    st.sampled_from(
        [list(range(1, 65)), bwt.doubling_depths(200), [1, 2, 4, 6, 11, 22, 40, 64]]
    ),
)
def test_merge_returns_global_suffix_order_and_lcp_array(shards, depths):
    merged_order, lcp = bwt.ShardedBwt.of(
        [compute_bwt(shard) for shard in shards]
    ).interleave(depths)
    suffixes_by_row = [
        suffix for shard in shards for suffix, _, _ in sorted_suffixes(shard)
    ]
    suffixes = [suffixes_by_row[row] for row in merged_order]
    assert suffixes == sorted(suffixes_by_row)
    exact_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert lcp.tolist() == [
        max(depth for depth in (0, *depths) if depth <= length) for length in exact_lcp
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(SHARDS)
def test_inverse_bwt_recovers_original_texts(shards):
    strings = [string for shard in shards for string in shard]
    index = bwt.ShardedBwt.of([compute_bwt(shard) for shard in shards])
    symbols = index.in_text_order(
        index.first, np.array([len(string) for string in strings])
    )
    assert symbols.tolist() == [
        symbol for string in strings for symbol in (*(byte + 1 for byte in string), 0)
    ]
