"""Test that the signature set index connects near-duplicate clusters without generating all pairs."""

import random

import pytest

from tests.llm.corpus import brute_force_components, table
from tillwise.llm.spot_index import index_sets, find_unlinked_candidate_pairs
from tillwise.llm.spotsigs import link_sets


def crowd(seed, num_sets, base_size, max_edits, pool_size):
    """Generate distinct near-duplicate sets by randomly removing and adding signatures in a base set."""
    rng = random.Random(seed)
    start = seed * 10**7
    sets = set()
    while len(sets) < num_sets:
        retained = rng.sample(
            range(start, start + base_size), base_size - rng.randint(0, max_edits)
        )
        added = rng.sample(
            range(start + base_size, start + base_size + pool_size),
            rng.randint(0, max_edits),
        )
        sets.add(frozenset(retained + added))
    return sorted(sets, key=sorted)


def make_signature_sets_df(spark, sets):
    rows = [
        (str(set_id), len(signatures), sorted(signatures))
        for set_id, signatures in enumerate(sets)
    ]
    return table(spark, rows, "id string, size int, signatures array<bigint>")


@pytest.mark.parametrize(("threshold", "crowd_size"), [(0.8, 4), (0.7, 32)])
def test_connected_components_match_brute_force(
    spark, no_broadcasts, threshold, crowd_size
):
    rng = random.Random(0)
    random_sets = sorted(
        {frozenset(rng.sample(range(22), 11)) for _ in range(200)}, key=sorted
    )
    sets = [
        *crowd(1, 300, 18, 6, 40),
        *crowd(2, 200, 60, 22, 10**6),
        *crowd(3, 100, 9, 4, 15),
        *random_sets,
    ]
    link_rows = link_sets(
        make_signature_sets_df(spark, sets), threshold, crowd_size
    ).collect()
    links = {frozenset(map(int, link)) for link in link_rows}
    components = brute_force_components(
        {n: n for n in range(len(sets))}, lambda *pair: frozenset(pair) in links
    )
    assert components == brute_force_components(
        dict(enumerate(sets)), lambda a, b: len(a & b) / len(a | b) >= threshold
    )
    assert 100 < len(set(components.values())) < len(sets) - 100


def test_candidate_pairs_grow_linearly_with_cluster_size(spark):
    def count_candidate_pairs(num_sets):
        sets = crowd(1, num_sets, 18, 3, 10**6)
        postings_df, initial_pairs_df = index_sets(
            make_signature_sets_df(spark, sets), 0.8
        )
        sets_by_pair = {
            pair: [sets[int(set_id)] for set_id in pair]
            for pair in initial_pairs_df.collect()
        }
        links = [
            pair
            for pair, (a, b) in sets_by_pair.items()
            if len(a & b) / len(a | b) >= 0.8
        ]
        return (
            len(sets_by_pair)
            + find_unlinked_candidate_pairs(
                postings_df, table(spark, links, "source string, target string")
            ).count()
        )

    assert count_candidate_pairs(8000) < 16 * count_candidate_pairs(1000)
