"""Test SimHash fingerprints and the Gray code index against a brute-force all-pairs reference."""

import random
import re

import pytest
import xxhash

from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    brute_force_components,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tillwise.llm.documents import read_table
from tillwise.llm.gray_index import find_near_duplicate_links, with_gray_rank
from tillwise.llm.simhash import (
    drop_near_duplicates,
    run_simhash_dedup,
    simhash,
    find_simhash_groups,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def within_hamming_distance(distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É É é x\x1cy\vz",
        "go " * 50,
        generate_prose(1, 70_000),
    ]
    result_df = table(spark, list(enumerate(texts))).select("doc_id", simhash("text"))
    assert to_sorted_rows(result_df) == [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_gray_rank_follows_gray_code_order(spark):
    ranks = [0, 1, 2, 3, 1000, 2**63 - 1, 2**63, 2**64 - 1]
    gray_codes_df = table(
        spark,
        [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks],
        "fingerprint bigint",
    )
    assert to_sorted_rows(with_gray_rank(gray_codes_df).select("rank")) == [
        (rank - 2**63,) for rank in ranks
    ]


@pytest.mark.parametrize(("distance", "block_size"), [(2, 2), (3, 37)])
def test_connected_components_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    while len(values) < 600:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints_df = table(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    links = set(
        to_sorted_rows(find_near_duplicate_links(fingerprints_df, distance, block_size))
    )
    assert all(within_hamming_distance(distance)(*link) for link in links)
    nodes = {to_signed_int64(value): to_signed_int64(value) for value in values}
    components = brute_force_components(
        nodes, lambda a, b: (a, b) in links or (b, a) in links
    )
    assert components == brute_force_components(
        nodes, within_hamming_distance(distance)
    )


def test_dense_cluster_is_linked_without_emitting_all_pairs(spark):
    assert (
        find_near_duplicate_links(spark.range(2048).toDF("fingerprint"), 2).count()
        == 2047
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    long_text = generate_prose("long", 5000)
    rows = [
        (4, None),
        (2, ""),
        (3, " "),
        (7, long_text),
        (5, long_text + " more"),
        (8, "twice"),
        (8, "twice"),
        (None, "twice"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, (None, "no id"), (None, "NO ID")])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[0] for row in to_sorted_rows(deduplicated_df)] == [None, 2, 5, 8]


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, sample_dir).collect()
    }
    components = brute_force_components(fingerprints, within_hamming_distance(2))
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert to_sorted_rows(run_simhash_dedup(spark, sample_dir)) == expected
