"""Test SpotSigs signatures against a pure-Python reference, and matching against an all-pairs comparison."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import array, lit, sort_array, xxhash64

from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    brute_force_components,
    generate_prose,
    uses_python_workers,
    table,
    with_conflicting_columns,
)
from tillwise.llm.spotsigs import (
    ANCHORS,
    STOP_WORDS,
    SpotSigs,
    match_documents,
    pruned_jaccard,
)


def reference_spot_signatures(text, length=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words, anchor_positions = [], []
    for word in words:
        if word in ANCHORS:
            anchor_positions.append((word, len(content_words)))
        elif word not in STOP_WORDS:
            content_words.append(word)
    anchor_positions = [
        (anchor, i) for anchor, i in anchor_positions if i < len(content_words)
    ]
    starts = (
        [*anchor_positions, ("", 0)]
        if anchor_positions
        else [("", i) for i in range(len(content_words))]
    )
    signatures = {
        (anchor, *content_words[i + distance - 1 : i + length * distance : distance])
        for anchor, i in starts
    }
    return signatures or ({text} if text else set())


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1


def test_extracts_expected_signatures_from_sentence(spark):
    chains = [
        ("", "red", "fox"),
        ("the", "red", "fox"),
        ("is", "hurry", "today"),
        ("a", "hurry", "today"),
    ]
    chains.append(("a", "pity"))
    expected = sort_array(array(*(xxhash64(*map(lit, chain)) for chain in chains)))
    actual = SpotSigs().signatures(
        lit("The red fox is in a hurry today; the RED fox, a pity the")
    )
    assert spark.range(1).select(actual == expected).first()[0]


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_signature_overlap_matches_reference(spark, length, distance):
    long_text = generate_prose("long", 50_000)
    texts = [
        None,
        "",
        "?!",
        "the of",
        "red fox runs far",
        "RED fox, runs",
        "Der Bär ist müde",
        long_text,
        long_text + " the end",
    ]
    signatures_df = table(spark, list(enumerate(texts))).select(
        "doc_id",
        SpotSigs(chain_length=length, spot_distance=distance).signatures("text"),
    )
    actual = [set(signatures) for _, signatures in to_sorted_rows(signatures_df)]
    expected = [reference_spot_signatures(text, length, distance) for text in texts]
    assert [len(a & b) for a, b in product(actual, actual)] == [
        len(a & b) for a, b in product(expected, expected)
    ]
    assert not uses_python_workers(signatures_df)


def test_pruning_keeps_all_pairs_at_or_above_threshold(spark):
    sets = [list(range(start, start + size)) for start in (0, 1) for size in range(26)]
    pairs_df = table(
        spark, list(product(sets, sets)), "one array<int>, other array<int>"
    )
    for left, right, actual in pairs_df.select(
        "*", pruned_jaccard(pairs_df.one, pairs_df.other, 0.8)
    ).collect():
        similarity = jaccard(set(left), set(right))
        assert actual == (similarity if similarity >= 0.8 else 0)


def test_document_clusters_match_brute_force(spark, no_broadcasts):
    rng = random.Random(2)
    shared_text = generate_prose("shared", 60)
    texts = [
        generate_prose(i, rng.randint(5, 90)) + " " + shared_text * (i % 2)
        for i in range(20)
    ]
    while len(texts) < 400:
        words = rng.choice(texts).split()
        offset = rng.randrange(len(words))
        words[offset : offset + rng.randint(0, 4)] = generate_prose(
            len(texts), rng.randint(1, 12)
        ).split()
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, None, "", "?!"]))
    signatures = {doc_id: reference_spot_signatures(text) for doc_id, text in rows}
    components = brute_force_components(signatures, lambda a, b: jaccard(a, b) >= 0.8)
    result_df = match_documents(
        with_conflicting_columns(table(spark, [*rows, rows[0], (None, texts[0])]))
    )
    assert to_sorted_rows(result_df.select("doc_id", "class_id")) == [
        (None, 0),
        (0, 0),
        *sorted(components.items()),
    ]
    assert 20 < len(set(components.values())) < 300


def test_empty_input_returns_no_rows(spark):
    assert match_documents(table(spark, [])).collect() == []
