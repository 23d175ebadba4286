"""Test repeated substring removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tillwise.llm.documents import REPEATS_PER_CHUNK, read_table
from tillwise.llm.repeats import RepeatSearch, run_suffix_dedup


def brute_force_remove_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduplicated


def found(search, documents_df):
    rows = search.remove(documents_df).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_prose("passage", 30)
    long_text = generate_prose("long", 9000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "a" * 24),
        (6, "b" * 25),
        (7, "xyz" * 8 + "xy"),
        (8, "uvw" * 9),
        (9, "q" * 20_000),
        (10, f"é{passage}ñ"),
        (11, f"©{passage}ò\0"),
        (12, long_text),
        (13, "before " + long_text[8000:17_000] + " after"),
        (14, "0123456789AB"),
        (15, "CDEFGHIJKLMN"),
        (16, "0123456789ABCDEFGHIJKLMN"),
        (17, generate_prose("twice", 20)),
        (17, generate_prose("twice", 20)),
        (17, generate_prose("same id", 20)),
        (None, passage + generate_prose("no id", 20)),
        (None, generate_prose("no id either", 20)),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    assert found(RepeatSearch(window=24), documents_df) == Counter(
        brute_force_remove_repeats(rows, 24)
    )


def test_splitting_skewed_groups_misses_no_repeats(spark, no_broadcasts):
    rng = random.Random(5)
    passage = generate_prose("common", 12)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 50)))

    rows = [
        (i, generate_noise() + passage[rng.randint(0, 40) :] + generate_noise())
        for i in range(150)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    assert found(
        RepeatSearch(window=36, group_bytes=180), table(spark, rows)
    ) == Counter(brute_force_remove_repeats(rows, 36))


def test_empty_input_returns_no_rows(spark):
    assert not found(RepeatSearch(), table(spark, []))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(rows, 200)
    ]
    assert sorted(map(tuple, run_suffix_dedup(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_removes_all_text_from_duplicates_spanning_multiple_chunks(spark):
    num_copies = 2 * REPEATS_PER_CHUNK + 1
    rows = [
        *[(1, "one and the same")] * num_copies,
        (2, "not the same"),
        (3, "unlike any other"),
    ]
    actual = (
        RepeatSearch(window=8)
        .remove(table(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert sorted(actual) == [
        *[(1, b"")] * num_copies,
        (2, b"not"),
        (3, b"unlike any other"),
    ]
