import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillwise.llm.documents import read_table
from tillwise.llm.language import (
    identify_languages,
    run_language_id,
    train_language_model,
)
from tillwise.llm.word_scores import viterbi

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages, two of which use the Latin script.
SYLLABLES = {"aa": "ka lo mi ta nu", "bb": "sch wer zun gre pf", "cc": "да ро ви ст ну"}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(language, 200, i), language)
        for language in SYLLABLES
        for i in range(5)
    ]
    rows += [(None, None, "dd"), (1, "123", "ee"), (2, "unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5), max_size=4),
    st.integers(0, 5),
)
def test_viterbi_matches_brute_force_optimum(sequences, penalty):
    def score_path(sequence, labels):
        num_switches = sum(prev != curr for prev, curr in pairwise(labels))
        return (
            sum(item[label] for item, label in zip(sequence, labels, strict=True))
            - penalty * num_switches
        )

    scores = np.array(
        [item for sequence in sequences for item in sequence], np.float32
    ).reshape(-1, 3)
    predicted_labels = iter(
        viterbi(
            scores, np.array([len(sequence) for sequence in sequences], int), penalty
        )
    )
    for sequence in sequences:
        best_score = max(
            score_path(sequence, labels)
            for labels in product(range(3), repeat=len(sequence))
        )
        assert (
            score_path(sequence, [next(predicted_labels) for _ in sequence])
            == best_score
        )


@pytest.mark.parametrize("spread", [0, 0.01, 1, 30])
@pytest.mark.parametrize("block_items", [1, 7, 64])
def test_viterbi_is_independent_of_block_size_even_with_slow_path_convergence(
    spread, block_items
):
    lengths = np.array([0, 300, 1, 64, 0, 65, 0])
    scores = (
        np.random.default_rng(0)
        .normal(0, spread, (lengths.sum(), 3))
        .astype(np.float32)
    )
    scores[::100, 0] = -np.inf
    assert (
        viterbi(scores, lengths, 4, block_items).tolist()
        == viterbi(scores, lengths, 4, lengths.max()).tolist()
    )


@pytest.mark.parametrize("penalty", [-1, np.inf, np.nan])
def test_rejects_invalid_penalty(spark, model, penalty):
    with pytest.raises(ValueError, match="penalty"):
        identify_languages(table(spark, []), model, penalty)


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    parts = [
        ("aa", generate_text("aa", 30) + " pf " + generate_text("aa", 9)),
        ("cc", "да"),
        ("bb", generate_text("bb", 10).upper()),
    ]
    text = "😀 " + ", ".join(part for _, part in parts) + "."
    prediction = identify_languages(table(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "aa"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, parts[0][1])) / sum(map(str.isalpha, text))
    )


def test_handles_edge_case_rows(spark, model):
    mostly_bb_text = generate_text("aa", 2000) + " " + generate_text("bb", 30_000)
    rows = [
        (None, "kalomi"),
        (1, None),
        (2, ""),
        (3, "12 !? ́"),
        (4, "да"),
        (4, "да"),
        (5, mostly_bb_text),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(table(spark, [*rows, (6, "да ka"), (7, "漢字")])),
        model,
    )
    *known_script_rows, unknown_script_row = to_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "score")
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row[1] for row in known_script_rows] == [
        "aa",
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
        "aa",
    ]
    assert [row[2] for row in known_script_rows[:6]] == [
        1,
        0,
        0,
        0,
        1,
        1,
    ] and known_script_rows[-1][2] == 0.5
    assert unknown_script_row[1] in model.languages


def test_handles_empty_input(spark):
    untrained_model = train_language_model(table(spark, [], DOCUMENT_SCHEMA))
    assert identify_languages(table(spark, []), untrained_model).collect() == []
    assert to_sorted_rows(
        identify_languages(table(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0, [])]


def test_holdout_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = (
        run_language_id(spark, sample_dir)
        .join(read_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
