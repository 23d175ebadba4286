import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import to_sorted_rows
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tillwise.llm import quality
from tillwise.llm.attention import GatedAttention
from tillwise.llm.documents import read_table
from tillwise.llm.passages import encode_passages
from tillwise.llm.quality import QualityClassifier, run_quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed, words_before, words_after):
    """Generate synthetic prose containing one span of uppercase words with exclamation marks."""
    return " ".join(
        [
            generate_prose((seed, 1), words_before),
            generate_prose(seed, 120).upper().replace(" ", "!! "),
            generate_prose((seed, 2), words_after),
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        (
            generate_prose(i, 100 + i * 3)
            if i % 2
            else generate_low_quality_text(i, i * 7 % 400, i * 11 % 300)
        )
        for i in range(200)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (200, None), (None, "no id")]
    labels = [*((i, i % 2) for i in range(201)), (1, 1), (3, None), (None, 0), (999, 1)]
    return QualityClassifier.train(
        with_conflicting_columns(table(spark, rows)),
        table(spark, labels, LABEL_SCHEMA),
        steps=400,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = GatedAttention.untrained(rng.normal(size=5))
    model.weights["head"] += rng.normal(size=len(model.weights["head"]))
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(weights, delta):
        weights += delta
        scores, _ = model.predict(instances, bag_sizes)
        weights -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        central_diff = (
            compute_perturbed_loss(model.weights[name], delta)
            - compute_perturbed_loss(model.weights[name], -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, rel=1e-4), name


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "go go go",
        "go go go",
        " ",
        "x",
        generate_prose(1, 400),
        "é" * 700,
        "",
        "a b a b a b",
    ]
    features, passage_counts = encode_passages(pa.array(texts))
    assert passage_counts.tolist() == [
        max(1, -(-len(text.encode()) // 512)) for text in texts
    ]
    assert (
        features
        == np.concatenate([encode_passages(pa.array([text]))[0] for text in texts])
    ).all()


def test_attention_detects_low_quality_passage_at_end_of_long_text(spark, classifier):
    clean_row, low_quality_row = sorted(
        classifier.score(
            table(
                spark,
                [
                    (1, generate_prose("x", 2000)),
                    (2, generate_low_quality_text("y", 2000, 0)),
                ],
            )
        ).collect()
    )
    assert clean_row.score > 0.9 > 0.3 > low_quality_row.score
    assert (
        sum(low_quality_row.attention) == pytest.approx(1)
        and sum(low_quality_row.attention[-2:]) > 0.5
    )


def test_scores_and_filters_edge_case_rows(spark, classifier):
    clean_text = generate_prose("good", 300)
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, generate_low_quality_text(4, 9, 9)),
        (5, generate_prose("long", 200_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    scores = to_sorted_rows(classifier.score(docs_df).select("doc_id", "score"))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for _, score in scores) and scores[1][
        1
    ] == pytest.approx(scores[2][1])
    filtered_df = classifier.keep_good(docs_df.filter("text != ''"))
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_rows(filtered_df)] == [None, 3, 3, 5]


def test_training_sample_respects_row_and_size_limits_without_truncating_text(spark):
    docs_df = table(spark, [(i, "x" * (5000 if i % 2 else 100)) for i in range(100)])
    labels_df = table(spark, [(i, 1) for i in range(200)], LABEL_SCHEMA)
    assert len(quality._collect_training_sample(docs_df, labels_df, 30, 10**6, 0)) == 30
    assert (
        quality._collect_training_sample(docs_df, labels_df, 100, 1050, 0)[
            "text"
        ].to_pylist()
        == ["x" * 100] * 10
    )


def test_handles_empty_input(spark):
    untrained_classifier = QualityClassifier.train(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert untrained_classifier.score(table(spark, [])).collect() == []
    assert untrained_classifier.score(table(spark, [(1, "text")])).first().score == 0.5


def test_holdout_recall_per_class_on_sample_corpus(spark, sample_dir):
    predictions = (
        run_quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
