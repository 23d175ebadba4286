"""End-to-end tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tillwise.llm.bpe import Tokenizer

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def corpus_folder(spark, tmp_path):
    def write_corpus(rows, labels):
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(spark, labels, "doc_id bigint, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus_folder):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 150), "ab"[doc_id % 2]) for doc_id in range(100)
    ]
    low_quality_rows = [
        (doc_id, generate_prose(doc_id, 150).replace(" ", "$$$ "), "a")
        for doc_id in range(100, 140)
    ]
    low_quality_rows += [
        (doc_id, [None, ""][doc_id % 2], None) for doc_id in range(140, 150)
    ]
    long_text = generate_prose("long", 8000)
    exact_duplicates = [
        (200, clean_rows[0][1].capitalize(), "a"),
        clean_rows[1],
        (None, clean_rows[2][1], "a"),
    ]
    near_duplicates = [(300, long_text, None), (301, long_text + " more", None)]
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in low_quality_rows
    ]
    data_dir = corpus_folder(
        clean_rows + low_quality_rows + exact_duplicates + near_duplicates, labels
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert raw - filtered == Counter(row[0] for row in low_quality_rows)
    assert filtered - exact_deduped == Counter([0, 1, None])
    assert exact_deduped - near_deduped == Counter([301])
    assert set(mixed) < set(near_deduped) and encoded == mixed
    word_counts = Counter()
    for row in stage_dfs[-2].collect():
        word_counts[row.source] += len(row.text.split())
    assert (word_counts["a"], word_counts["b"]) == pytest.approx(
        (23_000 * 5 / 8, 23_000 * 2 / 8), abs=150
    )
    text_by_id = {row.doc_id: row.text for row in stage_dfs[-2].collect()}
    assert all(
        row.decoded.decode() == text_by_id[row.doc_id]
        for row in Tokenizer.load().decode(stage_dfs[-1]).collect()
    )


def test_handles_empty_corpus(spark, corpus_folder):
    encoded_df = corpus_pipeline.run(spark, corpus_folder([], []))
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert encoded_df.collect() == []
