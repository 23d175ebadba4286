"""Language identification for whole documents and for spans within multilingual ones.

A word's script determines its candidate languages, which are scored on the word's character n-grams.
Viterbi decoding with a language-switch penalty then converts the per-word scores into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwise.llm.arrays import (
    byte_lengths,
    changes,
    lengths_to_offsets,
    chunk_by_size,
    enable_heap_reuse,
)
from tillwise.llm.columns import in_fold
from tillwise.llm.documents import read_table
from tillwise.llm.word_scores import GRAM_BITS, OTHER_SCRIPT, Words, viterbi

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Counter layout per language: one per n-gram hash bucket, followed by one per script.
_NUM_GRAM_BUCKETS = 1 << GRAM_BITS
_NUM_COUNTERS = _NUM_GRAM_BUCKETS + OTHER_SCRIPT + 1
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.05
_BYTES_PER_BATCH = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, their n-gram log frequencies (``log_shares``) and a per-script mask of ``candidates``."""

    languages: Sequence[str]
    log_shares: np.ndarray
    candidates: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model, of fixed size per language, on the n-gram and script counts of each ``text`` with a ``lang``.

    A language is a candidate for any script that makes up at least 2% of its letters. If no language qualifies
    for a script, all are candidates. If the labelled data has no letters, the model always predicts ``und``.
    """
    labelled_df = documents.select("lang", "text").dropna()
    partial_counts = labelled_df.mapInArrow(
        _count_ngrams_and_scripts, "lang string, counter bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "counter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((max(1, len(languages)), _NUM_COUNTERS))
    language_idx = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_idx, totals["counter"].to_numpy()] = totals["count"].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_GRAM_BUCKETS])
    )
    # Smooth towards the mean of all languages so that unseen n-grams do not favour low-resource languages.
    smoothed_freqs = ngram_freqs + _SMOOTHING * (
        ngram_freqs.mean(axis=0) + _SMOOTHING / _NUM_GRAM_BUCKETS
    )
    uses_script = script_freqs.T >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        languages,
        np.log(smoothed_freqs, dtype=np.float32),
        uses_script | ~uses_script.any(axis=1, keepdims=True),
    )


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    enable_heap_reuse()
    counts = defaultdict(lambda: np.zeros(_NUM_COUNTERS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_by_size(byte_lengths(texts), _BYTES_PER_BATCH):
                words = Words.of(texts[chunk].to_pylist())
                for ngrams in words.grams:
                    counts[language] += np.bincount(ngrams, minlength=_NUM_COUNTERS)
                counts[language][_NUM_GRAM_BUCKETS:] += np.bincount(
                    words.script, words.length, OTHER_SCRIPT + 1
                ).astype(np.int64)
    for language, language_counts in counts.items():
        nonzero_idx = np.flatnonzero(language_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_idx)),
                "counter": nonzero_idx,
                "count": language_counts[nonzero_idx],
            }
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, using only its text and no shuffle.

    Each span has a ``lang`` and covers the code points in [``start``, ``end``). ``lang_pred`` is the language
    with the most letters, with ties broken alphabetically, and ``score`` is its fraction of all letters. Null
    texts and texts without letters get ``und``, a score of 0 and no spans. Duplicate rows and rows with a null
    id are labelled as usual, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= switch_penalty < np.inf:
        raise ValueError(
            "the penalty for switching languages must be finite and not negative"
        )
    is_classifiable = col("text").rlike(r"\p{L}") & lit(bool(model.languages))
    texts = documents.select(
        "doc_id", when(is_classifiable, col("text")).otherwise("").alias("text")
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        enable_heap_reuse()
        for batch in batches:
            # Batch texts of similar length together to minimise wasted Viterbi steps.
            lengths = byte_lengths(batch["text"])
            order = np.argsort(lengths)
            for chunk in chunk_by_size(lengths[order], _BYTES_PER_BATCH):
                yield _predict_batch(batch.take(order[chunk]), model, switch_penalty)

    spans_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    return texts.mapInArrow(
        predict_partition,
        f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double, spans {spans_type}",
    )


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> pa.RecordBatch:
    words = Words.of(batch["text"].to_pylist())
    languages = pa.array([*model.languages, UNDETERMINED])
    scores = words.scores(model.log_shares, model.candidates)
    labels = viterbi(
        scores, np.bincount(words.text, minlength=len(batch)), switch_penalty
    )

    text_language_idx = words.text * len(languages) + labels
    letter_counts = np.bincount(
        text_language_idx, words.length, len(batch) * len(languages)
    ).reshape(len(batch), -1)
    predictions = np.where(
        letter_counts.any(axis=1), letter_counts.argmax(axis=1), len(languages) - 1
    )

    is_span_start = changes(text_language_idx)
    first_word_idx = np.flatnonzero(is_span_start)
    last_word_idx = np.flatnonzero(np.roll(is_span_start, -1))
    span_fields = [
        words.start[first_word_idx],
        words.start[last_word_idx] + words.length[last_word_idx],
        languages.take(labels[first_word_idx]),
    ]
    offsets = lengths_to_offsets(
        np.bincount(words.text[first_word_idx], minlength=len(batch))
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(predictions),
            "score": letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            "spans": pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"]),
            ),
        }
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
