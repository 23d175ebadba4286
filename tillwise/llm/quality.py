"""A document quality classifier that learns passage-level attention weights from document-level labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tillwise.llm.arrays import byte_lengths, lengths_to_offsets, chunk_by_size
from tillwise.llm.attention import GatedAttention
from tillwise.llm.columns import in_fold, null_to_empty
from tillwise.llm.documents import read_table
from tillwise.llm.passages import PASSAGE_BYTES, NUM_FEATURES, encode_passages
from tillwise.sources.scratch import checkpointed

THRESHOLD = 0.3

_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text from 0 to 1 based solely on its passages. Null and empty texts count as one empty passage."""

    model: GatedAttention

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6000,
        max_bytes: int = 32 << 20,
        steps: int = 1500,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train a classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

        Training uses a seeded sample of whole labelled documents, capped at ``max_documents`` documents and
        ``max_bytes`` of text. Null labels and null ids are ignored, and conflicting labels are averaged.
        If there are no labelled documents, every score is 0.5.
        """
        sample = _collect_training_sample(
            documents, labels, max_documents, max_bytes, seed
        )
        if not len(sample):
            return cls(GatedAttention.untrained(np.zeros(NUM_FEATURES)))
        texts, bags = sample["text"].combine_chunks(), []
        for chunk in chunk_by_size(
            byte_lengths(texts) + PASSAGE_BYTES, _BYTES_PER_BATCH
        ):
            features, counts = encode_passages(texts[chunk])
            bags += np.split(features, lengths_to_offsets(counts)[1:-1])
        return cls(GatedAttention.fit(bags, sample["label"].to_numpy(), steps, seed))

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``score`` and its per-passage ``attention`` weights."""
        model = self.model

        @arrow_udf("score double, attention array<float>")
        def assess(texts: pa.Array) -> pa.Array:
            results = []
            for chunk in chunk_by_size(
                byte_lengths(texts) + PASSAGE_BYTES, _BYTES_PER_BATCH
            ):
                features, counts = encode_passages(texts[chunk])
                scores, attention = model.predict(features, counts)
                weights = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts).astype(np.int32),
                    attention.astype(np.float32),
                )
                results.append(
                    pa.StructArray.from_arrays(
                        [scores, weights], ["score", "attention"]
                    )
                )
            return pa.concat_arrays(results)

        return assess(null_to_empty(text))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``attention`` for every input row.

        Duplicate rows and rows with a null id are scored like any other, and texts are never truncated.
        Other columns are ignored, and empty input returns no rows.
        """
        return documents.select("doc_id", self.assess("text").alias("result")).select(
            "doc_id", "result.*"
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self.assess("text")["score"] >= threshold)


def _collect_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect ``text`` and ``label`` for a seeded sample of labelled documents, within the count and byte limits."""
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    avg_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = (
        avg_labels.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = checkpointed(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    sizes = sample.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    within_budget = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy(*sort_keys))
    ).filter(col("total") <= max_bytes)
    return (
        sample.join(broadcast(within_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return in_fold(0, 5)


def train_on_labels(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on the labels in ``data_dir``, excluding the holdout set."""
    return QualityClassifier.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    documents = read_table(spark, data_dir)
    scores = train_on_labels(spark, documents, data_dir).score(documents)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
