"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return rows of ``docs`` with every input column
preserved, regardless of its name. Empty input produces empty output, null text is treated as an empty string, and
text is never truncated. Duplicate rows count as additional copies of their text, non-null ids take precedence over
null ids, and a null source is treated as a separate source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillwise.llm.bpe import Tokenizer
from tillwise.llm.documents import read_table
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.mixing import SourceMix, assign_cyclic_weights
from tillwise.llm.quality import train_on_labels
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. All rows are kept if there are no training labels."""
    return train_on_labels(spark, docs, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match cyclic source weights of 5, 2, 1. Documents with no words are dropped."""
    return SourceMix().apply(docs, assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 digest of the decoded text."""
    encoded_df = Tokenizer.load().encode(docs, with_decoded=True)
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
