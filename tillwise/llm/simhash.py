"""Near-duplicate detection with SimHash: links documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, lpad
from xxhash import xxh64_intdigest

from tillwise.llm.columns import null_to_empty, row_key
from tillwise.llm.documents import (
    select_rows_by_key,
    read_table,
    with_connected_components,
)
from tillwise.llm.gray_index import find_near_duplicate_links
from tillwise.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint as a bitwise majority vote over the XXH64 hashes of the word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle occurrence counts, and
    ties resolve to 0. A text with too few words forms one shingle; a null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py().lower().split(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprint(null_to_empty(text).cast("binary"))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        slices = (
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(width)
        )
        hashes = [
            xxh64_intdigest(shingle, _HASH_SEED)
            for shingle in map(b" ".join, zip(*slices, strict=False))
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Identical fingerprints are indexed once, so exact duplicates add no indexing cost and share a component.
    Null and blank texts are linked like any others. A component with only null ids has a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum id per group from :func:`find_simhash_groups`, preserving all columns.

    A group with only null ids keeps one row per fingerprint.
    """
    representatives = _assign_components(documents, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    return select_rows_by_key(
        documents,
        row_key(),
        representatives.groupBy("fingerprint").agg(F.min("key").alias("key")),
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = materialize(documents.select(row_key().alias("key"), "doc_id", fingerprint))
    return with_connected_components(
        rows,
        "fingerprint",
        find_near_duplicate_links(rows, max_distance),
        "component_id",
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    groups = find_simhash_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
