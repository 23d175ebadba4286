"""An exact edit-distance join for strings that differ by at most one code point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each string (``cut`` 0) and each of its single-code-point deletions."""
    variant = expr("concat(left(text, cut - 1), substring(text, cut + 1))")
    return (
        texts.withColumn("cut", explode(sequence(lit(0), char_length("text"))))
        .withColumn("variant", variant)
        .select(
            "id",
            "cut",
            xxhash64("variant").alias("high"),
            xxhash64(lit(1), "variant").alias("low"),
        )
    )


def match_within_one_edit(queries: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Return ``id, distance, known_id`` matches that include each query's smallest known id within 0 and 1 edits.

    Both inputs have a numeric ``id`` and a ``text``. Two strings are within one edit if and only if one equals
    the other or one of its deletion variants, or deleting the same position from both makes them equal. The
    equi-join therefore has no false positives or false negatives. Known strings are first reduced to the smallest
    id per variant and position, which avoids a many-to-many join between similar strings.
    """
    join_key = ["high", "low"]
    index = (
        _hash_deletion_variants(known_texts)
        .groupBy(*join_key, col("cut").alias("known_cut"))
        .agg(F.min("id").alias("known_id"))
    )
    matches = (
        _hash_deletion_variants(queries)
        .join(index, join_key)
        .filter("cut = known_cut OR cut = 0 OR known_cut = 0")
    )
    return matches.selectExpr("id", "int(cut + known_cut > 0) AS distance", "known_id")
