"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_sum(numbers: Column) -> Column:
    """Return an array's inclusive prefix sums. Uses a doubling scan, as appending each sum would copy the array."""

    def add_shifted(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, index: x + coalesce(get(acc, index - offset), lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda power: F.pow(lit(2), power).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, compute_prefix_sums)


def row_key(*extra_cols: str) -> Column:
    """Build a non-null composite key that identifies a document even when ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id"), xxhash64(null_to_empty("text"), *extra_cols).alias("text_hash")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
