"""Detect member IDs formatted inconsistently by POS terminals or invoice services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower, translate, trim, when

from tillwise.functions.numbers import leader
from tillwise.operators import quality
from tillwise.operators.feeds import read_sales
from tillwise.operators.joins import join_lookup
from tillwise.sources.readers import Sources
from tillwise.sources.scratch import checkpointed

# Unicode full-width forms are at a fixed code point offset from the printable ASCII characters.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def normalize_member_id(gid: Column | str) -> Column:
    """Trim surrounding spaces, convert full-width characters to ASCII and lowercase the ID."""
    return lower(translate(trim(gid), _FULL_WIDTH, _ASCII))


def find_id_variants(df: DataFrame) -> DataFrame:
    """Return each ``gid`` that differs only in case, width or padding from ``main_gid``, its most frequent valid form.

    ``effect`` is 'dropped' if the variant fails ID validation, so its sales are excluded, and 'split' if
    it passes, so the marts count the same member twice.
    """
    variants = checkpointed(
        df.groupBy("gid")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "plain": normalize_member_id("gid"),
                "is_valid": quality.outcomes()["valid_gid"],
            }
        )
    )
    canonical_ids = (
        variants.groupBy("plain")
        .agg(
            count("*").alias("spellings"),
            leader("gid", "row_count", col("is_valid")).alias("main_gid"),
        )
        .filter("spellings > 1")
    )
    effect = when(col("is_valid"), "split").otherwise("dropped")
    return (
        join_lookup(variants, canonical_ids, ["plain"], "inner")
        .filter("gid != main_gid")
        .select("gid", "main_gid", effect.alias("effect"), "row_count")
    )


def run_member_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map member ID variants in the feeds and the ledger to their canonical ID."""
    sources = Sources.under(data_dir)
    return find_id_variants(
        read_sales(spark, sources)
        .select("gid")
        .union(sources.ledger.read(spark).select("gid"))
    )
