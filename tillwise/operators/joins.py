"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tillwise.sources.scratch import checkpointed

BROADCAST_SETTING = "spark.tillwise.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it may account for this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 4096
SALT = "_salt"

_FIELD_BYTES = 16
_HASH_ENTRY_BYTES = 32
_MIN_ROWS_PER_SALT = 64
# Maximum number of 64-bit words in the Bloom filter, equivalent to a 16 MiB broadcast table.
_FILTER_WORDS = 1 << 19


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's ``spark.tillwise.broadcastBytes`` threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def keys_fit_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Return whether ``num_keys`` key hashes fit within the broadcast threshold."""
    return fits_broadcast(spark, num_keys * _HASH_ENTRY_BYTES)


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of a DataFrame with scalar, string or array columns (of any element type)."""
    row_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            array_bytes = array_size(field.name) * _FIELD_BYTES + octet_length(
                to_json(field.name)
            )
            row_bytes += coalesce(array_bytes, lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys to distribute them across tasks, leaving other keys unsalted."""

    is_hot: Column
    salts: int

    @classmethod
    def of(cls, df: DataFrame, join_keys: Sequence[str]) -> Salting:
        """Detect hot keys in ``df``, including null, in one pass with a fixed-size frequent-items sketch."""
        hash_expr = f"xxhash64({', '.join(join_keys)})"
        hot_keys = (
            df.selectExpr(f"{hash_expr} AS key")
            .stat.freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = expr(
            f"{hash_expr} IN ({', '.join(f'{key}L' for key in hot_keys)})"
            if hot_keys
            else "false"
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(is_hot, min(MAX_SALTS, 4 * num_partitions))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column to the skewed side of the join.

        The salt is derived from the input partition ID. Unlike a row hash it separates duplicate rows,
        and unlike a random number it is deterministic across task retries.
        """
        return df.withColumn(
            SALT, when(self.is_hot, spark_partition_id() % self.salts).otherwise(0)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every possible salt of its key."""
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT, explode(sequence(lit(0), max_salt))).hint(
            "merge"
        )


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table, unique on ``key``, with its measured row ``count`` and ``size`` in bytes."""

    rows: DataFrame
    key: Sequence[str]
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> Lookup:
        """Checkpoint ``df``, collecting its row count and estimated size in the same pass."""
        stats = Observation()
        lookup = checkpointed(
            df.observe(
                stats,
                F.count("*").alias("count"),
                _estimate_total_bytes(df).alias("size"),
            )
        )
        return cls(lookup, key, **stats.get)

    def join_to(
        self, df: DataFrame, how: str = "left", keys: DataFrame | None = None
    ) -> DataFrame:
        """Apply an inner, left, semi or anti equi-join, broadcasting the lookup if it fits and salting otherwise.

        Hot keys are detected by scanning ``df``. Pass ``keys`` to scan a cheaper source of the same join keys.
        """
        if fits_broadcast(df.sparkSession, self.size):
            return df.join(broadcast(self.rows), list(self.key), how)
        salting = Salting.of(df if keys is None else keys, self.key)
        return (
            salting.spread(df)
            .join(salting.replicate(self.rows), [*self.key, SALT], how)
            .drop(SALT)
        )

    def join_to_few(self, df: DataFrame, may_match: Column) -> DataFrame:
        """Apply a left join optimised for a low match rate. All matching rows must satisfy ``may_match``.

        If the lookup is too large to broadcast, a fixed-size Bloom filter is broadcast instead. Rows rejected
        by the filter or by ``may_match`` bypass the shuffle.
        """
        if fits_broadcast(df.sparkSession, self.size):
            return self.join_to(df)
        candidates, unmatched = self._sifted(df, may_match)
        return self.join_to(candidates, keys=df.filter(may_match)).unionByName(
            unmatched, allowMissingColumns=True
        )

    def few_matches(self, df: DataFrame) -> DataFrame:
        """Apply a selective semi join. As in :meth:`join_to_few`, almost all unmatched rows bypass the shuffle."""
        candidates = (
            df
            if fits_broadcast(df.sparkSession, self.size)
            else self._sifted(df, lit(True))[0]
        )
        return self.join_to(candidates, "left_semi")

    def _sifted(self, df: DataFrame, may_match: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that pass both ``may_match`` and a Bloom filter of the lookup keys, and the rest."""
        hash_expr = f"xxhash64({', '.join(self.key)})"
        word_index = expr(
            f"shiftrightunsigned({hash_expr}, 18) % {_FILTER_WORDS}"
        ).alias("_word")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = checkpointed(
            self.rows.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
        )
        probed = df.select("*", word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        is_candidate = may_match.eqNullSafe(True) & col("_bits").bitwiseAND(
            mask
        ).eqNullSafe(mask)
        candidates, unmatched = (
            probed.filter(cond).select(*df.columns)
            for cond in (is_candidate, ~is_candidate)
        )
        return candidates, unmatched


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table with :meth:`Lookup.join_to`."""
    return Lookup.of(lookup, join_keys).join_to(df, how)


def join_group_columns(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Inner join group-level columns onto ``df``, dropping rows with no matching group.

    ``groups`` has one row per key, and ``members`` holds that key's row count in ``df``. Keys with more rows
    than the per-task average are salted in proportion to their size. There cannot be more hot keys than tasks,
    which bounds the size of the only broadcast table.
    """
    groups = checkpointed(groups)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        (groups.agg(F.sum("members")).first()[0] or 0) // num_partitions,
    )
    num_salts = ceil(col("members") / rows_per_salt)
    hot_keys = groups.select(join_key, num_salts.alias("_salts")).filter("_salts > 1")
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), coalesce("_salts", lit(1)))
    salted = df.join(broadcast(hot_keys), join_key, "left").withColumn(SALT, salt)
    replicated = groups.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [join_key, SALT]).drop(SALT, "_salts")
