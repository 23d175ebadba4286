"""Column expressions for record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

KEY_HASH = "_key_hash"


def prepend_key_hash(key: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to ``key`` to speed up windows and sort-based aggregations without changing the groups.

    Spark sorts fastest when the eight-byte prefix of the first sort column is selective. The member id is
    not, especially for the house card, so a hash of the full key is placed first as ``KEY_HASH``.
    """
    return [xxhash64(*key).alias(KEY_HASH), *key]
