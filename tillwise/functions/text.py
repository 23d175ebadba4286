"""Text expressions."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Matches a pattern's literal prefix, excluding the last character if a quantifier makes it optional.
_LITERAL_PREFIX = re.compile(r"(?P<anchor>\^?)(?P<plain>[\w ]+)(?![?*{])")

# Inline flags and quoting change the meaning of the surrounding characters.
_UNSAFE_SYNTAX = re.compile(r"\(\?[^:]|\\Q")


def has_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` contains a match for a Java regex. Equivalent to ``rlike``, but several times faster.

    ``rlike`` decodes the text again for every pattern. If each alternative starts with a literal prefix,
    a byte-level prefilter rejects nearly all rows before the regex is evaluated.
    """
    alternatives = pattern.split("|")
    prefixes = [_LITERAL_PREFIX.match(alternative) for alternative in alternatives]
    if not all(prefixes) or _UNSAFE_SYNTAX.search(pattern):
        return text.rlike(pattern)

    prefix_checks = [
        (
            text.startswith(prefix["plain"])
            if prefix["anchor"]
            else text.contains(prefix["plain"])
        )
        for prefix in prefixes
    ]
    has_prefix = reduce(or_, prefix_checks)
    is_literal = [prefix.group() for prefix in prefixes] == alternatives
    return has_prefix if is_literal else has_prefix & text.rlike(pattern)


def normalize_text(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization, lowercase and remove whitespace. Uses a UDF as Spark has no built-in NFKC."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return (
            texts.str.normalize("NFKC").str.lower().str.replace(r"\s+", "", regex=True)
        )

    return normalize(text)
