"""Test that optimized pattern matching returns the same results as Java regular expressions."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, when

from tillwise.functions.text import has_pattern
from tillwise.operators.rules import has_invalid_pattern

LITERAL_TOKENS = ["a", "b", "𠮷", " "]
REGEX_TOKENS = [
    *"^$.?*+|()",
    "{0}",
    "{0,2}",
    "[a|]",
    "(?:",
    "(?i)",
    "(?x)",
    "(?m)",
    "(?!a)",
    r"\|",
    r"\Q",
    r"\E",
]
EDGE_CASE_PATTERNS = [
    "ab?",
    "ab*",
    "ab{0}",
    "a𠮷?",
    r"ab\Q\E?",
    "a(?i)|b",
    "a(?x) ?|b",
    "a(?m)|^b",
    "^?a",
    "b[|^a]",
    "a|",
]


def generate_random_patterns(seed: int) -> list[str]:
    rng = random.Random(seed)
    tokens = LITERAL_TOKENS * 5 + ["|", "|^"] + REGEX_TOKENS
    return [
        rng.choice(["a", "^a", "𠮷"])
        + "".join(rng.choices(tokens, k=rng.randint(0, 5)))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    "candidates",
    [EDGE_CASE_PATTERNS, generate_random_patterns(0)],
    ids=["tricky", "random"],
)
def test_has_pattern_equals_rlike(spark, candidates):
    candidates_df = spark.createDataFrame(pa.table({"place_pattern": candidates}))
    patterns = [
        row.place_pattern
        for row in candidates_df.filter(~has_invalid_pattern()).collect()
    ]
    assert len(patterns) > len(candidates) / 2

    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product("abB𠮷 |\n", repeat=length)
        ),
    ]
    text = col("text")
    mismatches = [
        when(~has_pattern(text, pattern).eqNullSafe(text.rlike(pattern)), pattern)
        for pattern in patterns
    ]
    result_df = spark.createDataFrame(pa.table({"text": texts})).select(
        text, coalesce(*mismatches).alias("pattern")
    )
    assert [row for row in result_df.collect() if row.pattern is not None] == []
