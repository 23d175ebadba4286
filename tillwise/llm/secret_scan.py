"""Secret detection in text. High-recall regexes find candidates, and a random forest filters out false positives.

Everything is implemented with DataFrame expressions, including model training.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline_outer,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.columns import let, null_to_empty, row_key
from tillwise.llm.forest import RandomForest

# A candidate is a private key, a value after = or :, or a long run of token characters.
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_ASSIGNMENT_PATTERN = r"""[=:](?!//) {0,3}["']?"""
_ASSIGNED_VALUE_PATTERN = r"""[^\s"',;:=()\[\]]{6,}+(?:={1,2}+(?!\w))?+(?![=:]\S)"""
_TOKEN_PATTERN = (
    r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}(?:={1,2}+(?![\w\x22']))?"
)
CANDIDATE_PATTERN = f"{_PRIVATE_KEY_PATTERN}|{_ASSIGNMENT_PATTERN}(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN})|{_TOKEN_PATTERN}"

# Credential prefixes used by well-known issuers.
ISSUER_PREFIXES = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[sr]k_live_|eyJ|-----BEGIN)"
# Keywords that indicate a secret, keywords that indicate a non-sensitive identifier, and placeholder markers.
SECRET_WORDS = r"pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|authorization|bearer|credentials?"
IDENTIFIER_WORDS = r"sha\d*|md5|hash|checksum|digest|commit|revision|version|etag|id|order|file|path|name|time|date"
PLACEHOLDER_PATTERN = r"example|sample|dummy|fake|placeholder|changeme|redacted|your[_ -]|xxxx|\*\*\*\*|\$\{|<\w+>"
# Path patterns for tests and documentation, and for configuration files.
SAMPLE_PATHS = r"test|fixture|mock|example|sample|docs?/|readme"
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|tf)$"
)

_CONTEXT_CHARS = 40
_SHORTEST_WORD, _LONGEST_WORD = 3, 6
_SHARE_BINS = 16


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Extract each candidate ``value`` with its ``doc_id``, ``path`` and ``start`` (0-based, in code points).

    ``before`` and ``after`` hold the surrounding context. Null and empty texts have no candidates, a null path is
    treated as empty, and candidates from duplicate rows are deduplicated. Only the candidates are shuffled.
    """
    texts = documents.select(
        "doc_id", null_to_empty("text").alias("text"), null_to_empty(path).alias("path")
    )

    def add_context(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                index.alias("number"),
                match.alias("match"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split("text", CANDIDATE_PATTERN),
                lambda gaps: add_context(matches, gaps),
            ),
        )

    matches = let(
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), annotate_matches
    )
    candidates = texts.select(
        row_key("path").alias("key"), "path", matches.alias("matches")
    )
    candidates = (
        candidates.select("key", "path", inline_outer("matches"))
        .filter("number IS NOT NULL")
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("key").orderBy("number"))
    operator = regexp_extract("match", f"^{_ASSIGNMENT_PATTERN}", 0)
    value = substr("match", F.length(operator) + 1)
    return candidates.select(
        "key.doc_id",
        "path",
        (end - F.length(value)).alias("start"),
        value.alias("value"),
        concat("before", operator).alias("before"),
        "after",
    )


def find_frequent_words(documents: DataFrame, max_words: int = 2000) -> list[str]:
    """Build a dictionary of the short lowercase (a-z) words with the highest document frequency."""
    pattern = rf"\b[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+\b"
    words = array_distinct(regexp_extract_all("text", lit(pattern), 0))
    counts = documents.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(desc("count"), "word").limit(max_words).collect()
    ]


def build_candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the random forest's feature columns, keyed by name. Each feature is a small integer."""
    value = null_to_empty("value")
    path = lower(null_to_empty("path"))
    before = lower(null_to_empty("before"))
    after = lower(null_to_empty("after"))

    def scale_by_length(char_count: Column) -> Column:
        return char_count * _SHARE_BINS / greatest(F.length(value), lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    features = {
        "length": 4 * log2(F.length(value) + 1),
        "class_transitions": scale_by_length(
            count_matches("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1
        ),
        "repeat_transitions": scale_by_length(count_matches(r"(.)(?=\1)")),
        "digits": scale_by_length(count_matches("[0-9]")),
        "capitals": scale_by_length(count_matches("[A-Z]")),
        "symbols": scale_by_length(count_matches("[^a-zA-Z0-9]")),
        "dictionary_coverage": scale_by_length(
            _count_dictionary_chars(lower(value), dictionary)
        ),
        "has_issuer_prefix": value.rlike(ISSUER_PREFIXES),
        "is_stand_in": lower(value).rlike(PLACEHOLDER_PATTERN),
        "in_sample_path": path.rlike(SAMPLE_PATHS),
        "in_config_path": path.rlike(CONFIG_PATHS),
        "is_assigned": before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        "after_secret_word": before.rlike(rf"(?:{SECRET_WORDS})\W{{1,8}}\z|://\w+:\z"),
        "after_identifier_word": before.rlike(rf"(?:{IDENTIFIER_WORDS})\W{{1,8}}\z"),
        "near_stand_in": concat_ws(" ", before, after).rlike(PLACEHOLDER_PATTERN),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _count_dictionary_chars(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by dictionary words, using greedy longest match from left to right."""
    suffixes_by_prefix: dict[str, list[str]] = {}
    for word in sorted(
        {word.lower() for word in dictionary if word},
        key=lambda word: (-len(word), word),
    ):
        suffixes_by_prefix.setdefault(re.escape(word[:2]), []).append(
            re.escape(word[2:])
        )
    # Grouping by prefix lets the regex engine skip most of the alternatives.
    pattern = "|".join(
        f"{prefix}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return F.length(value) - F.length(regexp_replace(value, pattern, ""))


@dataclass(frozen=True)
class SecretScanner:
    """A trained classifier for secret candidates, with the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls, findings: DataFrame, dictionary: Sequence[str], **forest_params: int
    ) -> SecretScanner:
        """Train on all rows from :func:`find_candidates` that have an ``is_secret`` label.

        Unlabelled rows are ignored. If no rows are labelled, the scanner does not filter out any candidates.
        """
        examples = findings.select(
            array(*build_candidate_features(dictionary).values()).alias("bins"),
            col("is_secret").alias("label"),
            xxhash64("doc_id", "start", "value").alias("id"),
        )
        return cls(RandomForest.fit(examples, **forest_params), dictionary)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability (0 to 1) that each candidate is a secret."""
        binned = candidates.select(
            struct("*").alias("row"),
            array(*build_candidate_features(self.dictionary).values()),
        )
        scored = binned.toDF("row", "bins").select(
            col("row").withField("score", self.forest.score("bins"))
        )
        return scored.toDF("row").select("row.*")

    def scan(
        self, documents: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``path``, ``start``, ``length``, ``score`` and ``value_sha256`` per detected secret.

        The output contains no plaintext secrets; the digest identifies reused ones. Texts are never truncated,
        and ``threshold`` is inclusive. Null texts, empty texts and empty input produce no rows. Null ids are
        preserved, duplicate rows are reported once, and other columns are ignored.
        """
        secrets = self.score(find_candidates(documents, path)).filter(
            col("score") >= threshold
        )
        length = F.length("value").alias("length")
        digest = sha2("value", 256).alias("value_sha256")
        return secrets.select("doc_id", "path", "start", length, "score", digest)
