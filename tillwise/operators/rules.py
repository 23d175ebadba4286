"""Ordered regex rules that map a seller's free-text name to a merchant and its labels."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    first,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    struct,
    try_reflect,
    when,
)

from tillwise.concurrency import run_concurrently
from tillwise.functions.text import has_pattern
from tillwise.labels import (
    CONVENIENCE_STORE,
    IN_GROUP,
    OFFLINE,
    OTHER,
    OUT_OF_GROUP,
    OWN_STORE,
)
from tillwise.operators.feeds import is_receipt
from tillwise.operators.joins import join_lookup
from tillwise.sources.scratch import checkpointed

# Maximum patterns per expression. With many more, the generated code is too large for the JVM to compile.
RULES_PER_BLOCK = 64

_POSITION = "_rule_position"


class Merchant(NamedTuple):
    """A merchant's name and its three labels."""

    merchant_name: str
    affiliation_type: str
    merchant_category: str
    sales_channel: str


MERCHANT_COLUMNS = Merchant._fields
LABEL_COLUMNS = MERCHANT_COLUMNS[1:]
RULE_FIELDS = ("place_pattern", *MERCHANT_COLUMNS)

UNRECOGNISED = Merchant(OTHER, OUT_OF_GROUP, OTHER, OTHER)
OWN_CHAIN = Merchant(OWN_STORE, IN_GROUP, CONVENIENCE_STORE, OFFLINE)


class InvalidRuleList(ValueError):
    """Raised when a rule list fails validation."""


def missing_fields() -> Column:
    """Return the names of a rule's required fields that are null."""
    return array_compact(array(*(when(isnull(name), name) for name in RULE_FIELDS)))


def has_invalid_pattern() -> Column:
    """Return whether a rule's pattern fails to compile in Java's regex engine, which ``rlike`` uses."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("place_pattern")
    )
    return isnotnull("place_pattern") & compiled.isNull()


def deduplicate_rules(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rules by pattern, keeping the first ``rule_order`` and the last rule's values.

    ``by`` names the columns that identify a rule list when the table contains several.
    """
    merged = rules.groupBy(*by, "place_pattern").agg(
        F.min("rule_order").alias("rule_order"),
        max_by(struct(*MERCHANT_COLUMNS), "rule_order").alias("merchant"),
    )
    return merged.select(*by, "rule_order", "place_pattern", "merchant.*")


def build_merchant_lookup(rules: DataFrame) -> DataFrame:
    """Build a lookup with one row of labels per merchant in the rule list, including the fallback."""
    deduplicated = deduplicate_rules(rules).withColumn("is_fallback", lit(False))
    fallback = rules.sparkSession.range(1).select(
        lit(True).alias("is_fallback"),
        *(lit(value).alias(name) for name, value in UNRECOGNISED._asdict().items()),
    )
    first_labels = min_by(struct(*LABEL_COLUMNS), struct("is_fallback", "rule_order"))
    return (
        deduplicated.unionByName(fallback, allowMissingColumns=True)
        .groupBy("merchant_name")
        .agg(first_labels.alias("labels"))
        .select("merchant_name", "labels.*")
    )


@dataclass(frozen=True)
class RuleList:
    """A validated rule list that can be applied as a column expression.

    A merchant's labels come from the first rule that names it. Short lists are evaluated per row, without
    a join or shuffle. Long lists are evaluated once per distinct place name, in blocks of rules.
    """

    orders: tuple[int, ...]
    patterns: tuple[str, ...]
    merchants: tuple[Merchant, ...]

    @classmethod
    def load(cls, rules: DataFrame) -> RuleList:
        """Load a rule table, raising :class:`InvalidRuleList` for missing fields or invalid patterns."""
        coalesced = rules.coalesce(1)
        merchant_window = Window.partitionBy("merchant_name").orderBy("rule_order")
        merchant = (
            first(struct(*MERCHANT_COLUMNS)).over(merchant_window).alias("merchant")
        )
        _, effective_rules = run_concurrently(
            rules.sparkSession,
            lambda: _validate_rules(coalesced),
            lambda: deduplicate_rules(coalesced)
            .select("rule_order", "place_pattern", merchant)
            .collect(),
        )
        effective_rules.sort()
        return cls(
            orders=tuple(rule.rule_order for rule in effective_rules),
            patterns=tuple(rule.place_pattern for rule in effective_rules),
            merchants=tuple(Merchant(*rule.merchant) for rule in effective_rules),
        )

    @property
    def fallback(self) -> Merchant:
        """The merchant for unmatched place names. A rule with the same merchant name overrides its labels."""
        return next(
            (
                merchant
                for merchant in self.merchants
                if merchant.merchant_name == OTHER
            ),
            UNRECOGNISED,
        )

    @property
    def is_short(self) -> bool:
        """Whether the list is short enough to evaluate per row, which preserves row order."""
        return len(self.patterns) <= RULES_PER_BLOCK

    def matches(self, place_col: str = "place_name") -> list[Column]:
        """Return a flag per rule for whether its pattern matches anywhere in the name; null if the name is null."""
        place_name = col(place_col)
        return [has_pattern(place_name, pattern) for pattern in self.patterns]

    def first_match(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the rows and a column with the 1-based position of the first rule matching ``place_name``, or 0."""
        positions = [
            when(is_match, position)
            for position, is_match in enumerate(self.matches(), 1)
        ]
        if self.is_short:
            return df, coalesce(*positions, lit(0))
        place_names = checkpointed(df.select("place_name").distinct())
        blocks = (
            positions[start : start + RULES_PER_BLOCK]
            for start in range(0, len(positions), RULES_PER_BLOCK)
        )
        block_matches = (
            place_names.select("place_name", coalesce(*block).alias(_POSITION))
            for block in blocks
        )
        first_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("place_name")
            .agg(F.min(_POSITION).alias(_POSITION))
        )
        return join_lookup(df, first_matches.dropna(), ["place_name"]), coalesce(
            _POSITION, lit(0)
        )

    def label(self, df: DataFrame, exempt: Column | None = None) -> DataFrame:
        """Add the four merchant columns. A non-null ``exempt`` merchant struct takes precedence over the rules."""
        merchants_json = json.dumps(
            [merchant._asdict() for merchant in (self.fallback, *self.merchants)]
        )
        fields = ", ".join(f"{name}: string" for name in MERCHANT_COLUMNS)
        with_matches, position = self.first_match(df)
        merchant = from_json(lit(merchants_json), f"array<struct<{fields}>>")[position]
        labelled = with_merchant_columns(
            with_matches, merchant if exempt is None else coalesce(exempt, merchant)
        )
        return (
            labelled
            if with_matches is df
            else labelled.select(*df.columns, *MERCHANT_COLUMNS)
        )


def label_sales(
    sales: DataFrame, rules: RuleList, own_chain: Merchant = OWN_CHAIN
) -> DataFrame:
    """Add the four merchant columns to sales, using ``own_chain`` for receipts and ``rules`` for invoices."""
    own_chain_struct = struct(
        *(lit(value).alias(name) for name, value in own_chain._asdict().items())
    )
    return rules.label(sales, exempt=when(is_receipt(), own_chain_struct))


def with_merchant_columns(df: DataFrame, merchant: Column) -> DataFrame:
    """Flatten a merchant struct into four columns.

    A generator evaluates the struct once per row. With plain field access, the optimizer would inline
    the whole pattern-matching expression into each column and every downstream filter on those columns.
    """
    return df.select("*", inline_outer(array(merchant)))


def _validate_rules(rules: DataFrame) -> None:
    missing = missing_fields()
    error_message = (
        when(isnull("rule_order"), "lacks rule_order")
        .when(size(missing) > 0, concat(lit("lacks "), array_join(missing, ", ")))
        .when(
            has_invalid_pattern(),
            concat(lit("has the invalid pattern "), "place_pattern"),
        )
    )
    invalid_rules = (
        rules.select("rule_order", error_message.alias("fault"))
        .filter("fault IS NOT NULL")
        .collect()
    )
    if errors := [f"rule {rule.rule_order} {rule.fault}" for rule in invalid_rules]:
        raise InvalidRuleList("; ".join(errors))
