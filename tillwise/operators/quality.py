"""Named data quality rules. Each rule is a SQL condition; a null result counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

QualityRules = Mapping[str, str]

SALE_RULES: QualityRules = {
    "valid_amount": "transaction_amount > 0",
    "valid_gid": "char_length(gid) IN (17, 32)",
}

ALL_RULES = "all_rules"


def passes_all(rules: QualityRules = SALE_RULES) -> Column:
    """Combine the rules into one filter, kept as a plain conjunction to allow predicate pushdown."""
    return expr(
        " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    )


def filter_valid_rows(sales: DataFrame, rules: QualityRules = SALE_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return sales.filter(passes_all(rules))


def outcomes(rules: QualityRules = SALE_RULES) -> dict[str, Column]:
    """Return a non-null pass/fail flag for each rule and for ``all_rules``."""
    conditions = {name: expr(condition) for name, condition in rules.items()}
    conditions[ALL_RULES] = passes_all(rules)
    return {
        name: coalesce(condition, lit(False)) for name, condition in conditions.items()
    }


def filter_rejected_rows(
    sales: DataFrame, rules: QualityRules = SALE_RULES
) -> DataFrame:
    """Return the rows that :func:`filter_valid_rows` drops, with one pass/fail flag per rule."""
    flags = outcomes(rules)
    return sales.filter(~flags.pop(ALL_RULES)).withColumns(flags)


def rule_counts(
    sales: DataFrame, by: Sequence[str] = (), rules: QualityRules = SALE_RULES
) -> DataFrame:
    """Count ``passed_rows`` and ``failed_rows`` per group and ``rule_name`` in a single aggregation."""
    flags = outcomes(rules)
    totals = sales.groupBy(*by).agg(
        count("*").alias("checked"),
        *(count_if(flag).alias(name) for name, flag in flags.items()),
    )
    rule_structs = [
        struct(
            lit(name).alias("rule_name"),
            col(name).alias("passed_rows"),
            (col("checked") - col(name)).alias("failed_rows"),
        )
        for name in flags
    ]
    return totals.select(*by, inline(array(*rule_structs)))
