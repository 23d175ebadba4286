"""Discover merchant chains missing from the rule list using common substrings of their branch names.

A *stem* is a substring of a name, of any length and at any position, that contains no legal form.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    endswith,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    startswith,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.numbers import count_total, leader
from tillwise.models.places import fuzzy_match_places, index_names, read_places
from tillwise.operators.joins import Lookup, join_lookup
from tillwise.operators.spelling import match_within_one_edit
from tillwise.operators.tasks import estimate_task_count
from tillwise.sources.scratch import checkpointed

# Legal form suffixes that mark the end of a company name.
LEGAL_FORMS = ("股份有限公司", "有限公司", "(股)公司", "企業社", "工作室", "商行")
# Minimum fraction of a stem's invoices that must agree. Below 1 to tolerate typos.
MIN_AGREEMENT = 0.8

_LEGAL_FORM_PATTERN = "|".join(map(re.escape, LEGAL_FORMS))
# Matches fragments of a misspelt legal form.
_LEGAL_BIGRAM_PATTERN = "|".join(
    re.escape("".join(pair)) for form in LEGAL_FORMS for pair in pairwise(form)
)
# Maximum stem length in the first pass, and its growth factor per pass while shared stems remain.
_LENGTH_STEP = 6
# Shorter names are too likely to be one edit away from a different chain.
_MIN_VARIANT_LENGTH = 4
_STEMS_PER_TASK = 1_000_000


def suggest_rules(places: DataFrame, min_branches: int = 4) -> DataFrame:
    """Suggest a pattern and a merchant name for each group of unmatched names that looks like a chain.

    Misspellings of known names are excluded. Every other name is assigned its best candidate stem: anchored first,
    then longest. A stem is suggested if nearly all its names are assigned to it, so it matches no other chain, and
    it is not a misspelling of a stem with more invoices. The counts show what each rule would match.
    """
    places = checkpointed(places)
    fuzzy_matches = fuzzy_match_places(places).select("place_name", "edit_distance")
    is_novel = ~col("is_known") & isnull("edit_distance")
    names = places.join(fuzzy_matches, "place_name", "left").select(
        "place_name",
        "invoice_rows",
        when(is_novel, col("invoice_rows")).alias("novel_rows"),
        when(col("is_known"), xxhash64("merchant_name")).alias("owner"),
    )
    names = index_names(names, "place_name", "place_name").drop("text")
    occurrences = _find_shared_stems(names, min_branches)
    candidates = checkpointed(
        join_lookup(
            occurrences, _find_chain_stems(occurrences, min_branches), ["stem"], "inner"
        )
    )

    best_stem = F.max(struct("anchored", char_length("stem"), "stem"))["stem"]
    assigned = candidates.join(
        candidates.groupBy("id").agg(best_stem.alias("choice")), "id"
    )
    agreement = assigned.groupBy("stem", "anchored").agg(
        _meets_min_agreement("if(stem = choice, novel_rows, 0)").alias("wins")
    )
    trimmed_stem = regexp_replace("stem", r"(?U)^\s+|\s+$", "").alias("stem")
    selected_stems = (
        agreement.filter("wins")
        .groupBy(trimmed_stem)
        .agg(bool_and("anchored").alias("anchored"))
    )
    escaped_stem = regexp_replace("stem", r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    pattern = concat(when(col("anchored"), "^").otherwise(""), escaped_stem)
    suggestions = (
        join_lookup(occurrences, selected_stems, ["stem"], "inner")
        .filter("owner IS NULL AND (opens OR NOT anchored)")
        .groupBy(pattern.alias("place_pattern"), col("stem").alias("merchant_name"))
        .agg(
            count("*").alias("place_count"),
            F.sum("invoice_rows").alias("invoice_rows"),
            leader("id", "invoice_rows").alias("id"),
        )
        .join(names.selectExpr("id", "place_name AS busiest_place"), "id")
        .drop("id")
    )
    ranked = index_names(
        suggestions, "merchant_name", desc("invoice_rows"), "merchant_name"
    )
    variants = match_within_one_edit(
        ranked, ranked.filter(char_length("text") >= _MIN_VARIANT_LENGTH)
    )
    return ranked.join(variants.filter("known_id < id"), "id", "left_anti").select(
        *suggestions.columns
    )


def _meets_min_agreement(rows: str) -> Column:
    return expr(f"sum({rows}) >= {MIN_AGREEMENT} * sum(novel_rows)")


def _find_shared_stems(names: DataFrame, min_names: int) -> DataFrame:
    """Return the :func:`_extract_stems` rows for stems of any length found in at least ``min_names`` novel names.

    A stem can be frequent only if its prefix is, so each pass extends only the frequent stems of the previous one.
    """
    results = []
    min_length = 2
    max_length = _LENGTH_STEP
    frontier = names.withColumn("beginnings", lit(None).cast("array<string>"))
    n_starts = names.agg(count_total(char_length("place_name"))).first()[0]
    while not results or n_starts:
        n_tasks = estimate_task_count(
            names.sparkSession,
            n_starts * (max_length - min_length + 1),
            _STEMS_PER_TASK,
        )
        stems = _extract_stems(
            frontier.repartition(n_tasks, xxhash64("id")), min_length, max_length
        )
        stem_counts = stems.filter("novel_rows IS NOT NULL").groupBy("stem").count()
        frequent_stems = stem_counts.filter(col("count") >= min_names).select("stem")
        results.append(
            checkpointed(join_lookup(stems, frequent_stems, ["stem"], "left_semi"))
        )
        prefixes = results[-1].filter(char_length("stem") == max_length)
        frontier = names.join(
            prefixes.groupBy("id").agg(collect_list("stem").alias("beginnings")), "id"
        )
        n_starts = prefixes.count()
        min_length = max_length + 1
        max_length = max_length * _LENGTH_STEP
    return reduce(DataFrame.unionByName, results)


def _extract_stems(names: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Return one row per name and ``stem`` in the length range, limited to the prefixes in ``beginnings`` if set.

    A name has several stems per character, so keeping its text on every row would take quadratic space.
    Rows carry only the name's ``id``, counts and ``owner``, prefix (``opens``) and suffix (``closes``) flags, and
    the company's legal ``form``, which is empty if the stem is the full company name.
    """
    substrings = f"transform(sequence(1, char_length(part)), start -> substr(part, start, {max_length}))"
    has_prefix = f"(beginnings IS NULL OR array_contains(beginnings, left(tail, {min_length - 1})))"
    candidates = f"filter({substrings}, tail -> char_length(tail) >= {min_length} AND {has_prefix})"
    lengths = f"sequence({min_length}, array_max(transform(tails, tail -> char_length(tail))))"
    stems_of_length = "transform(filter(tails, tail -> char_length(tail) >= length), tail -> left(tail, length))"
    parts = split("place_name", _LEGAL_FORM_PATTERN)
    form = regexp_extract("place_name", _LEGAL_FORM_PATTERN, 0)
    return (
        names.withColumns({"parts": parts, "form": form})
        .withColumn("company", col("parts")[0])
        .withColumn("tails", expr(f"flatten(transform(parts, part -> {candidates}))"))
        .withColumn("length", explode(expr(lengths)))
        .withColumn("stem", explode(array_distinct(expr(stems_of_length))))
        .select(
            "stem",
            "id",
            "invoice_rows",
            "novel_rows",
            "owner",
            startswith("place_name", "stem").alias("opens"),
            endswith("place_name", "stem").alias("closes"),
            expr("if(company = stem, '', form) AS form"),
        )
    )


def _find_chain_stems(occurrences: DataFrame, min_branches: int) -> DataFrame:
    """Return the candidate chain stems, and whether each is ``anchored`` at the start of its names.

    A candidate has enough branches and is maximal: extending it would lose some. Stems are excluded if they occur
    in a known name (e.g. towns) or within company names of several legal forms (e.g. industry terms). So is a
    shorter stem plus a single character or a town, which only identifies a subgroup of that stem's branches.
    """
    stats = checkpointed(_compute_stem_stats(occurrences))
    shortened = explode(
        expr("array(substr(stem, 2), left(stem, char_length(stem) - 1))")
    ).alias("stem")
    extensions = (
        stats.select(shortened, "novel_rows")
        .groupBy("stem")
        .agg(F.max("novel_rows").alias("longer_rows"))
    )
    is_maximal = coalesce("longer_rows", lit(0)) < MIN_AGREEMENT * col("novel_rows")
    frequent = stats.filter(col("branches") >= min_branches)
    maximal = Lookup.of(
        frequent.join(extensions, "stem", "left").filter(is_maximal), ["stem"]
    )
    # Treat two-character matches in the middle of names as coincidental.
    is_valid_unanchored = expr("closing OR char_length(stem) > 2") & ~col("stem").rlike(
        _LEGAL_BIGRAM_PATTERN
    )
    candidates = maximal.rows.filter("is_exclusive").filter(
        col("anchored") | is_valid_unanchored
    )

    split_points = candidates.selectExpr(
        "stem AS candidate", "explode(sequence(1, char_length(stem) - 1)) AS cut"
    )
    splits = split_points.selectExpr(
        "candidate",
        "left(candidate, cut) AS head",
        "substr(candidate, cut + 1) AS tail",
    )
    extended = maximal.join_to(
        splits.selectExpr(
            "candidate", "stack(2, head, tail, tail, head) AS (stem, rest)"
        ),
        "semi",
    )
    affixes = join_lookup(
        extended.selectExpr("candidate", "trim(rest) AS stem"),
        stats.filter("is_town"),
        ["stem"],
    )
    subgroups = affixes.filter("is_town OR char_length(stem) <= 1").selectExpr(
        "candidate AS stem"
    )
    return candidates.select("stem", "anchored").join(subgroups, "stem", "left_anti")


def _compute_stem_stats(occurrences: DataFrame) -> DataFrame:
    """Compute ``novel_rows``, ``branches``, position flags, ``is_exclusive`` and ``is_town`` for each stem.

    ``branches`` is the effective number of shops by invoice volume (inverse Simpson index), so one shop's rare
    typos add almost nothing. A stem counts as a town if it occurs in the names of several known merchants.
    """
    novel_rows = col("novel_rows").cast("double")
    per_form = occurrences.groupBy("stem", "form").agg(
        F.sum(novel_rows).alias("novel_rows"),
        expr("sum(if(opens, novel_rows, 0)) AS opening_rows"),
        expr("sum(if(closes, novel_rows, 0)) AS closing_rows"),
        F.sum(novel_rows * novel_rows).alias("squares"),
        F.min("owner").alias("first_owner"),
        F.max("owner").alias("last_owner"),
    )
    return per_form.groupBy("stem").agg(
        F.sum(novel_rows).alias("novel_rows"),
        (F.pow(F.sum(novel_rows), 2) / F.sum("squares")).alias("branches"),
        _meets_min_agreement("opening_rows").alias("anchored"),
        _meets_min_agreement("closing_rows").alias("closing"),
        (
            isnull(F.min("first_owner"))
            & (F.max(novel_rows) >= MIN_AGREEMENT * F.sum(novel_rows))
        ).alias("is_exclusive"),
        (F.min("first_owner") != F.max("last_owner")).alias("is_town"),
    )


def run_rule_suggestions(
    spark: SparkSession, data_dir: str, min_branches: int = 4
) -> DataFrame:
    """Discover chains missing from the rule list and suggest a rule for each."""
    return suggest_rules(read_places(spark, data_dir), min_branches)
