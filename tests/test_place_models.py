"""Test the seller-name models. All shop names and misspellings are synthetic test data."""

import random
import re
import unicodedata
import zlib

import pytest

from tests.compare import run_duckdb_query, to_sorted_rows
from tests.rows import RULES, make_source_df, invoice
from tillwise.labels import OTHER
from tillwise.models import chains, places
from tillwise.operators.joins import Lookup
from tillwise.operators.rules import RuleList
from tillwise.plans.sql import CLASSIFIED_PLACES_SQL


def edit_distance_up_to_one(a: str, b: str) -> int | None:
    if abs(len(a) - len(b)) > 1:
        return None
    if a == b:
        return 0
    prefix_len = next(
        (index for index, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    return (
        1
        if a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]
        else None
    )


def brute_force_nearest(merchants: dict[str, str]) -> list[tuple]:
    normalised = {
        name: "".join(unicodedata.normalize("NFKC", name).lower().split())
        for name in merchants
    }
    known_names = [
        name
        for name in merchants
        if merchants[name] != OTHER and len(normalised[name]) >= 6
    ]
    matches = []
    for name in sorted(merchants):
        if merchants[name] == OTHER and len(normalised[name]) >= 6:
            distances = (
                (
                    edit_distance_up_to_one(normalised[name], normalised[known_name]),
                    known_name,
                )
                for known_name in known_names
            )
            if candidates := [pair for pair in distances if pair[0] is not None]:
                distance, known_name = min(candidates)
                matches.append((name, known_name, merchants[known_name], distance))
    return matches


def load_sample_places(sample_dir: str, column: str) -> dict[str, str]:
    sql = f"SELECT place_name, {column} FROM ({CLASSIFIED_PLACES_SQL}) WHERE place_name IS NOT NULL"
    return dict(to_sorted_rows(run_duckdb_query(sample_dir, sql)))


def make_named_places(spark, names: list[str]):
    invoices_df = make_source_df(
        spark, "invoices", [invoice(place=name) for name in names]
    )
    return places.prepare_places(
        invoices_df, RuleList.load(make_source_df(spark, "rules", RULES))
    )


def test_fuzzy_match_equals_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_nearest(load_sample_places(sample_dir, "merchant_name"))
    assert (
        to_sorted_rows(places.run_place_fuzzy_match(spark, sample_dir))
        == expected
        != []
    )


def test_fuzzy_match_handles_similar_unicode_names_of_any_length(spark):
    # Synthetic test data: random and deliberately corrupted names.
    rng = random.Random(0)
    letters = ["a", "a", "a", "A", "ａ", "b", "b", "𠮷", " ", "　", "é", "é"]
    merchants = {
        "".join(rng.choices(letters, k=rng.randint(5, 9))): rng.choice(["M", OTHER])
        for _ in range(1500)
    }
    long_name = "".join(rng.choices("xyz𠮷", k=2000))
    merchants |= {
        long_name: "Long",
        long_name[:-1] + "!": OTHER,
        long_name[1:]: OTHER,
        long_name + "!!": OTHER,
        "": OTHER,
    }
    rows = [(name, merchant, merchant != OTHER) for name, merchant in merchants.items()]
    matches_df = places.fuzzy_match_places(
        spark.createDataFrame(rows, ["place_name", "merchant_name", "is_known"])
    )
    assert to_sorted_rows(matches_df) == brute_force_nearest(merchants)


def test_only_unlisted_chains_are_suggested(spark):
    # The chains, shops and misspellings are synthetic test data.
    towns = ["North", "East", "South", "West", "Hill", "Bay"]
    unlisted = [f"Reed+ Fuel {town}" for town in towns] * 5 + [
        f"蘆洲量販股份有限公司{town}" for town in towns
    ] * 3
    misspelt_chains = [f"Rxed+ Fuel {town}" for town in towns] + [
        f"Mxss Tea {town}" for town in towns
    ]
    high_volume_shop = ["Sedge Bakery"] * 90 + [
        f"Sedge Baker{letter}" for letter in "abcdef"
    ]
    names = [
        *unlisted,
        *misspelt_chains,
        *high_volume_shop,
        *(f"Moss Tea {town}" for town in towns),
        "",
        " ",
        None,
    ]
    assert to_sorted_rows(chains.suggest_rules(make_named_places(spark, names))) == [
        (r"^Reed\+ Fuel", "Reed+ Fuel", 6, 30, "Reed+ Fuel Bay"),
        ("^蘆洲量販", "蘆洲量販", 6, 18, "蘆洲量販股份有限公司Bay"),
    ]


@pytest.mark.parametrize("volume", [1, 9])
def test_distinct_chains_are_detected_regardless_of_name_length_and_position(
    spark, volume
):
    templates = [
        "蘆屋{}",
        "葦洲屋{}",
        "{} Heron Books",
        "Goldfish Fuel {}",
        *["Golden Bakery {}"] * volume,
    ]
    names = [
        template.format(town)
        for template in templates
        for town in ("North", "East", "South", "West", "Hill", "Bay")
    ]
    names += [f"Ibis Inn {number}" for number in range(1, 130)]
    suggestions_df = chains.suggest_rules(make_named_places(spark, names))
    assert to_sorted_rows(
        suggestions_df.select("place_pattern", "place_count", "invoice_rows")
    ) == [
        ("Heron Books", 6, 6),
        ("^Golden Bakery", 6, 6 * volume),
        ("^Goldfish Fuel", 6, 6),
        ("^Ibis Inn", 129, 129),
        ("^葦洲屋", 6, 6),
        ("^蘆屋", 6, 6),
    ]


def test_long_name_is_not_duplicated_per_stem(spark, monkeypatch):
    # Synthetic test data: names with a suffix of random characters.
    rng, checkpoint_sizes = random.Random(0), []
    letters = [chr(0x4E00 + offset) for offset in range(30)]
    names = [
        f"Reed Fuel {branch}" + "".join(rng.choices(letters, k=1000))
        for branch in "abcdef"
    ]

    def checkpoint_and_record_size(df):
        lookup = Lookup.of(df, [])
        checkpoint_sizes.append(lookup.size)
        return lookup.rows

    monkeypatch.setattr(chains, "checkpointed", checkpoint_and_record_size)
    assert to_sorted_rows(chains.suggest_rules(make_named_places(spark, names))) == [
        ("^Reed Fuel", "Reed Fuel", 6, 6, names[0])
    ]
    assert 0 < max(checkpoint_sizes) < 300 * sum(map(len, names))


def test_suggestions_cover_chains_added_in_next_rule_list(spark, large_sample_dir):
    suggestions = chains.run_rule_suggestions(spark, large_sample_dir).collect()
    assert {"蒲鳶量販", "Tivvik Fuel", "螢渚咖啡", "螢渚珈琲"} <= {
        row.merchant_name for row in suggestions
    }
    merchants = load_sample_places(large_sample_dir, "merchant_name")
    unmatched = [name for name, merchant in merchants.items() if merchant == OTHER]
    for row in suggestions:
        assert (
            row.place_count
            == sum(bool(re.search(row.place_pattern, name)) for name in unmatched)
            >= 20
        ), suggestions
        assert not any(
            re.search(row.place_pattern, name)
            for name in merchants.keys() - set(unmatched)
        )


def test_category_model_is_accurate_on_holdout_set(spark, sample_dir):
    categories = load_sample_places(
        sample_dir, "CASE WHEN merchant_name <> '其他' THEN merchant_category END"
    )
    predictions = places.run_place_category_model(spark, sample_dir).collect()
    assert len(predictions) == len(categories)
    for row in predictions:
        split = "test" if zlib.crc32(row.place_name.encode()) % 5 == 0 else "train"
        assert row.rule_category == categories[row.place_name]
        assert row.data_split == (split if row.rule_category else "unlabelled")
        assert (
            row.predicted_category in set(categories.values()) - {None}
            and 0 <= row.confidence <= 1
        )
    is_correct = [
        row.predicted_category == row.rule_category
        for row in predictions
        if row.data_split == "test"
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


@pytest.mark.parametrize(
    ("known", "proposal"), [([], (None, None)), (["Moss 1", "Moss 2"], ("tea", 1.0))]
)
def test_category_model_handles_empty_or_single_class_training_data(
    spark, known, proposal
):
    predictions_df = places.predict_categories(
        make_named_places(spark, ["", "𠮷" * 2000, None, *known])
    )
    assert to_sorted_rows(
        predictions_df.select("predicted_category", "confidence")
    ) == [proposal] * (2 + len(known))
