import pytest

from tests.compare import to_sorted_rows
from tests.rows import make_source_df, invoice, rule
from tillwise.audits.rules import refused_drafts, find_rule_violations
from tillwise.labels import IN_GROUP, OFFLINE, OTHER, OUT_OF_GROUP
from tillwise.operators.rules import (
    MERCHANT_COLUMNS,
    UNRECOGNISED,
    InvalidRuleList,
    RuleList,
    build_merchant_lookup,
)
from tillwise.sources.readers import Sources, create_rule_source

# All shops and rules in this file, including the invalid ones, are synthetic test data.
PATTERN_RULES = [
    rule(1, "苔丘", "substring"),
    rule(2, "Moss|Fern", "alternatives"),
    rule(3, "^Reed", "prefix"),
    rule(4, "^Sedge Ltd$", "exact"),
    rule(5, "^Rush Ltd( North.+)?$", "optional"),
    rule(6, r"^Ivy\+", "escaped"),
    rule(7, "^Elm|^Oak$|Ash", "mixed"),
    rule(8, "(?i)yew(?! tree)|box", "flags"),
]

EXPECTED_MERCHANT_BY_PLACE = {
    "北嵐苔丘小舖": "substring",
    "苔丘 Moss": "substring",
    "Big Fern": "alternatives",
    "moss": OTHER,
    "Reed 12": "prefix",
    " Reed": OTHER,
    "Sedge Ltd": "exact",
    "Sedge Ltd\n": "exact",
    "Sedge Ltd 2": OTHER,
    "Rush Ltd": "optional",
    "Rush Ltd North 4": "optional",
    "Rush Ltd South": OTHER,
    "Ivy+ 3": "escaped",
    "Ivyy": OTHER,
    "Elm 1": "mixed",
    "Oak": "mixed",
    "Oak 1": OTHER,
    "x" * 3000 + "Ash": "mixed",
    "YEW": "flags",
    "BOX": "flags",
    "yew tree": OTHER,
    "": OTHER,
    None: OTHER,
}


def collect_place_labels(spark, rules: list[tuple], places) -> dict:
    invoices_df = make_source_df(
        spark, "invoices", [invoice(place=place) for place in places]
    )
    labelled_df = RuleList.load(make_source_df(spark, "rules", rules)).label(
        invoices_df
    )
    return {
        row[0]: tuple(row[1:])
        for row in labelled_df.select("place_name", *MERCHANT_COLUMNS).collect()
    }


def test_first_matching_rule_takes_precedence(spark):
    actual = collect_place_labels(
        spark, PATTERN_RULES[::-1], EXPECTED_MERCHANT_BY_PLACE
    )
    assert {
        place: labels[0] for place, labels in actual.items()
    } == EXPECTED_MERCHANT_BY_PLACE


@pytest.mark.parametrize("pattern", ["", "a|", "^"])
def test_zero_width_pattern_matches_all_non_null_names(spark, pattern):
    actual = collect_place_labels(spark, [rule(1, pattern, "Any")], ["", "b", None])
    assert {place: labels[0] for place, labels in actual.items()} == {
        "": "Any",
        "b": "Any",
        None: OTHER,
    }


def test_empty_rule_list_returns_fallback_labels(spark):
    assert collect_place_labels(spark, [], ["Moss"]) == {"Moss": UNRECOGNISED}
    assert to_sorted_rows(
        build_merchant_lookup(make_source_df(spark, "rules", []))
    ) == [UNRECOGNISED]


def test_large_rule_lists_are_supported(spark):
    rules = [
        rule(order, f"^shop {order}( .+)?$", f"M{order}") for order in range(600)
    ] + [rule(600, "shop", "Any")]
    expected = {f"shop {order} west": f"M{order}" for order in range(0, 600, 7)} | {
        "shop": "Any",
        "": OTHER,
        None: OTHER,
    }
    assert {
        place: labels[0]
        for place, labels in collect_place_labels(spark, rules, list(expected)).items()
    } == expected
    large_rules_df = make_source_df(
        spark, "rules", [rule(order, f"shop {order}", "Any") for order in range(10_050)]
    )
    assert len(RuleList.load(large_rules_df).patterns) == 10_050


def test_batched_per_name_labelling_matches_per_row_labelling(
    spark, sample_dir, monkeypatch, no_broadcasts
):
    sources = Sources.under(sample_dir)
    rules = RuleList.load(sources.next_rules.read(spark))
    invoices_df = sources.invoices.read(spark)
    expected = to_sorted_rows(rules.label(invoices_df))
    monkeypatch.setattr("tillwise.operators.rules.RULES_PER_BLOCK", 4)
    assert to_sorted_rows(rules.label(invoices_df)) == expected


def test_duplicate_pattern_keeps_first_position_and_last_values(spark):
    rules = [
        rule(1, "a", "First"),
        rule(2, "b", "Between"),
        rule(3, "a", "Last", IN_GROUP),
    ]
    assert collect_place_labels(spark, rules, ["ab"]) == {
        "ab": ("Last", IN_GROUP, "tea", OFFLINE)
    }


def test_labels_come_from_first_rule_per_merchant(spark):
    rules = [rule(1, "a", "Moss", IN_GROUP), rule(2, "b", "Moss", category="online")]
    assert collect_place_labels(spark, rules, ["b"]) == {
        "b": ("Moss", IN_GROUP, "tea", OFFLINE)
    }


def test_rule_with_fallback_name_also_labels_unmatched_names(spark):
    rules = [rule(1, "Lot", OTHER, category="parking")]
    parking_labels = (OTHER, OUT_OF_GROUP, "parking", OFFLINE)
    assert collect_place_labels(spark, rules, ["Lot", "else", None]) == dict.fromkeys(
        ["Lot", "else", None], parking_labels
    )
    assert to_sorted_rows(
        build_merchant_lookup(make_source_df(spark, "rules", rules))
    ) == [parking_labels]


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (rule(1, "a", None), "rule 1 lacks merchant_name"),
        (rule(1, None, "A", channel=None), "rule 1 lacks place_pattern, sales_channel"),
        (rule(None, "b", "B"), "lacks rule_order"),
        (rule(1, "(open", "A"), "rule 1 has the invalid pattern"),
    ],
)
def test_invalid_rule_is_rejected_even_if_overwritten(spark, faulty, message):
    with pytest.raises(InvalidRuleList, match=message):
        RuleList.load(make_source_df(spark, "rules", [faulty, rule(2, "a", "Sound")]))


RULE_FILE_ENTRY = """
[[rules]]
pattern = '{pattern}'
name = '{name}'
affiliation_type = '集團外'
merchant_category = 'tea'
sales_channel = '線下'
"""


def test_rule_file_is_read_in_order_and_not_cached(spark, tmp_path):
    path = tmp_path / "rules.toml"
    entries = [
        RULE_FILE_ENTRY.format(pattern=r"^Z\+", name="苔丘"),
        RULE_FILE_ENTRY.format(pattern="A", name="A"),
    ]
    path.write_text("".join(entries), encoding="utf-8")
    assert to_sorted_rows(create_rule_source(str(path)).read(spark)) == [
        rule(1, r"^Z\+", "苔丘"),
        rule(2, "A", "A"),
    ]
    path.write_text(entries[1], encoding="utf-8")
    assert RuleList.load(create_rule_source(str(path)).read(spark)).patterns == ("A",)


def test_missing_rule_file_or_key_raises(spark, tmp_path):
    path = tmp_path / "rules.toml"
    with pytest.raises(FileNotFoundError):
        create_rule_source(str(path)).read(spark)
    path.write_text("[[rules]]\npattern = 'a'\nname = 'A'\n")
    with pytest.raises(InvalidRuleList, match="lacks affiliation_type"):
        RuleList.load(create_rule_source(str(path)).read(spark))


EXPECTED_PROBLEMS_BY_RULE = {
    rule(1, "a", "Émber"): [],
    rule(2, "a", "éMBER"): ["repeated_name", "repeated_pattern"],
    rule(3, "b[", "Émber", category="books"): [
        "bad_pattern",
        "label_conflict",
        "repeated_name",
    ],
    rule(4, r"(?<=x)\p{IsHan}++", "Émber"): ["repeated_name"],
    rule(5, "(?P<name>x)", "Émber "): ["bad_pattern"],
    rule(6, None, None): ["missing_field"],
    rule(7, None, None, category=""): ["empty_field", "missing_field"],
    rule(8, " ", OTHER): ["reserved_name"],
    rule(9, "", "Blank", channel=None): ["empty_field", "missing_field"],
    rule(10, "c", "Blank", channel=None): ["missing_field", "repeated_name"],
}


def test_each_draft_violation_is_reported_once(spark):
    drafts_df = make_source_df(
        spark,
        "rule_drafts",
        [(1, *row) for row in EXPECTED_PROBLEMS_BY_RULE]
        + [(2, *rule(11, "a", "Émber"))],
    )
    expected = [
        (1, row[0], problem)
        for row, problems in EXPECTED_PROBLEMS_BY_RULE.items()
        for problem in problems
    ]
    assert to_sorted_rows(find_rule_violations(drafts_df)) == expected
    assert to_sorted_rows(refused_drafts(drafts_df)) == [
        (1, "merchant_name", 6),
        (1, "place_pattern", 6),
        (1, "sales_channel", 9),
    ]
