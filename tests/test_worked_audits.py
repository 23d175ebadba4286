"""Test the audits on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import UTC, datetime

from tests.compare import to_sorted_rows
from tests.rows import (
    ANN,
    BOB,
    HOUSE_CARD,
    RULES,
    day,
    invoice,
    member,
    receipt,
    rule,
    sale,
    stamp,
)
from tillwise.audits import ledger, rules, versions
from tillwise.labels import IN_GROUP, OFFLINE, OTHER, OUT_OF_GROUP
from tillwise.plans import staging

JULY_FIRST = day("2025-07-01")


def test_rule_coverage(result):
    patterns = ["^Moss", "Tea", "Moss Tea", "Never", "Tea", "1"]
    places = [
        "Moss Tea 1",
        "Moss Tea 1",
        "Fern Tea 1",
        "Fern Tea 1",
        "Moss 2",
        "moss",
        None,
    ]
    rule_rows = [
        rule(order, pattern, "Any") for order, pattern in enumerate(patterns, 1)
    ]
    assert result(
        rules.run_rule_coverage,
        rules=rule_rows,
        invoices=[invoice(place=place) for place in places],
    ) == [
        (1, "^Moss", 3, 3, 2, "live", None),
        (2, "Tea", 4, 2, 1, "live", 1),
        (3, "Moss Tea", 2, 0, 0, "shadowed", 1),
        (4, "Never", 0, 0, 0, "dead", None),
        (6, "1", 4, 0, 0, "shadowed", 1),
    ]


def test_top_unmatched_places(result):
    invoices = [
        invoice("A", place="Reed", amount=30),
        invoice("B", BOB, "Reed", amount=20),
    ]
    invoices += [invoice("moved", place="Reed"), invoice("moved", place="Moss", load=1)]
    invoices += [
        invoice("C", place="", amount=50),
        invoice("D", place=None),
        invoice("E", place="Sedge", amount=0),
    ]
    actual = result(rules.run_unmatched_places_top, rules=RULES, invoices=invoices)
    assert actual == [(1, "", 50, 1, 1), (2, "Reed", 50, 2, 2)]


def test_rule_change_impact(result):
    next_rules = [
        rule(1, "Moss", "Moss", category="cafe"),
        RULES[1],
        rule(3, "Reed", "Reed"),
    ]
    invoices = [
        invoice("A"),
        invoice("A"),
        invoice("B", BOB, "Moss Tea 2", amount=50),
        invoice("C", place="Fern"),
    ]
    invoices += [invoice("D", place="Reed", amount=7), invoice("E", place=None)]
    assert result(
        rules.run_rule_change_impact,
        rules=RULES,
        next_rules=next_rules,
        invoices=invoices,
    ) == [
        (
            "Moss",
            OUT_OF_GROUP,
            "tea",
            OFFLINE,
            "Moss",
            OUT_OF_GROUP,
            "cafe",
            OFFLINE,
            2,
            2,
            2,
            150,
        ),
        (
            OTHER,
            OUT_OF_GROUP,
            OTHER,
            OTHER,
            "Reed",
            OUT_OF_GROUP,
            "tea",
            OFFLINE,
            1,
            1,
            1,
            7,
        ),
    ]


def test_label_drift(result):
    ledger_rows = [
        sale(),
        sale(on=None),
        sale(affiliation=IN_GROUP),
        sale(category="cafe"),
        sale(merchant="Gone"),
    ]
    ledger_rows.append(sale(merchant="Fern", category="books"))
    assert result(rules.run_ledger_label_drift, rules=RULES, ledger=ledger_rows) == [
        ("Fern", OUT_OF_GROUP, "books", OFFLINE, 1, 100, "relabelled"),
        ("Gone", OUT_OF_GROUP, "tea", OFFLINE, 1, 100, "retired"),
        ("Moss", IN_GROUP, "tea", OFFLINE, 1, 100, "overridden"),
        ("Moss", OUT_OF_GROUP, "cafe", OFFLINE, 1, 100, "relabelled"),
        ("Moss", OUT_OF_GROUP, "tea", OFFLINE, 2, 200, "current"),
    ]


def test_cross_feed_match(result):
    receipts = [
        *map(receipt, ("A", "B", "C", None)),
        receipt("D", amount=500),
        receipt("D", load=1),
    ]
    invoices = [
        invoice("A", on="2025-07-02"),
        invoice("B", BOB, amount=9),
        invoice("C", amount=9),
        invoice(None),
    ]
    invoices += [invoice("D"), invoice("D", amount=50)]
    assert result(
        versions.run_cross_feed_match, receipts=receipts, invoices=invoices
    ) == [
        ("A", JULY_FIRST, ANN, 100, None, None, "no_invoice"),
        ("B", JULY_FIRST, ANN, 100, BOB, 9, "other_member"),
        ("C", JULY_FIRST, ANN, 100, ANN, 9, "other_amount"),
        ("D", JULY_FIRST, ANN, 100, ANN, 100, "same"),
    ]


def test_sales_restatement(result):
    cutoff = datetime(2025, 8, 8, tzinfo=UTC)
    invoices_at_cutoff = [
        (*row[:-1], cutoff) for row in (invoice("A", amount=80), invoice(amount=7))
    ]
    receipts = [
        receipt("A"),
        receipt(None, amount=30, load=4),
        receipt("undated", on=None),
    ]
    actual = result(
        versions.run_sales_restatement, receipts=receipts, invoices=invoices_at_cutoff
    )
    assert actual == [(JULY_FIRST, 2, 130, 1, 7, -20, 117)]


def test_redated_transactions(result):
    sale_versions = [
        ("2025-01-31", 10, 1),
        ("2025-02-01", 20, 1),
        ("2025-02-05", 40, 0),
    ]
    ledger_rows = [
        sale(on=sale_date, amount=amount, number="N", load=load)
        for sale_date, amount, load in sale_versions
    ]
    ledger_rows += [sale(BOB, number="N"), sale(number="M"), sale(on=None, number="M")]
    ledger_rows += [sale(number=None), sale(on="2025-03-01", number=None)]
    actual = result(ledger.run_redated_transactions, ledger=ledger_rows)
    assert actual == [
        (ANN, "N", 3, day("2025-01-31"), day("2025-02-05"), day("2025-02-01"), 50, True)
    ]


def test_amount_outliers(result):
    ledger_rows = [
        *(sale(amount=amount) for amount in (9, 10, 10, 11, 30)),
        sale(on=None, amount=31, number=None),
    ]
    ledger_rows += [sale(amount=amount, merchant="Flat") for amount in (5, 5, 5000)]
    assert result(ledger.run_amount_outliers, ledger=ledger_rows) == [
        (ANN, None, None, "Moss", 31, 10, 1)
    ]


def test_shared_card_suspects(result):
    ledger_rows = [
        sale(),
        sale(BOB),
        *(sale(member("nine")) for _ in range(9)),
        sale(HOUSE_CARD, on=None),
    ]
    ledger_rows += [
        sale(HOUSE_CARD, sale_date, place=place)
        for sale_date, place in [("2025-01-03", None), ("2025-01-02", "Moss")] * 5
    ]
    actual = result(ledger.run_shared_card_suspects, ledger=ledger_rows)
    assert actual == [
        (HOUSE_CARD, day("2025-01-01"), 10, 1, 1, day("2025-01-02"), 5, 10 / 21)
    ]


def test_quarantine_returns_invalid_rows_and_writes_side_tables(result, store):
    receipts = [
        receipt(None, on=None),
        receipt("void", job="40", amount=0),
        *[receipt("free", amount=0)] * 2,
    ]
    invoices = [
        invoice("wide", "𠮷" * 17),
        invoice("padded", HOUSE_CARD + " "),
        invoice("both", None, amount=None),
    ]
    actual = result(
        staging.run_quality_quarantine, store.root, receipts=receipts, invoices=invoices
    )
    assert [(row[2], *row[-2:]) for row in actual] == [
        ("both", False, False),
        ("padded", True, False),
        ("free", False, True),
        ("free", False, True),
    ]
    assert to_sorted_rows(store.read("accepted").select("transaction_id")) == [
        (None,),
        ("wide",),
    ]
    assert to_sorted_rows(store.read("rule_counts")) == [
        ("all_rules", 2, 4),
        ("valid_amount", 3, 3),
        ("valid_gid", 4, 2),
    ]
