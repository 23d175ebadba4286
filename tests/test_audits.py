"""Test audits and point-in-time history queries against manually verified results."""

from datetime import date

from tests.compare import to_sorted_rows
from tests.rows import (
    ANN,
    BOB,
    HOUSE_CARD,
    append_source_files,
    make_source_df,
    invoice,
    stamp,
)
from tillwise.audits.member_ids import find_id_variants
from tillwise.audits.versions import find_unapplied_voids, find_upsert_conflicts
from tillwise.operators.feeds import invoice_rows
from tillwise.plans import history

JULY = date(2025, 7, 1)


def sales(spark, *invoices):
    return invoice_rows(make_source_df(spark, "invoices", list(invoices)))


def test_void_is_unapplied_only_if_newer_than_stored_version(spark):
    versions = {
        "voided": [100, 0, -100],
        "reinstated": [100, 0, 90],
        "never valid": [0, 0],
        "amount missing": [100, None],
    }
    rows = [
        invoice(number, amount=amount, load=load)
        for number in versions
        for load, amount in enumerate(versions[number])
    ]
    assert to_sorted_rows(find_unapplied_voids(sales(spark, *rows))) == [
        (ANN, "voided", JULY, 100, stamp(0), stamp(2))
    ]


def test_upsert_conflicts_exclude_exact_duplicates_and_superseded_versions(spark):
    duplicates = [invoice("repeated")] * 2
    resolved = [
        invoice("settled", amount=1),
        invoice("settled", amount=2),
        invoice("settled", load=1),
    ]
    conflicting = [invoice(None), invoice(None), invoice(None, place=None)]
    conflicts_df = find_upsert_conflicts(
        sales(spark, *duplicates, *resolved, *conflicting)
    )
    assert to_sorted_rows(conflicts_df) == [
        (ANN, None, JULY, stamp(0), 3, 2, 100, 100, False)
    ]


def test_id_variants_map_to_most_frequent_valid_id(spark):
    # The malformed IDs are synthetic.
    fullwidth_card_id = "ＭＣ" + "０" * 15
    ids = [
        ANN,
        ANN,
        ANN.upper(),
        *[f"{ANN} "] * 5,
        HOUSE_CARD,
        fullwidth_card_id,
        BOB,
        "guest",
        "GUEST",
        "",
        " ",
        None,
    ]
    assert set(
        to_sorted_rows(
            find_id_variants(sales(spark, *(invoice(gid=gid) for gid in ids)))
        )
    ) == {
        (ANN.upper(), ANN, "split", 1),
        (f"{ANN} ", ANN, "dropped", 5),
        (fullwidth_card_id, HOUSE_CARD, "split", 1),
    }


def test_history_returns_transactions_as_of_date(spark, tmp_path, store):
    append_source_files(
        tmp_path,
        receipts=[],
        invoices=[
            invoice(amount=10),
            invoice(amount=20, load=1),
            invoice("late", load=1),
        ],
    )
    history.run_transaction_history(spark, str(tmp_path), store.root)

    def get_amounts_as_of(day: int) -> list[tuple]:
        snapshot_df = history.run_transactions_as_of(
            spark, str(tmp_path), store.root, JULY.replace(day=day)
        )
        return to_sorted_rows(
            snapshot_df.select("transaction_id", "transaction_amount")
        )

    assert get_amounts_as_of(6) == []
    assert get_amounts_as_of(7) == get_amounts_as_of(13) == [("I1", 10)]
    assert get_amounts_as_of(14) == [("I1", 20), ("late", 100)]
