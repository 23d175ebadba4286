"""Test the reports on small inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from tests.rows import ANN, BOB, day, member, sale
from tillwise.labels import IN_GROUP, OTHER, OUT_OF_GROUP
from tillwise.reports import members, merchants, retention, sales, segments

CAT, DAN, EVE = map(member, ("cat", "dan", "eve"))
JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))

FIVE_MEMBERS = [
    *(
        sale(ANN, "2025-06-30", 100.5, affiliation=affiliation)
        for affiliation in (IN_GROUP, OUT_OF_GROUP, OUT_OF_GROUP)
    ),
    *(sale(BOB, "2025-06-20", 10) for _ in range(2)),
    sale(CAT, "2025-06-10", 30),
    sale(DAN, "2024-12-31", 200),
    sale(EVE, "2024-12-01", 5, number=None),
    sale(EVE, "2025-07-01", 9000),
    sale(EVE, None, 9000),
]


def test_member_value_scores(result):
    assert result(segments.run_member_value_scores, ledger=FIVE_MEMBERS) == [
        (ANN, 0, 3, 301, 5, 5, 5),
        (BOB, 10, 2, 20, 4, 4, 2),
        (CAT, 20, 1, 30, 3, 2, 3),
        (DAN, 181, 1, 200, 2, 2, 4),
        (EVE, 211, 0, 5, 1, 1, 1),
    ]


def test_member_segments(result):
    assert result(segments.run_member_segments, ledger=FIVE_MEMBERS) == [
        ("at_risk", 1, 0.2, 181, 1, 200, 0),
        ("best", 1, 0.2, 0, 3, 301.5, 100.5),
        ("dormant", 1, 0.2, 211, 0, 5, 0),
        ("loyal", 1, 0.2, 10, 2, 20, 0),
        ("occasional", 1, 0.2, 20, 1, 30, 0),
    ]


def test_segment_migration(result):
    assert result(segments.run_segment_migration, ledger=FIVE_MEMBERS) == [
        ("absent", "best", 1, 1 / 3),
        ("absent", "loyal", 1, 1 / 3),
        ("absent", "occasional", 1, 1 / 3),
        ("dormant", "dormant", 1, 1),
        ("loyal", "at_risk", 1, 1),
    ]


def test_member_rolling_value(result):
    ledger_rows = [
        sale(ANN, "2025-02-28", 10),
        sale(ANN, MAR, 5, number=None),
        sale(ANN, "2025-07-01"),
        sale(BOB, None),
    ]
    assert result(members.run_member_rolling_value, ledger=ledger_rows) == [
        (ANN, FEB, 0, 1, 10),
        (ANN, MAR, 30, 1, 15),
        (ANN, APR, 60, 1, 15),
        (ANN, MAY, 91, 0, 5),
        (ANN, JUN, 121, 0, 0),
    ]


def test_wallet_share(result):
    ledger_rows = [
        sale(ANN, None, 50, affiliation=IN_GROUP),
        sale(amount=25),
        sale(amount=25, merchant="Fern"),
    ]
    ledger_rows.append(sale(BOB, amount=8, affiliation=IN_GROUP, category=OTHER))
    actual = result(members.run_wallet_share, ledger=ledger_rows)
    assert actual == [
        (ANN, "tea", 100, 50, 0.5, "Fern", 25),
        (BOB, OTHER, 8, 8, 1, None, None),
    ]


def test_win_back_audience(result):
    visits = {
        ANN: [JAN, FEB, "2025-03-31", "2025-03-31"],
        BOB: [JAN, FEB, APR],
        CAT: [JAN, FEB, FEB],
    }
    ledger_rows = [
        sale(gid, sale_date, affiliation=IN_GROUP)
        for gid, dates in visits.items()
        for sale_date in dates
    ]
    ledger_rows += [
        *(sale(gid, APR, 5) for gid in visits),
        sale(ANN, "2025-06-30", 5, "Fern"),
    ]
    ledger_rows += [sale(ANN, "2025-03-31"), sale(ANN, "2025-07-01")]
    actual = result(members.run_win_back_audience, ledger=ledger_rows)
    assert actual == [(ANN, "tea", 3, day("2025-03-31"), 400, 10, "Fern")]


def test_cohort_retention(result):
    ledger_rows = [
        sale(ANN, "2025-04-30", 10),
        sale(ANN, "2025-06-30", 30),
        sale(BOB, APR, 20),
        sale(BOB, "2025-07-01"),
    ]
    assert result(
        retention.run_cohort_retention,
        ledger=[*ledger_rows, sale(CAT, JUN, 5), sale(CAT, None)],
    ) == [
        (APR, 0, 2, 2, 1, 30, 15),
        (APR, 1, 2, 0, 0, 0, 15),
        (APR, 2, 2, 1, 0.5, 30, 30),
        (JUN, 0, 1, 1, 1, 5, 5),
    ]


def test_member_lifecycle(result):
    visits = [
        (ANN, APR),
        (ANN, JUN),
        (BOB, APR),
        (BOB, MAY),
        (BOB, MAY),
        (BOB, "2025-07-01"),
        (CAT, JUN),
        (CAT, None),
    ]
    assert result(
        retention.run_member_lifecycle, ledger=[sale(*visit) for visit in visits]
    ) == [
        ("Moss", APR, 2, 2, 0, 0, 0),
        ("Moss", MAY, 1, 0, 1, 0, 1),
        ("Moss", JUN, 2, 1, 0, 1, 1),
    ]


def test_rolling_active_members(result):
    ledger_rows = [
        sale(ANN, "2025-05-31"),
        sale(ANN, "2025-05-31"),
        sale(BOB, "2025-06-06"),
        sale(CAT, None),
    ]
    counts_by_date = {
        str(report_date): tuple(counts)
        for _, report_date, *counts in result(
            retention.run_rolling_active_members, ledger=ledger_rows
        )
    }
    assert len(counts_by_date) == 31
    assert [
        counts_by_date[f"2025-{month_day}"]
        for month_day in ("05-31", "06-06", "06-07", "06-29", "06-30")
    ] == [
        (1, 1, 1),
        (1, 2, 2),
        (0, 1, 2),
        (0, 0, 2),
        (0, 0, 1),
    ]


def test_sales_rollup(result):
    ledger_rows = [
        sale(amount=10.6),
        sale(amount=10.6),
        sale(on=None, amount=4.9, number=None),
    ]
    dated = (1, 2, 21, 10, 21)
    undated = (1, 0, 4, None, 4)
    combined = (1, 2, 25, 12, 25)
    assert result(sales.run_sales_rollup, ledger=ledger_rows) == [
        ("category_merchant", None, None, "tea", "Moss", *combined),
        ("month", None, None, None, None, *undated),
        ("month", JAN, None, None, None, *dated),
        ("month_affiliation", None, OUT_OF_GROUP, None, None, *undated),
        ("month_affiliation", JAN, OUT_OF_GROUP, None, None, *dated),
        ("month_category", None, None, "tea", None, *undated),
        ("month_category", JAN, None, "tea", None, *dated),
        ("month_category_merchant", None, None, "tea", "Moss", *undated),
        ("month_category_merchant", JAN, None, "tea", "Moss", *dated),
        ("total", None, None, None, None, *combined),
    ]


def test_category_market_share(result):
    ledger_rows = [
        sale(amount=20, affiliation=IN_GROUP),
        sale(BOB, amount=20),
        sale(amount=40, merchant="Fern"),
    ]
    ledger_rows += [sale(amount=20, merchant="Reed"), sale(on=None)]
    assert result(sales.run_category_market_share, ledger=ledger_rows) == [
        (JAN, "tea", "Fern", 40, 1, 0.4, 0.5, 1),
        (JAN, "tea", "Moss", 40, 2, 0.4, 1, 1),
        (JAN, "tea", "Reed", 20, 1, 0.2, 0.5, 3),
    ]


def test_top_members_per_merchant(result):
    ledger_rows = [
        *(sale(member(tag), amount=10) for tag in "kjihgfedcba"),
        sale(member("z"), amount=90, number=None),
    ]
    assert result(sales.run_top_members_per_merchant, ledger=ledger_rows) == [
        (JAN, "Moss", 1, member("z"), 90, 0, 0.45),
        *(
            (JAN, "Moss", rank, member(tag), 10, 1, 0.05)
            for rank, tag in enumerate("abcdefghi", 2)
        ),
    ]


def test_spend_concentration(result):
    ledger_rows = [
        sale(member(index), amount=amount)
        for index, amount in enumerate([10, 10, 20, 20, 40, 100])
    ]
    assert result(
        sales.run_spend_concentration,
        ledger=[*ledger_rows, sale(amount=7, affiliation=IN_GROUP)],
    ) == [
        (JAN, IN_GROUP, 1, 7, 1, 1, 0),
        (JAN, OUT_OF_GROUP, 6, 200, 0.5, 0.7, pytest.approx(0.45)),
    ]


def test_merchant_overlap(result):
    visits = [
        (ANN, "Moss"),
        (ANN, "Moss"),
        (ANN, "Fern"),
        (ANN, OTHER),
        (BOB, "Moss"),
        (CAT, "Reed"),
        (DAN, OTHER),
    ]
    ledger_rows = [
        *(sale(gid, merchant=merchant) for gid, merchant in visits),
        sale(BOB, FEB, merchant="Fern"),
    ]
    assert result(merchants.run_merchant_overlap, ledger=ledger_rows) == [
        (JAN, "Fern", "Moss", 1, 2, 1, 0.5, 1.5)
    ]


def test_frequent_merchant_sets(result):
    member_counts = {"Moss": 5, "Fern": 5, "Reed": 4, OTHER: 9}
    ledger_rows = [
        sale(member(index), merchant=merchant)
        for merchant, count in member_counts.items()
        for index in range(count)
    ]
    assert result(
        merchants.run_frequent_merchant_sets,
        ledger=[*ledger_rows, sale(member(0), FEB)],
    ) == [
        (["Fern"], 1, 5, 5 / 6),
        (["Fern", "Moss"], 2, 5, 5 / 6),
        (["Moss"], 1, 6, 1),
    ]


def test_merchant_switching(result):
    ledger_rows = [
        sale(),
        sale(merchant="Fern"),
        sale(ANN, FEB, 30),
        sale(ANN, FEB, 5, affiliation=IN_GROUP),
    ]
    ledger_rows += [
        sale(ANN, FEB, 34, "Fern"),
        sale(BOB, JAN),
        sale(BOB, MAR),
        sale(CAT, "2024-12-31"),
        sale(CAT, JAN),
    ]
    actual = result(merchants.run_merchant_switching, ledger=ledger_rows)
    assert actual == [
        (JAN, "tea", "Moss", "Moss", 1, 100),
        (FEB, "tea", "Fern", "Moss", 1, 35),
    ]
