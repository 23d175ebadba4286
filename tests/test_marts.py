from datetime import date

import pytest

from tests.compare import to_sorted_rows
from tests.rows import ANN, BOB, make_source_df, sale
from tillwise.labels import IN_GROUP, OUT_OF_GROUP
from tillwise.operators import marts

AS_OF = date(2025, 1, 31)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)


def make_member_facts(spark, *sales):
    return marts.build_member_facts(make_source_df(spark, "ledger", list(sales)), AS_OF)


def make_rfm_df(spark, *members):
    return spark.createDataFrame(
        list(members), "gid string, recency int, frequency int, monetary bigint"
    )


def test_facts_use_latest_date_non_null_id_count_and_truncated_sum(spark):
    facts_df = make_member_facts(
        spark,
        sale(on="2025-01-03", amount="10.60", number="twice"),
        sale(on="2025-01-22", amount="10.60", number="twice"),
        sale(on="2025-01-09", amount="10.60", number=None),
    )
    assert to_sorted_rows(facts_df) == [
        (ANN, JAN, OUT_OF_GROUP, "tea", "Moss", 9, 2, 31)
    ]


def test_facts_are_grouped_by_member_month_affiliation_and_merchant(spark):
    other_sales = [
        sale(BOB),
        sale(on="2025-02-01"),
        sale(affiliation=IN_GROUP),
        sale(merchant="moss"),
    ]
    assert make_member_facts(spark, sale(), *other_sales).count() == 5


def test_recency_is_negative_for_future_dates_and_null_for_null_dates(spark):
    facts_df = make_member_facts(spark, sale(on="2025-02-04"), sale(on=None))
    assert to_sorted_rows(facts_df.select("transaction_month", "recency")) == [
        (None, None),
        (FEB, -4),
    ]


def test_rollup_takes_min_recency_and_sums_truncated_amounts(spark):
    facts_df = make_member_facts(
        spark,
        sale(on="2025-01-02", amount="1.90"),
        sale(on="2025-01-27", amount="1.90", merchant="B"),
    )
    assert to_sorted_rows(marts.roll_up_facts(facts_df)) == [
        (ANN, JAN, OUT_OF_GROUP, 4, 2, 2)
    ]


def test_amounts_exceeding_int32_do_not_overflow(spark):
    assert (
        make_member_facts(spark, sale(amount=2**31), sale(amount=2**31))
        .first()
        .monetary
        == 2**32
    )


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ([("a", 0, 4, 650), ("b", 0, 5, 351)], (2, 9, 1001, 111, 500)),
        ([("a", 0, 1, 10), ("a", 0, 1, 20)], (1, 2, 30, 15, 30)),
        ([("a", 0, 0, 10)], (1, 0, 10, None, 10)),
        ([("a", 0, 1, 2**53 + 1)], (1, 1, 2**53 + 1, 2**53 + 1, 2**53 + 1)),
    ],
    ids=["truncated", "member counted once", "no numbered sale", "beyond doubles"],
)
def test_sales_measures(spark, members, expected):
    assert to_sorted_rows(marts.build_sales_mart(make_rfm_df(spark, *members), [])) == [
        expected
    ]


@pytest.mark.parametrize("metric", marts.METRIC_TYPES)
@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([7], (1, 7, 7, 7, 7)),
        ([1, 2, 3, 9], (4, 3, 1, 9, 2)),
        ([-2, -1], (2, -1, -2, -1, -2)),
        ([None, None], (2, None, None, None, None)),
    ],
    ids=["one member", "lower median", "toward zero", "no values"],
)
def test_statistics(spark, metric, values, expected):
    facts_df = make_rfm_df(
        spark, *((str(index), *[value] * 3) for index, value in enumerate(values))
    )
    assert to_sorted_rows(
        marts.build_statistics_mart(marts.summarise_metrics(facts_df, []), [], metric)
    ) == [expected]


def test_median_is_exact_for_large_group(spark):
    summary_df = marts.summarise_metrics(
        spark.range(1, 300_001).toDF("monetary"), [], ["monetary"]
    )
    assert (
        marts.build_statistics_mart(summary_df, [], "monetary").first().median_monetary
        == 150_000
    )


def test_date_ranges_split_at_month_boundary(spark):
    days = ["2025-01-05", "2025-01-31", "2025-01-31", "2025-02-01", None]
    ranges_df = marts.build_date_range_mart(
        make_source_df(spark, "ledger", [sale(on=day) for day in days])
    )
    assert to_sorted_rows(ranges_df) == [
        (None, None, None),
        (JAN, date(2025, 1, 5), AS_OF),
        (FEB, FEB, FEB),
    ]
