"""Test streaming jobs against Python reference results, using edge cases, out-of-order data and crash recovery."""

import random
from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import to_sorted_rows
from tests.rows import (
    ANN,
    BOB,
    RULES,
    generate_edge_case_tables,
    append_source_files,
    make_source_df,
    invoice,
    receipt,
    sale,
    stamp,
)
from tillwise.labels import OTHER, OWN_STORE
from tillwise.operators.feeds import TRANSACTION_KEY, stream_sales
from tillwise.operators.joins import BROADCAST_SETTING
from tillwise.operators.rules import RuleList
from tillwise.streaming import changes, jobs, matching, runner, spells, totals
from tillwise.streaming.state import IncomingBatch

TABLES = generate_edge_case_tables()
AS_OF = date(2025, 12, 31)

Sale = namedtuple("Sale", "feed gid number day amount place file stamp")
SALES = [
    Sale("pos", r[2], r[0], r[3], r[4], OWN_STORE, *r[5:])
    for r in TABLES["receipts"]
    if r[1] == "23"
]
SALES += [
    Sale("einvoice", r[1], r[0], r[3], r[4], r[2], *r[5:]) for r in TABLES["invoices"]
]


def evaluate_quality_rules(row: Sale) -> dict[str, bool]:
    valid_amount = (row.amount or 0) > 0
    valid_gid = len(row.gid or "") in (17, 32)
    return {
        "valid_amount": valid_amount,
        "valid_gid": valid_gid,
        "all_rules": valid_amount and valid_gid,
    }


VALID_SALES = [row for row in SALES if evaluate_quality_rules(row)["all_rules"]]


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_sales(rows: list[Sale]) -> list[Sale]:
    def sort_key(row: Sale) -> tuple:
        return (
            row.stamp,
            row.amount,
            row.place is not None,
            row.place,
            row.file,
            row.feed,
        )

    return [
        max(versions, key=sort_key)
        for versions in group_rows(rows, lambda row: row[1:4]).values()
    ]


def month(row: Sale) -> date | None:
    return row.day and row.day.replace(day=1)


def count_numbered_sales(rows: list[Sale]) -> int:
    return sum(row.number is not None for row in rows)


def total(rows: list[Sale]):
    return sum(row.amount for row in rows)


def split_into_random_batches(*feeds: str) -> list[dict]:
    shuffled = {
        feed: random.Random(3).sample(TABLES[feed], len(TABLES[feed])) for feed in feeds
    }
    return [
        {feed: rows[batch_index::3] for feed, rows in shuffled.items()}
        for batch_index in range(3)
    ]


@pytest.fixture
def run_through(tmp_path, monkeypatch):
    """Run a job after each of three input batches, injecting a failure after the second batch is published."""

    def crash(batch_id: int) -> None:
        raise RuntimeError("power cut")

    def crashing_drain(*args, **kwargs) -> None:
        runner.drain(*args, **kwargs, on_published=crash)

    def run(module, batches: list[dict], job) -> Counter:
        first, second, third = batches
        job(append_source_files(tmp_path, **first))
        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="power cut"),
        ):
            patch.setattr(module, "drain", crashing_drain)
            job(append_source_files(tmp_path, **second))
        return Counter(to_sorted_rows(job(append_source_files(tmp_path, **third))))

    return run


def test_quality_counts(spark, store, run_through):
    expected = Counter(
        (
            *load_key,
            name,
            sum(evaluate_quality_rules(row)[name] for row in rows),
            sum(not evaluate_quality_rules(row)[name] for row in rows),
        )
        for load_key, rows in group_rows(
            SALES, lambda row: (row.feed, row.stamp)
        ).items()
        for name in evaluate_quality_rules(rows[0])
    )
    assert expected == run_through(
        totals,
        split_into_random_batches("receipts", "invoices"),
        lambda sources: totals.quality_counts(stream_sales(spark, sources), store),
    )


def test_member_month_value(spark, store, run_through):
    expected = Counter(
        (
            gid,
            month_start,
            month_start and (AS_OF - max(row.day for row in rows)).days,
            count_numbered_sales(rows),
            int(total(rows)),
        )
        for (gid, month_start), rows in group_rows(
            get_latest_sales(VALID_SALES), lambda row: (row.gid, month(row))
        ).items()
    )
    assert expected == run_through(
        totals,
        split_into_random_batches("receipts", "invoices"),
        lambda sources: totals.member_month_value(
            stream_sales(spark, sources), store, AS_OF
        ),
    )


def test_monthly_sales(spark, store, run_through, no_broadcasts):
    def match_merchant(row: Sale) -> str:
        place = row.place or ""
        candidates = [
            (row.feed == "pos", OWN_STORE),
            ("Moss" in place, "Moss"),
            (place.startswith("Fern"), "Fern"),
        ]
        return next((name for is_match, name in candidates if is_match), OTHER)

    expected = Counter(
        (
            *group_key,
            len({row.gid for row in rows}),
            count_numbered_sales(rows),
            total(rows),
        )
        for group_key, rows in group_rows(
            get_latest_sales(VALID_SALES), lambda row: (month(row), match_merchant(row))
        ).items()
    )
    rules = RuleList.load(make_source_df(spark, "rules", RULES))
    assert expected == run_through(
        totals,
        split_into_random_batches("receipts", "invoices"),
        lambda sources: totals.monthly_sales(
            stream_sales(spark, sources), store, rules
        ),
    )


def test_monthly_sales_drops_merchant_with_no_remaining_sales(spark, store, tmp_path):
    rules = RuleList.load(make_source_df(spark, "rules", RULES))
    for row in (invoice(), invoice(place="Fern", amount=60, load=1)):
        sources = append_source_files(tmp_path, receipts=[], invoices=[row])
        result = totals.monthly_sales(stream_sales(spark, sources), store, rules)
    assert to_sorted_rows(result) == [(date(2025, 7, 1), "Fern", 1, 1, 60)]


def test_small_correction_updates_totals_without_rewriting_partition(
    spark, store, tmp_path
):
    def run_all_jobs() -> list[list[tuple]]:
        return [
            to_sorted_rows(
                jobs.monthly_sales(sources, store.child("sales")).drop(
                    "transaction_month"
                )
            ),
            to_sorted_rows(
                jobs.member_month_value(sources, store.child("value"), AS_OF).select(
                    "gid", "monetary"
                )
            ),
            to_sorted_rows(
                jobs.daily_sales(sources, store.child("days")).drop("data_date")
            ),
        ]

    initial_receipts = [receipt(f"R{index}", BOB, amount=1) for index in range(100)]
    sources = append_source_files(
        tmp_path,
        receipts=initial_receipts,
        invoices=[invoice(), invoice(on=None, amount=3)],
        rules=RULES,
    )
    run_all_jobs()
    initial_folders = store.child("sales").snapshot().folders("merchant_members")
    append_source_files(tmp_path, receipts=[receipt("R0", BOB, amount=6, load=1)])
    append_source_files(tmp_path, invoices=[invoice(place="Fern", amount=60, load=1)])
    assert run_all_jobs() == [
        [("Fern", 1, 1, 60), ("Moss", 1, 1, 3), (OWN_STORE, 1, 100, 105)],
        [(ANN, 3), (ANN, 60), (BOB, 105)],
        [(100, 1, 105, 0)],
    ]
    assert set(initial_folders) < set(
        store.child("sales").snapshot().folders("merchant_members")
    )


def test_daily_sales(spark, store, run_through):
    expected = Counter()
    for day, rows in group_rows(
        [row for row in VALID_SALES if row.feed == "pos" and row.day],
        lambda row: row.day,
    ).items():
        on_time = [row for row in rows if (row.stamp.date() - day).days <= 14]
        latest = get_latest_sales(on_time)
        expected[
            day,
            len(latest),
            len({row.gid for row in latest}),
            total(latest),
            len(rows) - len(on_time),
        ] = 1
    assert expected == run_through(
        totals,
        split_into_random_batches("receipts"),
        lambda sources: totals.daily_sales(sources.receipts.stream(spark), store),
    )
    assert (
        store.read(totals.LATE_RECEIPTS).count() == sum(row[-1] for row in expected) > 0
    )


def test_change_feed(spark, store, run_through):
    expected = Counter()
    for key, rows in group_rows(VALID_SALES, lambda row: row[1:4]).items():
        old_amount = None
        for ingested_at, versions in sorted(
            group_rows(rows, lambda row: row.stamp).items()
        ):
            new_amount = max(row.amount for row in versions)
            if new_amount != old_amount:
                expected[
                    *key,
                    ingested_at,
                    "insert" if old_amount is None else "update",
                    old_amount,
                    new_amount,
                ] = 1
            old_amount = new_amount
    time_ranges = [
        (stamp(0), stamp(1)),
        (stamp(1), stamp(4.5)),
        (stamp(4.5), stamp(99)),
    ]
    batches = [
        {
            feed: [row for row in TABLES[feed] if start <= row[-1] < end]
            for feed in ("receipts", "invoices")
        }
        for start, end in time_ranges
    ]
    assert expected == run_through(
        changes,
        batches,
        lambda sources: changes.change_feed(stream_sales(spark, sources), store),
    )


def test_change_feed_quarantines_out_of_order_rows_and_continues(
    spark, store, tmp_path
):
    jobs.change_feed(
        append_source_files(tmp_path, receipts=[receipt(load=1)], invoices=[]), store
    )
    jobs.change_feed(
        append_source_files(
            tmp_path, receipts=[receipt(amount=5)], invoices=[invoice(load=1)]
        ),
        store,
    )
    change_log = jobs.change_feed(
        append_source_files(
            tmp_path, receipts=[receipt(amount=7, load=2), receipt("R2", load=1)]
        ),
        store,
    )
    assert to_sorted_rows(
        change_log.select("transaction_id", "old_amount", "new_amount")
    ) == [("R1", None, 100), ("R1", 100, 7)]
    assert to_sorted_rows(
        store.read(changes.OUT_OF_ORDER).select("transaction_id")
    ) == [("I1",), ("R1",), ("R2",)]
    assert store.snapshot().notes[changes.OUT_OF_ORDER] == 3


def test_deduplicate_invoices(spark, store, run_through):
    deduplicated = run_through(
        changes,
        split_into_random_batches("invoices"),
        lambda sources: changes.deduplicate_invoices(
            sources.invoices.stream(spark), store
        ),
    )
    assert Counter(row[:5] for row in deduplicated.elements()) == Counter(
        {row[:5] for row in TABLES["invoices"]}
    )
    assert set(deduplicated) <= set(TABLES["invoices"])


@pytest.mark.parametrize("ahead", ["invoices", "details"])
def test_override_match(spark, store, run_through, ahead):
    expected = Counter()
    for number, gid, _, day, amount, _, ingested_at in TABLES["invoices"]:
        override_times = [
            row[3]
            for row in TABLES["details"]
            if number is not None and row[:2] == (number, "001")
        ]
        earliest = min(
            (
                ts
                for ts in override_times
                if abs(ts - ingested_at) <= timedelta(hours=192)
            ),
            default=None,
        )
        expected[
            number, gid, day, amount, ingested_at, earliest is not None, earliest
        ] += 1
    (lagging_feed,) = {"invoices", "details"} - {ahead}
    lagging_batches = [
        {
            lagging_feed: [
                row for row in TABLES[lagging_feed] if (row[-1] > stamp(0)) == is_newer
            ]
        }
        for is_newer in (True, False)
    ]
    assert expected == run_through(
        matching,
        [{ahead: TABLES[ahead], lagging_feed: []}, *lagging_batches],
        lambda sources: matching.override_match(
            sources.invoices.stream(spark), sources.details.stream(spark), store
        ),
    )


def test_member_spells(spark, store, run_through):
    expected = []
    for gid, day, amount in sorted(
        (row[0], row[6], row[8]) for row in TABLES["ledger"] if row[6]
    ):
        if not expected or expected[-1][0] != gid or (day - expected[-1][2]).days > 30:
            expected.append((gid, day, day, 0, 0))
        expected[-1] = (
            *expected[-1][:2],
            day,
            expected[-1][3] + 1,
            expected[-1][4] + amount,
        )
    assert Counter(expected) == run_through(
        spells,
        split_into_random_batches("ledger"),
        lambda sources: spells.member_spells(sources.ledger.stream(spark), store),
    )


def test_late_row_merges_two_sessions(spark, store, tmp_path):
    counts = []
    for days in (["2024-06-01", "2025-01-30", "2025-03-31"], ["2025-03-01"], [None]):
        sources = append_source_files(tmp_path, ledger=[sale(on=day) for day in days])
        counts.append(
            to_sorted_rows(
                spells.member_spells(sources.ledger.stream(spark), store).select(
                    "purchase_count"
                )
            )
        )
    assert counts == [[(1,), (1,), (1,)], [(1,), (3,)], [(1,), (3,)]]


def test_missing_checkpoint_raises_instead_of_skipping_batches(spark, store, tmp_path):
    with store.update() as draft:
        draft.notes["last_batch.copy"] = 4
    with pytest.raises(RuntimeError, match="progress of flow copy is gone"):
        runner.drain(
            append_source_files(tmp_path, ledger=[sale()]).ledger.stream(spark),
            store,
            "copy",
            print,
        )


def test_filters_state_for_low_volume_months_when_batch_exceeds_broadcast_limit(
    spark, configure
):
    configure({BROADCAST_SETTING: 100})
    state_rows = [
        sale(on=day, number=number)
        for day in ("2025-06-01", "2025-07-01", None)
        for number in ("A", "B")
    ]
    batch_rows = [
        sale(on="2025-06-01", number="A"),
        sale(on=None, number="B"),
        *(sale(on="2025-07-01") for _ in range(9)),
    ]
    batch = IncomingBatch.of(make_source_df(spark, "ledger", batch_rows))
    filtered_state = batch.narrow(
        IncomingBatch.of(make_source_df(spark, "ledger", state_rows)).rows,
        TRANSACTION_KEY,
    )
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    assert to_sorted_rows(
        filtered_state.select("transaction_date", "transaction_id")
    ) == [
        (None, "B"),
        (june, "A"),
        (july, "A"),
        (july, "B"),
    ]


def test_single_late_row_scans_small_fraction_of_large_partition(
    spark, store, configure
):
    date_expr = "date_add(DATE '2025-07-01', int(id % 30)) AS transaction_date"
    july_batch = IncomingBatch.of(
        spark.range(600_000).selectExpr(
            "string(id % 9973) AS gid", "string(id) AS transaction_id", date_expr
        )
    )
    with store.update() as draft:
        draft.append(
            "log", july_batch.in_state_order(july_batch.rows), "transaction_month"
        )
        configure({"spark.sql.adaptive.enabled": "false"})
        matched_state = IncomingBatch.of(
            july_batch.rows.filter("transaction_id = '45'")
        ).recall(draft, "log", TRANSACTION_KEY)
        assert [row.transaction_id for row in matched_state.collect()] == ["45"]
    leaves = matched_state._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    assert scan.metrics().apply("numOutputRows").value() <= 600_000 / 15
