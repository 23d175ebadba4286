"""Row and table builders for tests. All member IDs, stores and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.labels import IN_GROUP, OFFLINE, OTHER, OUT_OF_GROUP, OWN_STORE
from tillwise.sources.readers import Sources

HOUSE_CARD = "MC" + "0" * 15


def member(tag: object) -> str:
    return str(tag).rjust(32, "m")


ANN, BOB = member("ann"), member("bob")


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def stamp(load: float) -> datetime:
    """Return the ingestion timestamp of a weekly load, where load 0 is on 7 July 2025."""
    return datetime(2025, 7, 7, 19, tzinfo=UTC) + timedelta(weeks=load)


def receipt(
    number="R1", gid=ANN, on="2025-07-01", amount=100, load=0, job="23", file="pos"
) -> tuple:
    return number, job, gid, day(on), money(amount), file, stamp(load)


def invoice(
    number="I1",
    gid=ANN,
    place="Moss Tea 1",
    on="2025-07-01",
    amount=100,
    load=0,
    file="inv",
) -> tuple:
    return number, gid, place, day(on), money(amount), file, stamp(load)


def detail(number="I1", line_number="001", load=0) -> tuple:
    return number, line_number, "detail", stamp(load)


def sale(
    gid=ANN,
    on="2025-01-10",
    amount=100,
    merchant="Moss",
    affiliation=OUT_OF_GROUP,
    category="tea",
    place="Moss Tea 1",
    number=...,
    load=-2,
    file="ledger",
) -> tuple:
    """Build a ledger row, generating a unique transaction ID if ``number`` is omitted."""
    number = uuid4().hex if number is ... else number
    labels = affiliation, category, merchant, OFFLINE
    return gid, *labels, place, day(on), number, money(amount), file, stamp(load)


def rule(
    order,
    pattern,
    merchant_name,
    affiliation=OUT_OF_GROUP,
    category="tea",
    channel=OFFLINE,
) -> tuple:
    return order, pattern, merchant_name, affiliation, category, channel


RULES = [rule(1, "Moss", "Moss"), rule(2, "^Fern", "Fern", IN_GROUP, "books")]


def _to_arrow_table(source: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(getattr(Sources.under(""), source).schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_source_df(spark: SparkSession, source: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named source in :class:`Sources`."""
    return spark.createDataFrame(_to_arrow_table(source, rows))


def append_source_files(data_dir: Path, **tables: list[tuple]) -> Sources:
    """Append one Parquet file to each named source table under ``data_dir``."""
    sources = Sources.under(str(data_dir))
    for source, rows in tables.items():
        table_dir = Path(getattr(sources, source).location)
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(source, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return sources


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all sources from small value pools so nulls, duplicates, ties and boundary cases are common."""
    choice = random.Random(seed).choice
    members = [HOUSE_CARD] * 4 + [
        ANN,
        ANN.upper(),
        BOB,
        "𠮷" * 17,
        "ｚ" * 17,
        "x" * 16 + " ",
        member(1),
    ]
    feed_members = [*members, None, "", "short", " " + ANN]
    places = [
        None,
        "",
        " ",
        OWN_STORE,
        "Moss Tea 1",
        "Fern Moss",
        "Fern 2",
        "𠮷 Lot",
        "ｚ",
        "y" * 2000 + "Moss",
    ]
    amounts = ["0.40", "0.70", 10, 10, 10, 11, 12, "99.99", 3_000_000_000]
    feed_amounts = [*amounts, None, 0, -5]
    transaction_ids = [None, "", *(f"N{index}" for index in range(6))]
    feed_dates = [
        None,
        "2025-06-23",
        "2025-06-30",
        "2025-07-01",
        "2025-07-31",
        "2026-02-01",
    ]
    loads = [0, 0, 1, 8 / 7, 1 + 1e-6, 4.45, 4.5, 14, 14]
    ledger_dates = [
        None,
        "2024-02-29",
        "2024-12-31",
        "2025-03-31",
        "2025-04-01",
        "2025-06-30",
        "2025-07-01",
    ]
    ledger_dates += [date(2024, 1, 1) + timedelta(days) for days in range(0, 560, 30)]

    def sample_feed_fields() -> dict:
        return {
            "on": choice(feed_dates),
            "amount": choice(feed_amounts),
            "load": choice(loads),
            "file": choice("ab"),
        }

    ledger = {}
    for index in range(900):
        gid = choice(members) if index % 3 else member(index % 200)
        key = gid, choice(transaction_ids), day(choice(ledger_dates))
        merchant, category = choice(
            [
                ("Moss", "tea"),
                ("𠮷", "tea"),
                ("ｚ", "tea"),
                ("Fern", "books"),
                (OTHER, OTHER),
            ]
        )
        has_left_group = gid == BOB and (key[2] is None or key[2] > date(2025, 3, 31))
        affiliation = (
            OUT_OF_GROUP if has_left_group else choice([IN_GROUP, OUT_OF_GROUP])
        )
        labels = merchant, affiliation, category, choice(places)
        ledger[key] = sale(
            gid,
            key[2],
            choice(amounts),
            *labels,
            key[1],
            choice([-9, 0, 14]),
            choice("ab"),
        )

    rules = [
        rule(30, "Moss", "Overwritten", IN_GROUP),
        rule(5, "^Fern", "Fern", IN_GROUP, "books"),
        rule(40, "Moss Tea", "Shadowed"),
        rule(50, "^never$", "Dead"),
        rule(60, "^ｚ$", "Fern", category="ignored"),
        rule(70, "Moss", "Moss"),
    ]
    next_rules = [
        rule(1, "Lot", OTHER, IN_GROUP, "parking"),
        rule(2, "Moss", "Moss", category="cafe"),
    ]
    rule_drafts = [(1, *row) for row in rules] + [
        (2, *rule(1, "a", None)),
        (2, *rule(2, "b", "B")),
    ]
    return {
        "receipts": [
            receipt(
                choice(transaction_ids),
                choice(feed_members),
                job=choice(["23"] * 5 + ["023", None]),
                **sample_feed_fields(),
            )
            for _ in range(700)
        ],
        "invoices": [
            invoice(
                choice(transaction_ids),
                choice(feed_members),
                choice(places),
                **sample_feed_fields(),
            )
            for _ in range(900)
        ]
        * 2,
        "details": [
            detail(
                choice([*transaction_ids, "orphan"]),
                choice(["001", "001", "1", None]),
                choice([*loads, 15]),
            )
            for _ in range(50)
        ],
        "ledger": list(ledger.values()),
        "rules": rules,
        "next_rules": next_rules,
        "rule_drafts": [*rule_drafts, (3, *rule(1, "[", ""))],
        "erasure_requests": [
            *(
                (request_id, gid, stamp(1))
                for request_id, gid in enumerate(
                    [BOB, BOB, None, "", ANN.upper(), member(3)]
                )
            ),
            (6, member(6), datetime(2026, 1, 6, tzinfo=UTC)),
            (7, ANN, datetime(2026, 1, 6, 0, 0, 1, tzinfo=UTC)),
        ],
    }
