from datetime import date
from pathlib import Path

import pytest

from tests.compare import to_sorted_rows
from tests.rows import (
    BOB,
    RULES,
    append_source_files,
    detail,
    invoice,
    receipt,
    sale,
    stamp,
)
from tillwise import cli
from tillwise.parameters import ReportingRun
from tillwise.sources.store import TableStore


@pytest.fixture
def data(spark, tmp_path) -> list[str]:
    tables = {
        "receipts": [receipt()],
        "invoices": [invoice(), invoice("free", amount=0)],
        "details": [detail()],
    }
    append_source_files(tmp_path / "data", **tables, rules=RULES, ledger=[sale()])
    return ["--data", str(tmp_path / "data")]


def test_stages_run_end_to_end_or_separately(spark, tmp_path, data, capsys):
    ingestion_args = [*data, "--flow-version", "0", "--own-chain", "Corner"]
    reporting_args = ["--as-of", "2025-07-04", "--stamp", "1"]
    combined_args, separate_args = (
        ["--warehouse", str(tmp_path / name)] for name in ("together", "apart")
    )
    cli.main(["run", *combined_args, *ingestion_args, *reporting_args])
    cli.main(["ingest", *separate_args, *ingestion_args])
    cli.main(["marts", *separate_args, *reporting_args])
    assert "'valid_amount': 1" in capsys.readouterr().out
    for _, warehouse_dir in (combined_args, separate_args):
        recency_df = TableStore(spark, f"{warehouse_dir}/marts").read(
            "recency_stats_merchant"
        )
        assert to_sorted_rows(recency_df.select("merchant_name", "median_recency")) == [
            ("Corner", 3),
            ("Moss", 3),
        ]


def test_warehouse_is_queryable_after_compaction_and_rejects_reseeding(
    spark, tmp_path, data, capsys
):
    append_source_files(tmp_path / "data", ledger=[sale(on="2025-07-02", amount=5)])
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    cli.main(["seed", *data, *warehouse_args])
    cli.main(
        ["ingest", *data, *warehouse_args, "--flow-version", "0", "--merge-share", "50"]
    )
    cli.main(["compact", *warehouse_args])
    assert "months rewritten: 1" in capsys.readouterr().out
    cli.main(["marts", *warehouse_args, "--database", "default"])
    assert (
        spark.sql(
            "SELECT sum(total_transaction_amount) FROM monthly_sales_affiliation"
        ).first()[0]
        == 305
    )
    cli.main(
        [
            "job",
            "sales_growth",
            "--data",
            warehouse_args[1],
            "--out",
            str(tmp_path / "growth"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "growth"))
        .groupBy()
        .sum("total_amount")
        .first()[0]
        == 305
    )
    with pytest.raises(SystemExit, match="already holds"):
        cli.main(["seed", *data, *warehouse_args])


def test_catalog_table_reflects_relabelling_withdrawal_and_erasure(
    spark, tmp_path, data, capsys
):
    append_source_files(
        tmp_path / "data",
        ledger=[sale(BOB, merchant="Retired")],
        erasure_requests=[(1, BOB, stamp(0))],
    )
    common_args = [*data, "--warehouse", str(tmp_path / "warehouse")]
    cli.main(["seed", *common_args])
    cli.main(
        [
            "ingest",
            *common_args,
            "--flow-version",
            "0",
            "--table",
            "default.named_sales",
        ]
    )
    cli.main(["relabel", *common_args])
    cli.main(
        [
            "withdraw",
            *common_args,
            "--flow-version",
            "0",
            "--feed",
            "pos",
            "--day",
            "2025-07-07",
        ]
    )
    assert (
        "rows relabelled: 1\nsales per outcome: {'removed': 1}"
        in capsys.readouterr().out
    )
    cli.main(["erase", *common_args])
    assert "transaction_month=2025-01-01" in capsys.readouterr().out
    cli.main(
        [
            "marts",
            "--source",
            "named_sales",
            "--warehouse",
            str(tmp_path / "other"),
            "--database",
            "default",
        ]
    )
    assert (
        spark.sql(
            "SELECT sum(total_transaction_amount) FROM monthly_sales_merchant"
        ).first()[0]
        == 200
    )


def test_job_accepts_parameters_and_writes_output(spark, tmp_path, data):
    cli.main(
        [
            "job",
            "purchase_gaps",
            *data,
            "--set",
            "as_of=2025-01-15",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().recency == 5


@pytest.mark.parametrize("name", cli.STREAMING_JOBS)
def test_streaming_job_can_start_with_empty_sources(spark, tmp_path, store, name):
    def run_stream_and_count_rows() -> list[int]:
        cli.main(["stream", name, "--data", str(tmp_path), "--store", store.root])
        return [store.read(table).count() for table in store.snapshot().tables]

    feeds = {
        "receipts": [receipt()],
        "invoices": [invoice()],
        "details": [detail()],
        "ledger": [sale()],
    }
    sources = append_source_files(tmp_path, rules=RULES)
    for feed in feeds:
        Path(getattr(sources, feed).location).mkdir()
    assert set(run_stream_and_count_rows()) == {0}
    append_source_files(tmp_path, **feeds)
    assert sum(run_stream_and_count_rows()) > 0


def test_job_parameters_are_parsed_and_validated():
    job = cli.discover_batch_jobs()["feeds_to_marts"]
    arguments = cli.parse_job_arguments(
        job, ["as_of=2025-01-31", "stamp=5", "flow_version=2", "output_dir=a=b"]
    )
    assert arguments == {
        "run": ReportingRun.resolve(date(2025, 1, 31), 5),
        "flow_version": 2,
        "output_dir": "a=b",
    }
    with pytest.raises(ValueError, match="no parameter colour"):
        cli.parse_job_arguments(job, ["colour=red"])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--set", "as_of"], "NAME=VALUE"),
        (["--set", "as_of=soon"], "soon"),
        (["--data", "/none"], "no source table"),
    ],
)
def test_invalid_input_exits_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(["job", "purchase_gaps", *arguments])


def test_list_shows_every_batch_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.discover_batch_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in (*cli.discover_batch_jobs(), *cli.STREAMING_JOBS)
        if f"| `{name}` |" not in job_docs
    ] == []
