"""Ingest loyalty transactions, refresh the monthly marts, and run reports, audits and models."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillwise import audits, models, plans, reports
from tillwise.labels import INVOICE_FEED, RECEIPT_FEED
from tillwise.operators.exclusions import Load
from tillwise.operators.overrides import OverrideScope
from tillwise.operators.rules import OWN_CHAIN, InvalidRuleList, RuleList
from tillwise.operators.upserts import MERGE_SHARE
from tillwise.parameters import ReportingRun, parse_flow_version
from tillwise.plans.erasure import get_members_to_erase, erase_members
from tillwise.plans.ingestion import STANDARD_COLUMNS, Ingestion
from tillwise.plans.reporting import refresh_from_catalog
from tillwise.plans.scheduled import MARTS, report
from tillwise.plans.transactions import (
    INGESTED,
    TRANSACTIONS,
    compact_transactions,
    seed_transactions,
)
from tillwise.plans.upkeep import relabel_stored_transactions
from tillwise.plans.withdrawal import withdraw_load
from tillwise.session import build_session
from tillwise.sources.readers import FEEDS, Sources, create_rule_source
from tillwise.sources.schemas import SchemaMismatch
from tillwise.sources.store import TableStore
from tillwise.streaming.jobs import ALL_JOBS

STREAMING_JOBS = {job.__name__: job for job in ALL_JOBS}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the library's ``run_<name>(spark, data_dir, ...)`` functions, keyed by job name."""
    jobs = {}
    for package in (plans, audits, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in members.items()
                if name.startswith("run_")
            }
    return jobs


def parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into a job's keyword arguments, inferring types from their defaults.

    If the job takes a reporting ``run``, it is built from ``as_of`` and ``stamp``.
    """
    if malformed := [assignment for assignment in assignments if "=" not in assignment]:
        raise ValueError(f"a parameter is given as NAME=VALUE, not as {malformed[0]}")
    raw_values = dict(assignment.split("=", 1) for assignment in assignments)
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    arguments: dict[str, object] = {}
    if "run" in defaults and raw_values.keys() & {"as_of", "stamp"}:
        arguments["run"] = ReportingRun.resolve(
            raw_values.pop("as_of", None), raw_values.pop("stamp", None)
        )
    parsers = {date: date.fromisoformat, int: int, type(None): str}
    for name, raw_value in raw_values.items():
        if name not in defaults or type(defaults[name]) not in parsers:
            raise ValueError(f"the job has no parameter {name}")
        arguments[name] = parsers[type(defaults[name])](raw_value)
    return arguments


def _build_ingestion(options: Namespace, warehouse: TableStore) -> Ingestion:
    sources = Sources.under(options.data)
    overrides = {
        feed: replace(getattr(sources, feed), location=loc)
        for feed in FEEDS
        if (loc := getattr(options, feed))
    }
    if options.rules:
        overrides["rules"] = create_rule_source(options.rules)
    return Ingestion(
        replace(sources, **overrides),
        warehouse.child(INGESTED),
        options.flow_version,
        options.override_scope,
        columns=tuple(options.columns),
        own_chain=OWN_CHAIN._replace(merchant_name=options.own_chain),
        files_per_batch=options.files_per_batch,
        merge_share=options.merge_share,
        table_name=options.table,
    )


def _ingest(options: Namespace) -> None:
    job = _build_ingestion(options, TableStore(build_session(), options.warehouse))
    job.run(options.full_refresh)
    print(f"rows failed per quality rule: {job.quality_counts()['failed']}")


def _seed(options: Namespace) -> None:
    store = TableStore(build_session(), options.warehouse).child(INGESTED)
    if TRANSACTIONS in store.snapshot():
        raise SystemExit("tillwise: the warehouse already holds transactions")
    ledger = Sources.under(options.data).ledger
    seed_transactions(
        store,
        replace(ledger, location=options.ledger or ledger.location).read(store.spark),
    )


def _compact(options: Namespace) -> None:
    months = compact_transactions(
        TableStore(build_session(), options.warehouse).child(INGESTED)
    )
    print(f"months rewritten: {len(months)}")


def _marts(options: Namespace) -> None:
    run = ReportingRun.resolve(options.as_of, options.stamp)
    warehouse = TableStore(build_session(), options.warehouse)
    if options.source:
        refresh_from_catalog(
            options.source, warehouse.child(MARTS), run, options.database
        )
    else:
        report(warehouse.child(INGESTED), warehouse.child(MARTS), run, options.database)


def _run(options: Namespace) -> None:
    run = ReportingRun.resolve(options.as_of, options.stamp)
    warehouse = TableStore(build_session(), options.warehouse)
    _build_ingestion(options, warehouse).run()
    report(warehouse.child(INGESTED), warehouse.child(MARTS), run, options.database)


def _relabel(options: Namespace) -> None:
    store = TableStore(build_session(), options.warehouse).child(INGESTED)
    source = (
        create_rule_source(options.rules)
        if options.rules
        else Sources.under(options.data).rules
    )
    changed_rows = relabel_stored_transactions(
        store, RuleList.load(source.read(store.spark)), options.own_chain
    )
    print(f"rows relabelled: {changed_rows.count()}")


def _withdraw(options: Namespace) -> None:
    run = ReportingRun.resolve(options.as_of, options.stamp)
    warehouse = TableStore(build_session(), options.warehouse)
    changed_rows = withdraw_load(
        _build_ingestion(options, warehouse), Load(options.feed, options.day)
    )
    report(warehouse.child(INGESTED), warehouse.child(MARTS), run, options.database)
    print(
        f"sales per outcome: {dict(changed_rows.groupBy('outcome').count().collect())}"
    )


def _erase(options: Namespace) -> None:
    run = ReportingRun.resolve(options.as_of, options.stamp)
    spark = build_session()
    warehouse = TableStore(spark, options.warehouse)
    streams = [TableStore(spark, root) for root in options.stream]
    members = get_members_to_erase(
        Sources.under(options.data).erasure_requests.read(spark), run.stamp
    )
    for folder in erase_members(
        members, warehouse.child(INGESTED), warehouse.child(MARTS), run, streams
    ):
        print(folder)


def _stream(options: Namespace) -> None:
    STREAMING_JOBS[options.name](
        Sources.under(options.data), TableStore(build_session(), options.store)
    )


def _job(options: Namespace) -> None:
    job = discover_batch_jobs()[options.name]
    try:
        arguments = parse_job_arguments(job, options.set)
    except ValueError as error:
        raise SystemExit(f"tillwise: {error}") from error
    result = job(build_session(), options.data, **arguments)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _list(options: Namespace) -> None:
    for name, job in sorted(discover_batch_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _unused(options: Namespace) -> None:
    for folder in TableStore(build_session(), options.store).superseded_folders(
        options.keep
    ):
        print(folder)


def _data_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--data",
        default=".",
        help="folder of the source tables; for a report, also a warehouse",
    )


def _warehouse_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse",
        required=True,
        help="folder of the transaction table and the marts",
    )


def _labelling_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--rules",
        help="another location for the rule list: a path, a .toml file or table:NAME",
    )
    command.add_argument(
        "--own-chain", default=OWN_CHAIN.merchant_name, help="merchant of all receipts"
    )


def _ingestion_options(command: ArgumentParser) -> None:
    add = command.add_argument
    for source in FEEDS:
        add(
            f"--{source}", help="another location for this source: a path or table:NAME"
        )
    add(
        "--flow-version",
        type=parse_flow_version,
        required=True,
        help="a number from 0; raise it to reread the feeds",
    )
    add(
        "--override-scope",
        choices=list(OverrideScope),
        default=OverrideScope.LATEST_LOAD,
    )
    add(
        "--columns",
        nargs="+",
        default=STANDARD_COLUMNS,
        help="columns of the transaction table",
    )
    add(
        "--table",
        help="catalog name under which to keep a view of the transaction table",
    )
    add("--files-per-batch", type=int, help="most files of each feed per micro-batch")
    add(
        "--merge-share",
        type=float,
        default=MERGE_SHARE,
        help="share of changes at which a month is rewritten",
    )


def _reporting_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of", help="day that recency counts to; blank means today in Asia/Taipei"
    )
    command.add_argument("--stamp", help="run stamp in epoch seconds; blank means now")


def _database_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--database",
        help="catalog database in which to keep a view of each fact and mart",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        action: Callable,
        summary: str,
        *option_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    ingest_options = (
        _data_option,
        _warehouse_option,
        _labelling_options,
        _ingestion_options,
    )
    report_options = _reporting_options, _database_option
    add_command(
        "run",
        _run,
        "ingest new loads, then refresh the marts",
        *ingest_options,
        *report_options,
    )

    ingest = add_command("ingest", _ingest, "ingest new loads", *ingest_options)
    ingest.add_argument(
        "--full-refresh",
        action="store_true",
        help="empty the table and reread the feeds",
    )

    marts = add_command(
        "marts",
        _marts,
        "refresh the marts from the ingested transactions",
        _warehouse_option,
        *report_options,
    )
    marts.add_argument(
        "--source",
        help="catalog name of a transaction table or view to build them from instead",
    )

    relabel_options = _data_option, _warehouse_option, _labelling_options
    add_command(
        "relabel",
        _relabel,
        "give all stored transactions the labels of the rule list",
        *relabel_options,
    )

    withdraw = add_command(
        "withdraw",
        _withdraw,
        "take a faulty load back out",
        *ingest_options,
        *report_options,
    )
    withdraw.add_argument("--feed", choices=[RECEIPT_FEED, INVOICE_FEED], required=True)
    withdraw.add_argument(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="day of the load's stamp in UTC",
    )

    erase_options = _data_option, _warehouse_option, _reporting_options
    erase = add_command(
        "erase",
        _erase,
        "erase members on request, and list the old folders to delete",
        *erase_options,
    )
    erase.add_argument(
        "--stream",
        action="append",
        default=[],
        help="store of a member_month_value stream",
    )

    seed = add_command(
        "seed",
        _seed,
        "start a new warehouse from an existing ledger",
        _data_option,
        _warehouse_option,
    )
    seed.add_argument(
        "--ledger", help="another location for the ledger: a path or table:NAME"
    )

    add_command(
        "compact",
        _compact,
        "merge the pending changes of the transaction table",
        _warehouse_option,
    )

    stream = add_command(
        "stream", _stream, "bring a streaming job up to date", _data_option
    )
    stream.add_argument("name", choices=sorted(STREAMING_JOBS))
    stream.add_argument(
        "--store", required=True, help="folder of this job's tables and progress"
    )

    job = add_command("job", _job, "run a report, audit or model", _data_option)
    job.add_argument(
        "name",
        choices=sorted(discover_batch_jobs()),
        metavar="name",
        help="see the list command",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    job.add_argument(
        "--out", help="new folder for the result; without it the first rows are shown"
    )

    add_command("list", _list, "list the jobs")

    unused = add_command(
        "unused", _unused, "list the folders that a retention job may delete"
    )
    unused.add_argument(
        "--store",
        required=True,
        help="a store, such as a warehouse's subfolder ingested or marts",
    )
    unused.add_argument(
        "--keep", type=int, default=2, help="snapshots that must stay readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the command line). Exit with a one-line error on invalid input."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (FileNotFoundError, InvalidRuleList, SchemaMismatch) as error:
        raise SystemExit(f"tillwise: {error}") from error
