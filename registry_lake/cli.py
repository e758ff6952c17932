"""Command-line interface to load and maintain a data lake, or run a query on a dataset."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from registry_lake.errors import RegistryError
from registry_lake.loading import gate
from registry_lake.loading.runs import STAGES, run_archives
from registry_lake.maintenance.retention import retain_month_end_snapshots
from registry_lake.maintenance.rollback import roll_back_load
from registry_lake.plans import gold
from registry_lake.rules import Rules
from registry_lake.schemas import COMPANY_LAYOUT, PARTNER_LAYOUT
from registry_lake.session import build_session
from registry_lake.sources.archives import resolve_archives
from registry_lake.sources.database import SETTINGS_PREFIX, Database
from registry_lake.sources.publishing import Publication
from registry_lake.storage.lake import Lake, catalog_name, declare

QUERY_PACKAGES = (
    "estimates",
    "history",
    "loading",
    "maintenance",
    "models",
    "network",
    "quality",
    "reports",
    "sources",
    "streaming",
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every registry package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"registry_lake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _get_timestamp_and_rules(args: argparse.Namespace) -> tuple[datetime, Rules]:
    run_timestamp = args.stamp or datetime.now()
    print(
        f"Run stamp {run_timestamp.isoformat()}; pass it as --stamp to resume this run.",
        file=sys.stderr,
    )
    return run_timestamp, Rules(newest_wins=args.newest_wins)


def _run(args: argparse.Namespace) -> None:
    run_timestamp, rules = _get_timestamp_and_rules(args)
    for report in run_archives(
        build_session(),
        args.input,
        args.lake,
        run_timestamp,
        args.stages,
        args.strict,
        rules,
    ):
        print(json.dumps(asdict(report)))


def _admit(args: argparse.Namespace) -> None:
    lake = Lake(build_session(), args.lake)
    archives = resolve_archives(
        lake.spark,
        {COMPANY_LAYOUT.kind: args.companies, PARTNER_LAYOUT.kind: args.partners},
    )
    _, reports = gate.admit(lake, archives, *_get_timestamp_and_rules(args))
    for report in reports:
        print(json.dumps(asdict(report)))


def _withdraw(args: argparse.Namespace) -> None:
    print(
        json.dumps(
            roll_back_load(
                Lake(build_session(), args.lake),
                args.load,
                *_get_timestamp_and_rules(args),
            )
        )
    )


def _publish(args: argparse.Namespace) -> None:
    lake = Lake(build_session(), args.lake)
    if not lake.spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise RegistryError(f"Set {SETTINGS_PREFIX}url to the database to publish to.")
    database = Database.from_session(lake.spark)
    for table in (lake.silver_companies, lake.gold_companies):
        print(
            json.dumps(
                Publication(database, table.spec, table.snapshot(args.as_of))
                .send()
                ._asdict()
            )
        )


def _report(args: argparse.Namespace) -> None:
    _write_or_show(
        gold.report(
            Lake(build_session(), args.lake).gold_companies.snapshot(args.as_of)
        ),
        args.output,
    )


def _declare(args: argparse.Namespace) -> None:
    for table in Lake(build_session(), args.lake).tables:
        declare(table, args.prefix)
        print(catalog_name(table, args.prefix))


def _thin(args: argparse.Namespace) -> None:
    lake = Lake(build_session(), args.lake)
    for table in (lake.silver_companies, lake.silver_partners):
        retain_month_end_snapshots(table)
        for path in table.expired_files():
            print(path)


def _query(args: argparse.Namespace) -> None:
    _write_or_show(
        available_queries()[args.name](build_session(), args.dataset), args.output
    )


def _queries(args: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _wall_clock(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "stamps are wall-clock times and take no time zone"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="registry-lake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output_help = (
        "a new folder for the result as Parquet; without it, the first rows are shown"
    )

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command(
        "run", _run, "take delivered archives through bronze, silver and gold"
    )
    run.add_argument(
        "input", help="a folder of ZIP files, or a dataset with a zip_archives table"
    )
    run.add_argument("lake", help="the lake's folder, made if it is missing")
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        metavar="STAGE",
        help="run only these",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad or missing archives and unconvertible values",
    )

    ingest = add_command(
        "admit",
        _admit,
        "run all stages on the named archives, but only if every one is sound",
    )
    ingest.add_argument("lake", help="the lake's folder, made if it is missing")
    for kind in ("companies", "partners"):
        ingest.add_argument(
            f"--{kind}",
            nargs="+",
            default=[],
            metavar="PATH",
            help="paths or glob patterns",
        )

    rollback = add_command(
        "withdraw",
        _withdraw,
        "take a bad load out of bronze, and correct silver and gold",
    )
    rollback.add_argument("lake")
    rollback.add_argument(
        "load", type=_wall_clock, help="the load's stamp in ISO format"
    )

    for command in (run, ingest, rollback):
        command.add_argument(
            "--stamp",
            type=_wall_clock,
            help="the run stamp in ISO format; by default, now",
        )
        command.add_argument(
            "--newest-wins",
            action="store_true",
            help="let later loads replace earlier ones in silver",
        )

    publish = add_command(
        "publish",
        _publish,
        "send gold and the silver companies to the database of the Spark settings",
    )
    publish.add_argument("lake")
    publish.add_argument(
        "--as-of", type=_wall_clock, help="a past instant in ISO format"
    )

    report = add_command("report", _report, "give the final company report")
    report.add_argument("lake")
    report.add_argument(
        "--as-of", type=_wall_clock, help="a past instant in ISO format"
    )
    report.add_argument("--output", help=output_help)

    register_tables = add_command(
        "declare", _declare, "declare the lake's tables in the session's catalog"
    )
    register_tables.add_argument("lake")
    register_tables.add_argument(
        "--prefix", default="", help="put before the layer names"
    )

    add_command(
        "thin",
        _thin,
        "retire superseded silver snapshots and list the files that may go",
    ).add_argument("lake")

    query = add_command("query", _query, "run one query on a dataset")
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("dataset", help="a folder of Parquet tables")
    query.add_argument("--output", help=output_help)

    add_command("queries", _queries, "list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("registry_lake").setLevel(logging.INFO)
    try:
        args.action(args)
    except RegistryError as error:
        sys.exit(str(error))
