"""Command-line interface: ``python -m stakeline <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import labels
from stakeline.operators.causes import EVENT_CAUSES
from stakeline.operators.paging import Cursor, read_page
from stakeline.operators.selection import NEXT_PAGE_ROWS, Search
from stakeline.plans import follow_ups, incremental, jobs
from stakeline.plans.publication import refresh_publication, revise_report
from stakeline.plans.rebuild import FOLLOW_UPS, JOBS, load_finished_jobs, rebuild
from stakeline.plans.refilings import apply_refilings
from stakeline.plans.run import Run
from stakeline.plans.study import Study
from stakeline.queries import (
    basic_model,
    dashboard,
    holders,
    learned,
    refined_model,
    registers,
    report,
)
from stakeline.session import build_session
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.registers import Registers
from stakeline.sources.schemas import NORWEGIAN_FIELD_NAMES
from stakeline.sources.store import TableStore
from stakeline.streaming import tables
from stakeline.streaming.live_table import LiveTable, read_raw_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        registers,
        holders,
        basic_model,
        refined_model,
        report,
        dashboard,
        learned,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}
SINGLE_JOBS = {job.__name__: job for job in (*JOBS, *FOLLOW_UPS)}
# Maps each live table to its raw source table.
STREAM_INPUTS = {
    "aid_totals": "aid_awards",
    "latest_establishments": "establishment_snapshots",
    "parent_changes": "establishment_snapshots",
    "foreign_shares": "holdings",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stakeline").setLevel(logging.INFO)
    args.command(args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        "stakeline", description="Ownership and control analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_run_options: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if with_run_options:
            subparser.add_argument(
                "--input", required=True, help="folder with the raw registers"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for tables and report"
            )
            subparser.add_argument(
                "--settings", type=Path, help="JSON file with fields of Settings"
            )
            subparser.add_argument(
                "--norwegian-names",
                action="store_true",
                help="CSV and JSON deliveries have the Norwegian registers' own field names",
            )
            subparser.add_argument(
                "--single-line-holdings",
                action="store_true",
                help="no shareholder row spans lines, so that many tasks can share one CSV file",
            )
        return subparser

    subparser = add_command("rebuild", _rebuild)
    subparser.add_argument(
        "--fresh", action="store_true", help="also repeat finished jobs"
    )

    subparser = add_command("job", _job)
    subparser.add_argument("name", choices=SINGLE_JOBS)

    for subparser in (
        add_command("add-year", _add_year),
        add_command("revise", _revise),
    ):
        subparser.add_argument("year", type=int)
        subparser.add_argument(
            "delivery", help="that year's shareholder CSV file or folder"
        )

    subparser = add_command("refile", _refile)
    subparser.add_argument("year", type=int)
    subparser.add_argument(
        "delivery", help="CSV file or folder with whole filings for that year"
    )

    subparser = add_command("publish", _publish)
    subparser.add_argument(
        "--delivery", help="folder with new register data, laid out as the input"
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--name",
        default=jobs.ALL_EVENTS_EXPORT,
        help="the folder to write below export/",
    )
    search_parser = add_command("search", _search, with_run_options=False)
    search_parser.add_argument(
        "--output", required=True, help="folder for tables and report"
    )
    search_parser.add_argument(
        "--sort", default="company_name", help="any column of the event table"
    )
    search_parser.add_argument("--descending", action="store_true")
    search_parser.add_argument(
        "--after", type=Cursor.from_token, help="the cursor below the last page"
    )
    for subparser in (export_parser, search_parser):
        subparser.add_argument("--year", type=int)
        subparser.add_argument("--cause", choices=EVENT_CAUSES)
        subparser.add_argument("--employers-only", action="store_true")
        subparser.add_argument(
            "--region", nargs=2, metavar=("LEVEL", "CODE"), help="say, county 02"
        )
        subparser.add_argument("--text", default="")

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAM_INPUTS)
    subparser.add_argument("inbox", help="folder in which Parquet files arrive")
    subparser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )

    subparser = add_command("query", _query, with_run_options=False)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "--input", required=True, help="folder with the raw registers"
    )
    subparser.add_argument(
        "--output", help="store the whole result as answers/<name> in this folder"
    )
    subparser.add_argument(
        "--rows", type=int, default=40, help="how many rows to print"
    )

    subparser = add_command("locate", _locate, with_run_options=False)
    subparser.add_argument("name", help="as in: report/events")
    subparser.add_argument("--edition", type=int, help="as it was in that edition")
    subparser.add_argument(
        "--output", required=True, help="folder for tables and report"
    )

    add_command("list", _list, with_run_options=False)
    return parser


def _rebuild(args: argparse.Namespace) -> None:
    """Run all jobs from the registers to the report, resuming an interrupted run."""
    rebuild(_create_run(args), resume=not args.fresh).show(vertical=True)


def _job(args: argparse.Namespace) -> None:
    """Run one job."""
    run = _create_run(args)
    job = SINGLE_JOBS[args.name]
    if job in FOLLOW_UPS:
        load_finished_jobs(run)
    job(run)


def _add_year(args: argparse.Namespace) -> None:
    """Add or correct one shareholder year in the stored refined model."""
    run = _create_run(args)
    study = run.study
    holdings_df = study.registers.holdings_from({args.year: args.delivery})
    incremental.add_income_year(
        run.store, args.year, holdings_df, study.registers, study.settings
    )


def _revise(args: argparse.Namespace) -> None:
    """Propagate one shareholder year to the report and count the changed events."""
    run = _create_run(args)
    holdings_df = run.study.registers.holdings_from({args.year: args.delivery})
    revise_report(run, args.year, holdings_df).groupBy(
        "income_year", "revision"
    ).count().show()


def _refile(args: argparse.Namespace) -> None:
    """Apply corrected filings to the stored refined model and show the control changes."""
    run = _create_run(args)
    apply_refilings(
        run, run.study.registers.holdings_from({args.year: args.delivery})
    ).show()


def _publish(args: argparse.Namespace) -> None:
    """Publish the report, documents, dashboard and export as one edition, with any new data."""
    delivered_tables = (
        _load_registers(args, args.delivery).tables() if args.delivery else {}
    )
    edition = refresh_publication(_create_run(args), **delivered_tables)
    print(f"edition {edition} is current")


def _export(args: argparse.Namespace) -> None:
    """Export all events, or a filtered subset, as CSV for a spreadsheet."""
    run = _create_run(args)
    load_finished_jobs(run)
    jobs.export_events_csv(run, _build_search(args), args.name)


def _search(args: argparse.Namespace) -> None:
    """Search the stored index and show one page of matching events."""
    index = follow_ups.open_search_index(TableStore(_get_session(), args.output))
    cursor = args.after or Cursor(args.sort, args.descending)
    page_df, next_cursor = read_page(index.find(_build_search(args)), cursor)
    display_columns = [
        "row_no",
        "income_year",
        "company_id",
        "company_name",
        "owner_label",
        cursor.column,
    ]
    page_df.select(*dict.fromkeys(display_columns)).orderBy("row_no").show(
        NEXT_PAGE_ROWS, truncate=False
    )
    if next_cursor:
        print(f"next page: --after {next_cursor.token()}")


def _stream(args: argparse.Namespace) -> None:
    """Update a live table from newly arrived files."""
    table = _build_live_table(_create_run(args), args.name, args.inbox)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    table.start(**trigger).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run one predefined query with the default settings."""
    spark = _get_session()
    result_df = QUERIES[args.name](spark, args.input)
    if args.output:
        result_df = TableStore(spark, args.output).write(
            f"answers/{args.name}", result_df
        )
    result_df.show(args.rows, truncate=False)


def _locate(args: argparse.Namespace) -> None:
    """Print the folders that hold the current files of a stored table, export or model."""
    store = TableStore(_get_session(), args.output)
    if args.edition:
        store = store.edition(args.edition)
    if not store.version(args.name):
        raise SystemExit(f"{args.output} holds no finished {args.name}")
    print(*store.paths(args.name), sep="\n")


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30}{query.__doc__}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_run(args: argparse.Namespace) -> Run:
    settings = DEFAULT_SETTINGS
    if args.settings:
        settings = Settings.from_json(
            json.loads(args.settings.read_text(encoding="utf-8"))
        )
    return Run(Study(_load_registers(args, args.input), settings), args.output)


def _load_registers(args: argparse.Namespace, input_dir: str) -> Registers:
    field_names = NORWEGIAN_FIELD_NAMES if args.norwegian_names else None
    return Registers(_get_session(), input_dir, field_names, args.single_line_holdings)


def _build_search(args: argparse.Namespace) -> Search:
    region = tuple(args.region) if args.region else None
    return Search(args.year, args.cause, args.employers_only, region, args.text)


def _build_live_table(run: Run, name: str, source_dir: str) -> LiveTable:
    study = run.study
    path = run.store.folder.child(f"live/{name}")
    stream_df = read_raw_stream(study.spark, source_dir, STREAM_INPUTS[name])
    if name == "aid_totals":
        return tables.aid_totals(
            stream_df, labels.get_payroll_tax_schemes(study.code_labels), path
        )
    if name == "parent_changes":
        return tables.parent_changes(stream_df, study.legal_forms, path, study.settings)
    if name == "foreign_shares":
        return tables.foreign_shares(stream_df, study.legal_forms, path, study.settings)
    return tables.latest_establishments(stream_df, path)
