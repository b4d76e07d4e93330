"""Command-line interface: one subcommand per file-based job, plus ``run`` for named queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql.functions import col

from spindlewatch.catalog import get_queries, get_doc_summary
from spindlewatch.functions.rates import PROFILE_SUPPORT, REPORT_SUPPORT, MinimumSupport
from spindlewatch.plans.ingest.archives import (
    run_inferred_load,
    run_model_counts,
    run_stacked_load,
)
from spindlewatch.plans.ingest.nightly import NightlyLoad
from spindlewatch.plans.ingest.quarantine import run_ingest
from spindlewatch.plans.ingest.scans import run_csv_load
from spindlewatch.plans.profiling.dataset import run_profile
from spindlewatch.plans.profiling.headers import run_header_check
from spindlewatch.plans.reliability.reconciliation import run_reconciliation
from spindlewatch.plans.reliability.report import run_failure_report
from spindlewatch.session import build_session
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.archives import extract_zip_files
from spindlewatch.sources.listing import is_csv, list_files, read_header_lines
from spindlewatch.sources.text_lines import build_line_table, scan_lines, scan_listed
from spindlewatch.streaming.ingest import start_file_ingest
from spindlewatch.streaming.runner import StreamTarget
from spindlewatch.workspace import checkpoint, scratch_folder

_ARCHIVE_JOBS = {
    "count": run_model_counts,
    "stack": run_stacked_load,
    "infer": run_inferred_load,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _cmd_report(arguments: Namespace) -> None:
    """Rank drive models by failure rate, alongside their manufacturers."""
    spark = build_session()
    min_support = MinimumSupport(arguments.min_drive_days)
    run_failure_report(
        spark, arguments.input, arguments.output, min_support, also_by_sql=arguments.sql
    )


def _cmd_reconcile(arguments: Namespace) -> None:
    """Write the profile rates, the ranked report and its SQL version, and show any mismatches."""
    lines = scan_lines(build_session(), arguments.input)
    models_df = run_reconciliation(
        lines, arguments.output, MinimumSupport(arguments.min_drive_days)
    )
    models_df.filter("NOT agrees").show(truncate=False)


def _cmd_infer(arguments: Namespace) -> None:
    """Load plain CSV files into a Parquet table, inferring the schema from the data."""
    spark = build_session()
    with scratch_folder(spark) as scratch_dir:
        run_csv_load(
            build_line_table(scan_lines(spark, arguments.input), scratch_dir),
            arguments.output,
        )


def _cmd_profile(arguments: Namespace) -> None:
    """Profile a directory tree of daily files: size, layout, frequent values and summary rates."""
    min_support = MinimumSupport(arguments.min_drive_days)
    run_profile(build_session(), arguments.data, arguments.output, min_support).show(
        vertical=True
    )


def _cmd_check_headers(arguments: Namespace) -> int:
    """List files that are unsafe to read by column position; exit with 1 if there are any."""
    drift_df = run_header_check(
        read_header_lines(build_session(), arguments.data), arguments.output
    )
    return 0 if drift_df.filter("NOT leading_ok").isEmpty() else 1


def _cmd_convert(arguments: Namespace) -> None:
    """Convert CSV files into a typed Parquet table, quarantining invalid lines."""
    spark = build_session()
    files_df = checkpoint(list_files(spark, arguments.data).filter(is_csv(col("path"))))
    with scratch_folder(spark) as scratch_dir:
        lines = build_line_table(scan_listed(files_df, arguments.data), scratch_dir)
        result = run_ingest(lines, arguments.output)
    print(
        f"{result.snapshots.count()} lines loaded, {result.quarantine.count()} quarantined"
    )


def _cmd_load_new(arguments: Namespace) -> None:
    """Incrementally load the daily files that previous runs have not loaded."""
    run_number = NightlyLoad(build_session(), arguments.output).run(arguments.data)
    print(f"run {run_number} finished")


def _cmd_watch(arguments: Namespace) -> None:
    """Ingest CSV files as they arrive, deduplicating records."""
    target = StreamTarget(arguments.output, arguments.every)
    start_file_ingest(build_session(), arguments.data, target).finish()


def _cmd_unzip(arguments: Namespace) -> None:
    """Count models in zipped daily files, union the files by column name, or infer their schema."""
    _ARCHIVE_JOBS[arguments.job](
        extract_zip_files(build_session(), arguments.data), arguments.output
    )


def _cmd_run(arguments: Namespace) -> None:
    """Run a named query on a directory of Parquet tables and save its result as a table."""
    query = get_queries()[arguments.query]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = query(
        build_session(), arguments.data, *([arguments.output] if accepts_output else [])
    )
    write_table(result_df, arguments.output, "result").show()


def _cmd_list(_: Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in get_queries().items():
        print(f"{name:28}{get_doc_summary(query)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "spindlewatch", description="Reliability analytics for drive fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(handler), description=get_doc_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _cmd_report)
    reconcile = add_command("reconcile", _cmd_reconcile)
    report.add_argument(
        "--sql", action="store_true", help="also show the ranking made by SQL"
    )
    profile = add_command("profile", _cmd_profile)
    infer = add_command("infer", _cmd_infer)
    check = add_command("check-headers", _cmd_check_headers)
    convert = add_command("convert", _cmd_convert)
    load_new = add_command("load-new", _cmd_load_new)
    watch = add_command("watch", _cmd_watch)
    watch.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up once and end"
    )
    unzip = add_command("unzip", _cmd_unzip)
    unzip.add_argument("job", choices=_ARCHIVE_JOBS)
    run = add_command("run", _cmd_run)
    run.add_argument(
        "query", choices=get_queries(), metavar="query", help="see the command list"
    )
    add_command("list", _cmd_list)

    glob_parsers = [report, reconcile, infer]
    for subparser in glob_parsers:
        subparser.add_argument(
            "--input", required=True, nargs="+", metavar="GLOB", help="day files"
        )
    dir_parsers = [profile, check, convert, load_new, watch, unzip, run]
    for subparser in dir_parsers:
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the input"
        )
    for subparser in (*glob_parsers, *dir_parsers):
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="where results go"
        )
    support_defaults = {
        report: REPORT_SUPPORT,
        reconcile: REPORT_SUPPORT,
        profile: PROFILE_SUPPORT,
    }
    for subparser, min_support in support_defaults.items():
        subparser.add_argument(
            "--min-drive-days",
            type=int,
            default=min_support.drive_days,
            metavar="N",
            help="rate only the models with this many drive-days (default: %(default)s)",
        )
    return parser
