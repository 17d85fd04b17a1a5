"""The command line: build an inventory, keep it current, check its input, or run a query."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ipcensus import storage
from ipcensus.errors import CensusError, StaleResult
from ipcensus.operators import file_audit, inventory
from ipcensus.plans import publish, staged
from ipcensus.queries.catalog import QUERIES
from ipcensus.session import build_session
from ipcensus.sources import logs
from ipcensus.sources.tree import list_tree
from ipcensus.streaming.file_inventory import FILES_PER_BATCH, FileInventory

MEASURES = {
    "none": (),
    "traffic": inventory.TRAFFIC_MEASURES,
    "files": inventory.FILE_COUNT_MEASURES,
}

# Name reports need only the file listing; content reports read the log files.
NAME_REPORTS = {"names": file_audit.classify_names, "gaps": file_audit.missing_parts}
CONTENT_REPORTS = {
    "files": file_audit.audit,
    "headers": file_audit.header_variants,
    "ragged": file_audit.ragged_records,
    "funnel": file_audit.reduction_funnel,
}

# EX_USAGE from sysexits.h; argparse's default of 2 already means a missing output directory.
USAGE_EXIT_CODE = 64

log = logging.getLogger(__name__)


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> None:
        self.exit(USAGE_EXIT_CODE, f"{self.format_usage()}{self.prog}: {message}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = _ArgumentParser(prog="ipcensus", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    log_levels = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
    parser.add_argument("--log-level", choices=log_levels, default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command("run", _run_inventory)
    run.add_argument("input_dir", help="root of the log tree; not read in collect mode")
    run.add_argument("output_dir", help="an existing folder; may be the input folder")
    run.add_argument(
        "--mode", choices=list(staged.Mode), default=staged.Mode.REDUCE_COLLECT
    )
    run.add_argument(
        "--measures", choices=MEASURES, default="none", help="values kept per pair"
    )
    run.add_argument(
        "--workers", type=int, default=1, help="shares that the files are split into"
    )
    run.add_argument(
        "--first-worker", type=int, default=0, help="first share of this run, from 0"
    )
    run.add_argument(
        "--last-worker", type=int, help="last share of this run; by default the last"
    )
    run.add_argument(
        "--sharing", choices=list(staged.Sharing), default=staged.Sharing.HASH
    )
    run.add_argument("--cycle", help="a label common to the runs that belong together")
    run.add_argument(
        "--trace-to", help="a table for what became of each path, and its worker"
    )

    parts = add_command("parts", _run_parts)
    listing = add_command("listing", _run_listing)
    for subparser in (parts, listing):
        subparser.add_argument("input_dir")
        subparser.add_argument("result_dir", help="a folder that does not exist yet")
    parts.add_argument(
        "--replace",
        action="store_true",
        help="publish a new edition of a folder made this way",
    )

    sites = add_command("sites", _run_sites)
    update = add_command("update", _run_update)
    for subparser in (sites, update):
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir", help="an existing folder")
    update.add_argument(
        "--state-dir", required=True, help="where progress and pairs are kept"
    )
    update.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    for subparser in (run, update):
        subparser.add_argument(
            "--set-aside-to", help="a new folder for what was ignored, as Parquet"
        )

    report = add_command("report", _run_report)
    report.add_argument("name", choices=[*NAME_REPORTS, *CONTENT_REPORTS])
    report.add_argument("input_dir")

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    query.add_argument("data_dir", help="the folder that holds the Parquet tables")
    for subparser in (report, query):
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, help="print only so many rows, instead of all"
        )

    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(options.log_level)
    try:
        options.action(options)
    except CensusError as error:
        log.critical("%s", error)
        return error.exit_status
    return 0


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _report_publication(
    publication: publish.Publication | None, options: argparse.Namespace
) -> None:
    if publication is None:
        return
    log.info("%s: %s", publication.location, publication.outcome)
    if options.set_aside_to is not None and publication.set_aside is not None:
        publication.set_aside.write.parquet(options.set_aside_to)
        log.info("%s lists what was set aside", options.set_aside_to)
    if publication.outcome is publish.Outcome.ABSENT and storage.exists(
        publication.location
    ):
        raise StaleResult(f"{publication.location} is left over from an earlier run")


def _show_or_save(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save_to is not None:
        result_df.write.parquet(options.save_to)
        return
    display_df = result_df if options.rows is None else result_df.limit(options.rows)
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(display_df.columns)
    writer.writerows(display_df.toLocalIterator())


def _run_inventory(options: argparse.Namespace) -> None:
    """Publish the inventory of a log tree as Combined.csv, at once or in stages."""
    last_worker = (
        options.workers - 1 if options.last_worker is None else options.last_worker
    )
    run = staged.Run(
        options.input_dir,
        options.output_dir,
        workers=options.workers,
        own_workers=range(options.first_worker, last_worker + 1),
        measures=MEASURES[options.measures],
        sharing=staged.Sharing(options.sharing),
        cycle=options.cycle,
        trace_table=options.trace_to,
    )
    _report_publication(
        staged.run_inventory(_get_session(options), run, options.mode), options
    )


def _run_parts(options: argparse.Namespace) -> None:
    """Publish the inventory of a log tree as a folder of ordered CSV files."""
    reduction = inventory.reduce_listing(
        logs.list_logs(_get_session(options), options.input_dir)
    )
    publish.warn_about_ignored(reduction)
    if options.replace:
        log.info(
            "%s is in force", publish.replace_parts(reduction.pairs, options.result_dir)
        )
    else:
        publish.publish_parts(reduction.pairs, options.result_dir)


def _run_listing(options: argparse.Namespace) -> None:
    """Export every record of the top-level CSV files, sorted but unchecked."""
    publish.export_listing(_get_session(options), options.input_dir, options.result_dir)


def _run_sites(options: argparse.Namespace) -> None:
    """Publish one inventory for each top-level folder of a log tree."""
    publish.require_output_folder(options.output_dir)
    files = logs.read_tree(_get_session(options), options.input_dir)
    publish.publish_sites(files, options.output_dir).groupBy("outcome").count().show()


def _run_update(options: argparse.Namespace) -> None:
    """Read only the logs that have landed since the last update, then publish."""
    publish.require_output_folder(options.output_dir)
    job = FileInventory(_get_session(options), options.input_dir, options.state_dir)
    job.catch_up(options.files_per_batch)
    _report_publication(job.publish(options.output_dir), options)


def _run_report(options: argparse.Namespace) -> None:
    """Show or save a report on the files of a log tree."""
    spark = _get_session(options)
    if options.name in NAME_REPORTS:
        report_df = NAME_REPORTS[options.name](
            list_tree(spark, options.input_dir).files
        )
    else:
        report_df = CONTENT_REPORTS[options.name](
            logs.read_tree(spark, options.input_dir)
        )
    _show_or_save(report_df, options)


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query and show or save its result."""
    _show_or_save(
        QUERIES[options.name](_get_session(options), options.data_dir), options
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
