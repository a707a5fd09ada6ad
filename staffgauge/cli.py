"""Store staffing capacity against budget, on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffgauge.jobs import chain, comparisons, daily, folders, handover, masters
from staffgauge.plans.audits import SCREENED_TABLES
from staffgauge.plans.feeds import Feeds
from staffgauge.queries import (
    estimates,
    feeds,
    people,
    report,
    sheets,
    stores,
    workbooks,
)
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.session import build_session
from staffgauge.sinks.reports import FORMAT_OPTIONS, ReportStore
from staffgauge.sources.exports import (
    REPORT_TABLES,
    STAFF_TABLES,
    FeedError,
    read_export,
)
from staffgauge.sources.files import list_files
from staffgauge.streaming.files import SnapshotTracker, WorkbookIngest
from staffgauge.streaming.leaves import (
    LeaveIntakeMonitor,
    PriorityLeaveTracker,
    StoreGapTracker,
)
from staffgauge.streaming.reports import FolderReportRefresh

log = logging.getLogger(__name__)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``staffgauge.queries``, keyed by name."""
    return {
        name: function
        for module in (report, feeds, workbooks, sheets, people, stores, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Publish the report and its diagnostics for one date, from a folder of exports."""
    daily.run_daily(
        _feeds(spark, args), ReportStore(spark, args.output, args.format), args.as_of
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the missing or incomplete dates in a range."""
    daily.backfill(
        _feeds(spark, args),
        ReportStore(spark, args.output, args.format),
        args.first,
        args.last,
    )


def run_restate(spark: SparkSession, args: Namespace) -> None:
    """Restate a published date with the late-arriving leave records in the input folder."""
    late_feeds = _feeds(spark, args, ["leaves"])
    reports = ReportStore(spark, args.output)
    with reports.publishing(args.as_of):
        reports.write(
            "restatement",
            args.as_of,
            daily.restate(reports, args.as_of, late_feeds.leaves, late_feeds.rules),
        )


def run_folders(spark: SparkSession, args: Namespace) -> None:
    """Publish a report for every folder of spreadsheet files in the input folder."""
    files = _load_input_files(spark, args)
    rules = _rules(args)
    as_of = args.as_of
    reports = ReportStore(
        spark, args.output, split_by="folder" if args.split_folders else None
    )
    ingest_result = folders.validate_folders(files, rules, args.budget_sheet)
    # Fail early so that a mistyped input path cannot overwrite the day's report with an empty one.
    if ingest_result.usable_folders().isEmpty():
        folders.publish_input_check(files, ingest_result, reports, as_of)
        raise FeedError(
            f"No folder is usable; see {reports.path('input_check', as_of)}"
        )
    # Once a date has workbooks, every rerun regenerates them so that consumers are not left with stale ones.
    workbook_options = _get_workbook_options(args) or reports.workbook_settings(as_of)
    with reports.publishing(as_of):
        published = folders.publish_folder_reports(
            files, ingest_result, reports, as_of, rules
        )
        daily.publish_diagnostics(published.person_detail, reports, as_of, ["folder"])
        if args.chain:
            chain.consolidate_reports(published, ingest_result, reports, as_of)
        if args.trace:
            reports.write(
                "source_trace",
                as_of,
                folders.trace_to_cells(ingest_result, as_of, rules),
            )
        if workbook_options:
            handover.export_workbooks(
                published, ingest_result.checks, reports, as_of, **workbook_options
            )


def run_deliver(spark: SparkSession, args: Namespace) -> None:
    """Export a date's published folder reports as workbooks, or resume an interrupted export."""
    reports = ReportStore(spark, args.output)
    workbook_options = (
        _get_workbook_options(args) or reports.workbook_settings(args.as_of) or {}
    )
    handover.export_published(reports, args.as_of, **workbook_options)


def run_drift(spark: SparkSession, args: Namespace) -> None:
    """Publish the drift between each feed's latest and previous exports, for every folder in the input folder."""
    ReportStore(spark, args.output).write(
        "export_drift",
        args.as_of,
        comparisons.export_drift(_load_input_files(spark, args)),
    )


def run_fallbacks(spark: SparkSession, args: Namespace) -> None:
    """Publish the last valid export of each feed whose latest is invalid, for every folder in the input folder."""
    fallbacks = comparisons.export_fallbacks(_load_input_files(spark, args))
    ReportStore(spark, args.output).write("export_fallbacks", args.as_of, fallbacks)


def run_locate(spark: SparkSession, args: Namespace) -> None:
    """Print the path of each table published for a date, and any unused run folders."""
    reports = ReportStore(spark, args.output)
    for table in sorted(reports.tables(args.as_of)):
        print(table, reports.path(table, args.as_of), sep="\t")
    for path in reports.unused_runs(args.as_of) + reports.workbooks.abandoned_drafts():
        print("(unused)", path, sep="\t")


def run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the raw rows rejected during cleaning, with their rejection reasons."""
    daily.publish_quarantine(
        _feeds(spark, args, SCREENED_TABLES),
        ReportStore(spark, args.output),
        args.as_of,
    )


def run_upsert_hr(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of HR rows into the master table of titles and overrides."""
    masters.HrMaster(spark, args.output).upsert(
        read_export(spark, args.input, "raw_hr")
    )


def run_merge_rosters(spark: SparkSession, args: Namespace) -> None:
    """Merge the new exports of a roster archive into the stored assignment history."""
    masters.AssignmentHistory(spark, args.output).merge_archive(
        Feeds.read(spark, args.input, ["roster_archive"])
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream leave exports (Parquet) or folders of spreadsheet files as they arrive in the input folder."""
    job = STREAM_JOBS[args.job](spark, args)
    if job.export == "workbooks" and not args.from_table:
        job.follow_folders(args.input, args.every, args.quiet_seconds)
    else:
        job.run(job.watch(args.input), args.every)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of exports, and write its result to a new Parquet folder."""
    query_kwargs = {"as_of": args.as_of} if args.as_of else {}
    get_builtin_queries()[args.name](spark, args.input, **query_kwargs).write.parquet(
        args.output
    )


STREAM_JOBS = {
    "ingest": lambda spark, args: WorkbookIngest(spark, args.output),
    "snapshots": lambda spark, args: SnapshotTracker(spark, args.output),
    "folder-reports": lambda spark, args: _build_folder_report_job(spark, args),
    "leave-intake": lambda spark, args: LeaveIntakeMonitor(
        spark, args.output, _rules(args)
    ),
    "priority-leave": lambda spark, args: PriorityLeaveTracker(
        spark, args.output, args.as_of, _rules(args)
    ),
    "store-gap": lambda spark, args: StoreGapTracker(
        spark,
        args.output,
        args.as_of,
        Feeds.read(spark, args.feeds, STAFF_TABLES, _rules(args), args.budget_sheet),
    ),
}


def build_parser() -> ArgumentParser:
    date_opts, format_opts, source_opts, rule_opts, workbook_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    date_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="evaluation date (today)",
    )
    format_opts.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    source_opts.add_argument(
        "--from-table",
        action="store_true",
        help="take spreadsheet files from a workbooks table",
    )
    rule_opts.add_argument(
        "--long-leave-days", type=int, default=DEFAULT_RULES.long_leave_days
    )
    rule_opts.add_argument(
        "--collapse-duplicates",
        action="store_true",
        help="count each person once per store",
    )
    rule_opts.add_argument(
        "--hr-titles-only",
        action="store_true",
        help="never fall back on the roster's titles",
    )
    workbook_opts.add_argument(
        "--workbooks",
        action="store_true",
        help="keep each folder's report as .xlsx at a fixed path",
    )
    workbook_opts.add_argument(
        "--readers-headers",
        action="store_true",
        help="write those under the readers' headers",
    )
    feed_opts = ArgumentParser(add_help=False, parents=[rule_opts])
    feed_opts.add_argument(
        "--budget-sheet", help="use this budget sheet instead of the latest month's"
    )

    parser = ArgumentParser(prog="staffgauge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit does not give one"
    )
    parser.set_defaults(budget_sheet=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, reads_input: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        if reads_input:
            subparser.add_argument("--input", required=True)
        subparser.add_argument("--output", required=True)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", run_daily, date_opts, format_opts, feed_opts)
    backfill_parser = add_command("backfill", run_backfill, format_opts, feed_opts)
    backfill_parser.add_argument("--first", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last", type=date.fromisoformat, required=True)
    add_command("restate", run_restate, date_opts, rule_opts)
    folders_parser = add_command(
        "folders", run_folders, date_opts, source_opts, feed_opts, workbook_opts
    )
    folders_parser.add_argument(
        "--trace",
        action="store_true",
        help="also publish the source rows behind every FTE",
    )
    folders_parser.add_argument(
        "--chain", action="store_true", help="also merge the folders into one report"
    )
    folders_parser.add_argument(
        "--split-folders",
        action="store_true",
        help="give each folder its own output files",
    )
    add_command("drift", run_drift, date_opts, source_opts)
    add_command("fallbacks", run_fallbacks, date_opts, source_opts)
    add_command("deliver", run_deliver, date_opts, workbook_opts, reads_input=False)
    add_command("locate", run_locate, date_opts, reads_input=False)
    add_command("quarantine", run_quarantine, date_opts, feed_opts)
    add_command("upsert-hr", run_upsert_hr)
    add_command("merge-rosters", run_merge_rosters)
    stream_parser = add_command(
        "stream", run_stream, date_opts, source_opts, feed_opts, workbook_opts
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--quiet-seconds",
        type=float,
        default=0,
        help="let files written to this recently wait",
    )
    stream_parser.add_argument(
        "--feeds", help="folder of the other exports, for store-gap"
    )
    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="replaces the date in the query's signature",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is run_stream and args.job == "store-gap" and not args.feeds:
        parser.error("store-gap needs --feeds")
    if (
        args.run is run_query
        and args.as_of
        and not _accepts_as_of(get_builtin_queries()[args.name])
    ):
        parser.error(f"{args.name} has no evaluation date")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staffgauge").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except FeedError as error:
        log.error("%s", error)
        return 1
    return 0


def _accepts_as_of(query: Callable) -> bool:
    return "as_of" in inspect.signature(query).parameters


def _rules(args: Namespace) -> Rules:
    return Rules(
        long_leave_days=args.long_leave_days,
        collapse_duplicates=args.collapse_duplicates,
        roster_title_fallback=not args.hr_titles_only,
    )


def _get_workbook_options(args: Namespace) -> dict | None:
    if args.readers_headers:
        return {"headers": handover.DISPLAY_HEADERS}
    return {"headers": None} if args.workbooks else None


def _build_folder_report_job(
    spark: SparkSession, args: Namespace
) -> FolderReportRefresh:
    workbook_options = _get_workbook_options(args)
    export_kwargs = (
        {"delivery": ReportStore(spark, args.output).workbooks, **workbook_options}
        if workbook_options
        else {}
    )
    return FolderReportRefresh(
        spark, args.output, args.as_of, _rules(args), args.budget_sheet, **export_kwargs
    )


def _load_input_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_export(spark, args.input, "workbooks")
        if args.from_table
        else list_files(spark, args.input)
    )


def _feeds(
    spark: SparkSession, args: Namespace, tables: Sequence[str] = REPORT_TABLES
) -> Feeds:
    return Feeds.read(spark, args.input, tables, _rules(args), args.budget_sheet)
