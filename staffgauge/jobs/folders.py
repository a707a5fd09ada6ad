"""Build reports directly from spreadsheet files for any number of input folders in one run.

Folders are processed independently: records never join across folders, and a failed folder does not block others.
"""

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from staffgauge.jobs.daily import Report, publish_report
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.provenance import source_trace
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import land
from staffgauge.session import run_concurrently
from staffgauge.sinks.problems import log_problems, save_check_results
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources import conform
from staffgauge.sources.files import (
    match_feed,
    get_latest_snapshot,
    filter_selected_files,
)
from staffgauge.sources.layouts import REPORT_LAYOUTS, STORE_BUDGET
from staffgauge.sources.workbooks import (
    extract_grid,
    extract_file_outcomes,
    scan_workbooks,
)

FILE_KEYS = ["folder", "file_name"]
CHECK_COLUMNS = ("folder", "table_name", "file_name", "problem", "status", "folder_ok")


class IngestResult(NamedTuple):
    """The cell ``grid`` of each feed's latest file, and the validation ``checks`` (one row per folder and table)."""

    grid: DataFrame
    checks: DataFrame

    def usable_folders(self) -> DataFrame:
        return self.checks.filter("folder_ok").select("folder").distinct()


def select_latest_files(files: DataFrame, path: str) -> DataFrame:
    """Write the ``get_latest_snapshot`` result to ``path`` and return it. A missing feed file fails its folder."""
    problem = expr("IF(candidates = 0, 'no_file', NULL)")
    checks = get_latest_snapshot(files).withColumns(
        {"table_name": col("feed"), "problem": problem}
    )
    return save_check_results(conform.with_status(checks), "folder", path).drop(
        "table_name", "problem", "status"
    )


def ingest_workbooks(files: DataFrame, path: str) -> DataFrame:
    """Decode all files into a new Parquet table and return it. Unreadable files are included with a failure reason."""
    decoded = scan_workbooks(files)
    decoded.write.parquet(path, partitionBy="kind")
    return files.sparkSession.read.schema(decoded.schema).parquet(path)


def validate_folders(
    files: DataFrame, rules: Rules = DEFAULT_RULES, budget_sheet: str | None = None
) -> IngestResult:
    """Decode and validate each feed's latest file. There is no fallback to an older file if the latest is invalid."""
    latest_files = land(get_latest_snapshot(files), "chosen")
    decoded = land(scan_workbooks(filter_selected_files(files, latest_files)), "grid")
    return validate_decoded_files(latest_files, decoded, rules, budget_sheet)


def validate_decoded_files(
    chosen: DataFrame, decoded: DataFrame, rules: Rules, budget_sheet: str | None = None
) -> IngestResult:
    """Validate the ``decoded`` files selected by ``get_latest_snapshot``.

    ``budget_sheet`` overrides the latest month's sheet. A folder without that sheet fails with "no_sheet".
    """
    overrides = (
        {}
        if budget_sheet is None
        else {STORE_BUDGET: replace(STORE_BUDGET, wanted_sheet=budget_sheet)}
    )
    grid = extract_grid(decoded)
    layouts = [overrides.get(layout, layout) for layout in REPORT_LAYOUTS]
    expected = chosen.join(
        conform.build_layout_table(chosen.sparkSession, layouts), "feed"
    )
    tables = (
        expected.select(*FILE_KEYS, "table_name", "modified_at")
        .join(extract_file_outcomes(decoded), FILE_KEYS, "left")
        .join(
            conform.locate_tables(grid, layouts, FILE_KEYS, rules),
            [*FILE_KEYS, "table_name"],
            "left",
        )
    )
    problem = """CASE WHEN file_name IS NULL THEN 'no_file'
                      WHEN reason IS NOT NULL THEN 'unreadable'
                      WHEN sheet IS NULL THEN 'no_sheet'
                      ELSE problem END"""
    checks = conform.with_status(tables.withColumn("problem", expr(problem)))
    folder_ok = expr("every(status != 'failed') OVER (PARTITION BY folder)")
    return IngestResult(grid, land(checks.withColumn("folder_ok", folder_ok), "checks"))


def rejection_findings(files: DataFrame, ingested: IngestResult) -> DataFrame:
    """List the unmatched files, available sheets or actual headers for each table with a validation problem."""
    rejected = ingested.checks.filter("problem IS NOT NULL")
    unmatched = files.filter(isnull(match_feed())).join(
        rejected.filter("problem = 'no_file'"), "folder", "left_semi"
    )
    unmatched = unmatched.groupBy("folder").agg(
        expr("sort_array(collect_set(file_name)) AS strays")
    )
    sheets = conform.list_sheets(
        ingested.grid.join(rejected, FILE_KEYS, "left_semi"), FILE_KEYS
    ).groupBy(*FILE_KEYS)
    sheets = sheets.agg(
        expr("sort_array(collect_list(struct(sheet_index, sheet))).sheet AS sheets")
    )
    resolved = (
        "sort_array(filter(map_entries(positions), field -> field.value IS NOT NULL))"
    )

    def finding_expr(name: str, values: str, problem: str) -> str:
        return f"coalesce(IF(problem = '{problem}', {values}, NULL), array()) AS {name}"

    return (
        rejected.join(unmatched, "folder", "left")
        .join(sheets, FILE_KEYS, "left")
        .selectExpr(
            *CHECK_COLUMNS[:-1],
            finding_expr("stray_files", "strays", "no_file"),
            "coalesce(sheets, array()) AS sheets_found",
            "sheet",
            "header_row",
            finding_expr(
                "headers_found", "array_remove(headers, '')", "missing_columns"
            ),
            finding_expr(
                "fields_found",
                f"transform({resolved}, f -> f.key || '=' || headers[f.value])",
                "missing_columns",
            ),
            finding_expr(
                "missing_fields", "split(missing_fields, ',')", "missing_columns"
            ),
        )
    )


def extract_folder_feeds(ingested: IngestResult, rules: Rules = DEFAULT_RULES) -> Feeds:
    """Extract the raw tables for all usable folders from the grid in a single pass.

    Extra roster columns vary by folder, so they are stored as arrays of headers and values.
    """
    fields = conform.get_field_names(*REPORT_LAYOUTS)
    common_columns = ["folder", "src_row"]
    unmapped = conform.unmapped_columns(keep_empty=True)
    roster_extras = [
        when(expr("table_name = 'roster'"), column).alias(name)
        for name, column in unmapped.items()
    ]
    extracted = conform.extract_data_rows(
        ingested.grid, ingested.checks.filter("folder_ok"), fields, FILE_KEYS
    )
    rows = land(
        extracted.select(
            *common_columns, "sheet", *fields, *roster_extras, "table_name"
        ),
        "feeds",
        "table_name",
    )
    extra_columns = {"roster": list(unmapped), "store_budget": ["sheet"]}
    raw_tables = {
        layout.table_name: rows.filter(f"table_name = '{layout.table_name}'").select(
            *common_columns,
            *conform.get_field_names(layout),
            *extra_columns.get(layout.table_name, []),
        )
        for layout in REPORT_LAYOUTS
    }
    return Feeds(raw_tables, rules, scope=["folder"])


def trace_to_cells(
    ingested: IngestResult, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``source_trace`` for all usable folders, with each row's source ``file_name`` and ``sheet``."""
    locations = ingested.checks.select("folder", "table_name", "file_name", "sheet")
    traced = source_trace(extract_folder_feeds(ingested, rules), as_of).join(
        locations, ["folder", "table_name"]
    )
    return traced.select(
        "folder",
        "roster_row",
        "table_name",
        "src_row",
        "file_name",
        "sheet",
        "person_id",
        "actual_fte",
        "is_deciding",
    )


def publish_input_check(
    files: DataFrame, ingested: IngestResult, reports: ReportStore, as_of: date
) -> None:
    """Publish each table's selected file and sheet as ``input_check``, along with the ``rejection_findings``."""
    checks = ingested.checks.select(
        *CHECK_COLUMNS, "sheet", "missing_fields", "headers", "reason"
    )
    with reports.publishing(as_of):
        run_concurrently(
            reports.spark,
            lambda: publish_check_results("input_check", checks, reports, as_of),
            lambda: reports.write(
                "rejection_findings", as_of, rejection_findings(files, ingested)
            ),
        )


def publish_folder_reports(
    files: DataFrame,
    ingested: IngestResult,
    reports: ReportStore,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Report:
    """Publish the input checks, and the three report tables for all usable folders with a ``folder`` column."""
    with reports.publishing(as_of):
        _, report = run_concurrently(
            reports.spark,
            lambda: publish_input_check(files, ingested, reports, as_of),
            lambda: publish_report(
                extract_folder_feeds(ingested, rules), reports, as_of
            ),
        )
    return report


def publish_check_results(
    table: str, checks: DataFrame, reports: ReportStore, as_of: date
) -> DataFrame:
    """Publish per-folder check results, log any problems, and return the stored table."""
    stored = reports.write(table, as_of, checks)
    log_problems(stored, "folder", reports.path(table, as_of))
    return stored
