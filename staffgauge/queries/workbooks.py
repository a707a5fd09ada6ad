"""Queries over input folders of spreadsheets, from file selection to workbook export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from staffgauge.jobs import chain, comparisons, folders, handover
from staffgauge.jobs.daily import Report
from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.scratch import new_scratch_path
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.exports import read_export
from staffgauge.sources.workbooks import explode_cells, extract_grid


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export of each feed per input folder, along with any missing feeds."""
    return folders.select_latest_files(
        _read_workbook_files(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cell values of all .xlsx workbooks into one table. Unreadable files are recorded and yield no rows."""
    return explode_cells(
        extract_grid(
            folders.ingest_workbooks(
                _read_workbook_files(spark, data_dir), new_scratch_path(spark, "cells")
            )
        )
    )


def input_folder_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the files in each input folder and report any problems."""
    return folders.validate_folders(
        _read_workbook_files(spark, data_dir)
    ).checks.select(*folders.CHECK_COLUMNS)


def rejected_file_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what was found instead of each missing file, sheet or column, so the folder's owner can fix it."""
    files_df = _read_workbook_files(spark, data_dir)
    return folders.rejection_findings(files_df, folders.validate_folders(files_df))


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's two latest exports: row counts, layout, and added, dropped or changed keys."""
    return comparisons.export_drift(_read_workbook_files(spark, data_dir))


def export_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed whose latest export is invalid, return the latest valid one and the number of newer files."""
    return comparisons.export_fallbacks(
        _read_workbook_files(spark, data_dir)
    ).withColumn("problems", array_join("problems", "; "))


def workbook_staffing_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish a report for each valid input folder and return the store summaries."""
    report, _, _ = _publish_reports(spark, data_dir, as_of)
    return cast_decimals_to_double(report.store_summary)


def fte_source_trace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Trace each roster row's FTE to its source files, sheets and rows, flagging the source that determined it."""
    return cast_decimals_to_double(
        folders.trace_to_cells(
            folders.validate_folders(_read_workbook_files(spark, data_dir)), as_of
        )
    )


def chain_consolidation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the folder reports into one chain-wide report, deduplicated by store, and return its summary."""
    return cast_decimals_to_double(
        chain.consolidate_reports(*_publish_reports(spark, data_dir, as_of), as_of)
    )


def budget_sheet_scenarios(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each folder's staffing with all its budget sheets, so today's gap need not rely on a future month."""
    return cast_decimals_to_double(
        comparisons.compare_budget_scenarios(
            folders.validate_folders(_read_workbook_files(spark, data_dir)), as_of
        )
    )


def export_report_workbooks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write each valid folder's report as a three-sheet workbook and return the totals read back from it."""
    report, ingest_result, report_store = _publish_reports(spark, data_dir, as_of)
    exported_df = handover.export_workbooks(
        report, ingest_result.checks, report_store, as_of
    )
    return cast_decimals_to_double(handover.verify_workbooks(exported_df))


def readers_workbook_layout(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the workbooks with display headers and return those columns as read back from the files.

    Consumers look up the detail sheet's columns by name, so ``cell_index`` is only set for the other sheets.
    """
    report, ingest_result, report_store = _publish_reports(spark, data_dir, as_of)
    exported_df = handover.export_workbooks(
        report, ingest_result.checks, report_store, as_of, handover.DISPLAY_HEADERS
    )
    cell_index_expr = (
        f"IF(sheet = '{handover.DETAIL_SHEET}', NULL, cell_index) AS cell_index"
    )
    columns_df = handover.verify_columns(exported_df, report, handover.DISPLAY_HEADERS)
    return cast_decimals_to_double(
        columns_df.selectExpr(
            "folder", "sheet", "header", cell_index_expr, "filled_cells", "total"
        )
    )


def _publish_reports(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[Report, folders.IngestResult, ReportStore]:
    files_df = _read_workbook_files(spark, data_dir)
    report_store = ReportStore(spark, new_scratch_path(spark, "report"))
    ingest_result = folders.validate_folders(files_df)
    return (
        folders.publish_folder_reports(files_df, ingest_result, report_store, as_of),
        ingest_result,
        report_store,
    )


def _read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "workbooks")
