"""Export each input folder's report as a workbook and verify the delivered files."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from staffgauge.functions.numbers import FTE_TOTAL_TYPE
from staffgauge.jobs.daily import Report
from staffgauge.jobs.folders import publish_check_results
from staffgauge.operators.reduce import union_tables
from staffgauge.scratch import land
from staffgauge.sinks.delivery import WorkbookDestination, StagedWorkbooks
from staffgauge.sinks.reports import ReportStore
from staffgauge.sinks.workbooks import Sheet, write_workbooks
from staffgauge.sources.conform import with_status
from staffgauge.sources.exports import FeedError
from staffgauge.sources.workbooks import explode_cells, extract_grid, scan_workbooks
from staffgauge.sources.xlsx import MAX_ROWS

HeaderMapping = Mapping[str, Mapping[str, str]]

# Output workbook layout: the file name, each table's sheet name, and the headers in column order.
# Report consumers reference these headers in their own formulas.
WORKBOOK_NAME = "FTE_resultado_{as_of:%Y-%m-%d}_000000.xlsx"
DETAIL_SHEET = "BASE_PERSONA"
SUMMARY_SHEET = "RESUMEN_TIENDAS"
PIVOT_SHEET = "PIVOT"
NOTICE_SHEET = "SIN_RESULTADO"
DISPLAY_HEADERS = {
    DETAIL_SHEET: {
        "person_id": "RUT",
        "store_label": "GRUPO",
        "store_key": "STORE_KEY",
        "store_code": "CECO",
        "authorized_fte": "FTE TEORICO TIENDA",
        "hired_at": "FECHA DE INGRESO",
        "terminated_at": "FECHA DE EGRESO",
        "job_title": "CARGO",
        "job_group": "AGRUPA_CARGO",
        "catalog_fte": "FTE_AGRUPADOR",
        "nominal_fte": "FTE_TEORICO_PERSONA",
        "leave_type": "TIPO",
        "leave_current": "VIGENTE_HOY",
        "leave_days": "DURACION_INICIAL",
        "is_medical": "ES_LICENCIA",
        "is_vacation": "ES_VACACIONES",
        "override_fte": "FTE_INCLUSION",
        "has_override": "ES_INCLUSION",
        "actual_fte": "FTE_REAL_PERSONA",
    },
    SUMMARY_SHEET: {
        "store_code": "CECO",
        "store_name": "GRUPO",
        "headcount": "DOTACION_REAL",
        "authorized_fte": "FTE TEORICO",
        "actual_fte": "FTE REAL",
        "gap_fte": "BRECHA (REAL-TEORICO)",
    },
    PIVOT_SHEET: {
        "store_code": "CECO",
        "store_name": "GRUPO",
        "gap_fte": "BRECHA (REAL-TEORICO)",
        "actual_fte": "FTE REAL",
        "authorized_fte": "FTE TEORICO",
    },
}


def workbook_path(destination: WorkbookDestination, folder: str, as_of: date) -> str:
    """Return the workbook path for an input folder and date. The path is stable across runs."""
    return destination.path(folder, WORKBOOK_NAME.format(as_of=as_of))


def export_workbooks(
    report: Report,
    checks: DataFrame,
    reports: ReportStore,
    as_of: date,
    headers: HeaderMapping | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Deliver ``draft_workbooks`` output to ``reports.workbooks``. Publish and return the results as ``export_check``.

    Inside a ``publishing`` block, the files are replaced only after that block has published its tables.
    """
    with reports.publishing(as_of):
        staged = reports.draft_workbooks(as_of, headers=headers)
        export_checks = draft_workbooks(
            report, checks, reports.workbooks, staged, as_of, headers, max_rows
        )
        return publish_check_results("export_check", export_checks, reports, as_of)


def export_published(
    reports: ReportStore, as_of: date, headers: HeaderMapping | None = None
) -> DataFrame:
    """Run ``export_workbooks`` on a date's published tables, to add missing workbooks or resume an interrupted run."""
    if not {*Report._fields, "input_check"} <= reports.tables(as_of):
        raise FeedError(f"{reports.folder} has no report of input folders for {as_of}")
    report = Report(*(reports.read(table, as_of) for table in Report._fields))
    checks = reports.read("input_check", as_of)
    if checks.filter("folder_ok").isEmpty():
        raise FeedError(
            f"The last run for {as_of} found no usable folder; see {reports.path('input_check', as_of)}"
        )
    return export_workbooks(report, checks, reports, as_of, headers)


def draft_workbooks(
    report: Report,
    checks: DataFrame,
    destination: WorkbookDestination,
    staged: StagedWorkbooks,
    as_of: date,
    headers: HeaderMapping | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Stage a three-sheet workbook for each folder that passed the input ``checks``.

    ``headers`` selects and renames each sheet's columns; by default, all are written under their original names.
    Returns each usable ``folder`` with its workbook ``uri``, or with a ``problem`` if it exceeds the row limit.

    If a folder fails but already has a workbook for this date, a notice listing the reasons replaces it so that
    consumers do not read stale data. Folders absent from ``checks`` are left unchanged.
    """
    sheets = [
        Sheet(
            DETAIL_SHEET,
            report.person_detail,
            "src_row",
            own_columns=("other_headers", "other_values"),
        ),
        Sheet(SUMMARY_SHEET, report.store_summary, "store_code"),
        Sheet(PIVOT_SHEET, report.store_pivot, "store_code"),
    ]
    sheets = [
        sheet._replace(headers=(headers or {}).get(sheet.name)) for sheet in sheets
    ]
    name = WORKBOOK_NAME.format(as_of=as_of)
    delivered = destination.files(name)
    written = staged.write(
        checks.filter("folder_ok").select("folder").distinct(), sheets, name, max_rows
    )
    problem = "IF(uri IS NULL, 'too_many_rows', NULL) AS problem"
    export_checks = with_status(
        written.selectExpr(
            "*", f"'{name}' AS file_name", "'workbook' AS table_name", problem
        )
    )

    failures = (
        union_tables([checks, export_checks])
        .filter("status = 'failed'")
        .join(delivered, "folder", "left_semi")
    )
    if not failures.isEmpty():
        notice = Sheet(
            NOTICE_SHEET,
            failures.select("folder", "table_name", "file_name", "problem"),
            "table_name",
        )
        staged.write(failures.select("folder").distinct(), [notice], name)
    return export_checks


def list_delivered_workbooks(destination: WorkbookDestination) -> DataFrame:
    """List the workbooks at a destination with their ``folder``, ``as_of``, ``path``, ``state`` and totals.

    The state is "report", "withdrawn" (a failure notice) or "unreadable". Both display headers and original
    column names are supported.
    """
    prefix, suffix = WORKBOOK_NAME.split("{as_of:%Y-%m-%d}")
    files = destination.files(f"{prefix}*{suffix}")
    is_summary_row = f"sheet = '{SUMMARY_SHEET}' AND src_row > 0"
    fte = f"try_cast(get(cells, {list(DISPLAY_HEADERS[SUMMARY_SHEET]).index('actual_fte')}) AS {FTE_TOTAL_TYPE})"
    state = f"""CASE WHEN count(reason) > 0 THEN 'unreadable'
                     WHEN any(sheet = '{NOTICE_SHEET}') THEN 'withdrawn'
                     ELSE 'report' END AS state"""
    totals = (
        scan_workbooks(files)
        .groupBy("file_id")
        .agg(
            expr(state),
            expr(f"count_if(sheet = '{DETAIL_SHEET}' AND src_row > 0) AS detail_rows"),
            expr(f"count_if({is_summary_row}) AS stores"),
            expr(f"sum(IF({is_summary_row}, {fte}, 0)) AS actual_fte"),
        )
    )
    as_of = f"try_cast(substr(file_name, {len(prefix) + 1}, 10) AS date) AS as_of"
    workbooks = files.selectExpr("file_id", "folder", as_of, "path", "file_name").join(
        totals, "file_id"
    )
    # Materialize the result now because the files may be replaced at any time.
    return land(workbooks.drop("file_id"), "delivered")


def verify_workbooks(exported: DataFrame) -> DataFrame:
    """Read back workbooks that use the original column names. Return each sheet's data row count and actual FTE."""
    grid = land(_read_exported_workbooks(exported), "exported")
    keys = ["folder", "sheet", "sheet_index", "file_name"]
    headers = grid.filter("src_row = 0").selectExpr(
        *keys, "int(array_position(cells, 'actual_fte')) - 1 AS position"
    )
    return (
        grid.join(headers, keys)
        .groupBy(*keys)
        .agg(
            expr("count_if(src_row > 0) AS data_rows"),
            expr(
                f"sum(IF(src_row > 0, cast(get(cells, position) AS {FTE_TOTAL_TYPE}), 0)) AS actual_fte"
            ),
        )
    )


def verify_columns(
    exported: DataFrame, report: Report, headers: HeaderMapping
) -> DataFrame:
    """Read back workbooks and return ``header``, ``filled_cells`` and ``total`` per column written with ``headers``.

    Totals sum numeric values, count true as 1, and ignore text and dates.
    """
    tables = dict(zip((DETAIL_SHEET, SUMMARY_SHEET, PIVOT_SHEET), report))
    summable = {
        sheet: [
            isinstance(tables[sheet].schema[name].dataType, NumericType | BooleanType)
            for name in names
        ]
        for sheet, names in headers.items()
    }
    flags = coalesce(
        *(when(col("sheet") == sheet, lit(mask)) for sheet, mask in summable.items())
    )
    cells = explode_cells(_read_exported_workbooks(exported), ["folder"]).withColumn(
        "counts", get(flags, "cell_index")
    )
    numeric_value = f"CASE value WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 ELSE cast(value AS {FTE_TOTAL_TYPE}) END"
    return (
        cells.filter("counts IS NOT NULL")
        .groupBy("folder", "sheet", "cell_index")
        .agg(
            expr("max(value) FILTER (WHERE src_row = 0) AS header"),
            expr("count_if(src_row > 0) AS filled_cells"),
            expr(f"sum(IF(src_row > 0 AND counts, {numeric_value}, 0)) AS total"),
        )
    )


def _read_exported_workbooks(exported: DataFrame) -> DataFrame:
    return extract_grid(
        scan_workbooks(
            exported.filter("uri IS NOT NULL").withColumn("file_id", xxhash64("uri"))
        )
    )
