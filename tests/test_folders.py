"""Test folder-based reports against the reference SQL, run separately for each input folder."""

import os
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from staffgauge.jobs import folders
from staffgauge.plans.staffing import SUMMARY_COLUMNS
from staffgauge.queries import feeds_sql, report_sql, workbooks
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.exports import SCHEMAS, get_declared_schema
from staffgauge.sources.files import list_files
from staffgauge.sources.layouts import FEED_PATTERNS, REPORT_LAYOUTS
from staffgauge.sources.xlsx import read_xlsx
from tests.sheet_model import (
    ReferenceTable,
    matches_feed,
    group_by_workbook,
    month_of,
    get_status,
)
from tests.small_chain import TODAY
from tests.support import make_arrow_table, assert_same_rows, read_rows, collect_rows


class FolderModel:
    """Reference model that selects, parses and validates one input folder's files without Spark."""

    def __init__(self, files: list[tuple]):
        self.files = files
        newest_first = sorted(files, key=lambda file: (-file[3].timestamp(), file[2]))
        self.candidates = {
            feed: [f for f in newest_first if matches_feed(f[2], feed)]
            for feed in FEED_PATTERNS
        }
        self.tables, self.checks = {}, []
        for layout in REPORT_LAYOUTS:
            name, problem = None, "no_file"
            for _, _, name, _, content in self.candidates[layout.feed][:1]:
                problem = "unreadable"
                if b"PK\x05\x06" in content:
                    table = self.tables[layout.table_name] = ReferenceTable(
                        layout,
                        group_by_workbook((0, *r) for r in read_xlsx(content))[0],
                    )
                    problem = table.problem
            self.checks.append(
                (
                    layout.table_name,
                    name,
                    problem,
                    get_status(layout.table_name, problem),
                )
            )
        self.ok = all(status != "failed" for *_, status in self.checks)

    def query(self, sql: str) -> list[tuple]:
        raw = {f"raw_{name}": table.raw() for name, table in self.tables.items()}
        raw["raw_hr"], raw["raw_override_list"] = (
            raw["raw_hr_titles"],
            raw["raw_overrides"],
        )
        raw["raw_store_budget"] = [
            (src_row, "only", *cells) for src_row, *cells in raw["raw_store_budget"]
        ]
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.register(
                    name, make_arrow_table(get_declared_schema(name), raw.get(name, []))
                )
            return conn.sql(
                report_sql.with_report_ctes(
                    sql, overrides=feeds_sql.CLEAN_OVERRIDE_LIST_SQL
                )
            ).fetchall()


def build_folder_models(files: list[tuple]) -> dict[str, FolderModel]:
    by_folder = defaultdict(list)
    for file in files:
        by_folder[file[1]].append(file)
    return {name: FolderModel(files) for name, files in by_folder.items()}


def get_expected_summaries(models: dict[str, FolderModel]) -> list[tuple]:
    valid_folders = {name: folder for name, folder in models.items() if folder.ok}
    assert 0 < len(valid_folders) < len(models)
    return [
        (name, *row)
        for name, folder in valid_folders.items()
        for row in folder.query("SELECT * EXCLUDE as_of FROM summary")
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return build_folder_models(read_rows(data_dir, "workbooks"))


def test_latest_snapshot(spark, data_dir, model):
    expected = [
        (
            name,
            feed,
            len(files),
            *((files[0][0], *files[0][2:4]) if files else [None] * 3),
        )
        for name, folder in model.items()
        for feed, files in folder.candidates.items()
    ]
    assert_same_rows(workbooks.latest_snapshot(spark, data_dir), expected)


def test_input_folder_validation(spark, data_dir, model):
    expected = [
        (name, *check, folder.ok)
        for name, folder in model.items()
        for check in folder.checks
    ]
    assert_same_rows(workbooks.input_folder_validation(spark, data_dir), expected)


def test_folders_are_processed_independently(spark, data_dir, model):
    assert_same_rows(
        workbooks.workbook_staffing_report(spark, data_dir),
        get_expected_summaries(model),
    )


def test_budget_sheets_are_processed_independently(spark, odd_dir):
    expected = []
    for name, folder in build_folder_models(read_rows(odd_dir, "workbooks")).items():
        if all(
            status != "failed"
            for table, *_, status in folder.checks
            if table != "store_budget"
        ):
            default_budget = folder.tables["store_budget"]
            for sheet in default_budget.book:
                folder.tables["store_budget"] = ReferenceTable(
                    default_budget.layout, default_budget.book, sheet
                )
                flags = (
                    sheet == default_budget.sheet,
                    (month_of(sheet) or TODAY) > TODAY,
                )
                expected += [
                    (name, sheet, *row, *flags)
                    for row in folder.query("SELECT * EXCLUDE as_of FROM summary")
                ]
    assert len({row[-2] for row in expected}) == 2
    assert_same_rows(workbooks.budget_sheet_scenarios(spark, odd_dir), expected)


def test_rejected_file_findings(spark, data_dir, model):
    expected = []
    for name, folder in model.items():
        unmatched_files = sorted(
            {
                f[2]
                for f in folder.files
                if not any(matches_feed(f[2], feed) for feed in FEED_PATTERNS)
            }
        )
        for table_name, file_name, problem, status in folder.checks:
            table, column_details = folder.tables.get(table_name), [[], [], []]
            if problem == "missing_columns":
                fields = [
                    f"{f}={table.headers[idx]}"
                    for f, idx in sorted(table.positions.items())
                    if idx is not None
                ]
                column_details = [
                    list(filter(None, table.headers)),
                    fields,
                    table.missing.split(","),
                ]
            location = (
                (list(table.book), table.sheet, table.header_row)
                if table
                else ([], None, None)
            )
            if problem:
                reported_files = unmatched_files if problem == "no_file" else []
                expected.append(
                    (
                        name,
                        table_name,
                        file_name,
                        problem,
                        status,
                        reported_files,
                        *location,
                        *column_details,
                    )
                )
    assert_same_rows(workbooks.rejected_file_findings(spark, data_dir), expected)


def test_exported_workbook_totals_match_folder_reports(spark, data_dir, model):
    file_name = "FTE_resultado_2026-02-05_000000.xlsx"
    totals_sql = " UNION ALL ".join(
        f"SELECT '{sheet}', {index}, '{file_name}', count(*), coalesce(sum(actual_fte), 0) FROM {table}"
        for index, (sheet, table) in enumerate(
            [
                ("BASE_PERSONA", "detail"),
                ("RESUMEN_TIENDAS", "summary"),
                ("PIVOT", "summary"),
            ]
        )
    )
    expected = [
        (name, *row)
        for name, folder in model.items()
        if folder.ok
        for row in folder.query(totals_sql)
    ]
    assert_same_rows(workbooks.export_report_workbooks(spark, data_dir), expected)


def test_publishes_reports_from_folders_on_disk(spark, sample_dir, tmp_path, caplog):
    files = read_rows(sample_dir, "workbooks")
    corrupted_folder = next(
        name for name, folder in build_folder_models(files).items() if folder.ok
    )
    files.append(
        (
            -1,
            corrupted_folder,
            "GestionAsistencia %20 ñ.xlsx",
            max(file[3] for file in files) + timedelta(1),
            b"",
        )
    )
    for _, folder, name, modified_at, content in files:
        path = tmp_path / "in put" / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, modified_at.timestamp()))

    reports = ReportStore(spark, str(tmp_path / "out"), split_by="folder")
    files_df = list_files(spark, str(tmp_path / "in put"))
    report = folders.publish_folder_reports(
        files_df, folders.validate_folders(files_df), reports, TODAY
    )
    checks_df = reports.read("input_check", TODAY)

    assert_same_rows(
        report.store_summary.select("folder", *SUMMARY_COLUMNS),
        get_expected_summaries(build_folder_models(files)),
    )
    assert collect_rows(
        checks_df.filter(
            f"folder = '{corrupted_folder}' AND table_name = 'roster'"
        ).select("reason")
    ) == [("the file is empty",)]
    assert (
        f"roster failed for 1 input(s) such as {corrupted_folder}: unreadable"
        in caplog.text
    )
    assert reports.is_complete(TODAY)
    assert list(
        tmp_path.glob(f"out/runs/as_of={TODAY}/*/person_detail/folder=*/*.parquet")
    )
