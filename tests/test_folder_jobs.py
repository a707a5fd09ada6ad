"""Hand-calculated test cases for folder jobs: findings, budget scenarios, drift, consolidation and workbook export."""

import re
from pathlib import Path
from zipfile import ZipFile

import pytest

from staffgauge.cli import main
from staffgauge.jobs import chain, comparisons, folders, handover
from staffgauge.queries.workbooks import export_fallbacks, input_folder_validation
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.xlsx import read_xlsx
from tests.small_chain import EXPECTED_SUMMARY, TODAY
from tests.small_folder import (
    SAMPLE_WORKBOOKS,
    BUDGET,
    BUDGET_HEADERS,
    LEAVES,
    ROSTER,
    make_file_rows,
    make_roster_workbook,
)
from tests.support import assert_same_rows, export, collect_rows

MARCH_WORKBOOKS = {
    BUDGET: SAMPLE_WORKBOOKS[BUDGET]
    | {
        "MARZO_26": {0: BUDGET_HEADERS, 1: ["50Z09", "Oficina", "1"]},
        "Notas": {0: ["x"]},
    }
}


@pytest.fixture
def reports(spark, tmp_path):
    return ReportStore(spark, str(tmp_path))


def publish(reports: ReportStore, rows: list[tuple], budget_sheet: str | None = None):
    files_df = export(reports.spark, "workbooks", rows).coalesce(1)
    validation = folders.validate_folders(files_df, budget_sheet=budget_sheet)
    return (
        folders.publish_folder_reports(files_df, validation, reports, TODAY),
        validation,
    )


def test_rejection_findings_list_actual_files_sheets_and_headers(reports, caplog):
    workbooks = {
        name: workbook
        for name, workbook in SAMPLE_WORKBOOKS.items()
        if name != "Agrupador 5"
    } | {"agrupador": b"", "Notes": b""}
    workbooks |= {
        ROSTER: {"Hoja1": {0: ["x"]}, "Empty": {}, "A": {3: ["y"]}},
        "Copia_de_bajas": b"broken",
    }
    workbooks |= {LEAVES: {"A": {0: ["Sueldo bruto", None, " desde ", "Nota", "Nota"]}}}
    publish(reports, make_file_rows("f", workbooks))
    headers = ["SUELDO BRUTO", "DESDE", "NOTA", "NOTA"]
    matched_fields = ["person_id=SUELDO BRUTO", "start_date=DESDE"]
    expected = [
        (
            "job_catalog",
            "no_file",
            "failed",
            ["Notes 1.xlsx", "agrupador 1.xlsx"],
            [],
            None,
            None,
            [],
            [],
            [],
        ),
        ("roster", "no_sheet", "failed", [], ["Hoja1", "A"], None, None, [], [], []),
        ("terminations", "unreadable", "failed", [], [], None, None, [], [], []),
        (
            "leaves",
            "missing_columns",
            "empty",
            [],
            ["A"],
            "A",
            0,
            headers,
            matched_fields,
            ["end_date", "leave_type"],
        ),
    ]
    assert_same_rows(
        reports.read("rejection_findings", TODAY).drop("folder", "file_name"), expected
    )
    assert (
        "f: missing_columns (lacks end_date,leave_type; has [SUELDO BRUTO, , DESDE, NOTA, NOTA])"
        in caplog.text
    )


def test_explicit_budget_sheet_is_used_without_fallback(reports):
    only_march = {
        BUDGET: {
            name: sheet
            for name, sheet in MARCH_WORKBOOKS[BUDGET].items()
            if name != "FEBRERO_26"
        }
    }
    report, _ = publish(
        reports,
        make_file_rows("both", SAMPLE_WORKBOOKS | MARCH_WORKBOOKS)
        + make_file_rows("other", SAMPLE_WORKBOOKS | only_march),
        "FEBRERO_26",
    )
    assert_same_rows(report.store_summary, [("both", *row) for row in EXPECTED_SUMMARY])
    checks_df = (
        reports.read("input_check", TODAY)
        .filter("table_name = 'store_budget'")
        .select("folder", "sheet", "problem")
    )
    assert_same_rows(
        checks_df, [("both", "FEBRERO_26", None), ("other", None, "no_sheet")]
    )


def test_each_valid_budget_sheet_produces_a_scenario(spark):
    invalid_latest_budget = {
        BUDGET: SAMPLE_WORKBOOKS[BUDGET] | {"ABRIL_26": {0: BUDGET_HEADERS[:2]}}
    }
    rows = (
        make_file_rows("a", SAMPLE_WORKBOOKS | MARCH_WORKBOOKS)
        + make_file_rows("b", SAMPLE_WORKBOOKS | invalid_latest_budget)
        + make_file_rows("c", SAMPLE_WORKBOOKS | {ROSTER: b""})
    )
    expected = [
        (folder, "FEBRERO_26", *row, False, False)
        for folder in "ab"
        for row in EXPECTED_SUMMARY
    ]
    expected.append(("a", "MARZO_26", "50Z09", "OFICINA", 1, 1, 0, -1, True, True))
    validation = folders.validate_folders(export(spark, "workbooks", rows).coalesce(1))
    assert_same_rows(comparisons.compare_budget_scenarios(validation, TODAY), expected)


def test_drift_ignores_formatting_and_detects_removed_rows(spark):
    header = ["Rut", "Motivo", "Desde", "Hasta"]
    old_rows = [
        ["1-1", "Licencia", "1/2/2026"],
        ["2", "A", "1/2/2026"],
        ["2", "B", "1/2/2026"],
        ["3", "A"],
        [None, "A"],
    ]
    new_rows = [
        ["11", " licencia", "2026-02-01 8:00", "?"],
        ["11", "LICENCIA", "01-02-2026"],
        ["2", "A", "1/2/2026"],
        ["4"],
    ]
    rows = make_file_rows("f", {LEAVES: b"older still"}, hour=1)
    rows += make_file_rows(
        "f",
        {
            LEAVES: {"A": dict(enumerate([header, *old_rows]))},
            ROSTER: make_roster_workbook(("1", "A")),
        },
        hour=2,
    )
    reordered_roster = make_roster_workbook(
        ("a", "1"), headers=("Grupo", "Identificador")
    )
    rows += make_file_rows(
        "f",
        {
            LEAVES: {"A": dict(enumerate([header, *new_rows]))},
            ROSTER: reordered_roster,
            BUDGET: b"alone",
        },
        hour=3,
    )
    rows += make_file_rows("g", {ROSTER: reordered_roster}, hour=1) + make_file_rows(
        "g", {ROSTER: b""}, hour=2
    )
    expected = [
        (
            "f",
            "leaves",
            f"{LEAVES} 3.xlsx",
            f"{LEAVES} 2.xlsx",
            True,
            4,
            5,
            1,
            1,
            1,
            False,
        ),
        (
            "f",
            "roster",
            f"{ROSTER} 3.xlsx",
            f"{ROSTER} 2.xlsx",
            True,
            1,
            1,
            0,
            0,
            0,
            True,
        ),
        ("g", "roster", f"{ROSTER} 2.xlsx", f"{ROSTER} 1.xlsx", False, *[None] * 6),
    ]
    assert_same_rows(
        comparisons.export_drift(export(spark, "workbooks", rows).coalesce(1)), expected
    )


def test_fallback_is_latest_valid_export(spark):
    bad_header_workbook = {"A": {0: ["Rut", "x"], 1: ["1", "y"]}}
    rows = make_file_rows("f", SAMPLE_WORKBOOKS, hour=1) + make_file_rows(
        "f", {ROSTER: SAMPLE_WORKBOOKS[ROSTER], LEAVES: bad_header_workbook}, hour=2
    )
    rows += make_file_rows("f", {ROSTER: bad_header_workbook}, hour=3) + make_file_rows(
        "f", {ROSTER: b"", "stray": b""}, hour=7
    )
    rows += make_file_rows("lost", {ROSTER: b""}, hour=1) + make_file_rows(
        "lost", {ROSTER: bad_header_workbook}, hour=2
    )
    rows += make_file_rows("mended", {ROSTER: b""}, hour=1) + make_file_rows(
        "mended", {ROSTER: SAMPLE_WORKBOOKS[ROSTER]}, hour=2
    )
    rows += make_file_rows(
        "tied",
        {
            f"{ROSTER} a": b"",
            f"{ROSTER} b": SAMPLE_WORKBOOKS[ROSTER],
            f"{ROSTER} c": SAMPLE_WORKBOOKS[ROSTER],
        },
    )
    expected = [
        (
            "f",
            "roster",
            f"{ROSTER} 7.xlsx",
            ["roster: unreadable"],
            True,
            f"{ROSTER} 2.xlsx",
            5,
            2,
        ),
        (
            "f",
            "leaves",
            f"{LEAVES} 2.xlsx",
            ["leaves: missing_columns"],
            False,
            f"{LEAVES} 1.xlsx",
            1,
            1,
        ),
        (
            "lost",
            "roster",
            f"{ROSTER} 2.xlsx",
            ["roster: no_sheet"],
            True,
            None,
            None,
            None,
        ),
        (
            "tied",
            "roster",
            f"{ROSTER} a 1.xlsx",
            ["roster: unreadable"],
            True,
            f"{ROSTER} b 1.xlsx",
            0,
            1,
        ),
    ]
    fallbacks_df = comparisons.export_fallbacks(
        export(spark, "workbooks", rows).coalesce(1)
    )
    assert sorted(map(tuple, fallbacks_df.collect())) == sorted(expected)


def test_fallback_report_lists_files_rejected_by_validation(spark, sample_dir):
    rejected_df = (
        input_folder_validation(spark, sample_dir)
        .filter("problem != 'no_file'")
        .select("folder", "file_name")
    )
    fallbacks = export_fallbacks(spark, sample_dir).collect()
    assert fallbacks and sorted(
        (row.folder, row.file_name) for row in fallbacks
    ) == sorted(set(collect_rows(rejected_df)))


def test_empty_folder_has_no_fallbacks(reports, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        main(
            f"fallbacks --as-of {TODAY} --input {tmp_path}/in --output {reports.folder}".split()
        )
        == 0
    )
    assert collect_rows(reports.read("export_fallbacks", TODAY)) == []


def test_consolidation_uses_latest_roster_for_each_store(reports):
    newer_workbooks = SAMPLE_WORKBOOKS | {
        ROSTER: make_roster_workbook(("1-1", "Plaza Sur"), ("9-9", "Plaza Sur"))
    }
    rows = (
        make_file_rows("old", SAMPLE_WORKBOOKS, 1)
        + make_file_rows("new b", newer_workbooks, 2)
        + make_file_rows("new a", newer_workbooks, 2)
    )
    rows += make_file_rows("failed", {ROSTER: newer_workbooks[ROSTER]}, 3)
    summary_df = chain.consolidate_reports(*publish(reports, rows), reports, TODAY)
    expected = [
        ("50A01", "old", *EXPECTED_SUMMARY[0][1:], 1, 0, 1),
        ("50B02", "new a", "PLAZA–SUR", 2, 2.5, 2, -0.5, 3, 1.45, 1),
    ]
    assert_same_rows(summary_df, expected)
    detail_totals_df = (
        reports.read("chain_person_detail", TODAY)
        .groupBy("store_code")
        .sum("actual_fte")
    )
    assert_same_rows(detail_totals_df, summary_df.select("store_code", "actual_fte"))
    superseded_df = reports.read("stores_set_aside", TODAY).select(
        "folder", "store_code"
    )
    assert_same_rows(superseded_df, [("old", "50B02"), ("new b", "50B02")])


def test_exports_workbooks_with_display_headers(reports):
    headers = ("Identificador", "Grupo", "Cargo", "Tipo")
    roster = make_roster_workbook(
        ("007-7", "Plaza Sur", "", "x"), ("1-1", "Ñuñoa"), headers=headers
    )
    report, validation = publish(
        reports, make_file_rows("f", SAMPLE_WORKBOOKS | {ROSTER: roster})
    )
    exported = handover.export_workbooks(
        report, validation.checks, reports, TODAY, handover.DISPLAY_HEADERS
    )
    (path,) = Path(reports.path("workbooks", TODAY)).glob("*/*.xlsx")
    sheet_rows = {
        (name, row_index): cells
        for name, _, row_index, cells in read_xlsx(path.read_bytes())
    }
    assert sheet_rows["PIVOT", 0] == [
        "CECO",
        "GRUPO",
        "BRECHA (REAL-TEORICO)",
        "FTE REAL",
        "FTE TEORICO",
    ]
    assert [sheet_rows["RESUMEN_TIENDAS", n] for n in (1, 2)] == [
        ["50A01", "ÑUÑOA", "1", "4", "1", "-3"],
        ["50B02", "PLAZA–SUR", "1", "2.500000", "1", "-1.500000"],
    ]
    assert [
        (sheet_rows["BASE_PERSONA", n][0], sheet_rows["BASE_PERSONA", n][19:])
        for n in (0, 1)
    ] == [
        ("RUT", ["TIPO"]),
        ("0077", ["x"]),
    ]
    last_row_xml = (
        ZipFile(path).read("xl/worksheets/sheet1.xml").decode().rpartition("<row>")[2]
    )
    cell_attrs = re.findall(r"<c ?([^>]*)>", last_row_xml)
    assert [cell_attrs[index] for index in (0, 4, 5, 6, 12)] == [
        't="inlineStr"',
        "",
        "/",
        's="2"',
        't="b"',
    ]

    column_checks_df = handover.verify_columns(
        exported, report, handover.DISPLAY_HEADERS
    )
    actual = {
        (sheet, header): metrics
        for _, sheet, _, header, *metrics in collect_rows(column_checks_df)
    }
    assert len(actual) == column_checks_df.count() == 30
    expected = {
        "RUT": [2, 0],
        "CARGO": [1, 0],
        "TIPO": [1, 0],
        "ES_LICENCIA": [2, 1],
        "FTE TEORICO TIENDA": [2, 6.5],
    }
    assert {header: actual["BASE_PERSONA", header] for header in expected} == expected
