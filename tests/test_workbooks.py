"""Tests for reading and writing workbooks. All files, including the corrupt ones, are synthetic."""

import cProfile
import io
import pstats
import tracemalloc
from datetime import UTC, date, datetime
from decimal import Decimal
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import lit, xxhash64

from staffgauge.jobs.folders import ingest_workbooks
from staffgauge.queries.workbooks import workbook_scan
from staffgauge.sinks import workbooks as writer
from staffgauge.sinks.workbooks import Sheet, write_workbooks
from staffgauge.sources import workbooks, xlsx
from staffgauge.sources.xlsx import read_xlsx
from tests.support import assert_same_rows, export, make_df, read_rows, collect_rows
from tests.xlsx_files import build_xlsx_package, build_text_workbook

NOON = datetime(2026, 2, 5, 12, tzinfo=UTC)
SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> a &amp; b </t></si><si><t/></si>'
    "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    "<si><t>a_x000D_b_x005F_x0041_</t></si>"
)
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;\\h"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


@pytest.mark.parametrize(
    ("cell", "value"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="s"><v>2</v></c>', "rich"),
        ('<c t="s"><v>3</v></c>', "a\rb_x0041_"),
        ('<c t="inlineStr"><is><r><t>0</t></r><r><t>07</t></r></is></c>', "007"),
        ("<c><v>50123.0</v></c>", "50123"),
        ("<c><v>3.035075347E9</v></c>", "3035075347"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ("<c><v>-0</v></c>", "0"),
        ("<c><v>0.68000000000000005</v></c>", "0.68000000000000005"),
        ("<c><v>1.5E-3</v></c>", "1.5E-3"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c s="1"><v>46058</v></c>', "2026-02-05 00:00:00"),
        ('<c s="2"><v>46058.999999</v></c>', "2026-02-06 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1E20</v></c>', "100000000000000000000"),
        ('<c s="3"><v>46058</v></c>', "46058"),
        ('<c t="d"><v>2026-02-05T08:30:14.6Z</v></c>', "2026-02-05 08:30:15"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="str" s="1"><f>A1</f><v>12</v></c>', "12"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="e"><v>#N/A</v></c>', None),
    ],
)
def test_parses_cell_values(cell, value):
    rows = list(
        read_xlsx(
            build_xlsx_package(
                {"A": f"<row>{cell}</row>"}, SHARED_STRINGS_XML, STYLES_XML
            )
        )
    )
    assert rows == ([("A", 0, 0, [value])] if value else [])


def test_sparse_workbook_preserves_sheet_row_and_column_indexes():
    sheet_xml = '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c></row><row><c r="AA4"><v>3</v></c></row>'
    strict_ooxml = build_xlsx_package(
        {"Empty": "", "Data": sheet_xml},
        space="http://purl.oclc.org/ooxml/spreadsheetml/main",
    )
    assert list(read_xlsx(strict_ooxml)) == [
        ("Data", 1, 2, [None, "1", "2"]),
        ("Data", 1, 3, [*[None] * 26, "3"]),
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100])
def test_parses_rows_and_strings_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(xlsx, "CHUNK_BYTES", chunk_bytes)
    row_xml = '<row><c t="s"><v>2</v></c><c/><c t="inlineStr"><is><t>añ</t><r><t>o</t></r></is></c><c><v>007</v></c></row>'
    expected = [
        ("A", 0, row_index, ["rich", None, "año", "7"]) for row_index in range(9)
    ]
    assert (
        list(read_xlsx(build_xlsx_package({"A": row_xml * 9}, SHARED_STRINGS_XML)))
        == expected
    )


def test_python_calls_per_cell_are_bounded():
    content = build_text_workbook({"A": dict.fromkeys(range(500), ["text"] * 20)})
    profile = cProfile.Profile()
    assert len(profile.runcall(list, read_xlsx(content))) == 500
    python_calls = sum(
        calls
        for (file, *_), (_, calls, *_) in pstats.Stats(profile).stats.items()
        if file.endswith(".py")
    )
    assert python_calls < 2 * 500 * 20


def test_peak_memory_does_not_scale_with_row_count():
    def measure_peak_memory(row_count: int) -> int:
        content = build_xlsx_package({"A": "<row><c><v>1</v></c></row>" * row_count})
        tracemalloc.start()
        try:
            assert sum(1 for _ in read_xlsx(content)) == row_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(30_000) < 1.5 * measure_peak_memory(3000)


def test_supports_1904_date_system():
    content = build_xlsx_package(
        {"A": '<row><c s="1"><v>1</v></c></row>'},
        styles=STYLES_XML,
        options='<workbookPr date1904="1"/>',
    )
    assert list(read_xlsx(content)) == [("A", 0, 0, ["1904-01-02 00:00:00"])]


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_corrupt_files_yield_failure_reason_and_no_rows(
    spark, tmp_path, monkeypatch, rows_per_batch
):
    monkeypatch.setattr(workbooks, "ROWS_PER_BATCH", rows_per_batch)
    valid_xlsx = build_text_workbook({"A": {0: ["x"], 2: [None, "y"]}})
    partially_corrupt_xlsx = build_xlsx_package(
        {"A": "<row><c><v>1</v></c></row>" * 3, "B": "<row><c>"}
    )
    contents = [
        valid_xlsx,
        b"",
        b"plain text",
        valid_xlsx[:-30],
        partially_corrupt_xlsx,
    ]
    files = export(
        spark,
        "workbooks",
        [(n, "f", f"{n}.bin", NOON, content) for n, content in enumerate(contents)],
    )
    ingested_df = ingest_workbooks(files, str(tmp_path / "cells"))
    assert_same_rows(
        workbooks.explode_cells(workbooks.extract_grid(ingested_df)),
        [(0, 0, 0, 0, "A", "x"), (0, 0, 2, 1, "A", "y")],
    )
    outcomes = workbooks.extract_file_outcomes(ingested_df).selectExpr(
        "file_id", "reason IS NULL"
    )
    assert_same_rows(outcomes, [(n, n == 0) for n in range(5)])


def test_scan_finds_every_stored_value(spark, sample_dir):
    expected = {}
    for file_id, _, _, _, content in read_rows(sample_dir, "workbooks"):
        if b"PK\x05\x06" in content:
            archive = ZipFile(io.BytesIO(content))
            xml = b"".join(
                archive.read(name)
                for name in archive.namelist()
                if "worksheets/" in name
            )
            expected[file_id] = (
                xml.count(b"<v>") + xml.count(b"<is>") - xml.count(b't="e"')
            )
    assert (
        dict(collect_rows(workbook_scan(spark, sample_dir).groupBy("file_id").count()))
        == expected
    )


def read_workbook_cells(write_results):
    files = write_results.filter("uri IS NOT NULL").withColumns(
        {"file_id": xxhash64("uri"), "file_name": lit("")}
    )
    return workbooks.extract_grid(workbooks.decode_workbooks(files)).select(
        "folder", "sheet", "src_row", "cells"
    )


def test_written_values_round_trip(spark, tmp_path):
    text = ' <a> & "b"\r\n\x01 _x0041_ ]]> 🙂 '
    df = make_df(
        spark,
        "folder string, n int, `a.b` string, fte decimal(18,6), flag boolean, day date, time timestamp_ntz",
        [
            (
                "../x y",
                10,
                text,
                Decimal("0.681818"),
                True,
                date(2026, 2, 5),
                datetime(2025, 9, 7, 0, 30, 59),
            ),
            ("../x y", 9, None, Decimal(0), None, date(1678, 1, 1), None),
        ],
    )
    folders = make_df(spark, "folder string", [("../x y",), ("",)])
    write_results = write_workbooks(
        folders, [Sheet("A&B", df, "n")], str(tmp_path / "a %41ñ"), "out.xlsx"
    )
    header = ["n", "a.b", "fte", "flag", "day", "time"]
    expected = [
        ("", "A&B", 0, header),
        ("../x y", "A&B", 0, header),
        ("../x y", "A&B", 1, ["9", None, "0", None, "1678-01-01"]),
        (
            "../x y",
            "A&B",
            2,
            [
                "10",
                text,
                "0.681818",
                "TRUE",
                "2026-02-05 00:00:00",
                "2025-09-07 00:30:59",
            ],
        ),
    ]
    assert_same_rows(read_workbook_cells(write_results), expected)
    files = sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    assert files == ["a %41ñ/folder=..%2Fx%20y/out.xlsx", "a %41ñ/folder=/out.xlsx"]
    assert b"<c><v>0.681818</v></c>" in ZipFile(tmp_path / files[0]).read(
        "xl/worksheets/sheet1.xml"
    )


def test_non_finite_numbers_are_written_as_empty_cells(spark, tmp_path):
    values = [1.5, float("nan"), float("inf"), float("-inf")]
    df = make_df(
        spark,
        "folder string, n int, a double, b float",
        [("f", n, x, x) for n, x in enumerate(values)],
    )
    write_results = write_workbooks(
        df.select("folder").distinct(), [Sheet("A", df, "n")], str(tmp_path), "out.xlsx"
    )
    expected = [["n", "a", "b"], ["0", "1.5", "1.5"], ["1"], ["2"], ["3"]]
    assert_same_rows(
        read_workbook_cells(write_results).select("cells"), list(zip(expected))
    )


def test_text_is_escaped_without_per_character_lookups(monkeypatch):
    lookups = []

    class LookupSpy(dict):
        def __getitem__(self, code_point: int) -> str:
            lookups.append(code_point)
            return super().__getitem__(code_point)

    text = "ñ" + "long text " * 1000 + "".join(map(chr, writer._UNSAFE))
    buffer = io.BytesIO()
    monkeypatch.setattr(writer, "_UNSAFE", LookupSpy(writer._UNSAFE))
    writer._write_package(
        buffer, ["A"], [("f", 0, f'<c t="inlineStr"><is><t>{text}</t></is></c>')]
    )
    assert (
        list(read_xlsx(buffer.getvalue())) == [("A", 0, 0, [text])]
        and len(lookups) < 100
    )


def test_sheet_with_few_wide_rows_is_written_as_zip64(spark, tmp_path):
    df = make_df(spark, "folder string, text string", [("a", "wide " * 6000)] * 3)
    write_workbooks(
        df.select("folder").distinct(),
        [Sheet("A", df, "text")],
        str(tmp_path),
        "out.xlsx",
    )
    path = tmp_path / "folder=a/out.xlsx"
    part = "xl/worksheets/sheet1.xml"
    extra_field_offset = ZipFile(path).getinfo(part).header_offset + 30 + len(part)
    assert path.read_bytes()[extra_field_offset : extra_field_offset + 2] == b"\x01\x00"


def test_supports_dynamic_columns_per_workbook(spark, tmp_path):
    df = make_df(
        spark,
        "folder string, names array<string>, values array<string>, n int",
        [
            ("a", ["X", "Y"], [None, "<y>"], None),
            ("a", ["X", "Y", ""], ["x", None, "z"], 1),
            ("b", [], [], 2),
        ],
    )
    sheet = Sheet("A", df, "n", own_columns=("names", "values"))
    write_results = write_workbooks(
        make_df(spark, "folder string", zip("abc")), [sheet], str(tmp_path), "out.xlsx"
    )
    rows_by_folder = {
        "a": [["n", "X", "Y"], [None, None, "<y>"], ["1", "x", None, "z"]],
        "b": [["n"], ["2"]],
        "c": [["n"]],
    }
    expected = [
        (folder, "A", row_index, cells)
        for folder, rows in rows_by_folder.items()
        for row_index, cells in enumerate(rows)
    ]
    assert_same_rows(read_workbook_cells(write_results), expected)


def test_rerun_overwrites_file_and_oversized_workbook_is_skipped(spark, tmp_path):
    folders = make_df(spark, "folder string", [("small",), ("large",)])
    for value in (1, 2):
        df = make_df(
            spark,
            "folder string, n int",
            [("small", value)] * 2 + [("large", value)] * 3,
        )
        write_results = write_workbooks(
            folders, [Sheet("A", df, "n")], str(tmp_path), "out.xlsx", max_rows=3
        )
    assert_same_rows(
        write_results.selectExpr("folder", "uri IS NULL"),
        [("small", False), ("large", True)],
    )
    assert_same_rows(
        read_workbook_cells(write_results).select("cells"),
        [(["n"],), (["2"],), (["2"],)],
    )
    assert not (tmp_path / "folder=large").exists()
