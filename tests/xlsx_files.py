"""Builds .xlsx files for tests, independently of the library's own writer."""

import io
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Sheet name (in tab order) -> zero-based row index -> cell values.
WorkbookData = Mapping[str, Mapping[int, Sequence[str | None]]]


def build_xlsx_package(
    sheets: Mapping[str, str],
    shared_strings: str = "",
    styles: str = "",
    options: str = "",
    space: str = SPREADSHEET_NS,
) -> bytes:
    """Build a workbook from the inner XML of its parts. Sheet files are numbered in reverse tab order."""
    parts = {
        f"sheet{len(sheets) - n}.xml": (
            "worksheet",
            f"<sheetData>{rows_xml}</sheetData>",
        )
        for n, rows_xml in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>'
        for name, part in zip(sheets, parts)
    )
    parts |= {
        "text.xml": ("sharedStrings", shared_strings),
        "look.xml": ("styles", styles),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{part}" Type="{RELATIONSHIPS_NS}/{part_type}" Target="{part}"/>'
        for part, (part_type, _) in parts.items()
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        root_relationship_xml = f'<Relationship Id="a" Type="{RELATIONSHIPS_NS}/officeDocument" Target="/xl/workbook.xml"/>'
        archive.writestr(
            "_rels/.rels", f"<Relationships>{root_relationship_xml}</Relationships>"
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        workbook_xml = f'<workbook xmlns="{space}" xmlns:r="{RELATIONSHIPS_NS}">{options}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        for part, (part_type, xml) in parts.items():
            archive.writestr(
                f"xl/{part}", f'<{part_type} xmlns="{space}">{xml}</{part_type}>'
            )
    return buffer.getvalue()


def build_text_workbook(workbook: WorkbookData) -> bytes:
    """Build a workbook that stores every value as an inline string."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    def render_sheet(rows: Mapping[int, Sequence[str | None]]) -> str:
        return "".join(
            f'<row r="{row_index + 1}">{"".join(map(render_cell, cells))}</row>'
            for row_index, cells in sorted(rows.items())
        )

    return build_xlsx_package(
        {name: render_sheet(rows) for name, rows in workbook.items()}
    )
