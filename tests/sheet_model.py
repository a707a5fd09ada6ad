"""Pure-Python reference implementation of per-workbook table detection, used to verify the Spark plans."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property

from staffgauge.rules import SPANISH_MONTHS
from staffgauge.sources.layouts import (
    FEED_PATTERNS,
    FIRST_SHEET,
    EFFECTIVE_SHEET,
    Field,
    Layout,
)
from tests.xlsx_files import WorkbookData


def group_by_workbook(sheet_rows: Iterable[tuple]) -> dict:
    workbooks = defaultdict(dict)
    for file, sheet, _, row_number, cells in sorted(
        sheet_rows, key=lambda row: (row[2], row[1])
    ):
        workbooks[file].setdefault(sheet, {})[row_number] = cells
    return workbooks


def matches_feed(file_name: str, feed: str) -> bool:
    return fnmatchcase(file_name, FEED_PATTERNS[feed])


def month_of(sheet: str) -> date | None:
    month, year, *_ = f"{sheet.upper()}_".split("_")
    if month in SPANISH_MONTHS and len(year) == 2 and year.isascii() and year.isdigit():
        return date(2000 + int(year), SPANISH_MONTHS.index(month) + 1, 1)
    return None


def get_effective_sheet(workbook: WorkbookData) -> tuple[str, str]:
    candidates_by_rule = {
        "month": sorted(
            filter(month_of, workbook),
            key=lambda sheet: (month_of(sheet), sheet),
            reverse=True,
        ),
        "underscore": [sheet for sheet in workbook if "_" in sheet],
        "first": [*workbook, None],
    }
    return next(
        (sheets[0], rule) for rule, sheets in candidates_by_rule.items() if sheets
    )


def cell_at(cells: list, index: int | None) -> str | None:
    return cells[index] if index is not None and index < len(cells) else None


def get_status(table_name: str, problem: str | None) -> str:
    if problem is None:
        return "ok"
    is_optional = table_name in ("hires", "terminations", "overrides", "leaves")
    return (
        "empty"
        if is_optional and problem not in ("no_file", "unreadable")
        else "failed"
    )


@dataclass
class ReferenceTable:
    layout: Layout
    book: WorkbookData
    named_sheet: str | None = None

    @cached_property
    def sheet(self) -> str | None:
        requested_sheet = self.named_sheet or self.layout.wanted_sheet
        sheet_by_rule = {
            FIRST_SHEET: next(iter(self.book), None),
            EFFECTIVE_SHEET: get_effective_sheet(self.book)[0],
        }
        return (
            requested_sheet
            if requested_sheet in self.book
            else sheet_by_rule.get(requested_sheet)
        )

    @cached_property
    def header_row(self) -> int | None:
        rule = self.layout.header
        for row_number in range(rule.first_row, rule.last_row + 1):
            texts = self._texts(row_number)
            candidates = (
                texts if rule.equal_at is None else [cell_at(texts, rule.equal_at)]
            )
            matches_rule = rule.equal in (None, *candidates) and any(
                (rule.containing or "") in text for text in texts
            )
            if matches_rule and any(self.book[self.sheet][row_number]):
                return row_number
        return None

    @cached_property
    def headers(self) -> list[str]:
        return self._texts(self.header_row)

    @cached_property
    def positions(self) -> dict[str, int | None]:
        return (
            {field.name: self._position(field) for field in self.layout.fields}
            if self.headers
            else {}
        )

    @property
    def missing(self) -> str | None:
        names = [
            field.name
            for field in self.layout.fields
            if field.required and self.positions.get(field.name, 0) is None
        ]
        return ",".join(sorted(names)) or None

    @property
    def problem(self) -> str | None:
        failures = {
            "no_sheet": self.sheet is None,
            "no_header": self.header_row is None,
            "missing_columns": self.missing,
        }
        return next((problem for problem, applies in failures.items() if applies), None)

    @property
    def rows(self) -> dict[int, list]:
        if self.problem:
            return {}
        return {
            row_number: cells
            for row_number, cells in self.book[self.sheet].items()
            if row_number > self.header_row and any(cells)
        }

    def raw(self) -> list[tuple]:
        """Return each data row as a tuple of its row number and field values."""
        return [
            (row_number, *(cell_at(cells, index) for index in self.positions.values()))
            for row_number, cells in self.rows.items()
        ]

    def _texts(self, row_number: int | None) -> list[str]:
        return [
            (cell or "").replace("\xa0", " ").strip().upper()
            for cell in self.book.get(self.sheet, {}).get(row_number, [])
        ]

    def _position(self, field: Field) -> int | None:
        matches = (
            index
            for pattern in field.headers
            for index, text in enumerate(self.headers)
            if (f"={text}" == pattern if pattern.startswith("=") else pattern in text)
        )
        return next(matches, field.position)
