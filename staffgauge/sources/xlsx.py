"""Cell values of one .xlsx file, as text. Runs inside a task."""

import io
import math
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# A row as sheet name, sheet position, row number and cells; positions and numbers count from 0.
SheetRow = tuple[str, int, int, list[str | None]]

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
# So much of a part's XML is parsed at a time.
CHUNK_BYTES = 16 << 10

_FIRST_COLUMNS = {letter: number for number, letter in enumerate(ascii_uppercase, 1)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


@dataclass(frozen=True)
class NumberStyles:
    """What turns a stored number into text: which cell styles show dates, and the workbook's day zero."""

    date_styles: frozenset[int]
    from_1904: bool

    @classmethod
    def of(
        cls,
        style_formats: Sequence[int],
        custom_formats: Mapping[int, str],
        from_1904: bool,
    ):
        def shows_date(number_format: int) -> bool:
            if number_format not in custom_formats:
                return number_format in BUILT_IN_DATE_FORMATS
            return bool(
                re.search(
                    "[dmyhs]",
                    _FORMAT_LITERALS.sub("", custom_formats[number_format]).lower(),
                )
            )

        return cls(
            frozenset(
                style
                for style, number in enumerate(style_formats)
                if shows_date(number)
            ),
            from_1904,
        )

    def text(self, stored: str, style: int) -> str:
        """Dates to the second. Whole numbers lose point and exponent, which would corrupt IDs and codes."""
        number = float(stored)
        if style in self.date_styles and (moment := self._moment(number)):
            return moment.isoformat(" ")
        if stored.isdigit() and stored.isascii() and stored[0] != "0":
            return stored
        if (
            number.is_integer()
            and (exact := Decimal(stored)) == exact.to_integral_value()
        ):
            return str(int(exact))
        return stored

    def _moment(self, days: float) -> datetime | None:
        # The 1900 system counts a 29 February 1900 that never was.
        day_zero = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 31 if 1 <= days < 60 else 30)
        )
        try:
            return day_zero + timedelta(seconds=math.floor(days * 86_400 + 0.5))
        except (OverflowError, ValueError):
            return None


class _Tags(NamedTuple):
    """The names of a cell and its parts, in the workbook's namespace."""

    cell: str
    value: str
    inline: str
    run: str
    text: str


def read_xlsx(content: bytes) -> Iterator[SheetRow]:
    """The non-empty rows of every sheet. Formulas give their stored result and errors count as empty."""
    with ZipFile(io.BytesIO(content)) as package:
        book_part = _find_main_part(package)
        book = ElementTree.fromstring(package.read(book_part))
        links = _read_relationships(package, book_part)
        if not book.tag.endswith("workbook"):
            raise ValueError("the package holds no workbook")
        parts = dict(links.values())
        space = book.tag.removesuffix("workbook")
        tags = _Tags(*(space + name for name in ("c", "v", "is", "r", "t")))
        strings = [
            _parse_string(item, tags)
            for item in _iter_elements(
                package, parts.get("sharedStrings"), f"{space}si"
            )
        ]
        styles = _read_number_styles(package, parts.get("styles"), book)
        for index, sheet in enumerate(book.iterfind("{*}sheets/{*}sheet")):
            _, part = links[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            number = 0
            for row in _iter_elements(package, part, f"{space}row"):
                number = int(row.get("r", number + 1))
                if cells := _parse_cells(row, tags, strings, styles):
                    yield sheet.attrib["name"], index, number - 1, cells


def _find_main_part(package: ZipFile) -> str:
    return dict(_read_relationships(package, "").values())["officeDocument"]


def _read_relationships(package: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The kind and path of each part that ``part`` links to, by link ID."""
    folder, name = posixpath.split(part)
    links = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        link.attrib["Id"]: (
            posixpath.basename(link.attrib["Type"]),
            posixpath.normpath(posixpath.join("/", folder, link.attrib["Target"]))[1:],
        )
        for link in links
    }


def _set_cell(cells: list[str | None], column: int, value: str) -> None:
    """Set a cell of a row, keeping the places of skipped cells."""
    if not 0 <= column < MAX_COLUMNS:
        raise ValueError(f"column {column} is outside the sheet")
    cells.extend([None] * (column + 1 - len(cells)))
    cells[column] = value


def _column_number(letters: str) -> int:
    """The number of a column, counted from 1."""
    column = 0
    for letter in letters:
        column = column * 26 + int(letter, 36) - 9
    return column


def _parse_cells(
    row: Element, tags: _Tags, strings: list[str], styles: NumberStyles
) -> list[str | None]:
    """Elements are found with ``findall``, which unlike ``iterfind`` evaluates no path in Python for a plain name."""
    cells, column = [], 0
    for cell in row.findall(tags.cell):
        if address := cell.get("r"):
            letters = address.rstrip("0123456789")
            column = _FIRST_COLUMNS.get(letters) or _column_number(letters)
        else:
            column += 1
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            value = ""
            for item in cell.findall(tags.inline):
                value += _parse_string(item, tags)
        elif not (value := cell.findtext(tags.value)) or kind == "e":
            continue
        elif kind == "s":
            value = strings[int(value)]
        elif kind == "n":
            value = styles.text(value, int(cell.get("s", 0)))
        elif kind == "b":
            value = "TRUE" if value in ("1", "true") else "FALSE"
        elif kind == "d":
            moment = datetime.fromisoformat(
                value if "-" in value else f"1899-12-30T{value.lstrip('T')}"
            )
            value = (moment.replace(tzinfo=None) + timedelta(seconds=0.5)).isoformat(
                " ", "seconds"
            )
        if not value:
            continue
        if len(cells) + 1 == column <= MAX_COLUMNS:
            cells.append(value)
        else:
            _set_cell(cells, column - 1, value)
    return cells


def _parse_string(item: Element, tags: _Tags) -> str:
    """Plain text, or formatted runs joined; phonetic hints are left out."""
    text = item.findtext(tags.text, "")
    if not text or len(item) > 1:
        text += "".join(run.findtext(tags.text, "") for run in item.findall(tags.run))
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_elements(package: ZipFile, part: str | None, tag: str) -> Iterator[Element]:
    """The elements with one tag, each dropped after use so that a large sheet is never held whole.

    The tree grows a chunk at a time, with no Python step per element. Only a last child can still be unfinished.
    """
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as source:
        while chunk := source.read(CHUNK_BYTES):
            parent = document
            while len(parent) and parent.tag != tag:
                for finished in parent[:-1]:
                    yield from finished.iter(tag)
                del parent[:-1]
                parent = parent[0]
            parser.feed(chunk)
    parser.close()
    yield from document.iter(tag)


def _read_number_styles(
    package: ZipFile, part: str | None, book: Element
) -> NumberStyles:
    styles = ElementTree.fromstring(package.read(part) if part else "<none/>")
    return NumberStyles.of(
        [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ],
        {
            int(item.attrib["numFmtId"]): item.attrib["formatCode"]
            for item in styles.iterfind("{*}numFmts/{*}numFmt")
        },
        any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        ),
    )
