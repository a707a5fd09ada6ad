"""Write one .xlsx workbook per key in parallel.

Spark renders and sorts the sheet rows, and each task streams its partition to files. The XLSX row limit bounds
the number of rows a task receives per key. Keys that exceed it are filtered out before the shuffle.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, concat, expr, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from staffgauge import storage
from staffgauge.operators.columns import quoted
from staffgauge.operators.reduce import aggregate_by_key, row_count, union_tables
from staffgauge.scratch import cut_lineage, land
from staffgauge.session import register_pickle_by_value, get_shuffle_partitions
from staffgauge.sources.xlsx import MAX_ROWS

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main"'
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
# Cell style 1 formats dates and style 2 formats timestamps.
_STYLES = (
    f"<styleSheet {_MAIN}><fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>"
    '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_TEXT_OPEN = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_CLOSE = "</t></is></c>"
# XLSX escape sequences for characters that XML forbids or normalizes.
_UNSAFE = {
    code: f"_x{code:04X}_" for code in [*range(9), *range(11, 32), 0xFFFE, 0xFFFF]
} | {13: "&#13;"}


class Sheet(NamedTuple):
    """A sheet written to every workbook. ``rows`` must include the key column (not written) and the ``order`` column.

    For extra columns that vary by workbook, ``own_columns`` names two string array columns in ``rows``: the headers
    and the values. ``headers`` selects and orders the remaining columns and maps each to its header text.
    """

    name: str
    rows: DataFrame
    order: str
    own_columns: tuple[str, str] | tuple[()] = ()
    headers: Mapping[str, str] | None = None


def write_workbooks(
    keys_df: DataFrame,
    sheets: Sequence[Sheet],
    folder: str,
    file_name: str,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write ``<folder>/<key>=<value>/<file_name>`` for each value in the single-column ``keys_df``.

    Returns each key with its file's ``uri`` and ``size``, or nulls if a sheet exceeds the row limit: sheets are never
    truncated. A file appears only when complete and replaces any existing one, so task retries and reruns are safe.
    """
    register_pickle_by_value()
    spark, (key,) = keys_df.sparkSession, keys_df.columns
    row_counts = [
        row_count(f"rows_{index}", sheet.rows) for index, sheet in enumerate(sheets)
    ]
    within_limit = array_max(array(*(count.name for count in row_counts))) < max_rows
    counts_df = cut_lineage(
        aggregate_by_key([key], [row_count("wanted", keys_df), *row_counts]).filter(
            "wanted > 0"
        )
    )

    xml_df = (
        union_tables(
            _build_sheet_rows(keys_df, sheet, index)
            for index, sheet in enumerate(sheets)
        )
        .join(counts_df.filter(within_limit).select(key), key)
        .repartition(get_shuffle_partitions(spark), key)
        .sortWithinPartitions(
            key,
            "sheet_index",
            *(f"order_{index}" for index in range(len(sheets))),
            "xml",
        )
        .select(key, "sheet_index", "xml")
    )
    names = [sheet.name for sheet in sheets]
    write = partial(
        _write_workbook_partition,
        root=storage.qualify_path(spark, folder),
        key=key,
        file_name=file_name,
        sheets=names,
    )
    written_df = xml_df.mapInArrow(write, f"{key} string, uri string, size bigint")
    return land(
        union_tables([written_df, counts_df.filter(~within_limit).select(key)]),
        "written",
    )


def workbook_folder_name(key: str, value: str) -> str:
    """Return a workbook's folder name. The value is URL-encoded so that it stays a single path segment."""
    return f"{key}={quote(value, safe='')}"


def _build_sheet_rows(keys_df: DataFrame, sheet: Sheet, index: int) -> DataFrame:
    """Render each row as ``xml`` and add a header row per workbook. Headers have a null sort key, so they sort first."""
    (key,) = keys_df.columns
    headers = sheet.headers or {
        name: name for name in sheet.rows.drop(key, *sheet.own_columns).columns
    }
    header_cells = [
        lit(
            "".join(
                _TEXT_OPEN + escape(text) + _TEXT_CLOSE for text in headers.values()
            )
        )
    ]
    data_cells = [
        expr(_cell_xml_sql(quoted(name), sheet.rows.schema[name].dataType))
        for name in headers
    ]
    if sheet.own_columns:
        headers_col, values_col = sheet.own_columns
        keys_df = keys_df.join(
            sheet.rows.groupBy(key).agg(F.max(headers_col).alias(headers_col)),
            key,
            "left",
        )
        for cells, column in [(header_cells, headers_col), (data_cells, values_col)]:
            cells.append(
                expr(
                    f"concat_ws('', transform({column}, text -> {_cell_xml_sql('text', StringType())}))"
                )
            )
    data_df = sheet.rows.select(
        key,
        struct(sheet.order).alias(f"order_{index}"),
        concat(*data_cells).alias("xml"),
    )
    return union_tables(
        [data_df, keys_df.select(key, concat(*header_cells).alias("xml"))]
    ).withColumn("sheet_index", lit(index))


def _cell_xml_sql(value: str, kind: DataType) -> str:
    """Build SQL that renders a value as cell XML. Numbers, booleans and dates keep their type; the rest become text."""
    if isinstance(kind, NumericType):
        cell = f"concat('<c><v>', {value}, '</v></c>')"
        if isinstance(kind, FloatType | DoubleType):
            cell = f"IF(abs({value}) < double('inf'), {cell}, NULL)"
    elif isinstance(kind, BooleanType):
        cell = f"""concat('<c t="b"><v>', int({value}), '</v></c>')"""
    else:
        text = f"string({value})"
        escaped = f"regexp_replace({text}, '_(?=x[0-9A-Fa-f]{{4}})', '_x005F_')"
        text = f"IF(contains({text}, '_x'), {escaped}, nullif({text}, ''))"
        text = (
            f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
        )
        cell = f"concat('{_TEXT_OPEN}', {text}, '{_TEXT_CLOSE}')"
    if isinstance(kind, DateType | TimestampNTZType):
        serial = f"datediff(date({value}), DATE '1899-12-30')"
        style = 1
        if isinstance(kind, TimestampNTZType):
            serial = f"{serial} + (hour({value}) * 3600 + minute({value}) * 60 + second({value})) / 86400"
            style = 2
        # Excel serial dates are only correct from March 1900, so earlier dates are written as text.
        cell = f"""IF({serial} >= 61, concat('<c s="{style}"><v>', {serial}, '</v></c>'), {cell})"""
    return f"coalesce({cell}, '<c/>')"


def _write_workbook_partition(
    batches: Iterator[pa.RecordBatch],
    root: str,
    key: str,
    file_name: str,
    sheets: list[str],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for key_value, workbook_rows in groupby(rows, itemgetter(0)):
        uri = f"{root}/{quote(workbook_folder_name(key, key_value), safe='=')}"
        fs, folder = storage.task_file_system(uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path) as target:
            _write_package(target, sheets, workbook_rows)
            size = target.tell()
        fs.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch(
            {key: [key_value], "uri": [f"{uri}/{quote(file_name)}"], "size": [size]}
        )


def _write_package(target: BinaryIO, sheets: list[str], rows: Iterable[tuple]) -> None:
    sheet_parts = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(sheets) + 1)
    ]
    part_types = dict.fromkeys(sheet_parts, "worksheet") | {"styles.xml": "styles"}
    tabs = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    with ZipFile(target, "w", ZIP_DEFLATED) as package:
        package.writestr(
            "[Content_Types].xml",
            _content_types_xml(part_types | {"workbook.xml": "sheet.main"}),
        )
        package.writestr(
            "_rels/.rels", _relationships_xml({"xl/workbook.xml": "officeDocument"})
        )
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN} xmlns:r="{_LINKS}"><sheets>{tabs}</sheets></workbook>',
        )
        package.writestr("xl/_rels/workbook.xml.rels", _relationships_xml(part_types))
        package.writestr("xl/styles.xml", _STYLES)
        for part, (_, sheet_rows) in zip(sheet_parts, groupby(rows, itemgetter(1))):
            # Force ZIP64: a streamed sheet's size is not known up front, and plain zip entries are limited to 2 GB.
            with package.open(f"xl/{part}", "w", force_zip64=True) as sheet:
                sheet.write(f"<worksheet {_MAIN}><sheetData>".encode())
                for chunk in batched(sheet_rows, 1000):
                    text = "".join(f"<row>{cells}</row>" for *_, cells in chunk)
                    sheet.write(_sanitize_text(text).encode())
                sheet.write(b"</sheetData></worksheet>")


def _sanitize_text(text: str) -> str:
    """Escape XML-unsafe characters. Avoids ``translate``, which does a per-character lookup on any non-ASCII text."""
    for code, escaped in _UNSAFE.items():
        if chr(code) in text:
            text = text.replace(chr(code), escaped)
    return text


def _relationships_xml(part_types: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_LINKS}/{part_type}" Target="{part}"/>'
        for number, (part, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{relationships}</Relationships>'


def _content_types_xml(part_types: dict[str, str]) -> str:
    mime_prefix = "application/vnd.openxmlformats"
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{mime_prefix}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    rels_default = f'<Default Extension="rels" ContentType="{mime_prefix}-package.relationships+xml"/>'
    return f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">{rels_default}{overrides}</Types>'
