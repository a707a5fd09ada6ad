"""Feeds that arrive as Parquet or CSV tables, with their declared schemas."""

import csv
import logging
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    from_csv,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from staffgauge import storage
from staffgauge.operators.columns import with_parsed
from staffgauge.scratch import land
from staffgauge.session import map_concurrently
from staffgauge.sources.delimited import split_records

log = logging.getLogger(__name__)


class FeedError(ValueError):
    """An input that the run cannot do without is missing or lacks a column."""


def _raw_export_schema(*names: str) -> dict[str, str]:
    """A raw export: each row's position in it, then its cells as they were typed."""
    return {"src_row": "bigint"} | dict.fromkeys(names, "string")


SCHEMAS = {
    "raw_roster": _raw_export_schema(
        "person_id", "store_label", "job_title", "full_name", "shift_name", "remarks"
    ),
    "raw_hr": _raw_export_schema("person_id", "job_title", "override_fte"),
    "raw_hires": _raw_export_schema("person_id", "hired_at"),
    "raw_terminations": _raw_export_schema("person_id", "terminated_at"),
    "raw_leaves": _raw_export_schema(
        "person_id", "leave_type", "start_date", "end_date", "remarks"
    )
    | {"recorded_at": "timestamp"},
    "raw_store_budget": _raw_export_schema(
        "sheet", "store_code", "master_name", "authorized_fte"
    ),
    "raw_override_list": _raw_export_schema("person_id", "override_fte"),
    "raw_job_catalog": _raw_export_schema("job_title", "job_group", "catalog_fte"),
    "raw_group_factors": _raw_export_schema("group_fte", "job_group"),
    "roster_archive": {"export_date": "date"}
    | _raw_export_schema("person_id", "store_label", "job_title"),
    "workbooks": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    "sheet_rows": {
        "file_name": "string",
        "sheet": "string",
        "sheet_index": "int",
        "src_row": "bigint",
        "cells": "array<string>",
    },
}

# RFC 4180 quoting with no trimming, so that text comes back unchanged and opens in a spreadsheet.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What a column of each type reads as where its Parquet file lacks it. These values lie outside the range of real
# cells, so a file's statistics rule them out unread.
MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-6704871239547810023L",
    "date": "DATE '1599-03-07'",
    "timestamp": "TIMESTAMP '1901-03-07 05:11:13.000017Z'",
}


class TableSpec(NamedTuple):
    """A table that the jobs read: its export, the columns it needs, and whether a run can go without it."""

    export: str
    required: tuple[str, ...]
    optional: bool = False


TABLES = {
    "roster": TableSpec("raw_roster", ("person_id", "store_label")),
    "hires": TableSpec("raw_hires", ("person_id", "hired_at"), optional=True),
    "terminations": TableSpec(
        "raw_terminations", ("person_id", "terminated_at"), optional=True
    ),
    "hr_titles": TableSpec("raw_hr", ("person_id", "job_title")),
    "overrides": TableSpec("raw_hr", ("person_id", "override_fte"), optional=True),
    "leaves": TableSpec(
        "raw_leaves",
        ("person_id", "leave_type", "start_date", "end_date"),
        optional=True,
    ),
    "store_budget": TableSpec(
        "raw_store_budget", ("store_code", "master_name", "authorized_fte", "sheet")
    ),
    "group_factors": TableSpec("raw_group_factors", ("group_fte", "job_group")),
    "job_catalog": TableSpec(
        "raw_job_catalog", ("job_title", "job_group", "catalog_fte")
    ),
    "override_list": TableSpec("raw_override_list", ("person_id", "override_fte")),
    "roster_archive": TableSpec(
        "roster_archive", ("export_date", "person_id", "store_label")
    ),
}
WEIGHT_TABLES = ("roster", "hr_titles", "job_catalog", "group_factors")
HEADCOUNT_TABLES = (*WEIGHT_TABLES, "store_budget", "hires", "terminations")
STAFF_TABLES = (*HEADCOUNT_TABLES, "overrides")
REPORT_TABLES = (*STAFF_TABLES, "leaves")


def get_declared_schema(export: str) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in SCHEMAS[export].items())


def get_required_columns(export: str) -> list[str]:
    """The columns that some job cannot do without, so that nulls must not stand in for them."""
    needed = {
        name
        for table in TABLES.values()
        if table.export == export
        for name in ("src_row", *table.required)
    }
    return [
        name
        for name, kind in SCHEMAS[export].items()
        if kind in MISSING_COLUMN_SENTINELS and (name in needed or not needed)
    ]


def build_sentinel_schema(
    export: str, schema: StructType
) -> tuple[StructType, dict[str, Column]]:
    """A schema under which needed columns that a Parquet file lacks read as ABSENT, and a test for each of them."""
    marks = {
        name: MISSING_COLUMN_SENTINELS[SCHEMAS[export][name]]
        for name in get_required_columns(export)
        if name in schema.names
    }
    fields = [
        (
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": marks[field.name]},
            )
            if field.name in marks
            else field
        )
        for field in schema
    ]
    return StructType(fields), {
        name: expr(f"{name} <=> {mark}") for name, mark in marks.items()
    }


def read_export(spark: SparkSession, folder: str, export: str) -> DataFrame:
    """Read ``<export>.parquet``, else ``<export>.csv``, with its declared schema. Either may be a folder of parts.

    Which columns exist is taken from the files, and unknown ones are kept. A needed column that any part lacks is
    left out instead of turning into nulls, so that ``check_columns`` can tell a lost column from an empty one.
    """
    for suffix, read in {"parquet": _read_parquet, "csv": _read_csv}.items():
        if storage.exists(spark, path := f"{folder}/{export}.{suffix}"):
            return read(spark, path, export)
    raise FeedError(f"Feed {export} is missing from {folder}")


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """The raw rows behind each table. Every export is opened once, and all of them at the same time."""
    exports = {table: TABLES[table].export for table in tables}
    names = sorted(set(exports.values()))
    opened = dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_export(spark, folder, name), names
            ),
        )
    )
    return {table: opened[export] for table, export in exports.items()}


def missing_columns(table: str, raw: DataFrame) -> list[str]:
    return [
        name for name in ("src_row", *TABLES[table].required) if name not in raw.columns
    ]


def check_columns(table: str, raw: DataFrame) -> DataFrame:
    """Return ``raw`` if it has the table's columns. If not, fail, or warn and go without an optional table."""
    export, _, optional = TABLES[table]
    if not (missing := missing_columns(table, raw)):
        return raw
    lacking = ", ".join(missing)
    found = ", ".join(raw.columns)
    if not optional:
        raise FeedError(
            f"Feed {export} lacks {lacking}, which table {table} needs. Columns found: {found}"
        )
    log.warning(
        "Feed %s lacks %s; table %s is treated as empty. Columns found: %s",
        export,
        lacking,
        table,
        found,
    )
    return raw.filter("false").withColumns(
        {name: lit(None).cast(SCHEMAS[export][name]) for name in missing}
    )


def _read_parquet(spark: SparkSession, path: str, export: str) -> DataFrame:
    merged = spark.read.parquet(path, mergeSchema=True)
    _check_types(export, merged.schema)
    schema = _apply_declared_types(export, merged.schema)
    lost = []
    # The schema of a lone file is its own. Among several, any might lack a column that the others have.
    if len(merged.inputFiles()) > 1:
        marked, tests = build_sentinel_schema(export, schema)
        lacking = (
            spark.read.schema(marked)
            .parquet(path)
            .filter(reduce(or_, tests.values(), lit(False)))
        )
        names = array(*(F.max(when(absent, name)) for name, absent in tests.items()))
        lost = lacking.agg(array_compact(names), count("*")).first()[0]
    return spark.read.schema(schema).parquet(path).drop(*lost)


def _read_csv(spark: SparkSession, path: str, export: str) -> DataFrame:
    """Many tasks parse each file, under its own header. The rows are stored, so that this happens once."""
    headers, rows, cut_off = split_records(spark, path)
    if damaged := cut_off.first():
        raise FeedError(
            f"Feed {export} ends inside a quoted cell in {unquote(damaged.file)}"
        )
    texts = sorted(
        text
        for (text,) in headers.select(col("header").cast("binary")).distinct().collect()
    )
    if not texts:
        return spark.range(0).select()
    layouts = {
        f"layout_{n}": _apply_declared_types(export, _schema_from_header(text, export))
        for n, text in enumerate(texts)
    }
    layout_of = coalesce(
        *(
            when(col("header").cast("binary") == t, name)
            for name, t in zip(layouts, texts)
        )
    )
    parsed = rows.join(headers.select("file", layout_of.alias("layout")), "file")
    for name, schema in layouts.items():
        cells = from_csv("record", schema.toDDL(), CSV_OPTIONS)
        parsed = with_parsed(parsed, **{name: when(col("layout") == name, cells)})
    columns = defaultdict(list)
    for name, schema in layouts.items():
        for column in schema.names:
            columns[column].append(col(name)[column])
    lost = [
        column
        for column in get_required_columns(export)
        if len(columns.get(column, ())) < len(layouts)
    ]
    return land(
        parsed.select(
            *(coalesce(*cells).alias(name) for name, cells in columns.items())
        ).drop(*lost),
        export,
    )


def _schema_from_header(header: bytes, export: str) -> StructType:
    """Text columns under the names in a header. Blank and repeated names are told apart by their position."""
    try:
        (names,) = csv.reader([header.decode(errors="replace")])
    except csv.Error as error:
        raise FeedError(f"Feed {export} has an unreadable header: {error}") from error
    uses = Counter(name.lower() for name in names)
    names = [
        name if name and uses[name.lower()] == 1 else f"{name or '_c'}{at}"
        for at, name in enumerate(names)
    ]
    return StructType([StructField(name, StringType()) for name in names])


def _apply_declared_types(export: str, stored: StructType) -> StructType:
    declared = StructType.fromDDL(get_declared_schema(export))
    return StructType(
        [
            declared[field.name] if field.name in declared.names else field
            for field in stored
        ]
    )


def _check_types(export: str, stored: StructType) -> None:
    """Converting instead would hide damage: an ID stored as a number has already lost its leading zeros."""
    for field in stored:
        found = field.dataType.simpleString()
        wanted = SCHEMAS[export].get(field.name, found)
        if found != wanted and (found, wanted) != ("int", "bigint"):
            raise FeedError(
                f"Feed {export} stores {field.name} as {found} instead of {wanted}"
            )
