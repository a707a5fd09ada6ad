"""Locate tables in a grid whose files differ in sheets, header rows and columns.

Layouts are joined in as data, so a single query plan handles every file and table, and an invalid file does not
affect the others. ``file_keys`` are the grid columns that identify a file; they include ``file_name``.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    transform,
    when,
)

from staffgauge.functions.sheets import latest_budget_sheet, sheet_month
from staffgauge.functions.text import header_text
from staffgauge.operators.columns import with_parsed
from staffgauge.operators.joins import lookup_join
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.sources.exports import TABLES
from staffgauge.sources.files import match_feed
from staffgauge.sources.layouts import (
    FIRST_SHEET,
    EFFECTIVE_SHEET,
    STORE_BUDGET,
    Layout,
)

DEFAULT_FILE_KEYS = ("file_name",)

_LAYOUT_TYPE = """array<struct<
    table_name: string, feed: string, wanted_sheet: string,
    header: struct<first_row: int, last_row: int, equal: string, equal_at: int, containing: string>,
    fields: array<struct<name: string, headers: array<string>, position: int, required: boolean>>
>>"""
_NOT_EMPTY = "exists(cells, cell -> cell != '')"
# Cheap pre-filter that lets most rows skip per-cell normalization.
_IS_HEADER_CANDIDATE = "contains(upper(concat_ws('', cells)), coalesce(substring_index(header.equal, ' ', 1), ''))"
_IS_HEADER = """
    (header.equal IS NULL OR IF(
        header.equal_at IS NULL, array_contains(headers, header.equal), get(headers, header.equal_at) = header.equal
    ))
    AND (header.containing IS NULL OR exists(headers, text -> contains(text, header.containing)))"""
# Map each field to the leftmost column of its first matching header: header priority overrides column order.
_FIELD_POSITIONS = """
    map_from_arrays(fields.name, transform(fields, field -> coalesce(field.position, int(get(array_remove(
        transform(field.headers, wanted -> array_position(transform(
            headers, text -> IF(startswith(wanted, '='), text = substr(wanted, 2), contains(text, wanted))
        ), true)), 0L), 0)) - 1)))"""
_IS_UNMAPPED_COLUMN = "array_position(map_values(positions), at) = 0"
_MISSING_REQUIRED_FIELDS = "array_join(sort_array(filter(fields, field -> field.required AND positions[field.name] IS NULL).name), ',')"


def build_layout_table(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build a DataFrame with one row per layout and a broadcast hint."""
    layouts_json = json.dumps([asdict(layout) for layout in layouts])
    return broadcast(
        spark.range(1, numPartitions=1).select(
            inline(from_json(lit(layouts_json), _LAYOUT_TYPE))
        )
    )


def list_sheets(
    grid: DataFrame,
    file_keys: Sequence[str] = DEFAULT_FILE_KEYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per file and sheet, with its ``sheet_index`` and the ``budget_month`` parsed from its name."""
    sheets = grid.groupBy(*file_keys, "sheet").agg(
        F.min("sheet_index").alias("sheet_index")
    )
    return sheets.withColumn("budget_month", sheet_month("sheet", rules))


def select_latest_period(
    grid: DataFrame,
    file_keys: Sequence[str] = DEFAULT_FILE_KEYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the effective sheet of each budget workbook, recording the selection rule in ``chosen_by``."""
    sheets = list_sheets(
        grid.filter(match_feed() == STORE_BUDGET.feed), file_keys, rules
    )
    effective_sheets = sheets.groupBy(*file_keys).agg(
        latest_budget_sheet().alias("sheet")
    )
    chosen_by_expr = "IF(budget_month IS NOT NULL, 'month', IF(contains(sheet, '_'), 'underscore', 'first')) AS chosen_by"
    sheets_with_month = effective_sheets.withColumn(
        "budget_month", sheet_month("sheet", rules)
    )
    return sheets_with_month.selectExpr(
        *file_keys, "sheet", chosen_by_expr, "budget_month"
    )


def locate_tables(
    grid: DataFrame,
    layouts: Sequence[Layout],
    file_keys: Sequence[str] = DEFAULT_FILE_KEYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per file and expected table, with its ``sheet`` (null if missing) and ``inspect_sheets`` results."""
    named_sheet = when(
        col("sheet").isin(*(layout.wanted_sheet for layout in layouts)), col("sheet")
    )
    files = (
        _filter_by_feed(list_sheets(grid, file_keys, rules), layouts)
        .groupBy(*file_keys, "feed")
        .agg(
            expr("min(struct(sheet_index, sheet)).sheet AS first_sheet"),
            latest_budget_sheet().alias("in_force"),
            collect_list(named_sheet).alias("named_sheets"),
        )
    )
    sheet_expr = f"""CASE WHEN wanted_sheet = '{FIRST_SHEET}' THEN first_sheet
                     WHEN wanted_sheet = '{EFFECTIVE_SHEET}' THEN in_force
                     WHEN array_contains(named_sheets, wanted_sheet) THEN wanted_sheet END AS sheet"""
    selected_sheets = files.join(
        build_layout_table(grid.sparkSession, layouts), "feed"
    ).selectExpr(*file_keys, "table_name", sheet_expr)
    return inspect_sheets(grid, selected_sheets, layouts, file_keys)


def inspect_sheets(
    grid: DataFrame,
    sheets: DataFrame,
    layouts: Sequence[Layout],
    file_keys: Sequence[str] = DEFAULT_FILE_KEYS,
) -> DataFrame:
    """Detect and validate the header of table ``table_name`` in each of ``sheets``.

    Adds its ``header_row``, normalized ``headers``, field ``positions``, and the validation result:
    ``problem``, ``missing_fields`` and ``status``.
    """
    layout_table = build_layout_table(grid.sparkSession, layouts)
    top_rows = grid.filter(
        f"src_row <= {max(layout.header.last_row for layout in layouts)}"
    )
    table_keys = [*file_keys, "table_name", "sheet"]
    detected_headers = (
        _filter_by_feed(top_rows, layouts)
        .join(layout_table, "feed")
        .filter(
            f"src_row BETWEEN header.first_row AND header.last_row AND {_IS_HEADER_CANDIDATE} AND {_NOT_EMPTY}"
        )
        .transform(with_parsed, headers=transform("cells", header_text))
        .filter(_IS_HEADER)
        .groupBy(*table_keys)
        .agg(
            expr(
                "min_by(struct(src_row AS header_row, headers, fields), src_row) AS first"
            )
        )
        .select(*table_keys, "first.*")
        .withColumn("positions", expr(_FIELD_POSITIONS))
        .withColumn("missing_fields", expr(f"nullif({_MISSING_REQUIRED_FIELDS}, '')"))
        .drop("fields")
    )
    problem_expr = """CASE WHEN sheet IS NULL THEN 'no_sheet'
                      WHEN header_row IS NULL THEN 'no_header'
                      WHEN missing_fields IS NOT NULL THEN 'missing_columns' END"""
    return with_status(
        sheets.join(detected_headers, table_keys, "left").withColumn(
            "problem", expr(problem_expr)
        )
    )


def with_status(checks: DataFrame) -> DataFrame:
    """Add a ``status`` column derived from ``problem``. An unreadable file fails even for an optional table."""
    is_optional = col("table_name").isin(
        *(name for name, table in TABLES.items() if table.optional)
    )
    is_skippable = is_optional & expr(
        "problem IN ('no_sheet', 'no_header', 'missing_columns')"
    )
    return checks.withColumn(
        "status",
        when(isnull("problem"), "ok").when(is_skippable, "empty").otherwise("failed"),
    )


def extract_data_rows(
    grid: DataFrame,
    tables: DataFrame,
    fields: Sequence[str] = (),
    file_keys: Sequence[str] = DEFAULT_FILE_KEYS,
) -> DataFrame:
    """Return the non-empty rows below the header of each valid table, with one raw column for each of ``fields``."""
    secondary_keys = [key for key in (*file_keys, "sheet") if key != "file_name"]
    rows = lookup_join(
        grid, tables.filter("status = 'ok'"), "file_name", secondary_keys, "inner"
    )
    field_columns = {name: expr(f"get(cells, positions['{name}'])") for name in fields}
    return rows.filter(f"src_row > header_row AND {_NOT_EMPTY}").withColumns(
        field_columns
    )


def unmapped_columns(keep_empty: bool) -> dict[str, Column]:
    """Build ``other_headers`` and ``other_values`` for the unmapped columns of ``extract_data_rows``, left to right."""
    value_filter = "true" if keep_empty else "column.cells != ''"
    unmapped_expr = f"filter(arrays_zip(headers, cells), (column, at) -> {value_filter} AND {_IS_UNMAPPED_COLUMN})"
    return {
        "other_headers": expr(
            f"transform({unmapped_expr}.headers, text -> coalesce(text, ''))"
        ),
        "other_values": expr(f"{unmapped_expr}.cells"),
    }


def get_field_names(*layouts: Layout) -> list[str]:
    return list(
        dict.fromkeys(field.name for layout in layouts for field in layout.fields)
    )


def resolve_fields(
    tables: DataFrame, file_keys: Sequence[str] = DEFAULT_FILE_KEYS
) -> DataFrame:
    """Return one row per field of each table with a header: its ``cell_index`` and ``header_text``, null if unmatched."""
    fields = tables.select("*", explode("positions").alias("field_name", "cell_index"))
    header_text_expr = "IF(cell_index IS NULL, NULL, coalesce(get(headers, cell_index), '')) AS header_text"
    return fields.selectExpr(
        *file_keys, "table_name", "field_name", "cell_index", header_text_expr
    )


def count_data_rows(
    grid: DataFrame, tables: DataFrame, file_keys: Sequence[str] = DEFAULT_FILE_KEYS
) -> DataFrame:
    """Add a ``data_rows`` count to ``tables``, using 0 for invalid tables."""
    table_keys = [*file_keys, "table_name"]
    counts = (
        extract_data_rows(grid, tables, (), file_keys)
        .groupBy(*table_keys)
        .agg(expr("count(*) AS data_rows"))
    )
    return tables.join(counts, table_keys, "left").fillna({"data_rows": 0})


def _filter_by_feed(grid: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return with_parsed(grid, feed=match_feed()).filter(
        col("feed").isin(*(layout.feed for layout in layouts))
    )
