"""Per-folder comparisons: alternative budget scenarios, drift between exports, and fallback exports."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, struct, when

from staffgauge.functions.dates import parse_date, parse_timestamp
from staffgauge.functions.numbers import parse_comma_number, parse_number
from staffgauge.functions.text import normalize_id, normalize_text
from staffgauge.jobs.folders import (
    FILE_KEYS,
    IngestResult,
    validate_decoded_files,
    extract_folder_feeds,
)
from staffgauge.operators.columns import with_parsed
from staffgauge.plans import staffing
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import land
from staffgauge.sources import conform
from staffgauge.sources.files import (
    match_feed,
    get_latest_snapshot,
    filter_selected_files,
    get_latest_two_files,
)
from staffgauge.sources.layouts import REPORT_LAYOUTS, STORE_BUDGET, Layout
from staffgauge.sources.workbooks import FILE_COLUMNS, extract_grid, scan_workbooks

# Key column per table (default: person_id) and parser per field (default: normalize_text).
ROW_KEYS = {
    "store_budget": "store_code",
    "job_catalog": "job_title",
    "group_factors": "job_group",
}
FIELD_PARSERS = {
    "person_id": normalize_id,
    "hired_at": partial(parse_timestamp, day_first=False),
    "terminated_at": partial(parse_timestamp, day_first=False),
    "start_date": partial(parse_date, day_first=True),
    "end_date": partial(parse_date, day_first=True),
    "override_fte": parse_number,
    "authorized_fte": parse_number,
    "group_fte": parse_number,
    "catalog_fte": parse_comma_number,
}


def compare_budget_scenarios(
    ingest_result: IngestResult, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each folder's store summary against every valid sheet of its budget file.

    ``is_default`` flags the sheet that the report uses, and ``is_future`` flags months after that of ``as_of``.
    Staffing is aggregated once, regardless of the number of sheets.
    """
    other_tables_ok = expr(
        "every(status != 'failed' OR table_name = 'store_budget') OVER (PARTITION BY folder)"
    )
    checks = ingest_result.checks.withColumn("folder_ok", other_tables_ok).filter(
        "folder_ok"
    )
    budgets = checks.filter("table_name = 'store_budget'").selectExpr(
        *FILE_KEYS, "table_name", "folder_ok", "sheet AS taken"
    )
    sheets = conform.list_sheets(ingest_result.grid, FILE_KEYS, rules).join(
        budgets, FILE_KEYS
    )
    sheets = land(
        conform.inspect_sheets(ingest_result.grid, sheets, [STORE_BUDGET], FILE_KEYS),
        "budget-sheets",
    )
    tables = checks.filter("table_name != 'store_budget'").unionByName(
        sheets, allowMissingColumns=True
    )
    gaps = staffing.compute_store_gaps(
        extract_folder_feeds(IngestResult(ingest_result.grid, tables), rules), as_of
    )
    flags = sheets.selectExpr(
        "folder",
        "sheet",
        "sheet = taken AS is_default",
        f"(budget_month > DATE '{as_of}') IS TRUE AS is_future",
    )
    return gaps.select("folder", "sheet", *staffing.SUMMARY_COLUMNS).join(
        flags, ["folder", "sheet"]
    )


def export_drift(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the row counts, keys and layout of each table between a feed's latest and previous exports.

    This catches a partial or rearranged export that passes validation. Cells are parsed as in the report before
    comparison, so a different format of the same date or ID does not count as a change.
    """
    export_pairs = land(get_latest_two_files(files), "export-pairs")
    table_keys = ["folder", "table_name"]
    grid = land(
        extract_grid(scan_workbooks(filter_selected_files(files, export_pairs))), "grid"
    )
    expected = export_pairs.join(
        conform.build_layout_table(files.sparkSession, REPORT_LAYOUTS), "feed"
    )
    located = conform.locate_tables(grid, REPORT_LAYOUTS, FILE_COLUMNS, rules)
    tables = expected.select(*FILE_COLUMNS, "table_name", "is_new").join(
        located, [*FILE_COLUMNS, "table_name"], "left"
    )
    tables = land(tables, "tables")

    layout_expr = "transform(map_values(positions), at -> struct(at, coalesce(get(headers, at), '')))"
    comparison = (
        tables.withColumn("layout", expr(layout_expr))
        .groupBy(*table_keys)
        .agg(
            expr("max(file_name) FILTER (WHERE is_new) AS file_name"),
            expr("max(file_name) FILTER (WHERE NOT is_new) AS previous_file"),
            expr("count_if(status = 'ok') = 2 AS is_comparable"),
            expr("min(layout) != max(layout) AS layout_changed"),
        )
    )
    counts = _count_key_changes(
        conform.extract_data_rows(
            grid, tables, conform.get_field_names(*REPORT_LAYOUTS), FILE_COLUMNS
        ),
        table_keys,
    )
    metric_exprs = [
        f"IF(is_comparable, coalesce({name}, 0), NULL) AS {name}"
        for name in counts.drop(*table_keys).columns
    ]
    return comparison.join(counts, table_keys, "left").selectExpr(
        *comparison.columns[:-1],
        *metric_exprs,
        "IF(is_comparable, layout_changed, NULL) AS layout_changed",
    )


def export_fallbacks(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the last valid export of each feed whose latest export has validation ``problems``.

    The report never falls back automatically, because stale data would be mistaken for current data. The result gives
    a folder's owner the ``fallback_file``, how much older it is, and the number of ``files_to_remove`` for it to be
    used. All three are null if there is no valid export. Unless ``stops_report`` is true, a problem only leaves an
    optional table empty. Earlier exports are decoded only for the affected feeds.
    """
    feed_keys = ["folder", "feed"]
    latest = get_latest_snapshot(files).filter("candidates > 0").drop("candidates")
    invalid = land(
        _with_validation_problems(files, latest, rules).filter("size(problems) > 0"),
        "faulty-exports",
    )
    all_exports = files.select(*FILE_COLUMNS, "modified_at", match_feed().alias("feed"))
    earlier = _with_validation_problems(
        files,
        all_exports.join(invalid, feed_keys, "left_semi").join(
            invalid, "file_id", "left_anti"
        ),
        rules,
    )
    earlier = earlier.withColumn(
        "rank", expr("struct(-unix_micros(modified_at) AS age, file_name, file_id)")
    )
    fallbacks = (
        earlier.filter("size(problems) = 0")
        .groupBy(*feed_keys)
        .agg(F.min("rank").alias("fallback"))
    )
    files_to_remove = expr("count_if(rank < fallback) + 1 AS files_to_remove")
    return invalid.join(
        earlier.join(fallbacks, feed_keys)
        .groupBy(*feed_keys, "fallback")
        .agg(files_to_remove),
        feed_keys,
        "left",
    ).selectExpr(
        *feed_keys,
        "file_name",
        "problems",
        "stops_report",
        "fallback.file_name AS fallback_file",
        "(unix_micros(modified_at) + fallback.age) / 3600e6 AS hours_older",
        "files_to_remove",
    )


def _with_validation_problems(
    files: DataFrame, exports: DataFrame, rules: Rules
) -> DataFrame:
    """Run the report's validation on ``exports``, a subset of ``files``, adding ``problems`` and ``stops_report``."""
    exports = land(exports, "exports")
    decoded = land(scan_workbooks(filter_selected_files(files, exports)), "grid")
    # Treat each file as its own folder so that several exports of a feed can be validated in one pass.
    per_file_inputs = (
        df.withColumn("folder", col("file_id").cast("string"))
        for df in (exports, decoded)
    )
    check_results = (
        validate_decoded_files(*per_file_inputs, rules)
        .checks.groupBy(expr("bigint(folder) AS file_id"))
        .agg(
            expr("sort_array(collect_list(table_name || ': ' || problem)) AS problems"),
            expr("any(status = 'failed') AS stops_report"),
        )
    )
    return exports.join(check_results, "file_id")


def _count_key_changes(df: DataFrame, table_keys: list[str]) -> DataFrame:
    parse_exprs = (
        when(col("table_name") == layout.table_name, _parsed_row_struct(layout))
        for layout in REPORT_LAYOUTS
    )
    parsed_row = coalesce(*parse_exprs)
    by_version = with_parsed(df, read=parsed_row).groupBy(
        *table_keys, "read.key", "read.content"
    )
    by_key = by_version.agg(
        expr("count_if(is_new) AS new"), expr("count_if(NOT is_new) AS old")
    ).groupBy(*table_keys, "key")
    return (
        by_key.agg(
            expr("sum(new) AS new"),
            expr("sum(old) AS old"),
            expr("any(new = 0 OR old = 0) AS differs"),
        )
        .groupBy(*table_keys)
        .agg(
            expr("sum(new) AS data_rows"),
            expr("sum(old) AS previous_rows"),
            expr("count_if(key != '' AND old = 0) AS keys_added"),
            expr("count_if(key != '' AND new = 0) AS keys_dropped"),
            expr(
                "count_if(key != '' AND new > 0 AND old > 0 AND differs) AS keys_changed"
            ),
        )
    )


def _parsed_row_struct(layout: Layout) -> Column:
    fields = conform.get_field_names(layout)
    values = {
        name: FIELD_PARSERS.get(name, normalize_text)(name).cast("string")
        for name in fields
    }
    key = values.pop(ROW_KEYS.get(layout.table_name, "person_id"))
    return struct(key.alias("key"), array(*values.values()).alias("content"))
