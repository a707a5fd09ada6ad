"""Load archived exports with varying layouts into one table per feed.

Each job writes per-file validation results to ``checks_path`` and logs the files it skips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from staffgauge.plans import cleaning
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.sinks.problems import save_check_results
from staffgauge.sources import conform, layouts
from staffgauge.sources.files import match_feed


def load_table(
    grid: DataFrame,
    layout: layouts.Layout,
    checks_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the raw rows of one table from every file in which it passes validation."""
    tables = save_check_results(
        conform.locate_tables(grid, [layout], rules=rules), "file_name", checks_path
    )
    return conform.extract_data_rows(grid, tables, conform.get_field_names(layout))


def load_rosters(
    grid: DataFrame, checks_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load cleaned roster rows, with unmapped columns in ``other_headers`` and ``other_values``."""
    unmapped_cols = conform.unmapped_columns(keep_empty=False)
    roster = cleaning.clean_roster(
        load_table(grid, layouts.ROSTER, checks_path).withColumns(unmapped_cols), rules
    )
    return roster.select(
        "file_name",
        "src_row",
        "person_id",
        "store_label",
        "store_key",
        "job_title",
        *unmapped_cols
    )


def load_leaves(
    grid: DataFrame, checks_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load typed leave records, without deduplicating within or across files."""
    leaves = cleaning.validate_leaves(
        load_table(grid, layouts.LEAVES, checks_path), rules
    ).valid()
    return leaves.select(
        "file_name",
        "src_row",
        "person_id",
        "leave_type",
        "start_date",
        "end_date",
        "leave_days",
    )


def load_job_catalogs(
    grid: DataFrame, checks_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load each file's job catalog, auto-detecting its header row. Decimal commas are not accepted here."""
    raw = load_table(grid, layouts.AUTODETECT_JOB_CATALOG, checks_path)
    catalogs = cleaning.validate_job_catalog(raw, rules, decimal_comma=False).latest(
        ["file_name"]
    )
    return catalogs.select(
        "file_name", "job_title", "job_group", "catalog_fte", "src_row"
    )


def load_override_lists(grid: DataFrame, checks_path: str) -> DataFrame:
    """Load the manually maintained per-person FTE overrides from each catalog file."""
    overrides = cleaning.validate_overrides(
        load_table(grid, layouts.OVERRIDE_LIST, checks_path)
    ).latest(["file_name"])
    return overrides.select("file_name", "person_id", "override_fte", "src_row")


def load_budgets(
    grid: DataFrame, checks_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load store budgets from every monthly sheet of every workbook; ``is_latest`` flags each file's latest sheet."""
    layout = layouts.STORE_BUDGET
    sort_key = struct("budget_month", "sheet")
    sheets = (
        conform.list_sheets(grid.filter(match_feed() == layout.feed), rules=rules)
        .filter("budget_month IS NOT NULL")
        .withColumn(
            "is_latest",
            sort_key == F.max(sort_key).over(Window.partitionBy("file_name")),
        )
        .select(
            "file_name",
            "sheet",
            "budget_month",
            "is_latest",
            lit(layout.table_name).alias("table_name"),
        )
    )
    tables = save_check_results(
        conform.inspect_sheets(grid, sheets, [layout]), "file_name", checks_path
    )
    raw = conform.extract_data_rows(grid, tables, conform.get_field_names(layout))
    return cleaning.clean_stores(
        raw, ["file_name", "sheet", "budget_month", "is_latest"], rules
    ).select(
        "file_name",
        "sheet",
        "store_code",
        "budget_month",
        "is_latest",
        "store_key",
        "store_name",
        "authorized_fte",
    )
