"""Queries that locate and conform the tables in archived exports already parsed into sheet rows."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.jobs import archives
from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.scratch import cut_lineage, new_scratch_path
from staffgauge.sources import conform
from staffgauge.sources.exports import read_export
from staffgauge.sources.layouts import ALL_LAYOUTS


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective budget sheet of each budget workbook."""
    return conform.select_latest_period(_read_grid(spark, data_dir))


def locate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the sheet and header row of each table, skipping any title rows."""
    tables_df = conform.locate_tables(_read_grid(spark, data_dir), ALL_LAYOUTS)
    return tables_df.select("file_name", "table_name", "sheet", "header_row")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field to its source column, allowing for renamed or reordered headers."""
    return conform.resolve_fields(
        conform.locate_tables(_read_grid(spark, data_dir), ALL_LAYOUTS)
    )


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table against its expected layout and report it as usable, treated as empty, or failed."""
    grid_df = _read_grid(spark, data_dir)
    checks_df = conform.count_data_rows(
        grid_df, cut_lineage(conform.locate_tables(grid_df, ALL_LAYOUTS))
    )
    return checks_df.select(
        "file_name", "table_name", "problem", "missing_fields", "status", "data_rows"
    )


def conformed_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all roster exports into one cleaned table, preserving unknown columns."""
    return archives.load_rosters(
        _read_grid(spark, data_dir), new_scratch_path(spark, "checks")
    )


def conformed_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all leave exports into one typed table."""
    return archives.load_leaves(
        _read_grid(spark, data_dir), new_scratch_path(spark, "checks")
    )


def conformed_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly sheets of all budget workbooks into one cleaned budget history."""
    return cast_decimals_to_double(
        archives.load_budgets(
            _read_grid(spark, data_dir), new_scratch_path(spark, "checks")
        )
    )


def conformed_override_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained override lists of all catalog workbooks into one cleaned table."""
    return cast_decimals_to_double(
        archives.load_override_lists(
            _read_grid(spark, data_dir), new_scratch_path(spark, "checks")
        )
    )


def discover_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load job catalogs whose header row and column names are not known in advance."""
    return cast_decimals_to_double(
        archives.load_job_catalogs(
            _read_grid(spark, data_dir), new_scratch_path(spark, "checks")
        )
    )


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "sheet_rows")
