"""Data quality audits showing how raw feed values are parsed and which rows are dropped.

The audits group by raw value first, so each distinct value is parsed only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, ltrim, when

from staffgauge.functions.dates import parse_timestamp
from staffgauge.functions.numbers import parse_comma_number, parse_number
from staffgauge.functions.text import (
    display_name,
    fold_accents,
    has_valid_check_character,
    normalize_text,
    store_key,
)
from staffgauge.operators.reduce import aggregate_by_key, row_count, union_tables
from staffgauge.plans import cleaning
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.sources.exports import TABLES

LABEL_COLUMNS = {
    "roster": "store_label",
    "roster_archive": "store_label",
    "store_budget": "master_name",
}
NUMBER_COLUMNS = {
    "store_budget": "authorized_fte",
    "overrides": "override_fte",
    "override_list": "override_fte",
    "job_catalog": "catalog_fte",
    "group_factors": "group_fte",
}
DATE_COLUMNS = {
    "hires": ["hired_at"],
    "terminations": ["terminated_at"],
    "leaves": ["start_date", "end_date"],
}
PERSON_COUNT_COLUMNS = {
    "roster": "roster_rows",
    "hr_titles": "hr_rows",
    "hires": "hire_rows",
    "terminations": "termination_rows",
    "leaves": "leave_rows",
}
SCREENED_TABLES = (
    "store_budget",
    "hr_titles",
    "overrides",
    "leaves",
    "job_catalog",
    "group_factors",
)


@single_run
def label_keys(feeds: Feeds) -> DataFrame:
    """Return each raw store name with its normalized text, accent-folded text, join key and display name."""
    raw_values = union_tables(
        feeds.raw[table].selectExpr(f"{column} AS raw_text")
        for table, column in LABEL_COLUMNS.items()
    )
    derived_columns = {
        "folded_text": fold_accents("normal_text"),
        "store_key": store_key("normal_text", feeds.rules),
        "display_name": display_name("normal_text", feeds.rules),
    }
    return (
        _count_raw_values(raw_values)
        .withColumn("normal_text", normalize_text("raw_text"))
        .withColumns(derived_columns)
    )


@single_run
def number_readings(feeds: Feeds) -> DataFrame:
    """Parse each raw FTE value with and without decimal comma support to show what strict parsing rejects."""
    raw_values = union_tables(
        feeds.raw[table].selectExpr(
            f"'{TABLES[table].export}' AS table_name", f"{column} AS raw_text"
        )
        for table, column in NUMBER_COLUMNS.items()
    )
    parsed_columns = {
        "strict_value": parse_number("raw_text"),
        "comma_value": parse_comma_number("raw_text"),
    }
    return _count_raw_values(raw_values).withColumns(parsed_columns)


@single_run
def date_readings(feeds: Feeds) -> DataFrame:
    """Parse each raw date as both day-first and month-first to find unparseable and ambiguous values."""
    raw_values = union_tables(
        feeds.raw[table].unpivot([], columns, "column_name", "raw_text")
        for table, columns in DATE_COLUMNS.items()
    )
    parsed_columns = {
        "day_first": parse_timestamp("raw_text", day_first=True),
        "month_first": parse_timestamp("raw_text", day_first=False),
    }
    parsed = _count_raw_values(raw_values).withColumns(parsed_columns)
    return parsed.withColumn("is_ambiguous", expr("(day_first != month_first) IS TRUE"))


@single_run
def id_coverage(feeds: Feeds) -> DataFrame:
    """Count each person's rows per feed and raw ID variants, to find people missing from a source system."""
    ids = union_tables(
        feeds.raw[table].selectExpr("person_id AS spelling", f"'{table}' AS feed")
        for table in PERSON_COUNT_COLUMNS
    )
    raw_id_counts = ids.groupBy("spelling").agg(
        *(
            expr(f"count_if(feed = '{table}') AS {column}")
            for table, column in PERSON_COUNT_COLUMNS.items()
        )
    )
    normalized = cleaning.normalize_person_id(
        raw_id_counts.withColumnRenamed("spelling", "person_id")
    ).filter("person_id != ''")
    return normalized.groupBy("person_id").agg(
        *(F.sum(column).alias(column) for column in PERSON_COUNT_COLUMNS.values()),
        expr("count(*) AS spellings"),
    )


@single_run
def ids_unknown_to_hr(feeds: Feeds) -> DataFrame:
    """Return roster IDs missing from the HR list, with the likely cause. These get no HR title or override.

    ``leading_zeros``: HR has the same ID with different zero padding, returned as ``hr_person_id``.
    ``bad_check_character``: the ID is mistyped. ``not_in_hr``: the ID is valid, but HR has no record of it.
    """
    aggregates = [
        row_count("roster_rows", feeds.roster),
        row_count("hr_rows", cleaning.normalize_person_id(feeds.raw["hr_titles"])),
    ]
    ids = (
        aggregate_by_key(["person_id"], aggregates)
        .filter("person_id != ''")
        .withColumn("number", ltrim("person_id", lit("0")))
    )
    # Each window partition holds the distinct zero-padded variants of one ID.
    matching_hr_id = expr(
        "min(IF(hr_rows > 0, person_id, NULL)) OVER (PARTITION BY number)"
    )
    cause = (
        when(expr("hr_person_id IS NOT NULL"), "leading_zeros")
        .when(has_valid_check_character("person_id"), "not_in_hr")
        .otherwise("bad_check_character")
    )
    unmatched_ids = ids.withColumn("hr_person_id", matching_hr_id).filter("hr_rows = 0")
    return unmatched_ids.select(
        "person_id", "roster_rows", cause.alias("cause"), "hr_person_id"
    )


def reconcile_overrides(
    hr_overrides: DataFrame, manual_overrides: DataFrame
) -> DataFrame:
    """Compare each person's override in the HR list with the one in the manually maintained list."""
    joined = hr_overrides.selectExpr("person_id", "override_fte AS hr_fte").join(
        manual_overrides.selectExpr("person_id", "override_fte AS list_fte"),
        "person_id",
        "full",
    )
    status = """CASE WHEN list_fte IS NULL THEN 'hr_only'
                     WHEN hr_fte IS NULL THEN 'list_only'
                     WHEN hr_fte = list_fte THEN 'equal'
                     ELSE 'different' END"""
    return joined.withColumn("status", expr(status))


@single_run
def dropped_rows(feeds: Feeds) -> DataFrame:
    """Return every row dropped during cleaning, with the reason and its original ``raw_values``."""
    rules = feeds.rules
    raw = _with_raw_values(feeds.raw | {"store_budget": feeds.budget_rows})
    validated_tables = {
        "store_budget": cleaning.validate_store_budget(raw["store_budget"], rules),
        "hr_titles": cleaning.validate_hr_titles(raw["hr_titles"]),
        "overrides": cleaning.validate_overrides(raw["overrides"]),
        "leaves": cleaning.validate_leaves(raw["leaves"], rules),
        "job_catalog": cleaning.validate_job_catalog(raw["job_catalog"], rules),
        "group_factors": cleaning.validate_group_factors(raw["group_factors"], rules),
    }
    return union_tables(
        validated.dropped().selectExpr(
            f"'{table}' AS table_name", "src_row", "reason", "winner_row", "raw_values"
        )
        for table, validated in validated_tables.items()
    )


def _with_raw_values(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    map_entries = {
        table: ", ".join(f"'{column}', {column}" for column in TABLES[table].required)
        for table in SCREENED_TABLES
    }
    return {
        table: raw[table].withColumn("raw_values", expr(f"map({map_entries[table]})"))
        for table in map_entries
    }


def _count_raw_values(df: DataFrame) -> DataFrame:
    return (
        df.filter("raw_text IS NOT NULL")
        .groupBy(*df.columns)
        .agg(expr("count(*) AS row_count"))
    )
