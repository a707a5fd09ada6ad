"""Parse, normalize and validate raw feed rows into typed tables.

Each feed that drops rows defines its checks once, in a ``ValidatedRows``. The clean table and the quarantine
are both derived from it, so they stay consistent. Unrecognized columns pass through.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, upper, when

from staffgauge.functions.dates import inclusive_days, parse_date, parse_timestamp
from staffgauge.functions.numbers import parse_comma_number, parse_number
from staffgauge.functions.text import (
    display_name,
    normalize_id,
    normalize_text,
    store_key,
    trim_space,
)
from staffgauge.operators.columns import quoted, with_parsed
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import keep_last
from staffgauge.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class ValidatedRows:
    """Typed rows and their validation checks. ``tests`` maps each rejection reason to a condition valid rows meet.

    If ``key`` is set, deduplication keeps the last valid row per key, so an invalid row never supersedes a valid one.
    """

    rows: DataFrame
    tests: dict[str, Column]
    key: str | None = None
    values: tuple[str, ...] = ()

    def valid(self) -> DataFrame:
        return self.rows.filter(reduce(and_, self.tests.values()))

    def latest(self, scope: Sequence[str] = ()) -> DataFrame:
        return keep_last(self.valid(), [*scope, self.key], self.values)

    def dropped(self) -> DataFrame:
        """Return invalid and superseded rows with their ``reason`` and, if superseded, the ``winner_row``."""
        failure_reasons = [
            when(~check.eqNullSafe(True), reason)
            for reason, check in self.tests.items()
        ]
        checked_rows = self.rows.withColumn("reason", coalesce(*failure_reasons))
        if self.key is None:
            return checked_rows.filter("reason IS NOT NULL").withColumn(
                "winner_row", lit(None).cast("bigint")
            )
        latest_valid_rows = (
            self.valid().groupBy(self.key).agg(F.max("src_row").alias("winner_row"))
        )
        dropped_rows = lookup_join(checked_rows, latest_valid_rows, self.key).filter(
            "reason IS NOT NULL OR src_row < winner_row"
        )
        return dropped_rows.withColumns(
            {
                "reason": expr("coalesce(reason, 'superseded')"),
                "winner_row": expr("IF(reason IS NULL, winner_row, NULL)"),
            }
        )


def clean_roster(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize ID, store label and title, and add ``store_key`` after the label. No rows are dropped."""
    title = normalize_text("job_title") if "job_title" in raw.columns else lit("")
    normalized = raw.withColumnRenamed("store_key", "roster_store_key").withColumns(
        {
            "person_id": normalize_id("person_id"),
            "store_label": normalize_text("store_label"),
            "job_title": title,
        }
    )
    columns = [quoted(name) for name in normalized.columns]
    columns.insert(normalized.columns.index("store_label") + 1, "store_key")
    return with_parsed(normalized, store_key=store_key("store_label", rules)).select(
        *columns
    )


def clean_employment_events(raw: DataFrame, timestamp_column: str) -> DataFrame:
    """Normalize IDs and parse month-first timestamps in a hire or termination export. No rows are dropped."""
    return normalize_person_id(raw).withColumn(
        timestamp_column, parse_timestamp(timestamp_column, day_first=False)
    )


def clean_stores(
    raw: DataFrame, scope: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a budget sheet's stores with their join key and display name. ``scope`` columns identify the sheet."""
    stores = with_parsed(
        validate_store_budget(raw, rules).latest(scope),
        store_key=store_key("master_name", rules),
    )
    return stores.withColumn("store_name", display_name("master_name", rules))


def validate_store_budget(
    raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> ValidatedRows:
    """Validate store budget rows, rejecting totals, repeated headers and non-store cost centres."""
    rows = with_parsed(
        raw,
        store_code=upper(trim_space("store_code")),
        authorized_fte=parse_number("authorized_fte"),
        master_name=normalize_text("master_name"),
    )
    checks = {
        "bad_key": col("store_code").rlike(rf"\A(?:{rules.store_code_pattern})\z"),
        "blank_name": expr("master_name != ''"),
        "bad_value": expr("authorized_fte IS NOT NULL"),
        "out_of_range": expr(f"authorized_fte BETWEEN 0 AND {rules.max_store_fte}"),
    }
    return ValidatedRows(rows, checks, "store_code", ("master_name", "authorized_fte"))


def validate_hr_titles(raw: DataFrame) -> ValidatedRows:
    """Validate HR title rows. Each person's last row determines their title, even if it is blank."""
    rows = normalize_person_id(raw).withColumn("job_title", normalize_text("job_title"))
    return ValidatedRows(
        rows, {"bad_key": expr("person_id != ''")}, "person_id", ("job_title",)
    )


def validate_overrides(raw: DataFrame) -> ValidatedRows:
    """Validate per-person FTE overrides from the HR or manual list. Any number is accepted, including zero."""
    non_blank = raw.filter("override_fte IS NOT NULL").filter(
        trim_space("override_fte") != ""
    )
    rows = normalize_person_id(
        with_parsed(non_blank, override_fte=parse_number("override_fte"))
    )
    checks = {
        "bad_key": expr("person_id != ''"),
        "bad_value": expr("override_fte IS NOT NULL"),
    }
    return ValidatedRows(rows, checks, "person_id", ("override_fte",))


def validate_leaves(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> ValidatedRows:
    """Require a person ID and start date. Leaves with no parseable end date are open-ended, with null duration."""
    # Parse the end date first: most leaves have already ended, so it is the most selective filter column.
    parsed = with_parsed(
        raw,
        end_date=parse_date("end_date", day_first=True),
        start_date=parse_date("start_date", day_first=True),
    )
    rows = normalize_person_id(parsed).withColumns(
        {
            "raw_type": col("leave_type"),
            "leave_type": normalize_text("leave_type"),
            "leave_days": inclusive_days("start_date", "end_date"),
        }
    )
    checks = {
        "bad_key": expr("person_id != ''"),
        "bad_value": expr("start_date IS NOT NULL"),
    }
    return ValidatedRows(
        rows.withColumns(leave_type_flags("leave_type", rules)), checks
    )


def validate_job_catalog(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, decimal_comma: bool = True
) -> ValidatedRows:
    """Validate that catalog rows have a title and an FTE weight within range. The job group may be blank."""
    parse = parse_comma_number if decimal_comma else parse_number
    rows = with_parsed(
        raw, catalog_fte=parse("catalog_fte"), job_title=normalize_text("job_title")
    )
    checks = {
        "bad_key": expr("job_title != ''"),
        "bad_value": expr("catalog_fte IS NOT NULL"),
        "out_of_range": expr(f"catalog_fte BETWEEN 0 AND {rules.max_catalog_fte}"),
    }
    rows = rows.withColumn("job_group", normalize_text("job_group"))
    return ValidatedRows(rows, checks, "job_title", ("job_group", "catalog_fte"))


def validate_group_factors(
    raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> ValidatedRows:
    """Validate the FTE factor of each job group. Any number is accepted, including zero."""
    rows = with_parsed(
        raw, group_fte=parse_number("group_fte"), job_group=normalize_text("job_group")
    )
    checks = {
        "bad_key": ~col("job_group").isin("", *rules.factor_labels),
        "bad_value": expr("group_fte IS NOT NULL"),
    }
    return ValidatedRows(rows, checks, "job_group", ("group_fte",))


def leave_type_flags(
    type_column: str, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Derive ``is_medical`` and ``is_vacation`` from a normalized type. Both can be true; both are false for null."""
    leave_type = coalesce(type_column, lit(""))
    return {
        "is_medical": leave_type.contains(rules.medical_keyword),
        "is_vacation": leave_type.contains(rules.vacation_keyword),
    }


def normalize_person_id(raw: DataFrame) -> DataFrame:
    """Normalize the ``person_id`` column."""
    return with_parsed(raw, person_id=normalize_id("person_id"))
