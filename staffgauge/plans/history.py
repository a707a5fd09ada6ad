"""Staffing reports for archived rosters and a breakdown of the changes between exports.

All exports share one query plan, so the other feeds are read once regardless of the number of exports.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    when,
)

from staffgauge.operators.joins import lookup_join
from staffgauge.operators.periods import (
    align_with_previous_period,
    count_days_before_sql,
    distinct_days,
)
from staffgauge.plans import staffing
from staffgauge.plans.budget import select_monthly_sheets
from staffgauge.plans.cleaning import clean_stores
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.leaves import absences_by_day
from staffgauge.session import run_concurrently


@single_run
def staffing_history(feeds: Feeds) -> DataFrame:
    """Return the store summary of each archived roster as of its export date, using the budget in effect then."""
    sheets = _get_sheets_by_export_date(feeds)
    totals = staffing.aggregate_store_totals(
        _get_historical_staff(feeds, list(sheets)), ["export_date", "store_key"]
    )
    return staffing.compare_to_budget(
        totals, _get_historical_stores(feeds, sheets), ["export_date"]
    ).select(
        "export_date",
        "store_code",
        "sheet",
        "headcount",
        "authorized_fte",
        "actual_fte",
        "gap_fte",
    )


@single_run
def gap_changes(feeds: Feeds) -> DataFrame:
    """Return each store's change in FTE gap since the previous export, broken down by cause.

    Arrivals count as ``joined`` if they had no store in the previous export, otherwise as ``moved_in``. Departures
    are likewise ``left`` or ``moved_out``. Blank IDs cannot be tracked across exports, so they count as ``stayed``.
    """
    sheets = _get_sheets_by_export_date(feeds)
    assignments = (
        _get_historical_staff(feeds, list(sheets))
        .groupBy("export_date", "store_key", "person_id")
        .agg(expr("sum(actual_fte * copies) AS fte"))
    )
    stores = _get_historical_stores(feeds, sheets).select(
        "export_date", "store_key", "store_code", "authorized_fte"
    )
    matched = lookup_join(assignments, stores, "store_key", ["export_date"], "inner")
    group_keys = ["export_date", "store_code", "previous_date"]
    compared = (
        align_with_previous_period(
            matched,
            _build_export_calendar(feeds, sheets),
            "export_date",
            "previous_date",
        )
        .groupBy(*group_keys, "person_id")
        .agg(
            expr("max(fte) FILTER (WHERE is_now) AS new_fte"),
            expr("max(fte) FILTER (WHERE NOT is_now) AS old_fte"),
            expr("max(authorized_fte) FILTER (WHERE is_now) AS new_budget"),
            expr("max(authorized_fte) FILTER (WHERE NOT is_now) AS old_budget"),
        )
    )
    # Each person has one row per store here, so window partition size is bounded by the number of store codes.
    window = Window.partitionBy("export_date", "person_id")
    cause = (
        when(
            expr("person_id = '' OR (new_fte IS NOT NULL AND old_fte IS NOT NULL)"),
            "stayed",
        )
        .when(
            isnull("old_fte"),
            when(count("old_fte").over(window) > 0, "moved_in").otherwise("joined"),
        )
        .otherwise(
            when(count("new_fte").over(window) > 0, "moved_out").otherwise("left")
        )
    )
    changes = compared.withColumns(
        {"cause": cause, "change": expr("coalesce(new_fte, 0) - coalesce(old_fte, 0)")}
    )
    budget_change = "(coalesce(max(new_budget), 0) - coalesce(max(old_budget), 0))"
    return changes.groupBy(*group_keys).agg(
        expr("sum(IF(cause = 'joined', change, 0)) AS joined_fte"),
        expr("sum(IF(cause = 'moved_in', change, 0)) AS moved_in_fte"),
        expr("sum(IF(cause = 'left', -change, 0)) AS left_fte"),
        expr("sum(IF(cause = 'moved_out', -change, 0)) AS moved_out_fte"),
        expr("sum(IF(cause = 'stayed', change, 0)) AS stayed_change_fte"),
        expr(f"{budget_change} AS budget_change_fte"),
        expr(f"sum(change) - {budget_change} AS gap_change_fte"),
    )


def _get_sheets_by_export_date(feeds: Feeds) -> dict[date, str]:
    """Map export dates to budget sheet names in date order, omitting dates without a sheet.

    Both collected lists stay small because their size is bounded by the date range.
    """
    archive = feeds.raw["roster_archive"]
    export_dates, months = run_concurrently(
        archive.sparkSession,
        lambda: distinct_days(archive, "export_date").first().days,
        lambda: select_monthly_sheets(feeds.raw["store_budget"], feeds.rules).collect(),
    )
    eligible_months = {
        day: [month for month in months if month.budget_month <= day]
        for day in export_dates
    }
    return {day: max(months).sheet for day, months in eligible_months.items() if months}


def _build_export_calendar(feeds: Feeds, sheets: dict[date, str]) -> DataFrame:
    dates = lit(list(sheets)).cast("array<date>")
    names = lit(list(sheets.values())).cast("array<string>")
    single_row = feeds.raw["roster_archive"].sparkSession.range(1, numPartitions=1)
    return single_row.select(
        inline(arrays_zip(dates, names)).alias("export_date", "sheet")
    )


def _get_historical_stores(feeds: Feeds, sheets: dict[date, str]) -> DataFrame:
    budgets = feeds.raw["store_budget"].filter(col("sheet").isin(*set(sheets.values())))
    stores = staffing.get_matchable_stores(
        feeds, clean_stores(budgets, ["sheet"], feeds.rules)
    )
    return stores.join(broadcast(_build_export_calendar(feeds, sheets)), "sheet")


def _get_historical_staff(feeds: Feeds, dates: list[date]) -> DataFrame:
    """Return ``build_roster_with_copies`` for every export, with ``actual_fte`` as of the export date."""
    # A null end date is treated as later than every export date.
    start = expr(count_days_before_sql("start_date", dates))
    stop = expr(count_days_before_sql("end_date + 1", dates))
    covered_dates = F.slice(
        lit(dates).cast("array<date>"), start + 1, greatest(stop - start, lit(0))
    )
    absences = absences_by_day(
        feeds.leaves.filter(stop > 0), covered_dates, feeds.rules
    ).filter("is_long_medical")
    archive_feeds = feeds.over_archive()
    staff = staffing.build_roster_with_copies(
        archive_feeds, staffing.override_fact(archive_feeds)
    )
    flagged = lookup_join(
        staff,
        absences.withColumnRenamed("as_of", "export_date"),
        "person_id",
        ["export_date"],
    )
    return flagged.withColumn("actual_fte", staffing.actual_fte(col("is_long_medical")))
