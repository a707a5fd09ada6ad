"""Forecast weekly absence days per store, including leaves that have not been recorded yet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from staffgauge.functions.dates import utc_day
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.periods import day_bitmask
from staffgauge.plans.assignments import distinct_store_staff
from staffgauge.plans.leaves import overlaps_period
from staffgauge.scratch import cut_lineage


def forecast_absence(
    leaves: DataFrame,
    roster: DataFrame,
    stores: DataFrame,
    origin: date,
    weeks: int = 4,
    backtest_periods: int = 3,
) -> DataFrame:
    """Return booked and forecast person-days of absence per staffed store, for ``weeks`` weeks from ``origin``.

    The ``backtest_periods`` periods before ``origin`` are used to measure the share of person-days that were
    unbooked at the start of a period but became absences, using only leaves recorded before ``origin``.
    The median share, by weeks ahead and store size, is applied to the unbooked days and added to current
    bookings. Medians minimize the absolute error. ``actual_days`` counts all leaves and is for evaluation only.
    """
    horizon_days = 7 * weeks
    first_day = origin - timedelta(horizon_days * backtest_periods)
    last_day = origin + timedelta(horizon_days - 1)
    start_sql = f"DATE '{first_day}'"
    origin_sql = f"DATE '{origin}'"
    overlapping_weeks = f"""sequence(
        int(datediff(greatest(start_date, {start_sql}), {start_sql}) DIV 7),
        int(datediff(least(end_date, DATE '{last_day}'), {start_sql}) DIV 7)
    )"""
    leave_weeks = (
        leaves.filter(overlaps_period(first_day, last_day))
        .filter("(leave_days >= 1) IS NOT FALSE")
        .withColumn("recorded_on", utc_day("recorded_at"))
        .withColumn("week", explode(expr(overlapping_weeks)))
        .withColumn(
            "days",
            day_bitmask(
                "start_date",
                "end_date",
                f"{start_sql} + 7 * week",
                f"{start_sql} + 7 * week + 6",
            ),
        )
    )
    metric_filters = {
        "booked_days": f"recorded_on < {start_sql} + {horizon_days} * int(week DIV {weeks})",
        "known_days": f"recorded_on < {origin_sql}",
        "actual_days": "true",
    }
    per_person = leave_weeks.groupBy("person_id", "week").agg(
        *(
            expr(f"bit_count(bit_or(IF({condition}, days, 0))) AS {name}")
            for name, condition in metric_filters.items()
        )
    )

    staff = cut_lineage(distinct_store_staff(roster))
    by_store_week = lookup_join(per_person, staff, "person_id", how="inner").groupBy(
        "store_key", "week"
    )
    headcounts = staff.groupBy("store_key").agg(expr("count(*) AS staff"))
    calendar = headcounts.join(
        stores.select("store_key", "store_code"), "store_key"
    ).withColumn(
        "week", expr(f"explode(sequence(0, {weeks * (backtest_periods + 1) - 1}))")
    )
    weekly_absence = cut_lineage(
        calendar.join(
            by_store_week.agg(*(F.sum(name).alias(name) for name in metric_filters)),
            ["store_key", "week"],
            "left",
        )
        .fillna(0, list(metric_filters))
        .selectExpr(
            "*",
            f"{start_sql} + 7 * week AS week_start",
            f"pmod(week, {weeks}) AS weeks_ahead",
            "floor(log2(staff)) AS size_class",
            "7 * staff - booked_days AS free_days",
        )
    )
    median_shares = (
        weekly_absence.filter(f"week_start < {origin_sql} AND free_days > 0")
        .groupBy("weeks_ahead", "size_class")
        .agg(expr("median((known_days - booked_days) / free_days) AS share"))
    )
    return (
        weekly_absence.filter(f"week_start >= {origin_sql}")
        .join(median_shares, ["weeks_ahead", "size_class"], "left")
        .selectExpr(
            "store_code",
            "week_start",
            "booked_days",
            "actual_days",
            "booked_days + coalesce(share, 0) * free_days AS forecast_days",
        )
    )
