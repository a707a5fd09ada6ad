"""Compute the staffing report over a date range."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, expr, lead

from staffgauge.functions.dates import inclusive_days
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.periods import number_spells
from staffgauge.plans import staffing
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.leaves import build_absence_intervals


@single_run
def capacity_stretches(feeds: Feeds, first: date, last: date) -> DataFrame:
    """Return each staffed store's capacity and gap from ``first`` to ``last`` as ``since``/``until`` intervals.

    Only leaves depend on the date. Each store starts at full capacity, every absence start or end contributes
    a delta, and the store's metrics are the running totals of those deltas.
    """
    if first > last:
        raise ValueError(f"The range from {first} to {last} is empty")
    start_sql = f"DATE '{first}'"
    end_sql = f"DATE '{last}'"
    absences = build_absence_intervals(feeds.leaves, first, last, feeds.rules)
    # Each person's array has at most one entry per day. The appended null produces their full-capacity baseline row.
    deltas = (
        lookup_join(staffing.aggregate_assignments(feeds), absences, "person_id")
        .selectExpr(
            "store_key",
            "full_fte",
            "fte_at_risk",
            "inline_outer(array_append(absences, NULL))",
        )
        .selectExpr(
            "*",
            f"stack(2, coalesce(away_on, {start_sql}), 1, back_on, -1) AS (since, sign)",
        )
        .filter(f"since <= {end_sql}")
        .groupBy("store_key", "since")
        .agg(
            expr(
                "sum(IF(away_on IS NULL, full_fte, IF(is_long_medical, -sign * fte_at_risk, 0))) AS actual_fte"
            ),
            expr("sum(IF(is_long_medical, sign, 0)) AS on_long_leave"),
            expr("sum(IF(is_vacation, sign, 0)) AS on_vacation"),
        )
    )
    window = Window.partitionBy("store_key").orderBy("since")
    running_totals = {
        name: F.sum(name).over(window)
        for name in ("actual_fte", "on_long_leave", "on_vacation")
    }
    until = coalesce(date_sub(lead("since").over(window), 1), expr(end_sql))
    intervals = staffing.compare_to_budget(
        deltas.withColumns(running_totals | {"until": until}),
        staffing.get_matchable_stores(feeds),
    )
    return intervals.select(
        "store_code",
        "since",
        "until",
        "actual_fte",
        "gap_fte",
        "on_long_leave",
        "on_vacation",
    )


def daily_capacity(stretches: DataFrame) -> DataFrame:
    """Explode the intervals from ``capacity_stretches`` into one row per store and ``as_of`` date."""
    metric_cols = stretches.drop("store_code", "since", "until").columns
    return stretches.selectExpr(
        "store_code", "explode(sequence(since, until)) AS as_of", *metric_cols
    )


def understaffing_streaks(stretches: DataFrame) -> DataFrame:
    """Merge the intervals from ``capacity_stretches`` into streaks of consecutive understaffed days per store."""
    understaffed = stretches.filter("gap_fte < 0").withColumn(
        "days", inclusive_days("since", "until")
    )
    streaks = number_spells(understaffed, ["store_code"], "since", "until").groupBy(
        "store_code", "spell_no"
    )
    return streaks.agg(
        expr("min(since) AS first_day"),
        expr("max(until) AS last_day"),
        expr("int(sum(days)) AS streak_days"),
        expr("min(gap_fte) AS worst_gap_fte"),
        expr("min(struct(gap_fte, since)).since AS worst_day"),
        expr("sum(-gap_fte * days) AS missing_fte_days"),
    ).drop("spell_no")
