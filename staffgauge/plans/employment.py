"""Employment spells and turnover, derived from the hire and termination exports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, date_sub, expr, lead, trunc

from staffgauge.functions.numbers import safe_divide
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import AggregateSpec, aggregate_by_key, row_count


def union_employment_events(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Union hires and terminations into one event table. No rows are dropped."""
    return hires.selectExpr(
        "'hire' AS event_type", "src_row", "person_id", "hired_at AS event_at"
    ).union(
        terminations.selectExpr(
            "'termination'", "src_row", "person_id", "terminated_at"
        )
    )


def employment_spells(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Build one spell per person and hire date, which stays open until the next termination or rehire.

    Events are first aggregated per person and day, which bounds the window partition size even for a shared ID.
    """
    daily_events = (
        union_employment_events(hires, terminations)
        .filter("person_id != '' AND event_at IS NOT NULL")
        .groupBy("person_id", expr("date(event_at) AS day"))
        .agg(
            expr("any(event_type = 'hire') AS hired"),
            expr("any(event_type = 'termination') AS left"),
        )
    )
    cumulative_window = (
        Window.partitionBy("person_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spells = (
        daily_events.withColumn(
            "spell_no", count_if("hired").over(cumulative_window).cast("int")
        )
        .filter("spell_no > 0")
        .groupBy("person_id", "spell_no")
        .agg(
            expr("min(day) AS hired_on"),
            expr("min(day) FILTER (WHERE left) AS terminated_on"),
        )
        .withColumn(
            "rehired_on",
            lead("hired_on").over(Window.partitionBy("person_id").orderBy("spell_no")),
        )
    )
    return spells.selectExpr(
        "person_id",
        "hired_on",
        "spell_no",
        "coalesce(terminated_on, date_sub(rehired_on, 1)) AS ended_on",
        """CASE WHEN terminated_on IS NOT NULL THEN 'termination'
                WHEN rehired_on IS NOT NULL THEN 'rehire'
                ELSE 'open' END AS ended_by""",
        "datediff(ended_on, hired_on) + 1 AS spell_days",
    )


def monthly_turnover(
    spells: DataFrame, hr_titles: DataFrame, job_catalog: DataFrame, as_of: date
) -> DataFrame:
    """Compute hires, exits, headcount and turnover per job group for each month that ended before ``as_of``."""
    current_month_sql = f"DATE '{as_of.replace(day=1)}'"
    job_groups = lookup_join(
        hr_titles, job_catalog.select("job_title", "job_group"), "job_title"
    )
    events = lookup_join(
        spells, job_groups.select("person_id", "job_group"), "person_id"
    ).selectExpr(
        "coalesce(job_group, '') AS job_group",
        "stack(2, hired_on, true, ended_on, false) AS (day, is_hire)",
    )
    monthly_counts = (
        events.filter(f"day < {current_month_sql}")
        .groupBy("job_group", trunc("day", "month").alias("month"))
        .agg(expr("count_if(is_hire) AS came"), expr("count_if(NOT is_hire) AS went"))
    )
    month_window = Window.partitionBy("job_group").orderBy("month")
    # Forward-fill the closing headcount through months with no events.
    headcount_intervals = monthly_counts.withColumns(
        {
            "closing_headcount": F.sum(expr("came - went")).over(month_window),
            "until": date_sub(
                coalesce(lead("month").over(month_window), expr(current_month_sql)), 1
            ),
        }
    )
    months = headcount_intervals.withColumn(
        "month_start", expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
    )
    return months.selectExpr(
        "job_group",
        "month_start",
        "closing_headcount - IF(month_start = month, came - went, 0) AS opening_headcount",
        "IF(month_start = month, came, 0) AS hires",
        "IF(month_start = month, went, 0) AS exits",
        "closing_headcount",
    ).withColumn(
        "turnover", safe_divide("2 * exits", "opening_headcount + closing_headcount")
    )


def terminated_on_roster(
    roster: DataFrame, hires: DataFrame, terminations: DataFrame, as_of: date
) -> DataFrame:
    """Return people still counted on the roster who were terminated before ``as_of`` and not rehired."""
    as_of_sql = f"DATE '{as_of}'"
    aggregates = [
        row_count("roster_rows", roster),
        AggregateSpec(
            "terminated_on",
            terminations.filter(f"date(terminated_at) < {as_of_sql}"),
            expr("date(terminated_at)"),
            F.max,
        ),
        AggregateSpec(
            "hired_on",
            hires.filter(f"date(hired_at) <= {as_of_sql}"),
            expr("date(hired_at)"),
            F.max,
        ),
    ]
    terminated = aggregate_by_key(["person_id"], aggregates).filter(
        "person_id != '' AND roster_rows > 0 AND terminated_on >= coalesce(hired_on, terminated_on)"
    )
    return terminated.selectExpr(
        "person_id",
        "terminated_on",
        f"datediff({as_of_sql}, terminated_on) AS days_since",
        "roster_rows",
    )
