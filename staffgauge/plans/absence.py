"""Absence analysis over the full leave history, beyond the single leave that the report selects."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, least, lit

from staffgauge.functions.dates import inclusive_days
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.periods import day_bitmask, number_spells
from staffgauge.operators.reduce import AggregateSpec, aggregate_by_key, row_count
from staffgauge.plans.assignments import distinct_store_staff
from staffgauge.plans.leaves import (
    is_current,
    is_long_medical,
    overlaps_period,
    leave_priority_struct,
    unpack_leave,
)
from staffgauge.rules import DEFAULT_RULES, Rules


def merge_medical_spells(leaves: DataFrame) -> DataFrame:
    """Merge each person's overlapping or adjacent closed medical leaves into continuous spells."""
    by_start = (
        leaves.filter("is_medical AND leave_days >= 1")
        .groupBy("person_id", "start_date")
        .agg(
            expr("max(end_date) AS last_day"),
            expr("count(DISTINCT end_date) AS leaves"),
        )
    )
    spells = number_spells(by_start, ["person_id"], "start_date", "last_day").groupBy(
        "person_id", "spell_no"
    )
    return spells.agg(
        F.min("start_date").alias("spell_start"),
        F.max("last_day").alias("spell_end"),
        inclusive_days(F.min("start_date"), F.max("last_day")).alias("spell_days"),
        F.sum("leaves").alias("leaves"),
        F.max(inclusive_days("start_date", "last_day")).alias("longest_leave_days"),
    ).drop("spell_no")


def masked_medical_leaves(
    leaves: DataFrame, roster: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return people on the roster whose long medical absence the report misses, with reason flags.

    ``is_hidden``: another leave takes priority. ``is_open_ended``: it exceeds the threshold but has no end date.
    ``is_renewed``: it consists of several short leaves.
    """
    threshold_days = rules.long_leave_days
    margin = timedelta(threshold_days)
    # Checking threshold_days on either side of as_of is enough to tell whether a current spell is long.
    leaves_in_range = leaves.filter(overlaps_period(as_of - margin, as_of + margin))
    long_spells = merge_medical_spells(leaves_in_range).filter(
        f"spell_days > {threshold_days} AND DATE '{as_of}' BETWEEN spell_start AND spell_end"
    )
    current_leaves = (
        leaves.filter(is_current(as_of))
        .groupBy("person_id")
        .agg(
            F.max(leave_priority_struct(lit(True))).alias("leave"),
            expr(
                f"any(is_medical AND leave_days > {threshold_days}) IS TRUE AS is_hidden"
            ),
            expr(
                f"any(is_medical AND end_date IS NULL AND start_date <= DATE '{as_of - margin}') AS is_open_ended"
            ),
        )
    )
    people = aggregate_by_key(
        ["person_id"],
        [
            row_count("listed", roster),
            AggregateSpec("in_spell", long_spells, lit(True), F.max),
        ],
    )
    candidates = unpack_leave(
        current_leaves.join(people.filter("listed > 0"), "person_id"), rules
    ).filter(~is_long_medical(rules))
    flagged = candidates.selectExpr(
        "person_id",
        "leave_type AS chosen_type",
        "is_hidden",
        "is_open_ended",
        "in_spell IS TRUE AND NOT is_hidden AS is_renewed",
    )
    return flagged.filter("is_hidden OR is_open_ended OR is_renewed")


def monthly_store_absence(
    leaves: DataFrame, roster: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Count monthly person-days of absence up to ``as_of`` for each store's current staff.

    Days covered by overlapping leaves count once, and open-ended leaves are capped at ``as_of``.
    """
    capped_leaves = leaves.withColumn("last_day", least("end_date", lit(as_of))).filter(
        "start_date <= last_day"
    )
    months = expr("sequence(trunc(start_date, 'month'), last_day, INTERVAL 1 MONTH)")
    monthly_bitmasks = capped_leaves.withColumn(
        "month_start", explode(months)
    ).withColumn(
        "days",
        day_bitmask("start_date", "last_day", "month_start", "last_day(month_start)"),
    )
    metric_filters = {
        "absent_days": "true",
        "medical_days": "is_medical",
        "vacation_days": "is_vacation",
    }
    per_person = monthly_bitmasks.groupBy("person_id", "month_start").agg(
        *(
            expr(f"bit_count(bit_or(IF({condition}, days, 0))) AS {name}")
            for name, condition in metric_filters.items()
        )
    )
    totals = (
        lookup_join(per_person, distinct_store_staff(roster), "person_id", how="inner")
        .groupBy("store_key", "month_start")
        .agg(
            expr("count(*) AS people"),
            *(F.sum(name).alias(name) for name in metric_filters),
        )
    )
    return totals.join(stores, "store_key").select(
        "store_code", "month_start", "people", *metric_filters
    )


def leave_length_quantiles(
    leaves: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute summary statistics and exact quantiles of leave duration per leave type.

    Durations are whole days, so a histogram is as compact and mergeable as a quantile sketch.
    It is also faster to build and has no approximation error.
    """
    threshold_days = rules.long_leave_days
    histogram = (
        leaves.filter("leave_days >= 1").groupBy("leave_type", "leave_days").count()
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY leave_type ORDER BY leave_days) AS up_to",
        "sum(count) OVER (PARTITION BY leave_type) AS total",
    )
    return cumulative_counts.groupBy("leave_type").agg(
        expr("sum(count) AS leaves"),
        expr("min(leave_days) AS min_days"),
        expr("max(leave_days) AS max_days"),
        expr(
            f"sum(IF(leave_days > {threshold_days}, count, 0)) AS over_{threshold_days}_days"
        ),
        *(
            expr(
                f"min(leave_days) FILTER (WHERE 100 * up_to >= {percentile} * total) AS p{percentile}_days"
            )
            for percentile in (25, 50, 75, 95)
        ),
    )
