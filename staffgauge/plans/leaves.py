"""Select each person's highest-priority leave for a date and determine its effect on their FTE.

Leaves are packed into structs that sort by priority, so ``max`` selects the highest-priority one. This works
in batch aggregations, in streaming state, and when merging with a previously stored result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from staffgauge.functions.text import normalize_text
from staffgauge.operators.columns import with_parsed
from staffgauge.plans.cleaning import leave_type_flags
from staffgauge.rules import DEFAULT_RULES, Rules


def overlaps_period(first: date, last: date) -> Column:
    """Return whether a leave overlaps the inclusive date range from ``first`` to ``last``."""
    return expr(
        f"start_date <= DATE '{last}' AND (end_date IS NULL OR end_date >= DATE '{first}')"
    )


def is_current(as_of: date) -> Column:
    return overlaps_period(as_of, as_of)


def leave_priority_struct(
    current_flag: Column,
    start_col: str = "start_date",
    row_col: str = "src_row",
    type_col: str = "raw_type",
) -> Column:
    """Build a struct that ranks leaves: current, then longest (open-ended last), latest start, earliest source row.

    Leave type does not affect priority, so a longer vacation outranks a medical leave. The struct holds the
    raw type, which is normalized only for the selected leave.
    """
    return struct(
        current_flag.alias("leave_current"),
        "leave_days",
        expr(f"{start_col} AS start_date"),
        expr(f"~{row_col} AS inverted_row"),
        expr(f"{type_col} AS raw_type"),
    )


def unpack_leave(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flatten the ``leave`` priority struct into columns. The struct is null for people without a leave."""
    columns = {
        "leave_row": expr("~leave.inverted_row"),
        "leave_start": expr("leave.start_date"),
        "leave_type": when(isnotnull("leave"), normalize_text("leave.raw_type")),
        "leave_current": expr("leave.leave_current"),
        "leave_days": expr("leave.leave_days"),
    }
    return (
        df.withColumns(columns)
        .withColumns(leave_type_flags("leave_type", rules))
        .drop("leave")
    )


def repack_leave(df: DataFrame) -> DataFrame:
    """Rebuild the struct flattened by ``unpack_leave`` so that a stored leave can be ranked against new ones."""
    stored_leave = leave_priority_struct(
        col("leave_current"), "leave_start", "leave_row", "leave_type"
    )
    return df.withColumn("leave", when(isnotnull("leave_row"), stored_leave))


def is_long_medical(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an unpacked leave is a current long medical leave, which excludes the person from capacity.

    Uses the total duration, not the days elapsed. Open-ended leaves have no duration and never qualify.
    The result is never null.
    """
    return expr(
        f"(is_medical AND leave_current AND leave_days > {rules.long_leave_days}) IS TRUE"
    )


def select_priority_leave(
    leaves: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's highest-priority leave, falling back to a past or future one if none is current."""
    top_leaves = leaves.groupBy("person_id").agg(
        F.max(leave_priority_struct(is_current(as_of))).alias("leave")
    )
    return unpack_leave(top_leaves, rules).selectExpr(
        "person_id",
        "leave_row AS src_row",
        "leave_type",
        "leave_start AS start_date",
        "date_add(leave_start, leave_days - 1) AS end_date",
        "leave_days",
        "leave_current",
        "is_medical",
        "is_vacation",
    )


def select_candidate_leaves(
    leaves: DataFrame, first: date, last: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the leaves that could rank highest on a date from ``first`` to ``last``, with their ranking columns.

    Among a person's leaves that cover the same dates in the range, or none, only the highest-priority one is kept.
    """
    bounds = f"greatest(start_date, DATE '{first}')", f"least(end_date, DATE '{last}')"
    overlap = [when(overlaps_period(first, last), expr(bound)) for bound in bounds]
    candidates = leaves.groupBy(*scope, "person_id", *overlap).agg(
        F.max(leave_priority_struct(lit(False))).alias("leave")
    )
    return candidates.selectExpr(
        *scope,
        "person_id",
        "~leave.inverted_row AS src_row",
        "leave.raw_type",
        "leave.start_date",
        "date_add(leave.start_date, leave.leave_days - 1) AS end_date",
        "leave.leave_days",
    )


def build_absence_intervals(
    leaves: DataFrame, first: date, last: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each person's ``absences`` array for the dates from ``first`` to ``last``.

    Each interval has ``away_on``, ``back_on`` and the flags of its highest-priority leave. That leave can change
    only when one of the person's leaves starts or ends, so it is selected once per boundary. Leaves covering the
    same dates are deduplicated by priority, so the date range bounds the array size.
    """
    flags = ["is_long_medical", "is_vacation"]
    overlap = (
        f"greatest(start_date, DATE '{first}') AS away_on",
        f"least(end_date, DATE '{last}') + 1 AS back_on",
    )
    candidates = (
        leaves.filter(overlaps_period(first, last))
        .filter("end_date IS NULL OR end_date >= start_date")
        .groupBy("person_id", *map(expr, overlap))
        .agg(F.max(leave_priority_struct(lit(True))).alias("leave"))
    )
    flagged = unpack_leave(candidates, rules).withColumn(
        "is_long_medical", is_long_medical(rules)
    )
    leave_structs = collect_list(
        struct("leave_days", "leave_start", "away_on", "back_on", *flags)
    )
    per_person = flagged.groupBy("person_id").agg(
        sort_array(leave_structs, asc=False).alias("leaves")
    )
    per_person = with_parsed(
        per_person, bounds=sort_array(array_union("leaves.away_on", "leaves.back_on"))
    )

    def build_interval(day: Column, index: Column) -> Column:
        top_leave = get(
            F.filter(
                "leaves",
                lambda leave: (leave["away_on"] <= day) & (day < leave["back_on"]),
            ),
            0,
        )
        endpoints = day.alias("away_on"), get("bounds", index + 1).alias("back_on")
        return struct(*endpoints, *(top_leave[flag].alias(flag) for flag in flags))

    absences = F.filter(
        transform("bounds", build_interval),
        lambda x: x["is_long_medical"] | x["is_vacation"],
    )
    return per_person.select("person_id", absences.alias("absences"))


def absences_by_day(
    leaves: DataFrame, covered_dates: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person and ``as_of`` date whose highest-priority leave is a long medical leave or a vacation.

    ``covered_dates`` is an array of the evaluation dates on which each leave is current. A person's leaves with
    the same array are deduplicated by priority. The evaluation dates therefore bound the rows per person,
    so the arrays can be exploded within one partition and the exploded rows are never shuffled.
    """
    candidates = (
        with_parsed(leaves, covered=covered_dates)
        .filter("array_size(covered) > 0")
        .groupBy("person_id", "covered")
        .agg(F.max(leave_priority_struct(lit(True))).alias("leave"))
        .repartition("person_id")
    )
    # Candidates differ in duration or start date. Packing both into one number avoids a sort-based aggregation.
    priority = expr(
        "shiftleft(bigint(coalesce(leave_days, 0)), 32) + unix_date(leave_start)"
    )
    return (
        unpack_leave(candidates, rules)
        .withColumns({"is_long_medical": is_long_medical(rules), "priority": priority})
        .withColumn("as_of", explode("covered"))
        .groupBy("person_id", "as_of")
        .agg(
            *(
                max_by(flag, "priority").alias(flag)
                for flag in ("is_long_medical", "is_vacation")
            )
        )
        .filter("is_long_medical OR is_vacation")
    )
