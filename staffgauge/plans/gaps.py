"""Views that explain and reconcile one day's report."""

from collections.abc import Collection, Mapping
from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from staffgauge.functions.numbers import safe_divide
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.ranking import running_totals
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.leaves import is_long_medical
from staffgauge.plans.staffing import (
    compare_to_budget,
    get_matchable_stores,
    get_staff_as_of,
    aggregate_store_totals,
)
from staffgauge.plans.stores import with_duplicate_key_stats


@single_run
def gap_bridge(feeds: Feeds, as_of: date) -> DataFrame:
    """Reconcile each store's nominal to actual FTE: subtract long medical leave and add override adjustments."""
    leave_loss = when(is_long_medical(feeds.rules), col("nominal_fte")).otherwise(0)
    totals = (
        get_staff_as_of(feeds, as_of)
        .withColumn("loss", leave_loss)
        .groupBy("store_key")
        .agg(
            expr("sum(copies) AS detail_rows"),
            expr("sum(nominal_fte * copies) AS nominal_fte"),
            expr("sum(loss * copies) AS leave_loss_fte"),
            expr(
                "sum((actual_fte - nominal_fte + loss) * copies) AS override_change_fte"
            ),
            expr("sum(actual_fte * copies) AS actual_fte"),
        )
    )
    metric_columns = totals.columns[1:]
    return compare_to_budget(totals, get_matchable_stores(feeds)).select(
        "store_code", *metric_columns, "authorized_fte", "gap_fte"
    )


@single_run
def job_mix(feeds: Feeds, as_of: date) -> DataFrame:
    """Compute each store's headcount and FTE by job group. Titles without a group are grouped under ``""``."""
    staff = get_staff_as_of(feeds, as_of).fillna({"job_group": ""})
    totals = aggregate_store_totals(
        staff,
        ["store_key", "job_group"],
        expr("sum(nominal_fte * copies) AS nominal_fte"),
    )
    shares = totals.withColumn(
        "store_share",
        safe_divide("actual_fte", "sum(actual_fte) OVER (PARTITION BY store_key)"),
    )
    return compare_to_budget(shares, get_matchable_stores(feeds)).select(
        "store_code",
        "job_group",
        "headcount",
        "nominal_fte",
        "actual_fte",
        "store_share",
    )


def understaffed_ranking(summary: DataFrame) -> DataFrame:
    """Rank understaffed stores by descending FTE shortfall, with the cumulative share of the total shortfall."""
    understaffed = summary.filter("gap_fte < 0").select(
        "store_code",
        "store_name",
        expr("-gap_fte AS shortfall_fte"),
        safe_divide("actual_fte", "authorized_fte").alias("coverage"),
    )
    order_by = [desc("shortfall_fte"), "store_code"]
    ranked = running_totals(
        understaffed, order_by, rank_no=lit(1), running=col("shortfall_fte")
    )
    return ranked.select(
        *understaffed.columns,
        "rank_no",
        safe_divide("running", "running_total").alias("running_share"),
    )


@single_run
def leave_threshold_curve(feeds: Feeds, as_of: date) -> DataFrame:
    """Compute the store FTE that the long-leave rule would remove at each threshold where the result changes.

    Return one row per duration of the current medical leaves that the report selects for staff without an override.
    ``removed_fte`` is the FTE lost if leaves of at least that duration counted as long.
    """
    staff = lookup_join(
        get_staff_as_of(feeds, as_of),
        get_matchable_stores(feeds).select("store_key"),
        "store_key",
        how="inner",
    )
    totals_by_duration = (
        staff.filter("is_medical AND leave_days IS NOT NULL AND NOT has_override")
        .groupBy("leave_days")
        .agg(
            expr("count(DISTINCT person_id) AS people"),
            expr("sum(nominal_fte * copies) AS nominal_fte"),
        )
    )
    curve = running_totals(
        totals_by_duration, [desc("leave_days")], removed_fte=col("nominal_fte")
    )
    return curve.select(*totals_by_duration.columns, "removed_fte")


@single_run
def collapsed_summary(feeds: Feeds, as_of: date) -> DataFrame:
    """Compare reported FTE with FTE deduplicated by store and person, in one pass over the feeds.

    Deduplication keeps each person's last roster row. If stores share a key, staff are assigned to the last one.
    """
    grouped_staff = get_staff_as_of(feeds, as_of).groupBy("store_key", "person_id")
    per_person = grouped_staff.agg(
        expr("sum(actual_fte * copies) AS reported"),
        expr("max_by(actual_fte, src_row) AS once"),
    )
    totals = per_person.groupBy("store_key").agg(
        expr("count(*) AS people"),
        expr("sum(reported) AS reported_fte"),
        expr("sum(once) AS once"),
    )
    return lookup_join(
        totals, with_duplicate_key_stats(feeds.stores), "store_key", how="inner"
    ).selectExpr(
        "store_code",
        "IF(is_last, people, 0) AS headcount",
        "reported_fte",
        "IF(is_last, once, 0) AS collapsed_fte",
        "reported_fte - collapsed_fte AS inflation_fte",
        "collapsed_fte - authorized_fte AS collapsed_gap_fte",
    )


@single_run
def control_totals(feeds: Feeds, as_of: date) -> DataFrame:
    """Return a single row that reconciles roster rows, detail rows and store totals."""
    staff = get_staff_as_of(feeds, as_of).withColumn(
        "on_long_leave", is_long_medical(feeds.rules)
    )
    totals = aggregate_store_totals(
        staff,
        ["store_key"],
        expr("count(*) AS listed"),
        expr("sum(copies) AS detailed"),
        expr("sum(copies) FILTER (WHERE has_override) AS overridden"),
        expr("sum(copies) FILTER (WHERE on_long_leave AND NOT has_override) AS zeroed"),
    )
    # One row per store, plus one per unmatched key. If stores share a key, only the last counts its roster rows.
    store_totals = lookup_join(
        totals, with_duplicate_key_stats(get_matchable_stores(feeds)), "store_key"
    )
    metrics = {
        "roster_rows": ("listed", "is_last IS NOT FALSE"),
        "detail_rows": ("detailed", "true"),
        "no_store_rows": ("detailed", "store_code IS NULL"),
        "overridden_rows": ("overridden", "true"),
        "zeroed_rows": ("zeroed", "true"),
        "detail_fte": ("actual_fte", "true"),
        "no_store_fte": ("actual_fte", "store_code IS NULL"),
        "stores": ("1", "store_code IS NOT NULL"),
        "under_budget": ("1", "actual_fte < authorized_fte"),
        "headcount": ("headcount", "store_code IS NOT NULL"),
        "store_fte": ("actual_fte", "store_code IS NOT NULL"),
    }
    return store_totals.selectExpr(
        *(
            f"coalesce(sum({value}) FILTER (WHERE {condition}), 0) AS {name}"
            for name, (value, condition) in metrics.items()
        )
    )


@single_run
def compare_losses(
    baseline: Feeds, scenarios: Mapping[str, Collection[str]], as_of: date
) -> DataFrame:
    """Compare the baseline store summary with scenarios in which the listed optional tables are missing.

    A missing table only removes a term from each roster row's FTE, so one pass over the feeds covers all scenarios.
    """

    def sum_fte_without(missing_tables: Collection[str]) -> Column:
        override = lit(None) if "overrides" in missing_tables else col("override_fte")
        on_long_leave = lit("leaves" not in missing_tables) & is_long_medical(
            baseline.rules
        )
        event_tables = [
            table for table in ("hires", "terminations") if table not in missing_tables
        ]
        copies = prod(
            expr(f"greatest(_{table}, 1)")
            for table in event_tables
            if not baseline.rules.collapse_duplicates
        )
        return F.sum(coalesce(override, when(on_long_leave, 0), "nominal_fte") * copies)

    scenario_structs = (
        struct(
            lit(name).alias("scenario"),
            sum_fte_without(missing_tables).alias("actual_fte"),
        )
        for name, missing_tables in scenarios.items()
    )
    totals = (
        get_staff_as_of(baseline, as_of)
        .groupBy("store_key")
        .agg(
            expr("count(DISTINCT person_id) AS headcount"),
            sum_fte_without(()).alias("whole"),
            array(*scenario_structs).alias("runs"),
        )
    )
    return compare_to_budget(
        totals.select("*", inline("runs")), get_matchable_stores(baseline)
    ).selectExpr(
        "scenario",
        "store_code",
        "headcount",
        "actual_fte",
        "gap_fte",
        "actual_fte - whole AS change_fte",
    )
