"""Queries for the daily staffing report, its diagnostics and drill-down views."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from staffgauge.jobs.daily import publish_report, run_daily
from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.plans import diagnostics, gaps, history, provenance, staffing, timeline
from staffgauge.plans.feeds import Feeds
from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.scratch import new_scratch_path
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.exports import HEADCOUNT_TABLES, REPORT_TABLES, WEIGHT_TABLES


def daily_staffing_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run and publish the daily report with its diagnostics, and return the published store summary."""
    report_store = ReportStore(spark, new_scratch_path(spark, "report"))
    summary = run_daily(Feeds.read(spark, data_dir), report_store, as_of).store_summary
    return cast_decimals_to_double(
        summary.selectExpr(f"DATE '{as_of}' AS as_of", "*")
    ).orderBy("store_code")


def store_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each staffed store's capacity with its budget, without building or publishing the person detail."""
    return cast_decimals_to_double(
        staffing.store_summary(Feeds.read(spark, data_dir), as_of)
    ).orderBy("store_code")


def person_detail(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each roster row with its store, dates, weight, leave, override and resulting FTE."""
    detail = staffing.person_detail(Feeds.read(spark, data_dir), as_of)
    return cast_decimals_to_double(detail.drop("leave_row", "leave_start"))


def roster_source_trace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the lineage of each roster row's FTE: its source export rows and which one determined the value."""
    return cast_decimals_to_double(
        provenance.source_trace(Feeds.read(spark, data_dir), as_of)
    )


def store_pivot(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum gap, actual and authorized FTE by store code and name."""
    return cast_decimals_to_double(
        staffing.store_pivot(staffing.store_summary(Feeds.read(spark, data_dir), as_of))
    )


def export_detail_csv(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the report as CSV and read back the person detail columns prone to corruption in a CSV round trip."""
    report_store = ReportStore(spark, new_scratch_path(spark, "csv"), "csv")
    return cast_decimals_to_double(
        publish_report(Feeds.read(spark, data_dir), report_store, as_of).person_detail,
        "src_row",
        "person_id",
        "full_name",
        "remarks",
        "store_code",
        "hired_at",
        "leave_current",
        "nominal_fte",
        "actual_fte",
    )


def roster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's nominal FTE and its source: group, catalog or default."""
    return cast_decimals_to_double(
        staffing.build_weighted_roster(Feeds.read(spark, data_dir, WEIGHT_TABLES)),
        "src_row",
        "person_id",
        "job_title",
        "job_group",
        "catalog_fte",
        "group_fte",
        "nominal_fte",
        "weight_source",
    )


def fte_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the nominal weights in the person detail."""
    return cast_decimals_to_double(
        diagnostics.fte_profile(_load_weight_usage(spark, data_dir))
    )


def unmapped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent job titles missing from the catalog."""
    return diagnostics.unmapped_titles(_load_weight_usage(spark, data_dir))


def common_fte_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent nominal weights."""
    return cast_decimals_to_double(
        diagnostics.common_fte_values(_load_weight_usage(spark, data_dir))
    )


def mapping_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 combinations of title, group and weight in roster order."""
    weighted_roster = staffing.build_weighted_roster(
        Feeds.read(spark, data_dir, WEIGHT_TABLES)
    )
    return cast_decimals_to_double(
        diagnostics.mapping_examples(
            diagnostics.aggregate_weight_usage(weighted_roster)
        )
    )


def report_control_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row of control totals reconciling a run's roster rows with its store totals."""
    return cast_decimals_to_double(
        gaps.control_totals(Feeds.read(spark, data_dir), as_of)
    )


def collapsed_store_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the store summary deduplicated by person, with the overcount caused by duplicate rows."""
    return cast_decimals_to_double(
        gaps.collapsed_summary(Feeds.read(spark, data_dir), as_of)
    )


def store_gap_bridge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each store's gap into row count, job weights, long medical leave, overrides and budget."""
    return cast_decimals_to_double(gaps.gap_bridge(Feeds.read(spark, data_dir), as_of))


def store_job_mix(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate capacity by store and job group."""
    return cast_decimals_to_double(gaps.job_mix(Feeds.read(spark, data_dir), as_of))


def understaffed_ranking(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank understaffed stores by shortfall to show where hiring would reduce the gap most."""
    return cast_decimals_to_double(
        gaps.understaffed_ranking(
            staffing.store_summary(Feeds.read(spark, data_dir), as_of)
        )
    )


def leave_threshold_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the capacity the long-leave rule would exclude at each possible threshold."""
    return cast_decimals_to_double(
        gaps.leave_threshold_curve(Feeds.read(spark, data_dir), as_of)
    )


def daily_store_capacity(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each store's daily capacity and gap for the quarter, accounting for leave start and end dates."""
    intervals = timeline.capacity_stretches(
        Feeds.read(spark, data_dir), *_quarter_bounds(as_of)
    )
    return cast_decimals_to_double(intervals).transform(timeline.daily_capacity)


def understaffing_streaks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find runs of consecutive days in the quarter when a store is staffed below budget."""
    intervals = timeline.capacity_stretches(
        Feeds.read(spark, data_dir), *_quarter_bounds(as_of)
    )
    return cast_decimals_to_double(timeline.understaffing_streaks(intervals))


def staffing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store summary for each archived roster, using the budget in effect at the time."""
    return cast_decimals_to_double(
        history.staffing_history(_read_archived_feeds(spark, data_dir))
    )


def gap_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute store gap changes between roster exports to joiners, leavers, transfers, retained staff and budget."""
    return cast_decimals_to_double(
        history.gap_changes(_read_archived_feeds(spark, data_dir))
    )


def _read_archived_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.read(
        spark,
        data_dir,
        ["roster_archive" if table == "roster" else table for table in REPORT_TABLES],
    )


def _load_weight_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.detail_weight_usage(
        Feeds.read(spark, data_dir, HEADCOUNT_TABLES)
    )


def _quarter_bounds(day: date) -> tuple[date, date]:
    quarter_start = date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
    return quarter_start, (quarter_start + timedelta(92)).replace(day=1) - timedelta(1)
