"""Publish the staffing report for a single date or a date range, and restate published reports."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from staffgauge.operators.columns import unique_column_name
from staffgauge.operators.reduce import union_tables
from staffgauge.plans import staffing
from staffgauge.plans.audits import dropped_rows
from staffgauge.plans.diagnostics import DIAGNOSTICS, aggregate_weight_usage
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import select_candidate_leaves, repack_leave
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import cut_lineage, land
from staffgauge.session import map_concurrently, run_concurrently
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.exports import FeedError

log = logging.getLogger(__name__)

# Tables derived from a published report. They become stale when the report is replaced.
DERIVED_TABLES = (
    "workbooks",
    "export_check",
    "restatement",
    "source_trace",
    "chain_person_detail",
    "chain_store_summary",
    "stores_set_aside",
)
# Each date in a pass over the feeds adds a column, so long ranges are processed in month-sized batches.
DATES_PER_PASS = 31


class Report(NamedTuple):
    """The three published tables for a report date."""

    person_detail: DataFrame
    store_summary: DataFrame
    store_pivot: DataFrame


def publish_detail(
    detail: DataFrame,
    stores: DataFrame,
    reports: ReportStore,
    as_of: date,
    scope: Sequence[str] = (),
    diagnose: bool = False,
) -> Report:
    """Write the person detail, store summary and pivot, deriving each table from the one written before it.

    This reads the feeds only once and keeps the three tables consistent. They atomically replace any existing
    tables for the date. Set ``diagnose`` to also publish diagnostics.
    """
    spark = reports.spark
    budgets = stores.select(*scope, "store_code", "store_name", "authorized_fte")

    def publish_aggregates() -> Report:
        summary = staffing.summarize_detail(stored_detail, budgets, scope).orderBy(
            *scope, "store_code"
        )
        summary = reports.write("store_summary", as_of, summary)
        return Report(
            stored_detail,
            summary,
            reports.write("store_pivot", as_of, staffing.store_pivot(summary, scope)),
        )

    with reports.publishing(as_of):
        reports.withdraw(as_of, *DERIVED_TABLES)
        stored_detail = reports.write("person_detail", as_of, detail)
        diagnostic_tasks = (
            [partial(publish_diagnostics, stored_detail, reports, as_of, scope)]
            if diagnose
            else []
        )
        report, *_ = run_concurrently(spark, publish_aggregates, *diagnostic_tasks)
    log.info("Published the report for %s in %s", as_of, reports.folder)
    return report


def publish_report(feeds: Feeds, reports: ReportStore, as_of: date) -> Report:
    """Publish the person detail, store summary and pivot for ``as_of``, overwriting only that date."""
    stores = land(feeds.stores, "stores")
    detail = staffing.person_detail(feeds, as_of, stores, eager=True)
    return publish_detail(detail, stores, reports, as_of, feeds.scope)


def publish_diagnostics(
    detail: DataFrame, reports: ReportStore, as_of: date, scope: Sequence[str] = ()
) -> None:
    """Publish a report's diagnostics: unmapped titles, weight profile, common weights and mapping examples."""
    usage = cut_lineage(aggregate_weight_usage(detail, scope))
    with reports.publishing(as_of):
        map_concurrently(
            reports.spark,
            lambda name: reports.write(name, as_of, DIAGNOSTICS[name](usage, scope)),
            DIAGNOSTICS,
        )


def publish_quarantine(feeds: Feeds, reports: ReportStore, as_of: date) -> DataFrame:
    """Publish raw rows dropped during cleaning, with their values and rejection reasons, for feed owners to fix."""
    return reports.write("quarantine", as_of, dropped_rows(feeds))


def run_daily(feeds: Feeds, reports: ReportStore, as_of: date) -> Report:
    """Publish the daily report and its diagnostics."""
    stores = land(feeds.stores, "stores")
    detail = staffing.person_detail(feeds, as_of, stores)
    return publish_detail(detail, stores, reports, as_of, feeds.scope, diagnose=True)


def backfill(
    feeds: Feeds, reports: ReportStore, first: date, last: date, at_once: int = 4
) -> list[date]:
    """Publish every date in the inclusive range that has no complete report, and return those dates.

    Rerunning after an interruption skips completed dates and reprocesses the rest.
    """
    days = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    pending = [day for day in days if not reports.is_complete(day)]
    if not pending:
        return []
    stores = land(feeds.stores, "stores")

    def publish_day(details: dict[date, DataFrame], day: date) -> None:
        publish_detail(details[day], stores, reports, day, feeds.scope)

    for batch_days in batched(pending, DATES_PER_PASS):
        details = _build_person_details(feeds, stores, batch_days)
        for concurrent_days in batched(batch_days, at_once):
            map_concurrently(
                reports.spark, partial(publish_day, details), concurrent_days
            )
    return pending


def restate(
    reports: ReportStore,
    as_of: date,
    late_leaves: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Restate a report published as Parquet with cleaned, late-arriving leaves. Return the change per store.

    Late leaves are ranked against the highest-priority leave stored in the detail, so neither the leave history
    nor that date's other feeds are needed. The result matches a full rerun, and the operation is idempotent.
    """
    if not reports.is_complete(as_of):
        raise FeedError(
            f"{reports.folder} has no complete report for {as_of}; publish that date first"
        )
    summary = reports.read("store_summary", as_of)
    if extra_columns := set(summary.columns) - {*scope, *staffing.SUMMARY_COLUMNS}:
        raise FeedError(
            f"The report is divided by {', '.join(extra_columns)}, so the late leaves must be too"
        )
    prior = repack_leave(reports.read("person_detail", as_of))
    prior_fte = unique_column_name("_first_fte", prior)
    merged = staffing.merge_priority_leaves(
        prior.withColumn(prior_fte, col("actual_fte")), late_leaves, as_of, scope
    )
    detail = land(staffing.finalize_detail(merged, rules), "restated")
    publish_detail(detail.drop(prior_fte), summary, reports, as_of, scope)
    return (
        detail.filter("store_code IS NOT NULL")
        .groupBy(*scope, "store_code")
        .agg(
            expr(f"sum({prior_fte}) AS first_fte"),
            expr("sum(actual_fte) AS restated_fte"),
            expr(f"sum(actual_fte - {prior_fte}) AS change_fte"),
            expr(
                f"count(DISTINCT IF(actual_fte != {prior_fte}, person_id, NULL)) AS people_changed"
            ),
        )
    )


def read_published_totals(reports: ReportStore) -> DataFrame:
    """Return the row count, store count and total FTE per published table and date, for reconciliation."""
    tables = union_tables(
        reports.read(table).selectExpr(
            "as_of", f"'{table}' AS table_name", "store_code", "actual_fte"
        )
        for table in Report._fields
    )
    return tables.groupBy("as_of", "table_name").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT store_code) AS stores"),
        expr("sum(actual_fte) AS actual_fte"),
    )


def read_published_summaries(reports: ReportStore) -> DataFrame:
    """Return the store summaries for all published dates, with a ``detail_rows`` count for each row."""
    join_keys = ["as_of", "store_code"]
    counts = (
        reports.read("person_detail")
        .groupBy(*join_keys)
        .agg(expr("count(*) AS detail_rows"))
    )
    return reports.read("store_summary").join(counts, join_keys)


def _build_person_details(
    feeds: Feeds, stores: DataFrame, days: Sequence[date]
) -> dict[date, DataFrame]:
    """Build the person detail for each day as a projection of a single materialized table.

    Only the selected leave depends on the date, so the table has a column for each day's top-priority current leave.
    """
    base_detail = staffing.build_base_detail(feeds, stores=stores).withColumn(
        "leave", lit(None)
    )
    leaves = select_candidate_leaves(feeds.leaves, min(days), max(days), feeds.scope)
    leave_columns = {
        day: unique_column_name(f"_leave_{day:%Y%m%d}", base_detail) for day in days
    }
    leave_specs = [
        staffing.current_leave_fact(leaves, day, name)
        for day, name in leave_columns.items()
    ]
    # The fallback leave, used when none of a person's leaves is current, is the same for every date.
    materialized = land(
        staffing.merge_priority_leaves(
            base_detail, leaves, None, feeds.scope, leave_specs
        ),
        "detail",
    )

    def build_daily_detail(day: date) -> DataFrame:
        rows = materialized.withColumn(
            "leave", coalesce(leave_columns[day], "leave")
        ).drop(*leave_columns.values())
        return staffing.finalize_detail(rows, feeds.rules)

    return {day: build_daily_detail(day) for day in days}
