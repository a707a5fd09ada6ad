"""Consolidate the district folder reports into one chain-wide report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from staffgauge.jobs.daily import Report
from staffgauge.jobs.folders import IngestResult
from staffgauge.operators.joins import lookup_join
from staffgauge.plans.staffing import SUMMARY_COLUMNS
from staffgauge.scratch import land
from staffgauge.session import run_concurrently
from staffgauge.sinks.reports import ReportStore


def consolidate_reports(
    report: Report, ingest_result: IngestResult, reports: ReportStore, as_of: date
) -> DataFrame:
    """Publish ``chain_person_detail``, ``chain_store_summary`` and ``stores_set_aside``, and return the summary.

    Stores reported by several folders are deduplicated by latest roster, with ties broken by folder name ascending.
    ``gap_spread_fte`` is the range of ``gap_fte`` across those folders, and ``shared_people`` counts the people
    who are also assigned to another store.
    """
    rosters = ingest_result.checks.filter("table_name = 'roster'").selectExpr(
        "folder", "-unix_micros(modified_at) AS age"
    )
    value_cols = SUMMARY_COLUMNS[1:]
    stores = (
        report.store_summary.join(rosters, "folder")
        .groupBy("store_code")
        .agg(
            F.min(struct("age", "folder", *value_cols)).alias("chosen"),
            expr("count(*) AS folders"),
            expr("max(gap_fte) - min(gap_fte) AS gap_spread_fte"),
        )
    )
    stores = land(
        stores.select("store_code", "chosen.*", "folders", "gap_spread_fte").drop(
            "age"
        ),
        "chain-stores",
    )

    def publish(table: str, df: DataFrame, how: str) -> DataFrame:
        return reports.write(
            table, as_of, lookup_join(df, stores, "store_code", ["folder"], how)
        )

    with reports.publishing(as_of):
        person_detail, _ = run_concurrently(
            reports.spark,
            lambda: publish("chain_person_detail", report.person_detail, "left_semi"),
            lambda: publish("stores_set_aside", report.store_summary, "left_anti"),
        )
        summary = stores.join(
            _count_shared_people(person_detail), "store_code", "left"
        ).fillna({"shared_people": 0})
        return reports.write(
            "chain_store_summary", as_of, summary.orderBy("store_code")
        )


def _count_shared_people(person_detail: DataFrame) -> DataFrame:
    assignments = (
        person_detail.filter("person_id != ''")
        .select("person_id", "store_code")
        .distinct()
    )
    shared = lookup_join(
        assignments,
        assignments.groupBy("person_id").count().filter("count > 1"),
        "person_id",
        how="left_semi",
    )
    return shared.groupBy("store_code").agg(expr("count(*) AS shared_people"))
