"""Refresh each input folder's report as its files arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    lit,
    regexp_extract,
    sort_array,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from staffgauge.functions.numbers import FTE_TOTAL_TYPE
from staffgauge.jobs.daily import Report, publish_report
from staffgauge.jobs.folders import (
    IngestResult,
    validate_decoded_files,
    extract_folder_feeds,
)
from staffgauge.jobs.handover import HeaderMapping, draft_workbooks
from staffgauge.operators.reduce import AggregateSpec, aggregate_by_key, row_count
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import land
from staffgauge.sinks.delivery import WorkbookDestination
from staffgauge.sinks.problems import log_problems
from staffgauge.sinks.reports import ReportStore
from staffgauge.sinks.versions import KeyedTable, VersionLog
from staffgauge.sources.arrivals import FolderWatcher
from staffgauge.sources.exports import FeedError
from staffgauge.sources.files import get_latest_snapshot, filter_selected_files
from staffgauge.sources.workbooks import DECODED_SCHEMA, scan_workbooks
from staffgauge.streaming.base import StreamJob


class FolderReportRefresh(StreamJob):
    """Publishes a folder's report once all exports are present, and rebuilds or unpublishes it as newer ones arrive.

    A file is decoded only when it becomes the latest for its feed. Each batch writes reports for folders whose
    selected files changed, then switches to them in one commit, so an interruption leaves the old reports intact.
    If ``delivery`` is set, those folders' workbooks are replaced at the destination just before the commit.
    """

    export = "workbooks"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
        budget_sheet: str | None = None,
        delivery: WorkbookDestination | None = None,
        headers: HeaderMapping | None = None,
    ):
        super().__init__(spark, f"{folder}/as_of={as_of}")
        self._as_of = as_of
        self._rules = rules
        self._budget_sheet = budget_sheet
        self._delivery, self._headers = delivery, headers
        file_schema = "folder string, feed string, file_id bigint, file_name string, modified_at timestamp, batch bigint"
        state_schema = (
            "folder string, status string, inputs_at timestamp, detail_rows bigint, stores bigint, "
            f"actual_fte {FTE_TOTAL_TYPE}, gap_fte {FTE_TOTAL_TYPE}, reasons array<string>, batch bigint"
        )
        self._choices = KeyedTable(
            spark, f"{self.folder}/choices", file_schema, ["folder", "feed"]
        )
        self._decoded = VersionLog(spark, f"{self.folder}/decoded", DECODED_SCHEMA)
        self._states = KeyedTable(
            spark, f"{self.folder}/folders", state_schema, ["folder"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def folder_writer(self, watcher: FolderWatcher) -> DataStreamWriter:
        """Handle deletions too: fall back to the previous export, or unpublish the report if a feed has none left."""

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            self._apply(watcher.listing_after(changes), batch_id, whole_folders=True)

        return watcher.changes().writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        """Return each folder's ``status`` (waiting, failed or published), failure ``reasons`` and report totals."""
        return self._states.read().drop("batch")

    def report(self) -> Report:
        """Read the three report tables for all currently published folders, with one scan per table across batches."""
        published = (
            self._states.read().filter("status = 'published'").select("folder", "batch")
        )
        if not (batch_ids := _collect_batch_ids(published)):
            raise FeedError(f"No folder is published in {self.folder}")

        def read_table(name: str) -> DataFrame:
            df = self.spark.read.parquet(
                *(self._reports(n).path(name, self._as_of) for n in batch_ids)
            )
            batch_col = regexp_extract(
                "_metadata.file_path", r".*/reports/(\d+)/runs/", 1
            )
            df = df.withColumn("batch", batch_col.cast("long"))
            return df.join(published, ["folder", "batch"], "left_semi").select(
                *df.columns[:-1]
            )

        return Report(*map(read_table, Report._fields))

    def _reports(self, batch_id: int) -> ReportStore:
        return ReportStore(self.spark, f"{self.folder}/reports/{batch_id}")

    def _apply(
        self, files: DataFrame, batch_id: int, whole_folders: bool = False
    ) -> None:
        if self._states.has(batch_id):
            return
        candidates = get_latest_snapshot(files)
        sort_key = (
            "struct(file_id IS NULL, -unix_micros(modified_at), file_name, file_id)"
        )
        previous_files = self._choices.read(
            before=batch_id, only=files.select("folder")
        )
        previous_sort_keys = previous_files.selectExpr(
            "folder", "feed", f"{sort_key} AS held"
        )
        should_update = (
            f"{sort_key} IS DISTINCT FROM held"
            if whole_folders
            else f"held IS NULL OR {sort_key} < held"
        )
        updates = candidates.join(
            previous_sort_keys, ["folder", "feed"], "left"
        ).filter(should_update)
        self._choices.upsert(updates.withColumn("batch", lit(batch_id)), batch_id)
        changed = self._choices.changed_in(batch_id)
        if changed.isEmpty():
            return
        self._decoded.commit(
            batch_id, scan_workbooks(filter_selected_files(files, changed))
        )

        selected_files = land(
            self._choices.read(only=changed.select("folder")), "chosen"
        )
        # A file selected as the latest twice was decoded in two batches, so join on batch too to avoid duplicates.
        decoded = self._decoded.read(
            _collect_batch_ids(selected_files)
        ).withColumnRenamed("version", "batch")
        decoded = decoded.join(selected_files, ["file_id", "batch"], "left_semi").drop(
            "batch"
        )
        ingest = validate_decoded_files(
            selected_files, decoded, self._rules, self._budget_sheet
        )
        log_problems(
            ingest.checks.filter("problem != 'no_file'"),
            "folder",
            f"{self.folder}/folders",
        )
        report = publish_report(
            extract_folder_feeds(ingest, self._rules),
            self._reports(batch_id),
            self._as_of,
        )
        if self._delivery:
            with self._delivery.drafting() as drafts:
                outcome = draft_workbooks(
                    report,
                    ingest.checks,
                    self._delivery,
                    drafts,
                    self._as_of,
                    self._headers,
                )
                log_problems(outcome, "folder", self._delivery.location)
        self._states.upsert(
            _states_of(ingest, report).withColumn("batch", lit(batch_id)), batch_id
        )


def _collect_batch_ids(df: DataFrame) -> list[int]:
    return [batch_id for (batch_id,) in df.select("batch").distinct().collect()]


def _states_of(ingest: IngestResult, report: Report) -> DataFrame:
    reason = expr("IF(status = 'failed', table_name || ': ' || problem, NULL)")
    aggregates = [
        AggregateSpec("waiting", ingest.checks, expr("problem <=> 'no_file'"), bool_or),
        AggregateSpec(
            "reasons",
            ingest.checks,
            reason,
            lambda name: sort_array(collect_list(name)),
        ),
        AggregateSpec("inputs_at", ingest.checks, col("modified_at"), F.max),
        row_count("detail_rows", report.person_detail),
        row_count("stores", report.store_summary),
        AggregateSpec(
            "actual_fte",
            report.store_summary,
            col("actual_fte"),
            lambda name: zeroifnull(F.sum(name)),
        ),
        AggregateSpec(
            "gap_fte",
            report.store_summary,
            col("gap_fte"),
            lambda name: zeroifnull(F.sum(name)),
        ),
    ]
    status = "CASE WHEN waiting THEN 'waiting' WHEN size(reasons) > 0 THEN 'failed' ELSE 'published' END"
    return aggregate_by_key(["folder"], aggregates).withColumn("status", expr(status))
