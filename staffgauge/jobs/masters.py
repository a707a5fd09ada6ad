"""Persistent tables that are updated incrementally as exports arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from staffgauge.functions.numbers import FTE, parse_number
from staffgauge.functions.text import normalize_text
from staffgauge.operators.periods import distinct_days
from staffgauge.operators.reduce import AggregateSpec, aggregate_by_key
from staffgauge.plans import assignments, cleaning
from staffgauge.plans.feeds import Feeds
from staffgauge.scratch import land
from staffgauge.sinks.versions import KeyedTable, VersionLog
from staffgauge.sources.exports import FeedError


class HrMaster:
    """Master table of each person's job title and FTE override, with the source HR row for each value."""

    SCHEMA = f"person_id string, job_title string, title_row bigint, override_fte {FTE}, override_row bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.SCHEMA, ["person_id"])

    def upsert(self, raw_hr: DataFrame) -> None:
        """Insert new person records and update changed ones.

        Older rows never overwrite newer ones, so batches can arrive out of order or be replayed.
        """
        rows = Feeds({"hr_titles": raw_hr, "overrides": raw_hr}).hr_rows
        parsed_fte = parse_number("override_fte")
        title = struct("src_row", normalize_text("job_title").alias("job_title"))
        override = when(
            isnotnull(parsed_fte), struct("src_row", parsed_fte.alias("override_fte"))
        )
        specs = [
            AggregateSpec("title", rows["hr_titles"], title, F.max),
            AggregateSpec("override", rows["overrides"], override, F.max),
        ]
        batch = land(aggregate_by_key(["person_id"], specs), "hr-batch")
        compared = batch.join(
            self._table.read(only=batch), "person_id", "left"
        ).selectExpr(
            "*",
            "(title.src_row > title_row) IS NOT FALSE AS new_title",
            "override IS NOT NULL AND (override.src_row > override_row) IS NOT FALSE AS new_override",
        )
        updates = compared.filter("new_title OR new_override").selectExpr(
            "person_id",
            "IF(new_title, title.job_title, job_title) AS job_title",
            "IF(new_title, title.src_row, title_row) AS title_row",
            "IF(new_override, override.override_fte, override_fte) AS override_fte",
            "IF(new_override, override.src_row, override_row) AS override_row",
        )
        self._table.upsert(updates)

    def read(self) -> DataFrame:
        return self._table.read()


class AssignmentHistory:
    """SCD Type 2 history of person-to-store assignments, built from successive full roster exports.

    Each merge stores the open assignments and those it closed, so it only needs to read the previous version
    and closed records are never rewritten.
    """

    SCHEMA = "person_id string, store_key string, valid_from date, valid_to date, is_current boolean, exports int"

    def __init__(self, spark: SparkSession, folder: str):
        self._log = VersionLog(spark, folder, self.SCHEMA)

    def merge(self, roster: DataFrame, export_date: date) -> None:
        """Open new assignments from a cleaned roster and close those missing from it. Skip dates already merged."""
        version = export_date.toordinal()
        previous = self._log.latest()
        if self._log.has(version):
            return
        if previous and version < previous[0]:
            raise FeedError(
                f"The export of {export_date} is older than one already merged; rebuild the history"
            )
        current = self._log.read(previous).filter("is_current")
        self._log.commit(
            version, assignments.merge_assignments(current, roster, export_date)
        )

    def merge_archive(self, feeds: Feeds) -> list[date]:
        """Merge unprocessed exports from the roster archive in date order, and return their dates."""
        merged_dates = [
            date.fromordinal(version) for version in self._log.newest_first()
        ]
        pending = feeds.raw["roster_archive"].filter(
            ~col("export_date").isin(merged_dates)
        )
        # Clean the archive and partition it by date once, so each merge reads only its own partition.
        cleaned = cleaning.clean_roster(pending, feeds.rules).select(
            "person_id", "store_key", "export_date"
        )
        exports = land(cleaned, "exports", "export_date")
        days = distinct_days(exports, "export_date").first().days
        for day in days:
            self.merge(exports.filter(col("export_date") == day), day)
        return days

    def read(self) -> DataFrame:
        versions = list(self._log.newest_first())
        return (
            self._log.read(versions)
            .filter(f"NOT is_current OR version = {max(versions, default=0)}")
            .drop("version")
        )


def update_headcount_sketches(archive: DataFrame, path: str) -> DataFrame:
    """Append one sketch per store and export in a cleaned archive to ``path``, and return all stored sketches.

    Sketch unions never double-count a person, so exports can be appended in parts or replayed.
    """
    sketches = assignments.build_headcount_sketches(archive)
    sketches.write.parquet(path, mode="append")
    return archive.sparkSession.read.schema(sketches.schema).parquet(path)
