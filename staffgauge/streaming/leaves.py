"""Streaming jobs for incoming leave records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from staffgauge.functions.dates import utc_day
from staffgauge.functions.numbers import FTE, FTE_TOTAL_TYPE
from staffgauge.operators.reduce import union_tables
from staffgauge.plans import staffing
from staffgauge.plans.cleaning import leave_type_flags, validate_leaves
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import (
    is_current,
    is_long_medical,
    leave_priority_struct,
    unpack_leave,
)
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import land
from staffgauge.sinks.versions import KeyedTable
from staffgauge.streaming.base import StreamJob, store_updates


def aggregate_priority_leaves(
    leaves: DataFrame, as_of: date, rules: Rules
) -> DataFrame:
    """Return each person's highest-priority leave so far. The streaming state is one small row per person."""
    state = leaves.groupBy("person_id").agg(
        F.max(leave_priority_struct(is_current(as_of))).alias("leave"),
        expr("count(*) AS leaves_seen"),
    )
    return unpack_leave(state, rules).withColumn(
        "is_long_medical", is_long_medical(rules)
    )


class PriorityLeaveTracker(StreamJob):
    """Tracks each person's highest-priority leave for an as-of date. Each date has its own state and table."""

    export = "raw_leaves"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, f"{folder}/as_of={as_of}")
        self._as_of, self._rules = as_of, rules
        schema = (
            "person_id string, src_row bigint, leave_type string, leave_days int, leave_current boolean, "
            "is_long_medical boolean, leaves_seen bigint"
        )
        self._people = KeyedTable(spark, f"{self.folder}/people", schema, ["person_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        people = aggregate_priority_leaves(
            validate_leaves(stream_df, self._rules).valid(), self._as_of, self._rules
        )
        update_writer = people.withColumnRenamed(
            "leave_row", "src_row"
        ).writeStream.outputMode("update")
        return update_writer.foreachBatch(partial(store_updates, self._people))

    def read(self) -> DataFrame:
        return self._people.read()


class StoreGapTracker(StreamJob):
    """Incrementally updates the store summary for one date as leaves arrive. All other feeds are static.

    The first run writes a baseline report without leaves. Each batch then looks up only the people whose
    highest-priority leave changed to or from a long medical leave, and updates only their stores.
    """

    export = "raw_leaves"

    def __init__(self, spark: SparkSession, folder: str, as_of: date, feeds: Feeds):
        super().__init__(spark, f"{folder}/as_of={as_of}")
        self._as_of, self._feeds = as_of, feeds
        assignment_schema = f"person_id string, store_key string, full_fte {FTE_TOTAL_TYPE}, fte_at_risk {FTE_TOTAL_TYPE}"
        summary_schema = (
            f"store_code string, store_key string, headcount bigint, authorized_fte {FTE}, "
            f"actual_fte {FTE_TOTAL_TYPE}, gap_fte {FTE_TOTAL_TYPE}"
        )
        self._posts = KeyedTable(
            spark, f"{self.folder}/posts", assignment_schema, ["person_id", "store_key"]
        )
        self._people = KeyedTable(
            spark,
            f"{self.folder}/people",
            "person_id string, is_long_medical boolean",
            ["person_id"],
        )
        # Version 0 is the baseline, and version n + 1 holds the stores updated by batch n.
        self._summary = KeyedTable(
            spark, f"{self.folder}/summary", summary_schema, ["store_key", "store_code"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self._summary.has(0):
            self._store_baseline()
        rules = self._feeds.rules
        current = (
            validate_leaves(stream_df, rules).valid().filter(is_current(self._as_of))
        )
        return (
            aggregate_priority_leaves(current, self._as_of, rules)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop("store_key")

    def _store_baseline(self) -> None:
        self._posts.upsert(staffing.aggregate_assignments(self._feeds), 0)
        by_store = self._posts.read().groupBy("store_key")
        totals = by_store.agg(
            expr("count(*) AS headcount"), expr("sum(full_fte) AS actual_fte")
        )
        self._summary.upsert(
            staffing.compare_to_budget(
                totals, staffing.get_matchable_stores(self._feeds)
            ),
            0,
        )

    def _apply(self, changed_people: DataFrame, batch_id: int) -> None:
        store_updates(self._people, changed_people, batch_id)
        current = self._people.changed_in(batch_id)
        previous = self._people.read(before=batch_id, only=current).toDF(
            "person_id", "was_away"
        )
        status_changes = land(
            current.join(previous, "person_id", "left").filter(
                "is_long_medical != (was_away IS TRUE)"
            ),
            "flipped",
        )
        assignments = self._posts.read(only=status_changes).join(
            status_changes, "person_id"
        )
        fte_delta = expr("sum(IF(is_long_medical, -fte_at_risk, fte_at_risk)) AS step")
        store_deltas = land(assignments.groupBy("store_key").agg(fte_delta), "steps")
        stores = self._summary.read(before=batch_id + 1, only=store_deltas).join(
            store_deltas, "store_key"
        )
        adjusted_columns = {
            name: expr(f"{name} + step") for name in ("actual_fte", "gap_fte")
        }
        self._summary.upsert(stores.withColumns(adjusted_columns), batch_id + 1)


class LeaveIntakeMonitor(StreamJob):
    """Counts leave records, new leaves and backdated leaves per UTC day and leave category.

    A leave counts as new on its earliest recorded date. A late-arriving record with an earlier date requires
    retracting the previous count, which a streaming aggregation cannot do. The earliest date of each leave
    is therefore stored in a table, and each batch updates only the affected days.
    """

    export = "raw_leaves"
    # A null end date is stored as an empty string so that open-ended leaves match on the join key.
    LEAVE = ["person_id", "leave_type", "start_date", "end_day"]
    DAY = ["recorded_on", "kind"]
    COUNTS = ["records", "new_leaves", "backdated_leaves"]

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self._rules = rules
        leave_schema = "person_id string, leave_type string, start_date date, end_day string, first_day date"
        daily_schema = "recorded_on date, kind string, records bigint, new_leaves bigint, backdated_leaves bigint"
        # Incoming start dates cluster in a few recent months, so even a large batch skips most of the history.
        month_bucket = "12 * year(start_date) + month(start_date)"
        self._leaves = KeyedTable(
            spark, f"{folder}/leaves", leave_schema, self.LEAVE, bucket=month_bucket
        )
        self._days = KeyedTable(spark, f"{folder}/days", daily_schema, self.DAY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        leaves = validate_leaves(
            stream_df.filter("recorded_at IS NOT NULL"), self._rules
        ).valid()
        records = leaves.withColumns(
            {
                "end_day": expr("coalesce(string(end_date), '')"),
                "recorded_on": utc_day("recorded_at"),
            }
        )
        return records.select(*self.LEAVE, "recorded_on").writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _tally(self, records: DataFrame) -> DataFrame:
        """Compute ``first_day`` per leave and, in rows with a null ``person_id``, ``records`` per type and day.

        Both come from a single aggregation on the leave key, so joins on that key need no extra shuffle or sort.
        """
        key_expr = "stack(2, person_id, start_date, end_day, NULL, recorded_on, NULL) AS (person_id, start_date, end_day)"
        flags = leave_type_flags("leave_type", self._rules)
        kind = (
            when(flags["is_medical"], "medical")
            .when(flags["is_vacation"], "vacation")
            .otherwise("other")
        )
        return (
            records.selectExpr("leave_type", "recorded_on", key_expr)
            .groupBy(*self.LEAVE)
            .agg(expr("min(recorded_on) AS first_day"), expr("count(*) AS records"))
            .withColumn("kind", kind)
            .sortWithinPartitions(*self.LEAVE)
        )

    def _apply(self, records: DataFrame, batch_id: int) -> None:
        batch_stats = self._tally(records).persist()
        record_counts = batch_stats.filter("person_id IS NULL").selectExpr(
            "first_day AS recorded_on", "kind", "records"
        )
        incoming = batch_stats.filter("person_id IS NOT NULL").drop("records")
        existing = self._leaves.read(before=batch_id, only=incoming).withColumnRenamed(
            "first_day", "counted_on"
        )
        upserts = (
            incoming.join(existing, self.LEAVE, "left")
            .filter("(first_day < counted_on) IS NOT FALSE")
            .persist()
        )
        try:
            adjustments = upserts.selectExpr(
                "kind",
                "start_date",
                "stack(2, first_day, 1, counted_on, -1) AS (recorded_on, step)",
            )
            deltas = adjustments.filter("recorded_on IS NOT NULL").selectExpr(
                *self.DAY,
                "step AS new_leaves",
                "IF(start_date < recorded_on, step, 0) AS backdated_leaves",
            )
            changes = union_tables([record_counts, deltas]).withColumn(
                "touched", lit(True)
            )
            by_day = union_tables([changes, self._days.read(before=batch_id)]).groupBy(
                *self.DAY
            )
            sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in self.COUNTS]
            self._leaves.upsert(upserts, batch_id)
            self._days.upsert(
                by_day.agg(*sums, expr("any(touched) AS touched")).filter("touched"),
                batch_id,
            )
        finally:
            upserts.unpersist()
            batch_stats.unpersist()
