"""Store assignment history, derived from the archive of month-end rosters."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, hll_union_agg, lit

from staffgauge.operators.joins import lookup_join
from staffgauge.operators.periods import align_with_previous_period

# 2^14 registers give a standard error of 0.8%. Sketches of small stores stay small and exact.
SKETCH_PRECISION = 14

_IS_ASSIGNED = "person_id != '' AND store_key != ''"


def distinct_store_staff(roster: DataFrame) -> DataFrame:
    """Return the distinct ``person_id`` and ``store_key`` pairs in one roster where neither is blank."""
    return roster.select("person_id", "store_key").filter(_IS_ASSIGNED).distinct()


def extract_assignments(archive: DataFrame) -> DataFrame:
    """Select ``export_date``, ``person_id`` and ``store_key`` from rows with a non-blank ID and store key."""
    return archive.select("export_date", "person_id", "store_key").filter(_IS_ASSIGNED)


def roster_changes(archive: DataFrame) -> DataFrame:
    """Detect joiners, leavers and store transfers between consecutive exports."""
    assignments = (
        align_with_previous_period(
            extract_assignments(archive), archive, "export_date", "previous_date"
        )
        .groupBy("export_date", "previous_date", "person_id", "store_key")
        .agg(expr("any(is_now) AS here_now"), expr("any(NOT is_now) AS here_before"))
    )
    retention_flags = assignments.groupBy("export_date", "person_id").agg(
        expr("any(here_now) AND any(here_before) AS stayed")
    )
    changes = lookup_join(
        assignments.filter("here_now != here_before"),
        retention_flags,
        "person_id",
        ["export_date"],
    )
    change_type = "IF(here_now, IF(stayed, 'moved_in', 'joined'), IF(stayed, 'moved_out', 'left')) AS change_type"
    return changes.selectExpr(
        "export_date", "person_id", "store_key", "previous_date", change_type
    )


def merge_assignments(
    open_assignments: DataFrame, snapshot: DataFrame, export_date: date
) -> DataFrame:
    """Merge a full roster snapshot into the open assignments (SCD Type 2), returning open and newly closed rows."""
    snapshot_assignments = distinct_store_staff(snapshot).withColumn(
        "listed", lit(True)
    )
    return open_assignments.join(
        snapshot_assignments, ["person_id", "store_key"], "full"
    ).selectExpr(
        "person_id",
        "store_key",
        f"coalesce(valid_from, DATE '{export_date}') AS valid_from",
        f"IF(listed, NULL, DATE '{export_date}') AS valid_to",
        "listed IS TRUE AS is_current",
        "coalesce(exports, 0) + IF(listed, 1, 0) AS exports",
    )


def build_headcount_sketches(archive: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of person IDs for each store and export."""
    sketch = hll_sketch_agg("person_id", SKETCH_PRECISION).alias("sketch")
    return extract_assignments(archive).groupBy("export_date", "store_key").agg(sketch)


def roll_up_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct headcount per store and export, per store, per export and overall; ``*`` means all."""
    totals = sketches.cube("store_key", "export_date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return totals.selectExpr(
        "coalesce(store_key, '*') AS store_key",
        "coalesce(string(export_date), '*') AS export_day",
        "hll_sketch_estimate(sketch) AS people",
    )
