"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from staffgauge.operators.joins import fan_out, collect_salts, lookup_join
from staffgauge.operators.ranking import running_totals
from staffgauge.operators.reduce import aggregate_by_key
from staffgauge.plans.feeds import Feeds
from staffgauge.queries import report, report_sql, sheets
from staffgauge.scratch import land, new_scratch_path
from staffgauge.sources.exports import read_export
from staffgauge.sources.files import get_latest_snapshot, filter_selected_files
from staffgauge.sources.workbooks import decode_workbooks
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def nothing_is_small(configure):
    """Configure Spark to plan queries on small tables as if the tables were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[
        0 if mode == "simple" else -1
    ]


def create_skewed_df(spark) -> DataFrame:
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id AS src_row",
        "IF(id % 3 = 0, 'hot', string(id)) AS key",
        "md5(string(id)) AS value",
    )


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, nothing_is_small, capsys
):
    skewed_df = create_skewed_df(spark)
    totals = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("value"), F.sum("count").alias("n"))
    )
    assert max(row.n for row in totals.collect()) == 20_000**2
    assert "SortMergeJoin(skew=true)" in get_query_plan(totals, capsys)


def test_salted_join_distributes_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = create_skewed_df(spark)
    keys_df = spark.range(1).selectExpr("explode(array('hot', '1', 'absent')) AS key")
    joined_df = fan_out(
        lookup_join(
            keys_df,
            aggregate_by_key(["key"], [collect_salts("lanes", skewed_df)]),
            "key",
        ),
        skewed_df,
        ["key"],
        "lanes",
        "value",
    )
    rows_per_partition = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 20_002
    assert max(rows_per_partition) < 20_000 / 5


def test_running_totals_across_range_partitions(spark, nothing_is_small):
    totals = running_totals(spark.range(500), [desc("id")], rank=lit(1), sum=col("id"))
    expected = [(n, 500 - n, sum(range(n, 500)), sum(range(500))) for n in range(500)]
    assert_same_rows(totals.select("id", "rank", "sum", "sum_total"), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (report.person_detail, report_sql.PERSON_DETAIL_SQL),
        (report.store_summary, report_sql.STORE_SUMMARY_SQL),
    ],
    ids=["detail", "summary"],
)
def test_report_plan_has_no_python_udfs_windows_or_unbounded_broadcasts(
    spark, odd_dir, nothing_is_small, capsys, query, sql
):
    result = query(spark, odd_dir)
    plan = get_query_plan(result, capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)
    assert (
        plan.count("BroadcastExchange") == 1
    ), "only the name of the budget sheet is broadcast"
    assert_matches_sql(result, sql, odd_dir)


def test_summary_scans_leaves_once_and_prunes_unused_columns(spark, odd_dir, capsys):
    plan = get_query_plan(report.store_summary(spark, odd_dir), capsys, "formatted")
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert sum("start_date" in schema for schema in schemas) == 1
    assert not [
        schema for schema in schemas if re.search("remarks|full_name|hired_at", schema)
    ]
    assert len(re.findall(r"regexp_replace\((start|end)_date", plan)) == 2


def get_shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput.*", plan)


def test_detail_shuffles_free_text_once_and_scans_hr_once(
    spark, odd_dir, nothing_is_small, capsys
):
    plan = get_query_plan(report.person_detail(spark, odd_dir), capsys, "formatted")
    assert sum("remarks" in columns for columns in get_shuffle_inputs(plan)) == 1
    assert plan.count("raw_hr.parquet") == 1


def test_date_filter_is_pushed_down_past_store_key_derivation(spark, odd_dir, capsys):
    archive = Feeds.read(spark, odd_dir, ["roster_archive"]).roster_archive
    plan = get_query_plan(
        archive.filter("export_date = DATE '2026-01-31'"), capsys, "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(export_date,2026-01-31\)", plan)


def test_file_contents_are_never_shuffled(spark, odd_dir, nothing_is_small, capsys):
    files = read_export(spark, odd_dir, "workbooks")
    plan = get_query_plan(
        decode_workbooks(filter_selected_files(files, get_latest_snapshot(files))),
        capsys,
        "formatted",
    )
    assert get_shuffle_inputs(plan) and not any(
        "file_bytes" in columns for columns in get_shuffle_inputs(plan)
    )


def test_lookup_join_handles_helper_column_name_collision(spark):
    df = spark.range(1).selectExpr("'a' AS key", "'mine' AS _match")
    assert collect_rows(
        lookup_join(df, spark.range(1).selectExpr("'a' AS key", "7 AS value"), "key")
    ) == [("a", "mine", 7)]


def test_file_selection_prunes_columns_and_header_detection_pushes_down_filter(
    spark, odd_dir, capsys
):
    assert "file_bytes" not in get_query_plan(
        get_latest_snapshot(read_export(spark, odd_dir, "workbooks")),
        capsys,
        "formatted",
    )
    assert "LessThanOrEqual(src_row,199)" in get_query_plan(
        sheets.locate_headers(spark, odd_dir), capsys, "formatted"
    )


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "a").startswith(f"{checkpoint_dir}/")
    assert all(
        checkpoint_dir in path for path in land(spark.range(3), "b").inputFiles()
    )
