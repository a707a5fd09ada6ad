"""Tests for reading multi-file feeds and large CSV files."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from staffgauge.plans.feeds import Feeds
from staffgauge.sources.exports import FeedError, get_declared_schema
from tests.small_chain import SAMPLE_EXPORTS
from tests.support import make_arrow_table, assert_same_rows, collect_rows

WRITERS = {"parquet": pq.write_table, "csv": pyarrow.csv.write_csv}


@pytest.fixture(
    params=[(suffix, part) for suffix in WRITERS for part in (0, 1)], ids=str
)
def in_two_parts(request, spark, tmp_path):
    """Return a function that writes an export as two files, one with a column dropped and the column order reversed."""
    suffix, mismatched_part = request.param

    def write_parts(export: str, missing_column: str) -> str:
        folder = tmp_path / "a b%20" / f"{export}.{suffix}"
        folder.mkdir(parents=True)
        for part in (0, 1):
            table = make_arrow_table(
                get_declared_schema(export), SAMPLE_EXPORTS[export][part::2]
            )
            columns = (
                table.drop_columns(missing_column).column_names[::-1]
                if part == mismatched_part
                else table.column_names
            )
            WRITERS[suffix](table.select(columns), folder / f"part-{part}.{suffix}")
        return str(folder.parent)

    return write_parts


def test_required_column_must_be_in_every_file(spark, in_two_parts):
    with pytest.raises(
        FeedError, match="raw_roster lacks store_label.*Columns found: .*person_id"
    ):
        Feeds.read(spark, in_two_parts("raw_roster", "store_label"), ["roster"])


def test_optional_feed_is_empty_if_one_file_lacks_required_column(
    spark, in_two_parts, caplog
):
    assert (
        collect_rows(
            Feeds.read(spark, in_two_parts("raw_leaves", "end_date"), ["leaves"]).leaves
        )
        == []
    )
    assert (
        "Feed raw_leaves lacks end_date; table leaves is treated as empty. Columns found:"
        in caplog.text
    )


def test_optional_column_may_be_missing_from_some_files(spark, in_two_parts):
    leaves_df = Feeds.read(
        spark, in_two_parts("raw_leaves", "remarks"), ["leaves"]
    ).raw["leaves"]
    expected = [(row[0], row[4], None) for row in SAMPLE_EXPORTS["raw_leaves"]]
    assert_same_rows(leaves_df.select("src_row", "end_date", "remarks"), expected)


def test_large_csv_file_is_cleaned_across_multiple_partitions(spark, tmp_path):
    rows = [
        (n, f"{n}-1", "Licencia", "1/2/2026", None, "two\nlines " * 100)
        for n in range(36_000)
    ]
    pyarrow.csv.write_csv(
        make_arrow_table(get_declared_schema("raw_leaves"), rows),
        tmp_path / "raw_leaves.csv",
    )
    assert (tmp_path / "raw_leaves.csv").stat().st_size > 2**25
    leaves_df = Feeds.read(spark, str(tmp_path), ["leaves"]).leaves
    rows_per_partition = dict(
        collect_rows(leaves_df.groupBy(spark_partition_id()).count())
    )
    assert sum(rows_per_partition.values()) == len(rows)
    assert len(rows_per_partition) >= min(4, spark.sparkContext.defaultParallelism)
