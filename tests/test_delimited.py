"""Tests that reading CSV files in multiple splits matches a sequential read, using synthetic data."""

import csv
import gzip
import io
from random import Random

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import make_valid_utf8, spark_partition_id

from staffgauge.queries import report, report_sql
from staffgauge.sources.delimited import split_records
from staffgauge.sources.exports import REPORT_TABLES, TABLES, FeedError, read_export
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

HEADER = "src_row,person_id,override_fte"
# Fragments used to build cell values; some look like complete CSV records.
CELL_FRAGMENTS = [
    "a",
    "ñ🙂",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "#",
    '\n7,"x","y"\n',
    "\n8,x,y\n",
]


@pytest.fixture
def small_splits(configure):
    def set_split_sizes(split_bytes: int, chunk_lines: int = 10_000) -> None:
        sizes = {
            "files.maxPartitionBytes": split_bytes,
            "execution.arrow.maxRecordsPerBatch": chunk_lines,
        }
        configure({f"spark.sql.{name}": str(size) for name, size in sizes.items()})

    return set_split_sizes


def generate_random_csv(rng: Random, num_rows: int, line_end: str) -> str:
    def generate_cell() -> str:
        text = "".join(rng.choices(CELL_FRAGMENTS, k=rng.choice([0, 1, 3, 6, 60])))
        return (
            rng.choice(['5" pipe', "plain", ""])
            if rng.random() < 0.3
            else '"' + text.replace('"', '""') + '"'
        )

    records = [
        HEADER,
        *(f"{n},{generate_cell()},{generate_cell()}" for n in range(num_rows)),
    ]
    return "".join(line_end * rng.choice([1, 1, 1, 3]) + record for record in records)


def parse_csv_sequentially(text: str) -> list[tuple]:
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        (int(src_row), *(cell or None for cell in cells)) for src_row, *cells in rows
    ]


@pytest.mark.parametrize(
    ("line_end", "split_bytes", "chunk_lines"), [("\n", 300, 10_000), ("\r\n", 4000, 3)]
)
def test_handles_arbitrary_split_boundaries(
    spark, tmp_path, small_splits, line_end, split_bytes, chunk_lines
):
    small_splits(split_bytes, chunk_lines)
    text = generate_random_csv(Random(split_bytes), 200, line_end)
    (tmp_path / "raw_override_list.csv").write_bytes(text.encode())
    assert_same_rows(
        read_export(spark, str(tmp_path), "raw_override_list"),
        parse_csv_sequentially(text),
    )


def test_single_file_is_partitioned_and_rows_are_numbered_without_shuffle(
    spark, tmp_path, small_splits, capsys
):
    small_splits(50_000)
    records = [f'{n},"two\nlines",' for n in range(1, 40_000)]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *records, "", ""]))
    df = split_records(spark, str(tmp_path)).rows
    assert_same_rows(df.select("row", "record"), enumerate(records, 1))
    assert (
        max(
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        < len(records) / 8
    )
    df.explain("formatted")
    assert ") Exchange" not in capsys.readouterr().out


def test_reads_bom_prefixed_gzipped_and_empty_part_files(spark, tmp_path):
    (folder := tmp_path / "raw_override_list.csv").mkdir()
    (folder / "marked.csv").write_text(
        f'{HEADER},"a\n.b",,x,X\n1,a,b,c,d,e,f\n', "utf-8-sig"
    )
    (folder / "compressed.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n2,"\n",'.encode() + b"\xff")
    )
    (folder / "header.csv").write_text(HEADER)
    (folder / "empty.csv").touch()
    result_df = read_export(spark, str(tmp_path), "raw_override_list")
    assert result_df.columns == [*HEADER.split(","), "a\n.b", "_c4", "x5", "X6"]
    expected = [(1, *"abcdef"), (2, "\n", "�", None, None, None, None)]
    assert_same_rows(
        result_df.withColumn("override_fte", make_valid_utf8("override_fte")), expected
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (f'{HEADER}\n1,a,"cut\n2,b,c\n', "ends inside a quoted cell"),
        (f"{HEADER}\r1,a,b", "unreadable header"),
    ],
)
def test_malformed_file_raises_feed_error(spark, tmp_path, text, message):
    (tmp_path / "raw_override_list.csv").write_bytes(text.encode())
    with pytest.raises(FeedError, match=message):
        read_export(spark, str(tmp_path), "raw_override_list")


def test_record_with_too_few_fields_raises(spark, tmp_path):
    (tmp_path / "raw_override_list.csv").write_text(f"{HEADER}\n1,a\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_export(spark, str(tmp_path), "raw_override_list")


def test_report_is_identical_for_csv_and_parquet_input(
    spark, sample_dir, tmp_path, small_splits
):
    small_splits(100_000)
    for export in {TABLES[table].export for table in REPORT_TABLES}:
        pyarrow.csv.write_csv(
            pq.read_table(f"{sample_dir}/{export}.parquet"), tmp_path / f"{export}.csv"
        )
    assert_matches_sql(
        report.export_detail_csv(spark, str(tmp_path)),
        report_sql.EXPORT_DETAIL_CSV_SQL,
        sample_dir,
    )
