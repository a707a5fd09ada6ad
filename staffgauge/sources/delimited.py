"""Split multiline CSV files into records in parallel.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts inside quotes. This
module reads the files once, as plain lines in any number of splits, and materializes them in chunks. Each chunk stores
its record end offsets for both initial quote states. A window over the summaries of the preceding chunks then resolves
the actual state. Only the record fragments at chunk boundaries are shuffled for reassembly.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staffgauge.scratch import land
from staffgauge.session import register_pickle_by_value

# A quote opens a quoted field only as its first character, and is escaped by doubling. Elsewhere it is a literal.
_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_CLOSING_QUOTE_PATTERN = f'{_QUOTED_TEXT_PATTERN}"(?:[^",][^,]*)?'
_OPENING_QUOTE_PATTERN = f'(?:(?:"{_CLOSING_QUOTE_PATTERN}|[^",][^,]*|),)*"'
# Patterns matching lines that end inside quotes, keyed by the quote state at the start of the line.
ENDS_IN_QUOTES_PATTERNS = {
    "outside": rf"\A{_OPENING_QUOTE_PATTERN}{_QUOTED_TEXT_PATTERN}\z",
    "inside": rf"\A(?:{_CLOSING_QUOTE_PATTERN},{_OPENING_QUOTE_PATTERN})?{_QUOTED_TEXT_PATTERN}\z",
}

_SCAN_RESULT_TYPE = pa.struct(
    {"ends": pa.list_(pa.int32()), "records": pa.int64(), "ends_inside": pa.int32()}
)
_CHUNK_SCHEMA = pa.schema(
    {"file": pa.string(), "split": pa.int64(), "chunk": pa.int64(), "text": pa.binary()}
    | dict.fromkeys(ENDS_IN_QUOTES_PATTERNS, _SCAN_RESULT_TYPE)
)


class CsvRecords(NamedTuple):
    """The ``header`` of each ``file``, the ``record`` of each data ``row``, and the truncated files (``cut_off``)."""

    headers: DataFrame
    rows: DataFrame
    cut_off: DataFrame


def split_records(spark: SparkSession, path: str) -> CsvRecords:
    """Split a file or folder into unparsed records, numbered from 0 in each file. Empty lines are skipped.

    Lines end in LF or CRLF. A file that ends inside quotes is reported in ``cut_off`` and produces no records.
    """
    register_pickle_by_value()
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    chunks = land(
        lines.mapInArrow(_build_chunks, from_arrow_schema(_CHUNK_SCHEMA)), "csv-chunks"
    )
    chunk_starts = land(_resolve_chunk_starts(chunks), "csv-places")
    resolved_chunks = chunks.join(
        chunk_starts.where("NOT cut_off"), ["file", "split", "chunk"]
    )
    resolved_chunks = resolved_chunks.withColumn(
        "ends", expr("IF(begins_inside, inside.ends, outside.ends)")
    )
    boundary_records = land(_merge_boundary_records(resolved_chunks), "csv-edges")
    interior_records_expr = """inline(transform(slice(ends, 2, size(ends)), (stop, at) -> struct(
        first_row + at + 1 AS row, string(substr(text, ends[at] + 1, stop - ends[at])) AS record)))"""
    return CsvRecords(
        _trim_records(boundary_records.where("row = 0")).selectExpr(
            "file", "record AS header"
        ),
        _trim_records(
            resolved_chunks.selectExpr("file", interior_records_expr).unionByName(
                boundary_records.where("row > 0")
            )
        ),
        chunk_starts.where("cut_off").select("file").distinct(),
    )


def _resolve_chunk_starts(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state (``begins_inside``) and the first record it overlaps (``first_row``).

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state is therefore
    the value set by the last reset, combined with the parity of the toggles since then.
    """
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split", "chunk")
    toggle_count = count_if(expr("outside.ends_inside > inside.ends_inside")).over(
        running_window
    )
    reset_state = expr(
        "IF(outside.ends_inside = inside.ends_inside, inside.ends_inside + flips, NULL)"
    )
    ends_in_quotes = (
        zeroifnull(last(reset_state, ignorenulls=True).over(running_window))
        + col("flips")
    ) % 2 == 1
    record_count = expr("IF(begins_inside, inside.records, outside.records)")
    return (
        chunks.select(
            "file",
            "split",
            "chunk",
            *(
                col(state).dropFields("ends").alias(state)
                for state in ENDS_IN_QUOTES_PATTERNS
            ),
        )
        .withColumn("flips", toggle_count)
        .withColumn("is_open", ends_in_quotes)
        .withColumn("begins_inside", lag("is_open", default=False).over(running_window))
        .withColumn(
            "first_row", F.sum(record_count).over(running_window) - record_count
        )
        .withColumn(
            "cut_off", max_by("is_open", struct("split", "chunk")).over(file_window)
        )
        .select("file", "split", "chunk", "begins_inside", "first_row", "cut_off")
    )


def _merge_boundary_records(resolved_chunks: DataFrame) -> DataFrame:
    """Reassemble records from the fragments before each chunk's first record end and after its last."""
    fragments = resolved_chunks.selectExpr(
        "file",
        "struct(split, chunk) AS place",
        """stack(2, first_row, substr(text, 1, coalesce(get(ends, 0), length(text))),
                 first_row + size(ends), substr(text, try_element_at(ends, -1) + 1)) AS (row, part)""",
    )
    record_expr = "concat_ws('', sort_array(collect_list(struct(place, string(part) AS part))).part) AS record"
    return fragments.groupBy("file", "row").agg(expr(record_expr))


def _trim_records(records: DataFrame) -> DataFrame:
    return records.withColumn("record", btrim("record", lit("\r\n"))).where(
        "record != ''"
    )


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_ids = count()
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("file", "split")
        )
        for start, end in pairwise([0, *np.union1d(*run_ends)]):
            chunk_key = {
                name: batch[name][start].as_py() for name in ("file", "split")
            } | {"chunk": next(chunk_ids)}
            yield pa.RecordBatch.from_pylist(
                [chunk_key | _scan_chunk(batch["line"][start:end])], _CHUNK_SCHEMA
            )


def _scan_chunk(lines: pa.Array) -> dict:
    """Return the joined ``text`` of the lines and their record end offsets for both initial quote states.

    Like a chunk, each line preserves, toggles or resets the quote state.
    """
    open_from_outside, open_from_inside, is_empty = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (*ENDS_IN_QUOTES_PATTERNS.values(), r"\A\r*\z")
    )
    toggle_counts = np.cumsum(open_from_outside > open_from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(open_from_outside == open_from_inside, np.arange(len(lines)), -1)
    )
    offsets = np.cumsum(pc.binary_length(lines).to_numpy() + 1)
    scan_result = {"text": b"\n".join([*lines.to_numpy(zero_copy_only=False), b""])}
    for begins_inside, state in enumerate(ENDS_IN_QUOTES_PATTERNS):
        ends_in_quotes = (
            np.where(
                last_reset_index < 0,
                begins_inside,
                (open_from_inside + toggle_counts)[last_reset_index],
            )
            + toggle_counts
        ) % 2
        record_ends = offsets[(ends_in_quotes == 0) & ~is_empty].astype(np.int32)
        scan_result[state] = {
            "ends": record_ends,
            "records": len(record_ends),
            "ends_inside": int(ends_in_quotes[-1]),
        }
    return scan_result
