"""Decode workbooks in parallel into a single grid.

A *grid* is a DataFrame with one row per non-empty sheet row: the file key columns, followed by ``sheet``,
``sheet_index``, ``src_row`` and ``cells``.
"""

import marshal
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from staffgauge import storage
from staffgauge.session import register_pickle_by_value
from staffgauge.sources.balance import balance_by_size
from staffgauge.sources.xlsx import SheetRow, read_xlsx

FILE_COLUMNS = ("file_id", "folder", "file_name")
DECODED_SCHEMA = (
    "file_id bigint, folder string, file_name string, kind string, "
    "sheet string, sheet_index int, src_row bigint, cells array<string>, reason string"
)
_DECODED_TYPES = (
    pa.int64(),
    *[pa.string()] * 4,
    pa.int32(),
    pa.int64(),
    pa.list_(pa.string()),
    pa.string(),
)
ROWS_PER_BATCH = 10_000


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Balance files across tasks by size, then run ``decode_workbooks``. Every file is read once."""
    return decode_workbooks(balance_by_size(files))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a batch or streaming DataFrame of files without shuffling their contents.

    Each file produces one record of ``kind`` "file", with a ``reason`` if it is unreadable. A readable file also
    produces its grid as records of kind "row". A corrupt file never fails the job or produces partial output.
    """
    register_pickle_by_value()
    content_column = "file_bytes" if "file_bytes" in files.columns else "uri"
    return files.select(*FILE_COLUMNS, content_column).mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def extract_grid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("kind = 'row'").drop("kind", "reason")


def extract_file_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its failure ``reason``, which is null if the file is readable."""
    return decoded_df.filter("kind = 'file'").select(*FILE_COLUMNS, "reason")


def explode_cells(
    grid: DataFrame, file_keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode the grid into one row per non-empty cell."""
    cells = grid.select("*", posexplode("cells").alias("cell_index", "value")).filter(
        "value != ''"
    )
    return cells.select(
        *file_keys, "sheet_index", "src_row", "cell_index", "sheet", "value"
    )


def try_read_workbook(content: bytes) -> tuple[Iterable[SheetRow], str | None]:
    """Return all workbook rows, or no rows and a failure reason. A corrupt file can raise almost any exception.

    Rows are buffered in compressed batches until the whole file is parsed, so memory use stays close to the file size.
    """
    if not content:
        return (), "the file is empty"
    try:
        compressed_batches = [
            zlib.compress(marshal.dumps(rows), 1)
            for rows in batched(read_xlsx(content), ROWS_PER_BATCH)
        ]
    except MemoryError:
        raise
    except Exception as error:
        return (), f"{type(error).__name__}: {error}"
    return (
        row
        for batch in compressed_batches
        for row in marshal.loads(zlib.decompress(batch))
    ), None


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in DECODED_SCHEMA.split(", ")]
    for records in batched(_iter_records(batches), ROWS_PER_BATCH):
        yield pa.record_batch(
            [
                pa.array(values, data_type)
                for values, data_type in zip(zip(*records), _DECODED_TYPES)
            ],
            column_names,
        )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            *file_metadata, content = (value.as_py() for value in values)
            # Other storage errors do not indicate a bad file, so let them fail the task for Spark to retry.
            try:
                rows, reason = try_read_workbook(
                    _read_file_bytes(content) if isinstance(content, str) else content
                )
            except FileNotFoundError:
                rows, reason = (), "the file was removed after it was listed"
            yield *file_metadata, "file", None, None, None, None, reason
            yield from ((*file_metadata, "row", *row, None) for row in rows)


def _read_file_bytes(uri: str) -> bytes:
    filesystem, path = storage.task_file_system(uri)
    with filesystem.open_input_file(path) as source:
        return source.read()
