"""List the files in input folders and select the latest export of each feed.

A file table has ``file_id``, ``folder``, ``file_name`` and ``modified_at``, and either the content in
``file_bytes`` or its ``size`` and its location in ``uri``.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staffgauge import storage
from staffgauge.functions.text import matches_glob
from staffgauge.scratch import land
from staffgauge.session import register_pickle_by_value
from staffgauge.sources.exports import FeedError
from staffgauge.sources.layouts import FEED_PATTERNS

_LISTING = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
    | {"size": pa.int64(), "uri": pa.string()}
)
LISTING_SCHEMA = "folder string, file_name string, modified_at timestamp, size bigint, uri string, file_id bigint"
# Broadcasting this many file IDs takes about 100 MB.
MAX_BROADCAST_FILES = 4_000_000


def list_files(spark: SparkSession, root: str, deep: bool = False) -> DataFrame:
    """Materialize ``scan_folders`` so downstream steps see a consistent listing even if files arrive during the run."""
    return land(scan_folders(spark, root, deep), "listing")


def scan_folders(spark: SparkSession, root: str, deep: bool = False) -> DataFrame:
    """List the files in each immediate subfolder of ``root``; files in ``root`` itself get the folder ``.``.

    With ``deep``, subfolders are listed recursively and ``file_name`` is a path relative to its folder.

    Listing runs on the executors without opening any files. Spark's binaryFile source is unsuitable because it
    skips empty files, so an older export would be selected when the latest one is empty.
    """
    register_pickle_by_value()
    if not storage.exists(spark, root):
        raise FeedError(f"There is no input folder {root}")
    root = storage.qualify_path(spark, root).rstrip("/")
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_folder_names, root=root), "folder string")
        .repartition(spark.sparkContext.defaultParallelism, "folder")
        .mapInArrow(
            partial(_list_folder_files, root=root, deep=deep),
            from_arrow_schema(_LISTING),
        )
        .withColumn("file_id", xxhash64("uri", "modified_at", "size"))
    )


def match_feed(file_name: str = "file_name") -> Column:
    """Return the feed whose pattern matches the file name, or null if none matches."""
    name_col = col(file_name)
    return coalesce(
        *(
            when(matches_glob(name_col, pattern), feed)
            for feed, pattern in FEED_PATTERNS.items()
        )
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the ``candidates`` count and ``newest`` file per folder and feed, breaking ties by ascending file name.

    Unmatched files are grouped under a null feed, and a file that ``replaces`` another does not add to the count.
    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    candidate_count = expr(
        "count_if(replaces IS NOT TRUE)" if "replaces" in files.columns else "count(*)"
    )
    latest_file_expr = "min(struct(-unix_micros(modified_at) AS age, file_name, file_id, modified_at)) AS newest"
    return files.groupBy("folder", match_feed().alias("feed")).agg(
        candidate_count.alias("candidates"), expr(latest_file_expr)
    )


def get_latest_snapshot(files: DataFrame) -> DataFrame:
    """Return the latest export of every feed in every folder, with nulls for missing feeds."""
    feed_entries_expr = (
        "collect_list(IF(feed IS NULL, NULL, struct(feed, struct(candidates, newest))))"
    )
    folders = (
        get_latest_files(files)
        .groupBy("folder")
        .agg(expr(f"map_from_entries({feed_entries_expr}) AS found"))
    )
    return folders.withColumn("feed", explode(lit(list(FEED_PATTERNS)))).selectExpr(
        "folder",
        "feed",
        "coalesce(found[feed].candidates, 0) AS candidates",
        *(
            f"found[feed].newest.{name} AS {name}"
            for name in ("file_id", "file_name", "modified_at")
        ),
    )


def get_latest_two_files(files: DataFrame) -> DataFrame:
    """Return the latest (``is_new``) and previous file for each folder and feed with at least two files."""
    matched_files = files.withColumn("feed", match_feed()).where("feed IS NOT NULL")
    feed_window = Window.partitionBy("folder", "feed")
    rank = row_number().over(
        feed_window.orderBy(desc("modified_at"), "file_name", "file_id")
    )
    latest_two = (
        matched_files.withColumn("rank", rank)
        .where("rank <= 2")
        .withColumn("files", count("*").over(feed_window))
    )
    return latest_two.where("files = 2").selectExpr(
        "folder", "feed", "file_id", "file_name", "rank = 1 AS is_new"
    )


def filter_selected_files(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Keep the files whose ``file_id`` is in ``selected_files``, which should already be materialized.

    The IDs are broadcast when they fit, to avoid shuffling file contents.
    """
    file_ids = selected_files.select("file_id")
    return files.join(
        broadcast(file_ids) if file_ids.count() <= MAX_BROADCAST_FILES else file_ids,
        "file_id",
        "left_semi",
    )


def _list_folder_names(
    _: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = storage.task_file_system(root)
    folders = [
        info.base_name
        for info in filesystem.get_file_info(FileSelector(path))
        if info.type == FileType.Directory
    ]
    yield pa.record_batch({"folder": [".", *folders]})


def _list_folder_files(
    batches: Iterator[pa.RecordBatch], root: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            uri = root if folder == "." else f"{root}/{quote(folder, safe='=')}"
            filesystem, path = storage.task_file_system(uri)
            entries = filesystem.get_file_info(
                FileSelector(
                    path, allow_not_found=True, recursive=deep and folder != "."
                )
            )
            file_entries = (
                (info.path.removeprefix(f"{path}/"), info)
                for info in entries
                if info.is_file
            )
            rows = [
                (folder, name, info.mtime, info.size, f"{uri}/{quote(name)}")
                for name, info in file_entries
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_LISTING.names, row)) for row in rows], _LISTING
            )
