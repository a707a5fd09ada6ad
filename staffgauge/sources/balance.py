"""Balance file decoding work across tasks.

Decoding a workbook is about 100 times as expensive as reading it. Spark sizes input splits by read cost and does not
know the size of the file a ``uri`` points to, so default partitioning would skew most of the work onto a few tasks.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from staffgauge.operators.ranking import running_totals

# Cost of opening a file, expressed as the number of bytes that could be decoded in the same time.
FILE_OPEN_COST_BYTES = 2048
# About a minute of decoding.
TARGET_TASK_BYTES = 32 << 20
# A file counts as small if at least this many files of its size fit in one task.
SMALL_FILES = 32


def balance_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition files so that partitions have similar decoding cost. File contents are read at most once.

    A file listing is bin-packed by ``size``. A DataFrame with file contents keeps its partitioning unless it is
    concentrated in so few splits that over half of the cores would be idle. In that case it is at most one split
    per core in size, and is shuffled once. Streams with file contents are always shuffled, as their micro-batches
    usually have few splits. Streaming listings are already bin-packed by their source.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if "file_bytes" not in files_df.columns:
        return (
            files_df if files_df.isStreaming else _bin_pack_files(files_df, num_cores)
        )
    if files_df.isStreaming:
        return files_df.repartition(num_cores, "file_id")
    partition_counts_df = files_df.groupBy(spark_partition_id()).count()
    is_skewed = partition_counts_df.agg(
        (F.max("count") - 1) * num_cores > 2 * F.sum("count")
    ).first()[0]
    return _distribute_round_robin(files_df, num_cores) if is_skewed else files_df


def get_bytes_per_task(total_bytes: int, num_cores: int) -> int:
    """Return the target bytes per task: an even split across cores, capped at ``TARGET_TASK_BYTES``."""
    return max(1, min(TARGET_TASK_BYTES, ceil(total_bytes / num_cores)))


def _bin_pack_files(listing_df: DataFrame, num_cores: int) -> DataFrame:
    """Bin-pack files, largest first, into partitions of the target size. A file above that size gets its own task.

    Small files are ordered by hash instead of size. Longer files compress better and so cost more per byte to
    decode, which means task durations are only even if every task gets the same mix of sizes.
    """
    cost = col("size") + FILE_OPEN_COST_BYTES
    total_cost = listing_df.agg(zeroifnull(F.sum(cost))).first()[0]
    task_bytes = get_bytes_per_task(total_cost, num_cores)
    sort_keys = [
        greatest("size", lit(task_bytes // SMALL_FILES)).desc(),
        xxhash64("file_id"),
        "file_id",
    ]
    totals_df = running_totals(listing_df, sort_keys, _queued=cost)
    packed_df = totals_df.repartitionById(
        total_cost // task_bytes + 1, ((col("_queued") - cost) / task_bytes).cast("int")
    )
    return packed_df.drop("_queued", "_queued_total")


def _distribute_round_robin(files_df: DataFrame, num_tasks: int) -> DataFrame:
    """Assign each partition's files to tasks round-robin, largest first, reversing direction after each pass."""
    slot = (monotonically_increasing_id() % 2**33 + spark_partition_id()) % (
        2 * num_tasks
    )
    ranked_df = files_df.sortWithinPartitions(
        length("file_bytes").desc(), "file_id"
    ).withColumn("_turn", slot)
    return ranked_df.repartitionById(
        num_tasks, expr(f"int(least(_turn, {2 * num_tasks - 1} - _turn))")
    ).drop("_turn")
