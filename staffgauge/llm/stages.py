"""Checkpointing of stage outputs, so that an interrupted long-running job can resume from its completed stages."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from staffgauge import storage
from staffgauge.llm.frames import releasing_shuffles
from staffgauge.operators.reduce import union_tables

log = logging.getLogger(__name__)

# Not every output committer writes its own success marker.
SUCCESS_MARKER = "_FINISHED"


def input_signature(*tables: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files with rows in ``tables``. No data columns are read."""
    fields = ("file_path", "file_size", "file_modification_time")
    files = union_tables(
        table.select(table.metadataColumn("_metadata").alias("file"))
        for table in tables
    )
    digests = files.select(
        xxhash64(*(f"file.{name}" for name in fields)).alias("digest")
    ).distinct()
    digest = digests.agg(bit_xor("digest")).first()[0] or 0
    return f"{digest % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed Parquet output under ``stage_dir``, first running ``compute`` and saving it if there is none.

    Each attempt writes to its own subdirectory and adds the success marker last, so partial output is never read or
    overwritten.
    """
    attempts = (f"{stage_dir}/{name}" for name in storage.list_names(spark, stage_dir))
    if path := next(
        (
            attempt
            for attempt in attempts
            if storage.exists(spark, f"{attempt}/{SUCCESS_MARKER}")
        ),
        None,
    ):
        log.info("Using the finished stage in %s", path)
    else:
        path = f"{stage_dir}/{uuid.uuid4().hex}"
        result = compute()
        with releasing_shuffles(spark):
            result.write.parquet(path)
        storage.write_text(spark, f"{path}/{SUCCESS_MARKER}", "")
    return spark.read.parquet(path)
