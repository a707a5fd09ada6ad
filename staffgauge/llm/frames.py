"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from staffgauge.operators.columns import unique_column_name, quoted
from staffgauge.operators.ranking import running_totals
from staffgauge.scratch import land
from staffgauge.session import register_pickle_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Operators never modify a session that already sets these config keys, regardless of their values.
CORPUS_SETTINGS = {_ARROW_BATCH_BYTES: str(4 << 20), _SHUFFLE_CLEANUP: "true"}
# IDs are partitioned for sorting into ranges of 2**_RANGE_BITS values.
_RANGE_BITS = 10
# Maximum number of range starts to broadcast (about 100 MB).
_BROADCAST_RANGES = 2_000_000


def prepare_python_tasks(spark: SparkSession) -> None:
    """Register task code for pickling by value and set the Arrow batch size to 4 MiB unless already configured."""
    register_pickle_by_value()
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, CORPUS_SETTINGS[_ARROW_BATCH_BYTES])


def task_text(text: Column | str = "text") -> Column:
    """Sanitise text for Python tasks by converting null to an empty string and replacing invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(text, lit("")))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def checkpoint_phase(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory and clean up its shuffle files.

    A multi-phase job then only needs disk space for its largest phase, and losing an executor recomputes at most
    one phase.
    """
    with releasing_shuffles(df.sparkSession):
        return land(df, label)


def doc_id_key() -> Column:
    """Return ``doc_id`` as a non-null join key. Null IDs are mapped to the top of the ID range by text hash."""
    return coalesce(
        col("doc_id").cast("long"), MAX_ID - shiftrightunsigned(xxhash64("text"), 8)
    )


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    row_struct = struct(*map(quoted, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in extra_cols.items())
    )


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def tie_breaker(docs: DataFrame) -> Column:
    """Hash all columns except ``text`` to deterministically order rows with the same ID and text."""
    return xxhash64(to_json(struct(*map(quoted, docs.drop("text").columns))))


def deduplicate_by_id(docs: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep one row per non-null ``doc_id``, preferring the greatest text, then the lowest ``tie_breaker``."""
    rank_col = unique_column_name("rank", docs)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "doc_id").orderBy(
            desc("text"), tie_breaker(docs)
        )
    )
    return (
        docs.filter("doc_id IS NOT NULL")
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the following text when ordered by ``doc_id_key`` and text.

    Null text is treated as empty, and the last document wraps around to the first. Documents are partitioned by ID
    range, and each range's first document is replicated to the previous range as a boundary row.
    """
    texts = docs.select(
        "doc_id", doc_id_key().alias("doc"), coalesce("text", lit("")).alias("text")
    )
    with_ranges = texts.withColumns(
        {"range": shiftright("doc", _RANGE_BITS), "lent": lit(False)}
    )
    range_starts = running_totals(
        with_ranges.groupBy("range").agg(F.min("doc").alias("doc")),
        ["range"],
        number=lit(1),
    )
    previous_ranges = range_starts.selectExpr(
        "range", "number % number_total + 1 AS number"
    )
    boundaries = checkpoint_phase(
        range_starts.select("doc", "number")
        .join(previous_ranges, "number")
        .drop("number"),
        "range-starts",
    )
    if boundaries.count() <= _BROADCAST_RANGES:
        boundaries = broadcast(boundaries)
    with_boundaries = with_ranges.unionByName(
        texts.join(boundaries, "doc").withColumn("lent", lit(True))
    )
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy("lent", "doc", "text")
    )
    return (
        with_boundaries.withColumn("next_text", next_text)
        .filter("NOT lent")
        .select("doc_id", "text", "next_text")
    )
