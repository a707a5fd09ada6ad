"""Spark session defaults and job submission helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import staffgauge

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report run has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("staffgauge").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply a Spark action to each item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        # Each call needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run several Spark actions concurrently."""
    return map_concurrently(spark, lambda action: action(), actions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(staffgauge)
