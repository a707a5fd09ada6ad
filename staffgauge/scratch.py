"""Materialize intermediate results on shared storage so they survive executor loss.

All files are written under ``spark.checkpoint.dir``, or under the warehouse directory if that is not set.
Returned DataFrames read these files lazily, so cleanup is left to that directory's retention policy.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffgauge.session import map_concurrently

# Optional hook that supplies the scratch directory for local-mode sessions without spark.checkpoint.dir.
local_default: Callable[[], str] | None = None


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _get_default_root(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _get_default_root(spark: SparkSession) -> str:
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    if is_local and local_default:
        return local_default()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not is_local and warehouse_dir.startswith("file:"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/staffgauge-scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path."""
    return f"{_get_shared_root(spark)}/staffgauge-{label}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Best for narrow tables that are read in full."""
    _get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def truncate_lineages(*dfs: DataFrame) -> list[DataFrame]:
    """Apply ``cut_lineage`` to several DataFrames concurrently."""
    _get_shared_root(dfs[0].sparkSession)
    return map_concurrently(dfs[0].sparkSession, cut_lineage, dfs)


def land(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, giving downstream reads pruning and size statistics."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
