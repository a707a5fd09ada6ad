"""Joins that stay parallel when the join key is skewed.

None of them forces a broadcast. Spark broadcasts a side that is below its broadcast threshold, and
shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    collect_set,
    count,
    explode_outer,
    expr,
    when,
)

from staffgauge.operators.columns import unique_column_name
from staffgauge.operators.reduce import AggregateSpec

NUM_SALT_BUCKETS = 1024


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    extra_keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table on the string column ``key`` and ``extra_keys``. A blank ``key`` never matches.

    ``table`` should have few rows per key. Adaptive query execution (AQE) splits a skewed key only if each side
    has its own shuffle and no later step relies on the join's partitioning, which an adjacent aggregate on the
    same key breaks. Joining on a derived column keeps both conditions true wherever the join is used.
    """
    return _join_on_derived_key(
        rows, table, key, expr(f"nullif({key}, '')"), extra_keys, how
    )


def join_splittable(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on an integer ``key`` with the same skew handling as ``lookup_join``."""
    return _join_on_derived_key(rows, table, key, bitwise_not(key), (), how)


def collect_salts(name: str, matches: DataFrame, min_rows: int = 0) -> AggregateSpec:
    """Build an aggregate that collects each key's distinct salts in ``matches``, for use by ``fan_out``.

    A key has at most NUM_SALT_BUCKETS salts. A key with fewer than ``min_rows`` rows gets null.
    """

    def combine(salt_col: str) -> Column:
        return (
            when(count(salt_col) >= min_rows, collect_set(salt_col))
            if min_rows
            else collect_set(salt_col)
        )

    return AggregateSpec(name, matches, _salt(), combine)


def fan_out(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str], lanes: str, value: str
) -> DataFrame:
    """Run a salted one-to-many left join, adding the ``value`` of each match.

    AQE cannot split the right side of a left join, so that side is salted.
    Each left row is replicated only for the salts listed in its ``lanes`` column: a key with one match needs
    one copy, and a key with millions is spread over NUM_SALT_BUCKETS buckets.
    """
    salted = matches.select(*keys, _salt().alias(lanes), value)
    return (
        rows.withColumn(lanes, explode_outer(lanes))
        .join(salted, [*keys, lanes], "left")
        .drop(lanes)
    )


def _join_on_derived_key(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    key_expr: Column,
    extra_keys: Sequence[str],
    how: str,
) -> DataFrame:
    join_key = unique_column_name("_match", rows, table)
    lookup_df = table.withColumn(join_key, key_expr).drop(key)
    return (
        rows.withColumn(join_key, key_expr)
        .join(lookup_df, [*extra_keys, join_key], how)
        .drop(join_key)
    )


def _salt() -> Column:
    return expr(f"int(pmod(xxhash64(src_row), {NUM_SALT_BUCKETS}))")
