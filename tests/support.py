"""Test helpers for building small tables and comparing results regardless of row order."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffgauge.sources.exports import SCHEMAS, get_declared_schema


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema, padding short rows with trailing nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def export(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, get_declared_schema(name), rows)


def write_exports(folder: Path, exports: Mapping[str, Iterable[tuple]]) -> str:
    """Write every export as Parquet, using an empty table for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(get_declared_schema(name), exports.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
    return list(zip(*table.to_pydict().values()))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_normalize_row(row) for row in zip(*df.toArrow().to_pydict().values())]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_normalize_row, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def _normalize_row(row: Iterable) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _sort_key(row: tuple) -> str:
    return repr(
        [
            round(float(value), 9) + 0.0 if isinstance(value, int | float) else value
            for value in row
        ]
    )
