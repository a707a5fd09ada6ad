"""Column projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import DecimalType


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns with expensive expressions, evaluating each at most once per row.

    Spark inlines a projected expression into every filter and join condition that uses it. Generators are not
    inlined, so each value is wrapped in a one-element ``explode``. Filters are still pushed down as far as the
    column they test: pass the most selective column first, so that filtered rows skip the other expressions.
    """
    for name, expr in columns.items():
        rows = rows.withColumn(name, explode(array(expr)))
    return rows


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a helper column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def cast_decimals_to_double(rows: DataFrame, *names: str) -> DataFrame:
    """Select ``names`` (all columns by default), casting decimals to doubles for presentation."""
    types = {field.name: field.dataType for field in rows.schema}
    return rows.selectExpr(
        *(
            (
                f"double({quoted(name)}) AS {quoted(name)}"
                if isinstance(types[name], DecimalType)
                else quoted(name)
            )
            for name in names or types
        )
    )
