"""Predefined queries over a directory of exports. Each is a function of ``(spark, data_dir)``.

Queries read only the tables they need and cast exact FTE decimals to doubles for output. Those that persist data
write to a new directory under ``spark.checkpoint.dir``; use ``staffgauge.jobs`` to choose the output path. The
``*_sql`` modules implement the same queries in DuckDB SQL as an independent check.
"""

from datetime import date

# Default evaluation date for queries called without one.
DEFAULT_AS_OF = date(2026, 2, 5)
