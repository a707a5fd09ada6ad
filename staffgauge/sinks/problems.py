"""Save and log validation results so operators can see which inputs a job could not use."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

log = logging.getLogger(__name__)


def log_problems(checks_df: DataFrame, subject_col: str, location: str) -> None:
    """Log one line per table and problem type, with a count and an example from ``subject_col``.

    ``checks_df`` must have ``table_name``, ``problem`` and ``status`` columns, and is stored in full at ``location``.
    If it also has ``missing_fields`` and ``headers``, the example lists the missing and actual columns.
    """
    example_expr = concat_ws(": ", subject_col, "problem")
    if "headers" in checks_df.columns:
        details_expr = expr(
            "concat('(lacks ', missing_fields, '; has ', string(headers), ')')"
        )
        example_expr = concat_ws(" ", example_expr, details_expr)
    grouped_problems = checks_df.filter("problem IS NOT NULL").groupBy(
        "table_name", "problem", "status"
    )
    for table_name, _, status, count, example in sorted(
        grouped_problems.agg(F.count("*"), F.min(example_expr)).collect()
    ):
        level, outcome = (
            (logging.WARNING, "treated as empty")
            if status == "empty"
            else (logging.ERROR, "failed")
        )
        message = "%s %s for %d input(s) such as %s. See %s"
        log.log(level, message, table_name, outcome, count, example, location)


def save_check_results(checks_df: DataFrame, subject_col: str, path: str) -> DataFrame:
    """Write validation results to a new directory, log any problems, and return the saved table."""
    checks_df.write.parquet(path)
    saved_df = checks_df.sparkSession.read.schema(checks_df.schema).parquet(path)
    log_problems(saved_df, subject_col, path)
    return saved_df
