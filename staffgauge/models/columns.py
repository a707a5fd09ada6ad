"""Infer field-to-column mappings from cell values when headers are renamed or misleading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    inline,
    posexplode,
    transform,
    try_divide,
)

from staffgauge.functions.dates import parse_date
from staffgauge.operators.joins import lookup_join
from staffgauge.scratch import land
from staffgauge.sources.conform import build_layout_table, locate_tables, resolve_fields
from staffgauge.sources.layouts import Layout

TABLE_KEY = ["file_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "cell_index"]
# Another column must score this many times higher to override the column matched by header.
HEADER_ADVANTAGE = 2


def infer_columns(
    grid: DataFrame, layouts: Sequence[Layout], min_confidence: float = 0.25
) -> DataFrame:
    """Propose a source column for each field of each table in a grid, based on cell values.

    Columns whose header exactly matches an expected name serve as labeled examples. Each cell yields a few
    features (``clue``), and a column's ``confidence`` for a field is how often its features belong to that field
    in the archive's other columns. ``verdict`` compares the proposal with the header-based mapping:
    ``confirmed``, ``contradicted``, ``recovered`` if no header matched, or ``undecided`` if there is no proposal.
    """
    tables = land(
        locate_tables(grid, layouts).filter("header_row IS NOT NULL"), "tables"
    )
    header_matches = resolve_fields(tables)
    # Partial matches are not used as labels: exports with the same misleading header would reinforce each other.
    is_trusted = """exists(fields, field -> field.name = field_name AND (
        field.position IS NOT NULL OR arrays_overlap(field.headers, array(header_text, concat('=', header_text)))
    ))"""
    trusted_matches = header_matches.join(
        build_layout_table(grid.sparkSession, layouts), "table_name"
    ).filter(is_trusted)
    labels = trusted_matches.groupBy(*COLUMN_KEY).agg(
        F.min("field_name").alias("label")
    )
    profiles = land(
        _profile_columns(grid, tables)
        .join(labels, COLUMN_KEY, "left")
        .fillna({"label": ""}),
        "profiles",
    )

    # The collected list per feature is bounded by the table's field count, which is small.
    feature_stats = (
        profiles.groupBy("table_name", "clue", "label")
        .agg(F.sum("share").alias("mass"))
        .groupBy("table_name", "clue")
        .agg(
            expr("sum(mass) AS total"),
            expr("collect_list(struct(label AS field_name, mass)) AS fields"),
        )
    )
    # Leave-one-out: exclude the column's own share so that a misleading header cannot confirm itself.
    votes = (
        lookup_join(profiles, feature_stats, "clue", ["table_name"], "inner")
        .filter("total > share")
        .select("*", inline("fields"))
        .groupBy(*COLUMN_KEY, "field_name")
        .agg(
            expr(
                "sum(share * (mass - IF(label = field_name, share, 0)) / (total - share)) AS vote"
            )
        )
    )
    confidence = F.round(
        try_divide("vote", F.sum("vote").over(Window.partitionBy(*COLUMN_KEY))), 4
    )
    candidates = votes.withColumn("confidence", confidence).filter(
        f"confidence >= {min_confidence}"
    )

    fields = header_matches.selectExpr(
        *TABLE_KEY, "field_name", "cell_index AS header_index"
    )
    score = f"struct(confidence * IF(cell_index = header_index, {HEADER_ADVANTAGE}, 1), -cell_index)"
    best_matches = (
        fields.join(candidates, [*TABLE_KEY, "field_name"], "left")
        .groupBy(*fields.columns)
        .agg(expr(f"max_by(struct(cell_index, confidence), {score}) AS best"))
    )
    return best_matches.join(
        tables.select(*TABLE_KEY, "headers"), TABLE_KEY
    ).selectExpr(
        *fields.columns,
        "best.cell_index AS proposed_index",
        "get(headers, best.cell_index) AS proposed_header",
        "best.confidence AS confidence",
        """CASE WHEN best.cell_index IS NULL THEN 'undecided'
                WHEN header_index IS NULL THEN 'recovered'
                WHEN header_index = best.cell_index THEN 'confirmed'
                ELSE 'contradicted' END AS verdict""",
    )


def _profile_columns(grid: DataFrame, tables: DataFrame) -> DataFrame:
    """Compute each feature's (``clue``) ``share`` of its column, in parts per million so that sums are exact.

    A date's feature is whether it is the earliest or latest in its row, which separates start from end dates.
    Any other cell yields its words and its format pattern, such as ``99.999.999-9``.
    """
    data_rows = grid.join(
        tables.select(*TABLE_KEY, "sheet", "header_row"), ["file_name", "sheet"]
    ).filter("src_row > header_row")
    dates = transform(
        "cells",
        lambda cell: coalesce(
            *(parse_date(cell, day_first=day_first) for day_first in (True, False))
        ),
    )
    cells = data_rows.withColumn("days", dates).select(
        *TABLE_KEY, "days", posexplode("cells").alias("cell_index", "value")
    )
    features_sql = r"""IF(
        days[cell_index] IS NOT NULL,
        array(concat('date ', days[cell_index] = array_min(days), ' ', days[cell_index] = array_max(days))),
        array_append(
            regexp_extract_all(upper(value), r'\p{L}{2,}', 0),
            regexp_replace(regexp_replace(value, r'\p{L}[\p{L}\p{M} ]*', 'a'), r'\d', '9')
        )
    )"""
    features = cells.filter("value != ''").selectExpr(
        *COLUMN_KEY, f"explode({features_sql}) AS clue"
    )
    counts = land(features.groupBy(*COLUMN_KEY, "clue").count(), "clues")
    totals = counts.groupBy(*COLUMN_KEY).agg(F.sum("count").alias("clues"))
    shares = lookup_join(counts, totals, "file_name", COLUMN_KEY[1:])
    return shares.selectExpr(*COLUMN_KEY, "clue", "ceil(1e6 * count / clues) AS share")
