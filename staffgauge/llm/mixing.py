"""Sample a corpus to match target proportions of several attributes, using iterative proportional fitting.

Token counts are aggregated per cell: a combination of source, language, topic or any other attribute with a target.
The cells' sampling rates are raked to each margin in turn until all targets are met (Deming and Stephan, 1940), and
each document is sampled at its cell's rate. This module uses only built-in Spark functions.
"""

import logging
from collections.abc import Mapping, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from staffgauge.llm.frames import WORD_PATTERN, nest_row, checkpoint_phase, unnest_row
from staffgauge.llm.topics import Topics, find_topics
from staffgauge.operators.joins import join_splittable, lookup_join

log = logging.getLogger(__name__)

# Raking has stalled if an iteration leaves at least this fraction of the error: targets conflict or tokens are too few.
STALL_THRESHOLD = 0.99


class UnmetTargetsError(ValueError):
    """Raised when the targets of a strict mixture cannot be met."""


class Margin(NamedTuple):
    """Target token proportions for the values of an attribute, or for ``Topics`` inferred from the texts.

    ``weights`` sets the proportions explicitly, and omitted values get zero weight. Otherwise each value is weighted
    by its token count raised to ``smoothing``: 1 preserves the corpus distribution, 0 makes it uniform.
    """

    attribute: Column | str | Topics
    weights: Mapping[str | None, float] | None = None
    smoothing: float = 1.0


class Mixture(NamedTuple):
    """Target ``margins`` for a sample of ``volume`` times the corpus's token count.

    Each document is sampled at most ``max_epochs`` times. A margin is met if the relative error between each value's
    expected and target token counts is within ``tolerance``.
    """

    margins: Sequence[Margin]
    volume: float = 0.5
    max_epochs: int = 1
    tolerance: float = 1e-3
    strict: bool = False


def token_count() -> Column:
    """Count the words in ``text``, plus one end-of-text token."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long") + 1


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample documents at the rates from ``calibrate_sampling_rates``.

    Adds ``rate`` and ``epoch``, the zero-based index of each copy of a row. A mixture with ``Topics`` also adds
    ``topic``. Sampling uses a hash of ID, text and ``seed``, so it is deterministic across retries and duplicate rows
    get the same result. Null is a regular attribute value. A null or empty text counts as one token, and long texts
    are counted in full.
    Input columns are preserved unless overwritten by an added column. Empty input returns no rows.
    """
    sampled = _sample_documents(docs, mixture, seed)
    return unnest_row(
        sampled,
        **{
            name: col(name)
            for name in ("rate", "epoch", "topic")
            if name in sampled.columns
        },
    )


def select_sampled_rows(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the rows that ``sample_mixture`` selects, with only their original columns."""
    return unnest_row(_sample_documents(docs, mixture, seed))


def calibrate_sampling_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each cell's values (``margin_0``, ``margin_1``, ...), ``tokens`` and sampling ``rate``.

    Weights of values absent from the corpus are redistributed among the rest. Raking runs until it converges or
    stalls. If the corpus cannot meet all targets, underrepresented cells are sampled ``max_epochs`` times and later
    margins are fitted more closely than earlier ones. The largest relative error is then logged, or raised as
    ``UnmetTargetsError`` if ``strict`` is set.
    """
    cells = _rake_sampling_rates(_with_tokens_and_margin_keys(docs, mixture), mixture)
    return cells.select(
        *(_decode_join_key(name).alias(name) for name in _margin_column_names(mixture)),
        "tokens",
        "rate",
    )


def build_margin_report(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Report the corpus ``tokens``, ``target`` and expected sampled tokens (``reached``) per ``margin`` and ``value``."""
    margins = _aggregate_margins(
        _rake_sampling_rates(
            _with_tokens_and_margin_keys(docs, mixture), mixture._replace(strict=False)
        ),
        mixture,
    )
    return margins.withColumn("value", _decode_join_key("value"))


def _sample_documents(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    keyed_docs = _with_tokens_and_margin_keys(docs, mixture)
    cell_key = to_json(array(*_margin_column_names(mixture))).alias("cell")
    rates = checkpoint_phase(
        _rake_sampling_rates(keyed_docs, mixture).select(cell_key, "rate"), "mixture"
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "row.text"), 11) / 2.0**53
    )
    sampled = lookup_join(
        keyed_docs.select("*", cell_key, uniform_draw.alias("draw")), rates, "cell"
    ).filter("draw < rate")
    return sampled.withColumn(
        "epoch", expr("explode(sequence(0, int(ceil(rate - draw)) - 1))")
    )


def _margin_column_names(mixture: Mixture) -> list[str]:
    return [f"margin_{index}" for index in range(len(mixture.margins))]


def _encode_join_key(value: Column) -> Column:
    """Encode a value as a non-null, non-blank join key."""
    return coalesce(concat(lit("="), value.cast("string")), lit("null"))


def _decode_join_key(key: str) -> Column:
    return expr(f"IF({key} = 'null', NULL, substr({key}, 2))")


def _with_tokens_and_margin_keys(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Nest each document under ``row``, and add its ``tokens`` count and one join key per margin."""
    attributes = {
        name: margin.attribute
        for name, margin in zip(_margin_column_names(mixture), mixture.margins)
    }
    topic_attributes = {
        name: attributes.pop(name)
        for name in list(attributes)
        if isinstance(attributes[name], Topics)
    }
    if (
        not mixture.margins
        or len(topic_attributes) > 1
        or mixture.volume < 0
        or mixture.max_epochs < 1
    ):
        raise ValueError(
            "A mixture needs a margin, topics once at most, a volume of 0 or more, and at least one epoch"
        )
    keys = {
        name: _encode_join_key(col(value) if isinstance(value, str) else value)
        for name, value in attributes.items()
    }
    if not topic_attributes:
        return nest_row(docs, tokens=token_count(), **keys)
    ((name, topics),) = topic_attributes.items()
    keyed_docs = nest_row(docs, tokens=token_count(), topic_key=topics.key(), **keys)
    return join_splittable(
        keyed_docs, find_topics(docs, topics), "topic_key"
    ).withColumn(name, _encode_join_key(col("topic")))


def _rake_sampling_rates(keyed_docs: DataFrame, mixture: Mixture) -> DataFrame:
    margin_columns = _margin_column_names(mixture)
    cells = checkpoint_phase(
        keyed_docs.groupBy(*margin_columns).agg(F.sum("tokens").alias("tokens")),
        "mixture-cells",
    )
    cells = checkpoint_phase(
        _with_targets(cells, mixture).withColumn("factor", lit(mixture.volume)),
        "mixture-targets",
    )
    rate = least("factor", lit(float(mixture.max_epochs)))
    total_error = inf
    while True:
        for name in margin_columns:
            expected_tokens = cells.groupBy(name).agg(
                F.sum(rate * col("tokens")).alias("reached")
            )
            factor = expr(f"zeroifnull(factor * try_divide({name}_target, reached))")
            cells = (
                lookup_join(cells, expected_tokens, name)
                .withColumn("factor", factor)
                .drop("reached")
            )
        cells = checkpoint_phase(cells.withColumn("rate", rate), "mixture-rates")
        previous_error = total_error
        total_error, worst = _compute_target_errors(_aggregate_margins(cells, mixture))
        if worst is None or worst.share <= mixture.tolerance:
            return cells
        if not total_error < STALL_THRESHOLD * previous_error:
            message = (
                f"The mixture misses its targets by up to {worst.share:.1%}: value {worst.value!r} of margin "
                f"{worst.margin} gets {worst.reached:,.0f} tokens instead of {worst.target:,.0f}"
            )
            if mixture.strict:
                raise UnmetTargetsError(message)
            log.warning(message)
            return cells


def _aggregate_margins(cells: DataFrame, mixture: Mixture) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {name}, {name}_target"
        for index, name in enumerate(_margin_column_names(mixture))
    )
    unpivoted = cells.selectExpr(
        f"stack({len(mixture.margins)}, {stack_args}) AS (margin, value, target)",
        "tokens",
        "rate",
    )
    agg_exprs = (
        "sum(tokens) AS tokens",
        "max(target) AS target",
        "sum(rate * tokens) AS reached",
    )
    return unpivoted.groupBy("margin", "value").agg(*map(expr, agg_exprs))


def _compute_target_errors(margins: DataFrame) -> tuple:
    """Return the total absolute error in tokens, and the margin value with the largest relative error."""
    absolute_error = expr("abs(reached - target)")
    relative_error = zeroifnull(try_divide(absolute_error, "target")).alias("share")
    worst = F.max(
        struct(
            relative_error,
            "margin",
            _decode_join_key("value").alias("value"),
            "reached",
            "target",
        )
    )
    return margins.agg(F.sum(absolute_error), worst).first()


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``<margin>_target``: the target token total across all cells that share this cell's margin value."""
    result = cells
    for name, margin in zip(_margin_column_names(mixture), mixture.margins):
        if margin.weights is None:
            weight = F.pow("tokens", margin.smoothing)
        else:
            weight_cases = (
                when(_decode_join_key(name).eqNullSafe(key), float(share))
                for key, share in margin.weights.items()
            )
            weight = coalesce(*weight_cases, lit(0.0))
        value_totals = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
        scale = value_totals.agg(
            zeroifnull(try_divide(mixture.volume * F.sum("tokens"), F.sum(weight)))
        ).first()[0]
        result = lookup_join(
            result,
            value_totals.select(name, (weight * scale).alias(f"{name}_target")),
            name,
        )
    return result
