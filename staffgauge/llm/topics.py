"""Topic clustering for mixing a corpus that has no topic labels, using built-in Spark functions.

Each document is vectorized by signed feature hashing of its longer words. Terms get the highest weight when they are
frequent but absent from most documents. The component shared by all documents of a language is projected out, or the
clusters would just be the languages. Spherical k-means then clusters all of the vectors. No text is shuffled.
"""

import json
from collections.abc import Sequence
from math import hypot
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from staffgauge.llm.frames import checkpoint_phase
from staffgauge.operators.columns import with_parsed
from staffgauge.operators.joins import join_splittable

# Number of hash buckets for terms, which bounds the size of the broadcast weights table.
NUM_FEATURES = 1 << 18
# Minimum term length in bytes. Shorter words are mostly stop words.
TERM_BYTES = 5


class Topics(NamedTuple):
    """Clustering config: at most ``count`` topics, controlling for the ``apart_from`` column if one is set."""

    count: int = 8
    apart_from: str | None = "lang"
    dimensions: int = 64
    steps: int = 5

    def group(self) -> Column:
        return xxhash64(self.apart_from or lit(0))

    def key(self) -> Column:
        """Return the join key that identifies a document in the output of ``find_topics``."""
        return xxhash64("doc_id", "text", self.group())


def find_topics(docs: DataFrame, config: Topics = Topics()) -> DataFrame:
    """Assign a zero-based ``topic`` to each ``topic_key``, independent of row order and partitioning.

    Identical texts in one language share a topic. Ties go to the lowest topic, so texts that are null, empty or have
    no term occurring twice in the corpus get topic 0. Texts are never truncated, and empty input returns no rows.
    """
    if min(config.count, config.dimensions, config.steps) < 1:
        raise ValueError("Topics need a count, dimensions and steps of at least 1")
    vector_sum = expr(
        f"array({', '.join(f'sum(vector[{axis}])' for axis in range(config.dimensions))}) AS total"
    )
    raw_vectors = checkpoint_phase(_vectorize_documents(docs, config), "topic-sums")
    vectors = checkpoint_phase(
        _orthogonalize(
            join_splittable(
                raw_vectors, raw_vectors.groupBy("group").agg(vector_sum), "group"
            )
        ),
        "vectors",
    )
    topic = pmod(xxhash64("vector"), lit(config.count))
    for _ in range(config.steps):
        clusters = sorted(
            with_parsed(vectors, topic=topic).groupBy("topic").agg(vector_sum).collect()
        )
        topic = _nearest_centroid(
            [centroid for _, centroid in clusters if any(centroid)]
        )
    return checkpoint_phase(vectors.select("topic_key", topic.alias("topic")), "topics")


def _vectorize_documents(docs: DataFrame, config: Topics) -> DataFrame:
    """Compute each document's ``vector``. Weights are integers, so sums do not depend on the order of addition."""
    keyed = with_parsed(
        docs.select("text", struct(config.key(), config.group()).alias("keys")),
        keys=col("keys"),
    )
    # A sentinel term keeps a row for documents with no other terms. It has zero weight because every text has it.
    words = split(concat_ws(" ", "text", lit("_" * TERM_BYTES)), " ")
    terms = keyed.select("keys.*", explode(words)).toDF("topic_key", "group", "word")
    terms = terms.filter(f"octet_length(word) >= {TERM_BYTES}")
    hashed_terms = terms.withColumn("feature", expr(f"hash(word) & {NUM_FEATURES - 1}"))
    sign = f"IF(feature DIV {config.dimensions} % 2 = 0, 1, -1)"
    weight = f"bigint(100 * ln(count) * greatest(ln({docs.count()} / count), 0)) * {sign} AS weight"
    weights = (
        hashed_terms.groupBy("feature")
        .count()
        .selectExpr("feature", f"feature % {config.dimensions} AS axis", weight)
    )
    axis_sums = ", ".join(
        f"zeroifnull(sum(weight) FILTER (WHERE axis = {axis}))"
        for axis in range(config.dimensions)
    )
    weighted_terms = hashed_terms.join(
        broadcast(checkpoint_phase(weights, "word-weights")), "feature"
    )
    return weighted_terms.groupBy("topic_key", "group").agg(
        expr(f"array({axis_sums}) AS vector")
    )


def _orthogonalize(df: DataFrame) -> DataFrame:
    """Return the component of each ``vector`` orthogonal to its group's ``total``, scaled to an L2 norm of 10,000."""
    residuals = with_parsed(
        df,
        common=col("total").cast("array<double>"),
        along=zeroifnull(
            try_divide(_dot("vector", "common"), _dot("common", "common"))
        ),
        rest=expr(
            "zip_with(vector, common, (own, shared) -> rint(own - along * shared))"
        ),
        scale=zeroifnull(try_divide(lit(10_000), sqrt(_dot("rest", "rest")))),
    )
    return residuals.selectExpr(
        "topic_key", "transform(rest, x -> int(rint(x * scale))) AS vector"
    )


def _nearest_centroid(centroids: Sequence[Sequence[int]]) -> Column:
    unit_centroids = [
        [value / hypot(*centroid) for value in centroid] for centroid in centroids
    ]
    centroid_array = from_json(lit(json.dumps(unit_centroids)), "array<array<double>>")
    scores = transform(
        centroid_array,
        lambda centroid, i: struct(-_dot("vector", centroid), i.alias("number")),
    )
    return zeroifnull(array_min(scores)["number"])


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
