"""Tests for hard negative mining against brute-force scoring of every anchor-candidate pair."""

from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from staffgauge.llm.negatives import (
    ORIGIN,
    MiningConfig,
    mine_hard_negatives,
    build_spanning_tree,
    walk_tree,
)
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, label string, embedding array<double>"
SMALL_BLOCKS = MiningConfig(anchor_block=7, candidate_block=40)


def run_mining(spark, rows: list[tuple], config: MiningConfig = SMALL_BLOCKS):
    embeddings_df = with_colliding_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3),
        "id",
        "vector",
        "is_anchor",
        "anchor_id",
    )
    return mine_hard_negatives(embeddings_df, col("vec_id") % 5 == 0, config)


def brute_force(rows: list[tuple], config: MiningConfig = SMALL_BLOCKS) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and isfinite(x) for x in row[2])
    ]
    quantised = sorted(
        (vec_id, label, [floor(config.scale * x) for x in vector])
        for vec_id, label, vector in valid_rows
    )
    vectors = {vec_id: (label, vector) for vec_id, label, vector in quantised}
    expected = []
    for anchor_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        label, anchor_vector = vectors[anchor_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, candidate)), vec_id)
            for vec_id, (_, candidate) in vectors.items()
        )
        positives = [
            (vec_id, -score)
            for score, vec_id in ranked
            if vectors[vec_id][0] == label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id in ranked if vectors[vec_id][0] != label
        ]
        for positive_id, positive_score in positives[: config.positives]:
            in_window = [
                row
                for row in negatives
                if config.low_percent * positive_score
                <= 100 * row[1]
                <= config.high_percent * positive_score
            ]
            top_negatives = enumerate(in_window[: config.negatives], 1)
            expected += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in top_negatives
            ]
    return expected


def make_clustered_vectors(count: int, spread: float, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 16))[
        rng.integers(12, size=count)
    ] + spread * rng.normal(size=(count, 16))


@pytest.mark.parametrize(
    ("spread", "mining"),
    [
        (0.02, MiningConfig()),
        (0.3, SMALL_BLOCKS),
        (3, SMALL_BLOCKS),
        (1, MiningConfig(2, 6, -20, 130, 2, 1000, 25)),
    ],
)
def test_pruning_preserves_all_hard_negatives(spark, planned_as_large, spread, mining):
    rows = [
        (n, "hot" if n % 3 == 0 else str(n % 7), list(vector))
        for n, vector in enumerate(make_clustered_vectors(400, spread))
    ]
    expected = brute_force(rows, mining)
    assert len(expected) > 100
    assert_same_rows(run_mining(spark, rows, mining), expected)


def test_ties_break_by_smallest_id_and_score_windows_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        (2, "b", [96.0]),
        (3, "b", [49.0]),
        (4, "b", [50.0]),
    ]
    rows += [(n, "", [95.0]) for n in (12, 11)]
    expected = [(0, 1, 1, 11, 100, 95), (0, 1, 2, 12, 100, 95), (0, 1, 3, 4, 100, 50)]
    assert_same_rows(
        run_mining(spark, rows, MiningConfig(scale=1, candidate_block=2)), expected
    )


def test_handles_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(450, 1)
    rows = [(n, str(n % 4), list(vectors[n if n % 3 else 0])) for n in range(450)]
    assert_same_rows(run_mining(spark, rows), brute_force(rows))


def test_handles_edge_case_rows(spark):
    rows = [
        (n - 30, str(n % 3), list(vector[: 14 + n % 3]))
        for n, vector in enumerate(make_clustered_vectors(90, 1))
    ]
    rows += rows[:20] + [
        (5, "2", [9.0] * 16),
        (100, "alone", [1.0] * 4000),
        (105, "0", []),
        (110, "1", [0.0] * 16),
    ]
    rows += [(None, "0", [5.0] * 16), (115, None, [5.0] * 16), (120, "0", None)]
    rows += [
        (125 + n, "0", [5.0] * 15 + [invalid_value])
        for n, invalid_value in enumerate([None, nan, inf, -inf])
    ]
    expected = brute_force(rows)
    assert {5, 105, 110} <= {row[0] for row in expected}
    assert_same_rows(run_mining(spark, rows), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", [1.0])], [(0, "a", [1.0]), (1, "a", [-1.0]), (2, "b", [-0.7])]],
)
def test_returns_no_rows_without_anchor_or_valid_score_window(spark, rows):
    assert collect_rows(run_mining(spark, rows)) == []


def test_large_scores_are_exact_or_raise_on_possible_overflow(spark):
    rows = [
        (n, str(n % 2), [2.0**21 * (1 - n / 30), n / 256, 1 / 256]) for n in range(12)
    ]
    assert (
        sorted(collect_rows(run_mining(spark, rows))) == sorted(brute_force(rows)) != []
    )
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        run_mining(spark, rows, MiningConfig(scale=2**12))


def test_builds_minimum_spanning_tree():
    anchors = np.array([[10, 0], [11, 0], [11, 2], [0, -3], [10, 0]])
    assert list(build_spanning_tree(anchors)) == [ORIGIN, 0, 1, ORIGIN, 0]


def test_nearby_anchors_rescore_few_candidates():
    vectors = np.floor(256 * make_clustered_vectors(3000, 0.02)).astype(np.int64)
    anchors = vectors[:300]
    scores = vectors[:300] @ vectors.T
    windows = scores.max(axis=1, keepdims=True) * [50, 95] // 100
    n_scored = 0
    for anchor, candidates, exact_scores in walk_tree(
        anchors, build_spanning_tree(anchors), windows, vectors
    ):
        (low, high), n_scored = windows[anchor], n_scored + len(candidates)
        assert list(exact_scores) == list(scores[anchor, candidates])
        assert set(
            np.flatnonzero((scores[anchor] >= low) & (scores[anchor] <= high))
        ) <= set(candidates)
    assert n_scored < 0.25 * scores.size
