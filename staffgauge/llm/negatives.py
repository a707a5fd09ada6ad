"""Exact hard-negative mining, pruned with score bounds along a spanning tree of the anchors.

An anchor's positives are its top-scoring matches with the same label, and each defines a score window for negatives.
By Cauchy-Schwarz, a candidate's scores against two anchors differ by at most their distance times its norm. Anchors
are therefore arranged in minimum spanning trees, where each child inherits its parent's scores with that error bound.
Only candidates whose bounds overlap the child's windows are rescored; the rest are propagated with wider bounds.

Each pair of an anchor block and a candidate block (a tile) is processed in one task, which returns only its top rows.
Pruning efficiency depends on how tightly the anchors cluster. Pruning never changes the result.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from staffgauge.llm.frames import checkpoint_phase
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.ranking import running_totals, top_n_per_group
from staffgauge.session import register_pickle_by_value, get_shuffle_partitions

POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
TRIPLE_COLUMNS = (*POSITIVE_COLUMNS, "negative_id", "negative_score")
# Parent index of a tree's top-level anchors. It represents the zero vector, against which every score is 0.
ORIGIN = -1
# Widen the bounds by this factor to allow for floating-point error in distances and norms.
ROUNDING_SAFETY_FACTOR = 1 + 1e-9


class MiningConfig(NamedTuple):
    """Mining settings. A negative must score between ``low_percent`` and ``high_percent`` of its positive's score.

    Embedding components are multiplied by ``scale`` and rounded down. The block sizes only affect performance.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    anchor_block: int = 2048
    candidate_block: int = 4096


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triples from rows with an integer ``vec_id``, a ``label`` and an ``embedding``.

    Candidates are ranked by descending score, the exact integer inner product with the anchor, then by ascending ID.
    For each anchor and each of its top ``positives`` other rows with the same label, returns the top ``negatives``
    rows with a different label in the inclusive score window. The output columns are ``anchor_id``, ``positive_id``,
    ``rank`` (one-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by ID, keeping the maximum by label string and vector. Shorter vectors, including empty ones, are zero-padded.
    Vectors whose scores could exceed 2^62 raise an error. Other columns are ignored, and empty input returns no rows.
    """
    if (
        min(
            config.positives,
            config.negatives,
            config.anchor_block,
            config.candidate_block,
        )
        < 1
    ):
        raise ValueError(
            "The numbers of positives and negatives and the block sizes must be at least 1"
        )
    register_pickle_by_value()
    vectors = checkpoint_phase(
        _quantise_embeddings(df, is_anchor, config.scale), "vectors"
    )
    anchors = checkpoint_phase(
        vectors.filter("is_anchor").join(_compute_score_windows(vectors, config), "id"),
        "anchors",
    )
    forest = checkpoint_phase(
        _build_spanning_forest(anchors, config.anchor_block), "anchor-trees"
    )
    block_counts = {
        "anchor_blocks": lit(ceil(forest.count() / config.anchor_block)),
        "candidate_blocks": lit(ceil(vectors.count() / config.candidate_block)),
    }
    sides = forest.withColumns(block_counts), vectors.withColumns(block_counts)
    triples = _search_tiles(
        *sides,
        [],
        lambda tree, candidates: _find_negatives(tree, candidates, config.negatives),
        TRIPLE_COLUMNS,
    )
    top_triples = top_n_per_group(
        triples,
        [-col("negative_score"), "negative_id"],
        config.negatives,
        ["anchor_id", "positive_id"],
    )
    return top_triples.selectExpr(
        *POSITIVE_COLUMNS[:2],
        "rank_no AS rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def build_spanning_tree(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's parent in the minimum spanning tree over the anchors and ORIGIN, using Prim's algorithm."""
    gram = anchors.astype(float) @ anchors.T.astype(float)
    sq_norms = gram.diagonal()
    parents = np.full(len(anchors), ORIGIN)
    min_sq_distances = sq_norms.copy()
    unvisited = np.ones(len(anchors), bool)
    for _ in anchors:
        nearest = min_sq_distances.argmin()
        unvisited[nearest], min_sq_distances[nearest] = False, np.inf
        sq_distances = sq_norms + sq_norms[nearest] - 2 * gram[nearest]
        is_closer = unvisited & (sq_distances < min_sq_distances)
        parents[is_closer], min_sq_distances[is_closer] = (
            nearest,
            sq_distances[is_closer],
        )
    return parents


def walk_tree(
    anchors: np.ndarray,
    parents: np.ndarray,
    windows: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor, the candidates whose bounds overlap its (low, high) window, and their exact scores.

    Each candidate tracks its last exact score and its ``slack``, the total edge length traversed since it was scored.
    """
    norms = np.linalg.norm(candidates, axis=1) * ROUNDING_SAFETY_FACTOR
    edge_lengths = np.linalg.norm(
        anchors - np.where(parents[:, None] == ORIGIN, 0, anchors[parents]), axis=1
    )
    initial_state = np.zeros(len(candidates), np.int64), np.zeros(len(candidates))
    stack = [(anchor, *initial_state) for anchor in np.flatnonzero(parents == ORIGIN)]
    while stack:
        anchor, scores, slack = stack.pop()
        scores, slack, (low, high) = (
            scores.copy(),
            slack + edge_lengths[anchor],
            windows[anchor],
        )
        overlapping = np.flatnonzero(
            np.maximum(low - scores, scores - high) <= slack * norms
        )
        to_rescore = overlapping[slack[overlapping] > 0]
        scores[to_rescore], slack[to_rescore] = (
            _inner_products(candidates.take(to_rescore, axis=0), anchors[anchor]),
            0,
        )
        yield anchor, overlapping, scores[overlapping]
        stack += [(child, scores, slack) for child in np.flatnonzero(parents == anchor)]


def _quantise_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one ``label``, integer ``vector`` and ``is_anchor`` per ``id``. Labels are prefixed so none is blank."""
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    row = struct(
        expr("concat('=', string(label)) AS label"),
        expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_rows = df.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    return (
        valid_rows.groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max(row).alias("row"))
        .select("id", "row.*")
    )


def _compute_score_windows(vectors: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the non-empty score ``windows`` of each anchor's positives. Only same-label blocks are compared."""
    block_counts = vectors.groupBy("label").agg(
        F.ceil(count_if("is_anchor") / config.anchor_block).alias("anchor_blocks"),
        F.ceil(count("*") / config.candidate_block).alias("candidate_blocks"),
    )
    candidates = lookup_join(
        vectors, checkpoint_phase(block_counts, "label-blocks"), "label"
    )
    anchors = candidates.filter("is_anchor").withColumn(
        "anchor_block", pmod(xxhash64("id"), "anchor_blocks")
    )
    positives = _search_tiles(
        anchors,
        candidates,
        ["label"],
        lambda a, b: _find_positives(a, b, config.positives),
        POSITIVE_COLUMNS,
    )
    top_positives = top_n_per_group(
        positives,
        [-col("positive_score"), "positive_id"],
        config.positives,
        ["anchor_id"],
    )
    one_percent = expr("cast(positive_score AS decimal(19)) * 0.01")
    bounds = {
        "low": F.ceil(one_percent * config.low_percent),
        "high": floor(one_percent * config.high_percent),
    }
    windows = top_positives.withColumns(
        {name: bound.cast("long") for name, bound in bounds.items()}
    ).filter("low <= high")
    window = struct("positive_id", "positive_score", "low", "high")
    return windows.groupBy(col("anchor_id").alias("id")).agg(
        collect_list(window).alias("windows")
    )


def _build_spanning_forest(anchors: DataFrame, block_size: int) -> DataFrame:
    """Assign each anchor an ``anchor_block`` by label and direction, and a ``parent`` in that block's spanning tree.

    ``parent`` is an index into the block's rows sorted by ID.
    """

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return block.append_column(
            "parent", pa.array(build_spanning_tree(*_to_matrices(block)))
        )

    numbered = running_totals(
        anchors, ["label", expr("transform(vector, x -> x < 0)"), "id"], number=lit(1)
    )
    blocks = numbered.selectExpr(
        "id",
        "label",
        "vector",
        "windows",
        f"(number - 1) DIV {block_size} AS anchor_block",
    )
    return blocks.groupBy("anchor_block").applyInArrow(
        build_block_tree, f"{blocks.schema.toDDL()}, parent long"
    )


def _search_tiles(
    anchors: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    search_fn: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Apply ``search_fn`` to each pair of anchor and candidate blocks within a group, with both sorted by ID."""

    def search_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = (
            list(search_fn(anchor_block.sort_by("id"), candidate_block.sort_by("id")))
            if len(anchor_block) and len(candidate_block)
            else []
        )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, len(output_columns)).T),
            list(output_columns),
        )

    def explode_block_ids(block_column: str) -> Column:
        return explode(
            sequence(lit(0).cast("long"), col(f"{block_column}s") - 1)
        ).alias(block_column)

    tile_keys = [*group_keys, "anchor_block", "candidate_block"]
    n_partitions = get_shuffle_partitions(anchors.sparkSession)
    candidate_block_id = pmod(xxhash64("id", lit(1)), "candidate_blocks").alias(
        "candidate_block"
    )
    sides = (
        anchors.select("*", explode_block_ids("candidate_block")),
        candidates.filter("anchor_blocks > 0").select(
            *(col(name).alias(name) for name in ("id", "label", "vector")),
            candidate_block_id,
            explode_block_ids("anchor_block"),
        ),
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent size-based coalescing by AQE.
    left, right = (
        side.repartition(n_partitions, *tile_keys).groupBy(*tile_keys) for side in sides
    )
    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in output_columns)
    )


def _find_positives(
    anchors: pa.Table, candidates: pa.Table, top_k: int
) -> Iterator[tuple]:
    ids, (anchor_vectors, candidate_vectors) = candidates[
        "id"
    ].to_numpy(), _to_scoring_matrices(anchors, candidates)
    for anchor_id, vector in zip(anchors["id"].to_pylist(), anchor_vectors):
        scores = _inner_products(candidate_vectors, vector)
        cutoff_rank = min(top_k + 1, len(ids))
        top_indices = np.flatnonzero(
            (scores >= np.partition(scores, -cutoff_rank)[-cutoff_rank])
            & (ids != anchor_id)
        )
        for index in top_indices[
            np.argsort(-scores[top_indices], kind="stable")[:top_k]
        ]:
            yield anchor_id, ids[index], scores[index]


def _find_negatives(
    tree: pa.Table, candidates: pa.Table, top_k: int
) -> Iterator[tuple]:
    ids = candidates["id"].to_numpy()
    anchor_ids = tree["id"].to_pylist()
    windows = tree["windows"].to_pylist()
    unique_labels = tree["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (tree, candidates)
    )
    score_ranges = np.array(
        [
            (
                min(w["low"] for w in anchor_windows),
                max(w["high"] for w in anchor_windows),
            )
            for anchor_windows in windows
        ]
    )
    anchor_vectors, candidate_vectors = _to_scoring_matrices(tree, candidates)
    for anchor, overlapping, scores in walk_tree(
        anchor_vectors, tree["parent"].to_numpy(), score_ranges, candidate_vectors
    ):
        eligible = np.flatnonzero(
            (scores >= score_ranges[anchor, 0])
            & (candidate_labels[overlapping] != anchor_labels[anchor])
        )
        ranked = eligible[np.argsort(-scores[eligible], kind="stable")]
        for window in windows[anchor]:
            for index in ranked[
                (scores[ranked] >= window["low"]) & (scores[ranked] <= window["high"])
            ][:top_k]:
                yield anchor_ids[anchor], window["positive_id"], window[
                    "positive_score"
                ], ids[overlapping[index]], scores[index]


def _inner_products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", vectors, anchor)


def _to_scoring_matrices(anchors: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    matrices = _to_matrices(anchors, candidates)
    if (
        np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
        >= 2.0**62
    ):
        raise OverflowError(
            "The scores of these vectors may not fit 64 bits; lower the scale"
        )
    return matrices


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    column_indices = np.arange(max(row_lengths.max() for row_lengths in lengths))
    matrices = [
        np.zeros((len(table), len(column_indices)), np.int64) for table in tables
    ]
    for matrix, table, row_lengths in zip(matrices, tables, lengths):
        matrix[column_indices < row_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices
