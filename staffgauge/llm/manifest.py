"""Merkle manifest of a dataset with per-row inclusion proofs, using time-forward processing (Chiang et al., 1995).

The algorithm needs no random node lookups. A bottom-up pass visits nodes in label order and sends each digest to
its parent through a priority queue. A top-down pass then propagates proof suffixes from each node to its children.
The queue is external: Spark's sorted shuffle carries messages between bands of a few tree levels, and each task's
heap holds only the messages of the small subtree it is processing. A source of any size is therefore distributed
across all tasks, and four passes in each direction cover 10^13 rows.
"""

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffgauge.llm.frames import nest_row, checkpoint_phase, unnest_row
from staffgauge.operators.columns import quoted, with_parsed
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.ranking import running_totals
from staffgauge.operators.reduce import union_tables
from staffgauge.session import register_pickle_by_value, get_shuffle_partitions

# One step per level, from leaf to root: the concatenated digests of the node's left and right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
Proof = tuple[tuple[str, str], ...]
NodeLabel = tuple[int, int]
ROWS_PER_BATCH = 4096


class MerkleTree(NamedTuple):
    """Merkle tree settings. Leaves hash ``doc_id`` and ``fields``. ``band_levels`` only affects performance."""

    fields: Sequence[str] = ("source", "lang", "n_chars", "text")
    group_by: str = "source"
    fanout: int = 3
    band_levels: int = 7

    def leaf(self) -> Column:
        """Return a row's SHA-256 leaf hash, encoding each value as "<UTF-8 byte count>:<value>", or "-" if null."""
        values = [col(quoted(name)).cast("string") for name in ("doc_id", *self.fields)]
        encoded = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*encoded), 256)

    def height(self, width: int) -> int:
        """Return the number of tree levels above a level of ``width`` nodes."""
        return next(levels for levels in count() if self.fanout**levels >= width)


def build_manifest(docs: DataFrame, tree: MerkleTree = MerkleTree()) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf`` hash, group ``subroot``, dataset ``root`` and inclusion ``proof``.

    Leaves are sorted by ID within each group. Each run of ``fanout`` nodes, including a final partial run, is
    replaced by the SHA-256 of its concatenated hex digests until one node remains. The subroots, sorted bytewise by
    group, are combined into the root in the same way.

    Null group values form their own group. Null groups and null IDs sort first. Null and empty values hash
    differently. Every row gets a leaf, including duplicates, and ties on ID are broken by leaf hash. Texts are hashed
    in full and never shuffled. Other columns are ignored, and empty input returns no rows.
    """
    if tree.fanout < 2 or tree.band_levels < 1:
        raise ValueError(
            "A tree needs a fanout of at least 2, and a band at least one level"
        )
    register_pickle_by_value()
    group_key = coalesce(
        concat(lit("="), col(quoted(tree.group_by)).cast("string")), lit("-")
    )
    leaves = docs.select(
        group_key.alias("group"),
        col("doc_id").cast("long"),
        tree.leaf().alias("digest"),
    )
    leaves = checkpoint_phase(leaves, "leaves")
    groups = leaves.groupBy("group").agg(F.count("*").alias("width"))
    groups = checkpoint_phase(
        running_totals(groups, ["group"], rank=lit(1), end=col("width")), "leaf-groups"
    )
    n_groups, max_width = groups.agg(F.count("*"), zeroifnull(F.max("width"))).first()
    numbered = lookup_join(
        running_totals(leaves, leaves.columns, number=lit(1)), groups, "group"
    )
    nodes = numbered.selectExpr(
        "rank - 1 AS tree",
        "number - 1 - (end - width) AS index",
        "width",
        "digest",
        "doc_id",
    )

    *lower_bands, subroots = _build_bands(
        checkpoint_phase(nodes, "leaf-nodes"), max_width, tree
    )
    upper_leaves = subroots.selectExpr(
        "0L AS tree", "tree AS index", f"{n_groups}L AS width", "digest"
    )
    *upper_bands, root = _build_bands(upper_leaves, n_groups, tree)
    root_proof = root.selectExpr(
        "*",
        "digest AS subroot",
        "digest AS root",
        f"cast(array() AS {PROOF_SCHEMA}) AS proof",
    )
    subroot_proofs = _propagate_proofs(upper_bands, root_proof, tree)
    subroot_proofs = subroot_proofs.selectExpr(
        "index AS tree", "0L AS index", "digest AS subroot", "root", "proof"
    )
    entries = _propagate_proofs(lower_bands, subroot_proofs, tree).selectExpr(
        "doc_id", "digest AS leaf", "subroot", "root", "proof"
    )
    return checkpoint_phase(entries, "manifest")


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf hash and its proof. Returns null if either is null."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def verify_manifest(
    manifest: DataFrame, docs: DataFrame, tree: MerkleTree = MerkleTree()
) -> DataFrame:
    """Verify each manifest entry against ``docs``, adding ``folded_root`` and ``verified``.

    ``folded_root`` is the root recomputed from the current row, or null if the row is missing. An entry is
    ``verified`` if this equals its stored root. When rows share an ID (including null), an entry is matched to its
    original row, falling back to the row with the smallest leaf hash. Duplicate rows count once, and other columns
    of ``docs`` are ignored. If ``docs`` is empty, no entry is verified.
    """
    current_leaves = checkpoint_phase(
        docs.select(_id_key(), tree.leaf().alias("found")), "present-leaves"
    )
    manifest_leaves = manifest.select(_id_key(), "leaf").distinct()
    missing_leaves = manifest_leaves.join(
        current_leaves.select(col("found").alias("leaf")).distinct(),
        "leaf",
        "left_anti",
    )
    changes = lookup_join(
        missing_leaves,
        current_leaves.groupBy("id").agg(F.min("found").alias("found")),
        "id",
    )
    entries = lookup_join(nest_row(manifest, leaf=col("leaf")), changes, "leaf")
    recomputed = with_parsed(
        entries,
        folded=compute_root_from_proof(
            expr("IF(id IS NULL, leaf, found)"), "row.proof"
        ),
    )
    return unnest_row(
        recomputed,
        folded_root=col("folded"),
        verified=col("folded").eqNullSafe(col("row.root")),
    )


def find_unlisted_rows(
    manifest: DataFrame, docs: DataFrame, tree: MerkleTree = MerkleTree()
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of new or modified rows, whose leaf hashes are not in the manifest."""
    current_leaves = docs.select("doc_id", tree.leaf().alias("leaf"))
    return lookup_join(
        current_leaves, manifest.select("leaf").distinct(), "leaf", how="left_anti"
    )


def _id_key() -> Column:
    return expr("coalesce(string(doc_id), '-') AS id")


def _build_bands(nodes: DataFrame, max_width: int, tree: MerkleTree) -> list[DataFrame]:
    """Return the bottom-level nodes of each band, followed by the tree roots.

    Each node has its ``tree``, its ``index`` within its level, that level's ``width``, and its ``digest``.
    """

    def compute_subtree_root(children: list[dict], height: int) -> Iterator[dict]:
        root_digest, _ = _compute_subtree_digests(
            [child["digest"] for child in children], height, tree.fanout
        )
        first = children[0]
        yield first | {
            "index": first["subtree"],
            "width": -(-first["width"] // tree.fanout**height),
            "digest": root_digest,
        }

    bands = [nodes]
    for _ in range(0, max(tree.height(max_width), 1), tree.band_levels):
        roots = _apply_per_subtree(
            _with_subtree(bands[-1], tree),
            compute_subtree_root,
            "tree long, index long, width long, digest string",
            tree,
        )
        bands.append(checkpoint_phase(roots, "band"))
    return bands


def _propagate_proofs(
    bands: list[DataFrame], roots: DataFrame, tree: MerkleTree
) -> DataFrame:
    """Propagate proofs down from ``roots``, returning the lowest band with ``subroot``, ``root`` and ``proof``."""

    def attach_proofs(messages: list[dict], height: int) -> Iterator[dict]:
        parent, *children = messages
        _, child_digests = _compute_subtree_digests(
            [child["digest"] for child in children], height, tree.fanout
        )
        suffix = tuple((step["before"], step["after"]) for step in parent["proof"])
        for child, proof in zip(
            children,
            _generate_subtree_proofs(child_digests, suffix, height, tree.fanout),
            strict=True,
        ):
            yield child | {
                "subroot": parent["subroot"],
                "root": parent["root"],
                "proof": proof,
            }

    schema = f"tree long, index long, digest string, doc_id long, subroot string, root string, proof {PROOF_SCHEMA}"
    for nodes in reversed(bands):
        # The message from the subtree's root has a null index, so it sorts first within the subtree.
        suffixes = roots.selectExpr(
            "tree", "index AS subtree", "subroot", "root", "proof"
        )
        roots = _apply_per_subtree(
            union_tables([_with_subtree(nodes, tree), suffixes]),
            attach_proofs,
            schema,
            tree,
        )
    return roots


def _with_subtree(nodes: DataFrame, tree: MerkleTree) -> DataFrame:
    return nodes.withColumn(
        "subtree", expr(f"index DIV {tree.fanout**tree.band_levels}")
    )


def _apply_per_subtree(
    messages: DataFrame,
    subtree_fn: Callable[[list[dict], int], Iterator[dict]],
    schema: str,
    tree: MerkleTree,
) -> DataFrame:
    """Call ``subtree_fn`` once per subtree with its messages in label order and its height."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        queue = (message for batch in batches for message in batch.to_pylist())
        for _, (*subtree_messages,) in groupby(queue, itemgetter("tree", "subtree")):
            yield from subtree_fn(
                subtree_messages,
                min(tree.height(subtree_messages[-1]["width"]), tree.band_levels),
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(process_subtrees(batches), ROWS_PER_BATCH)
        )

    partitioned = messages.repartition(
        get_shuffle_partitions(messages.sparkSession), "tree", "subtree"
    )
    return partitioned.sortWithinPartitions("tree", "subtree", "index").mapInArrow(
        process_partition, schema
    )


def _compute_subtree_digests(
    digests: list[str], height: int, fanout: int
) -> tuple[str, dict[NodeLabel, list[str]]]:
    """Hash a subtree bottom-up in (level, index) order. Returns the root digest and each node's child digests."""
    queue = [
        ((1, index // fanout), index, digest) for index, digest in enumerate(digests)
    ]
    child_digests = {}
    while (label := queue[0][0]) <= (height, 0):
        (level, index), child_digests[label] = label, []
        while queue and queue[0][0] == label:
            child_digests[label].append(heappop(queue)[-1])
        heappush(
            queue,
            (
                (level + 1, index // fanout),
                index,
                sha256("".join(child_digests[label]).encode()).hexdigest(),
            ),
        )
    return queue[0][-1], child_digests


def _generate_subtree_proofs(
    child_digests: dict[NodeLabel, list[str]], suffix: Proof, height: int, fanout: int
) -> Iterator[Proof]:
    """Traverse a subtree top-down and yield the proof of each bottom-level node, from left to right."""
    queue = [(-height, 0, suffix)]
    while queue:
        neg_level, index, suffix = heappop(queue)
        if neg_level == 0:
            yield suffix
            continue
        children = child_digests[-neg_level, index]
        for position in range(len(children)):
            step = "".join(children[:position]), "".join(children[position + 1 :])
            heappush(queue, (neg_level + 1, index * fanout + position, (step, *suffix)))
