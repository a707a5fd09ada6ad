"""Tests for the Merkle manifest against a reference that builds each tree level by level. All rows are synthetic."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, expr

from staffgauge.llm.manifest import (
    MerkleTree,
    verify_manifest,
    build_manifest,
    compute_root_from_proof,
    find_unlisted_rows,
)
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, make_df, collect_rows

MANIFEST_INPUT_SCHEMA = (
    "doc_id long, source string, lang string, n_chars long, text string"
)


def table(spark, rows: list[tuple]):
    return with_colliding_columns(
        make_df(spark, MANIFEST_INPUT_SCHEMA, rows).repartition(3),
        "leaf",
        "digest",
        "group",
        "index",
        "id",
        "proof",
    )


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_root_and_proofs(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = merkle_root_and_proofs(
        [digest(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [
            {"before": "".join(siblings[:i]), "after": "".join(siblings[i + 1 :])},
            *parent_proof,
        ]
        for siblings, parent_proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]


def brute_force(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        merkle_root_and_proofs([*map(leaf_of, group_rows)], fanout)
        for group_rows in groups
    ]
    root, subroot_proofs = merkle_root_and_proofs(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for group_rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group_rows, proofs)
    ]


def make_source_rows(*sizes: int) -> list[tuple]:
    sources = [f"s{number}" for number, size in enumerate(sizes) for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, source, "en", n, f"text {n}")
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "tree",
    [MerkleTree(), MerkleTree(band_levels=2), MerkleTree(fanout=2, band_levels=3)],
)
def test_trees_at_and_near_band_boundaries_match_brute_force(
    spark, planned_as_large, tree
):
    rows = make_source_rows(1, 2, 3, 4, 8, 9, 10, 19, 27, 28, 81, 82, 250)
    manifest_df = build_manifest(table(spark, rows), tree)
    assert_same_rows(manifest_df, brute_force(rows, tree.fanout))
    assert manifest_df.filter(
        compute_root_from_proof("leaf") == col("root")
    ).count() == len(rows)


@pytest.mark.parametrize("sizes", [[1], [5], [1] * 5])
def test_single_leaf_or_subroot_is_promoted_without_rehashing(spark, sizes):
    rows = make_source_rows(*sizes)
    assert_same_rows(build_manifest(table(spark, rows)), brute_force(rows))


def test_handles_edge_case_rows(spark):
    sources = [None, "", "-", "=", "Z", "a", "é", "￿", "🙂"]
    rows = [
        (n, source, None, None, text)
        for n, source in enumerate(sources)
        for text in (None, "", "-", "é\n")
    ]
    rows += [
        (None, "a", "en", -1, "no ID"),
        (2**63 - 1, "a", "", 0, "long " * 2_000_000),
    ] + rows[:3] * 4
    docs_df = table(spark, rows)
    manifest_df = build_manifest(docs_df, MerkleTree(band_levels=1))
    assert_same_rows(manifest_df, brute_force(rows))
    assert collect_rows(
        verify_manifest(manifest_df, docs_df).groupBy("verified").count()
    ) == [(True, len(rows))]


def test_detects_modified_missing_and_new_rows_and_forged_proofs(spark):
    rows = [(n or None, f"s{n % 2}", "en", 1, "a\n") for n in range(6)] + [
        (5, "s1", "en", 1, "b")
    ]
    modified_rows = [
        (None, "s0", "en", 1, "a"),
        (1, "s0", "en", 1, "a\n"),
        *rows[3:6],
        rows[3],
        (9, "s1", "en", 1, "a\n"),
    ]
    manifest_df = build_manifest(table(spark, rows))
    forged_df = manifest_df.withColumn(
        "proof", expr("IF(doc_id = 4, reverse(proof), proof)")
    )
    result_df = verify_manifest(forged_df, table(spark, modified_rows)).selectExpr(
        "doc_id", "folded_root IS NULL", "verified"
    )
    expected_mismatches = [(doc_id, False, False) for doc_id in (None, 1, 4, 5)]
    assert_same_rows(
        result_df,
        [*expected_mismatches, (2, True, False), (3, False, True), (5, False, True)],
    )
    unlisted_df = find_unlisted_rows(manifest_df, table(spark, modified_rows))
    assert_same_rows(
        unlisted_df,
        [(row[0], leaf_of(row)) for row in modified_rows if row not in rows],
    )
    assert verify_manifest(manifest_df, table(spark, [])).filter("verified").isEmpty()


def test_empty_table_produces_empty_manifest(spark):
    assert (
        collect_rows(
            verify_manifest(build_manifest(table(spark, [])), table(spark, []))
        )
        == []
    )


def test_skewed_source_is_distributed_across_tasks(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'hot' AS source")
    manifest_df = build_manifest(docs_df, MerkleTree(fields=["source"], band_levels=4))
    rows_per_file = [
        count
        for _, count in collect_rows(manifest_df.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 20_000 / 4
