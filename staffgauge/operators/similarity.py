"""Fuzzy string matching by edit distance, without a cross join.

Candidates come from an equi-join on signatures that any two close strings must share, so no match is missed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, levenshtein, xxhash64

from staffgauge.operators.joins import join_splittable
from staffgauge.session import get_shuffle_partitions


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return every ``probe`` and ``target`` pair within ``max_edits``, with its Levenshtein ``distance``.

    Both inputs are read more than once and should be materialized.
    """
    scored = generate_candidate_pairs(probes, targets, max_edits).withColumn(
        "distance", levenshtein("probe", "target", max_edits)
    )
    return scored.filter("distance >= 0").distinct()


def generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return pairs that are equal after deleting up to ``max_edits`` characters from each, once per shared variant.

    Only near-identical strings share a variant, so a long common substring such as a chain name creates no large
    bucket. The first edit between two strings is where their prefixes diverge, and the last is where their suffixes
    do. These deletions are tried only at such branch points, of which a string has few regardless of its length.
    """
    texts = probes.selectExpr("probe AS text", "true AS asks").union(
        targets.selectExpr("target", "false")
    )
    signatures = _generate_deletion_variants(_with_branch_points(texts), max_edits)
    probe_signatures = signatures.filter("asks").selectExpr(
        "text AS probe", "signature"
    )
    target_signatures = signatures.filter("NOT asks").selectExpr(
        "text AS target", "signature"
    )
    # Size estimates ignore explode, so without the hint Spark would broadcast millions of signatures.
    return probe_signatures.join(target_signatures.hint("merge"), "signature").drop(
        "signature"
    )


def find_one_edit_edges(
    texts: DataFrame, node_col: str, text_col: str, block_col: str
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting the ``node_col`` IDs of strings one edit apart within a block.

    Signatures put a wildcard in place of, and between, each of a string's characters. All strings with the
    same signature are within one edit of each other, so linking each to the smallest ID connects them without
    enumerating their pairs. A signature has at most one distinct string per character of the alphabet.
    """
    edit_positions = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), node_col)
        .withColumn("_kept", expr(f"explode(sequence(0, length({text_col})))"))
        .withColumn("_skipped", expr("explode(array(0, 1))"))
    )
    pattern = f"concat_ws(':', {block_col}, _kept, overlay({text_col}, '', _kept + 1, _skipped))"
    signatures = edit_positions.selectExpr(
        f"{node_col} AS dst", f"unhex(md5({pattern})) AS signature"
    )
    edges = signatures.select(
        F.min("dst").over(Window.partitionBy("signature")).alias("src"), "dst"
    )
    return edges.filter("src != dst")


def _with_branch_points(texts: DataFrame) -> DataFrame:
    """Add ``heads`` and ``tails``: the prefix and suffix lengths at which a string diverges from other strings."""
    # Spark sizes partitions by input bytes, which would leave the explode running in only a few tasks.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    affixes = (
        texts.repartition(num_partitions, "text")
        .withColumn("id", expr("unhex(md5(text))"))
        .selectExpr(
            "asks",
            "id",
            "stack(2, true, text, false, reverse(text)) AS (forward, read)",
        )
        .withColumn("kept", expr("explode(sequence(0, length(read)))"))
        .withColumn("stem", expr("xxhash64(forward, left(read, kept))"))
    )
    # The empty prefix always counts as a branch point, and its row carries the full text.
    branch_points = affixes.withColumn(
        "next", expr("hash(substr(read, kept + 1, 1))")
    ).groupBy("stem")
    branch_points = branch_points.agg(
        expr("min(next) != max(next) OR min(kept) = 0 AS forks")
    ).filter("forks")
    pruned = affixes.withColumn(
        "text", expr("IF(forward AND kept = 0, read, NULL)")
    ).drop("read")
    return (
        join_splittable(pruned, branch_points, "stem", "left_semi")
        .repartition(num_partitions, "id")
        .groupBy("id", "asks")
        .agg(
            expr("max(text) AS text"),
            expr("collect_set(kept) FILTER (WHERE forward) AS heads"),
            expr("collect_set(kept) FILTER (WHERE NOT forward) AS tails"),
        )
    )


def _generate_deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hashed signature for each variant made by deleting up to ``max_edits`` characters, left to right."""
    variants = texts.selectExpr("*", "text AS variant", "1 AS last_cut")
    first_positions = "transform(heads, kept -> kept + 1)"
    middle_positions = "sequence(1, length(variant) + 1)"
    # When the strings differ by an inserted substring, the last deletion directly follows the previous one.
    last_positions = (
        "array_append(transform(tails, kept -> length(variant) - kept), last_cut)"
    )
    for positions in [
        first_positions,
        *[middle_positions] * (max_edits - 2),
        last_positions,
    ][:max_edits]:
        variants = (
            variants.withColumn(
                "cut", expr(f"explode(array_append({positions}, NULL))")
            )
            .filter("cut IS NULL OR cut BETWEEN last_cut AND length(variant)")
            .withColumn(
                "variant", expr("coalesce(overlay(variant, '', cut, 1), variant)")
            )
            .withColumn("last_cut", coalesce("cut", "last_cut"))
        )
    return variants.select(
        "id", "text", "asks", xxhash64("variant").alias("signature")
    ).distinct()
