"""Exact n-gram Jaccard self-join, as a blocked sparse matrix product.

With A the document-by-shingle incidence matrix, A·Aᵀ holds every overlap. Nearly all of it is zero, too small, or
between rows that are already known to be in one class:

1. Column counts show how many of a row's shingles occur anywhere else. Too few, and the row cannot link.
2. Rows of one size with the same shared shingles overlap alike with all others, so one stands for them. That
   merges copies and filled-in templates. The rest are put into blocks of bounded weight, like rows together.
3. Each block of a family of like rows is multiplied with the family's first, and linked rows are contracted to
   components. So a large group of near copies joins up in linear work.
4. Rows of two components can link only if they share one of their rarest shingles and their sizes leave room for it.
   A row is sent to the tile (its block, another block) only if that holds for some row of the other block.

Each tile is multiplied in one task, and returns one spanning edge per row, never its pairs. Shingles are compared by
64-bit hashes. Nothing else is approximate.
"""

from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, posexplode, xxhash64

from staffgauge.llm.arrays import RaggedArray, mix64, split_words, hash_words
from staffgauge.llm.frames import checkpoint_phase, deduplicate_by_id
from staffgauge.llm.stripes import (
    RESPONSE_SCHEMA,
    FANOUT,
    STRIPE_BYTES,
    Stripes,
    pack_responses,
    get_text_array,
    unpack,
)
from staffgauge.operators.components import connected_components
from staffgauge.operators.joins import join_splittable

# A row weighs its shingles plus ROW_WEIGHT, so a block's weight bounds both its entries and its rows.
ROW_WEIGHT = 1024
PANEL_COLUMNS = 2048


class JaccardJoin(NamedTuple):
    """Documents link at ``percent`` similarity of their shingles. The three sizes shape the work, not the result.

    ``count_links`` finds every link instead of enough of them, in time that grows with the square of a class.
    """

    shingle_words: int = 5
    percent: int = 75
    count_links: bool = False
    stripe_bytes: int = STRIPE_BYTES
    fan: int = FANOUT
    block_weight: int = 256 * ROW_WEIGHT


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest ID reachable by links) and, if asked, ``n_links``.

    A text's set is its distinct runs of ``shingle_words`` words, A-Z lower-cased; a shorter text is one shingle.
    A similarity of exactly ``percent`` links. Null and blank texts have the empty set and link with nothing.
    Rows without an ID are left out, and of rows with one ID the greatest text counts. Texts of any length count
    whole, other columns are ignored, and an empty table gives no rows.
    """
    if not 0 < join.percent <= 100 or join.shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    rows = checkpoint_phase(_build_matrix_rows(docs, join), "jaccard-rows")
    linkable = rows.filter("anchor IS NOT NULL")
    sets = linkable.groupBy("digest", "anchor", "n_shingles", "n_shared").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    sets = checkpoint_phase(
        sets.selectExpr("*", "doc_id AS component", "0L AS n_links"), "jaccard-sets"
    )
    # Merged rows have just their shared shingles in common with each other, which may be too few.
    mutual = f"{100 + join.percent} * n_shared >= {2 * join.percent} * n_shingles"
    classes = _assign_components(sets, linkable, join).selectExpr(
        "digest",
        f"if(n_links > 0 OR {mutual}, component, NULL) AS component_id",
        f"n_links + if({mutual}, copies - 1, 0) AS n_links",
    )
    members = linkable.select("doc_id", "digest").join(classes, "digest")
    counts = ["coalesce(n_links, 0) AS n_links"] if join.count_links else []
    return (
        rows.select("doc_id", "n_shingles")
        .join(members, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            *counts,
        )
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """The row with the smallest ID in each of the ``similarity_classes``, with all its columns. See ``one_per_id``."""
    firsts = (
        cluster_near_duplicates(docs, join)
        .filter("doc_id = component_id")
        .select("component_id")
    )
    firsts = checkpoint_phase(firsts, "jaccard-firsts")
    return deduplicate_by_id(
        docs.join(firsts, docs["doc_id"] == firsts["component_id"], "left_semi")
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Each text's distinct shingle hashes, in ascending order."""
    words = hash_words(split_words(texts))
    # Zeros after each text fill up the only shingle of a short one, and keep the texts apart.
    spaced = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    spaced[np.arange(len(words.values)) + width * words.owners()] = words.values
    hashes = spaced[:-width]
    for offset in range(1, width):
        hashes = mix64(hashes) + spaced[offset : offset - width]
    starts = words.offsets()[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = RaggedArray(
        np.concatenate([np.sort(hashes[at : at + n]) for at, n in zip(starts, counts)]),
        counts,
    )
    owners = shingles.owners()
    first = np.ones(len(owners), bool)
    first[1:] = (shingles.values[1:] != shingles.values[:-1]) | (
        owners[1:] != owners[:-1]
    )
    return RaggedArray(
        shingles.values[first], np.bincount(owners[first], minlength=len(texts))
    )


def _build_matrix_rows(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Every document's set size; for those that share enough shingles to link, also what the product needs."""
    dealt, route = Stripes.deal(
        docs.filter("doc_id IS NOT NULL"), join.stripe_bytes, join.fan
    )
    stripes = Stripes(deduplicate_by_id(dealt, "stripe"), route)
    # A key that goes straight to its bucket need not name it.
    key_type = np.uint32 if route.hops == 1 else np.uint64

    def counters(sets: RaggedArray) -> np.ndarray:
        # A bucket and 32 bits. Shingles that share a counter look more common than they are, which loses nothing.
        return sets.values % np.uint64(route.buckets << 32)

    def home_of(keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(32)

    def ask(texts: pa.Array) -> tuple[np.ndarray, ...]:
        asked, counts = np.unique(
            counters(shingle_sets(texts, join.shingle_words)), return_counts=True
        )
        return home_of(asked), asked.astype(key_type), counts.astype(np.uint32)

    def answer(questions: DataFrame) -> DataFrame:
        return questions.groupBy("bucket").applyInArrow(
            lambda asked: _compute_frequency_levels(asked, key_type), RESPONSE_SCHEMA
        )

    def finish(stripe: pa.Table, answers: np.ndarray) -> pa.Table:
        stripe = stripe.sort_by("doc_id")
        sets = shingle_sets(get_text_array(stripe), join.shingle_words)
        levels = answers[np.unique(counters(sets), return_inverse=True)[1]]
        described = [
            _build_row_signature(*row, join.percent)
            for row in zip(sets.split(), RaggedArray(levels, sets.lengths).split())
        ]
        fields = {
            "digest": pa.binary(),
            "anchor": pa.int64(),
            "n_shared": pa.int64(),
            "prefix": pa.list_(pa.int64()),
        }
        linkable = pa.array(
            _strip_duplicate_signatures(described),
            pa.struct(fields | {"shared": pa.binary()}),
        )
        return pa.table(
            {
                "doc_id": stripe["doc_id"],
                "n_shingles": sets.lengths,
                "linkable": linkable,
            }
        )

    answers = route.relay(stripes.ask(ask), answer, home_of, (key_type, np.uint8))
    linkable = "struct<digest binary, anchor long, n_shared long, prefix array<long>, shared binary>"
    rows = stripes.receive(
        answers, np.uint8, finish, f"doc_id long, n_shingles long, linkable {linkable}"
    )
    return rows.select("doc_id", "n_shingles", "linkable.*")


def _compute_frequency_levels(questions: pa.Table, key_type: type) -> pa.Table:
    """Answer with log2 of the number of documents per shingle, rounded down: 0 means that only one has it."""
    keys = unpack(questions["keys"], key_type)
    column = np.unique(keys.values, return_inverse=True)[1]
    totals = np.bincount(column, unpack(questions["counts"], np.uint32).values)
    return pack_responses(
        questions, RaggedArray(np.log2(totals).astype(np.uint8)[column], keys.lengths)
    )


def _build_row_signature(
    shingles: np.ndarray, levels: np.ndarray, percent: int
) -> tuple | None:
    """A row's digest, anchor, shared count, prefix and shared shingles, or None if it cannot link.

    In the common order of rarity, the first shingle that two linked rows share lies in the prefix of both. The
    anchor is the first shingle of the prefix's most common level, which near copies mostly agree on.
    """
    shared = np.count_nonzero(levels)
    needed = -(-len(shingles) * percent // 100)
    if not shared or shared < needed:
        return None
    prefix = np.argsort(levels, kind="stable")[
        len(shingles) - shared : len(shingles) - needed + 1
    ]
    signed = shingles.view(np.int64)
    anchor = signed[prefix[levels[prefix].argmax()]]
    packed = shingles[levels > 0].tobytes()
    return (
        xxhash.xxh3_128_digest(packed, seed=len(shingles)),
        anchor,
        shared,
        signed[prefix],
        packed,
    )


def _strip_duplicate_signatures(described: list[tuple | None]) -> list[tuple | None]:
    """Only the first row with a digest can come to stand for the others, so they go without prefix and shingles."""
    firsts = {}
    return [
        row
        and (row if firsts.setdefault(row[0], row) is row else (*row[:3], None, None))
        for row in described
    ]


def _assign_components(
    sets: DataFrame, linkable: DataFrame, join: JaccardJoin
) -> DataFrame:
    """The sets with their final ``component``, and the ``n_links`` that were found on the way."""

    def contracted(routes: DataFrame) -> DataFrame:
        # Stored routes have a measured size, so a few of them do not send every row's shingles through a shuffle.
        rows = routes.join(
            sets.select("doc_id", "n_shingles", "copies", "component"), "doc_id"
        )
        sent = join_splittable(
            checkpoint_phase(rows, "jaccard-routes"),
            linkable.select("doc_id", "shared"),
            "doc_id",
        )
        schema = "doc_id long, component long, root long, n_links long"
        stars = sent.groupBy("low", "high").applyInArrow(
            lambda tile: _find_tile_links(tile, join), schema
        )
        return _merge_components(sets, checkpoint_phase(stars, "jaccard-stars"))

    if not join.count_links:
        families = sets.selectExpr(
            "doc_id", "n_shingles", "anchor AS family", "false AS inside"
        )
        sets = contracted(
            _route_spanning_tiles(
                _with_blocks(families, join.block_weight).filter("members > 1")
            )
        )
    entries = _explode_prefixes(sets, linkable, join.percent)
    waiting = inf
    while not (
        entries := checkpoint_phase(
            _filter_cross_component_entries(entries), "jaccard-prefixes"
        )
    ).isEmpty():
        blocks = checkpoint_phase(
            _with_blocks(_assign_families(entries), join.block_weight), "jaccard-blocks"
        )
        crowded = blocks.filter("last_piece > 1")
        waited = waiting
        waiting = 0 if join.count_links else crowded.filter("NOT inside").count()
        # Spanning tiles are tried for as long as they halve what is left. Whatever is left is then settled exactly.
        if not 0 < waiting <= waited / 2:
            return contracted(
                _route_candidate_tiles(
                    entries.join(blocks.select("doc_id", "block"), "doc_id")
                )
            )
        sets = contracted(_route_spanning_tiles(crowded))
        entries = entries.drop("component", "major").join(
            sets.select("doc_id", "component"), "doc_id"
        )
    return sets


def _explode_prefixes(sets: DataFrame, linkable: DataFrame, percent: int) -> DataFrame:
    """One row for each ``shingle`` of each prefix.

    If a prefix shingle is the first that two rows share, their overlap is at most what remains from there on.
    ``reach`` is the size of the largest partner for which that would be enough.
    """
    reach = (
        f"(n_shared - position) * {100 + percent} DIV {percent} - n_shingles AS reach"
    )
    return (
        sets.join(linkable.select("doc_id", "prefix"), "doc_id")
        .select("*", posexplode("prefix").alias("position", "shingle"))
        .selectExpr("doc_id", "component", "n_shingles", "shingle", reach)
    )


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """The entries whose shingle may link two components, with the ``major`` one that holds it most often."""
    bounds = F.min("n_shingles").alias("n_shingles"), F.max("reach").alias("reach")
    holders = entries.groupBy("shingle", "component").agg(
        count("*").alias("held"), *bounds
    )
    major = expr(
        "struct(max(held) AS held, sum(held) AS total, max(struct(held, component)).component) AS major"
    )
    shingles = (
        holders.groupBy("shingle")
        .agg(major, *bounds)
        .filter("major.held < major.total AND n_shingles <= reach")
    )
    return join_splittable(
        entries, shingles.select("shingle", "major").hint("merge"), "shingle"
    )


def _assign_families(entries: DataFrame) -> DataFrame:
    """Each row's ``family``, which is the largest component that it meets, and whether it is ``inside`` that."""
    rows = entries.groupBy("doc_id", "n_shingles", "component").agg(
        F.max("major")["component"].alias("family")
    )
    return rows.withColumn("inside", expr("component = family"))


def _with_blocks(rows: DataFrame, block_weight: int) -> DataFrame:
    """Deal each family into numbered pieces, the blocks. Unless all fit in one, rows inside get 0 and below."""
    weight = f"(n_shingles + {ROW_WEIGHT}) / {block_weight}"
    families = rows.groupBy("family").agg(
        count("*").alias("members"),
        expr(f"sum({weight}) > 1 AS divided"),
        expr(f"ceil(sum(if(inside, {weight}, 0))) AS inner"),
        expr(f"ceil(sum(if(inside, 0, {weight}))) AS outer"),
    )
    dealt = "if(inside, -pmod(xxhash64(doc_id), `inner`), pmod(xxhash64(doc_id), `outer`) + least(`inner`, 1))"
    pieces = {
        "piece": f"if(divided, {dealt}, 0)",
        "last_piece": "if(divided, `outer` + least(`inner`, 1) - 1, 0)",
    }
    numbered = join_splittable(rows, families, "family").withColumns(
        {n: expr(sql) for n, sql in pieces.items()}
    )
    return numbered.withColumn("block", xxhash64("family", "piece"))


def _route_spanning_tiles(blocks: DataFrame) -> DataFrame:
    """Piece 0 of each family meets itself and the later pieces."""
    others = expr("explode(if(piece = 0, sequence(0L, last_piece), array(0L)))")
    return _assign_tiles(
        blocks.filter("piece >= 0")
        .withColumn("met", others)
        .withColumn("other", xxhash64("family", "met"))
    )


def _route_candidate_tiles(entries: DataFrame) -> DataFrame:
    """The tiles in which a row may link with another component. Holders within a shingle's major one never meet."""
    entries = entries.withColumn("is_major", expr("component = major.component"))
    holders = entries.groupBy("shingle", "is_major", col("block").alias("other")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        expr("if(min(component) = max(component), min(component), NULL) AS sole"),
    )
    offered = holders.withColumn(
        "is_major", expr("explode(if(is_major, array(false), array(false, true)))")
    )
    possible = "smallest <= reach AND n_shingles <= farthest AND NOT component <=> sole"
    return _assign_tiles(
        entries.join(offered.hint("merge"), ["shingle", "is_major"]).filter(possible)
    ).distinct()


def _assign_tiles(meetings: DataFrame) -> DataFrame:
    return meetings.selectExpr(
        "doc_id",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )


def _find_tile_links(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    """For each linked row of a tile, the documents it links to there and the component of a ``root`` it reaches."""
    names = ("doc_id", "component", "n_shingles", "copies", "block", "low", "high")
    ids, components, n_shingles, copies, block, low, high = (
        tile[name].to_numpy() for name in names
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    sets = unpack(tile["shared"], np.uint64)
    sizes = n_shingles[left, None] + n_shingles[right]
    links = (
        (100 + join.percent) * _compute_overlap_matrix(sets, left, right)
        >= join.percent * sizes
    ) & (left[:, None] != right)
    n_links = np.zeros(len(ids), np.int64)
    n_links[left], n_links[right] = links @ copies[right], copies[left] @ links
    root, before = np.arange(len(ids)), None
    while not np.array_equal(root, before):
        before = root.copy()
        root[left] = np.minimum(
            root[left], np.where(links, root[right], len(ids)).min(1, initial=len(ids))
        )
        root[right] = np.minimum(
            root[right],
            np.where(links.T, root[left], len(ids)).min(1, initial=len(ids)),
        )
        root = root[root]
    found = pa.table(
        {
            "doc_id": ids,
            "component": components,
            "root": components[root],
            "n_links": n_links,
        }
    )
    return found.filter(n_links > 0)


def _compute_overlap_matrix(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """A[left]·A[right]ᵀ, accumulated over panels of the columns that two or more rows have."""
    _, column, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    entries = np.flatnonzero(counts[column] > 1)
    entries = entries[np.argsort(column[entries])]
    rows = sets.owners()[entries]
    columns = (np.cumsum(counts > 1) - 1)[column[entries]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, np.count_nonzero(counts > 1), PANEL_COLUMNS):
        start, end = np.searchsorted(columns, [first, first + PANEL_COLUMNS])
        panel = np.zeros((len(sets.lengths), columns[end - 1] - first + 1), np.float32)
        panel[rows[start:end], columns[start:end] - first] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _merge_components(sets: DataFrame, stars: DataFrame) -> DataFrame:
    """Join up the tiles: components that they link take the smallest ID among them, and the links are added on."""
    edges = stars.filter("component != root").selectExpr(
        "string(root) AS src", "string(component) AS dst"
    )
    if edges.isEmpty():
        return sets
    members = connected_components(edges).selectExpr(
        "bigint(node) AS component", "bigint(component) AS merged"
    )
    members = checkpoint_phase(members, "jaccard-components")
    renamed = join_splittable(
        members,
        members.groupBy("merged").agg(F.min("component").alias("name")),
        "merged",
    )
    found = stars.groupBy("doc_id").agg(F.sum("n_links").alias("found"))
    updates = {
        "component": coalesce("name", "component"),
        "n_links": expr("n_links + zeroifnull(found)"),
    }
    joined = join_splittable(sets, renamed, "component", "left").join(
        found, "doc_id", "left"
    )
    return checkpoint_phase(
        joined.withColumns(updates).select(*sets.columns), "jaccard-sets"
    )
