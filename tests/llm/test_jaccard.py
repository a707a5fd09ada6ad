"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from staffgauge.llm import jaccard
from staffgauge.llm.jaccard import (
    ROW_WEIGHT,
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from staffgauge.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    replace_random_words,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

LINK_COUNTING_JOIN = JaccardJoin(count_links=True)


def brute_force(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components, link_counts = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for a, b in combinations([doc_id for doc_id in texts if shingles[doc_id]], 2):
        if 100 * min(len(shingles[a]), len(shingles[b])) < percent * max(
            len(shingles[a]), len(shingles[b])
        ):
            continue
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    ]


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        [row[:3] for row in brute_force(sample_texts)],
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_large_clusters_spanning_stripes_and_blocks_match_brute_force(
    spark, planned_as_large, width, percent
):
    rng = Random(width)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        replace_random_words(rng, base_text, rng.random() / 15) for _ in range(150)
    ] + [base_text] * 120
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(16))}" for _ in range(80)
    ]
    texts += [numbered(start, start + 60) for start in range(0, 200, 5)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 0.01),
        replace_random_words(rng, long_text, 0.3),
    ]
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    config = JaccardJoin(
        width, percent, stripe_bytes=40_000, block_weight=25 * ROW_WEIGHT
    )
    docs_df = make_corpus(spark, texts.items())
    expected = brute_force(texts, width, percent)
    assert_same_rows(
        cluster_near_duplicates(docs_df, config._replace(count_links=True)), expected
    )
    assert_same_rows(
        cluster_near_duplicates(docs_df, config._replace(fan=width + 1)),
        [row[:3] for row in expected],
    )


def test_tile_input_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    original_join = jaccard.join_splittable
    row_counts = Counter()

    def join_spy(df, *args):
        row_counts[size] += df.count() if "low" in df.columns else 0
        return original_join(df, *args)

    def make_near_duplicate(rng: Random) -> str:
        omitted = rng.sample(range(300), 3)
        return " ".join(f"w{number}" for number in range(300) if number not in omitted)

    monkeypatch.setattr(jaccard, "join_splittable", join_spy)
    for size in (4000, 8000):
        docs_df = make_corpus(
            spark,
            [(doc_id, make_near_duplicate(Random(doc_id))) for doc_id in range(size)],
        )
        clusters_df = cluster_near_duplicates(
            docs_df, JaccardJoin(block_weight=64 * ROW_WEIGHT)
        )
        assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, size)]
    assert row_counts[8000] < 2.3 * row_counts[4000] < 2.3 * 3 * 4000


def test_texts_exceeding_stripe_and_block_size_are_not_truncated(spark):
    texts = {
        1: numbered(0, 600_004),
        2: numbered(0, 450_004),
        3: numbered(150_001, 600_004),
    }
    expected = [(1, 600_000, 1), (2, 450_000, 1), (3, 449_999, 3)]
    assert_same_rows(
        cluster_near_duplicates(make_corpus(spark, texts.items())), expected
    )


def test_templated_documents_link_directly_transitively_or_not_at_all(spark):
    def fill_template(start: int, n_unique_words: int) -> list[str]:
        template = numbered(start, start + 44)
        return [
            template + "".join(f" {start}-{doc}-{n}" for n in range(n_unique_words))
            for doc in range(9)
        ]

    texts = dict(
        enumerate(
            [
                *fill_template(0, 2),
                *fill_template(100, 10),
                numbered(100, 144),
                *fill_template(200, 10),
            ]
        )
    )
    actual = collect_rows(
        cluster_near_duplicates(make_corpus(spark, texts.items()), LINK_COUNTING_JOIN)
    )
    assert_same_rows(actual, brute_force(texts))
    assert_same_rows(
        cluster_near_duplicates(make_corpus(spark, texts.items())),
        [row[:3] for row in actual],
    )
    assert Counter(n_links for *_, n_links in actual) == {8: 9, 1: 9, 9: 1, 0: 9}


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "A b"),
        (5, " a\x0bB "),
        (6, "a b c"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, numbered(0, 8)),
        (10, numbered(0, 7)),
        (11, numbered(0, 6)),
        (12, "x " * 50),
        (13, "x x x x x"),
    ]
    rows += [
        (None, "a b"),
        (14, "a b"),
        (14, "a b"),
        (15, "a b"),
        (15, "z"),
        (2**63 - 1, "a\xa0b"),
    ]
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 2),
        (5, 1, 4, 2),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
    ]
    expected += [
        (8, 1, 8, 0),
        (9, 4, 9, 1),
        (10, 3, 9, 1),
        (11, 2, 11, 0),
        (12, 1, 12, 1),
        (13, 1, 12, 1),
    ]
    expected += [(14, 1, 4, 2), (15, 1, 15, 0), (2**63 - 1, 1, 2**63 - 1, 0)]
    assert_same_rows(
        cluster_near_duplicates(
            with_colliding_columns(make_corpus(spark, rows), "n_shingles"),
            LINK_COUNTING_JOIN,
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(3, "a b"), (2, "A B"), (2, "A B"), (4, None), (5, None), (None, "c")]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_corpus(spark, rows), "component_id")
    )
    assert_colliding_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "component_id"),
        [(2, "mine"), (4, "mine"), (5, "mine")],
    )


def test_handles_empty_input(spark):
    assert collect_rows(cluster_near_duplicates(make_corpus(spark, []))) == []
