"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from staffgauge.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from staffgauge.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    ascii_lower,
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(docs, items, window_size: int = 10) -> list[tuple]:
    items_by_window, expected = defaultdict(set), []
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            items_by_window[words[start : start + window_size]].add(item_id)
    lengths = {len(window) for window in items_by_window}
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_items |= items_by_window[words[start : start + length]]
        expected.append(
            (doc_id, len(words), sorted(hit_positions), sorted(matched_items - {None}))
        )
    return expected


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force(sample_texts.items(), items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("broadcast_shingles", [0, 10_000])
def test_matches_overlapping_windows_of_varying_length(
    spark, planned_as_large, broadcast_shingles
):
    rng = Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([2, 3, 4, 5, 6, 7, 12, 40, 40])
    ]
    docs = [
        (
            doc_id,
            make_text(rng.randrange(80)) + rng.choice(items)[1][rng.randrange(30) :],
        )
        for doc_id in range(200)
    ]
    config = MatchConfig(
        window_words=6, shingle_words=3, broadcast_shingles=broadcast_shingles
    )
    marked_df = mark_contamination(
        make_corpus(spark, docs), make_df(spark, ITEMS_SCHEMA, items), config
    )
    assert_same_rows(marked_df.drop("text"), brute_force(docs, items, 6))


def test_lower_containment_threshold_matches_windows_with_one_changed_word(spark):
    words = [f"w{number}" for number in range(10)]
    contaminated_rows = [
        (i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(10)
    ]
    clean_rows = [(10, "w0 w1 x w3 w4 w5 x w7 w8 w9"), (11, " ".join(words[1:]))]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    assert_same_rows(
        drop_contaminated(
            make_corpus(spark, contaminated_rows + clean_rows),
            benchmark_df,
            MatchConfig(10, 2, percent=75),
        ),
        clean_rows,
    )


def test_handles_edge_case_rows(spark):
    rng = Random(0)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 60_000)
    items = [
        (1, None),
        (2, "..."),
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "Solo"),
        (3, "two words"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, "solo!"),
        (4, "TWO-words"),
        (4, "TWO-words"),
        (4, "two"),
    ]
    docs.append((5, f"{long_text} {passage}"))
    marked_df = mark_contamination(
        with_colliding_columns(make_corpus(spark, docs), "items"),
        with_colliding_columns(make_df(spark, ITEMS_SCHEMA, items)),
    )
    assert_colliding_columns_preserved(marked_df)
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "hit_words", "items"),
        brute_force(docs, items),
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            mark_contamination(
                make_corpus(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    assert collect_rows(
        mark_contamination(
            make_corpus(spark, [(1, "a")]), make_df(spark, ITEMS_SCHEMA, [])
        )
    ) == [(1, "a", 1, [], [])]
