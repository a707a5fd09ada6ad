"""Repeated passages are removed at any offset, and all other text is preserved."""

from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staffgauge.llm.arrays import code_points
from staffgauge.llm.passages import (
    GEAR_TABLE,
    chunk_text,
    drop_repeated_passages,
    compute_gear_hashes,
)
from staffgauge.llm.queries import deduplicated_passages
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

GUARANTEED_MATCH_LENGTH = 244


@settings(deadline=None)
@given(st.text(max_size=80))
def test_vectorized_gear_hash_matches_rolling_hash(text):
    rolling_hash, expected = 0, []
    for character in text:
        rolling_hash = (
            (rolling_hash << 1) + int(GEAR_TABLE[ord(character) % len(GEAR_TABLE)])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(code_points(text)).tolist() == expected


def test_chunks_are_bounded_and_stable_after_insertion():
    text = generate_text(Random(0), 3000)
    bounds, digests = chunk_text(text, 64)
    assert (bounds[0], bounds[-1]) == (0, len(text)) and np.diff(bounds).max() <= 64
    assert (
        len(
            set(digests) - set(chunk_text(f"{text[:5000]}inserted{text[5000:]}", 64)[1])
        )
        <= 6
    )


def test_removes_all_long_duplicates_and_keeps_first_occurrences(
    spark, planned_as_large
):
    rng, rows = Random(0), []
    passages = [generate_text(rng, 100)[:GUARANTEED_MATCH_LENGTH] for _ in range(200)]
    for passage in [*passages, *passages, *passages[:1] * 200]:
        rows.append(
            (
                len(rows),
                generate_text(rng, rng.randrange(60))
                + passage
                + generate_text(rng, rng.randrange(60)),
            )
        )
    removed_chars = dict(
        collect_rows(
            drop_repeated_passages(make_corpus(spark, rows)).select(
                "doc_id", "removed_chars"
            )
        )
    )
    assert [
        doc_id
        for doc_id in removed_chars
        if (removed_chars[doc_id] >= 100) != (doc_id >= 200)
    ] == []


def test_sample_corpus_loses_only_duplicates_and_retains_no_long_duplicates(
    spark, sample_dir, sample_texts
):
    preceding_text = ""
    seen_hashes = set()
    seen_chunks = set()
    span_count = 0
    for doc_id, deduplicated_text, removed_chars, spans in sorted(
        collect_rows(deduplicated_passages(spark, sample_dir))
    ):
        text, removed_mask = sample_texts[doc_id], np.zeros(
            len(sample_texts[doc_id]), bool
        )
        for span in spans:
            removed_mask[span["start"] : span["end"]] = True
            midpoint = (span["start"] + span["end"]) // 2
            assert (
                text[midpoint : midpoint + 16] in preceding_text
                or text[midpoint : midpoint + 16] in text[: midpoint + 15]
            )
        duplicate_mask = np.zeros(len(text), bool)
        for start, end in pairwise(chunk_text(text, 64)[0]):
            duplicate_mask[start:end] = (
                chunk := text[max(start - 16, 0) : end]
            ) in seen_chunks
            seen_chunks.add(chunk)
        assert duplicate_mask[removed_mask].all()
        assert (deduplicated_text, removed_chars) == (
            "".join(c for c, is_removed in zip(text, removed_mask) if not is_removed),
            removed_mask.sum(),
        )
        window_hashes = [
            hash(text[offset : offset + GUARANTEED_MATCH_LENGTH])
            for offset in range(len(text) - GUARANTEED_MATCH_LENGTH + 1)
        ]
        assert all(
            removed_mask[offset + GUARANTEED_MATCH_LENGTH // 2]
            for offset, window_hash in enumerate(window_hashes)
            if window_hash in seen_hashes
        )
        seen_hashes.update(window_hashes)
        preceding_text += text
        span_count += len(spans)
    assert span_count > 100


def test_detects_duplicates_just_over_fifty_words(spark, sample_texts):
    rng = Random(0)
    passages = [
        " ".join(words[-51:])
        for text in sample_texts.values()
        if len(words := text.split()) > 120
    ]
    texts = [
        f"{rng.randbytes(40).hex()} {passage} {rng.randbytes(40).hex()}"
        for passage in passages * 2
    ]
    duplicates_df = drop_repeated_passages(make_corpus(spark, enumerate(texts))).filter(
        f"doc_id >= {len(passages)}"
    )
    assert (
        len(passages) > 100
        and collect_rows(duplicates_df.filter("removed_chars = 0").select("text")) == []
    )


def test_edge_case_rows(spark):
    rng = Random(0)
    long_text = generate_text(rng, 150_000)
    repeated_passage = generate_text(rng, 100) + " "
    duplicate_row_text = generate_text(rng, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, long_text),
        (None, long_text),
    ]
    rows += [
        (6, duplicate_row_text),
        (6, duplicate_row_text),
        (7, repeated_passage * 2),
    ]
    deduplicated_df = drop_repeated_passages(
        with_colliding_columns(make_corpus(spark, rows), "removed_chars", "seen")
    )
    assert_colliding_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.filter("NOT doc_id <=> 7").select("doc_id", "text"),
        [*rows[:5], (None, ""), *rows[6:8]],
    )
    remaining_text = deduplicated_df.filter("doc_id = 7").first().text
    assert (
        remaining_text.startswith(repeated_passage)
        and len(remaining_text) < len(repeated_passage) + 160
    )
    assert set(remaining_text.split()) == set(repeated_passage.split())


def test_empty_input(spark):
    assert collect_rows(drop_repeated_passages(make_corpus(spark, []))) == []
