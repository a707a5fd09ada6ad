"""Tests for closed syncmer selection and the effect of text edits on fingerprint similarity."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, inline, lit

from staffgauge.llm.arrays import code_points
from staffgauge.llm.fingerprints import (
    SyncmerConfig,
    decode_anchors,
    extract_anchors,
    fingerprint,
    fingerprint_documents,
    compute_similarity,
    fingerprint_similarity,
    extend_rolling_hashes,
)
from staffgauge.llm.frames import with_next_text
from staffgauge.llm.queries import fingerprint_calibration, read_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = st.text("ab é🙂", max_size=120)
SMALL_SYNCMERS = SyncmerConfig(k=9, s=3)


@settings(deadline=None)
@given(st.text("ab é🙂", min_size=15, max_size=200))
def test_anchors_are_kmers_with_minimum_smer_at_either_end(text):
    k, s = SMALL_SYNCMERS
    smer_hashes = [
        int(extend_rolling_hashes(code_points(text[pos : pos + s]), 1, s)[0])
        for pos in range(len(text) - s + 1)
    ]
    windows = [smer_hashes[pos : pos + k - s + 1] for pos in range(len(text) - k + 1)]
    expected = [
        pos
        for pos, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    assert decode_anchors(fingerprint(text, SMALL_SYNCMERS))[1].tolist() == expected


@settings(deadline=None)
@given(TEXTS, st.text("ab é🙂", min_size=15, max_size=60), TEXTS)
def test_anchors_are_context_independent(prefix, passage, suffix):
    standalone, in_context = (
        set(zip(*decode_anchors(fingerprint(text, SMALL_SYNCMERS))))
        for text in (passage, prefix + passage + suffix)
    )
    assert {
        (anchor_hash, pos + len(prefix)) for anchor_hash, pos in standalone
    } <= in_context


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_similarity_is_symmetric_and_between_zero_and_one(left, right):
    fingerprints = fingerprint(left, SMALL_SYNCMERS), fingerprint(right, SMALL_SYNCMERS)
    assert (
        0
        <= compute_similarity(*fingerprints)
        == compute_similarity(*reversed(fingerprints))
        <= 1
    )


def reference_similarity(left: str, right: str) -> float:
    """Return the fraction of matching anchors in two fingerprints.

    The nth occurrences of equal anchors are paired. A pair matches if its position
    offset is zero or equals that of an adjacent pair.
    """
    positions = [{}, {}]
    for anchor_positions, encoded in zip(positions, (left, right)):
        occurrences = Counter()
        for anchor_hash, pos in zip(*decode_anchors(encoded)):
            occurrences[anchor_hash] += 1
            anchor_positions[anchor_hash, occurrences[anchor_hash]] = pos
    offsets = [
        None,
        *(
            positions[1][anchor] - pos
            for anchor, pos in positions[0].items()
            if anchor in positions[1]
        ),
        None,
    ]
    n_matches = sum(
        offset in (0, prev_offset, next_offset)
        for prev_offset, offset, next_offset in zip(offsets, offsets[1:], offsets[2:])
    )
    return 1.0 if left == right else 2 * n_matches / sum(map(len, positions))


@settings(deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_similarity_matches_reference_implementation(prefix, common, suffix):
    fingerprints = fingerprint(prefix + common, SMALL_SYNCMERS), fingerprint(
        common + suffix + prefix, SMALL_SYNCMERS
    )
    assert compute_similarity(*fingerprints) == reference_similarity(*fingerprints)


def test_edited_sample_documents_score_higher_than_unrelated_documents(
    spark, sample_dir, sample_texts
):
    ids, expected = sorted(sample_texts), []
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text = sample_texts[doc_id]
        next_text = sample_texts[next_id]
        edited = next_text[:9] + text[: len(text) // 2]
        original_fp, *other_fps = map(fingerprint, (text, edited, next_text))
        similarities = [
            reference_similarity(original_fp, other_fp) for other_fp in other_fps
        ]
        expected.append(
            (
                doc_id,
                len(text),
                sha256(edited.encode()).hexdigest(),
                original_fp,
                other_fps[0],
                *similarities,
            )
        )
    edit_expr = expr("left(next_text, 9) || left(text, int(n_chars DIV 2))")
    assert_same_rows(
        fingerprint_calibration(read_table(spark, sample_dir), edit_expr), expected
    )
    assert sum(
        edited_similarity > next_similarity
        for *_, edited_similarity, next_similarity in expected
    ) > 0.95 * len(ids)


def test_with_next_text_crosses_id_range_boundaries(spark, planned_as_large):
    ids = [-(2**63), -1025, -1, *range(1000, 3100), 10**12, 10**12, None]
    texts = [None, *(f"text {i:04}" for i in range(1, len(ids)))]
    filled_texts = ["", *texts[1:]]
    assert_same_rows(
        with_next_text(make_corpus(spark, zip(ids, texts))),
        zip(ids, filled_texts, filled_texts[1:] + filled_texts[:1]),
    )


def test_similarity_approximates_fraction_of_shared_text():
    rng = Random(0)
    text = generate_text(rng, 3000)
    unrelated_text = generate_text(rng, 3000)
    quarter = len(text) // 4
    variants = {
        "shifted": "A note. " + text,
        "swapped": text[quarter:] + text[:quarter],
        "other": unrelated_text,
    }
    variants["edited"] = text[:-quarter] + unrelated_text[:quarter]
    actual = {
        name: compute_similarity(fingerprint(text), fingerprint(variant))
        for name, variant in variants.items()
    }
    assert actual == pytest.approx(
        {"shifted": 1, "swapped": 1, "edited": 0.75, "other": 0}, abs=0.03
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(0), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "short"),
        (4, "shorter"),
        (4, "shorter"),
        (5, long_text),
        (6, "a" * 5000),
    ]
    result_df = fingerprint_documents(
        with_colliding_columns(make_corpus(spark, rows), "fingerprint"),
        {"probe": lit("short")},
    )
    assert_colliding_columns_preserved(result_df)
    expected = [
        (doc_id, fingerprint(text), float(text == "short")) for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "fingerprint", "near_probe"), expected)
    assert fingerprint(None) == fingerprint("") == ""
    assert decode_anchors(fingerprint(long_text))[1][-1] > len(long_text) - 60


def test_decodes_invalid_utf8_as_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    malformed_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert collect_rows(fingerprint_documents(malformed_df).select("fingerprint")) == [
        (fingerprint("a\ufffdb"),)
    ]


def test_handles_empty_input(spark):
    assert collect_rows(fingerprint_documents(make_corpus(spark, []))) == []


def test_compares_and_aligns_stored_fingerprints_without_source_text(spark):
    rng = Random(0)
    passage = generate_text(rng, 200)
    prefix = "🙂" + generate_text(rng, 50, "bb")
    texts = {1: passage, 2: prefix + passage, 3: generate_text(rng, 200, "cc"), 4: None}
    stored_df = fingerprint_documents(make_corpus(spark, texts.items())).selectExpr(
        "doc_id", "nullif(fingerprint, '') AS kept"
    )

    similarities = dict(
        collect_rows(
            stored_df.select(
                "doc_id", fingerprint_similarity("kept", lit(fingerprint(passage)))
            )
        )
    )
    assert 0.7 < similarities.pop(2) < 1 and similarities == {1: 1, 3: 0, 4: 0}

    anchors_df = stored_df.select("doc_id", inline(extract_anchors("kept")))
    matches_df = anchors_df.join(
        anchors_df.toDF("other", "anchor", "other_position"), "anchor"
    ).filter("doc_id < other")
    offsets_df = matches_df.selectExpr(
        "doc_id", "other", "other_position - position"
    ).distinct()
    assert collect_rows(offsets_df) == [(1, 2, len(prefix))]
