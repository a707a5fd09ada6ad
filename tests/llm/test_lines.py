"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from collections import defaultdict
from os.path import commonprefix
from random import Random

from staffgauge.llm.lines import drop_repeated_lines
from staffgauge.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def one_edit_apart(a: str, b: str) -> bool:
    pos = len(commonprefix([a, b]))
    return (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos:] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
    )


def brute_force(texts: dict[int, str]) -> list[tuple]:
    seen_by_length, expected = defaultdict(set), []
    for doc_id, text in sorted(texts.items()):
        lines, exact_duplicates, near_duplicates = text.split("\n"), [], []
        for line_no, line in enumerate(lines):
            if not split_words(line):
                continue
            if line in seen_by_length[len(line)]:
                exact_duplicates.append(line_no)
            elif any(
                one_edit_apart(line, other)
                for delta in (-1, 0, 1)
                for other in seen_by_length[len(line) + delta]
            ):
                near_duplicates.append(line_no)
            seen_by_length[len(line)].add(line)
        cleaned_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in exact_duplicates + near_duplicates
        )
        expected.append(
            (doc_id, cleaned_text, len(lines), exact_duplicates, near_duplicates)
        )
    return expected


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(deduplicated_lines(spark, sample_dir), brute_force(sample_texts))


def test_every_edit_type_and_position_matches_brute_force(spark, planned_as_large):
    rng, lines = Random(0), []
    for length in [*range(1, 19), 24, 25, 26, 63, 64]:
        for pos in range(length + 1):
            for inserted, n_removed in [("", 1), ("🙂", 0), ("🙂", 1), ("🙂🙂", 1)]:
                line = "".join(rng.choices("abcdeñ ", k=length))
                lines += [line, line[:pos] + inserted + line[pos + n_removed :]]
    lines += ["a common line"] * 1000 + [f"page {number}" for number in range(300)]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::97]) for doc_id in range(97)}
    assert_same_rows(
        drop_repeated_lines(make_corpus(spark, texts.items())), brute_force(texts)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(0), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "one\n\n \none\n\n"),
        (4, "four\nfoul"),
        (4, "four\nfoul"),
        (None, "once\nlast"),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text[:777]}!{long_text[777:]}"),
        (7, "ofur\nsoul"),
    ]
    cleaned_df = drop_repeated_lines(
        with_colliding_columns(make_corpus(spark, rows), "n_lines")
    )
    assert_colliding_columns_preserved(cleaned_df)
    expected = [
        (1, None, 0),
        (2, "", 1),
        (3, "one\n\n \n\n", 6),
        (4, "four", 2),
        (4, "four", 2),
        (None, "last", 2),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines"),
        [*expected, (5, long_text, 1), (6, "", 1), (7, "ofur", 2)],
    )


def test_handles_lines_with_millions_of_characters(spark):
    line = "".join(Random(0).choices("ab ñ🙂\r", k=3_000_000))
    texts = [line, line[:2_000_000] + line[2_000_001:], f"{line[:9]}!!{line[9:]}"]
    cleaned_df = drop_repeated_lines(make_corpus(spark, enumerate(texts)))
    assert_same_rows(
        cleaned_df.select("doc_id", "near_repeats"), [(0, []), (1, [0]), (2, [])]
    )


def test_preserves_lines_shorter_than_min_length(spark):
    rows = [(1, "ñ🙂\n}\nabc\n}"), (2, "ñ🙂\n]\nñ🙂!\nab\nabd\nabc")]
    cleaned_df = drop_repeated_lines(make_corpus(spark, rows), min_length=3)
    assert_same_rows(
        cleaned_df, [(*rows[0], 4, [], []), (2, "ñ🙂\n]\nñ🙂!\nab", 6, [5], [4])]
    )


def test_handles_empty_input(spark):
    assert collect_rows(drop_repeated_lines(make_corpus(spark, []))) == []
