"""Topic clustering recovers the known topics of a synthetic corpus."""

from collections import Counter, defaultdict
from random import Random

import pytest

from staffgauge.llm.topics import Topics, find_topics
from tests.llm.corpora import (
    make_labelled_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows


def topic_by_id(docs, topics: Topics) -> dict:
    assignments_df = docs.select("doc_id", topics.key().alias("topic_key")).join(
        find_topics(docs, topics), "topic_key"
    )
    assert assignments_df.count() == docs.count()
    return dict(collect_rows(assignments_df.select("doc_id", "topic")))


@pytest.fixture(scope="module")
def planted():
    """Return rows for three subjects in two languages. A third of each text's words come from the subject in ``source``."""
    rng, rows = Random(0), []
    for lang in ("aa", "bb"):
        for subject in "xyz":
            terms = [subject + word for word in generate_text(rng, 60, lang).split()]
            for _ in range(150):
                text = f"{generate_text(rng, 60, lang)} {' '.join(rng.choices(terms, k=30))}"
                rows.append((len(rows), text, lang, subject))
    return rows


def test_topics_match_subjects_regardless_of_row_order(spark, planted):
    assignments = topic_by_id(make_labelled_corpus(spark, planted), Topics())
    subject_counts = defaultdict(Counter)
    for doc_id, _, lang, subject in planted:
        subject_counts[lang, assignments[doc_id]][subject] += 1
    assert sum(max(counts.values()) for counts in subject_counts.values()) > 0.9 * len(
        planted
    )
    assert (
        topic_by_id(make_labelled_corpus(spark, planted[::-1]).repartition(5), Topics())
        == assignments
    )


def test_edge_case_rows(spark, planted):
    rows = [
        *planted[::20],
        (-1, None, "aa"),
        (-2, "", None),
        (-3, "12 !", "aa"),
        (-4, "alone", "cc"),
    ]
    rows += [
        (None, *planted[0][1:]),
        planted[0],
        (-5, planted[0][1].upper() * 2000, "aa"),
    ]
    assignments = topic_by_id(
        with_colliding_columns(make_labelled_corpus(spark, rows), "group", "x0"),
        Topics(3, dimensions=16, steps=2),
    )
    assert [assignments[doc_id] for doc_id in (-1, -2, -3, -4)] == [
        0
    ] * 4 and assignments[None] == assignments[0]
    assert set(assignments.values()) == {0, 1, 2}


def test_empty_input(spark):
    assert (
        collect_rows(
            find_topics(
                make_labelled_corpus(spark, []).drop("lang"),
                Topics(apart_from=None, dimensions=2, steps=1),
            )
        )
        == []
    )
