"""Compare the distributed PPM model with a reference implementation that traverses a trie byte by byte."""

import zlib
from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest

from staffgauge.llm.queries import language_model_scores
from staffgauge.llm.scoring import count_corpus, log_probabilities, score_documents
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + " ".join(split_words(text)).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.followers.get(context[start:]):
                denominator = sum(
                    count
                    for byte, count in symbol_counts.items()
                    if byte not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_probability * symbol_counts[symbol] / denominator
                escape_probability *= len(symbol_counts) / denominator
                excluded |= set(symbol_counts)
        return escape_probability / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*step)) for step in self.steps(text))


@pytest.mark.parametrize(("order", "fan"), [(0, 2), (4, 5), (6, 1024)])
def test_scores_match_reference_model(spark, planned_as_large, order, fan):
    rng = Random(order)
    training_texts = [
        generate_text(rng, rng.randrange(60), lang) for lang in ["aa", "bb"] * 20
    ] + [None, "", "a", "a"]
    texts = [
        generate_text(rng, 30, lang) for lang in ["aa", "bb", "cc"] * 5
    ] + training_texts[:3]
    texts += [None, "", " \n", "K", "ka\x00🙂", "  KALO\tmi ", generate_text(rng, 8000)]
    trie = count_corpus(make_corpus(spark, enumerate(training_texts)), order)
    scores_df = score_documents(
        with_colliding_columns(make_corpus(spark, enumerate(texts)), "score"),
        trie,
        stripe_bytes=4000,
        fan=fan,
    )
    model = ReferenceLanguageModel(training_texts, order)
    assert dict(collect_rows(scores_df.select("doc_id", "score"))) == pytest.approx(
        dict(enumerate(map(model.score, texts)))
    )


def test_scores_text_larger_than_stripe_without_truncation(spark):
    training_text = generate_text(Random(0), 300)
    passage = generate_text(Random(1), 100) + " "
    repeats = 10_000
    one_copy_score, two_copy_score = (
        ReferenceLanguageModel([training_text], 2).score(passage * n) for n in (1, 2)
    )
    scores_df = score_documents(
        make_corpus(spark, [(1, passage * repeats)]),
        count_corpus(make_corpus(spark, [(1, training_text)]), 2),
    )
    assert collect_rows(scores_df.select("n_tokens", "score")) == [
        (
            100 * repeats + 1,
            pytest.approx(
                one_copy_score + (repeats - 1) * (two_copy_score - one_copy_score)
            ),
        )
    ]


def test_probabilities_sum_to_one_per_context(spark):
    counts = dict(
        collect_rows(
            count_corpus(
                make_corpus(spark, [(1, generate_text(Random(0), 300))]), order=2
            ).counts.filter("key >= 0")
        )
    )
    contexts = [
        int.from_bytes(context) for context in (b"ka", b"za", b"zz", b"\xff\xff")
    ]
    lookup_keys = {
        context * 256 + byte: 0 for context in contexts for byte in range(256)
    }
    log_probs = dict(
        collect_rows(
            log_probabilities(
                make_df(spark, "key long, n long", (lookup_keys | counts).items()), 2
            )
        )
    )
    for context in contexts:
        assert sum(
            10 ** log_probs[context * 256 + byte] for byte in range(256)
        ) == pytest.approx(1)


def test_sample_corpus_scores(spark, sample_dir, sample_texts):
    tokens = {doc_id: [*split_words(text), ""] for doc_id, text in sample_texts.items()}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    score_rows = language_model_scores(spark, sample_dir).collect()
    assert len(score_rows) == len(tokens)
    for row in score_rows:
        doc_tokens = tokens[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        smoothed_total = total + (len(counts) + 1) / 2
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens)
        )
    assert (
        sorted(row.bits_per_byte for row in score_rows if row.held_out)[
            len(held_out) // 2
        ]
        < 2.7
    )


def test_untrained_model_with_null_and_duplicate_ids(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, [(None, "ab"), (1, "ab"), (1, "ab")])
    scores_df = score_documents(docs, count_corpus(empty_df, 1)).drop("score")
    assert_same_rows(
        scores_df, [(doc_id, 2, 0, 0, 0.0, 8.0) for doc_id in (None, 1, 1)]
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            score_documents(
                make_corpus(spark, []), count_corpus(make_corpus(spark, [(1, "ab")]), 1)
            )
        )
        == []
    )
