"""Tests for language identification on held-out text."""

import re
import string
import zlib
from collections import Counter
from math import hypot, log
from random import Random

import numpy as np
import pytest

from staffgauge.llm.language import drop_unidentified, fit_languages, identify_languages
from staffgauge.llm.queries import in_fold, predicted_languages, read_table
from tests.llm.corpora import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_corpus,
    make_labelled_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

# Language "aa" is also written in a second script.
LATIN_TO_CYRILLIC = str.maketrans("kalomitnurs", "каломитнурс")
# Synthetic Latin-script sentences in languages absent from the sample corpus.
UNSEEN_TEXTS = [
    "La settimana scorsa siamo andati al mercato del paese per comprare frutta e verdura fresca per tutti.",
    "Vorige week zijn wij naar de markt in het dorp gegaan om verse groenten en fruit voor het gezin te kopen.",
    "Minggu lalu kami pergi ke pasar desa untuk membeli buah dan sayuran segar bagi seluruh keluarga kami.",
    "Viime viikolla menimme kylän torille ostamaan tuoreita hedelmiä ja vihanneksia koko perheelle.",
    "W zeszłym tygodniu poszliśmy na wiejski targ, żeby kupić świeże owoce i warzywa dla całej rodziny.",
    "Geçen hafta bütün aileye taze meyve ve sebze almak için köy pazarına gittik ve akşam eve döndük.",
    "Wiki iliyopita tulikwenda sokoni kijijini kununua matunda na mboga mboga kwa ajili ya familia nzima.",
    "Förra veckan gick vi till torget i byn för att köpa färsk frukt och grönsaker till hela familjen.",
    "A múlt héten elmentünk a falusi piacra, hogy friss gyümölcsöt és zöldséget vegyünk az egész családnak.",
    "Săptămâna trecută am mers la piața din sat ca să cumpărăm fructe și legume proaspete pentru toată familia.",
]


@pytest.fixture(scope="module")
def examples():
    rng = Random(0)
    rows = [
        (generate_text(rng, rng.randint(5, 200), lang), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    rows += [
        (generate_text(rng, 80).translate(LATIN_TO_CYRILLIC), "aa") for _ in range(20)
    ]
    rows += [rows[70]] * 150 + [
        (None, "no text"),
        ("12 34", "no letter"),
        ("xyzzy", None),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_languages(make_labelled_corpus(spark, examples), sample_per_language=40)


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    labels = {document["doc_id"]: document["lang"] for document in sample_documents}
    predictions = collect_rows(predicted_languages(spark, sample_dir))
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    }
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score, _ in predictions)
    assert np.mean([rejected for *_, rejected in predictions]) < 0.01


def test_accepts_short_long_and_alternate_script_texts(spark, model):
    rng = Random(1)
    rows = [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 10, 100, 50_000)
    ]
    rows.append((generate_text(rng, 30).translate(LATIN_TO_CYRILLIC).upper(), "aa"))
    predictions_df = identify_languages(
        make_labelled_corpus(spark, [(0, *row) for row in rows]), model
    )
    assert_same_rows(
        predictions_df.select("lang", "lang_pred", "rejected"),
        [(lang, lang, False) for _, lang in rows],
    )


def test_rejects_unseen_languages(spark, model):
    texts = ["Γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο"]
    texts.append("Zły żółw wypycha pszczyńskie wywózki przy dwóch wydźwiękach")
    docs_df = make_corpus(spark, enumerate([*texts, "kalo mita nuri"]))
    assert collect_rows(drop_unidentified(docs_df, model)) == [(2, "kalo mita nuri")]
    assert {
        lang
        for (lang,) in collect_rows(
            identify_languages(docs_df, model).select("lang_pred")
        )
    } <= set(SYLLABLES)


def test_rejects_gibberish_and_unseen_languages_in_same_script(
    spark, sample_dir, sample_texts
):
    model = fit_languages(read_table(spark, sample_dir).filter(~in_fold(0)))
    rng = Random(0)
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=size))
        for size in range(30, 3000, 30)
    ]
    hex_dumps = [rng.randbytes(size).hex(" ", 2) for size in range(20, 500, 20)]
    for texts in (gibberish, hex_dumps, UNSEEN_TEXTS):
        assert np.mean([model.classify(text)[2] for text in texts]) >= 0.9
    held_out = [
        text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert (
        np.mean(
            [
                model.classify(text[:size])[2]
                for text in held_out
                for size in (100, 400, None)
            ]
        )
        < 0.01
    )


def test_scores_match_cosine_similarity_of_unhashed_tfidf_vectors(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return Counter(
            padded[i : i + n]
            for n in (1, 2, 3)
            for i in range(n == 1, len(padded) - n + 1)
        )

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                ngram: weight / hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def compute_tfidf(text: str) -> Counter:
        return l2_normalize(
            {
                ngram: tf * (log((1 + len(rows)) / (1 + doc_freq[ngram])) + 1)
                for ngram, tf in count_ngrams(text).items()
            }
        )

    rng = Random(2)
    rows = [
        (doc_id, generate_text(rng, 20, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    centroids = {
        label: l2_normalize(
            sum((compute_tfidf(t) for _, t, lang in rows if lang == label), Counter())
        )
        for label in SYLLABLES
    }
    model = fit_languages(make_labelled_corpus(spark, rows), centroids=1)
    for text in [
        f"{generate_text(rng, 9, primary)}, {generate_text(rng, 3, secondary)}!"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]:
        cosine, lang = max(
            (sum(w * centroid[g] for g, w in compute_tfidf(text).items()), lang)
            for lang, centroid in centroids.items()
        )
        assert model.classify(text)[:2] == (lang, pytest.approx(cosine, abs=0.02))


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    def make_text(lang: int, seed: int) -> str:
        return "".join(
            Random(seed).choices(
                [" ", *(chr(0x4E00 + 5 * lang + n) for n in range(5))], k=150
            )
        )

    rows = [
        (0, make_text(lang, seed), f"{lang}") for lang in range(520) for seed in (0, 1)
    ]
    model = fit_languages(
        make_labelled_corpus(spark, rows), centroids=1, model_weights=20_000
    )
    assert len(model.centroids.weights) <= 20_000
    assert [model.classify(make_text(lang, 2))[0] for lang in range(520)] == [
        f"{lang}" for lang in range(520)
    ]


def test_model_is_independent_of_row_order(spark, examples, model):
    refitted_model = fit_languages(
        make_labelled_corpus(spark, examples[::-1]), sample_per_language=40
    )
    assert refitted_model.languages == model.languages == sorted(SYLLABLES)
    assert all(map(np.array_equal, refitted_model.centroids, model.centroids))


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (None, "kalo"),
        (5, "schein"),
        (5, "schein"),
    ]
    predictions_df = identify_languages(
        with_colliding_columns(make_corpus(spark, rows), "score"), model
    )
    assert_colliding_columns_preserved(predictions_df)
    expected = [(doc_id, "und", False, True) for doc_id in (1, 2, 3)]
    expected += [
        (None, "aa", True, False),
        (5, "bb", True, False),
        (5, "bb", True, False),
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0", "rejected"),
        expected,
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_df = make_labelled_corpus(
        spark, [(1, "kalo mita", "y"), (2, "kalo mita", "x")]
    )
    assert collect_rows(
        identify_languages(tied_df, fit_languages(tied_df)).select("lang_pred")
    ) == [("x",), ("x",)]


def test_handles_empty_input(spark, model):
    assert collect_rows(identify_languages(make_corpus(spark, []), model)) == []
    untrained_model = fit_languages(make_labelled_corpus(spark, []))
    assert collect_rows(
        identify_languages(make_corpus(spark, [(1, "kalo")]), untrained_model)
    ) == [(1, "kalo", "und", 0, True)]
