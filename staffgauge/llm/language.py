"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Each language has several
centroids, fitted by spherical k-means, so it can cover dissimilar scripts or registers. A text is rejected if its
similarity to the nearest centroid is well below that of nearly all held-out texts in that language. Short texts have
low similarity to every centroid, so the threshold is calibrated at several text lengths.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    row_number,
    xxhash64,
    zeroifnull,
)

from staffgauge.llm.arrays import code_points
from staffgauge.llm.frames import (
    nest_row,
    checkpoint_phase,
    prepare_python_tasks,
    task_text,
    unnest_row,
)

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE '\\p{L}'"
NUM_FEATURES = 1 << 16
KMEANS_ITERATIONS = 8
EXCERPT_LENGTHS = [4, 8, 16, 32, 64, 128, 256]
# Fraction of a language's examples that can be mislabelled without loosening its rejection threshold.
OUTLIER_SHARE = 0.05
TOLERANCE = 0.8

SparseVector = tuple[np.ndarray, np.ndarray]


class Centroids(NamedTuple):
    """Inverted index of sparse centroids. A feature's centroid indices begin at ``starts[feature]`` in ``numbers``."""

    starts: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: list[SparseVector]) -> "Centroids":
        features, weights = (
            np.concatenate([np.zeros(0, np.uint16), *(v[part] for v in vectors)])
            for part in (0, 1)
        )
        centroid_ids = np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            [len(indices) for indices, _ in vectors],
        )
        order = np.argsort(features, kind="stable")
        return cls(
            np.searchsorted(features[order], np.arange(NUM_FEATURES + 1)),
            centroid_ids[order],
            weights[order],
        )

    def nearest(self, vector: SparseVector) -> tuple[int, float]:
        """Return the nearest centroid's index and cosine similarity. Ties go to the lowest index."""
        features, weights = vector
        starts = self.starts.take(features)
        sizes = self.starts.take(features + 1) - starts
        positions = np.repeat(starts + sizes - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )
        similarities = np.bincount(
            self.numbers.take(positions),
            self.weights.take(positions) * np.repeat(weights, sizes),
            1,
        )
        return similarities.argmax(), min(float(similarities.max()), 1.0)


class LanguageModel(NamedTuple):
    """Fitted language classifier. ``owners`` maps each of the ``centroids`` to an index in ``languages``.

    ``profiles`` holds a calibration curve per language: feature counts and, for each count, the OUTLIER_SHARE
    quantile of cosine similarity on held-out texts.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: Centroids
    owners: np.ndarray
    profiles: list[np.ndarray]

    def classify(
        self, text: str | None, tolerance: float = TOLERANCE
    ) -> tuple[str, float, bool]:
        features, weights = compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        nearest, similarity = self.centroids.nearest((features, weights))
        baseline = np.interp(len(features), *self.profiles[self.owners[nearest]])
        return (
            self.languages[self.owners[nearest]],
            similarity,
            bool(similarity < tolerance * baseline),
        )


def fit_languages(
    labelled: DataFrame,
    centroids: int = 4,
    sample_per_language: int = 1000,
    model_weights: int = 1 << 24,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted in a single task,
    on at most ``sample_per_language`` distinct texts sampled by hash.

    Any number of languages is supported. The model is broadcast, so all centroids share a budget of ``model_weights``
    weights (8 bytes each), and each is pruned to its largest weights. By default, up to 64 languages fit unpruned.
    """
    prepare_python_tasks(labelled.sparkSession)
    examples = labelled.filter(f"lang IS NOT NULL AND {HAS_LETTER}")
    examples = examples.select(col("lang").cast("string"), task_text().alias("text"))
    lang_counts = examples.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts"), count("*").alias("rows")
    )
    lang_counts = checkpoint_phase(lang_counts, "language-sizes")
    n_languages, n_docs = lang_counts.agg(count("*"), zeroifnull(F.sum("rows"))).first()
    idf = _compute_idf(examples, n_docs)
    max_features = max(model_weights // max(n_languages * centroids, 1), 1)
    # Downsample to about twice the sample size first to avoid shuffling the remaining texts.
    hashed = examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5).join(
        lang_counts, "lang"
    )
    downsampled = (
        hashed.filter(f"draw * texts <= {2 * (sample_per_language + 16)}")
        .select("lang", "draw", "text")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        downsampled.withColumn("rank", rank)
        .filter(col("rank") <= sample_per_language)
        .groupBy("lang")
    )
    schema = "lang string, features array<binary>, weights array<binary>, profile array<array<double>>"
    fitted = sorted(
        sample.applyInArrow(
            lambda texts: _fit_language(texts, idf, centroids, max_features), schema
        ).collect()
    )
    packed = (pair for row in fitted for pair in zip(row.features, row.weights))
    return LanguageModel(
        languages=[row.lang for row in fitted],
        idf=idf,
        centroids=Centroids.of(
            [
                (np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32))
                for indices, values in packed
            ]
        ),
        owners=np.repeat(np.arange(len(fitted)), [len(row.features) for row in fitted]),
        profiles=[np.array(row.profile) for row in fitted],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``rejected``.

    A text is rejected if its score is below ``tolerance`` times the baseline from the language's profile. Null texts,
    texts with no letters, and all texts under an empty model are labelled "und", score 0 and are rejected. Ties go to
    the first language by name. Only ``text`` is read, without truncation, so duplicate rows get the same prediction.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    predictions = nest_row(
        docs, found=_predict_language(docs.sparkSession, model, tolerance)
    )
    return unnest_row(
        predictions,
        **{name: col("found")[name] for name in ("lang_pred", "score", "rejected")},
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, tolerance)["rejected"]
    )


def compute_tfidf_vector(text: str | None, idf: np.ndarray) -> SparseVector:
    """Return a text's feature indices and L2-normalized TF-IDF weights."""
    features, counts = _count_ngrams(text)
    weights = counts.astype(np.float32) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _predict_language(
    spark: SparkSession, model: LanguageModel, tolerance: float
) -> Column:
    prepare_python_tasks(spark)
    # Broadcast plain containers so the pickled value does not depend on this package's classes.
    broadcast_model = spark.sparkContext.broadcast(
        model._asdict() | {"centroids": tuple(model.centroids)}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            **broadcast_model.value
            | {"centroids": Centroids(*broadcast_model.value["centroids"])}
        )
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(
            [local_model.classify(text, tolerance) for text in texts.to_pylist()],
            result_type,
        )

    return classify(task_text())


def _count_ngrams(text: str | None) -> SparseVector:
    """Count hashed character n-grams after lowercasing and collapsing each run of non-letters to one separator."""
    chars = code_points(f" {text or ''} ".lower())
    is_letter = np.char.isalpha(chars.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1]
    chars = (chars * is_letter)[keep_mask]
    multiplier = np.uint32(0x9E3779B1)
    unigrams = (chars + np.uint32(1)) * multiplier
    bigrams = (unigrams[:-1] ^ chars[1:]) * multiplier
    trigrams = (bigrams[:-1] ^ chars[2:]) * multiplier
    return np.unique(
        np.concatenate([unigrams[1:], bigrams, trigrams]) >> np.uint32(16),
        return_counts=True,
    )


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                doc_counts[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["documents"].to_numpy()
    return (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _fit_language(
    sample: pa.Table, idf: np.ndarray, n_centroids: int, max_features: int
) -> pa.Table:
    """Fit one language's centroids and calibrate its profile with two-fold cross-validation."""
    texts = sample.sort_by("rank")["text"].to_pylist()
    vectors = [compute_tfidf_vector(text, idf) for text in texts]
    fold_centroids = [
        Centroids.of(
            _spherical_kmeans(
                vectors[1 - fold :: 2] or vectors, n_centroids, max_features
            )
        )
        for fold in (0, 1)
    ]
    profile = {0.0: 0.0}
    for length in EXCERPT_LENGTHS:
        excerpts = enumerate(
            compute_tfidf_vector(text[max(len(text) - length, 0) // 2 :][:length], idf)
            for text in texts
        )
        if scores := [
            (len(vector[0]), fold_centroids[i % 2].nearest(vector)[1])
            for i, vector in excerpts
            if len(vector[0])
        ]:
            feature_counts, similarities = zip(*scores)
            profile[float(np.median(feature_counts))] = float(
                np.quantile(similarities, OUTLIER_SHARE)
            )
    features, weights = zip(*_spherical_kmeans(vectors, n_centroids, max_features))
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "features": [[indices.astype(np.uint16).tobytes() for indices in features]],
            "weights": [[values.tobytes() for values in weights]],
            "profile": [[list(axis) for axis in zip(*sorted(profile.items()))]],
        }
    )


def _spherical_kmeans(
    vectors: list[SparseVector], n_centroids: int, max_features: int
) -> list[SparseVector]:
    """Fit up to ``n_centroids`` unit centroids of at most ``max_features`` features, initialized round-robin."""
    assignments = [i % n_centroids for i in range(len(vectors))]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((max(assignments) + 1, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        centroids = [
            _keep_top_features(sums[cluster], max_features)
            for cluster in sorted(set(assignments))
        ]
        inverted_index, prev_assignments = Centroids.of(centroids), assignments
        if (
            assignments := [inverted_index.nearest(vector)[0] for vector in vectors]
        ) == prev_assignments:
            break
    return centroids


def _keep_top_features(weights: np.ndarray, max_features: int) -> SparseVector:
    features = np.flatnonzero(weights)
    features = features[np.argsort(-weights[features], kind="stable")[:max_features]]
    return features, weights[features] / np.linalg.norm(weights[features])
