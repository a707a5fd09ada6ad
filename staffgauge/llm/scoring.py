"""Text scoring with prediction by partial matching (Cleary and Witten, 1984; escape method C, Moffat, 1990).

The context trie is stored as a table. Each key packs a byte and its preceding context into one integer, so a bit
shift gives a node's parent and a bit mask gives its lower-order context. The trie is built from all training text and
is never pruned, collected or broadcast. The same table stores word counts under negative keys as a unigram baseline.

Both models split text into words, lowercase A-Z, separate the words by one space and append an end-of-text marker.
"""

from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
)

from staffgauge.llm.arrays import RaggedArray, split_words, hash_words
from staffgauge.llm.frames import checkpoint_phase, prepare_python_tasks, task_text
from staffgauge.llm.stripes import (
    RESPONSE_SCHEMA,
    FANOUT,
    STRIPE_BYTES,
    Stripes,
    pack_responses,
    get_text_array,
    unpack,
)

ALPHABET_SIZE = 256
# This byte never occurs in valid UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY_BYTE = 0xFF
WORD_FLAG = END_OF_TEXT = -(2**63)
# Keys are bucketed by their remainder modulo this prime, which Spark and NumPy compute identically.
HASH_PRIME = 2_654_435_761


class CorpusCounts(NamedTuple):
    """The frequency ``n`` of each ``key``: a word or ``order + 1`` bytes. Counts are additive across corpora."""

    counts: DataFrame
    order: int


def count_corpus(training_docs: DataFrame, order: int = 4) -> CorpusCounts:
    """Count words and n-grams of ``order + 1`` bytes. Null text is treated as empty; duplicate rows all count."""
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in _keys(batch["text"], order):
                yield pa.record_batch(
                    list(np.unique(keys.values, return_counts=True)), ["key", "n"]
                )

    prepare_python_tasks(training_docs.sparkSession)
    partial_counts = training_docs.select(task_text().alias("text")).mapInArrow(
        count_keys, "key long, n long"
    )
    return CorpusCounts(
        checkpoint_phase(
            partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts"
        ),
        order,
    )


def score_documents(
    docs: DataFrame,
    model: CorpusCounts,
    stripe_bytes: int = STRIPE_BYTES,
    fan: int = FANOUT,
) -> DataFrame:
    """Return each row's ``doc_id``, PPM ``score`` (log10 probability of the text) and equivalent ``bits_per_byte``.

    ``base_score`` is a unigram baseline with add-0.5 smoothing, in which all unknown words share one count. It covers
    the text's ``n_tokens`` (words plus the end-of-text marker), of which ``n_known`` occur among the ``train_tokens``.

    Null text is treated as empty, so only its end-of-text marker is scored. Duplicate rows and rows with a null ID
    are each scored, and other columns are ignored. Text is never truncated. Empty input returns no rows, and a model
    trained on empty input assigns every byte a probability of 1/256.
    """
    stripes = Stripes.deal(docs, stripe_bytes, fan)
    order = model.order
    num_buckets = stripes.route.buckets
    responses = stripes.route.relay(
        stripes.ask(lambda texts: _build_lookup_requests(texts, order, num_buckets)),
        lambda questions: _resolve_lookup_requests(questions, model, num_buckets),
        lambda keys: keys % HASH_PRIME % num_buckets,
        (np.int64, np.float64),
    )
    doc_totals = stripes.receive(
        responses,
        np.float64,
        lambda stripe, response_values: _aggregate_scores(
            stripe, response_values, order, num_buckets
        ),
        "doc_id long, n_tokens long, n_known long, gain double, n_bytes long, score double",
    )
    train_tokens, vocab_size = (
        model.counts.filter("key < 0")
        .agg(coalesce(F.sum("n"), lit(0)), count("*"))
        .first()
    )
    unknown_log_prob = log10(0.5 / (train_tokens + 0.5 * (vocab_size + 1)))
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("gain") + col("n_tokens") * unknown_log_prob).alias("base_score"),
        "score",
        expr("-score / log10(2) / n_bytes AS bits_per_byte"),
    )


def log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of the last byte of each ``key`` from the training counts ``n``, which may be zero.

    Within a context, a seen byte's ``weight`` is its count, the escape weight is the number of distinct seen bytes,
    and ``mass`` is their sum. Unseen bytes split the escape weight in proportion to their weights in the next
    lower-order context, whose mass excludes the bytes seen in this one. Every window partition and every join key
    has at most 256 rows.
    """
    levels = [ngrams]
    for length in range(order, 0, -1):
        levels.append(
            levels[-1]
            .groupBy((col("key") % ALPHABET_SIZE**length).alias("key"))
            .agg(F.sum("n").alias("n"))
        )
    lower_order = ngrams.sparkSession.range(1).selectExpr(
        "id AS suffix", "1D AS weight_below", f"{ALPHABET_SIZE}D AS mass_below"
    )
    context_window = Window.partitionBy("context")
    escape_weight = greatest(count_if(col("n") > 0).over(context_window), lit(1))
    excluded_mass = F.sum(expr("if(n > 0, weight_below, 0)")).over(context_window)
    backoff_weight = (
        escape_weight * col("weight_below") / (col("mass_below") - excluded_mass)
    )
    for length, level in enumerate(reversed(levels)):
        nodes = level.withColumns(
            {
                "suffix": col("key") % ALPHABET_SIZE**length,
                "context": shiftright("key", 8),
            }
        )
        weighted = nodes.join(lower_order, "suffix").select(
            "key",
            when(col("n") > 0, col("n")).otherwise(backoff_weight).alias("weight"),
            (F.sum("n").over(context_window) + escape_weight).alias("mass"),
        )
        lower_order = weighted.toDF("suffix", "weight_below", "mass_below")
    return weighted.selectExpr("key", "log10(weight / mass) AS value")


def _keys(texts: pa.Array, order: int) -> tuple[RaggedArray, RaggedArray]:
    """Return the token keys and byte n-gram keys of each text."""
    words = split_words(texts)
    hashes = hash_words(words)
    tokens = np.insert(
        hashes.values.view(np.int64) | WORD_FLAG, hashes.offsets()[1:], END_OF_TEXT
    )
    return RaggedArray(tokens, hashes.lengths + 1), _byte_ngrams(words, order)


def _byte_ngrams(words: pa.ListArray, order: int) -> RaggedArray:
    """Return one n-gram key per byte of each text, plus one for its end-of-text marker."""
    joined = (
        pc.binary_join(words, pa.scalar(" ", words.type.value_type))
        .cast(pa.large_binary())
        .to_pylist()
    )
    lengths = np.array([len(text) + 1 for text in joined], np.int64)
    boundary = bytes([BOUNDARY_BYTE])
    data = boundary * 7 + boundary.join(joined) + boundary
    # View the buffer as overlapping big-endian 64-bit integers, one ending at each byte.
    keys = RaggedArray(
        np.ndarray(lengths.sum(), ">i8", data, strides=1)
        & (ALPHABET_SIZE ** (order + 1) - 1),
        lengths,
    )
    starts = keys.offsets()[:-1]
    for position in range(order):
        keys.values[starts[lengths > position] + position] |= ALPHABET_SIZE ** (
            order + 1
        ) - ALPHABET_SIZE ** (position + 1)
    return keys


def _argsort_by_bucket(distinct_keys: np.ndarray, num_buckets: int) -> np.ndarray:
    key_order = np.argsort(distinct_keys)
    return key_order[
        np.argsort(
            (distinct_keys[key_order] % HASH_PRIME % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            ),
            kind="stable",
        )
    ]


def _build_lookup_requests(
    texts: pa.Array, order: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys = np.concatenate(
        [pc.unique(pa.array(keys.values)) for keys in _keys(texts, order)]
    )
    sorted_keys = distinct_keys[_argsort_by_bucket(distinct_keys, num_buckets)]
    return sorted_keys % HASH_PRIME % num_buckets, sorted_keys


def _resolve_lookup_requests(
    questions: DataFrame, model: CorpusCounts, num_buckets: int
) -> DataFrame:
    """Look up the requested keys. Each bucket receives only the entries requested from it, regardless of model size."""
    questions = checkpoint_phase(questions, "scored-keys")
    requested_keys = checkpoint_phase(
        questions.groupBy("bucket").applyInArrow(_distinct_request_keys, "key long"),
        "asked-keys",
    )
    ngrams = model.counts.unionByName(requested_keys.withColumn("n", lit(0))).filter(
        "key >= 0"
    )
    trie = checkpoint_phase(ngrams.groupBy("key").agg(F.sum("n").alias("n")), "trie")
    word_gains = model.counts.filter("key < 0").selectExpr(
        "key", "log10(2 * n + 1) AS value"
    )
    entries = (
        log_probabilities(trie, model.order)
        .unionByName(word_gains)
        .join(requested_keys.hint("merge"), "key", "left_semi")
    )
    entries_by_bucket = entries.withColumn(
        "bucket", pmod("key", lit(HASH_PRIME)) % num_buckets
    ).groupBy("bucket")
    return (
        questions.groupBy("bucket")
        .cogroup(entries_by_bucket)
        .applyInArrow(_look_up_entries, RESPONSE_SCHEMA)
    )


def _distinct_request_keys(questions: pa.Table) -> pa.Table:
    return pa.table(
        {"key": pc.unique(pa.array(unpack(questions["keys"], np.int64).values))}
    )


def _look_up_entries(questions: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up one bucket's keys in ``entries``. Only unknown words can be missing, and their gain defaults to 0."""
    keys = unpack(questions["keys"], np.int64)
    values = entries["value"].take(
        pc.index_in(pa.array(keys.values), entries["key"].combine_chunks())
    )
    return pack_responses(
        questions, RaggedArray(values.fill_null(0).to_numpy(), keys.lengths)
    )


def _aggregate_scores(
    stripe: pa.Table, response_values: np.ndarray, order: int, num_buckets: int
) -> pa.Table:
    tokens, ngrams = _keys(get_text_array(stripe), order)
    encoded_tokens, encoded_ngrams = (
        pa.array(keys.values).dictionary_encode() for keys in (tokens, ngrams)
    )
    values = np.empty_like(response_values)
    values[
        _argsort_by_bucket(
            np.concatenate([encoded_tokens.dictionary, encoded_ngrams.dictionary]),
            num_buckets,
        )
    ] = response_values
    word_gains = values.take(encoded_tokens.indices)
    log_probs = values[len(encoded_tokens.dictionary) :].take(encoded_ngrams.indices)
    return pa.table(
        {
            "doc_id": stripe["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": np.add.reduceat(
                word_gains > 0, tokens.offsets()[:-1], dtype=np.int64
            ),
            "gain": np.add.reduceat(word_gains, tokens.offsets()[:-1]),
            "n_bytes": ngrams.lengths,
            "score": np.add.reduceat(log_probs, ngrams.offsets()[:-1]),
        }
    )
