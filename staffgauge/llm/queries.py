"""Corpus operators configured with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``benchmark.parquet`` and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2

from staffgauge.llm.chats import build_conversations
from staffgauge.llm.contamination import mark_contamination
from staffgauge.llm.fingerprints import fingerprint_documents
from staffgauge.llm.frames import with_next_text
from staffgauge.llm.jaccard import cluster_near_duplicates
from staffgauge.llm.language import fit_languages, identify_languages
from staffgauge.llm.lines import drop_repeated_lines
from staffgauge.llm.manifest import verify_manifest, build_manifest
from staffgauge.llm.mixing import Margin, Mixture, sample_mixture, token_count
from staffgauge.llm.negatives import mine_hard_negatives
from staffgauge.llm.passages import drop_repeated_passages
from staffgauge.llm.pieces import PieceModel, decode_ids, encode_texts
from staffgauge.llm.scoring import count_corpus, score_documents
from staffgauge.llm.sharding import HashRing, assign_shards
from staffgauge.llm.topics import Topics

TRAINING_RING = HashRing(shards=16)
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mixture() -> Mixture:
    """Return a mixture that samples half the tokens, upweighting underrepresented topics, languages and sources."""
    margins = [
        Margin(Topics(), smoothing=0.3),
        Margin("lang", smoothing=0.7),
        Margin("source", smoothing=0.5),
    ]
    return Mixture(margins, volume=0.5)


def in_fold(fold: int) -> Column:
    """Return whether a document's ID hashes to the given fold, out of five. Rows with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard similarity of at least 0.75)."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def fingerprint_calibration(docs: DataFrame, edit_expr: Column) -> DataFrame:
    """Fingerprint each document and compute its similarity to an edited copy and to the next, unrelated document.

    A near-duplicate threshold should fall between the two similarities. ``edit_expr`` may reference ``text``,
    ``n_chars`` and ``next_text``.
    """
    texts = (
        with_next_text(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .withColumn("edited", edit_expr)
    )
    compared = fingerprint_documents(
        texts, against={"edited": col("edited"), "next": col("next_text")}
    )
    digest = sha2("edited", 256).alias("edited_sha256")
    return compared.select(
        "doc_id",
        "n_chars",
        digest,
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return drop_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four folds. ``held_out`` flags the remaining fold."""
    docs = read_table(spark, data_dir)
    model = fit_languages(docs.filter(~in_fold(0)))
    return identify_languages(
        docs.select("doc_id", in_fold(0).alias("held_out"), "text"), model
    ).drop("text")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for ``training_mixture``, adding topic, token count and sampling probability (``rate``)."""
    return sample_mixture(read_table(spark, data_dir), training_mixture()).withColumn(
        "n_tokens", token_count()
    )


def chat_transcripts(messages: DataFrame) -> DataFrame:
    """Render each conversation as ChatML in reply order, with quotes removed and up to 1,000 messages per row."""
    return build_conversations(messages, part_messages=1000)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, for 16 shards whose row counts differ by at most one."""
    entries = read_table(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "text",
    )
    return (
        assign_shards(entries, TRAINING_RING)
        .drop("text")
        .withColumn("grown_shard", lit(None).cast("int"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return drop_repeated_passages(read_table(spark, data_dir).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with PPM and unigram models trained on four folds. ``held_out`` flags the remaining fold."""
    docs = read_table(spark, data_dir)
    scores = score_documents(docs, count_corpus(docs.filter(~in_fold(1))))
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the IDs of the matching benchmark items."""
    marked = mark_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count, digests of the IDs and decoded text, and span size.

    PIECE_MODEL is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    model = PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    encoded = encode_texts(
        read_table(spark, data_dir).select("doc_id", "text"), model, add_end=True
    )
    return encoded.select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256"),
        sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
        expr("bigint(element_at(ends, -1) - starts[0]) AS spanned_bytes"),
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine triples for every fiftieth ID: five positives, each with three hard negatives drawn from all rows."""
    return mine_hard_negatives(embeddings, col("vec_id") % 50 == 0)


def manifest_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Build the Merkle manifest of ``docs`` and verify each document's row in ``replica`` with its inclusion proof."""
    proof_digest_sql = "sha2(concat_ws('', transform(proof, step -> step.before || step.after)), 256) AS proof_sha256"
    audited = verify_manifest(build_manifest(docs), replica)
    return audited.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof_digest_sql, "folded_root", "verified"
    )
