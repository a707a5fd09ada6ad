"""Passage deduplication using content-defined chunking with a gear rolling hash.

A chunk boundary is placed wherever the gear hash is the minimum of ``max_chunk`` consecutive hashes. Boundaries depend
only on nearby characters, so a passage is chunked the same way at any position. Unlike bit-mask chunking, this bounds
the chunk size, which guarantees that every duplicate of ``min_span + 2 * max_chunk + 16`` characters is detected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
)

from staffgauge.llm.arrays import code_points, mix64, sliding_extreme
from staffgauge.llm.frames import (
    nest_row,
    checkpoint_phase,
    doc_id_key,
    prepare_python_tasks,
    task_text,
    unnest_row,
)
from staffgauge.operators.joins import join_splittable

# The hash is h = (h << 1) + GEAR_TABLE[character] in 16 bits, so a character is shifted out after 16 steps.
GEAR_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, 4097, dtype=np.uint64)).astype(np.uint16)


class ChunkingConfig(NamedTuple):
    """Chunks average half of ``max_chunk`` characters. Duplicates shorter than ``min_span`` are kept as common phrases."""

    max_chunk: int = 64
    min_span: int = 100


def drop_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from ``text`` each run of duplicate chunks that is at least ``min_span`` characters long.

    A chunk is a duplicate if it occurs in a document with a smaller ID or earlier in the same text, so first
    occurrences are kept. Words at the ends of a run are kept intact. Adds ``removed_chars`` and ``removed_spans``,
    whose ``start`` (inclusive) and ``end`` (exclusive) are zero-based character offsets into the original text.

    Null and empty texts are unchanged. Null IDs sort last. Rows that share an ID are not deduplicated against each
    other, so duplicate rows get the same result. Texts are chunked in full regardless of length.
    Other columns are preserved unless overwritten by an added column. Empty input returns no rows.
    """
    if min(config) < 1:
        raise ValueError("max_chunk and min_span must be positive")
    prepare_python_tasks(docs.sparkSession)

    def compute_chunk_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                np.unique(chunk_text(text, config.max_chunk)[1])
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "digests": pa.array(digests, pa.list_(pa.int64())),
                }
            )

    @arrow_udf("text string, spans array<struct<start long, end long>>")
    def deduplicate_texts(texts: pa.Array, duplicate_digests: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        pairs = zip(texts.to_pylist(), duplicate_digests.to_pylist())
        rows = [
            _remove_duplicate_spans(text, digests or [], config)
            for text, digests in pairs
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    texts = docs.select(doc_id_key().alias("doc"), task_text().alias("text"))
    doc_digests = checkpoint_phase(
        texts.mapInArrow(compute_chunk_digests, "doc long, digests array<long>"),
        "chunks",
    )
    duplicates = checkpoint_phase(
        _find_duplicate_digests(
            doc_digests.select("doc", explode("digests").alias("digest"))
        ),
        "seen-chunks",
    )
    joined = nest_row(docs, doc=doc_id_key()).join(duplicates, "doc", "left")
    return unnest_row(
        joined.withColumn("cut", deduplicate_texts(task_text("row.text"), "seen")),
        text=coalesce("cut.text", "row.text"),
        removed_chars=expr(
            "aggregate(cut.spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed_spans=col("cut.spans"),
    )


def compute_gear_hashes(char_codes: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each character, vectorised over all positions by doubling the window."""
    hashes = GEAR_TABLE.take(char_codes & np.uint32(len(GEAR_TABLE) - 1))
    window_size = 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def chunk_text(text: str, max_chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's chunk boundaries, from 0 to its length, and the digest of each chunk.

    Each digest also covers the gear window preceding the chunk, so very short chunks do not match by chance.
    """
    char_codes = code_points(text)
    hashes = compute_gear_hashes(char_codes)
    is_boundary = np.zeros(len(char_codes) + 1, bool)
    if len(char_codes) >= max_chunk:
        padding = np.zeros(max_chunk - 1, np.uint16)
        minima = np.concatenate(
            [padding, sliding_extreme(np.minimum, hashes, max_chunk), padding]
        )
        is_boundary[1:] = sliding_extreme(np.maximum, minima, max_chunk) == hashes
    is_boundary[0] = is_boundary[-1] = True
    boundaries = np.flatnonzero(is_boundary)
    data = char_codes.tobytes()
    starts = (np.maximum(boundaries[:-1] - GEAR_WINDOW, 0) * 4).tolist()
    ends = (boundaries[1:] * 4).tolist()
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in zip(starts, ends)
    ]
    return boundaries, np.array(digests, np.uint64).view(np.int64)


def _find_duplicate_digests(doc_digests: DataFrame) -> DataFrame:
    """For each ``doc``, collect the digests that also occur in an earlier document."""
    shared_digests = (
        doc_digests.groupBy("digest")
        .agg(F.min("doc").alias("first"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = join_splittable(
        doc_digests, shared_digests.hint("merge"), "digest"
    ).filter("doc > first")
    return duplicates.groupBy("doc").agg(collect_set("digest").alias("seen"))


def _remove_duplicate_spans(
    text: str, duplicate_digests: list[int], config: ChunkingConfig
) -> tuple[str | None, list[tuple[int, int]]]:
    """Return the deduplicated text (None if unchanged) and the removed spans."""
    boundaries, digests = chunk_text(text, config.max_chunk)
    seen = set(duplicate_digests)
    is_duplicate = [False]
    for digest in digests.tolist():
        is_duplicate.append(digest in seen)
        seen.add(digest)
    runs = (
        boundaries[np.flatnonzero(np.diff([*is_duplicate, False]))]
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        _snap_to_word_boundaries(text, start, end)
        for start, end in runs
        if end - start >= config.min_span
    ]
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        if spans
        else None
    ), spans


def _snap_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Move each end of a span inward to the nearest word start, if one lies within a quarter of the span's length."""

    def find_word_start(positions: range) -> int:
        return next(
            (
                pos
                for pos in positions
                if pos in (0, len(text)) or text[pos - 1].isspace()
            ),
            positions.start,
        )

    max_shift = (end - start) // 4
    return find_word_start(range(start, start + max_shift)), find_word_start(
        range(end, end - max_shift, -1)
    )
