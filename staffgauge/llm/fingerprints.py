"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021).

A k-mer (a substring of ``k`` characters) is an anchor if its minimum-hash s-mer is its first or last. Selection
depends only on the k-mer itself, so an edit only affects the anchors that overlap it, and texts with a common
substring of ``2k - s`` characters always share an anchor. A fingerprint is the Base64-encoded list of all anchors
and their positions.
"""

import base64
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from staffgauge.llm.arrays import code_points, sliding_extreme
from staffgauge.llm.frames import nest_row, prepare_python_tasks, task_text, unnest_row
from staffgauge.session import register_pickle_by_value

# Binary layout of an anchor: its hash and its distance in characters from the previous anchor.
ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])


class SyncmerConfig(NamedTuple):
    """The k-mer and s-mer lengths. Anchor density is approximately 2 / (k - s + 1)."""

    k: int = 32
    s: int = 8


def fingerprint_documents(
    docs: DataFrame,
    against: Mapping[str, Column] | None = None,
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Add a ``fingerprint`` of ``text`` and optionally compare it with other text columns in the same row.

    Each ``name`` in ``against`` adds ``<name>_fingerprint`` and ``near_<name>``, the ``compute_similarity`` score.
    Null text is treated as empty and has an empty fingerprint. A text too short to contain an anchor is hashed as a
    single anchor, so it only matches exact duplicates. Rows are processed independently: duplicates are preserved
    and IDs are ignored. A fingerprint covers the entire text, so its size grows with the text length.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    if not 0 < syncmers.s < syncmers.k <= syncmers.s + 255:
        raise ValueError("s must be positive, and k from s + 1 to s + 255")
    prepare_python_tasks(docs.sparkSession)
    against = against or {}
    output_fields = {"fingerprint": "string"}
    for name in against:
        output_fields |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def fingerprint_and_compare(text: str, *other_texts: str) -> tuple:
        doc_fingerprint = fingerprint(text, syncmers)
        other_fingerprints = [fingerprint(other, syncmers) for other in other_texts]
        return doc_fingerprint, *(
            value
            for other in other_fingerprints
            for value in (other, compute_similarity(doc_fingerprint, other))
        )

    @arrow_udf(
        ", ".join(f"`{name}` {data_type}" for name, data_type in output_fields.items())
    )
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_and_compare(*texts) for texts in batch.to_pylist()],
            pa.struct(output_fields.items()),
        )

    texts = array(task_text(), *map(task_text, against.values()))
    return unnest_row(
        nest_row(docs, found=fingerprint_batch(texts)),
        **{name: col("found")[name] for name in output_fields},
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply ``compute_similarity`` to two fingerprint columns, without the source text. Null is treated as empty."""
    register_pickle_by_value()

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null("").to_pylist(), right_batch.fill_null("").to_pylist()
        )
        return pa.array([compute_similarity(*pair) for pair in pairs], pa.float64())

    return compare(left, right)


def extract_anchors(fingerprints: Column | str) -> Column:
    """Decode a fingerprint column into arrays of ``anchor`` hash and ``position``. Null is treated as empty.

    After a join on ``anchor``, all rows from a passage shared by two texts have the same position offset.
    """
    register_pickle_by_value()

    @arrow_udf("array<struct<anchor long, position long>>")
    def decode(batch: pa.Array) -> pa.Array:
        rows = [
            list(zip(*map(np.ndarray.tolist, decode_anchors(encoded))))
            for encoded in batch.fill_null("").to_pylist()
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"anchor": pa.int64(), "position": pa.int64()}))
        )

    return decode(fingerprints)


def fingerprint(text: str | None, syncmers: SyncmerConfig = SyncmerConfig()) -> str:
    if not text:
        return ""
    k, s = syncmers
    smer_hashes = extend_rolling_hashes(code_points(text), 1, s)
    min_hashes = sliding_extreme(np.minimum, smer_hashes, k - s + 1)
    positions = np.flatnonzero(
        (smer_hashes[: len(min_hashes)] == min_hashes)
        | (smer_hashes[k - s :] == min_hashes)
    )
    packed = np.zeros(max(len(positions), 1), ANCHOR_DTYPE)
    if len(positions):
        packed["hash"], packed["gap"] = (
            extend_rolling_hashes(smer_hashes, s, k)[positions],
            positions,
        )
        packed["gap"][1:] = positions[1:] - positions[:-1]
    else:
        packed["hash"] = xxhash.xxh32_intdigest(text.encode())
    return base64.b64encode(packed.tobytes()).decode()


def extend_rolling_hashes(
    hashes: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Extend 32-bit rolling hashes from windows of ``current_width`` characters to windows of ``target_width``."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        hashes = (hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]) * np.uint32(
            0x85EBCA6B
        )
        hashes ^= hashes >> np.uint32(15)
        current_width += step
    return hashes


def decode_anchors(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a fingerprint's anchor hashes and their zero-based character positions."""
    packed = np.frombuffer(base64.b64decode(encoded), ANCHOR_DTYPE)
    return packed["hash"], packed["gap"].cumsum(dtype=np.int64)


def compute_similarity(left: str, right: str) -> float:
    """Return the Dice coefficient of two fingerprints' aligned anchors, from 0 to 1. Identical fingerprints score 1.

    Equal anchors are aligned if they have the same position, or the same position offset as a neighbouring pair.
    This counts passages that have moved while ignoring short phrases shared by chance.
    """
    if left == right:
        return 1.0
    (left_anchors, left_positions), (right_anchors, right_positions) = (
        _decode_unique_anchors(left),
        _decode_unique_anchors(right),
    )
    if not len(left_anchors) or not len(right_anchors):
        return 0.0
    right_indices = np.minimum(
        right_anchors.searchsorted(left_anchors), len(right_anchors) - 1
    )
    is_shared = right_anchors[right_indices] == left_anchors
    offsets = (right_positions[right_indices] - left_positions)[is_shared][
        left_positions[is_shared].argsort()
    ]
    is_aligned = offsets == 0
    same_offset_as_next = offsets[1:] == offsets[:-1]
    is_aligned[1:] |= same_offset_as_next
    is_aligned[:-1] |= same_offset_as_next
    return 2 * np.count_nonzero(is_aligned) / (len(left_anchors) + len(right_anchors))


def _decode_unique_anchors(encoded: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted anchor keys and their positions. Duplicate hashes are made unique with an occurrence index."""
    hashes, positions = decode_anchors(encoded)
    sorted_keys = np.sort(hashes.astype(np.int64) << 31 | positions)
    hashes = sorted_keys >> 31 << 31
    return (
        hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes),
        sorted_keys - hashes,
    )
