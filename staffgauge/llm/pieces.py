"""SentencePiece tokenization that maps every piece to its byte offsets in the original text.

Text is normalised by longest-prefix matching against the model's compiled character map, recording the source
offset of every output byte. The model then tokenizes the normalised text with its own normaliser disabled, and the
piece boundaries are mapped back to source offsets. Encoding runs within each partition and needs no shuffle.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    explode,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from staffgauge.llm.arrays import iter_text_batches
from staffgauge.llm.frames import nest_row, prepare_python_tasks, task_text, unnest_row
from staffgauge.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer
from staffgauge.session import register_pickle_by_value

# Protobuf field numbers in a model file: top-level fields, then those of a piece, the trainer and the normaliser.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _KIND = 1, 3
_MODEL_TYPE, _SPACE_COMES_LAST = 3, 24
_CHARACTER_MAP, _SPACE_SWITCHES = 2, (3, 4, 5)
# Protobuf enum values for two piece types and the BPE model type.
_RESERVED, _BYTE = 4, 6
_BPE = 2


class PieceModel(NamedTuple):
    """A serialized model, a copy ``without_normalizer``, and the size of each piece in bytes of normalised text.

    ``by_word`` is true when no merge can cross a word boundary, so a word is tokenized the same way in any context.
    """

    serialized: bytes
    without_normalizer: bytes
    normalizer: Normalizer
    piece_sizes: np.ndarray
    by_word: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local ``.model`` file. The model is serialized with the tasks, so executors do not need the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        fields = list(_fields(serialized))
        pieces = [
            _parse_field_values(value)
            for number, value, _ in fields
            if number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            _parse_field_values(b"".join(v for n, v, _ in fields if n == number))
            for number in (_TRAINER, _NORMALIZER)
        )
        normalizer = Normalizer(
            CharacterMap.parse(normalizer_spec.get(_CHARACTER_MAP, b"")),
            [piece[_TEXT] for piece in pieces if piece.get(_KIND) == _RESERVED],
            *(bool(normalizer_spec.get(flag, True)) for flag in _SPACE_SWITCHES),
            bool(trainer_spec.get(_SPACE_COMES_LAST)),
        )
        disabled_flags = b"".join(bytes([flag << 3, 0]) for flag in _SPACE_SWITCHES)
        without_normalizer = b"".join(
            raw_field for number, _, raw_field in fields if number in (_PIECE, _TRAINER)
        )
        without_normalizer += (
            bytes([_NORMALIZER << 3 | 2, len(disabled_flags)]) + disabled_flags
        )
        vocab = [piece[_TEXT].decode() for piece in pieces]
        splits_on_words = "▁" in vocab and not any(
            "▁" in text.lstrip("▁") for text in vocab
        )
        sizes = np.array(
            [1 if piece.get(_KIND) == _BYTE else len(piece[_TEXT]) for piece in pieces],
            np.int32,
        )
        return cls(
            serialized,
            without_normalizer,
            normalizer,
            sizes,
            splits_on_words and trainer_spec.get(_MODEL_TYPE) == _BPE,
        )


def encode_texts(
    docs: DataFrame, model: PieceModel, add_start: bool = False, add_end: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding the piece ``ids`` and their UTF-8 byte offsets as ``starts`` and ``ends``.

    The IDs match the sentencepiece library's output without sampling. Spans are contiguous. When one character
    produces several pieces, the last one spans its bytes and the others have empty spans, as do BOS and EOS.

    Null text is treated as empty and produces only BOS and EOS, if requested. Invalid UTF-8 bytes are replaced
    first. Text is never truncated, and duplicate rows are encoded identically. Input columns are preserved unless
    an output column has the same name. Empty input returns no rows.
    """
    processor = SentencePieceProcessor(model_proto=model.serialized)
    bos_ids = [processor.bos_id()] * add_start
    eos_ids = [processor.eos_id()] * add_end
    if -1 in bos_ids + eos_ids:
        raise ValueError("The model lacks the start or end piece")

    @arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = SentencePieceProcessor(model_proto=model.without_normalizer)
        return (
            _encode_batch(texts, model, tokenizer, bos_ids, eos_ids)
            for batch in batches
            for texts in iter_text_batches(batch)
        )

    prepare_python_tasks(docs.sparkSession)
    encoded = nest_row(docs, pieces=encode(task_text().cast("binary")))
    return unnest_row(
        encoded, **{name: col("pieces")[name] for name in ("ids", "starts", "ends")}
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of IDs to text. Return null if the array is null or contains a null or out-of-range ID."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.serialized)

        def decode_row(row: pa.ListScalar) -> str | None:
            values = row.values.to_numpy(zero_copy_only=False)
            return (
                processor.decode(values.tolist())
                if ((values >= 0) & (values < len(processor))).all()
                else None
            )

        return (
            pa.array(
                [decode_row(row) if row.is_valid else None for row in batch],
                pa.string(),
            )
            for batch in batches
        )

    register_pickle_by_value()
    return decode(ids)


def explode_pieces(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_texts`` output to one row per piece: ``doc_id``, ``position``, ``id``, span and ``surface``."""
    source = encoded.select(
        "doc_id", "ids", "starts", "ends", explode(F.array(task_text().cast("binary")))
    )
    piece_sql = """struct(at AS position, id, starts[at] AS start, ends[at] AS end,
        string(substr(col, starts[at] + 1, ends[at] - starts[at])) AS surface)"""
    return source.selectExpr(
        "doc_id", f"inline(transform(ids, (id, at) -> {piece_sql}))"
    )


def pieces_overlapping_span(start: Column, end: Column) -> Column:
    """Return the positions of the pieces in an ``encode_texts`` row that overlap a character-aligned byte span.

    Use this to map a label or loss mask from text to IDs. A piece with an empty span belongs to the next character.
    """

    def position_if_overlapping(piece_end: Column, index: Column) -> Column:
        piece_start = col("starts")[index]
        return when(
            (start < end)
            & (piece_start < end)
            & ((piece_end > start) | (piece_start >= start)),
            index,
        )

    return array_compact(transform("ends", position_if_overlapping))


def _encode_batch(
    texts: pa.Array,
    model: PieceModel,
    tokenizer: SentencePieceProcessor,
    bos_ids: list[int],
    eos_ids: list[int],
) -> pa.StructArray:
    normalized_texts, source_offsets = zip(
        *map(model.normalizer.align, texts.to_pylist())
    )
    text_offsets = np.cumsum([0, *map(len, normalized_texts)])
    source_offsets = np.concatenate(source_offsets)
    ids, sizes = _segment_texts(
        b"".join(normalized_texts), text_offsets, model, tokenizer
    )
    list_offsets = np.searchsorted(np.cumsum(sizes), text_offsets, side="right")
    insert_indices = np.repeat(
        np.column_stack([list_offsets[:-1], list_offsets[1:]]),
        [len(bos_ids), len(eos_ids)],
        axis=1,
    ).ravel()
    ids = np.insert(ids, insert_indices, (bos_ids + eos_ids) * len(texts))
    sizes = np.insert(sizes, insert_indices, 0)
    list_offsets += np.arange(len(list_offsets)) * len(bos_ids + eos_ids)
    # Each text has one more source offset than it has normalised bytes.
    ends = np.cumsum(sizes) + np.repeat(np.arange(len(texts)), np.diff(list_offsets))
    columns = {
        "ids": ids,
        "starts": source_offsets[ends - sizes],
        "ends": source_offsets[ends],
    }
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)
        for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _segment_texts(
    normalized: bytes,
    text_offsets: np.ndarray,
    model: PieceModel,
    tokenizer: SentencePieceProcessor,
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece IDs and sizes for the texts delimited by ``text_offsets``, tokenizing each distinct word once."""
    data = np.frombuffer(normalized, np.uint8)
    is_boundary = np.zeros(len(normalized) + 1, bool)
    if model.by_word:
        is_boundary[:-3] = (
            (data[:-2] == SPACE_MARK[0])
            & (data[1:-1] == SPACE_MARK[1])
            & (data[2:] == SPACE_MARK[2])
        )
        is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(normalized)
    )
    dict_encoded = words.dictionary_encode()
    pieces = pa.array(
        tokenizer.encode(dict_encoded.dictionary.to_pylist(), num_threads=1),
        pa.large_list(pa.int32()),
    )
    sizes = model.piece_sizes[pieces.values]
    if len(
        unknown_indices := np.flatnonzero(
            pieces.values.to_numpy() == tokenizer.unk_id()
        )
    ):
        # The size of an unknown piece is the byte length of its surface text.
        surfaces_by_word = tokenizer.encode(
            dict_encoded.dictionary.to_pylist(), out_type=str, num_threads=1
        )
        surfaces = [piece for word in surfaces_by_word for piece in word]
        sizes[unknown_indices] = [
            len(surfaces[index].encode()) for index in unknown_indices
        ]
    per_word_arrays = pieces, pa.LargeListArray.from_arrays(pieces.offsets, sizes)
    return tuple(
        array.take(dict_encoded.indices).flatten().to_numpy()
        for array in per_word_arrays
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    end = 0
    while (start := end) < len(message):
        tag, end = _read_varint(message, start)
        if tag & 7 == 0:
            value, end = _read_varint(message, end)
        else:
            size, end = (
                _read_varint(message, end)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], end)
            )
            value, end = message[end : end + size], end + size
        yield tag >> 3, value, message[start:end]


def _parse_field_values(message: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _fields(message)}


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end
