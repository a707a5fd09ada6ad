"""Compare pieces and their spans with the sentencepiece library. The edge-case texts are synthetic."""

import os
from functools import cache
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from staffgauge.llm import arrays, queries
from staffgauge.llm.pieces import (
    PieceModel,
    decode_ids,
    encode_texts,
    explode_pieces,
    pieces_overlapping_span,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

# Characters that the public normalization rules drop, expand, compose or map to spaces, plus some they leave unchanged.
EDGE_CASE_STRINGS = [
    *"aeA ßé▁\t\n\x00\x01\xa0　​﻿ﬁ㍿½¨ｶﾞ각̣́̈🫠�",
    "  ",
    "<ﬁ>",
    "<ﬁ>>",
    "the ",
]
NORMALIZER_FLAG_FIELDS = {"adds": 3, "collapses": 4, "marks": 5}


def encode_proto_field(field_number: int, value: bytes) -> bytes:
    size, prefix = len(value), b""
    while size > 127:
        size, prefix = size >> 7, prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + prefix + bytes([size]) + value


def piece(text: str, kind: int = 1) -> bytes:
    return encode_proto_field(
        1, encode_proto_field(1, text.encode()) + bytes([3 << 3, kind])
    )


def encode_normalizer_spec(rule_name: str, **flags: bool) -> bytes:
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    return encode_proto_field(
        3,
        spec
        + b"".join(
            bytes([NORMALIZER_FLAG_FIELDS[name] << 3, enabled])
            for name, enabled in flags.items()
        ),
    )


@cache
def model_file(name: str) -> bytes:
    """Return the serialized public model or a named variant. Later protobuf fields override earlier ones."""
    public_model = (
        Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL
    ).read_bytes()
    default_spec = encode_normalizer_spec(
        "nmt_nfkc", adds=True, collapses=True, marks=True
    )
    minimal_vocab = (
        piece("<unk>", 2)
        + piece("<s>", 3)
        + piece("</s>", 3)
        + b"".join(map(piece, ["▁", "a", "▁a", "e"]))
    )
    return {
        "public": public_model,
        "usual rules": public_model + default_spec,
        "folded case, all spaces": public_model
        + encode_normalizer_spec("nfkc_cf", adds=False, collapses=False, marks=True),
        "unmarked spaces": public_model
        + encode_normalizer_spec("nfkc", adds=True, collapses=True, marks=False),
        "reserved symbols": public_model
        + default_spec
        + piece("<ﬁ>", 4)
        + piece("<ﬁ>>", 4),
        "space comes last": public_model
        + default_spec
        + encode_proto_field(2, b"\xc0\x01\x01"),
        "unknown pieces": minimal_vocab
        + default_spec
        + encode_proto_field(2, bytes([3 << 3, 2])),
        "unigram across words": minimal_vocab + piece("a▁a") + default_spec,
    }[name]


@cache
def parsed(name: str) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel.parse(model_file(name)), SentencePieceProcessor(
        model_proto=model_file(name)
    )


MODELS = [
    "public",
    "usual rules",
    "folded case, all spaces",
    "unmarked spaces",
    "reserved symbols",
    "space comes last",
    "unknown pieces",
    "unigram across words",
]


def encode_with_library(
    processor: SentencePieceProcessor, text: str | None
) -> tuple[list, list, list]:
    encoding = processor.encode(
        text or "", out_type="offset_mapping", return_bytes=True
    )
    return (
        encoding["ids"],
        [start for start, _ in encoding["offsets"]],
        [end for _, end in encoding["offsets"]],
    )


@pytest.mark.parametrize("name", MODELS)
@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")
    ).map("".join)
)
def test_normalization_and_offsets_match_sentencepiece(name, text):
    model, processor = parsed(name)
    expected, char_offsets = processor.normalize(text, with_offsets=True)
    normalized, byte_offsets = model.normalizer.align(text.encode())
    assert normalized.decode() == expected
    if expected:
        boundary_offsets = byte_offsets[
            [len(expected[:i].encode()) for i in range(len(expected) + 1)]
        ]
        assert list(boundary_offsets) == [len(text[:i].encode()) for i in char_offsets]


@pytest.mark.parametrize("name", MODELS)
def test_ids_spans_and_decoding_match_sentencepiece(spark, name, monkeypatch):
    monkeypatch.setattr(arrays, "PORTION_BYTES", 700)
    rng, (model, processor) = Random(name), parsed(name)
    texts = [
        None,
        "",
        " ",
        "\x01",
        *(
            "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(1, 30)))
            for _ in range(400)
        ),
    ]
    encoded_df = encode_texts(make_corpus(spark, enumerate(texts)), model).withColumn(
        "text", decode_ids("ids", model)
    )
    expected_encodings = [encode_with_library(processor, text) for text in texts]
    assert_same_rows(
        encoded_df,
        [
            (doc_id, processor.decode(encoding[0]), *encoding)
            for doc_id, encoding in enumerate(expected_encodings)
        ],
    )


def test_encodes_very_long_texts_and_words_without_truncation(spark):
    model, processor = parsed("public")
    texts = [generate_text(Random(0), 800_000), "ab" * 100_000, " " * 50_000]
    encoded_df = encode_texts(make_corpus(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert collect_rows(encoded_df.select("ids", "starts", "ends")) == [
        encode_with_library(processor, text) for text in texts
    ]


def test_bos_and_eos_ids_have_empty_spans(spark):
    model, processor = parsed("usual rules")
    docs = make_corpus(spark, [(1, "  a "), (1, "  a "), (None, None)])
    expected_row = (1, "  a ", [1, *processor.encode("a"), 2], [2, 2, 3], [2, 3, 3])
    expected = [expected_row, expected_row, (None, None, [1, 2], [0, 0], [0, 0])]
    assert_same_rows(encode_texts(docs, model, add_start=True, add_end=True), expected)


def test_pieces_map_to_original_text(spark):
    encoded_df = encode_texts(
        make_corpus(spark, [(7, "ﬁne　 ｃａｔ🫠")]), parsed("usual rules")[0]
    )
    surfaces = [
        surface for *_, surface in sorted(collect_rows(explode_pieces(encoded_df)))
    ]
    assert surfaces == ["ﬁne", "　 ｃａｔ", "", "", "", "🫠"]
    spans = [(0, 3), (3, 12), (18, 22), (5, 5)]
    overlaps_df = encoded_df.select(
        *(
            pieces_overlapping_span(lit(start), lit(end)).alias(f"{start}")
            for start, end in spans
        )
    )
    assert collect_rows(overlaps_df) == [([0], [0, 1], [2, 3, 4, 5], [])]


def test_invalid_id_lists_decode_to_null(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<long>",
        enumerate([None, [264, None], [32_000], [-1], [], [264, 2]]),
    )
    decoded_df = ids_df.select("n", decode_ids("ids", parsed("public")[0]))
    assert_same_rows(decoded_df, enumerate([None, None, None, None, "", "a"]))


def test_invalid_utf8_colliding_columns_and_empty_input(spark):
    model, processor = parsed("public")
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    encoded_df = encode_texts(
        with_colliding_columns(invalid_utf8_df, "pieces", "IDS"), model
    )
    assert_colliding_columns_preserved(encoded_df)
    assert collect_rows(encoded_df.select("pieces", "ids")) == [
        ("mine", processor.encode("a�b"))
    ]
    assert (
        collect_rows(explode_pieces(encode_texts(make_corpus(spark, []), model))) == []
    )


def test_sample_round_trip_matches_sentencepiece_without_shuffle(
    spark, sample_dir, sample_texts, capsys
):
    processor, expected = parsed("public")[1], []
    for doc_id, text in sample_texts.items():
        ids = processor.encode(text or "", add_eos=True)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    result = queries.piece_round_trip(spark, sample_dir)
    assert_same_rows(result, expected)
    result.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("[encode(") == 1
        and "decode(encode(" not in plan
    )
