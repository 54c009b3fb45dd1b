"""Tests for the pretrained encoder, using a stub model in which synonyms share an embedding."""

import numpy as np
import pytest

from cropmart import tables
from cropmart.plans import questions
from tests.support import to_sorted_tuples, write_inputs

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKEN_TO_AXIS = {"[UNK]": 0, "chuva": 1, "rain": 1, "preço": 2, "price": 2}


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, avoiding a test dependency on ``onnx``."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(field_number, value) for field_number, value in fields)


def build_lookup_model() -> bytes:
    """Build a serialized ONNX model with one Gather node that maps token IDs to embeddings."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: bytes, elem_type: int, *dims: int | bytes) -> bytes:
        shape = encode_protobuf(
            *(
                (1, encode_protobuf((1 if isinstance(dim, int) else 2, dim)))
                for dim in dims
            )
        )
        return encode_protobuf(
            (1, name),
            (2, encode_protobuf((1, encode_protobuf((1, elem_type), (2, shape))))),
        )

    embeddings = np.eye(384, dtype="<f4")[list(TOKEN_TO_AXIS.values())]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"rows"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                (1, len(embeddings)),
                (1, 384),
                (2, float_type),
                (8, b"rows"),
                (9, embeddings.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", int64_type, b"texts", b"tokens")),
        (12, encode_value_info(b"states", float_type, b"texts", b"tokens", 384)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture
def model_dir(tmp_path):
    word_model = tokenizers.models.WordLevel(
        {token: n for n, token in enumerate(TOKEN_TO_AXIS)}, unk_token="[UNK]"
    )
    tokenizer = tokenizers.Tokenizer(word_model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model())
    return str(tmp_path)


def test_pretrained_model_search_matches_across_languages(spark, model_dir, tmp_path):
    rows_by_table = {
        tables.DICTIONARY_ENTRIES: [(1, "weather", "chuva"), (2, "prices", "preço")],
        tables.SEARCH_QUESTIONS: [(7, "price"), (8, "rain")],
    }
    results_df = questions.embed_with_pretrained_model(
        spark, write_inputs(tmp_path / "in", rows_by_table), model_dir
    )
    assert to_sorted_tuples(
        results_df.filter("rank_no = 1"), "question_id", "object_name"
    ) == [(7, "prices"), (8, "weather")]
