import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cropmart.llm import jobs, piece_codec
from cropmart.llm.corpus import DOCUMENTS
from cropmart.llm.piece_codec import Decoder, Encoder
from cropmart.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
    default_model_path,
)
from tests.llm.made_up import documents, make_edge_case_rows
from tests.support import frame, sort_rows, read_records, to_sorted_tuples, to_tuples


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.read()


@pytest.fixture(scope="module")
def codec(model):
    return Encoder(model), Decoder(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def make_random_model(rng, model_type, alphabet, trims_spaces):
    """Serialize a random SentencePiece model. Scores take only a few values, all exact in float32, to force ties."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    vocab = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(150)
    } | {*alphabet, SPACE_MARK}
    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        encode_piece("<s>", 0, CONTROL),
        encode_piece("a?b", 0, USER_DEFINED),
    ]
    pieces += [
        encode_piece(text, -rng.randint(4, 40) / 4, NORMAL) for text in sorted(vocab)
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, bytes([0x20, trims_spaces]))
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "alphabet, trims_spaces",
    [("abé", False), (f"ab{SPACE_MARK}", False), ("abé", True)],
)
def test_random_model_token_ids_match_sentencepiece(
    tmp_path, kind, alphabet, trims_spaces
):
    for rng in map(random.Random, range(10)):
        (path := tmp_path / "made_up.model").write_bytes(
            make_random_model(rng, kind, alphabet, trims_spaces)
        )
        texts = [
            "".join(rng.choices("aaabbbé  ?", k=rng.randrange(60))) for _ in range(300)
        ]
        expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
            texts, num_threads=1
        )
        assert (
            Encoder(SentencePieceModel.read(path)).encode(pa.array(texts)).to_pylist()
            == expected
        )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.text().filter(lambda text: SPACE_MARK not in text)
    | st.text("the \n-", max_size=200)
)
def test_default_model_token_ids_match_sentencepiece(codec, library, text):
    padded = [text, " " * len(text) + text]
    assert codec[0].encode(pa.array(padded)).to_pylist() == library.encode(
        padded, num_threads=1
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), st.text(), st.text(f"a \n<s>{SPACE_MARK}"))))
def test_encode_decode_round_trip(codec, texts):
    encoder, decoder = codec
    assert (
        decoder.decode(encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_corpus_token_ids_match_sentencepiece_and_round_trip(spark, input_dir, library):
    expected = {
        row["doc_id"]: library.encode(row["text"] or "")
        for row in read_records(input_dir, DOCUMENTS)
    }
    assert to_sorted_tuples(jobs.tokenize_documents(spark, input_dir)) == sorted(
        (n, ids, True, len(ids)) for n, ids in expected.items()
    )


def test_handles_edge_case_rows_and_special_or_invalid_token_ids(spark, model):
    docs = documents(spark, make_edge_case_rows())
    decoded = docs.select(piece_codec.decode(piece_codec.encode("text", model), model))
    assert to_sorted_tuples(decoded) == sort_rows(
        row[1:2] for row in make_edge_case_rows()
    )
    encoded = piece_codec.tokenize(docs, model)
    assert to_sorted_tuples(encoded, "round_trip") == [(True,)] * len(
        make_edge_case_rows()
    )
    assert to_sorted_tuples(
        encoded.filter("n_tokens = 0 OR array_min(token_ids) < 3"), "doc_id"
    ) == [(None,), (900,), (901,)]
    assert piece_codec.tokenize(documents(spark, []), model).isEmpty()

    edge_case_ids = frame(
        spark, "ids array<int>", [([1, model.pieces.index(" rain"), 2],), ([258, -1],)]
    )
    assert to_tuples(edge_case_ids.select(piece_codec.decode("ids", model))) == [
        ("rain",),
        (f"\ufffd{piece_codec.UNKNOWN_SURFACE}",),
    ]
