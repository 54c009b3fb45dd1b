"""Parser for SentencePiece model files, which are small protocol buffers."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Constants defined by the file format: the space marker, the piece types and the two supported model types.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def default_model_path() -> str:
    """Return the path of the default model under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary of scored pieces indexed by id, with space markers replaced by plain spaces.

    Scores are log probabilities, unless ``merges`` is true, in which case they give the BPE merge order.
    """

    pieces: list[str]
    kinds: list[int]
    scores: list[float]
    merges: bool = False
    adds_prefix: bool = True
    # The serialised model, kept only if it has normalisation rules to apply before tokenization.
    normaliser: bytes | None = None

    @classmethod
    def read(cls, path: str | Path | None = None) -> SentencePieceModel:
        """Read a unigram or BPE model from ``path``, which defaults to ``default_model_path()``."""
        model_proto = Path(path or default_model_path()).read_bytes()
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(model_proto)
            if field_number == 1
        ]
        fields = dict(_iter_protobuf_fields(model_proto))
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(fields.get(field_number, b"")))
            for field_number in (2, 3)
        )

        model_type = trainer_spec.get(3, UNIGRAM)
        space_as_suffix = trainer_spec.get(24)
        if model_type not in (UNIGRAM, BPE) or space_as_suffix:
            raise ValueError(
                f"{path} is not a unigram or BPE model that marks the start of words"
            )
        character_map = normaliser_spec.get(2)
        adds_prefix = normaliser_spec.get(3, 1)
        trims_spaces = normaliser_spec.get(4, 1)
        return cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            merges=model_type == BPE,
            adds_prefix=bool(adds_prefix),
            normaliser=model_proto if character_map or trims_spaces else None,
        )
