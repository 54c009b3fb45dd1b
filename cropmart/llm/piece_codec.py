"""SentencePiece encoding and decoding. Encoding uses a Viterbi search driven by an Aho-Corasick automaton.

The automaton scans the text in a single pass. At each position, its output links list the pieces that end there, and
each piece relaxes that position's best score. No lattice is built and no character is rescanned.

In a unigram model, a piece's score is its log probability. BPE scores only rank merges and are not additive, so for
BPE every piece has the same cost, and a transition is allowed only if the merges would leave its two pieces adjacent.
In both cases the ids match those produced by SentencePiece itself.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from cropmart.llm.batches import (
    Batches,
    split_batches_by_size,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from cropmart.llm.corpus import text_or_empty
from cropmart.llm.merge_order import AdjacencyCache
from cropmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)

# As in SentencePiece: an unknown character's penalty relative to the lowest-scoring piece, and its decoded form.
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "

CACHED_WORDS, CACHED_WORD_LENGTH = 200_000, 40
DECODE_BATCH_ROWS = 256
BATCH_BYTES = 2 << 20


class Encoder(dict):
    """Encodes texts to token ids. The underlying dict is a bounded cache of packed ids for short words."""

    def __init__(self, model: SentencePieceModel) -> None:
        super().__init__()
        ids_by_kind, scores = defaultdict(dict), {}
        for piece_id, (piece, kind, score) in enumerate(
            zip(model.pieces, model.kinds, model.scores, strict=True)
        ):
            ids_by_kind[kind][piece] = piece_id
            if kind == NORMAL or (kind == USER_DEFINED and not model.merges):
                scores[piece] = score
        self.model = model
        self.ids = ids_by_kind[NORMAL] | ids_by_kind[USER_DEFINED]
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in ids_by_kind[BYTE].items()
        }
        self.neighbours = AdjacencyCache(scores) if model.merges else None
        self.unknown_score = (
            -1e6 if model.merges else min(scores.values()) - UNKNOWN_PENALTY
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(
                piece, (piece, len(piece), -1.0 if model.merges else score)
            )
        self.automaton.make_automaton()

        # Two bytes that are never adjacent within a piece are always a token boundary, so words can be split there.
        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, 0x80:0xC0] = True
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self.inseparable[vocab_bytes[:-1], vocab_bytes[1:]] = True
        # BPE matches user-defined pieces wherever they occur and never merges them with other pieces.
        self.fixed = "|".join(
            map(
                re.escape,
                sorted(self.ids.keys() - scores.keys(), key=len, reverse=True),
            )
        )
        self.normaliser = model.normaliser and sentencepiece.SentencePieceProcessor(
            model_proto=model.normaliser
        )

    def best_path(self, text: str) -> list[int]:
        """Return the ids of the highest-scoring segmentation, breaking ties in favour of the longer last piece."""
        best_scores = [0.0] * (len(text) + 1)
        last_pieces = [None] * (len(text) + 1)
        position = 0
        neighbours = self.neighbours
        unknown_score = self.unknown_score
        for end, (piece, length, score) in self.automaton.iter(text):
            end += 1
            while position < end:
                best_scores[position + 1] = best_scores[position] + unknown_score
                position += 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                neighbours is None or neighbours[last_pieces[end - length], piece]
            ):
                best_scores[end], last_pieces[end] = path_score, piece

        ids, end = [], len(text)
        while end:
            if piece := last_pieces[end]:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(
                    self.byte_ids[byte] for byte in reversed(text[end - 1].encode())
                )
            else:
                ids.append(self.unknown_id)
            end -= len(piece) if piece else 1
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i")
        for index, part in enumerate(
            re.split(f"({self.fixed})", word) if self.fixed else [word]
        ):
            ids.extend([self.ids[part]] if index % 2 else self.best_path(part))
        packed = ids.tobytes()
        # Frequent words tend to appear early, so nothing is evicted once the cache is full.
        if len(word) <= CACHED_WORD_LENGTH and len(self) < CACHED_WORDS:
            self[word] = packed
        return packed

    def _normalised(self, text: str) -> bytes:
        if self.normaliser:
            return self.normaliser.normalize(text).replace(SPACE_MARK, " ").encode()
        return (f" {text}" if text and self.model.adds_prefix else text).encode()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts into words, encode each distinct word once, and reassemble the ids for each text."""
        normalised = [self._normalised(text.as_py() or "") for text in texts]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_starts) - 1, buffers
        ).dictionary_encode()

        packed = [
            self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        ids_by_word = pa.ListArray.from_arrays(
            lengths_to_offsets([len(word_ids) // 4 for word_ids in packed]), flat_ids
        ).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[word_starts.searchsorted(text_starts)]
        # Collapse consecutive unknown ids within a text into one.
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero((ids[1:] == self.unknown_id) & (ids[:-1] == self.unknown_id))
            + 1,
            offsets,
        )
        ids = np.delete(ids, repeated_unknowns)
        offsets = offsets - repeated_unknowns.searchsorted(offsets)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: SentencePieceModel) -> None:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}.get(kind, piece).encode()

        self.surfaces = pa.array(
            [*map(piece_to_bytes, model.pieces, model.kinds), UNKNOWN_SURFACE.encode()]
        )
        self.prefix = b" " if model.adds_prefix else b""

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        fallback_id = len(self.surfaces) - 1
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < fallback_id), ids, fallback_id)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        texts = [
            data.removeprefix(self.prefix).decode(errors="replace") for data in joined
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [self._decode(id_lists.slice(start, DECODE_BATCH_ROWS)) for start in starts]
        )


def encode(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode text as an array of piece ids, without truncation. Null gives null, and empty text an empty array.

    Strings such as ``</s>`` are treated as ordinary text. An out-of-vocabulary character falls back to its bytes if
    the model has byte pieces, and to the unknown id otherwise. A literal space marker is handled the same way, which
    lets it survive a round trip. Rows are encoded independently, so duplicate rows, other columns and empty input
    need no special handling.
    """

    @arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            slices = split_batches_by_size(
                [pa.record_batch({"text": texts})], "text", BATCH_BYTES
            )
            yield pa.concat_arrays([encoder.encode(batch["text"]) for batch in slices])

    return encode_pieces(make_valid_utf8(text))


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an id array to text. Null gives null, control ids are dropped, and out-of-range ids decode as unknown."""

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    return decode_pieces(ids)


def tokenize(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` (see ``encode``), ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. Null text is treated as empty. Null and duplicate
    document ids pass through, and other columns are ignored.
    """

    def encode_and_check(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            round_trip_ok = pc.equal(decoder.decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "round_trip": round_trip_ok,
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, token_ids array<int>, round_trip boolean"
    return texts.mapInArrow(encode_and_check, schema).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )
