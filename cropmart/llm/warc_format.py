"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 4 << 10
MAX_HEADER_BYTES = 16 << 20
DIGEST_ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")

_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEAD_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A parsed record or read error. Header names are lowercase; ``offset`` and ``length`` are in compressed bytes."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be decompressed or does not contain exactly one well-formed record."""


def labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int = 6
) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE]),
        compression_level,
        GZIP_WBITS,
    )


def _read_member(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Decompress the current gzip member, bounded by the record's declared length, and leave the stream at its end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    data = bytearray()

    def decompress_up_to(size: int) -> None:
        while len(data) < size and not decompressor.eof:
            compressed = decompressor.unconsumed_tail or stream.read(CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed, size - len(data))
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            if not (compressed or decompressed or decompressor.eof):
                raise _CorruptMemberError("truncated")
            data.extend(decompressed)

    while (header_end := data.find(BLANK_LINE)) < 0:
        if decompressor.eof or len(data) > MAX_HEADER_BYTES:
            raise _CorruptMemberError("bad_header")
        decompress_up_to(2 * len(data) + CHUNK_BYTES)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", data[:header_end].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not (
        version.startswith("WARC/")
        and re.fullmatch(r"[0-9]{1,15}", headers.get("content-length", ""))
    ):
        raise _CorruptMemberError("bad_header")

    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    decompress_up_to(block_end + len(BLANK_LINE) + 1)
    if data[block_end:] != BLANK_LINE:
        raise _CorruptMemberError("bad_length")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return headers, bytes(memoryview(data)[block_start:block_end])


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    """Check a hex or Base32 digest against ``data``. A missing digest counts as a match."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _build_verified_record(
    offset: int, length: int, headers: dict[str, str], block: bytes
) -> Record:
    http_head, payload, error = None, block, None
    if headers.get("content-type", "").startswith("application/http") and (
        separator := _HTTP_HEAD_END_PATTERN.search(block)
    ):
        http_head = block[: separator.start()].decode("latin-1")
        payload = block[separator.end() :]
    # The payload digest of a revisit or segmented record covers bytes stored in other records.
    has_external_payload = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "bad_block_digest"
    elif not (
        has_external_payload
        or _digest_matches(headers.get("warc-payload-digest"), payload)
    ):
        error = "bad_payload_digest"
    return Record(offset, length, headers, http_head, payload, error)


def _seek_next_record(stream: BinaryIO, position: int) -> None:
    """Seek to the first gzip member at or after ``position`` that starts a WARC record, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(CHUNK_BYTES)
        if len(chunk) <= len(GZIP_MAGIC):
            return
        if chunk.startswith(GZIP_MAGIC) and _starts_record(chunk):
            stream.seek(position)
            return
        magic_offset = chunk.find(GZIP_MAGIC, 1)
        position += (
            magic_offset if magic_offset > 0 else len(chunk) - len(GZIP_MAGIC) + 1
        )


def _starts_record(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


def read_records(stream: io.BufferedReader) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt byte range yields one record with an ``error``, and reading resumes at the next gzip member.
    """
    while stream.peek(1):
        offset = stream.tell()
        try:
            headers, block = _read_member(stream)
        except _CorruptMemberError as error:
            _seek_next_record(stream, offset + 1)
            yield Record(offset, stream.tell() - offset, error=str(error))
        else:
            yield _build_verified_record(offset, stream.tell() - offset, headers, block)
