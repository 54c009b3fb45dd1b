"""Feature extraction for the two disjoint document views used to train the quality classifiers.

The *content* view covers the text itself: byte bigrams, character classes and repetition. The *page* view covers
metadata and layout: source, language, reported size, and average line and word length.
"""

from __future__ import annotations

import math
import operator
import string
import zlib

import numpy as np

PAIR_BUCKETS = 128
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation,
)
# Number of one-hot buckets for source, language, reported size, line length and word length.
PAGE_BUCKETS = (48, 12, 12, 12, 20)

CONTENT_VIEW = slice(0, PAIR_BUCKETS + len(CHARACTER_CLASSES) + 4)
PAGE_VIEW = slice(CONTENT_VIEW.stop, CONTENT_VIEW.stop + sum(PAGE_BUCKETS) + 1)
VIEWS = (CONTENT_VIEW, PAGE_VIEW)
NUM_FEATURES = PAGE_VIEW.stop

# Scale up the content ratios: they vary much less than the one-hot page features but share the same L2 penalty.
_SHARE_SCALE = 4
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in CHARACTER_CLASSES
    ],
    np.float64,
)
_BUCKET_BY_PAIR = (
    np.arange(1 << 16, dtype=np.uint32) * np.uint32(0x9E3779B1) >> 25
).astype(np.uint8)
_PAGE_BUCKET_OFFSETS = np.cumsum((0, *PAGE_BUCKETS[:-1]))


def _content_features(text: bytes, words: list[bytes]) -> np.ndarray:
    byte_pairs = np.ndarray(len(text), "<u2", text + b" ", strides=(1,))
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    repetition_counts = (
        len(words) - len(set(words)),
        num_words - 1 - len(set(zip(words, words[1:], strict=False))),
        sum(map(operator.eq, words, words[1:])),
    )
    ratios = (
        np.sqrt(
            np.bincount(_BUCKET_BY_PAIR.take(byte_pairs), minlength=PAIR_BUCKETS)
            / num_bytes
        ),
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes,
        np.divide(repetition_counts, num_words),
        [1],
    )
    return _SHARE_SCALE * np.concatenate(ratios)


def _page_bucket_indices(
    text: bytes,
    num_words: int,
    source: str | None,
    lang: str | None,
    n_chars: int | None,
) -> np.ndarray:
    buckets = (
        zlib.crc32(repr(source).encode()) % PAGE_BUCKETS[0],
        zlib.crc32(repr(lang).encode()) % PAGE_BUCKETS[1],
        int(math.log1p(max(n_chars or 0, 0))),
        int(math.log2(1 + len(text) / (text.count(b"\n") + 1))),
        len(text) // max(num_words, 1),
    )
    return _PAGE_BUCKET_OFFSETS + np.minimum(buckets, np.subtract(PAGE_BUCKETS, 1))


def extract_features(
    text: bytes, source: str | None, lang: str | None, n_chars: int | None
) -> np.ndarray:
    """Return the concatenated content and page features of a full document. Each view ends with an intercept term."""
    words = text.split()
    features = np.zeros(NUM_FEATURES, np.float16)
    features[CONTENT_VIEW] = _content_features(text, words)
    features[
        PAGE_VIEW.start + _page_bucket_indices(text, len(words), source, lang, n_chars)
    ] = features[-1] = 1
    return features
