"""Document-level text statistics that separate prose from spam, lists and noise in any language."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from rentmart.llm.batches import iter_utf8
from rentmart.llm.stop_words import STOP_WORDS

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#$%&*+/<=>@\\^_`|~",
    "exclamations": b"!?",
    "stops": b".,:;",
    "brackets": b"\"'()[]{}",
    "line_feeds": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in members for members in _BYTE_CLASSES.values()] for b in range(256)], float
)
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "vocabulary_growth",
    "top_word",
    "doubled_words",
    "stop_words",
    "repeated_lines",
)


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null or blank texts get all zeros."""
    matrix = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row, text in enumerate(iter_utf8(texts)):
        if words := text.split():
            matrix[row] = _extract_features(text, words)
    return matrix


def _extract_features(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    return (
        *byte_freqs @ _BYTE_CLASS_MATRIX,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        math.log(len(words)),
        len(text) / len(words),
        # Unlike the type-token ratio, this exponent is nearly independent of text length.
        math.log(len(word_counts) + 1) / math.log(len(words) + 1),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(word_counts[word] for word in word_counts.keys() & _STOP_WORDS)
        / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    )
