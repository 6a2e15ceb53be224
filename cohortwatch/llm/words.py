"""Tokenization for text matching: words are runs of ASCII alphanumeric and non-ASCII characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import binary_array, to_byte_buffer

_SPACE = ord(" ")
# Maps A-Z to a-z, and every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def tokenize(text: str | bytes) -> list[bytes]:
    return (
        (text.encode() if isinstance(text, str) else text)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, where text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def encode_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split a whole column into words as ``tokenize`` does, and dictionary-encode them."""
    data, boundaries = to_byte_buffer(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    in_word = normalized != _SPACE
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_start[boundaries] = in_word[boundaries]
    word_bytes = normalized[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_start), boundaries)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
