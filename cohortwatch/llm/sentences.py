"""Tokenises a batch of texts into sentences of normalised words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwatch.llm.arrays import (
    binary_array,
    to_byte_buffer,
    merge_spans,
    concat_ranges,
)

# Text without sentence-ending punctuation is split into chunks of this many words.
MAX_SENTENCE_WORDS = 32
# Minimum number of consecutive single letters treated as a spelled-out word.
_MIN_SPELLED_LENGTH = 4
# Maps leetspeak digits to the letters they replace.
_LOOKALIKES = bytes.maketrans(b"013457", b"oieast")

# Sizes of the word n-grams that may be merged into a single word.
WINDOW_WORDS = (2, 3)
# The n-grams to merge: fragments of a word split by spaces, or the words of a fixed phrase.
Halves = Sequence[Sequence[str]]


def _normalise_words(tokens: pa.Array) -> pa.Array:
    cleaned = pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pN]+", "")
    data, offsets = to_byte_buffer(cleaned)
    translated_bytes = np.frombuffer(data.tobytes().translate(_LOOKALIKES), np.uint8)
    translated = binary_array(translated_bytes, offsets).cast(cleaned.type)
    return pc.if_else(pc.utf8_is_numeric(cleaned), cleaned, translated)


def _find_split_word_spans(
    words: pa.Array, codes: np.ndarray, is_boundary: np.ndarray, merge_ngrams: Halves
) -> dict[int, int]:
    """Find ``merge_ngrams`` in the encoded words and map each match's first index to its last."""
    spans = {}
    for size in WINDOW_WORDS:
        parts = [part for ngram in merge_ngrams if len(ngram) == size for part in ngram]
        encoded_parts = pa.array(parts, words.type).dictionary_encode()
        strides = len(encoded_parts.dictionary) ** np.arange(size)
        ngram_keys = encoded_parts.indices.to_numpy().reshape(-1, size) @ strides
        part_ids = (
            pc.index_in(words, encoded_parts.dictionary).fill_null(-1).to_numpy()[codes]
        )
        starts = np.flatnonzero(part_ids[: 1 - size] >= 0)
        for offset in range(1, size):
            starts = starts[
                (part_ids[starts + offset] >= 0) & ~is_boundary[starts + offset]
            ]
        starts = starts[
            np.isin(part_ids[starts[:, None] + np.arange(size)] @ strides, ngram_keys)
        ]
        spans |= {start: start + size - 1 for start in starts}
    return spans


@dataclass(frozen=True)
class Sentences:
    """Encoded sentences: sentence ``i`` is ``codes[edges[i]:edges[i + 1]]``, from row ``rows[i]``.

    Normalisation lower-cases words, strips non-alphanumeric characters and maps leetspeak digits to
    letters, so "I.d.1.o.t" becomes "idiot". Spelled-out words such as "i d i o t" are merged, as
    are the ``merge_ngrams`` passed to ``of``, such as "id iot" or "st up id".
    """

    vocabulary: list[str]
    codes: np.ndarray
    edges: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, merge_ngrams: Halves = ()) -> Sentences:
        tokens = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", ". "))
        encoded_tokens = tokens.flatten().dictionary_encode()
        normalised = _normalise_words(encoded_tokens.dictionary)
        words = normalised.dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        vocabulary = words.dictionary.to_pylist()
        codes = words.indices.to_numpy()[token_ids]

        ends_sentence = pc.match_substring_regex(
            encoded_tokens.dictionary, r"[.!?]\pP*$"
        )
        token_counts = tokens.value_lengths().to_numpy()
        text_starts = np.cumsum(token_counts) - token_counts
        is_boundary = np.append(
            True, ends_sentence.to_numpy(zero_copy_only=False)[token_ids]
        )
        is_boundary[text_starts] = is_boundary[-1] = True
        boundaries = np.flatnonzero(is_boundary)
        n_chunks = -(-np.diff(boundaries) // MAX_SENTENCE_WORDS)
        chunk_offsets = (
            concat_ranges(np.zeros_like(n_chunks), n_chunks) * MAX_SENTENCE_WORDS
        )
        starts = np.repeat(boundaries[:-1], n_chunks) + chunk_offsets

        is_single_char = pc.utf8_length(normalised).to_numpy()[token_ids] == 1
        pair_starts = np.flatnonzero(
            is_single_char[:-1] & is_single_char[1:] & ~is_boundary[1:-1]
        )
        runs = zip(*merge_spans(pair_starts, pair_starts + 1), strict=True)
        spans = _find_split_word_spans(
            words.dictionary, codes, is_boundary, merge_ngrams
        )
        spans |= {
            first: last
            for first, last in runs
            if last + 1 - first >= _MIN_SPELLED_LENGTH
        }
        merged = [
            "".join(vocabulary[code] for code in codes[a : b + 1])
            for a, b in spans.items()
        ]
        codes[list(spans)] = len(vocabulary) + np.arange(len(merged))
        rows = np.searchsorted(text_starts, starts, side="right") - 1
        return cls(vocabulary + merged, codes, np.append(starts, len(codes)), rows)

    def windows(self, size: int) -> pa.Table:
        """Return each n-gram of ``size`` words in a sentence as ``phrase``, with its ``row``."""
        counts = np.maximum(np.diff(self.edges) + 1 - size, 0)
        starts = concat_ranges(self.edges[:-1], counts)
        words = pa.array(self.vocabulary, pa.string())
        word_columns = [
            words.take(self.codes[starts + offset]) for offset in range(size)
        ]
        phrases = pc.binary_join_element_wise(*word_columns, " ")
        return pa.table({"row": np.repeat(self.rows, counts), "phrase": phrases})

    def peaks(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of the highest-scoring word in each sentence."""
        order = np.argsort(word_scores)
        return order[
            np.maximum.reduceat(np.argsort(order)[self.codes], self.edges[:-1])
        ]

    def ranked(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence indices sorted by row and descending score, and their per-row ranks."""
        ranks = np.arange(len(scores)) - np.searchsorted(self.rows, self.rows)
        return np.lexsort((-scores, self.rows)), ranks
