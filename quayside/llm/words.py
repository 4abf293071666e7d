"""Vectorized tokenization of a batch of texts into integer arrays, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.blocks import items, offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# An odd multiplier with good bit mixing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Word `i` is `vocabulary[ids[i]]`. Text `t` contains the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    `edges[i]` holds the start and exclusive end byte offsets of word `i` in the concatenated texts, where text `t`
    starts at offset `origins[t]`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    edges: np.ndarray
    origins: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the text index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word indices."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def byte_spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each inclusive range of words, relative to its own text."""
        text_offsets = self.origins[self.text_of(first_indices)]
        return (
            self.edges[first_indices, 0] - text_offsets,
            self.edges[last_indices, 1] - text_offsets,
        )

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of every n-gram of `width` words.

        A text with at least one word but fewer than `width` yields a single, shorter n-gram.
        """
        counts = self.counts()
        ngram_counts = np.where(counts >= width, counts - width + 1, counts > 0)
        text_indices = np.repeat(np.arange(len(counts)), ngram_counts)
        return (
            text_indices,
            concat_ranges(self.bounds[:-1], ngram_counts),
            np.minimum(counts, width)[text_indices],
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        distinct_words = items(self.vocabulary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def hashes(self, first_indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each given n-gram. Hashes are stable across batches."""
        hashes = np.zeros(len(first_indices), np.uint64)
        for position in range(lengths.max(initial=0)):
            mixed = (
                hashes + self.word_hashes.take(first_indices + position, mode="clip")
            ) * HASH_MULTIPLIER
            hashes = np.where(position < lengths, mixed ^ mixed >> 32, hashes)
        return hashes


def split_words(
    texts: list[bytes], separators: bytes = NOT_ALPHANUMERIC
) -> TokenizedTexts:
    """Tokenize texts on `separators` and lowercase ASCII letters. The separators must include the space character."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    word_spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    text_offsets = offsets([len(text) + 1 for text in texts])
    buffers = [
        None,
        pa.py_buffer(offsets(word_spans[:, 1] - word_spans[:, 0])),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_spans), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(word_spans[:, 0], text_offsets),
        word_spans,
        text_offsets,
    )


def positions_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
