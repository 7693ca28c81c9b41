"""Word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from millwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Odd 64-bit multipliers with well-distributed bits, from SplitMix64. One per hash function.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    strings: pa.Array
    offsets: np.ndarray

    def hashed(self) -> RaggedArray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.strings.cast(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        return RaggedArray(hashes[encoded.indices.to_numpy()], self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(string_lists: pa.Array) -> Words:
    """Flatten lists of strings, dropping empty strings."""
    strings = string_lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    offsets = lengths_to_offsets(string_lists.value_lengths().to_numpy())
    return Words(
        strings.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * HASH_MULTIPLIERS[1]
    values = (values ^ values >> 27) * HASH_MULTIPLIERS[2]
    return values ^ values >> 31


def hash_ngrams(
    word_hashes: RaggedArray, ngram_size: int, hash_index: int = 0
) -> RaggedArray:
    """Hash every n-gram of ``ngram_size`` words in each text, ordered by start position."""
    window_count = max(len(word_hashes.values) - ngram_size + 1, 0)
    hashes = word_hashes.values[:window_count].copy()
    for offset in range(1, ngram_size):
        hashes *= HASH_MULTIPLIERS[hash_index]
        hashes += word_hashes.values[offset : offset + window_count]
    lengths = np.maximum(word_hashes.lengths - ngram_size + 1, 0)
    return RaggedArray.of_lengths(
        mix64(hashes[concat_ranges(word_hashes.offsets[:-1], lengths)]), lengths
    )
