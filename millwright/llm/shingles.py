"""Word shingle sets, and signatures that guarantee two similar sets have at least one in common."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from millwright.llm.postings import Postings
from millwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from millwright.llm.words import mix64, split_words, hash_ngrams

# The partition count for each size bucket. Sets of similar size are compared in the same bucket.
_SIZE_BUCKET_BOUNDS = np.unique(np.ceil(2 ** (np.arange(2, 80) / 2))).astype(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, ASCII-lowercased.

    A text with fewer than ``width`` words yields a single shingle, and one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts)).hashed()
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return hash_ngrams(
        RaggedArray.of_lengths(padded, words.lengths + pad_lengths), width
    ).distinct()


def compute_set_digests(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit hash of each set as two 64-bit halves."""
    halves = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
    return halves[0::2].copy(), halves[1::2].copy()


class CommonShingles(NamedTuple):
    """Sorted hashes of frequent shingles, with the log2 magnitude of their document frequencies."""

    hashes: np.ndarray
    magnitudes: np.ndarray

    def magnitudes_of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up each shingle's frequency magnitude, defaulting to 0 if it is not listed."""
        if not len(self.hashes):
            return np.zeros(len(shingles), np.int64)
        indices = np.searchsorted(self.hashes, shingles) % len(self.hashes)
        return np.where(self.hashes[indices] == shingles, self.magnitudes[indices], 0)


def compute_signatures(
    sets: RaggedArray,
    doc_ids: np.ndarray,
    threshold: Fraction,
    common_shingles: CommonShingles,
) -> Postings:
    """Compute signatures so that any two distinct sets with similarity >= ``threshold`` share one.

    A set of size ``n`` differs from any such match in at most ``d = n / threshold - n`` shingles.
    When both are hash-partitioned the same way, at most ``d`` partitions differ, so their prefixes
    of ``d + 1`` partitions, in any fixed order, have one in common. Partitions with rare shingles
    and with many shingles sort first, which avoids pairing texts that share only boilerplate.
    """

    def compute_prefix_lengths(sizes: np.ndarray) -> np.ndarray:
        return sizes * threshold.denominator // threshold.numerator - sizes + 1

    prefix_lengths = compute_prefix_lengths(sets.lengths)
    size_bucket = np.searchsorted(_SIZE_BUCKET_BOUNDS, 2 * prefix_lengths)
    # A pair is compared in the size bucket of its larger set.
    max_bucket = np.searchsorted(
        _SIZE_BUCKET_BOUNDS,
        2 * compute_prefix_lengths(sets.lengths + prefix_lengths - 1),
    )
    magnitudes = RaggedArray(common_shingles.magnitudes_of(sets.values), sets.offsets)
    postings = [Postings(np.empty(0, np.uint64), np.empty(0, np.int64))]
    while len(
        rows := np.flatnonzero((prefix_lengths > 1) & (size_bucket <= max_bucket))
    ):
        signatures = _hash_prefix_partitions(
            sets.take(rows),
            magnitudes.take(rows).values,
            _SIZE_BUCKET_BOUNDS[size_bucket[rows]],
            prefix_lengths[rows],
        )
        postings.append(Postings.of_rows(signatures, doc_ids[rows]))
        size_bucket = size_bucket + 1
    return Postings.concat(*postings)


def _hash_prefix_partitions(
    sets: RaggedArray,
    magnitudes: np.ndarray,
    partition_counts: np.ndarray,
    prefix_lengths: np.ndarray,
) -> RaggedArray:
    """Split each set into ``partition_counts`` partitions and hash the first ``prefix_lengths``."""
    rows = sets.row_numbers()
    offsets = lengths_to_offsets(partition_counts)
    partition_ids = (
        offsets[rows] + (sets.values >> 1).view(np.int64) % partition_counts[rows]
    )
    # Seed each partition's hash with its size bucket and index, so even empty partitions differ.
    hashes = RaggedArray(
        mix64(concat_ranges(partition_counts << 32, partition_counts)), offsets
    )
    np.add.at(hashes.values, partition_ids, sets.values)
    min_magnitudes = np.full(offsets[-1], 255)
    np.minimum.at(min_magnitudes, partition_ids, magnitudes)
    size_desc_key = 255 - np.minimum(
        np.bincount(partition_ids, minlength=offsets[-1]), 255
    )
    order = np.argsort(
        hashes.row_numbers() << 16 | min_magnitudes << 8 | size_desc_key, kind="stable"
    )
    return RaggedArray.of_lengths(
        mix64(hashes.values[order[concat_ranges(offsets[:-1], prefix_lengths)]]),
        prefix_lengths,
    )
