"""Compact document fingerprints using one-permutation MinHash in native Spark SQL expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Each empty bin copies the first non-empty bin in its own random
probe order, following the optimal densification of Shrivastava (2017). Only a few low bits per bin
are stored, and similarity estimates correct for random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import bind_once, text_or_empty

_HASH_BITS = 62
_GROUP_BITS = 32
# Random probes per empty bin. These nearly always succeed; the fallback ranks all non-empty bins.
_QUICK_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins * bits`` bits, comparable only under identical settings.

    A shingle is ``shingle_words`` consecutive lowercased words, split on ASCII whitespace. A text
    with fewer words has one shingle, so all null, empty and blank texts share one fingerprint.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"The number of bins must be a power of two, from {_GROUP_BITS} up."
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "Keep 1, 2, 4, 8 or 16 bits per bin, and a word or more per shingle."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text`` as a binary column."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        hashes = bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        return bind_once(
            bind_once(self._bin_minima(hashes), self._densified_bits), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << offset for offset in range(0, _GROUP_BITS, self.bits))

        def count_mismatches(group: Column) -> Column:
            diff = _extract_bit_group(left, group).bitwiseXOR(
                _extract_bit_group(right, group)
            )
            return bind_once(
                diff,
                lambda bits: F.bit_count(or_bin_bits(bits).bitwiseAND(low_bit_mask)),
            )

        def or_bin_bits(bits: Column) -> Column:
            shifted = (F.shiftright(bits, shift) for shift in range(self.bits))
            return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)

        mismatches = F.aggregate(
            self._groups(), F.lit(0), lambda acc, group: acc + count_mismatches(group)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )

        def hash_shingle(start: Column) -> Column:
            shingle = F.slice(words, start, self.shingle_words)
            return F.shiftrightunsigned(F.xxhash64(shingle), 64 - _HASH_BITS)

        return F.transform(starts, hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null if the bin is empty.

        Every bin gets a sentinel that sorts last, so empty bins still produce an entry.
        """
        shift = _HASH_BITS - self.bins.bit_length() + 1
        mask = (1 << shift) - 1
        sentinels = F.sequence(
            F.lit(mask), F.lit((1 << _HASH_BITS) - 1), F.lit(1 << shift)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                previous_bin = F.shiftright(F.get(sorted_hashes, index - 1), shift)
                return ~previous_bin.eqNullSafe(F.shiftright(value, shift))

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = bind_once(
            F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin
        )
        return F.transform(
            minima, lambda min_hash: F.when(min_hash.bitwiseAND(mask) != mask, min_hash)
        )

    def _densified_bits(self, minima: Column) -> Column:
        """Fill empty bins from non-empty ones and reduce each bin to ``bits`` bits.

        Salting the hash with the bin index keeps random collisions independent between bins that
        were filled from the same source.
        """

        def densify(non_empty_bins: Column) -> Column:
            def compute_low_bits(bin_min: Column, index: Column) -> Column:
                probes = [
                    F.hash(index, F.lit(-attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(1, _QUICK_PROBES + 1)
                ]
                ranks = F.transform(
                    non_empty_bins,
                    lambda source: F.xxhash64(index, source).bitwiseAND(-self.bins)
                    + source,
                )
                probes.append(F.array_min(ranks).bitwiseAND(self.bins - 1).cast("int"))
                min_hash = F.coalesce(
                    bin_min, *(F.get(minima, probe) for probe in probes)
                )
                return F.xxhash64(min_hash, index).bitwiseAND((1 << self.bits) - 1)

            return F.transform(minima, compute_low_bits)

        indices = F.transform(
            minima, lambda bin_min, index: F.when(bin_min.isNotNull(), index)
        )
        return bind_once(F.filter(indices, lambda index: index.isNotNull()), densify)

    def _packed(self, values: Column) -> Column:
        bins_per_group = _GROUP_BITS // self.bits

        def encode_group_as_hex(group: Column) -> Column:
            fields = (
                F.shiftleft(
                    F.get(values, group * bins_per_group + offset), offset * self.bits
                )
                for offset in range(bins_per_group)
            )
            return F.lpad(F.hex(reduce(add, fields)), _GROUP_BITS // 4, "0")

        return F.unhex(
            F.array_join(F.transform(self._groups(), encode_group_as_hex), "")
        )

    def _groups(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _GROUP_BITS - 1))


def _extract_bit_group(fingerprint: Column, group: Column) -> Column:
    num_bytes = _GROUP_BITS // 8
    return F.conv(
        F.hex(F.substring(fingerprint, group * num_bytes + 1, num_bytes)), 16, 10
    ).cast("bigint")


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle or Python UDFs.

    The fingerprint depends only on the text, so duplicate rows and identical texts get the same
    value. Null text is treated as an empty string, and an empty input gives an empty result.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(text_or_empty()))
