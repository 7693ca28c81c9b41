"""Ragged arrays stored as flat values and offsets, for vectorized numpy operations on many texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes], dtype: type) -> RaggedArray:
        byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        values = np.frombuffer(b"".join(rows), dtype)
        return cls.of_lengths(values, byte_lengths // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def of_utf8(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per row, given one integer or boolean weight for each value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[row_indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sorted(self) -> RaggedArray:
        result = RaggedArray(self.values.copy(), self.offsets)
        for row in result:
            row.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_start = run_starts(self.values)
        is_start[self.offsets[:-1][self.lengths > 0]] = True
        return is_start

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at zero and ending with the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
