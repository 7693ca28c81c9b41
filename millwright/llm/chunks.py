"""Chunk-based text encoding with a cache, so that repeated words cost only a lookup."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from millwright.llm.ragged import RaggedArray

# Python's memory overhead for one dict entry and its two bytes objects, excluding their contents.
_CACHE_ENTRY_BYTES = 130


class ChunkEncoder(ABC):
    """Base class for encoding a text as 32-bit ids by concatenating the ids of its chunks.

    When an encoder is broadcast, each Python worker reuses its cache across tasks. The cache is
    cleared once it exceeds ``cache_bytes``.
    """

    def __init__(self, cache_bytes: int = 48 << 20):
        self._cache_bytes = cache_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @abstractmethod
    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes before which a split leaves the text's ids unchanged."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> RaggedArray:
        """Encode each chunk as ``int32`` ids."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as ids. ``texts`` must not contain nulls."""
        data = RaggedArray.of_utf8(texts)
        is_start = np.append(self.chunk_starts(data.values), True)
        is_start[data.offsets] = True
        chunk_offsets = np.flatnonzero(is_start)
        chunks = RaggedArray(data.values, chunk_offsets).to_binary().dictionary_encode()
        ids = self.encode_distinct(chunks.dictionary).take(chunks.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(chunk_offsets, data.offsets)]
        )

    def encode_distinct(self, chunks: pa.Array) -> RaggedArray:
        """Encode deduplicated chunks, using cached ids where available."""
        return self._look_up(chunks.to_numpy(zero_copy_only=False).tolist())

    def _look_up(self, chunks: list[bytes]) -> RaggedArray:
        if self._known_bytes > self._cache_bytes:
            self._known, self._known_bytes = {}, 0
        if misses := [chunk for chunk in chunks if chunk not in self._known]:
            ids = self.encode_chunks(misses)
            self._known.update(
                zip(misses, ids.to_binary().to_numpy(zero_copy_only=False))
            )
            self._known_bytes += (
                sum(map(len, misses))
                + ids.values.nbytes
                + _CACHE_ENTRY_BYTES * len(misses)
            )
        return RaggedArray.of_bytes(
            list(map(self._known.__getitem__, chunks)), np.int32
        )
