"""Pack (hash, owner id) postings by bucket for efficient shuffling.

A corpus has about one posting per word. As individual Spark rows they would be several times larger
than the texts, so each task packs all its postings for a bucket into a single row. The bucket count
scales with the corpus, and map tasks emit each hash only once per batch of text, so a bucket stays
small even if one of its hashes occurs in a third of all documents.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from millwright.llm.ragged import RaggedArray, run_starts
from millwright.llm.words import mix64

PACKED_SCHEMA = "bucket BIGINT, role STRING, hashes BINARY, owners BINARY"
PAIRS_PER_BUCKET = 1_000_000


def choose_bucket_count(spark: SparkSession, num_pairs: int) -> int:
    """Return a bucket count high enough that each fits in memory and every task gets work."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * num_partitions, -(-num_pairs // PAIRS_PER_BUCKET))


class HashOwnerIndex(NamedTuple):
    """Sorted distinct hashes of a set of postings, with the minimum and maximum owner id of each.

    ``index`` maps each posting to the position of its hash in ``hashes``.
    """

    hashes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    index: np.ndarray

    def is_shared(self) -> np.ndarray:
        """Return a boolean mask of the postings whose hash has multiple distinct owners."""
        return (self.lowest != self.highest)[self.index]


class Postings(NamedTuple):
    """Parallel arrays of unsigned hashes and the 64-bit ids of the records that contain them."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_rows(cls, rows: RaggedArray, owners: np.ndarray) -> Postings:
        return cls(rows.values, np.repeat(owners, rows.lengths))

    @classmethod
    def concat(cls, *parts: Postings) -> Postings:
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def unpack(cls, packed: pa.Table, role: str, dtype: type) -> Postings:
        """Decode all postings for ``role``. ``dtype`` must match the type of the packed hashes."""
        rows = packed.filter(pc.equal(packed["role"], role))
        codec = pa.Codec("zstd")
        hashes = RaggedArray.of_bytes(rows["hashes"].to_pylist(), dtype)
        delta_buffers = map(
            codec.decompress, rows["owners"].to_pylist(), (8 * hashes.lengths).tolist()
        )
        owners = [np.frombuffer(buffer, np.int64).cumsum() for buffer in delta_buffers]
        return cls(hashes.values, np.concatenate([np.empty(0, np.int64), *owners]))

    def where(self, selector: np.ndarray) -> Postings:
        return Postings(self.hashes[selector], self.owners[selector])

    def holders(self) -> HashOwnerIndex:
        order = np.argsort(self.hashes)
        hashes, owners = self.where(order)
        is_run_start = run_starts(hashes)
        starts = np.flatnonzero(is_run_start)
        index = np.empty(len(order), np.int64)
        index[order] = np.cumsum(is_run_start) - 1
        min_owners = np.minimum.reduceat(owners, starts)
        max_owners = np.maximum.reduceat(owners, starts)
        return HashOwnerIndex(hashes[starts], min_owners, max_owners, index)

    def pack(self, role: str, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Return one ``PACKED_SCHEMA`` row per non-empty bucket, with delta-compressed owners."""
        order = np.lexsort((self.owners, bucket_ids))
        (hashes, owners), bucket_ids = self.where(order), bucket_ids[order]
        offsets = np.flatnonzero(np.append(run_starts(bucket_ids), True))
        deltas = np.diff(owners, prepend=0)
        deltas[offsets[:-1]] = owners[offsets[:-1]]
        codec = pa.Codec("zstd", 1)
        compressed = [
            codec.compress(deltas[start:end], asbytes=True)
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
                "role": pa.repeat(role, len(compressed)),
                "hashes": RaggedArray(hashes, offsets).to_binary(),
                "owners": pa.array(compressed, pa.binary()),
            }
        )

    def pack_by_hash(self, role: str, num_buckets: int) -> pa.RecordBatch:
        """Bucket by the upper 32 bits of each hash and pack only the lower 32 bits."""
        truncated = Postings(self.hashes.astype(np.uint32), self.owners)
        return truncated.pack(role, (self.hashes >> 32) % num_buckets)

    def pack_by_owner(self, role: str, num_buckets: int) -> pa.RecordBatch:
        return self.pack(role, mix64(self.owners) % num_buckets)
