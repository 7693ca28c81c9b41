"""Substring deduplication: remove spans found in an earlier document, using fixed-block anchors.

Every repeated span of ``min_words`` words contains a complete block of half that length, aligned to
the start of the earlier document. The algorithm therefore has three steps:

1. Index those non-overlapping blocks, and probe the index with every sliding window of that length.
2. Extend each hit in both documents to the full-length windows around it, and keep the windows that
   also occur in an earlier document. Windows are grouped by hash rather than compared pairwise, so
   the cost is linear, not quadratic, in the number of documents that share a span.
3. Merge each document's overlapping windows into maximal repeated spans, and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import build_struct_list_array, split_batches_by_text_size
from millwright.llm.columns import select_id_and_text
from millwright.llm.postings import PACKED_SCHEMA, Postings, choose_bucket_count
from millwright.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from millwright.llm.words import split_words, hash_ngrams

_RESULT_SCHEMA = """doc_id BIGINT, n_words BIGINT, n_removed BIGINT,
    repeats ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT>>, kept_text STRING"""
_BYTES_PER_WORD = 6

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal
    ``repeats`` (``first_word`` zero-based, ``end_word`` exclusive) and ``kept_text``, the remaining
    words joined by single spaces. Words are split on ASCII whitespace and compared without
    normalization. Spans are matched against the original texts, not the deduplicated output.

    A null or blank text has no words. Spans are not deduplicated within a text or between rows with
    the same id. Rows with a null id are excluded from matching. Other columns are ignored, and an
    empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    docs = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    finder = _RepeatFinder(
        min_words,
        choose_bucket_count(docs.sparkSession, total_bytes // _BYTES_PER_WORD),
    )

    def join_matches(packed: DataFrame, dtype: type) -> DataFrame:
        matches = packed.groupBy("bucket").applyInArrow(
            lambda bucket: _group_hashes_by_document(bucket, dtype),
            "doc_id BIGINT, found BINARY",
        )
        # Both calls use the same join, so Spark shuffles the texts only once.
        return docs.join(matches, "doc_id", "left")

    blocks = docs.where("doc_id IS NOT NULL").mapInArrow(
        finder.anchors_and_probes, PACKED_SCHEMA
    )
    hits = blocks.groupBy("bucket").applyInArrow(
        lambda bucket: finder.probe(bucket), PACKED_SCHEMA
    )
    windows = join_matches(hits, np.uint32).mapInArrow(
        finder.extend_hits, PACKED_SCHEMA
    )
    repeated = windows.groupBy("bucket").applyInArrow(
        lambda bucket: finder.compare(bucket), PACKED_SCHEMA
    )
    return join_matches(repeated, np.uint64).mapInArrow(finder.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _RepeatFinder:
    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def anchors_and_probes(self, batches: Batches) -> Batches:
        """Emit distinct anchors and probes per batch, plus hits for hashes its documents share."""
        for batch in split_batches_by_text_size(batches):
            windows = hash_ngrams(split_words(batch["text"]).hashed(), self.block_words)
            postings = Postings.of_rows(windows, batch["doc_id"].to_numpy())
            anchors = postings.where(
                windows.positions() % self.block_words == 0
            ).holders()
            probes = postings.holders()
            yield Postings(anchors.hashes, anchors.lowest).pack_by_hash(
                "anchor", self.buckets
            )
            yield Postings(probes.hashes, probes.highest).pack_by_hash(
                "probe", self.buckets
            )
            hashes, doc_ids = postings.where(probes.is_shared())
            yield Postings(hashes.astype(np.uint32), doc_ids).pack_by_owner(
                "found", self.buckets
            )

    def probe(self, bucket: pa.Table) -> pa.Table:
        """Emit each hit for both documents. 32-bit hash collisions are dropped after extension."""
        anchors, probes, local_hits = (
            Postings.unpack(bucket, role, np.uint32)
            for role in ("anchor", "probe", "found")
        )
        anchor_index = anchors.holders()
        positions = (
            pc.index_in(probes.hashes, pa.array(anchor_index.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        probes = probes.where(positions >= 0)
        positions = positions[positions >= 0]
        max_doc_ids = anchor_index.lowest.copy()
        np.maximum.at(max_doc_ids, positions, probes.owners)
        return self._reply(
            local_hits,
            probes.where(probes.owners > anchor_index.lowest[positions]),
            anchors.where(anchors.owners < max_doc_ids[anchor_index.index]),
        )

    def extend_hits(self, batches: Batches) -> Batches:
        """Emit the full-length windows that start less than one block before a hit."""
        for batch in split_batches_by_text_size(
            batch.filter(batch["found"].is_valid()) for batch in batches
        ):
            words = split_words(batch["text"]).hashed()
            blocks = hash_ngrams(words, self.block_words)
            hits_before = lengths_to_offsets(
                _isin_per_row(blocks, batch["found"], np.uint32)
            )
            windows = hash_ngrams(words, self.min_words)
            first_block = concat_ranges(blocks.offsets[:-1], windows.lengths)
            near_hit = (
                hits_before[first_block + self.block_words] > hits_before[first_block]
            )

            postings = Postings.of_rows(windows, batch["doc_id"].to_numpy()).where(
                near_hit
            )
            groups = postings.holders()
            # Bucket by a second hash so that collisions stay rare as the corpus grows.
            bucket_hashes = np.empty(len(groups.hashes), np.uint64)
            bucket_hashes[groups.index] = hash_ngrams(words, self.min_words, 1).values[
                near_hit
            ]
            yield Postings(groups.hashes, groups.lowest).pack(
                "window", bucket_hashes % self.buckets
            )
            duplicates = postings.where(postings.owners > groups.lowest[groups.index])
            yield duplicates.pack_by_owner("found", self.buckets)

    def compare(self, bucket: pa.Table) -> pa.Table:
        """Mark each window as a duplicate in every document except the one with the smallest id."""
        windows = Postings.unpack(bucket, "window", np.uint64)
        groups = windows.holders()
        duplicates = windows.where(windows.owners > groups.lowest[groups.index])
        return self._reply(Postings.unpack(bucket, "found", np.uint64), duplicates)

    def _reply(self, *postings: Postings) -> pa.Table:
        return pa.table(Postings.concat(*postings).pack_by_owner("found", self.buckets))

    def cut(self, batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            words = split_words(batch["text"])
            matched_rows = np.flatnonzero(
                batch["found"].is_valid().to_numpy(zero_copy_only=False)
            )
            matched_docs = batch.take(matched_rows)
            windows = hash_ngrams(
                split_words(matched_docs["text"]).hashed(), self.min_words
            )
            starts = concat_ranges(words.offsets[matched_rows], windows.lengths)
            starts = starts[_isin_per_row(windows, matched_docs["found"], np.uint64)]
            coverage_deltas = np.zeros(len(words.strings) + 1, np.int32)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + self.min_words] -= 1
            is_removed = RaggedArray(np.cumsum(coverage_deltas[:-1]) > 0, words.offsets)

            kept_offsets = pa.array(
                lengths_to_offsets(~is_removed.values)[words.offsets], pa.int32()
            )
            kept_words = words.strings.filter(~is_removed.values).cast(pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": is_removed.lengths,
                    "n_removed": is_removed.totals(is_removed.values),
                    "repeats": _find_true_runs(is_removed),
                    "kept_text": pc.binary_join(
                        pa.ListArray.from_arrays(kept_offsets, kept_words), " "
                    ),
                }
            )


def _group_hashes_by_document(bucket: pa.Table, dtype: type) -> pa.Table:
    """Return one row per document with its matched hashes, sorted and deduplicated."""
    matches = Postings.unpack(bucket, "found", dtype)
    hashes, doc_ids = matches.where(np.argsort(matches.owners))
    offsets = np.flatnonzero(np.append(run_starts(doc_ids), True))
    hash_sets = RaggedArray(hashes, offsets).distinct()
    return pa.table({"doc_id": doc_ids[offsets[:-1]], "found": hash_sets.to_binary()})


def _isin_per_row(windows: RaggedArray, hash_sets: pa.Array, dtype: type) -> np.ndarray:
    """Return whether each window's hash is in its row's set, which must be sorted and non-empty."""
    masks = [np.empty(0, bool)]
    for hashes, hash_set in zip(
        windows, RaggedArray.of_bytes(hash_sets.to_pylist(), dtype)
    ):
        hashes = hashes.astype(dtype)
        masks.append(
            hash_set.take(np.searchsorted(hash_set, hashes), mode="clip") == hashes
        )
    return np.concatenate(masks)


def _find_true_runs(mask: RaggedArray) -> pa.Array:
    bounds = np.flatnonzero(np.append(mask.run_starts(), True))
    is_true = mask.values[bounds[:-1]]
    starts = bounds[:-1][is_true]
    ends = bounds[1:][is_true]
    offsets = np.searchsorted(starts, mask.offsets)
    row_starts = np.repeat(mask.offsets[:-1], np.diff(offsets))
    return build_struct_list_array(
        offsets, first_word=starts - row_starts, end_word=ends - row_starts
    )
