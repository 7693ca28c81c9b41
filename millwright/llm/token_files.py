"""Read and write token ids as Arrow stream files of fixed-length sequences for model training.

The output folder contains one file per range of document ids, plus a ``manifest.parquet`` table
that lists the files in order. Each row of a file is one sequence::

    input_ids       fixed_size_list<uint16 or uint32>   packed documents, each followed by an end id
    attention_mask  fixed_size_list<bool>               false for the padding at the end of the file
    documents       list<struct<doc_id, offset, n_tokens>>   documents that start in this sequence

Each task attempt writes to a unique file name, and the manifest, which Spark commits, lists only
files from successful attempts. A lost executor therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.batches import build_struct_list_array, split_batches_by_text_size
from millwright.llm.columns import select_id_and_text
from millwright.llm.ragged import RaggedArray, lengths_to_offsets
from millwright.llm.sharing import share
from millwright.llm.tokenizer import Tokenizer
from millwright.session import materialize
from millwright.sources.tables import TableFolder

MANIFEST_NAME = "manifest"


@dataclass(frozen=True)
class _SequenceLayout:
    sequence_length: int
    id_type: type
    pad_id: int

    def batch(
        self, ids: np.ndarray, documents: pa.RecordBatch, first_token: int
    ) -> pa.RecordBatch:
        """Build a batch of sequences from ``ids``, which start at ``first_token`` in their file."""
        n_sequences = -(-len(ids) // self.sequence_length)
        padded = np.full(n_sequences * self.sequence_length, self.pad_id, self.id_type)
        padded[: len(ids)] = ids
        mask = np.zeros(len(padded), bool)
        mask[: len(ids)] = True
        row, offset = np.divmod(
            documents["start"].to_numpy() - first_token, self.sequence_length
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    padded, self.sequence_length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    mask, self.sequence_length
                ),
                "documents": build_struct_list_array(
                    np.searchsorted(row, np.arange(n_sequences + 1)),
                    doc_id=documents["doc_id"],
                    offset=offset,
                    n_tokens=documents["n_tokens"],
                ),
            }
        )

    def pack(
        self, encoded: Iterable[tuple[pa.Array, RaggedArray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack a stream of tokenized documents into fixed-length sequences, padding the last one."""
        buffer = np.empty(0, np.int32)
        pending_docs = []
        n_written = 0
        for doc_ids, ids in encoded:
            starts = n_written + len(buffer) + ids.offsets[:-1]
            new_docs = pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": ids.lengths}
            )
            documents = pa.concat_batches([*pending_docs, new_docs])
            buffer = np.concatenate([buffer, ids.values])
            flush_size = len(buffer) - len(buffer) % self.sequence_length
            n_started = np.searchsorted(
                documents["start"].to_numpy(), n_written + flush_size
            )
            if flush_size:
                yield self.batch(buffer[:flush_size], documents[:n_started], n_written)
            buffer = buffer[flush_size:]
            pending_docs = [documents[n_started:]]
            n_written = n_written + flush_size
        if len(buffer):
            yield self.batch(buffer, pending_docs[0], n_written)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and write all documents in ascending ``doc_id`` order, and return the manifest.

    The manifest has one row per file: ``file``, ``n_docs``, ``n_tokens``, ``n_sequences``, and the
    file's ``first_token`` and ``first_sequence`` offsets within the corpus. One file is written per
    shuffle partition. Token ids are stored as uint16 if they all fit. ``folder`` must be accessible
    to PyArrow on every executor, and must not already contain a manifest.

    A null or empty text is written as just the end id. Duplicate rows are kept; ties on ``doc_id``
    are broken deterministically by a hash of the text, and null ids sort last. Other columns are
    ignored. An empty input produces an empty manifest and no files.
    """
    if sequence_length < 1 or min(end_id, pad_id) < 0:
        raise ValueError(
            "The sequence length must be positive, and no id can be negative."
        )
    tables = TableFolder(docs.sparkSession, folder)
    if tables.is_complete(MANIFEST_NAME):
        raise FileExistsError(f"{folder} already holds token files.")
    tables.files.make_folder(tables.folder)
    folder_uri = tables.files.address_of(tables.folder)
    fits_16_bits = max(tokenizer.largest_id, end_id, pad_id) < 1 << 16
    layout = _SequenceLayout(
        sequence_length, np.uint16 if fits_16_bits else np.uint32, pad_id
    )
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(batch: pa.RecordBatch) -> tuple[pa.Array, RaggedArray]:
        ids = broadcast_tokenizer.value.encode(batch["text"])
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return batch["doc_id"], RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            folder_uri, layout.pack(map(encode, split_batches_by_text_size(batches)))
        )

    sorted_docs = select_id_and_text(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    schema = (
        "part BIGINT, file STRING, n_docs BIGINT, n_tokens BIGINT, n_sequences BIGINT"
    )
    files = materialize(sorted_docs.mapInArrow(write_partition, schema))
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_files)),
        "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_files)),
    }
    return tables.replace(MANIFEST_NAME, files.withColumns(offset_columns).drop("part"))


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
    entry = {
        "part": partition_id,
        "file": file_name,
        "n_docs": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
    with filesystem.open_output_stream(path) as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_docs"] += len(batch["documents"].flatten())
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            entry["n_sequences"] += batch.num_rows
    yield pa.RecordBatch.from_pylist([entry])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the corpus, excluding padding. ``ids`` contains
    little-endian unsigned 32-bit integers, including the end id.
    """
    tables = TableFolder(spark, folder)
    folder_uri = tables.files.address_of(tables.folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{folder_uri}/{entry['file']}")
            with filesystem.open_input_stream(path) as file:
                yield from _unpack_documents(
                    pa.ipc.open_stream(file), entry["first_token"]
                )

    files = tables.read(MANIFEST_NAME).select("file", "first_token")
    partitioned_files = files.repartitionByRange(max(files.count(), 1), "first_token")
    return partitioned_files.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    buffer, pending_docs = np.empty(0, "<u4"), []
    for batch in batches:
        buffer = np.concatenate(
            [buffer, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        documents = pa.concat_arrays([*pending_docs, batch["documents"].flatten()])
        offsets = lengths_to_offsets(documents.field("n_tokens").to_numpy())
        complete_docs = RaggedArray(buffer, offsets[offsets <= len(buffer)])
        yield pa.record_batch(
            {
                "doc_id": documents.field("doc_id")[: len(complete_docs)],
                "start": start + complete_docs.offsets[:-1],
                "n_tokens": complete_docs.lengths,
                "ids": complete_docs.to_binary(),
            }
        )
        n_consumed = complete_docs.offsets[-1]
        buffer = buffer[n_consumed:]
        pending_docs = [documents[len(complete_docs) :]]
        start = start + n_consumed


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if urlparse(uri).scheme == "file":
        return pyarrow.fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    # Hadoop and Arrow use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFileReader:
    """Memory-mapped, random-access reader for a single local token file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._first_rows = lengths_to_offsets(
            [batch.num_rows for batch in self._batches]
        )

    def __len__(self) -> int:
        return int(self._first_rows[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return one sequence's token ids and attention mask as zero-copy views of the file."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._first_rows, index, side="right") - 1
        batch = self._batches[batch_index]
        row = index - self._first_rows[batch_index]
        return batch["input_ids"][row].values, batch["attention_mask"][row].values
