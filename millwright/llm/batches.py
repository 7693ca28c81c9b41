"""Helpers for running NumPy code over a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millwright.llm.columns import unique_column_name, text_or_empty

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 19
# Steps that pre-aggregate each slice shuffle fewer rows when slices are larger.
AGGREGATION_SLICE_BYTES = 2 << 20


def slice_by_size(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the first row, is at most ``max_size``."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(cumulative_sizes // max_size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(sizes)])
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Spark's Arrow batches, which are sized by row count, by the byte size of ``text``."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"])
            yield from (
                batch[row_slice]
                for row_slice in slice_by_size(sizes, AGGREGATION_SLICE_BYTES)
            )


def with_columns_from_text(
    docs: DataFrame, schema_ddl: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to arrays of non-null text.

    Only the text is sent to the Python workers, and only the new columns are returned, one slice
    at a time.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield pa.StructArray.from_arrays(
                    compute(texts[row_slice]), schema.names
                ).cast(arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    result_col = unique_column_name(docs, "computed")
    docs = docs.withColumn(
        result_col, compute_udf.asNondeterministic()(text_or_empty())
    )
    return docs.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def build_struct_list_array(offsets: Sequence[int], **fields) -> pa.Array:
    """Build an ``ARRAY<STRUCT>`` column from list offsets and one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
