"""Incrementally update the full-text index as documents are added and revised."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.search.index import SearchIndex
from millwright.sources.tables import TableFolder
from millwright.streaming.batches import EVERY_HOUR, for_each_batch, with_heartbeat


def keep_search_index(
    versions: DataFrame, target: TableFolder, every: str | None = EVERY_HOUR
) -> StreamingQuery:
    """Upsert a stream of document versions into the index in ``target``, which may be empty.

    Only new versions are tokenized and written; any version that is not newer than the indexed
    one is ignored. Open the result with ``SearchIndex.load``.
    """
    process_batch = partial(SearchIndex.refresh, target)
    return for_each_batch(
        with_heartbeat(versions), process_batch, target, "search_index", every
    )
