"""Exact nearest-neighbor search over embeddings using cosine similarity.

Requests and documents are never cross joined. Each task multiplies a bounded block of request
vectors by a bounded block of document vectors and emits only the top k matches per request.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.functions.vectors import EMBEDDING_SIZE, is_valid_vector
from millwright.operators.grouping import aggregate_by
from millwright.search.documents import (
    DOCUMENT_SCOPES,
    REQUEST_SCOPE,
    top_k_results,
    find_positions,
)

# Request vectors are broadcast up to this count; larger inputs are shuffled in tiles.
MAX_BROADCAST_REQUESTS = 50_000
REQUESTS_PER_TILE = 5_000
DOCUMENTS_PER_TILE = 10_000

_REQUESTS_PER_MATMUL = 256


def request_vectors(requests: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return ``(request_id, scope, embedding)`` for requests with a scope and a valid embedding."""
    return requests.selectExpr(
        "request_id", f"{REQUEST_SCOPE} AS scope", "embedding"
    ).where(f"scope IS NOT NULL AND {is_valid_vector('embedding', size)}")


def document_vectors(documents: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return ``(doc_id, scopes, embedding)`` for current documents with a valid embedding."""
    return documents.where(is_valid_vector("embedding", size)).selectExpr(
        "doc_id", f"{DOCUMENT_SCOPES} AS scopes", "embedding"
    )


def vector_search(
    documents: DataFrame,
    requests: DataFrame,
    limit: int = 10,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return the most similar ``current_documents`` that match each request's filter."""
    return find_nearest_neighbors(
        request_vectors(requests, size), document_vectors(documents, size), limit
    )


def find_nearest_neighbors(
    requests: DataFrame,
    documents: DataFrame,
    limit: int,
    broadcast_requests: int = MAX_BROADCAST_REQUESTS,
    tile: tuple[int, int] = (REQUESTS_PER_TILE, DOCUMENTS_PER_TILE),
) -> DataFrame:
    """Rank ``document_vectors`` against ``request_vectors``. Scopes must not overlap per request."""
    schema = f"request_id {dict(requests.dtypes)['request_id']}, doc_id STRING, similarity DOUBLE"
    collected_requests = requests.limit(broadcast_requests + 1).toArrow()
    if collected_requests.num_rows <= broadcast_requests:
        matches = _broadcast_search(collected_requests, documents, limit, schema)
    else:
        matches = _tiled_search(requests, documents, limit, schema, *tile)
    return top_k_results(matches, "similarity", limit)


def _broadcast_search(
    requests: pa.Table, documents: DataFrame, limit: int, schema: str
) -> DataFrame:
    """Broadcast the requests and score each document partition without shuffling it."""
    requests_bc = documents.sparkSession.sparkContext.broadcast(requests)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scopes = pc.unique(requests_bc.value["scope"])
        request_indices = find_positions(
            requests_bc.value["scope"].combine_chunks(), scopes
        )
        for batch in batches:
            batch_docs = pa.Table.from_batches([batch])
            parent_indices = pc.list_parent_indices(batch["scopes"]).to_numpy()
            for scope, positions in find_positions(
                batch["scopes"].flatten(), scopes
            ).items():
                scoped_docs = batch_docs.take(parent_indices[positions])
                yield from _top_k_matches(
                    requests_bc.value.take(request_indices[scope]), scoped_docs, limit
                )

    return documents.mapInArrow(search_partition, schema)


def _tiled_search(
    requests: DataFrame,
    documents: DataFrame,
    limit: int,
    schema: str,
    requests_per_tile: int,
    documents_per_tile: int,
) -> DataFrame:
    """Hash-partition each scope into a tile grid sized by its row counts and score each tile."""
    scoped_docs = documents.selectExpr(
        "explode(scopes) AS scope", "doc_id", "embedding"
    )
    heights = aggregate_by(
        requests, ["scope"], f"ceil(count(*) / {requests_per_tile}) AS height"
    )
    widths = aggregate_by(
        scoped_docs, ["scope"], f"ceil(count(*) / {documents_per_tile}) AS width"
    )
    grid_sizes = heights.join(widths, "scope")
    tile_keys = ("scope", "tile_row", "tile_column")
    request_tiles = requests.join(grid_sizes, "scope").selectExpr(
        "scope",
        "pmod(xxhash64(request_id), height) AS tile_row",
        "explode(sequence(0L, width - 1)) AS tile_column",
        "request_id",
        "embedding",
    )
    document_tiles = scoped_docs.join(grid_sizes, "scope").selectExpr(
        "scope",
        "explode(sequence(0L, height - 1)) AS tile_row",
        "pmod(xxhash64(doc_id), width) AS tile_column",
        "doc_id",
        "embedding",
    )

    def search_tile(tile_requests: pa.Table, tile_documents: pa.Table) -> pa.Table:
        matches = list(_top_k_matches(tile_requests, tile_documents, limit))
        return pa.Table.from_batches(matches) if matches else pa.table({})

    tiles = request_tiles.groupBy(*tile_keys).cogroup(
        document_tiles.groupBy(*tile_keys)
    )
    return tiles.applyInArrow(search_tile, schema)


def _top_k_matches(
    requests: pa.Table, documents: pa.Table, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's top ``limit`` documents per request, breaking ties like the final ranking."""
    num_docs = documents.num_rows
    k = min(limit, num_docs)
    if k == 0:
        return
    documents = documents.select(["doc_id", "embedding"]).sort_by("doc_id")
    doc_matrix = _normalize_embeddings(documents).T
    for start in range(0, requests.num_rows, _REQUESTS_PER_MATMUL):
        request_batch = requests.slice(start, _REQUESTS_PER_MATMUL)
        similarities = _normalize_embeddings(request_batch) @ doc_matrix
        sort_keys = np.rint(similarities * 1e6) * num_docs - np.arange(num_docs)
        doc_indices = np.argpartition(-sort_keys, k - 1, axis=1)[:, :k].ravel()
        request_indices = np.repeat(np.arange(request_batch.num_rows), k)
        yield pa.record_batch(
            {
                "request_id": request_batch["request_id"]
                .combine_chunks()
                .take(request_indices),
                "doc_id": documents["doc_id"].combine_chunks().take(doc_indices),
                "similarity": similarities[request_indices, doc_indices],
            }
        )


def _normalize_embeddings(table: pa.Table) -> np.ndarray:
    """Return the table's embeddings as a float64 matrix with L2-normalized rows."""
    flat_values = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = flat_values.astype(np.float64).reshape(table.num_rows, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
