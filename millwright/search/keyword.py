"""Keyword search with BM25 ranking (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import is_in, terms
from millwright.operators.grouping import aggregate_by
from millwright.operators.joining import BROADCAST_ROWS
from millwright.search.documents import (
    DOCUMENT_SCOPES,
    REQUEST_SCOPE,
    top_k_results,
    find_positions,
)
from millwright.search.index import SearchIndex
from millwright.session import materialize

# Up to this many distinct terms are pushed down to the scan, so it can skip other terms' pages.
_MAX_PUSHDOWN_TERMS = 2_000


def keyword_search(
    index: SearchIndex,
    requests: DataFrame,
    limit: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return each request's top documents among those matching its filter and at least one term.

    Document frequencies and average length are corpus-wide, so filters do not affect scores.
    If the requests have at most ``broadcast_rows`` terms in total, they are broadcast and each
    batch of documents emits only its top ``limit`` per request. Otherwise they are shuffle-joined
    to the postings, where Spark's skew handling splits the common terms.
    """
    corpus_size, avg_doc_length = index.documents.selectExpr(
        "count(*)", "avg(doc_length)"
    ).first()
    weights = compute_term_weights(index, requests, corpus_size)
    weights = materialize(
        weights.withColumn("weight", F.col("rarity") * (k1 + 1)).drop("rarity")
    )
    length_norm = f"{k1}D * (1 - {b}D + {b}D * doc_length / {avg_doc_length or 1}D)"
    if weights.count() <= broadcast_rows:
        documents = index.documents.selectExpr(
            "doc_id",
            f"{DOCUMENT_SCOPES} AS scopes",
            "counts",
            f"{length_norm} AS damping",
        )
        scored = _score_with_broadcast(documents, weights, limit)
    else:
        scored = aggregate_by(
            index.postings.join(weights, "term").where(
                f"array_contains({DOCUMENT_SCOPES}, scope)"
            ),
            ["request_id", "doc_id"],
            f"sum(weight * term_count / (term_count + {length_norm})) AS score",
        )
    return top_k_results(scored, "score", limit)


def compute_term_weights(
    index: SearchIndex, requests: DataFrame, corpus_size: int
) -> DataFrame:
    """Return ``request_id``, ``scope`` and IDF (``rarity``) for each query ``term`` in the index."""
    query_terms = requests.selectExpr(
        "request_id",
        f"{REQUEST_SCOPE} AS scope",
        f"explode(array_distinct({terms('query_text')})) AS term",
    ).where("scope IS NOT NULL")
    distinct_terms = (
        query_terms.select("term")
        .distinct()
        .limit(_MAX_PUSHDOWN_TERMS + 1)
        .toArrow()["term"]
    )
    postings = index.postings
    if len(distinct_terms) <= _MAX_PUSHDOWN_TERMS:
        postings = postings.where(is_in("term", distinct_terms.to_pylist()))
    idf_expr = f"ln(1 + ({corpus_size} - holders + 0.5D) / (holders + 0.5D)) AS rarity"
    doc_frequencies = aggregate_by(postings, ["term"], "count(*) AS holders")
    return query_terms.join(doc_frequencies, "term").selectExpr(
        *query_terms.columns, idf_expr
    )


def _score_with_broadcast(
    documents: DataFrame, weights: DataFrame, limit: int
) -> DataFrame:
    """Return each request's top documents per batch. ``weights`` must be small enough to broadcast."""
    weights_table = weights.toArrow().sort_by(
        [("request_id", "ascending"), ("term", "ascending")]
    )
    weights_bc = documents.sparkSession.sparkContext.broadcast(weights_table)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = {
            name: weights_bc.value[name].combine_chunks()
            for name in weights_bc.value.column_names
        }
        term = columns["term"].dictionary_encode()
        scope = columns["scope"].dictionary_encode()
        term_codes = term.indices.to_numpy()
        scope_codes = scope.indices.to_numpy()
        term_weights = columns["weight"].to_numpy()
        rows_per_request = find_positions(
            columns["request_id"], pc.unique(columns["request_id"])
        ).values()
        for batch in batches:
            block = _DocumentBlock(
                batch.sort_by("doc_id"), term.dictionary, scope.dictionary
            )
            results = [
                (
                    rows[0],
                    *block.best(
                        term_codes[rows],
                        term_weights[rows],
                        scope_codes[rows[0]],
                        limit,
                    ),
                )
                for rows in rows_per_request
            ]
            if results:
                request_indices, doc_indices, scores = zip(*results)
                request_indices = np.repeat(
                    request_indices, list(map(len, doc_indices))
                )
                yield pa.record_batch(
                    {
                        "request_id": columns["request_id"].take(request_indices),
                        "doc_id": block.doc_ids.take(np.concatenate(doc_indices)),
                        "score": np.concatenate(scores),
                    }
                )

    schema = (
        f"request_id {dict(weights.dtypes)['request_id']}, doc_id STRING, score DOUBLE"
    )
    return documents.mapInArrow(score_batches, schema)


class _DocumentBlock:
    """In-memory inverted index of the queried terms and scopes, over a batch sorted by ``doc_id``."""

    def __init__(
        self, batch: pa.RecordBatch, query_terms: pa.Array, query_scopes: pa.Array
    ):
        self.doc_ids = batch["doc_id"]
        entries = batch["counts"].flatten()
        doc_indices = pc.list_parent_indices(batch["counts"]).to_numpy()
        counts = entries.field("term_count").to_numpy()
        saturation = counts / (counts + batch["damping"].to_numpy()[doc_indices])
        by_term = find_positions(entries.field("term"), query_terms)
        self._holders = {
            term: (doc_indices[pos], saturation[pos]) for term, pos in by_term.items()
        }
        doc_indices = pc.list_parent_indices(batch["scopes"]).to_numpy()
        by_scope = find_positions(batch["scopes"].flatten(), query_scopes)
        self._members = {scope: doc_indices[pos] for scope, pos in by_scope.items()}

    def best(
        self, term_codes: np.ndarray, weights: np.ndarray, scope_code: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of one request's top ``limit`` documents.

        Ties are broken the same way as in the final ranking.
        """
        scores = np.zeros(len(self.doc_ids))
        for term, weight in zip(term_codes, weights):
            if term in self._holders:
                doc_indices, saturation = self._holders[term]
                scores[doc_indices] += weight * saturation
        candidates = self._members.get(scope_code, np.empty(0, np.int64))
        candidates = candidates[scores[candidates] > 0]
        if len(candidates) > limit:
            sort_key = np.rint(scores[candidates] * 1e6) * len(scores) - candidates
            candidates = candidates[np.argpartition(-sort_key, limit)[:limit]]
        return candidates, scores[candidates]
