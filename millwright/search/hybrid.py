"""Hybrid search: merge keyword and vector results into a single ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.vectors import EMBEDDING_SIZE
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.search.documents import top_k_results
from millwright.search.index import SearchIndex
from millwright.search.keyword import keyword_search
from millwright.search.vectors import vector_search

SNIPPET_LENGTH = 2000
DISPLAY_COLUMNS = (
    "title",
    "category",
    "equipment_type",
    "equipment_id",
    "author",
    "doc_date",
    "snippet",
)


def fuse_rankings(
    rankings: Mapping[str, DataFrame], limit: int, rank_constant: int = 60
) -> DataFrame:
    """Merge rankings with reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).

    Input scores need not share a scale. The output has a column named after each ranking, holding
    the document's rank in it, or null if the document is absent from that ranking.
    """
    ranks = union_by_name(
        ranking.selectExpr(
            "request_id", "doc_id", "result_rank", f"result_rank AS {name}"
        )
        for name, ranking in rankings.items()
    )
    fused = aggregate_by(
        ranks,
        ["request_id", "doc_id"],
        f"sum(1D / ({int(rank_constant)} + result_rank)) AS fused_score",
        *(f"min({name}) AS {name}" for name in rankings),
    )
    return top_k_results(
        fused, "fused_score", limit, decimals=9, carried=list(rankings)
    )


def hybrid_search(
    index: SearchIndex,
    requests: DataFrame,
    limit: int = 10,
    columns: Sequence[str] = DISPLAY_COLUMNS,
    depth: int = 100,
    size: int = EMBEDDING_SIZE,
    embedded: DataFrame | None = None,
) -> DataFrame:
    """Fuse each request's top ``depth`` keyword and vector results, and add display columns.

    ``columns`` may include any document column; ``snippet``, the start of the content; and
    ``word_rank`` and ``meaning_rank``, the keyword and vector ranks. Falls back to keyword search
    alone if the documents or requests have no embeddings.

    If embeddings are stored separately from the index, pass the indexed documents joined to them
    as ``embedded``. Only the steps that need embeddings then incur the cost of that join.
    """
    embedded = index.documents if embedded is None else embedded
    depth = max(depth, limit)
    rankings = {"word_rank": keyword_search(index, requests, depth)}
    if "embedding" in embedded.columns and "embedding" in requests.columns:
        rankings["meaning_rank"] = vector_search(embedded, requests, depth, size)
    display_df = (embedded if "embedding" in columns else index.documents).withColumns(
        {
            "doc_date": F.expr("string(doc_date)"),
            "snippet": F.expr(f"left(content, {SNIPPET_LENGTH})"),
        }
    )
    top_results = broadcast_if_small(
        fuse_rankings(rankings, limit), at_most=requests.count() * limit
    )
    return display_df.join(top_results, "doc_id").select(
        "request_id", "result_rank", "doc_id", "fused_score", *columns
    )
