"""Jobs that index and search the maintenance documents.

Search jobs take the path of a saved ``index``; without one they index the documents on the fly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.alerts import alerting_sensors
from millwright.plans.fleet import Fleet
from millwright.search import hybrid, keyword, lookups, vectors
from millwright.search.cells import DEFAULT_CELLS, VectorIndex
from millwright.search.documents import current_documents
from millwright.search.embedding import TextEncoder
from millwright.search.embedding_store import EmbeddingStore
from millwright.search.index import SearchIndex
from millwright.session import materialize
from millwright.sources.tables import TableFolder

# Keyword ranking needs neither of these large columns once the content has been tokenized.
_LARGE_COLUMNS = ("content", "embedding")


def _read_current_documents(tables: TableFolder) -> DataFrame:
    return current_documents(tables.read("maintenance_docs"))


def _load_index(
    tables: TableFolder, index: str | None, exclude_columns: Sequence[str] = ()
) -> SearchIndex:
    if index is None:
        return SearchIndex.build(tables.read("maintenance_docs"), exclude_columns)
    return SearchIndex.load(TableFolder(tables.spark, index))


def search_index_build(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Build and save the full-text index of the current documents, and return its postings."""
    search_index = SearchIndex.build(
        TableFolder(spark, source).read("maintenance_docs")
    )
    return search_index.save(TableFolder(spark, destination)).with_frequencies()


def keyword_search(
    spark: SparkSession, source: str, index: str | None = None, limit: int = 10
) -> DataFrame:
    """Run a keyword search for each saved request, including matches on part numbers."""
    tables = TableFolder(spark, source)
    requests_df = tables.read("search_requests")
    return keyword.keyword_search(
        _load_index(tables, index, _LARGE_COLUMNS), requests_df, limit
    )


def vector_search(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Run an exact nearest-neighbour vector search for each saved request."""
    tables = TableFolder(spark, source)
    return vectors.vector_search(
        _read_current_documents(tables), tables.read("search_requests"), limit
    )


def hybrid_search(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    limit: int = 10,
    columns: Sequence[str] = hybrid.DISPLAY_COLUMNS,
    text: str | None = None,
    filter_attribute: str | None = None,
    filter_value: str | None = None,
) -> DataFrame:
    """Fuse keyword and vector results into one ranking per saved request, with display columns.

    If ``text`` is given, run that single query instead, using ``typed_text_search``.
    """
    if text is not None:
        return typed_text_search(
            spark, source, text, filter_attribute, filter_value, index, limit, columns
        )
    tables = TableFolder(spark, source)
    requests_df = tables.read("search_requests")
    return hybrid.hybrid_search(_load_index(tables, index), requests_df, limit, columns)


def typed_text_search(
    spark: SparkSession,
    source: str,
    text: str,
    filter_attribute: str | None = None,
    filter_value: str | None = None,
    index: str | None = None,
    limit: int = 10,
    columns: Sequence[str] = hybrid.DISPLAY_COLUMNS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Run a hybrid keyword and vector search for a single free-text query.

    The keyword index and embeddings in ``index`` are reused, or built and saved there if missing.
    Documents added or updated since they were saved are indexed and embedded on the fly.
    """
    tables = TableFolder(spark, source)
    index_folder = TableFolder(spark, index)
    doc_versions_df = tables.read("maintenance_docs")
    if SearchIndex.is_stored(index_folder):
        keyword_index = SearchIndex.load(index_folder).matching(doc_versions_df)
    else:
        keyword_index = SearchIndex.build(doc_versions_df).save(index_folder)
    store = EmbeddingStore.open(keyword_index.documents, index_folder, encoder)

    params = dict(
        query_text=text, filter_attribute=filter_attribute, filter_value=filter_value
    )
    request_df = spark.range(1, numPartitions=1).toDF("request_id")
    request_df = request_df.withColumns(
        {name: F.lit(value).cast("string") for name, value in params.items()}
    )
    request_df = materialize(store.encoder.embed(request_df, "query_text"))
    embedding_dim = len(request_df.first().embedding or ())
    rank_columns = ["word_rank", "meaning_rank"]
    embedded_df = store.attach_to(keyword_index.documents)
    results_df = hybrid.hybrid_search(
        keyword_index,
        request_df,
        limit,
        [*rank_columns, *columns],
        size=embedding_dim,
        embedded=embedded_df,
    )
    query_df = request_df.selectExpr(
        "request_id", "query_text", "embedding AS query_embedding"
    )
    return results_df.join(F.broadcast(query_df), "request_id").select(
        "query_text",
        "result_rank",
        "doc_id",
        *rank_columns,
        "fused_score",
        *columns,
        "query_embedding",
    )


def vector_index_build(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Build and save the approximate search index, and return the document count per cell."""
    documents_df = _read_current_documents(TableFolder(spark, source))
    vector_index = VectorIndex.build(
        documents_df, TableFolder(spark, destination), cells
    )
    return vector_index.census.where("scope = 'all'").drop("scope")


def approximate_vector_search(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    limit: int = 10,
    reach: float = 1.0,
) -> DataFrame:
    """Run an approximate nearest-neighbour search for each saved request, pruning distant cells.

    The vector index is built and saved first unless ``index`` already contains one. A ``reach``
    below 1 prunes more cells, at the risk of lower recall.
    """
    tables = TableFolder(spark, source)
    index_folder = TableFolder(spark, index)
    if not VectorIndex.is_stored(index_folder):
        VectorIndex.build(_read_current_documents(tables), index_folder)
    return VectorIndex.load(index_folder).search(
        tables.read("search_requests"), limit, reach
    )


def doc_embedding(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Compute and save an embedding of each current document's title and full content.

    If no ``encoder`` is given, one is fitted on the documents and saved as ``text_encoder``, so
    that queries can be embedded in the same vector space.
    """
    documents_df = _read_current_documents(TableFolder(spark, source))
    return EmbeddingStore.build(
        documents_df, TableFolder(spark, destination), encoder
    ).vectors


def learnt_vector_search(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    limit: int = 10,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Embed each saved request's text and run a vector search, without precomputed query vectors.

    Uses the embeddings that ``doc_embedding`` saved in ``index``, or computes them first, and
    embeds newer documents on the fly. The ``encoder`` must be the one that produced them.
    """
    tables = TableFolder(spark, source)
    documents_df = _read_current_documents(tables)
    store = EmbeddingStore.open(documents_df, TableFolder(spark, index), encoder)
    requests_df = materialize(
        store.encoder.embed(tables.read("search_requests"), "query_text")
    )
    embedding_dim = requests_df.selectExpr("max(array_size(embedding))").first()[0] or 0
    return vectors.vector_search(
        store.attach_to(documents_df), requests_df, limit, embedding_dim
    )


def dispatch_documents(spark: SparkSession, source: str) -> DataFrame:
    """Look up each unhealthy asset's latest field note, manual, safety bulletin and spares entry."""
    fleet = Fleet(spark, source)
    return lookups.dispatch_documents(
        fleet.health, _read_current_documents(fleet.tables)
    )


def alert_document_search(
    spark: SparkSession, source: str, index: str | None = None, limit: int = 5
) -> DataFrame:
    """Retrieve the most relevant documents for each sensor alert."""
    fleet = Fleet(spark, source)
    alerts_df = alerting_sensors(fleet.equipment, fleet.summary)
    return lookups.documents_for_alerts(
        alerts_df, _load_index(fleet.tables, index, _LARGE_COLUMNS), limit
    )


def part_number_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Count the field notes and assets that mention each catalogued spare part."""
    return lookups.part_number_mentions(
        _read_current_documents(TableFolder(spark, source))
    )
