"""Vector search over an inverted file (IVF) index of k-means cells.

Each document is assigned to its nearest centroid, and a request first probes the cells closest to
it (Sivic and Zisserman, 2003; Jégou, Douze and Schmid, 2011). Cell radii then give an upper
bound on similarity, so only cells that could improve the results are scanned in a second pass.
The speedup depends on how well the corpus clusters, but recall does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.chance import DEFAULT_SEED
from millwright.functions.vectors import EMBEDDING_SIZE, angle_between
from millwright.operators.grouping import aggregate_by
from millwright.search.documents import top_k_results
from millwright.search.vectors import (
    document_vectors,
    find_nearest_neighbors,
    request_vectors,
)
from millwright.session import materialize, run_together
from millwright.sources.tables import TableFolder

DEFAULT_CELLS = 256

_TABLE_SCHEMAS = {
    "vector_documents": "doc_id STRING, scopes ARRAY<STRING>, embedding ARRAY<FLOAT>, cell INT",
    "vector_cells": "cell INT, centre ARRAY<DOUBLE>, radius DOUBLE",
    "vector_census": "scope STRING, cell INT, members BIGINT",
}


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over document embeddings.

    ``documents`` holds the vectors and their cell assignments, ``cells`` each cell's centroid and
    radius, and ``census`` the document count per scope and cell.
    """

    documents: DataFrame
    cells: DataFrame
    census: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        tables: TableFolder,
        cells: int = DEFAULT_CELLS,
        size: int = EMBEDDING_SIZE,
        seed: int = DEFAULT_SEED,
    ) -> VectorIndex:
        """Cluster all ``current_documents`` into at most ``cells`` cells and write the index.

        A good value for ``cells`` is about the square root of the document count. All centroids
        are broadcast to every task.
        """
        vectors = materialize(document_vectors(documents, size))
        clustered, centroids = _cluster_vectors(vectors, cells, size, seed)
        # Range partitioning on (cell, doc_id) co-locates each cell but splits a skewed one across files.
        stored = tables.replace("vector_documents", clustered.orderBy("cell", "doc_id"))
        members = stored.selectExpr("explode(scopes) AS scope", "cell").where(
            "scope IS NOT NULL"
        )
        member_counts = aggregate_by(members, ["scope", "cell"], "count(*) AS members")
        centroid_table = pa.table(
            {"cell": pa.array(range(len(centroids)), pa.int32()), "centre": centroids}
        )
        centroids = F.broadcast(tables.spark.createDataFrame(centroid_table))
        radius_expr = f"max({angle_between('embedding', 'centre')}) AS radius"
        cell_stats = aggregate_by(
            stored.join(centroids, "cell"), ["cell"], radius_expr
        ).join(centroids, "cell")
        run_together(
            tables.spark,
            [
                lambda: tables.replace("vector_census", member_counts),
                lambda: tables.replace("vector_cells", cell_stats),
            ],
        )
        return cls.load(tables)

    @classmethod
    def is_stored(cls, tables: TableFolder) -> bool:
        return all(tables.is_complete(name) for name in _TABLE_SCHEMAS)

    @classmethod
    def load(cls, tables: TableFolder) -> VectorIndex:
        return cls(
            *(tables.read(name, schema) for name, schema in _TABLE_SCHEMAS.items())
        )

    def search(
        self,
        requests: DataFrame,
        limit: int = 10,
        reach: float = 1.0,
        candidates_per_result: int = 25,
        size: int = EMBEDDING_SIZE,
    ) -> DataFrame:
        """Return the most similar documents for each request, with exact cosine similarities.

        A request probes its nearest cells until they contain ``candidates_per_result`` times
        ``limit`` documents matching its filter, then every cell that could beat its lowest-ranked
        result. ``reach`` scales the cell radius used for pruning: at 1 the search is exact, and
        lower values trade recall for speed.
        """
        distance_window = "OVER (PARTITION BY request_id ORDER BY angle, cell)"
        min_candidates = max(1, candidates_per_result) * limit
        queries = materialize(request_vectors(requests, size))
        ranked_cells = materialize(
            queries.join(self.census, "scope")
            .join(F.broadcast(self.cells), "cell")
            .selectExpr(
                "* EXCEPT (centre, embedding)",
                f"{angle_between('embedding', 'centre')} AS angle",
            )
            .selectExpr(
                "request_id",
                "cell",
                f"sum(members) {distance_window} - members < {min_candidates} AS is_near",
                f"cos(greatest(angle - {float(reach)}D * radius, 0)) AS at_best",
            )
        )
        first_pass = materialize(
            self._search_cells(queries, ranked_cells.where("is_near"), limit)
        )
        thresholds = aggregate_by(
            first_pass, ["request_id"], "min(similarity) AS to_beat"
        )
        remaining_cells = ranked_cells.where("NOT is_near").join(
            thresholds, "request_id"
        )
        # The tolerance keeps documents that would tie once similarities are rounded.
        candidate_cells = remaining_cells.where("at_best > to_beat - 2e-6")
        results = first_pass.union(self._search_cells(queries, candidate_cells, limit))
        return top_k_results(results.drop("result_rank"), "similarity", limit)

    def _search_cells(
        self, queries: DataFrame, selected_cells: DataFrame, limit: int
    ) -> DataFrame:
        probes = materialize(
            selected_cells.join(queries, "request_id").selectExpr(
                "request_id", "concat(cell, ':', scope) AS scope", "embedding", "cell"
            )
        )
        # A literal IN list is pushed down to the Parquet scan, which skips other cells' row groups.
        cell_ids = probes.selectExpr("array_join(collect_set(cell), ', ')").first()[0]
        candidates = self.documents.where(f"cell IN ({cell_ids or 'NULL'})").selectExpr(
            "doc_id",
            "transform(scopes, scope -> concat(cell, ':', scope)) AS scopes",
            "embedding",
        )
        return find_nearest_neighbors(probes.drop("cell"), candidates, limit)


def _cluster_vectors(
    vectors: DataFrame, cells: int, size: int, seed: int
) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means on all vectors and return them with a ``cell`` column, plus the centroids."""
    cells = min(cells, vectors.count())
    if cells < 2:
        return vectors.selectExpr("*", "0 AS cell"), [[1.0] * size]
    points = vectors.withColumn("features", array_to_vector(F.col("embedding")))
    model = KMeans(
        k=cells,
        predictionCol="cell",
        distanceMeasure="cosine",
        initMode="random",
        maxIter=6,
        seed=seed,
    ).fit(points)
    return model.transform(points).drop("features"), [
        c.tolist() for c in model.clusterCenters()
    ]
