"""Persisted document embeddings, tagged with the encoder that produced them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.joining import broadcast_if_small
from millwright.search.embedding import CorpusEncoder, CustomEncoder, TextEncoder
from millwright.search.term_matrix import TermMatrix
from millwright.session import materialize
from millwright.sources.tables import TableFolder

_ENCODER = "text_encoder"
_EMBEDDINGS = "doc_embeddings"
_VERSION_KEY = ["doc_id", "last_updated"]


def _extract_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        *_VERSION_KEY, r"nullif(concat_ws('\n', title, content), '') AS text"
    )


@dataclass(frozen=True)
class EmbeddingStore:
    """Embedding ``vectors`` per document version, and the ``encoder`` that produced them."""

    encoder: CorpusEncoder | CustomEncoder
    vectors: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, tables: TableFolder, model: TextEncoder | None = None
    ) -> EmbeddingStore:
        """Embed ``current_documents`` and store the vectors.

        If no ``model`` is given, fit an encoder on the corpus and store it too.
        """
        texts = _extract_texts(documents)
        if model is None:
            matrix = TermMatrix.of(texts, "text")
            encoder_df = CorpusEncoder.fit(texts, "text", matrix=matrix).to_table()
            encoder = CorpusEncoder.from_table(tables.replace(_ENCODER, encoder_df))
            embedded = encoder.embed(texts, "text", matrix)
        else:
            encoder = CustomEncoder(model)
            embedded = encoder.embed(texts, "text")
        tagged = embedded.withColumn("encoder", F.lit(encoder.name))
        return cls(
            encoder, tables.replace(_EMBEDDINGS, tagged.drop("text")).drop("encoder")
        )

    @classmethod
    def open(
        cls, documents: DataFrame, tables: TableFolder, model: TextEncoder | None = None
    ) -> EmbeddingStore:
        """Load the stored embeddings, or ``build`` them if there are none.

        Raises ``ValueError`` if they were produced by a different encoder.
        """
        stored = tables.read(_EMBEDDINGS) if tables.is_complete(_EMBEDDINGS) else None
        if stored is None or (first_row := stored.select("encoder").first()) is None:
            return cls.build(documents, tables, model)
        encoder = CustomEncoder(model) if model is not None else None
        if encoder is None and tables.is_complete(_ENCODER):
            encoder = CorpusEncoder.from_table(tables.read(_ENCODER))
        if encoder is None or encoder.name != first_row.encoder:
            raise ValueError(
                f"The embeddings in {tables.folder} were made by {first_row.encoder}. "
                "Search with that encoder, or embed the documents again."
            )
        return cls(encoder, stored.drop("encoder"))

    def attach_to(self, documents: DataFrame) -> DataFrame:
        """Join each document to its ``embedding``, computing any that are missing from the store."""
        vectors = self.vectors
        # Anti-join on the key columns only, to avoid shuffling text that is already embedded.
        missing = materialize(
            documents.select(*_VERSION_KEY).join(vectors, _VERSION_KEY, "left_anti")
        )
        if not missing.isEmpty():
            texts = _extract_texts(documents).join(
                broadcast_if_small(missing), _VERSION_KEY, "left_semi"
            )
            new_vectors = materialize(
                self.encoder.embed(materialize(texts), "text").drop("text")
            )
            vectors = vectors.unionByName(new_vectors)
        return documents.drop("embedding").join(vectors, _VERSION_KEY)
