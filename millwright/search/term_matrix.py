"""Sparse document-term matrix and its products with a table of term vectors.

Texts are hash-partitioned into blocks of roughly equal size. Each block receives the vector for
each of its terms once, however many texts use it, so vectors are never replicated per token.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import terms
from millwright.operators.grouping import aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize

WORDS_PER_BLOCK = 1_500_000


def text_key(text: str) -> str:
    """Return a SQL expression for the hash key that maps identical texts to one matrix row."""
    return f"unhex(md5({text})) AS text_key"


@dataclass(frozen=True)
class TermMatrix:
    """Distinct ``texts`` with their ``words`` and ``block``, plus the terms used in each block.

    Terms are weighted by sublinear term frequency, ``1 + ln(count)``.
    """

    texts: DataFrame
    block_terms: DataFrame
    text_count: int
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, text: str) -> TermMatrix:
        """Build the matrix by tokenizing each distinct value of ``text``. Evaluated eagerly."""
        distinct_texts = df.selectExpr(f"{text} AS text").distinct()
        tokenized = distinct_texts.selectExpr(
            text_key("text"), f"{terms('text')} AS terms"
        )
        # One string takes far fewer bytes to store and shuffle than an array of short strings.
        texts = materialize(
            tokenized.selectExpr(
                "text_key", "array_join(terms, ' ') AS words", "size(terms) AS length"
            )
        )
        text_count, word_count = texts.selectExpr(
            "count(*)", "coalesce(sum(length), 0)"
        ).first()
        num_blocks = max(1, math.ceil(word_count / WORDS_PER_BLOCK))
        texts = texts.where("length > 0").selectExpr(
            "text_key", "words", f"pmod(xxhash64(text_key), {num_blocks}) AS block"
        )
        postings = texts.selectExpr(
            "block AS term_block", "explode(array_distinct(split(words, ' '))) AS term"
        )
        block_terms = materialize(
            aggregate_by(postings, ["term_block", "term"], "count(*) AS holders")
        )
        return cls(texts, block_terms, text_count, word_count)

    def rarities(self) -> DataFrame:
        """Return each ``term`` with its inverse document frequency (IDF) as ``rarity``."""
        idf_expr = f"ln({self.text_count + 1} / sum(holders)) AS rarity"
        return aggregate_by(self.block_terms, ["term"], idf_expr)

    def project(self, vocabulary: DataFrame) -> DataFrame:
        """Compute each text's ``embedding`` as the L2-normalized weighted sum of its term vectors.

        Texts whose sum is zero, such as those with no term in the ``vocabulary``, are dropped.
        """

        def project_block(texts: pa.Table, term_vectors: pa.Table) -> pa.Table:
            rows, columns, weights = _sparse_entries(texts, term_vectors)
            sums = _sparse_matmul(
                _to_dense_matrix(term_vectors), columns, weights, rows, texts.num_rows
            )
            norms = np.linalg.norm(sums, axis=1)
            nonzero_rows = np.flatnonzero(norms > 0)
            embeddings = _to_list_array(
                (sums[nonzero_rows] / norms[nonzero_rows, None]).astype(np.float32)
            )
            return pa.table(
                {
                    "text_key": texts["text_key"].take(nonzero_rows),
                    "embedding": embeddings,
                }
            )

        schema = "text_key BINARY, embedding ARRAY<FLOAT>"
        return self._by_block(
            vocabulary.select("term", "vector"), project_block, schema
        )

    def amplify(
        self, basis: DataFrame, width: int, vector_expr: str = "vector"
    ) -> DataFrame:
        """Run one step of subspace iteration, computing ``A.T @ A @ basis``.

        ``A`` is this matrix with IDF (``rarity``) weighting and L2-normalized rows. If
        ``vector_expr`` derives the vector from the term, it is evaluated within each block, so
        the input vectors are never shuffled.
        """

        def multiply_block(texts: pa.Table, term_vectors: pa.Table) -> pa.Table:
            rows, columns, weights = _sparse_entries(texts, term_vectors)
            weights *= term_vectors["rarity"].to_numpy()[columns]
            weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
            projected = _sparse_matmul(
                _to_dense_matrix(term_vectors), columns, weights, rows, texts.num_rows
            )
            sums = _sparse_matmul(
                projected, rows, weights, columns, term_vectors.num_rows
            )
            return term_vectors.select(["term", "rarity"]).append_column(
                "vector", _to_list_array(sums)
            )

        schema = "term STRING, rarity DOUBLE, vector ARRAY<DOUBLE>"
        partial_sums = self._by_block(basis, multiply_block, schema, vector_expr)
        sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(width))
        return aggregate_by(
            partial_sums, ["term", "rarity"], f"array({sum_exprs}) AS vector"
        )

    def _by_block(
        self,
        vectors: DataFrame,
        block_func: Callable,
        schema: str,
        vector_expr: str = "vector",
    ) -> DataFrame:
        """Cogroup each block's texts with the ``vectors`` of their terms and apply ``block_func``."""

        def apply_sorted(texts: pa.Table, term_vectors: pa.Table) -> pa.Table:
            # A fixed summation order gives texts with the same words bit-identical vectors.
            return (
                block_func(texts, term_vectors.sort_by("term"))
                if term_vectors.num_rows
                else pa.table({})
            )

        block_terms = broadcast_if_small(
            self.block_terms.drop("holders"), at_most=self.word_count
        )
        partitioned = vectors.join(block_terms, "term").repartition("term_block")
        grouped_vectors = partitioned.withColumn("vector", F.expr(vector_expr)).groupBy(
            "term_block"
        )
        return (
            self.texts.groupBy("block")
            .cogroup(grouped_vectors)
            .applyInArrow(apply_sorted, schema)
        )


def _sparse_entries(
    texts: pa.Table, vocabulary: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO entries (text indices, term indices, weights) for the terms in ``vocabulary``."""
    words = pc.split_pattern(texts["words"].combine_chunks(), " ")
    text_indices = pc.list_parent_indices(words).to_numpy()
    codes = (
        pc.index_in(words.flatten(), value_set=vocabulary["term"])
        .fill_null(-1)
        .to_numpy()
    )
    flat_indices, counts = np.unique(
        (text_indices * vocabulary.num_rows + codes)[codes >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, vocabulary.num_rows)
    return rows, columns, 1 + np.log(counts)


def _sparse_matmul(
    dense: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    per: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Return ``sparse @ dense``, where ``sparse`` has ``weights`` at rows ``per`` and ``columns``."""
    sums = np.empty((num_rows, dense.shape[1]))
    for i, dense_column in enumerate(dense.T):
        sums[:, i] = np.bincount(
            per, weights * np.ascontiguousarray(dense_column)[columns], num_rows
        )
    return sums


def _to_dense_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _to_list_array(dense: np.ndarray) -> pa.Array:
    num_rows, width = dense.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, dense.ravel()
    )
