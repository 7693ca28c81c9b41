"""Document and query embeddings, from a user-supplied model or one fitted on the corpus.

The built-in encoder uses latent semantic analysis (Deerwester et al., 1990): TF-IDF vectors are
projected onto the top singular vectors of the corpus, so terms used in similar contexts get similar
embeddings. The singular vectors are computed by subspace iteration (Halko, Martinsson and Tropp,
2011). The model is a table with one vector per term, applied block by block; only a small Gram
matrix (components by components) is collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.chance import DEFAULT_SEED
from millwright.functions.vectors import EMBEDDING_SIZE
from millwright.operators.grouping import aggregate_by
from millwright.search.term_matrix import TermMatrix, text_key
from millwright.session import materialize

TextEncoder = Callable[[list[str]], Sequence[Sequence[float]]]

_OVERSAMPLING_DIMS = 16


@dataclass(frozen=True)
class CustomEncoder:
    """Wrapper for a user-supplied model, which receives batches of full, non-null texts."""

    model: TextEncoder

    @property
    def name(self) -> str:
        """Identifier stored with the embeddings to prevent comparing vectors across encoders."""
        qualname = getattr(self.model, "__qualname__", type(self.model).__qualname__)
        return f"{self.model.__module__}:{qualname}"

    def embed(self, df: DataFrame, text: str) -> DataFrame:
        """Add or replace the ``embedding`` column, which is null where ``text`` is null."""

        @F.arrow_udf("array<float>")
        def encode(texts: pa.Array) -> pa.Array:
            non_null_texts = texts.drop_null().to_pylist()
            vectors = iter(self.model(non_null_texts) if non_null_texts else ())
            rows = [
                list(next(vectors)) if valid else None
                for valid in texts.is_valid().to_pylist()
            ]
            return pa.array(rows, pa.list_(pa.float32()))

        return df.withColumn("embedding", encode(F.expr(text)))


@dataclass(frozen=True)
class CorpusEncoder:
    """LSA encoder: ``vocabulary`` holds a ``vector`` per ``term``; ``name`` is unique to each fit."""

    vocabulary: DataFrame
    name: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: str,
        size: int = EMBEDDING_SIZE,
        passes: int = 2,
        seed: int = DEFAULT_SEED,
        matrix: TermMatrix | None = None,
    ) -> CorpusEncoder:
        """Fit ``size`` components on the distinct values of ``text``, in ``passes`` iterations.

        Pass the same ``matrix`` here and to ``embed`` to tokenize the texts only once.
        """
        matrix = matrix or TermMatrix.of(df, text)
        width = size + _OVERSAMPLING_DIMS
        random_expr = f"transform(sequence(1, {width}), n -> xxhash64({seed}, n, term) / pow(2, 63))"
        basis = matrix.rarities().selectExpr("*", f"{random_expr} AS vector")
        for iteration in range(passes):
            product = matrix.amplify(
                basis, width, "vector" if iteration else random_expr
            )
            basis = _orthonormalize(materialize(product), width)
        vocabulary = materialize(basis).selectExpr(
            "term", f"transform(slice(vector, 1, {size}), x -> x * rarity) AS vector"
        )
        return cls(vocabulary, f"learnt:{uuid.uuid4().hex}")

    def embed(
        self, df: DataFrame, text: str, matrix: TermMatrix | None = None
    ) -> DataFrame:
        """Set ``embedding`` to a unit vector, or to null if all terms are out of vocabulary."""
        vectors = (matrix or TermMatrix.of(df, text)).project(self.vocabulary)
        keyed = df.drop("embedding").selectExpr("*", text_key(text))
        return keyed.join(materialize(vectors), "text_key", "left").drop("text_key")

    def to_table(self) -> DataFrame:
        """Return the model as a DataFrame, to be stored alongside the embeddings."""
        return self.vocabulary.withColumn("encoder", F.lit(self.name))

    @classmethod
    def from_table(cls, stored: DataFrame) -> CorpusEncoder:
        first_row = stored.select("encoder").first()
        return cls(
            stored.drop("encoder"), first_row.encoder if first_row else "learnt:nothing"
        )


def _orthonormalize(basis: DataFrame, width: int) -> DataFrame:
    """Return an orthonormal basis of the same subspace, ordered by descending eigenvalue.

    Components beyond the rank of the input are zero.
    """

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(-1, width)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vector"]) for batch in batches)
        total = sum((block.T @ block for block in blocks), np.zeros((width, width)))
        yield pa.record_batch({"cell": np.arange(width**2), "part": total.ravel()})

    partials = basis.select("vector").mapInArrow(
        compute_partial_gram, "cell BIGINT, part DOUBLE"
    )
    sums = aggregate_by(partials, ["cell"], "sum(part) AS total").toArrow()
    gram = np.zeros(width**2)
    gram[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    # Eigenvector signs are arbitrary; normalize them so that reruns are reproducible.
    eigenvectors *= np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
    whitening = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )[:, ::-1]

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * width
        return pa.ListArray.from_arrays(
            offsets, (to_matrix(vectors) @ whitening).ravel()
        )

    return basis.withColumn("vector", whiten("vector"))
