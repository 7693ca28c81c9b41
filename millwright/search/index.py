"""Full-text inverted index: the current documents and their term frequencies."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from millwright.functions.text import term_counts, terms
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.search.documents import FILTER_ATTRIBUTES, current_documents
from millwright.session import materialize, run_together
from millwright.sources.tables import TableFolder

_DOCUMENTS = "search_documents"
_POSTINGS = "search_postings"
_RETIRED = "search_retired_versions"
_VERSION_KEY = ["doc_id", "last_updated"]
# Batch ID reserved for a full build; incremental refreshes are numbered from 0.
_FULL_BUILD_BATCH_ID = -1


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with a ``documents`` row per document and a posting per document and term.

    Each document row includes its term ``counts``, so it can be scored without a shuffle.
    ``postings`` are stored sorted by term, denormalized with document length and filter attributes.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, versions: DataFrame, exclude_cols: Sequence[str] = ()
    ) -> SearchIndex:
        """Index the full content of each document's current version, tokenizing each text once.

        ``documents`` keeps every column of ``versions`` except those in ``exclude_cols``.
        """
        tokenized = current_documents(versions).selectExpr(
            "*", f"sort_array({terms('content')}) AS terms"
        )
        documents = materialize(
            tokenized.selectExpr(
                "* EXCEPT (terms)",
                "bigint(size(terms)) AS doc_length",
                f"{term_counts('terms')} AS counts",
            ).drop(*exclude_cols)
        )
        document_cols = ("doc_length", *_VERSION_KEY, *FILTER_ATTRIBUTES)
        postings = documents.selectExpr("inline(counts)", *document_cols)
        return cls(documents, postings)

    @classmethod
    def is_stored(cls, tables: TableFolder) -> bool:
        return _last_completed_batch(tables, math.inf) is not None

    @classmethod
    def load(cls, tables: TableFolder, before_batch: float = math.inf) -> SearchIndex:
        """Load the index as of its last completed batch, or the last one before ``before_batch``."""
        last_batch_id = _last_completed_batch(tables, before_batch)
        if last_batch_id is None:
            raise LookupError(f"No search index under {tables.folder}")

        def read_snapshot(name: str) -> DataFrame:
            return tables.read(name).where(f"batch <= {last_batch_id}").drop("batch")

        dfs = [read_snapshot(_DOCUMENTS), read_snapshot(_POSTINGS)]
        if last_batch_id != _FULL_BUILD_BATCH_ID:
            tombstones = read_snapshot(_RETIRED)
            dfs = [df.join(tombstones, _VERSION_KEY, "left_anti") for df in dfs]
        return cls(*dfs)

    def save(self, tables: TableFolder) -> SearchIndex:
        """Overwrite the stored index, including all its refreshes, and return it reloaded."""
        empty_tombstones = self.documents.selectExpr(*_VERSION_KEY).limit(0)
        self._write(
            tables, tables.replace_batches, _FULL_BUILD_BATCH_ID, empty_tombstones
        )
        return SearchIndex.load(tables)

    @classmethod
    def refresh(cls, tables: TableFolder, updates: DataFrame, batch_id: int) -> None:
        """Upsert new document versions into the stored index.

        Existing data is not rewritten: new versions are appended, and the versions they supersede
        get tombstones in the retired versions table. Replaying a batch is idempotent.
        """
        if _last_completed_batch(tables, batch_id) is None:
            indexed = updates.limit(0)
        elif updates.isEmpty():
            return
        else:
            indexed = cls.load(tables, before_batch=batch_id).documents
        existing = indexed.selectExpr("doc_id", "last_updated AS replaces")
        is_newer = "replaces IS NULL OR last_updated > replaces"
        added = cls.build(
            current_documents(updates).join(existing, "doc_id", "left").where(is_newer)
        )
        tombstones = added.documents.selectExpr(
            "doc_id", "replaces AS last_updated"
        ).dropna()
        added = cls(added.documents.drop("replaces"), added.postings)
        added._write(tables, tables.put_batch, batch_id, tombstones)

    def matching(self, versions: DataFrame) -> SearchIndex:
        """Return an index of exactly the current ``versions``, tokenizing only unindexed ones."""
        current = current_documents(versions)
        current_keys = materialize(current.select(*_VERSION_KEY))
        indexed_keys = self.documents.select(*_VERSION_KEY)
        if (
            current_keys.union(indexed_keys)
            .groupBy(*_VERSION_KEY)
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            return self
        added = SearchIndex.build(current.join(indexed_keys, _VERSION_KEY, "left_anti"))
        pairs = ((self.documents, added.documents), (self.postings, added.postings))
        merged = (
            union_by_name([old.join(current_keys, _VERSION_KEY, "left_semi"), new])
            for old, new in pairs
        )
        return SearchIndex(*merged)

    def with_frequencies(self) -> DataFrame:
        """Return the postings with each term's document frequency."""
        # Materialize first: Spark cannot split skewed terms when joining directly to an aggregate.
        frequencies = materialize(
            aggregate_by(self.postings, ["term"], "count(*) AS doc_frequency")
        )
        return self.postings.join(frequencies, "term").selectExpr(
            "term", "doc_id", "term_count", "doc_length", "doc_frequency"
        )

    def _write(
        self,
        tables: TableFolder,
        write_batch: Callable,
        batch_id: int,
        tombstones: DataFrame,
    ) -> None:
        """Write one batch. Its tombstones are written last and act as the commit marker."""
        sorted_postings = self.postings.sortWithinPartitions("term")
        outputs = {_DOCUMENTS: self.documents, _POSTINGS: sorted_postings}
        writes = [
            partial(write_batch, name, batch_id, df) for name, df in outputs.items()
        ]
        run_together(tables.spark, writes)
        write_batch(_RETIRED, batch_id, tombstones)


def _last_completed_batch(tables: TableFolder, before_batch: float) -> int | None:
    earlier_ids = [
        batch_id for batch_id in tables.batch_ids(_RETIRED) if batch_id < before_batch
    ]
    return next(
        (
            batch_id
            for batch_id in reversed(earlier_ids)
            if tables.is_complete(_RETIRED, batch_id)
        ),
        None,
    )
