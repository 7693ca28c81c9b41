"""Shared search helpers: document deduplication, filter scopes and result ranking."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.functions.text import is_in
from millwright.operators.ranking import (
    ascending,
    descending,
    first_per_group,
    top_n_per_group,
)

FILTER_ATTRIBUTES = ("category", "equipment_type", "equipment_id", "author", "severity")

# Filters are encoded as join keys: a request has one *scope*, such as 'category=Field_Note', and a
# document has up to six. An unknown attribute or a null value gives a null scope, which never matches.
REQUEST_SCOPE = f"""
    CASE WHEN filter_attribute IS NULL THEN 'all'
         WHEN {is_in('filter_attribute', FILTER_ATTRIBUTES)}
         THEN concat(filter_attribute, '=', filter_value) END"""
DOCUMENT_SCOPES = "array('all', {})".format(
    ", ".join(f"concat('{name}=', {name})" for name in FILTER_ATTRIBUTES)
)


def current_documents(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the most recently updated version."""
    return first_per_group(versions, ["doc_id"], descending("last_updated"))


def top_k_results(
    scored: DataFrame,
    score_col: str,
    limit: int,
    decimals: int = 6,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` documents per request, passing through the ``carried`` columns.

    Scores are compared after rounding to ``decimals`` places, with ties broken by ``doc_id``.
    """
    order = descending(f"round({score_col}, {decimals})") + ascending("doc_id")
    ranked = top_n_per_group(scored, ["request_id"], order, limit, "result_rank")
    return ranked.selectExpr("request_id", "result_rank", "doc_id", score_col, *carried)


def find_positions(values: pa.Array, targets: pa.Array) -> dict[int, np.ndarray]:
    """Map each index in ``targets`` to that value's positions in ``values``, omitting absent ones."""
    codes = pc.index_in(values, value_set=targets).fill_null(-1).to_numpy()
    positions = np.flatnonzero(codes >= 0)
    positions = positions[np.argsort(codes[positions], kind="stable")]
    unique_codes, starts = np.unique(codes[positions], return_index=True)
    return dict(zip(unique_codes, np.split(positions, starts[1:])))
