"""Multiplication of sparse binary matrices, each stored as the set of nonzero columns per row."""

from __future__ import annotations

import numpy as np

from millwright.llm.ragged import RaggedArray, lengths_to_offsets

# Columns with more than _SPARSE_ROWS nonzeros use dense multiplication, _PANEL_COLUMNS at a time.
_SPARSE_ROWS = 16
_PANEL_COLUMNS = 2048


def overlap_counts(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute ``left @ right.T``, the intersection size of every pair of rows."""
    counts = np.zeros((len(left), len(right)), np.int32)
    values, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.values)])
    left_rows = left.row_numbers()
    right_rows = right.row_numbers()
    column_counts = np.bincount(right_columns, minlength=len(values))

    right_rows_by_column = right_rows[np.argsort(right_columns)]
    is_sparse = column_counts[left_columns] <= _SPARSE_ROWS
    rows = left_rows[is_sparse]
    sparse_columns = left_columns[is_sparse]
    column_offsets = lengths_to_offsets(column_counts)
    cursors = column_offsets[sparse_columns]
    ends = column_offsets[sparse_columns + 1]
    while (is_active := cursors < ends).any():
        rows = rows[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        np.add.at(
            counts.reshape(-1),
            rows * len(right) + right_rows_by_column[cursors],
            np.int32(1),
        )
        cursors = cursors + 1

    dense_columns = np.unique(left_columns[~is_sparse])
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        panel_indices = np.full(len(values), -1)
        panel_indices[panel_columns] = np.arange(len(panel_columns))
        left_panel = _build_dense_panel(
            left_rows, panel_indices[left_columns], (len(left), len(panel_columns))
        )
        right_panel = _build_dense_panel(
            right_rows, panel_indices[right_columns], (len(right), len(panel_columns))
        )
        counts += (left_panel @ right_panel.T).astype(np.int32)
    return counts


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    panel = np.zeros(shape, np.float32)
    panel[rows[columns >= 0], columns[columns >= 0]] = 1
    return panel
