"""Language-independent statistics that distinguish prose from spam, menus, noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwright.llm.ragged import RaggedArray
from millwright.llm.words import flatten_non_empty, split_words, hash_ngrams

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\r\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(128, 256)),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Map each statistic's name to one value per text. Ratios with a zero denominator are 0."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(texts),
        **_line_statistics(texts),
    }


def build_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per statistic."""
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = RaggedArray.of_utf8(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)
    frequencies = counts / np.maximum(text_bytes.lengths, 1)[:, None]
    return {
        "bytes": text_bytes.lengths,
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(1),
        **{
            f"{name}_share": frequencies[:, list(codes)].sum(1)
            for name, codes in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.strings).to_numpy()
    hashes = words.hashed()
    group_starts = np.flatnonzero(hashes.sorted().run_starts())
    top_word_counts = np.zeros(len(texts), np.int64)
    word_counts = np.diff(group_starts, append=len(word_lengths))
    np.maximum.at(top_word_counts, hashes.row_numbers()[group_starts], word_counts)
    return {
        "words": hashes.lengths,
        "mean_word_length": _row_means(hashes, word_lengths),
        "short_word_share": _row_means(hashes, word_lengths <= 3),
        "long_word_share": _row_means(hashes, word_lengths >= 20),
        "top_word_share": top_word_counts / np.maximum(hashes.lengths, 1),
        "doubled_word_share": _row_means(hashes, ~hashes.run_starts()),
        "repeated_word_share": _duplicate_ratio(hashes),
        "repeated_phrase_share": _duplicate_ratio(hash_ngrams(hashes, 4)),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = flatten_non_empty(pc.split_pattern(texts, "\n"))
    line_bytes = RaggedArray.of_utf8(lines.strings)
    hashes = lines.hashed()
    last_bytes = line_bytes.values[line_bytes.offsets[1:] - 1]
    return {
        "lines": hashes.lengths,
        "mean_line_length": _row_means(hashes, line_bytes.lengths),
        "short_line_share": _row_means(hashes, line_bytes.lengths < 30),
        "finished_line_share": _row_means(hashes, np.isin(last_bytes, list(b'.?!"'))),
        "repeated_line_share": _duplicate_ratio(hashes),
    }


def _row_means(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
    return rows.totals(values) / np.maximum(rows.lengths, 1)


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return _row_means(rows, ~rows.sorted().run_starts())
