"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words \n",
    "İstanbul ẞ K naïve é   　x   y\u0085 z",
    "😀 𝒳 日本語のテキスト ภาษาไทย",
    "nul\x00inside \x1f it's they'll <|endoftext|> <s> ▁marker",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows with unusual and very long texts, null and extreme ids, and duplicate rows and ids."""
    long_text = random_text(1, 30_000)
    shared_text = random_text(2, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{shared_text} {long_text}"),
        (22, shared_text),
        (22, shared_text),
        (23, random_text(3, 70)),
        (23, f"{random_text(3, 70)} {shared_text}"),
        (24, "la " * 300),
        (25, "LA " * 40 + "la " * 90),
        (26, "z" * 3000),
        (None, shared_text),
        (None, random_text(4, 60)),
        (None, None),
        (-(2**63), random_text(5, 60)),
        (2**63 - 1, f"{random_text(4, 60)} {random_text(5, 60)}"),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from the rows, spread across three partitions."""
    rows = list(rows)
    ids = pa.array([row_id for row_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(
        3
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}
