"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows up to ``k`` word edits is split into ``k + 1`` segments. Any passage within
``k`` edits contains at least one segment unchanged, so filtering on exact segment matches has no
false negatives. The candidate span around each match is then verified with the bit-parallel edit
distance algorithm of Myers (1999).
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import with_columns_from_text
from millwright.llm.chunks import ChunkEncoder
from millwright.llm.columns import unique_column_name, text_or_empty
from millwright.llm.ragged import RaggedArray, concat_ranges
from millwright.llm.sharing import share
from millwright.llm.words import mix64, hash_ngrams
from millwright.session import materialize

_MATCH_FIELDS = ("item_id", "distance", "first_word", "end_word")
_MATCHES_ARROW_TYPE = pa.list_(pa.struct({name: pa.int64() for name in _MATCH_FIELDS}))
_MATCHES_DDL = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _MATCH_FIELDS)}>>"
)

# Scripts that are written without spaces, in which each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LETTER_PATTERN = rf"[[\p{{L}}\p{{M}}\p{{N}}]--{_UNSPACED_SCRIPT_PATTERN}]"
_WORD_PATTERN = regex.compile(
    rf"{_UNSPACED_SCRIPT_PATTERN}|{_LETTER_PATTERN}+", regex.V1
)
# Letters below the surrogate range. A string containing only these is exactly one word.
_COMMON_LETTERS = "".join(
    regex.findall(_LETTER_PATTERN, "".join(map(chr, range(0xD800))), regex.V1)
)
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


def split_normalized_words(text: str) -> list[str]:
    """Split text into alphanumeric words after NFKC normalization and case folding."""
    return _WORD_PATTERN.findall(_normalize_text(text))


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def edit_distances(
    pattern: Sequence[int], text: Sequence[int], anchored: bool = False
) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a substring ending at each position.

    If ``anchored``, the substring must start at the beginning of ``text``.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # vp/vn and hp/hn mark the +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp = full_mask
    vn = 0
    distance = len(pattern)
    distances = []
    for symbol in text:
        eq = symbol_masks.get(symbol, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp) & full_mask, vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        hp = hp << 1 | anchored
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        distances.append(distance)
    return distances


class _SegmentIndex:
    """Hash index from segments of one length to their benchmark item and offset within it."""

    def __init__(
        self, words: RaggedArray, items: np.ndarray, starts: np.ndarray, length: int
    ):
        lengths = np.full(len(items), length)
        segments = words.values[concat_ranges(words.offsets[items] + starts, lengths)]
        hashes = hash_ngrams(
            _hash_word_ids(RaggedArray.of_lengths(segments, lengths)), length
        ).values
        order = np.argsort(hashes)
        self.length = length
        self._hashes = hashes[order]
        self._items = items[order]
        self._starts = starts[order]
        # This sparse prefilter on the leading hash bits rejects most n-grams with a single lookup.
        self._shift = 60 - len(items).bit_length()
        self._may_hold = np.zeros(1 << 64 - self._shift, bool)
        self._may_hold[hashes >> self._shift] = True

    def hits(self, words: RaggedArray) -> np.ndarray:
        """Return a row per segment match: text index, item index and the item's implied start."""
        ngrams = hash_ngrams(words, self.length)
        candidates = np.flatnonzero(
            self._may_hold[(ngrams.values >> self._shift).view(np.int64)]
        )
        first = np.searchsorted(self._hashes, ngrams.values[candidates])
        counts = (
            np.searchsorted(self._hashes, ngrams.values[candidates], side="right")
            - first
        )
        segments = concat_ranges(first, counts)
        candidates = np.repeat(candidates, counts)
        text_indices = np.searchsorted(ngrams.offsets, candidates, side="right") - 1
        starts = candidates - ngrams.offsets[text_indices] - self._starts[segments]
        return np.column_stack([text_indices, self._items[segments], starts])


def _hash_word_ids(words: RaggedArray) -> RaggedArray:
    return RaggedArray(mix64(words.values.astype(np.int64) + 1), words.offsets)


class _BenchmarkIndex(ChunkEncoder):
    """Index of a block of benchmark items. Encodes texts as word ids, with 0 for unknown words."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: Fraction):
        super().__init__()
        items = [
            (item_id, words)
            for item_id, text in items
            if (words := split_normalized_words(text))
        ]
        vocabulary = dict.fromkeys(chain.from_iterable(words for _, words in items))
        self._numbers = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        self._vocabulary = pa.array(list(vocabulary), pa.string())
        self._item_ids = [item_id for item_id, _ in items]
        self._words = self._numbered([words for _, words in items])
        sizes = self._words.lengths
        self._budgets = sizes * error_rate.numerator // error_rate.denominator

        counts = self._budgets + 1
        item_idx = np.repeat(np.arange(len(items)), counts)
        segment_idx = concat_ranges(0 * counts, counts)
        starts = sizes[item_idx] * segment_idx // counts[item_idx]
        lengths = sizes[item_idx] * (segment_idx + 1) // counts[item_idx] - starts
        self._tables = [
            _SegmentIndex(
                self._words,
                item_idx[lengths == length],
                starts[lengths == length],
                length,
            )
            for length in np.unique(lengths).tolist()
        ]

    def _numbered(self, texts: list[list[str]]) -> RaggedArray:
        word_ids = [self._numbers.get(word, 0) for words in texts for word in words]
        return RaggedArray.of_lengths(
            np.array(word_ids, np.int32), list(map(len, texts))
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        # Arrow is faster per word, but rehashes the entire vocabulary on every call.
        if len(self._vocabulary) <= len(words):
            return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        word_ids = map(
            self._numbers.get, words.to_numpy(zero_copy_only=False), repeat(0)
        )
        return np.fromiter(word_ids, np.int32, len(words))

    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        return data <= 0x20

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Normalize and strip ASCII punctuation before encoding, so most chunks are one word."""
        normalized = map(_normalize_text, texts.to_numpy(zero_copy_only=False))
        cleaned = [
            text.encode().translate(_SEPARATORS_TO_SPACES) for text in normalized
        ]
        return super().encode(pa.array(cleaned, pa.large_binary()))

    def encode_distinct(self, chunks: pa.Array) -> RaggedArray:
        """Look up single-word chunks directly, and split and cache only the remaining chunks."""
        words = pc.ascii_ltrim(chunks.cast(pa.string()), " ")
        is_empty = pc.binary_length(words).to_numpy() == 0
        has_other_chars = (
            pc.binary_length(pc.utf8_ltrim(words, _COMMON_LETTERS)).to_numpy() > 0
        )
        needs_split = is_empty | has_other_chars
        split_ids = super().encode_distinct(chunks.filter(needs_split))
        lengths = np.ones(len(chunks), np.int64)
        lengths[needs_split] = split_ids.lengths
        values = np.repeat(self._numbers_of(words), lengths)
        values[np.repeat(needs_split, lengths)] = split_ids.values
        return RaggedArray.of_lengths(values, lengths)

    def encode_chunks(self, chunks: list[bytes]) -> RaggedArray:
        return self._numbered(
            [_WORD_PATTERN.findall(chunk.decode()) for chunk in chunks]
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match per item, within the item's maximum edit distance."""
        words = self.encode(texts)
        rows = list(words)
        best = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in self._stretches(words):
            pattern = self._words.values[
                slice(*self._words.offsets[item_idx : item_idx + 2])
            ].tolist()
            candidate = rows[text_idx][start:end].tolist()
            distances = edit_distances(pattern, candidate)
            min_distance = min(distances)
            cutoff = (
                best[text_idx][item_idx][1]
                if item_idx in best[text_idx]
                else self._budgets[item_idx] + 1
            )
            if min_distance < cutoff:
                last = distances.index(min_distance)
                window = candidate[max(last - 2 * len(pattern), 0) : last + 1]
                span = edit_distances(pattern[::-1], window[::-1], anchored=True).index(
                    min_distance
                )
                last += start
                best[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    min_distance,
                    last - span,
                    last + 1,
                )
        return pa.array(
            [list(by_item.values()) for by_item in best], _MATCHES_ARROW_TYPE
        )

    def _stretches(self, words: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Return (text, item, start, end) spans around segment matches, merging overlaps."""
        hashed = _hash_word_ids(words)
        hits = [
            np.empty((0, 3), np.int64),
            *(table.hits(hashed) for table in self._tables),
        ]
        texts, items, starts = np.unique(np.concatenate(hits), axis=0).T
        ends = starts + self._words.lengths[items] + self._budgets[items]
        starts = np.maximum(starts - self._budgets[items], 0)
        is_boundary = np.ones(len(texts) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(texts) != 0) | (np.diff(items) != 0) | (starts[1:] > ends[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return zip(
            *(
                x.tolist()
                for x in (
                    texts[is_first],
                    items[is_first],
                    starts[is_first],
                    ends[is_last],
                )
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``matches`` and ``contaminated`` columns by searching ``docs`` for benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item of ``n`` words matches a
    passage within ``floor(n * error_rate)`` word insertions, deletions or substitutions; see
    ``split_normalized_words`` for tokenization. Each match has ``item_id``, ``distance``,
    ``first_word`` and ``end_word`` (zero-based, end exclusive). Ties between an item's closest
    passages are broken by earliest end, then by shortest length.

    The corpus is never shuffled. The benchmark is broadcast in blocks of about ``block_bytes``,
    and each block after the first adds one materialized pass over the corpus.

    Documents and items whose text is null, empty or has no words never match. Items are
    deduplicated, and those with a null id can still match. Each document row is evaluated
    independently. An empty benchmark flags nothing, and an empty corpus gives an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    rate = Fraction(error_rate).limit_denominator()
    items = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty()).toDF(
        "item_id", "text"
    )
    items = materialize(items.distinct())
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)

    temp_col = unique_column_name(docs, "found")
    docs = docs.withColumn("matches", F.array().cast(_MATCHES_DDL))
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = _BenchmarkIndex(block_items.collect(), rate)
        docs = _add_matches(materialize(docs) if block else docs, index, temp_col)
        docs = docs.withColumn(
            "matches", F.sort_array(F.concat("matches", temp_col))
        ).drop(temp_col)
    return docs.withColumn("contaminated", F.size("matches") > 0)


def _add_matches(docs: DataFrame, index: _BenchmarkIndex, output_col: str) -> DataFrame:
    broadcast_index = share(docs.sparkSession, index)
    return with_columns_from_text(
        docs,
        f"{output_col} {_MATCHES_DDL}",
        lambda texts: [broadcast_index.value.matches(texts)],
    )
