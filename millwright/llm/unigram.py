"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds every piece at every position, and the Viterbi algorithm picks the pieces
with the highest sum of log scores. Out-of-vocabulary characters use byte fallback. Text is not
normalized, so encoding is lossless.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import slice_by_size, with_columns_from_text
from millwright.llm.chunks import ChunkEncoder
from millwright.llm.double_array import DoubleArrayTrie
from millwright.llm.ragged import RaggedArray, concat_ranges, run_starts
from millwright.llm.sharing import share

# Represents a space within a piece.
SPACE_MARKER = "\u2581"
# Subtracted from the lowest piece score to score a character that needs byte fallback.
FALLBACK_PENALTY = 10.0


class UnigramModel(ChunkEncoder):
    """Unigram encoder and decoder loaded from a SentencePiece model file with byte fallback.

    A BPE model stores merge ranks instead of log probabilities. Its pieces are scored by rank using
    Zipf's law, so the ids are valid in its vocabulary but differ from true BPE output.
    """

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        self.is_byte = np.array(model.is_byte(ids))
        is_special = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], 0
        )
        if self.is_byte.sum() != 256:
            raise ValueError(f"{path} has no byte fallback.")
        pieces = model.id_to_piece(ids)
        piece_bytes = [piece.replace(SPACE_MARKER, " ").encode() for piece in pieces]
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id in np.flatnonzero(self.is_byte):
            piece_bytes[piece_id] = bytes([int(pieces[piece_id].strip("<>"), 16)])
            self._byte_ids[piece_bytes[piece_id][0]] = piece_id
        for piece_id in np.flatnonzero(is_special):
            piece_bytes[piece_id] = b""
        normal_ids = np.flatnonzero(~self.is_byte & ~is_special)
        self.scores = np.zeros(len(ids))
        self.scores[normal_ids] = _to_log_scores(
            np.array(model.get_score(normal_ids.tolist()))
        )
        self._trie = DoubleArrayTrie.of(
            {piece_bytes[piece_id]: piece_id for piece_id in normal_ids}
        )
        self._spellings = RaggedArray.of_bytes(piece_bytes, np.uint8)
        self._pieces_span_words = any(
            b" " in piece.lstrip(b" ") for piece in piece_bytes
        )
        self._adds_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARKER)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to piece ids. An empty text yields no ids."""
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return super().encode(texts)

    def decode(self, ids: RaggedArray) -> list[bytes]:
        """Decode each row of ids to UTF-8 bytes, skipping special and out-of-range ids."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        piece_bytes = self._spellings.take(ids.values)
        texts = RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        return [text.tobytes().removeprefix(b" " * self._adds_space) for text in texts]

    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        starts = (data == 0x20) & (not self._pieces_span_words)
        starts[1:] &= data[:-1] != 0x20
        return starts

    def encode_chunks(self, chunks: list[bytes]) -> RaggedArray:
        data = RaggedArray.of_bytes(chunks, np.uint8)
        starts, ends, piece_ids, scores = self._lattice(data)
        path = _viterbi_path(starts, ends, scores, len(data.values))
        return RaggedArray(piece_ids[path], np.searchsorted(starts[path], data.offsets))

    def _lattice(self, chunks: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return the start, end, id and score of every candidate piece."""
        data = chunks.values
        chunk_ends = np.repeat(chunks.offsets[1:], chunks.lengths)
        starts, ends, piece_ids = self._trie.find_all(data, chunk_ends)

        is_first_byte = data & 0xC0 != 0x80
        char_offsets = np.flatnonzero(np.append(is_first_byte, True))
        char_indexes = (np.cumsum(is_first_byte) - 1)[starts]
        is_unknown = np.ones(len(char_offsets) - 1, bool)
        is_unknown[char_indexes[ends == char_offsets[char_indexes + 1]]] = False
        fallback_starts = concat_ranges(
            char_offsets[:-1][is_unknown], np.diff(char_offsets)[is_unknown]
        )
        penalties = is_first_byte[fallback_starts] * (
            self.scores.min() - FALLBACK_PENALTY
        )
        return (
            np.concatenate([starts, fallback_starts]),
            np.concatenate([ends, fallback_starts + 1]),
            np.concatenate([piece_ids, self._byte_ids[data[fallback_starts]]]),
            np.concatenate([self.scores[piece_ids], penalties]),
        )


def _to_log_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Convert integer merge ranks to log probabilities. Other scores are returned unchanged."""
    if np.any(raw_scores != np.round(raw_scores)):
        return raw_scores
    weights = 1 / (np.argsort(np.argsort(-raw_scores, kind="stable")) + 1)
    return np.log(weights / weights.sum()).astype(np.float32)


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indexes, in order, of the best-scoring path from position 0 to ``size``.

    The lattice splits into independent segments at each position that no edge crosses. All segments
    are processed together, one position per step. Ties are broken by the longest last edge.
    """
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    is_boundary = np.cumsum(span_deltas) == 0
    boundaries = np.flatnonzero(is_boundary)
    depths = starts - boundaries[np.cumsum(is_boundary)[starts] - 1]
    order = np.argsort(depths, kind="stable")
    step_offsets = np.flatnonzero(np.append(run_starts(depths[order]), True))

    best_scores = np.full(size + 1, -np.inf)
    last_edge = np.zeros(size + 1, np.int64)
    for step_start, step_end in pairwise(step_offsets.tolist()):
        edges = order[step_start:step_end]
        path_scores = scores[edges] + (best_scores[starts[edges]] if step_start else 0)
        is_better = path_scores > best_scores[ends[edges]]
        improved_ends = ends[edges[is_better]]
        best_scores[improved_ends], last_edge[improved_ends] = (
            path_scores[is_better],
            edges[is_better],
        )

    on_path = np.zeros(size + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[last_edge[positions]]
        positions = positions[~is_boundary[positions]]
    return last_edge[on_path]


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``round_trip`` without a shuffle.

    ``round_trip`` indicates whether the ids decode to the original text. A null or empty text has
    no pieces. A literal ``SPACE_MARKER`` in the text uses byte fallback, so it is not decoded as a
    space. Rows are encoded independently, including duplicates, and empty input gives empty output.
    """
    shared_model = share(docs.sparkSession, model)

    def encode(texts: pa.Array) -> list:
        ids = shared_model.value.encode(texts)
        decoded = pa.array(shared_model.value.decode(ids), pa.binary())
        fallback_counts = ids.totals(shared_model.value.is_byte[ids.values])
        return [
            ids.to_lists(),
            ids.lengths,
            fallback_counts,
            pc.equal(decoded, texts.cast(pa.binary())),
        ]

    schema = "piece_ids ARRAY<INT>, n_pieces BIGINT, n_byte_pieces BIGINT, round_trip BOOLEAN"
    return with_columns_from_text(docs, schema, encode)


def decode_pieces(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``text``, decoded from ``piece_ids``.

    A null array decodes to an empty string. Null, special and unknown ids are skipped, and byte
    pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    shared_model = share(encoded_df.sparkSession, model)

    @F.arrow_udf("STRING")
    def decode(ids: pa.Array) -> pa.Array:
        batches = (
            RaggedArray.of_lists(ids[rows])
            for rows in slice_by_size(ids.value_lengths())
        )
        texts = (text for batch in batches for text in shared_model.value.decode(batch))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return encoded_df.withColumn("text", decode(F.array_compact("piece_ids")))
