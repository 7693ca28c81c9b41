"""Encode text to token ids using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import tokenizers

from millwright.llm.chunks import ChunkEncoder
from millwright.llm.ragged import RaggedArray

_CHUNKS_PER_CALL = 2000
# Recomputing a word's BPE merges is slow, so a large cache is worth the memory.
_CACHE_BYTES = 96 << 20


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(map(ord, characters)))


_ALPHANUMERIC_MASK = _build_byte_mask(string.ascii_letters + string.digits)


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer(ChunkEncoder):
    """Encoder that matches the ``tokenizers`` library with ``add_special_tokens=False``.

    The file is read on the driver and its contents are shipped to the executors. Its truncation
    and padding settings are ignored. As in the library, a special token that appears literally in
    the text is encoded as that token, unless ``special_as_text`` is set.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        super().__init__(_CACHE_BYTES)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        self._cuts_at_spaces = _cuts_at_spaces(config)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self._is_mark = _build_byte_mask(set(string.punctuation) - set(reserved_chars))
        self.largest_id = max(self._load().get_vocab().values())

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return self._load()

    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a chunk can safely start.

        Byte-level tokens always break at the start of whitespace and at the space before a word.
        They also break between a word and its trailing punctuation, so the word is cached once
        regardless of the punctuation that follows it.
        """
        starts = np.zeros(len(data), bool)
        if self._cuts_at_spaces:
            is_space = data == 0x20
            is_visible = (data > 0x20) & (data < 0x7F)
            # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
            is_word_start = is_visible | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
            starts[1:] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
            starts[:-1] |= is_space[:-1] & is_word_start[1:]
            starts[1:] |= _ALPHANUMERIC_MASK.take(data[:-1]) & self._is_mark.take(
                data[1:]
            )
        return starts

    def encode_chunks(self, chunks: list[bytes]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            texts = [
                chunk.decode() for chunk in chunks[start : start + _CHUNKS_PER_CALL]
            ]
            encoded = self._library.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(texts))
            )
        return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))


def _cuts_at_spaces(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer. Other kinds get their input unsplit."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
