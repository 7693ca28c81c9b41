from __future__ import annotations

import pyarrow.parquet as pq
import pytest
import tokenizers

from millwright.llm.jobs import BYTE_BPE_FILE, SENTENCEPIECE_FILE
from millwright.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from millwright.llm.unigram import UnigramModel
from tests.llm.corpora import Row


@pytest.fixture(scope="session")
def sample_rows(medium) -> list[Row]:
    table = pq.read_table(f"{medium}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(resolve_vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that passes the full text directly to ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path(BYTE_BPE_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def unigram() -> UnigramModel:
    return UnigramModel(resolve_vocabulary_path(SENTENCEPIECE_FILE))
