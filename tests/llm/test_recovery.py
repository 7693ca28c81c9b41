"""Tasks write token files directly, so a failed task attempt must not corrupt the output."""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import numpy as np
from pyspark import TaskContext

from millwright.llm.jobs import BYTE_BPE_FILE
from millwright.llm.token_files import (
    MANIFEST_NAME,
    read_token_files,
    write_token_files,
)
from millwright.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from millwright.session import get_session
from tests.llm.corpora import make_corpus_df, random_text
from tests.support import assert_same_rows

END_ID = 2
ROWS = [
    (doc_id, "fatal" if doc_id % 20 == 15 else random_text(doc_id, 30))
    for doc_id in range(60)
]


def write_with_dying_workers(folder: str, checkpoints: str) -> None:
    """Write token files with workers that crash on the first task attempt.

    Must run in a separate process because the shared test session does not retry tasks.
    """

    class CrashOnFirstAttemptTokenizer(Tokenizer):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "fatal" in texts.to_pylist():
                os._exit(1)
            return super().encode(texts)

    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with get_session("local[2,2]", spark_conf) as spark:
        tokenizer = CrashOnFirstAttemptTokenizer(resolve_vocabulary_path(BYTE_BPE_FILE))
        write_token_files(
            make_corpus_df(spark, ROWS), folder, tokenizer, END_ID, sequence_length=16
        )


def test_ignores_partial_files_from_failed_tasks(spark, target, tmp_path, library_ids):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(
            write_with_dying_workers, target.folder, str(tmp_path / "shared")
        ).result()
    written_files = [
        name
        for name in target.files.names_in(target.folder)
        if name.endswith(".arrows")
    ]
    assert len(written_files) > target.read(MANIFEST_NAME).count() > 0

    expected, offset = [], 0
    for doc_id, text in ROWS:
        ids = np.array([*library_ids(text), END_ID], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert_same_rows(read_token_files(spark, target.folder), expected)
