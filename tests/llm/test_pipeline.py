"""End-to-end tests for the corpus pipeline stages. The injected secret and spam are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millwright.llm.unigram import decode_pieces
from tests.llm.corpora import edge_case_rows, mutate_text, make_corpus_df
from tests.support import rows_by_key, records

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "predicted",
    "matches",
    "contaminated",
    "secrets",
    "blob",
    "a.b",
]


@pytest.fixture
def source(medium, tmp_path):
    """Return a directory with the sample labels and benchmark. Tests add their own documents."""
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium}/{name}.parquet")
    return tmp_path


def test_each_stage_handles_its_injected_documents(
    spark, medium, source, target, unigram
):
    sample = pq.read_table(f"{medium}/documents.parquet")
    labels = rows_by_key(pq.read_table(f"{medium}/labels.parquet"), "doc_id")
    high_quality_rows = [
        row
        for row in records(sample)
        if labels.get(row["doc_id"], {}).get("quality") == 1
    ]
    words = [
        w
        for row in high_quality_rows
        if row["lang"] == "en"
        for w in row["text"].split(" ")[::7]
    ]
    clean_texts = [
        " ".join(words[start : start + 300]) for start in range(0, 1200, 300)
    ]
    benchmark_text = pq.read_table(f"{medium}/benchmark.parquet")["text"][0].as_py()
    injected_texts = {
        5000: clean_texts[0],
        5001: "BUY!! NOW!! " * 90,
        5002: clean_texts[0],
        5003: clean_texts[0] + " And more.",
        5004: f"{clean_texts[1]} {mutate_text(benchmark_text, 2, 1)}",
        5005: f"{clean_texts[2]} password: made-up-123",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    documents = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    pq.write_table(documents, source / "documents.parquet")

    result_df = corpus_pipeline.run(spark, str(source), target.folder)
    stage_dfs = [target.read(name) for name, _ in corpus_pipeline.STAGES]
    assert all(df.columns == sample.column_names for df in stage_dfs[:-1])
    remaining_ids = [
        sorted(rows_by_key(df.where("doc_id >= 5000"), "doc_id")) for df in stage_dfs
    ]
    assert remaining_ids == [
        [5000, 5002, 5003, 5004, 5005],
        [5000, 5004, 5005],
        *[[5000, 5005]] * 3,
    ]
    retained_by_id = rows_by_key(stage_dfs[0].select("doc_id"), "doc_id")
    assert sum(
        row["doc_id"] in retained_by_id for row in high_quality_rows
    ) >= 0.97 * len(high_quality_rows)

    decoded_by_id = rows_by_key(
        decode_pieces(result_df.where("doc_id >= 5000").drop("text"), unigram), "doc_id"
    )
    assert decoded_by_id[5000]["text"] == clean_texts[0]
    assert decoded_by_id[5005]["text"] == f"{clean_texts[2]} [REDACTED]"
    assert decoded_by_id[5005]["n_chars"] == len(decoded_by_id[5005]["text"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, source, name, stage
):
    rows = [
        (doc_id + 10**6 if doc_id in range(100) else doc_id, text)
        for doc_id, text in edge_case_rows()
    ]
    null_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("bigint"),
    }
    docs_df = make_corpus_df(spark, rows).withColumns(
        null_columns | {column: F.lit("own") for column in CONFLICTING_COLUMNS}
    )
    result_df = stage(spark, docs_df, str(source))
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    output_rows = records(result_df)
    assert all(
        row[column] == "own" for row in output_rows for column in CONFLICTING_COLUMNS
    )
    assert all((row["doc_id"], row["text"]) in rows for row in output_rows)
    assert len(output_rows) == len(rows) - (
        4 if stage is corpus_pipeline.keep_one_per_group else 0
    )


def test_empty_corpus_produces_empty_output(spark, source):
    make_corpus_df(spark, []).write.parquet(str(source / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(source)).count() == 0
