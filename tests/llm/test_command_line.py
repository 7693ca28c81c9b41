from __future__ import annotations

from millwright.llm.__main__ import main
from tests.llm.corpora import make_corpus_df
from tests.support import assert_same_rows, rows_by_key


def test_jobs_accept_options_and_write_output(spark, tmp_path):
    rows = [(1, "a b c d"), (2, "x b c d"), (3, "A B C D")]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    passages_path = str(tmp_path / "cut")
    fingerprints_path = str(tmp_path / "printed")

    main(
        [
            "repeated_passages",
            str(tmp_path),
            "--min-words",
            "3",
            "--output",
            passages_path,
        ]
    )
    removed_counts_df = spark.read.parquet(passages_path).select("doc_id", "n_removed")
    assert_same_rows(removed_counts_df, [(1, 0), (2, 3), (3, 0)])

    main(["document_fingerprints", str(tmp_path), "--output", fingerprints_path])
    rows_by_id = rows_by_key(spark.read.parquet(fingerprints_path), "doc_id")
    assert (
        rows_by_id[1]["fingerprint"]
        == rows_by_id[3]["fingerprint"]
        != rows_by_id[2]["fingerprint"]
    )
