"""Test license span detection against a brute-force search of every word position."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from millwright.llm import jobs, licenses
from millwright.llm.license_templates import (
    KEY_PHRASES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from millwright.llm.licenses import scan_licenses
from tests.llm.corpora import (
    edge_case_rows,
    mutate_text,
    make_corpus_df,
    lower_ascii,
    random_text,
)
from tests.support import assert_same_rows, rows_by_key, records
from tests.test_plans import collect_output_row_counts

LICENSE_PHRASE_TEXTS = [
    "CC BY cc-by, Cc\nbY cc cc by",
    "(c) ALL_RIGHTS.reserved; the GNU General   Public\tLicense",
    "all rights reservedé, all rights reserved, general public licenses, acc by",
    "cc",
    "by cc",
    random_text(7, 20_000) + " all rights reserved" * 500,
]


def reference_key_phrases(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, phrase.label)
        for start in range(len(words))
        for phrase in KEY_PHRASES
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    first_start, last_start = (
        (matches[0][0], matches[-1][0]) if matches else (None, None)
    )
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_reports_every_key_phrase_occurrence(spark, sample_rows, tmp_path):
    rows = [
        *sample_rows,
        *edge_case_rows(),
        *enumerate(LICENSE_PHRASE_TEXTS),
        *enumerate(LICENSE_PHRASE_TEXTS),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = jobs.license_report(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        report.drop(["labels", "score"]), [reference_key_phrases(*row) for row in rows]
    )
    for row in records(report):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= set(report["labels"].to_pylist())


def test_adjacent_diagonals_merge_into_one_verified_span(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    reworded = notice.text.replace("any person", "any such person").replace(
        "associated ", ""
    )
    reworded = reworded.replace("to deal", "to freely deal")
    words = notice.text.split()
    texts = {
        1: f"a b c {reworded} d e",
        2: f"{notice.text} {notice.text}",
        3: " ".join([*words[:17], random_text(1, 30)]),
        4: " ".join(words[2:-2]),
        5: " ".join([*words[15:], *words[:15]]),
    }
    rows_by_id = rows_by_key(
        scan_licenses(make_corpus_df(spark, texts.items())), "doc_id"
    )
    spans = {
        doc_id: [
            (span["first_word"], span["end_word"], span["label"])
            for span in row["licenses"]
        ]
        for doc_id, row in rows_by_id.items()
    }
    num_words = len(words)
    assert spans == {
        1: [(3, 3 + num_words + 1, "mit")],
        2: [(0, num_words, "mit"), (num_words, 2 * num_words, "mit")],
        3: [],
        4: [(0, num_words - 4, "mit")],
        5: [],
    }
    assert 0.8 < rows_by_id[1]["licenses"][0]["similarity"] < 1


def test_handles_custom_templates_column_name_collisions_and_empty_input(spark):
    templates = [
        LicenseTemplate("chant", "a", "la la la la"),
        LicenseTemplate("word", "b", "Copyleft"),
    ]
    docs_df = make_corpus_df(spark, [(1, "la la la la la COPYLEFT")])
    docs_df = docs_df.withColumns(
        {name: F.lit(5) for name in ("text_key", "spans", "licenses", "words")}
    )
    [row] = records(scan_licenses(docs_df, templates))
    spans = [(span["first_word"], span["label"]) for span in row["licenses"]]
    assert spans == [(0, "a"), (1, "a"), (5, "b")]
    assert (row["text_key"], row["spans"], row["words"], row["n_words"]) == (5, 5, 5, 6)
    assert records(scan_licenses(make_corpus_df(spark, []))) == []
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [LicenseTemplate("blank", "c", " - ")])


def test_prefilter_skips_ngram_generation_for_non_matching_texts(spark):
    docs_df = make_corpus_df(
        spark,
        [(1, f"{random_text(1, 5000)} without the software"), (2, "the MIT license")],
    )
    rows_by_id = {}
    row_counts = collect_output_row_counts(
        spark,
        "Generate",
        lambda: rows_by_id.update(rows_by_key(scan_licenses(docs_df), "doc_id")),
    )
    assert 0 < max(row_counts) < 1000
    assert [
        (rows_by_id[n]["n_words"], len(rows_by_id[n]["licenses"])) for n in (1, 2)
    ] == [(5003, 0), (3, 1)]


@pytest.mark.parametrize("gram_words", [1, 3])
def test_prefilter_preserves_all_spans(spark, monkeypatch, gram_words):
    # Synthetic data: two extra templates, and copies of every template with increasing edit counts.
    templates = [
        *TEMPLATES,
        LicenseTemplate("accents", "a", "Édition libre"),
        LicenseTemplate("sign", "b", "🄯"),
    ]
    texts = [
        mutate_text(template.text, edits, edits)
        .replace(" ", separator)
        .replace("e", "E")
        for template in templates
        for edits in range(len(template.text.split()) // 3 + 1)
        for separator in (" ", "\n * ")
    ]
    docs_df = make_corpus_df(spark, [*edge_case_rows(), *enumerate(texts)])
    actual = records(scan_licenses(docs_df, templates, gram_words))
    monkeypatch.setattr(licenses, "_MOST_CLUES", 0)
    expected = records(scan_licenses(docs_df, templates, gram_words))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    matched_templates = {span["template"] for row in actual for span in row["licenses"]}
    assert matched_templates == {template.name for template in templates}
