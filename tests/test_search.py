from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millwright import cli
from millwright.plans import search as jobs
from millwright.plans.sql import build_standalone_sql
from millwright.search import term_matrix, vectors
from millwright.search.cells import VectorIndex
from millwright.search.documents import current_documents
from millwright.search.embedding import CorpusEncoder
from millwright.search.hybrid import hybrid_search
from millwright.search.index import SearchIndex
from millwright.search.keyword import keyword_search
from millwright.sources.schemas import MAINTENANCE_DOCS
from millwright.sources.tables import TableFolder, with_missing_columns
from tests.support import (
    add_file,
    assert_same_rows,
    dataset_path,
    rows_by_key,
    make_source,
    records,
    run_sql,
)


def version(doc_id: str, day: int, content: str | None, **columns) -> dict:
    return dict(
        doc_id=doc_id, last_updated=f"2024-01-{day:02}", content=content, **columns
    )


def test_keyword_search_matches_part_code_regardless_of_format_or_position(table):
    documents = [
        version("late", 1, "grease " * 50_000 + "fit ab 6208-2RS"),
        version("other", 1, "fit CD-62080"),
    ]
    index = SearchIndex.build(table("maintenance_docs", documents))
    requests = table("search_requests", [dict(request_id=1, query_text="AB-6208")])
    results = keyword_search(index, requests)
    assert [row.doc_id for row in results.collect()] == ["late"]


def test_persisted_index_returns_same_results_as_fresh_index(
    spark, awkward, small, target
):
    jobs.search_index_build(spark, small, target.folder)
    jobs.search_index_build(spark, awkward, target.folder)
    results = jobs.hybrid_search(spark, awkward, index=target.folder)
    assert_same_rows(results, run_sql(build_standalone_sql("hybrid_search"), awkward))


def test_refresh_upserts_terms_and_attributes_and_ignores_stale_versions(table, target):
    def refresh(batch_id: int, *rows: dict) -> SearchIndex:
        SearchIndex.refresh(target, table("maintenance_docs", rows), batch_id)
        return SearchIndex.load(target)

    initial_rows = [
        version("A", 2, "seal", author="day"),
        version("B", 2, "belt", author="day"),
    ]
    SearchIndex.build(table("maintenance_docs", initial_rows)).save(target)
    refresh(0, version("A", 3, "gland", author="night"), version("B", 3, None))
    index = refresh(
        1, version("A", 3, "gland", author="night"), version("B", 1, "pulley")
    )
    assert_same_rows(
        index.postings.select("term", "doc_id", "author"), [("gland", "A", "night")]
    )
    assert_same_rows(
        index.documents.select("doc_id", "author"), [("A", "night"), ("B", None)]
    )

    rebuilt = SearchIndex.build(table("maintenance_docs", initial_rows)).save(target)
    assert_same_rows(rebuilt.postings.select("term"), [("seal",), ("belt",)])


def test_hybrid_search_supports_limit_and_columns_without_embeddings(spark, awkward):
    tables = TableFolder(spark, awkward)
    index = SearchIndex.build(tables.read("maintenance_docs").drop("embedding"))
    requests = tables.read("search_requests")
    results = hybrid_search(index, requests, limit=3, columns=["part_number"])
    assert results.columns == [
        "request_id",
        "result_rank",
        "doc_id",
        "fused_score",
        "part_number",
    ]
    keyword_results = keyword_search(index, requests, limit=3).drop("score")
    assert_same_rows(results.select(keyword_results.columns), keyword_results)


def test_keyword_search_falls_back_to_shuffle_join_above_broadcast_threshold(
    spark, awkward
):
    tables = TableFolder(spark, awkward)
    index = SearchIndex.build(tables.read("maintenance_docs"))
    results = keyword_search(index, tables.read("search_requests"), broadcast_rows=3)
    assert_same_rows(results, run_sql(build_standalone_sql("keyword_search"), awkward))


def test_vector_search_falls_back_to_tiling_above_broadcast_threshold(spark, awkward):
    tables = TableFolder(spark, awkward)
    requests = vectors.request_vectors(tables.read("search_requests"))
    documents = vectors.document_vectors(
        current_documents(tables.read("maintenance_docs"))
    )
    results = vectors.find_nearest_neighbors(
        requests, documents, 10, broadcast_requests=1, tile=(2, 3)
    )
    assert_same_rows(results, run_sql(build_standalone_sql("vector_search"), awkward))


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_approximate_search_has_high_recall(spark, request, target, data):
    source = dataset_path("sf0.1") if data == "large" else request.getfixturevalue(data)
    candidates = rows_by_key(
        run_sql(build_standalone_sql("vector_ranking"), source), "request_id", "doc_id"
    )
    top_k = sorted(
        (row for row in candidates.values() if row["result_rank"] <= 10),
        key=lambda row: row["result_rank"],
    )
    min_similarity = {row["request_id"]: row["similarity"] for row in top_k}

    cells = records(jobs.vector_index_build(spark, source, target.folder))
    assert sum(row["members"] for row in cells) == len(
        {doc_id for _, doc_id in candidates}
    )
    results = jobs.approximate_vector_search(spark, source, target.folder).toArrow()
    actual = rows_by_key(results, "request_id", "doc_id")
    assert Counter(request_id for request_id, _ in actual) == Counter(
        row["request_id"] for row in top_k
    )
    for key, row in actual.items():
        assert row["similarity"] == pytest.approx(candidates[key]["similarity"])
    hits = sum(
        row["similarity"] >= min_similarity[row["request_id"]] - 1e-6
        for row in actual.values()
    )
    assert hits >= 0.9 * len(actual)
    assert_same_rows(jobs.approximate_vector_search(spark, source), results)


def test_learned_embeddings_match_documents_without_term_overlap(spark, table, target):
    rng, topics = random.Random(2), range(12)

    def sample_words(topic: int) -> str:
        return " ".join(f"t{topic}w{n}" for n in rng.sample(range(20), 6))

    documents = [
        version(f"{t}/{n}", 1, f"check the {sample_words(t)}")
        for t in topics
        for n in range(40)
    ]
    corpus = table("maintenance_docs", documents)
    fitted = CorpusEncoder.fit(corpus, "content", size=12)
    encoder = CorpusEncoder.from_table(target.replace("encoder", fitted.to_table()))

    request_rows = [dict(request_id=t, query_text=f"t{t}w0") for t in topics]
    requests = encoder.embed(table("search_requests", request_rows), "query_text")
    docs_without_query_term = encoder.embed(
        corpus.where("content NOT LIKE '%w0%'"), "content"
    )
    results = records(vectors.vector_search(docs_without_query_term, requests, size=12))
    assert len(results) == 10 * len(topics)
    assert all(row["doc_id"].startswith(f"{row['request_id']}/") for row in results)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_non_empty_current_documents_have_unit_norm_embeddings(spark, request, data):
    source = request.getfixturevalue(data)
    documents = rows_by_key(
        run_sql(build_standalone_sql("current_documents"), source), "doc_id"
    )
    embedded = rows_by_key(jobs.doc_embedding(spark, source), "doc_id")
    assert embedded.keys() == documents.keys()
    for doc_id, row in embedded.items():
        if documents[doc_id]["terms"] or documents[doc_id]["title"]:
            assert len(row["embedding"]) == 64
            assert np.linalg.norm(row["embedding"]) == pytest.approx(1)
        else:
            assert row["embedding"] is None


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_learned_vector_search_matches_exact_search_on_same_embeddings(
    spark, request, target, data
):
    tables = TableFolder(spark, request.getfixturevalue(data))
    results = jobs.learnt_vector_search(spark, tables.folder, target.folder)

    encoder = CorpusEncoder.from_table(target.read("text_encoder"))
    embedded = target.subfolder("embedded")
    text_expr = "concat_ws(' ', title, content)"
    embedded.replace(
        "maintenance_docs", encoder.embed(tables.read("maintenance_docs"), text_expr)
    )
    embedded.replace(
        "search_requests", encoder.embed(tables.read("search_requests"), "query_text")
    )
    assert_same_rows(
        results, run_sql(build_standalone_sql("vector_search"), embedded.folder)
    )


def test_custom_encoder_receives_untruncated_non_null_texts(spark, tmp_path):
    documents = [
        version("A", 1, "old"),
        version("A", 2, "x" * 70_000),
        version("B", 1, None),
    ]
    source = make_source(tmp_path, maintenance_docs=documents)
    embedded = jobs.doc_embedding(
        spark, source, encoder=lambda texts: [[len(t)] for t in texts]
    )
    assert_same_rows(embedded.drop("last_updated"), [("A", [70_000]), ("B", None)])


def test_approximate_search_finds_top_k_on_unclustered_vectors(spark, table, target):
    doc_vectors, query_vectors = np.split(
        np.random.default_rng(3).normal(size=(50_020, 64)), [50_000]
    )
    embeddings = pa.array(list(doc_vectors), pa.list_(pa.float32()))
    documents = pa.table(
        {"doc_id": list(map(str, range(len(doc_vectors)))), "embedding": embeddings}
    )
    documents = with_missing_columns(spark.createDataFrame(documents), MAINTENANCE_DOCS)
    rows = [
        dict(request_id=n, embedding=vector.tolist())
        for n, vector in enumerate(query_vectors)
    ]
    index = VectorIndex.build(documents, target, cells=100)
    assert index.cells.count() == 100
    results = rows_by_key(
        index.search(table("search_requests", rows)), "request_id", "doc_id"
    )

    similarities = (
        query_vectors
        @ (doc_vectors / np.linalg.norm(doc_vectors, axis=1, keepdims=True)).T
    )
    expected = {
        (n, str(doc))
        for n, row in enumerate(similarities)
        for doc in np.argsort(-row)[:10]
    }
    assert results.keys() == expected


def test_vocabulary_covers_all_corpus_terms_and_excludes_unseen_terms(spark):
    text_expr = "array_join(transform(sequence(1, 100), n -> 'c' || (100 * id + n)), ' ') AS text"
    encoder = CorpusEncoder.fit(
        spark.range(400).selectExpr(text_expr), "text", size=2, passes=1
    )
    assert encoder.vocabulary.select("term").distinct().count() == 40_000
    assert (
        encoder.embed(spark.sql("SELECT 'unheard' AS text"), "text").first().embedding
        is None
    )


def test_multi_block_embeddings_match_dense_svd(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "WORDS_PER_BLOCK", 50)
    counts = np.unique(np.random.default_rng(5).integers(0, 3, size=(40, 12)), axis=0)
    texts = [
        " ".join(f"w{n} " * count for n, count in enumerate(row)) for row in counts
    ]
    corpus = spark.createDataFrame(pa.table({"text": [*texts, *texts[:3], "?", None]}))
    encoder = CorpusEncoder.fit(corpus, "text", size=4)
    embedded = rows_by_key(encoder.embed(corpus.distinct(), "text"), "text")
    assert embedded["?"]["embedding"] is None and embedded[None]["embedding"] is None

    idf = np.log((len(embedded) + 1) / (counts > 0).sum(axis=0))
    tfidf = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    components = np.linalg.svd(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))[2][
        :4
    ]
    expected = tfidf @ components.T
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    actual = np.array([embedded[text]["embedding"] for text in texts])
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-6)


def letter_counts(texts: list[str]) -> list[list[float]]:
    return [[text.count(letter) for letter in "aeiou"] for text in texts]


def test_stored_embeddings_track_updates_and_reject_mismatched_encoder(
    spark, tmp_path, target
):
    source = make_source(
        tmp_path / "source",
        maintenance_docs=[version("A", 1, "seal leak"), version("B", 1, "hot motor")],
        search_requests=[dict(request_id=1, query_text="seal")],
    )

    def get_top_doc_id(**options) -> str:
        return (
            jobs.learnt_vector_search(spark, source, target.folder, 1, **options)
            .first()
            .doc_id
        )

    jobs.doc_embedding(spark, source, target.folder)
    add_file(
        source,
        "maintenance_docs",
        [version("A", 2, "hot motor"), version("B", 2, "seal")],
    )
    assert get_top_doc_id() == "B"

    jobs.doc_embedding(spark, source, target.folder, encoder=letter_counts)
    with pytest.raises(ValueError, match="letter_counts"):
        get_top_doc_id()
    assert get_top_doc_id(encoder=letter_counts) == "B"


def test_text_search_applies_filter_and_includes_unindexed_documents(
    spark, tmp_path, target, capsys
):
    def make_manual(doc_id: str, day: int, content: str) -> dict:
        return version(doc_id, day, content, category="Machine_Manual")

    documents = [
        make_manual("A", 1, "gland seal"),
        make_manual("B", 1, "belt"),
        version("N", 1, "seal"),
    ]
    source = make_source(tmp_path / "source", maintenance_docs=documents)
    cli.main(
        [
            "hybrid_search",
            source,
            "--text",
            "SEAL?",
            "--index",
            target.folder,
            "--limit",
            "2",
        ]
    )
    assert "gland seal" in capsys.readouterr().out

    versions_before = [target.version(name) for name in target.names()]
    add_file(
        source,
        "maintenance_docs",
        [make_manual("A", 2, "belt"), make_manual("C", 1, "seal seal")],
    )
    results = jobs.typed_text_search(
        spark, source, "seal", "category", "Machine_Manual", target.folder
    )
    assert_same_rows(
        results.select(
            "result_rank", "doc_id", "word_rank", "meaning_rank", "fused_score"
        ),
        [(1, "C", 1, 1, 2 / 61), (2, "A", None, 2, 1 / 62), (3, "B", None, 3, 1 / 63)],
    )
    assert [target.version(name) for name in target.names()] == versions_before


def test_text_search_returns_embeddings_used_for_ranking(spark, tmp_path):
    source = make_source(
        tmp_path, maintenance_docs=[version("A", 1, "seal", embedding=[9.0])]
    )
    results = jobs.typed_text_search(
        spark, source, "seal", columns=["embedding"], encoder=letter_counts
    )
    assert_same_rows(results.select("doc_id", "embedding"), [("A", [1, 1, 0, 0, 0])])
