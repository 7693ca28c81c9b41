from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark import TaskContext

from millwright.plans import search
from millwright.plans import writing as jobs
from millwright.plans.sql import build_standalone_sql
from millwright.search.index import SearchIndex
from millwright.search.keyword import keyword_search
from millwright.sources import schemas
from millwright.text.catalog import sample_assets
from millwright.text.completion import generate_completions
from millwright.text.work_orders import SECTIONS
from tests.support import (
    assert_same_rows,
    read_raw_tables,
    rows_by_key,
    make_source,
    records,
    run_sql,
)


def test_drafts_cover_every_non_operational_asset(spark, awkward):
    health_by_asset = rows_by_key(
        run_sql(build_standalone_sql("fleet_health"), awkward), "equipment_id"
    )
    contexts = rows_by_key(
        run_sql(build_standalone_sql("work_order_context"), awkward), "asset_id"
    )
    drafts = rows_by_key(jobs.work_order_drafts(spark, awkward), "asset_id")
    non_operational_ids = {
        asset_id
        for asset_id, row in health_by_asset.items()
        if row["status"] != "OPERATIONAL"
    }
    assert drafts.keys() == non_operational_ids
    assert {row["outcome"] for row in drafts.values()} == {"DRAFTED", "SKIPPED"}
    for asset_id, row in drafts.items():
        context, work_order = contexts[asset_id]["context_text"], row["work_order"]
        if context is None:
            assert (row["outcome"], row["prompt"], work_order) == (
                "SKIPPED",
                None,
                None,
            )
            continue
        assert row["prompt"].endswith(f"\n<context>\n{context}\n</context>")
        assert all(
            requirement in row["prompt"]
            for requirement in ("Markdown", "200 words", *SECTIONS)
        )
        assert tuple(re.findall(r"^## (.+)\n.", work_order, re.MULTILINE)) == SECTIONS
        anomaly = re.search(r"^Anomaly: (\w+)", context, re.MULTILINE)[1].replace(
            "NONE", ""
        )
        assert all(value in work_order for value in (asset_id, row["status"], anomaly))
        assert len(work_order.split()) < 200


def test_requested_asset_gets_a_draft_even_if_healthy(spark, small):
    health_rows = records(run_sql(build_standalone_sql("fleet_health"), small))
    rows_with_metadata = [
        row for row in health_rows if row["name"] and row["criticality"]
    ]
    healthy_rows = [row for row in rows_with_metadata if row["health_score"] == 100]
    (draft,) = records(
        jobs.work_order_drafts(
            spark, small, [healthy_rows[0]["equipment_id"], "no' such"]
        )
    )
    assert "None of its sensors is alerting" in draft["work_order"]


@pytest.mark.parametrize(
    "answer, objection",
    [
        ("\n".join(f"**{section}**: fine" for section in SECTIONS), None),
        ("\n".join(reversed(SECTIONS)), "a section is missing"),
        ("\n".join(SECTIONS) + " word" * 200, "the answer is too long"),
        (None, "TypeError"),
    ],
    ids=["sound", "disordered", "rambling", "broken"],
)
def test_model_output_replaces_draft_only_if_valid(spark, small, answer, objection):
    drafts = rows_by_key(jobs.work_order_drafts(spark, small), "asset_id")
    generated = rows_by_key(
        jobs.work_order_generation(spark, small, model=lambda _: answer), "asset_id"
    )
    assert generated and generated.keys() == drafts.keys()
    for asset_id, row in generated.items():
        if drafts[asset_id]["outcome"] == "SKIPPED":
            assert (row["outcome"], row["work_order"]) == ("SKIPPED", None)
        elif objection is None:
            assert (row["outcome"], row["work_order"]) == ("WRITTEN", answer)
        else:
            assert (row["outcome"], row["work_order"]) == (
                "DRAFTED",
                drafts[asset_id]["work_order"],
            )
            assert row["error_message"].startswith(objection)


def test_catalog_assigns_sequential_ids_to_subject_topic_pairs(
    spark, awkward, small, tmp_path
):
    equipment = read_raw_tables(awkward)["equipment"]
    templates = read_raw_tables(small)["doc_templates"]
    source = make_source(tmp_path, equipment=equipment, doc_templates=templates)
    equipment_types = sorted(
        {row["equipment_type"] for row in records(equipment)} - {None}
    )
    sample = sorted(
        records(jobs.asset_sample(spark, source)), key=lambda row: row["sample_no"]
    )
    prefixes = dict(
        Machine_Manual="MAN", Safety_Bulletin="SAF", Spare_Parts="SPR", Field_Note="FN"
    )

    expected = []
    for category, prefix in prefixes.items():
        subjects, sort_key = [
            (asset_type, None, asset_type) for asset_type in equipment_types
        ], "topic"
        if category == "Field_Note":
            columns = ("equipment_type", "equipment_id", "equipment_name")
            subjects = [tuple(asset[column] for column in columns) for asset in sample]
            sort_key = "template_id"
        topics = [
            row
            for row in records(templates.sort_by(sort_key))
            if row["category"] == category
        ]
        pairs = [(subject, topic) for subject in subjects for topic in topics]
        for number, ((asset_type, asset_id, name), topic) in enumerate(pairs, start=1):
            title = None if name is None else f"{name} — {topic['topic']}"
            _, *template_values = topic.values()
            expected.append(
                (f"{prefix}-{number:04}", *template_values, asset_type, asset_id, title)
            )

    requests_df = jobs.doc_catalog_requests(spark, source)
    assert_same_rows(requests_df.drop("prompt"), expected)
    for row in records(requests_df):
        subject = row[
            "equipment_id" if row["category"] == "Field_Note" else "equipment_type"
        ]
        assert row["topic"] in row["prompt"] and subject in row["prompt"]


def test_catalog_generation_overwrites_documents_and_reports_failures(
    spark, small, table, target
):
    def model(prompt: str) -> str:
        if "bulletin" in prompt:
            raise TimeoutError("no answer")
        return prompt.upper()

    requests = rows_by_key(jobs.doc_catalog_requests(spark, small), "doc_id")
    assert (
        rows_by_key(jobs.doc_catalog_generation(spark, small), "doc_id").keys()
        == requests.keys()
    )

    search.search_index_build(spark, small, target.folder)
    report_df = jobs.doc_catalog_generation(spark, small, target.folder, model=model)
    docs_df = target.read_all_columns("maintenance_docs")
    assert docs_df.schema == schemas.make_schema(
        schemas.DOCUMENT_BASICS, schemas.DOCUMENT_DETAILS
    )
    for row in records(docs_df):
        assert row["content"] == requests[row["doc_id"]]["prompt"].upper()
    bulletin_ids = {doc_id for doc_id in requests if doc_id.startswith("SAF-")}
    assert rows_by_key(docs_df, "doc_id").keys() == requests.keys() - bulletin_ids
    for results_df in (report_df, target.read("doc_catalog_answers")):
        failed = rows_by_key(results_df.where("outcome = 'FAILED'"), "doc_id")
        assert failed.keys() == bulletin_ids
        assert {row["error_message"] for row in failed.values()} == {
            "TimeoutError: no answer"
        }

    queries_df = table("search_requests", [dict(request_id=1, query_text="nameplate")])
    index = SearchIndex.load(target)
    assert index.documents.count() == docs_df.count()
    assert {row.doc_id[:3] for row in keyword_search(index, queries_df).collect()} == {
        "SPR"
    }


def test_unchanged_draft_is_not_marked_as_written(spark, small):
    results = records(jobs.work_order_generation(spark, small))
    assert results and {row["outcome"] for row in results} <= {"DRAFTED", "SKIPPED"}
    assert not any(row["written_by"] for row in results)


def test_single_partition_prompts_are_distributed_across_tasks(spark):
    prompts_df = spark.range(80, numPartitions=1).selectExpr("string(id) AS prompt")
    completions_df = generate_completions(
        prompts_df, lambda _: str(TaskContext.get().partitionId())
    )
    assert (
        max(Counter(row.completion for row in completions_df.collect()).values()) <= 10
    )


def test_asset_sample_is_uniform_and_deterministic_per_seed(table):
    equipment_df = table(
        "equipment", [dict(equipment_id=f"{n:04}") for n in range(4000)]
    )
    sample_df = sample_assets(equipment_df, 400)
    assert sorted(rows_by_key(sample_df, "sample_no")) == list(range(1, 401))
    assert_same_rows(sample_assets(equipment_df.repartition(5), 400), sample_df)
    sampled_ids = rows_by_key(sample_df, "equipment_id").keys()
    assert all(
        70 < count < 130
        for count in Counter(asset_id[0] for asset_id in sampled_ids).values()
    )
    assert (
        len(
            sampled_ids
            & rows_by_key(
                sample_assets(equipment_df, 400, seed=7), "equipment_id"
            ).keys()
        )
        < 70
    )
    assert sample_assets(equipment_df.limit(3)).count() == 3


def test_failures_are_retried_and_isolated_per_row(spark):
    call_counts = Counter()

    def model(prompt: str) -> str:
        call_counts[prompt] += 1
        if prompt == "never" or (prompt == "second time" and call_counts[prompt] == 1):
            raise RuntimeError()
        return "\ud800" if prompt == "garbled" else prompt.upper()

    prompts_df = spark.sql(
        "SELECT explode(array('', 'never', 'second time', 'garbled', NULL)) prompt"
    )
    completions_df = generate_completions(prompts_df, model, concurrency=3, attempts=2)
    assert_same_rows(
        completions_df.selectExpr(
            "prompt", "outcome", "completion", "length(error_message) > 0"
        ),
        [
            ("", "DONE", "", None),
            ("never", "FAILED", None, True),
            ("second time", "DONE", "SECOND TIME", None),
            ("garbled", "FAILED", None, True),
            (None, "SKIPPED", None, None),
        ],
    )


def test_reading_stored_completions_does_not_call_model_again(spark, small):
    call_count = spark.sparkContext.accumulator(0)
    completions_df = jobs.batch_text_completion(
        spark, small, model=lambda _: str(call_count.add(1))
    )
    completions_df.collect()
    assert completions_df.where("outcome = 'DONE'").count() == call_count.value > 0
