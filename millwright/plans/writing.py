"""Text generation jobs: work orders, the document catalogue and batch completions.

Jobs that take a ``model`` accept any callable that maps a prompt to a completion. Their defaults
are the stubs in ``millwright.text.dry_run``, which are not language models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.chance import DEFAULT_SEED
from millwright.plans.fleet import Fleet
from millwright.search.index import SearchIndex
from millwright.sources.tables import TableFolder
from millwright.text import catalog, dry_run, work_orders
from millwright.text.completion import TextModel, generate_completions, get_model_name


def _build_catalog_requests(fleet: Fleet, sample_size: int, seed: int) -> DataFrame:
    sample_df = catalog.sample_assets(fleet.equipment, sample_size, seed)
    return catalog.build_document_requests(
        fleet.equipment, fleet.tables.read("doc_templates"), sample_df
    )


def work_order_context(spark: SparkSession, source: str) -> DataFrame:
    """Build each asset's nine-line context summary, used to generate its work order."""
    return work_orders.work_order_context(Fleet(spark, source).rollup)


def work_order_drafts(
    spark: SparkSession,
    source: str,
    asset_ids: Sequence[str] | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Draft work orders from the playbooks for ``asset_ids``, or all assets that need attention.

    If ``model`` is given, generate the orders with ``work_order_generation`` instead.
    """
    if model is not None:
        return work_order_generation(spark, source, asset_ids=asset_ids, model=model)
    return work_orders.draft_work_orders(Fleet(spark, source).rollup, asset_ids)


def work_order_generation(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    asset_ids: Sequence[str] | None = None,
    model: TextModel = dry_run.echo_draft_model,
    concurrency: int = 1,
) -> DataFrame:
    """Generate and save work orders with a text model, falling back to the draft on bad output."""
    drafts_df = work_order_drafts(spark, source, asset_ids)
    generated_df = work_orders.generate_work_orders(drafts_df, model, concurrency)
    return TableFolder(spark, destination).replace("written_work_orders", generated_df)


def asset_sample(
    spark: SparkSession, source: str, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a random sample of assets for field notes, deterministic for a given seed."""
    return catalog.sample_assets(Fleet(spark, source).equipment, size, seed)


def doc_catalog_requests(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    sample_size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a numbered, titled generation request for each document the catalogue requires."""
    requests_df = _build_catalog_requests(Fleet(spark, source), sample_size, seed)
    return TableFolder(spark, destination).replace("doc_catalog_requests", requests_df)


def doc_catalog_generation(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    model: TextModel = dry_run.echo_draft_model,
    concurrency: int = 1,
    sample_size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate every requested document with a text model, and overwrite ``maintenance_docs``.

    The destination's search index is rebuilt to match. Returns every request with its ``outcome``;
    failed ones produce no document. All completions and errors are saved to ``doc_catalog_answers``.
    """
    fleet = Fleet(spark, source, as_of)
    target = TableFolder(spark, destination)
    completions_df = generate_completions(
        _build_catalog_requests(fleet, sample_size, seed),
        model,
        concurrency=concurrency,
    )
    saved_completions_df = target.replace("doc_catalog_answers", completions_df)
    report_df = catalog.build_catalog_documents(
        saved_completions_df, fleet.as_of, get_model_name(model)
    )
    documents_df = report_df.where("outcome = 'DONE'").drop("outcome", "error_message")
    SearchIndex.build(target.replace("maintenance_docs", documents_df)).save(target)
    return report_df


def batch_text_completion(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    model: TextModel = dry_run.fingerprint_model,
    concurrency: int = 1,
) -> DataFrame:
    """Prompt a text model with each work order's description, and save every completion or error."""
    prompts_df = Fleet(spark, source).work_orders.selectExpr(
        "wo_id", "description AS prompt"
    )
    completions_df = generate_completions(prompts_df, model, concurrency=concurrency)
    return TableFolder(spark, destination).replace(
        "work_order_completions", completions_df
    )
