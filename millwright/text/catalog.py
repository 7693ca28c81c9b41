"""Generate the catalog of manuals, field notes, safety bulletins and spare parts entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwright.functions.calendar import date_literal, timestamp_literal
from millwright.functions.chance import DEFAULT_SEED, seeded_hash
from millwright.functions.condition import SENSOR_LIMITS
from millwright.functions.text import case_when, format_serial_id, string_literal
from millwright.operators.grouping import union_by_name
from millwright.operators.ranking import ascending, with_row_number, top_n
from millwright.text.prompts import prompt


class Kind(NamedTuple):
    """A document category's ID prefix, prompt instruction and boilerplate text."""

    prefix: str
    task: str
    standard_text: str


_SENSOR_LIMITS_TEXT = "; ".join(
    f"{s.sensor_type} from {s.low} to {s.high} {s.unit}" for s in SENSOR_LIMITS
)

ASSET_KINDS = {
    "Field_Note": Kind(
        "FN",
        "Write a technician's short field note on this topic for this asset.",
        "Note the state in which the machine was found and its sensor values before and after "
        "the work. List the parts fitted, by code, and anything left for the next shift.",
    ),
}
TYPE_KINDS = {
    "Machine_Manual": Kind(
        "MAN",
        "Write the manual chapter on this topic for this type of machine, with tools and steps.",
        "Isolate the machine before work, and make a supervised test run afterwards. Unless an "
        f"asset has thresholds of its own, its sensors must stay in these ranges: {_SENSOR_LIMITS_TEXT}.",
    ),
    "Safety_Bulletin": Kind(
        "SAF",
        "Write a safety bulletin on this topic for crews who work on this type of machine.",
        "Assess the hazard and obtain any permit before starting. Lock out and tag every source "
        "of energy and wear the protective equipment that the permit names. If conditions "
        "change, stop work and call the supervisor.",
    ),
    "Spare_Parts": Kind(
        "SPR",
        "Write the stores catalogue entry on this group of parts for this type of machine.",
        "Order by the maker's code and check it against the nameplate before fitting. Book each "
        "withdrawal against its work order so that the stock is refilled.",
    ),
}


def sample_assets(
    equipment: DataFrame, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` assets uniformly without replacement, numbered in sampling order."""
    assets = equipment.selectExpr("equipment_id", "equipment_name", "equipment_type")
    sort_order = ascending(
        seeded_hash("equipment_id", seed, "asset sample"), "equipment_id"
    )
    return top_n(assets, sort_order, size).selectExpr(
        "int(list_rank) AS sample_no", *assets.columns
    )


def build_document_requests(
    equipment: DataFrame, templates: DataFrame, sampled_assets: DataFrame
) -> DataFrame:
    """Build a request (ID, title and prompt) per topic for each equipment type or sampled asset."""
    equipment_types = with_row_number(
        equipment.where("equipment_type IS NOT NULL")
        .selectExpr("equipment_type")
        .distinct(),
        ascending("equipment_type"),
        "subject_no",
    ).selectExpr("*", "equipment_type AS subject_name")
    assets = sampled_assets.selectExpr(
        "*", "sample_no AS subject_no", "equipment_name AS subject_name"
    )
    requests = union_by_name(
        [
            _with_topics(
                equipment_types, templates, list(TYPE_KINDS), "topic, template_id"
            ),
            _with_topics(assets, templates, list(ASSET_KINDS), "template_id"),
        ]
    )
    context_expr = r"""concat_ws('\n',
        'Topic: ' || topic, 'Equipment type: ' || equipment_type, 'Asset: ' || equipment_id,
        'Severity: ' || severity, 'Maker code: ' || part_prefix)"""
    draft_expr = (
        rf"concat({context_expr}, '\n\n', {_case_by_category('standard_text')})"
    )
    return requests.selectExpr(
        f"{format_serial_id(_case_by_category('prefix'), 'number')} AS doc_id",
        "category",
        "topic",
        "severity",
        "part_prefix",
        "equipment_type",
        "equipment_id",
        "concat(subject_name, ' — ', topic) AS title",
        f"{prompt(_case_by_category('task'), draft_expr, context_expr)} AS prompt",
    )


def _case_by_category(field: str) -> str:
    """Return a SQL CASE expression mapping ``category`` to the given field of its ``Kind``."""
    kinds = (TYPE_KINDS | ASSET_KINDS).items()
    return case_when(
        "category", {name: string_literal(getattr(kind, field)) for name, kind in kinds}
    )


def _with_topics(
    subjects: DataFrame,
    templates: DataFrame,
    categories: Sequence[str],
    topic_order: str,
) -> DataFrame:
    """Join each numbered subject to every topic in the given categories.

    Request numbers are computed from the subject and topic numbers, which avoids a global sort.
    """
    topics = templates.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY category ORDER BY {topic_order}) AS topic_no",
        "count(*) OVER (PARTITION BY category) AS topics",
    )
    category_literals = ", ".join(string_literal(category) for category in categories)
    return (
        subjects.selectExpr("*", f"explode(array({category_literals})) AS category")
        .join(topics, "category")
        .selectExpr("*", "(subject_no - 1) * topics + topic_no AS number")
    )


def build_catalog_documents(
    completions: DataFrame, as_of: datetime, author: str
) -> DataFrame:
    """Map completions to the document table schema, plus ``outcome`` and ``error_message``.

    Failed requests have null content. A spare parts entry's ``part_number`` combines the
    manufacturer code with the document number.
    """
    return completions.selectExpr(
        "doc_id",
        "title",
        "category",
        "equipment_type",
        "completion AS content",
        f"{timestamp_literal(as_of)} AS last_updated",
        "equipment_id",
        f"{string_literal(author)} AS author",
        f"{date_literal(as_of)} AS doc_date",
        "severity",
        "concat(part_prefix, '-', substring_index(doc_id, '-', -1)) AS part_number",
        "outcome",
        "error_message",
    )
