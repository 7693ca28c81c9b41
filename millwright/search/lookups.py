"""Look up the documents related to unhealthy assets, alerts and spare parts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.condition import UNHEALTHY_STATUSES
from millwright.functions.text import is_in, terms
from millwright.operators.grouping import aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.search.index import SearchIndex
from millwright.search.keyword import keyword_search
from millwright.session import materialize

FIELD_NOTE = "Field_Note"
SPARE_PARTS = "Spare_Parts"
# The categories whose documents apply to every asset of an equipment type.
TYPE_WIDE_CATEGORIES = ("Machine_Manual", "Safety_Bulletin", SPARE_PARTS)


def dispatch_documents(health: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the count and latest of the ``current_documents`` per unhealthy asset and category.

    Documents are pre-aggregated to one row per subject and category, which avoids a many-to-many
    join between the assets and documents of a common equipment type.
    """
    subject_expr = f"""
        CASE WHEN category = '{FIELD_NOTE}' THEN concat('asset ', equipment_id)
             WHEN {is_in('category', TYPE_WIDE_CATEGORIES)} THEN concat('type ', equipment_type)
        END"""
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - last_updated"
    doc_summaries = aggregate_by(
        documents.selectExpr("*", f"{subject_expr} AS subject").where(
            "subject IS NOT NULL"
        ),
        ["subject", "category"],
        "count(*) AS doc_count",
        f"min(struct({age_expr} AS age, doc_id, title, last_updated)) AS latest",
    )
    unhealthy_assets = health.where(is_in("status", UNHEALTHY_STATUSES)).selectExpr(
        "equipment_id",
        "explode(array('asset ' || equipment_id, 'type ' || equipment_type)) AS subject",
    )
    return unhealthy_assets.join(doc_summaries, "subject").selectExpr(
        "equipment_id",
        "category",
        "doc_count",
        "latest.doc_id",
        "latest.title",
        "latest.last_updated",
    )


def documents_for_alerts(
    alerts: DataFrame, index: SearchIndex, limit: int = 5
) -> DataFrame:
    """Return the top documents for each alert's sensor and equipment type.

    Queries are deduplicated, so each runs once however many alerts share it.
    """
    query_expr = "concat_ws(' ', substring_index(sensor_type, '_', 1), equipment_type)"
    alert_queries = materialize(
        alerts.selectExpr("equipment_id", "sensor_type", f"{query_expr} AS request_id")
    )
    requests = aggregate_by(
        alert_queries, ["request_id"], "request_id AS query_text"
    ).selectExpr(
        "*", "string(NULL) AS filter_attribute", "string(NULL) AS filter_value"
    )
    return alert_queries.join(
        keyword_search(index, requests, limit), "request_id"
    ).drop("request_id")


def part_number_mentions(documents: DataFrame) -> DataFrame:
    """Count the field notes, and their distinct assets, that mention each catalogued part number.

    A mention is a phrase match: the part number's terms appear consecutively and in order,
    regardless of formatting or separators. Notes are split into n-grams for each part number
    length and equi-joined to the parts, which avoids pairwise comparison of parts that share a
    manufacturer prefix.
    """
    tokenized = materialize(
        documents.where(is_in("category", (FIELD_NOTE, SPARE_PARTS))).selectExpr(
            "category",
            "part_number",
            "equipment_id",
            "doc_date",
            f"""{terms(f"IF(category = '{FIELD_NOTE}', content, part_number)")} AS words""",
        )
    )
    parts = (
        tokenized.where(f"category = '{SPARE_PARTS}' AND part_number IS NOT NULL")
        .selectExpr(
            "part_number", "array_join(words, ' ') AS phrase", "size(words) AS length"
        )
        .distinct()
    )
    ngram_lengths = parts.where("length > 0").selectExpr("collect_set(length)")
    ngrams_expr = """
        array_distinct(transform(sequence(1, size(words) - length + 1),
                                 start -> array_join(slice(words, start, length), ' ')))"""
    note_ngrams = (
        tokenized.where(f"category = '{FIELD_NOTE}'")
        .withColumn("lengths", ngram_lengths.scalar())
        .selectExpr("equipment_id", "doc_date", "words", "explode(lengths) AS length")
        .where("length <= size(words)")
        .selectExpr("equipment_id", "doc_date", f"explode({ngrams_expr}) AS phrase")
    )
    mentions = aggregate_by(
        note_ngrams.join(broadcast_if_small(parts), "phrase", "left_semi"),
        ["phrase"],
        "count(*) AS notes",
        "count(DISTINCT equipment_id) AS assets",
        "max(doc_date) AS last_noted",
    )
    return parts.join(mentions, "phrase", "left").selectExpr(
        "part_number",
        "coalesce(notes, 0) AS note_count",
        "coalesce(assets, 0) AS asset_count",
        "last_noted",
    )
