"""Generate maintenance work orders for unhealthy assets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwright.functions.condition import UNHEALTHY_STATUSES
from millwright.functions.text import case_when, is_in, string_literal
from millwright.operators.ranking import ascending, first_per_group
from millwright.text.completion import TextModel, generate_completions, get_model_name
from millwright.text.prompts import prompt

# Required sections of a work order, and its length limit in words.
SECTIONS = (
    "Summary",
    "Recommended Action",
    "Parts List",
    "Required Skills",
    "Estimated Time",
    "Safety Notes",
)
WORD_LIMIT = 200


class Playbook(NamedTuple):
    """Standard response to one alert type: the text of each section after the summary."""

    action: str
    parts: str
    skills: str
    time: str
    safety: str

    def markdown(self) -> str:
        return "".join(
            f"\n\n## {heading}\n{text}" for heading, text in zip(SECTIONS[1:], self)
        )


PLAYBOOKS = {
    "vibration_mm_s": Playbook(
        "Take a spectrum at each bearing, then check alignment, balance and hold-down bolts.",
        "- 1 bearing set\n- 1 shim kit\n- 1 cartridge of grease",
        "Mechanical fitter trained in vibration analysis.",
        "4 hours.",
        "Lock out the drive and let the shaft stop before removing any guard.",
    ),
    "temperature_c": Playbook(
        "Confirm the value with a second probe, then check coolant flow, fans and lubricant.",
        "- 1 thermostat\n- 1 filter element\n- Coolant as needed",
        "Mechanical fitter who knows the cooling circuit.",
        "3 hours.",
        "Lock out the machine and let it reach a safe temperature before opening it.",
    ),
    "pressure_bar": Playbook(
        "Compare with a test gauge, then look for leaks, blocked filters and a stuck relief valve.",
        "- 1 seal kit\n- 1 filter element\n- 1 relief valve",
        "Hydraulics or pneumatics technician.",
        "3 hours.",
        "Isolate the circuit and release all stored pressure before loosening a fitting.",
    ),
    "current_a": Playbook(
        "Measure all phases, test the winding insulation and check the load for binding.",
        "- 1 contactor\n- 1 overload relay\n- 1 set of fuses",
        "Qualified industrial electrician.",
        "2 hours.",
        "Isolate the supply and prove it dead before opening the terminal box.",
    ),
    "operational_hours": Playbook(
        "Verify the hour meter, then carry out the overhaul that is due at this running time.",
        "- 1 overhaul kit for this model\n- Lubricant for a full change",
        "Two mechanical fitters.",
        "8 hours.",
        "Lock out every energy source and use rated lifting gear.",
    ),
}
GENERAL_PLAYBOOK = Playbook(
    "Ask the operator what happened, inspect the machine and make a supervised test run.",
    "- None until the inspection is done",
    "Maintenance technician.",
    "1 hour.",
    "Check for other crews' locks and tags before starting the machine.",
)


def select_most_urgent_rows(rollup_df: DataFrame) -> DataFrame:
    """Return each asset's ``sensor_rollup`` row with the fewest hours to breach, plus context."""
    line_exprs = (
        "'Asset: ', asset_name",
        "'Location: ', coalesce(plant_name, ''), ' / ', coalesce(production_line, '')",
        "'Status: ', status",
        "'Criticality: ', criticality",
        "'Health score: ', string(health_score)",
        "'Critical sensors: ', string(critical_sensors)",
        "'Warning sensors: ', string(warning_sensors)",
        """'Anomaly: ', coalesce(anomaly_type, 'NONE'),
           ' (severity ', coalesce(severity, 'NONE'), ')'""",
        """'Sensor value: ', coalesce(string(sensor_value), 'n/a'),
           ' / threshold ', coalesce(string(threshold), 'n/a')""",
    )
    concat_args = r", '\n', ".join(line_exprs)
    urgent_df = first_per_group(
        rollup_df, ["asset_id"], ascending("hours_to_breach", "anomaly_type")
    )
    return urgent_df.selectExpr("*", f"concat({concat_args}) AS context_text")


def work_order_context(rollup_df: DataFrame) -> DataFrame:
    """Return a nine-line summary per asset; null if its name or criticality is missing."""
    return select_most_urgent_rows(rollup_df).selectExpr("asset_id", "context_text")


def draft_work_orders(
    rollup_df: DataFrame, asset_ids: Sequence[str] | None = None
) -> DataFrame:
    """Build a playbook work order, and an LLM prompt to improve it, for each unhealthy asset.

    If ``asset_ids`` is given, select only those assets, regardless of status. An asset with a null
    context is marked SKIPPED and gets no work order or prompt.
    """
    if asset_ids is None:
        selected_df = rollup_df.where(is_in("status", UNHEALTHY_STATUSES))
    else:
        selected_df = rollup_df.where(is_in("asset_id", asset_ids))
    playbook_literals = {
        sensor: string_literal(playbook.markdown())
        for sensor, playbook in PLAYBOOKS.items()
    }
    work_order_expr = f"""concat(
        '## {SECTIONS[0]}\n', asset_id, ' is ', status, ' with health ', string(health_score), '. ',
        coalesce(concat('Its ', anomaly_type, ' sensor reads ', string(sensor_value), ' and is ',
                        lower(severity), '; the upper limit is ', string(threshold), '.'),
                 'None of its sensors is alerting.'),
        {case_when('anomaly_type', playbook_literals, string_literal(GENERAL_PLAYBOOK.markdown()))})"""
    instruction = string_literal(
        f"Write a maintenance work order in Markdown, under {WORD_LIMIT} words, "
        f"with these sections in order: {', '.join(SECTIONS)}."
    )
    drafts_df = select_most_urgent_rows(selected_df).selectExpr(
        "*", f"IF(context_text IS NULL, NULL, {work_order_expr}) AS work_order"
    )
    return drafts_df.selectExpr(
        "asset_id",
        "status",
        "IF(context_text IS NULL, 'SKIPPED', 'DRAFTED') AS outcome",
        f"{prompt(instruction, 'work_order', 'context_text')} AS prompt",
        "work_order",
    )


def generate_work_orders(
    drafts_df: DataFrame, model: TextModel, concurrency: int = 1
) -> DataFrame:
    """Generate a work order with ``model`` for each row from ``draft_work_orders``.

    A completion is marked WRITTEN only if it differs from the draft, has all sections in order and
    is under the word limit. Otherwise fall back to the playbook draft and record the reason in
    ``error_message``, so that a model failure never leaves an asset without a work order.
    """
    drafts_df = drafts_df.withColumnRenamed("outcome", "drafted")
    completions_df = generate_completions(drafts_df, model, concurrency=concurrency)
    section_order_pattern = "(?is)\\A" + "".join(
        f"(?>.*?{section})" for section in SECTIONS
    )
    return completions_df.selectExpr(
        "*",
        rf"""CASE WHEN completion = work_order THEN 'the draft came back unchanged'
                  WHEN completion NOT RLIKE r'{section_order_pattern}'
                  THEN 'a section is missing or out of order'
                  WHEN regexp_count(completion, r'[\p{{L}}\p{{N}}]\S*') >= {WORD_LIMIT}
                  THEN 'the answer is too long'
                  ELSE error_message END AS objection""",
        "outcome = 'DONE' AND objection IS NULL AS is_accepted",
    ).selectExpr(
        "asset_id",
        "status",
        "IF(is_accepted, 'WRITTEN', drafted) AS outcome",
        "prompt",
        "IF(is_accepted, completion, work_order) AS work_order",
        f"IF(is_accepted, {string_literal(get_model_name(model))}, NULL) AS written_by",
        "objection AS error_message",
    )
