"""Tests that every job with a deterministic result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from millwright.cli import jobs
from millwright.plans.sql import build_standalone_sql
from tests.support import assert_same_rows, run_sql

JOBS = jobs()

# Jobs whose SQL file has the same name as the job.
SAME_NAME_JOBS = """
    readings_long sensor_trends recent_readings threshold_health threshold_health_by_severity
    fleet_health sensor_alerts critical_notification critical_notification_pages
    critical_alert_outbox plant_hierarchy asset_health sensor_rollup asset_model_snapshot
    asset_registry_sync maintenance_schedule backlog_kpis backlog_distribution most_overdue_orders
    at_risk_without_orders exposure_by_location failure_statistics time_between_failures
    downtime_cost_by_plant fleet_kpis alert_kpis rul_kpis hierarchy_kpis hierarchy_counts
    health_by_type status_and_risk_distribution worst_assets health_listing alerts_by_urgency
    nearest_breaches work_order_candidates rul_listing hierarchy_listing standard_questions
    semantic_views health_dashboard rul_dashboard hourly_vibration_series vibration_anomaly_fit
    vibration_anomaly_detect vibration_anomaly_stream forecast_error_metrics rul_features
    rul_predictions work_order_context keyword_search vector_search hybrid_search
    dispatch_documents alert_document_search part_number_mentions sensor_peaks
    failure_warning_backtest""".split()

# Maps each job to its SQL file, followed by any free-text or random columns that the SQL omits.
CASES = {name: (name,) for name in SAME_NAME_JOBS} | {
    "build_derived_tables": ("derived_table_sizes",),
    "search_index_build": ("search_index",),
    "search_index_refresh": ("search_postings",),
    "threshold_health_stream": ("threshold_health",),
    "fleet_health_stream": ("fleet_health",),
    "sensor_alerts_stream": ("sensor_alerts",),
    "rul_predictions_stream": ("rul_predictions",),
    "maintenance_schedule_stream": ("maintenance_schedule",),
    "fleet_headline": ("headline_facts", "headline"),
    "rul_training_set": ("rul_label_bases", "days_to_failure"),
    "batch_text_completion": ("prompt_fingerprints", "error_message"),
}

# Force the query plans Spark would use on a large cluster: shuffle joins and multi-task stages.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def check(spark, source: str, job: str) -> None:
    sql_name, *ignored_columns = CASES[job]
    result_df = JOBS[job](spark, source).drop(*ignored_columns)
    assert_same_rows(result_df, run_sql(build_standalone_sql(sql_name), source))


@pytest.fixture(scope="module")
def comparisons(request, spark, small, awkward, empty):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    large_cluster_session = spark.newSession()
    for key, value in LARGE_CLUSTER_CONF.items():
        large_cluster_session.conf.set(key, value)
    inputs = {
        "sample": (spark, small),
        "awkward": (large_cluster_session, awkward),
        "empty": (spark, empty),
    }
    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["job"], case["data"]): pool.submit(
            check, *inputs[case["data"]], case["job"]
        )
        for case in (test.callspec.params for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
