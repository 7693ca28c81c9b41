"""Tests for the query plan properties that the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io
import re
import threading

import pytest
from pyspark.sql import functions as F

from millwright.ml.anomalies import hourly_series
from millwright.operators import readings
from millwright.plans import (
    anomalies,
    build,
    live,
    maintenance,
    remaining_life,
    reports,
    search,
)
from millwright.plans.fleet import Fleet
from millwright.search.embedding import CorpusEncoder
from millwright.search.index import SearchIndex
from millwright.search.keyword import keyword_search, compute_term_weights
from millwright.session import materialize
from millwright.sources.schemas import MAINTENANCE_DOCS
from millwright.sources.tables import TableFolder, with_missing_columns
from tests.support import make_source


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df) -> float:
    """Run the query and return its total shuffle rows written, counting reused exchanges once."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+).*\n\W*Exchange", explain_plan(df)
    )
    return sum(map(float, counts))


def collect_output_row_counts(spark, node_name: str, action) -> list[int]:
    """Run ``action`` and return output row counts for plan nodes whose name contains ``node_name``."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_id, counts = run_marker_query(), []
    action()
    for execution_id in range(start_id, run_marker_query()):
        if store.execution(execution_id).isDefined():
            values = store.executionMetrics(execution_id).mkString("\n")
            nodes = (
                n
                for n in as_list(store.planGraph(execution_id).allNodes())
                if node_name in n.name()
            )
            for metric in (
                metric for node in nodes for metric in as_list(node.metrics())
            ):
                if metric.name() == "number of output rows":
                    counts += re.findall(
                        rf"(?m)^{metric.accumulatorId()} -> ([\d,]+)$", values
                    )
    return [int(count.replace(",", "")) for count in counts]


@pytest.mark.parametrize(
    "table",
    ["threshold_health", "health", "alerts", "schedule", "hierarchy", "predictions"],
)
def test_derived_tables_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small, table
):
    plan = explain_plan(getattr(Fleet(spark, small), table))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert "SinglePartition" not in plan.split("Subqueries")[0]


@pytest.fixture(params=["id", "id DIV 100000"], ids=["all different", "mass copies"])
def busy(spark, request):
    """Return a skewed dataset of 200,000 readings for one asset, in four partitions."""
    id_expr = request.param
    return spark.range(200_000, numPartitions=4).selectExpr(
        f"string({id_expr}) AS reading_id",
        "IF(id < 0, NULL, 'busy') AS equipment_id",
        f"TIMESTAMP_NTZ '2024-01-01' + ({id_expr}) * INTERVAL 1 SECOND AS reading_ts",
        *(f"({id_expr}) % 7 AS {sensor}" for sensor in readings.SENSOR_COLUMNS),
    )


@pytest.mark.parametrize(
    "reduction",
    [readings.latest_readings, readings.sensor_summary, hourly_series],
    ids=lambda reduction: reduction.__name__,
)
def test_skewed_asset_is_reduced_before_shuffle(busy, reduction):
    assert 0 < count_shuffled_rows(reduction(busy)) < 100


def test_each_task_shuffles_only_latest_values_of_skewed_asset(busy):
    num_tasks, points = 4, 5
    shuffled_rows = count_shuffled_rows(readings.get_recent_values(busy, points=points))
    assert shuffled_rows == num_tasks * len(readings.SENSOR_COLUMNS) * points


def test_readings_are_scanned_once_despite_ties(spark, tmp_path):
    reading = dict(
        reading_id="r", equipment_id="A", reading_ts="2024-01-20", current_a=1
    )
    trends = Fleet(spark, make_source(tmp_path, sensor_readings=[reading] * 20)).trends
    assert [row.points_used for row in trends.collect()] == [5]
    final_plan = explain_plan(trends).split("Initial Plan")[0]
    assert final_plan.count("Scan parquet") == 3


def test_build_scans_readings_twice(spark, small, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    replace = TableFolder.replace

    def record_plan(df):
        with explain_lock:
            plans.append(explain_plan(df))
        return df

    explain_lock = threading.Lock()
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        TableFolder,
        "replace",
        lambda self, name, df: replace(self, name, record_plan(df)),
    )
    build.build_derived_tables(spark, small)
    for table in ("sensor_readings", "sensor_readings_realtime", "sensor_values"):
        assert "".join(plans).count(f"/{table}.parquet") == 2


@pytest.fixture
def eager_splitting(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")


def build_similar_documents_index(spark, count: int) -> SearchIndex:
    documents = spark.range(count).selectExpr(
        "string(id) AS doc_id",
        "TIMESTAMP_NTZ '2024-01-01' AS last_updated",
        "repeat('pump ', int(1 + id % 9)) || IF(id % 10 = 0, string(id), '') AS content",
    )
    return SearchIndex.build(with_missing_columns(documents, MAINTENANCE_DOCS))


def test_common_term_postings_use_skew_join(spark, settings, eager_splitting):
    # AQE splits a skewed partition by map task, so the documents must stay in several partitions.
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    postings = build_similar_documents_index(spark, 5000).with_frequencies()
    postings.collect()
    assert "skew=true" in explain_plan(postings)


def test_ranking_shuffles_only_top_k_documents_per_task(spark, table):
    requests = table(
        "search_requests", [dict(request_id=n, query_text="pump") for n in range(5)]
    )
    results = keyword_search(
        build_similar_documents_index(spark, 20_000), requests, limit=3
    )
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 0 < count_shuffled_rows(results) <= num_tasks * 5 * 3


def test_skewed_work_orders_use_skew_join(spark, small, eager_splitting):
    fleet = Fleet(spark, small)
    hot_key = fleet.equipment.first().equipment_id
    fleet.work_orders = materialize(
        fleet.work_orders.withColumn("equipment_id", F.lit(hot_key)).repartition(8)
    )
    fleet.schedule.collect()
    assert "skew=true" in explain_plan(fleet.schedule)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    backlog_plan = explain_plan(maintenance.backlog_kpis(spark, small))
    assert "In(status, [IN_PROGRESS,OPEN,OVERDUE])" in backlog_plan
    assert "description" not in backlog_plan

    forecast_plan = explain_plan(anomalies.forecast_error_metrics(spark, small))
    assert (
        "LessThan(reading_ts" in forecast_plan
        and "GreaterThanOrEqual(reading_ts" in forecast_plan
    )
    assert "temperature_c" not in forecast_plan

    assert "reading_id" not in explain_plan(remaining_life.rul_features(spark, small))


def test_health_and_features_share_one_readings_scan(spark, small):
    assert (
        explain_plan(Fleet(spark, small).predictions).count("/sensor_readings.parquet")
        == 1
    )


def test_top_n_report_avoids_global_sort(spark, small):
    assert "TakeOrderedAndProject" in explain_plan(reports.worst_assets(spark, small))


def test_keyword_search_pushes_down_term_filter_and_prunes_text(spark, small, target):
    search.search_index_build(spark, small, target.folder)
    requests = TableFolder(spark, small).read("search_requests")
    assert "In(term" in explain_plan(
        compute_term_weights(SearchIndex.load(target), requests, 100)
    )
    plan = explain_plan(search.keyword_search(spark, small, index=target.folder))
    assert "search_postings" not in plan and "content" not in plan


def test_term_vector_joins_do_not_fan_out_per_token(spark):
    text_expr = "array_join(transform(sequence(1, 50), n -> 'w' || pmod(hash(id, n), 200)), ' ')"
    texts = spark.range(1000).selectExpr(f"{text_expr} AS text")

    def fit_and_embed() -> None:
        CorpusEncoder.fit(texts, "text", size=2, passes=1).embed(
            texts, "text"
        ).collect()

    assert max(collect_output_row_counts(spark, "Join", fit_and_embed)) == 1000


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every checkpointed DataFrame."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(explain_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return plans


def get_shuffled_columns(*plans: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


def test_documents_are_tokenized_once_for_fitting_and_embedding(
    spark, small, stored_plans
):
    search.doc_embedding(spark, small)
    assert sum("regexp_extract_all" in plan for plan in stored_plans) == 1


def test_random_initial_vectors_are_not_shuffled(spark, stored_plans):
    CorpusEncoder.fit(
        spark.range(20).selectExpr("'pump ' || id AS text"), "text", size=2, passes=1
    )
    shuffled_columns = get_shuffled_columns(*stored_plans)
    assert "term" in shuffled_columns and "vector" not in shuffled_columns


def test_text_search_does_not_shuffle_stored_text(
    spark, small, target, settings, stored_plans
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    search.typed_text_search(spark, small, "seal", index=target.folder)
    stored_plans.clear()
    results = search.typed_text_search(spark, small, "bearing", index=target.folder)
    shuffled_columns = get_shuffled_columns(*stored_plans, explain_plan(results))
    assert "doc_id" in shuffled_columns
    assert not shuffled_columns & {"text", "title", "content", "snippet", "counts"}


@pytest.fixture
def long_history(tmp_path) -> str:
    """Create a source with 600 hourly readings from two sensors on one asset."""
    timestamps = [
        f"2024-01-{day:02}T{hour:02}:00" for day in range(1, 26) for hour in range(24)
    ]
    reading = dict(reading_id="r", equipment_id="A", current_a=1, vibration_mm_s=2)
    history = [reading | dict(reading_ts=ts) for ts in timestamps]
    return make_source(
        tmp_path, equipment=[dict(equipment_id="A")], sensor_readings=history
    )


def test_trends_unpivot_only_latest_readings(spark, long_history):
    row_counts = collect_output_row_counts(
        spark, "Generate", Fleet(spark, long_history).trends.collect
    )
    assert row_counts == [5 * len(readings.SENSOR_COLUMNS)]


def test_build_does_not_unpivot_old_readings_or_hourly_peaks(
    spark, long_history, monkeypatch
):
    # Run the actions sequentially so that each row count is attributed to the right query.
    monkeypatch.setattr(
        build, "run_together", lambda _, actions: [action() for action in actions]
    )
    row_counts = collect_output_row_counts(
        spark, "Generate", lambda: build.build_derived_tables(spark, long_history)
    )
    assert max(row_counts) == 5 * (len(readings.SENSOR_COLUMNS) + 1)


def test_streaming_alerts_unpivot_only_latest_readings(spark, long_history):
    row_counts = collect_output_row_counts(
        spark, "Generate", lambda: live.sensor_alerts_stream(spark, long_history)
    )
    assert max(row_counts) == 5 * len(readings.SENSOR_COLUMNS)
