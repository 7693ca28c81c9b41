from __future__ import annotations

import pytest

from millwright.functions.calendar import AS_OF_ENV_VAR
from millwright.session import get_session
from millwright.sources.tables import TableFolder
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import REPORTING_TIME, arrow_table, dataset_path, make_source


@pytest.fixture(scope="session", autouse=True)
def pinned_time():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, REPORTING_TIME.isoformat())
        yield


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, non-whole-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return make_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from dicts using a raw table's schema."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def target(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "target"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
