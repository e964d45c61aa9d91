import os

import pytest

from flowsieve.catalog import table_jobs
from flowsieve.operators import components, lookup
from flowsieve.session import build_session
from tests import made_up
from tests.running import JobRunner


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow each task to fail once, as it would on a cluster that loses an executor.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if not (path := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return path


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    """Return the directory containing the sample tables."""
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables covering edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with saved models and empty traffic tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run(spark):
    return JobRunner(spark, table_jobs())


@pytest.fixture
def selected_jobs(request):
    """Return the distinct `job` parameters across the selected cases of the current test."""
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    return sorted({case.callspec.params["job"] for case in cases})


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure, monkeypatch):
    """Split small inputs into many partitions and batches, and disable size-based broadcasts."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "MIN_SLICE_ROWS", 50)
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 20)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
