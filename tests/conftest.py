"""Shared fixtures: a local Spark session and the test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spindlewatch import workspace
from spindlewatch.session import build_session
from tests import made_up
from tests.comparison import raise_first_error


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # On tiny inputs, JVM startup time matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        # A large UTC offset and daylight saving time expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", "local[6]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_at_scale(spark, monkeypatch):
    """Return a session with auto-broadcast joins and partition coalescing disabled."""
    monkeypatch.setattr(workspace, "SINGLE_TASK_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def crash_once(monkeypatch):
    """Patch a method to raise instead of running on the first call whose args satisfy ``when``."""

    def inject_failure(owner: type, name: str, when=lambda *args: True) -> None:
        original = getattr(owner, name)

        def fail_once(*args, **kwargs):
            if not when(*args):
                return original(*args, **kwargs)
            monkeypatch.setattr(owner, name, original)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(owner, name, fail_once)

    return inject_failure


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    corrupted_dir = f"{data_root}/odd"
    return {
        "sample": f"{data_root}/sf0.01",
        **({"damaged sample": corrupted_dir} if os.path.isdir(corrupted_dir) else {}),
        "odd": made_up.write_edge_case_folder(tmp_path_factory.mktemp("odd")),
        "empty": made_up.write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def on_every_folder(spark, folders):
    """Run ``check(session, data_dir)`` concurrently on the sample, edge-case and empty datasets."""

    def run(check) -> None:
        with ThreadPoolExecutor(len(folders)) as pool:
            futures = {
                dataset: pool.submit(check, spark.newSession(), data_dir)
                for dataset, data_dir in folders.items()
            }
        raise_first_error(futures)

    return run
