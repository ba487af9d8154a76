import os

import pytest
from pyspark.sql.streaming import StreamingQueryManager

from tests.building import make_edge_case_tables, write_tables
from tillstream import cli, settings
from tillstream.session import build_session, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone (half-hour offset, with DST) must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
        log_level="FATAL",
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    """Override settings so that small tables exercise the code paths used for large ones."""
    conf = {
        settings.BATCH_BYTES_PER_CORE.key: 1,
        settings.BROADCAST_BYTES.key: 0,
        settings.BLOCK_ROWS.key: 3,
        settings.REWRITE_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, conf):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables, each shuffled and split across three files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd rows in many batches"])
def data_dir(request):
    """Run a test on the sample data, then on the edge-case tables with ``strained`` settings."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("strained")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(StreamingQueryManager, "addListener", lambda *_: None)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli
