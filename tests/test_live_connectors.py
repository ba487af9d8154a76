"""Tests for the live application using in-process fakes of the three connectors.

They verify the calls made to Kafka, Cassandra and MongoDB, not how the real connectors respond.
All hosts, users and passwords are dummy test values.
"""

import json
import pickle
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import ANY

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from tests.building import (
    remove_last_commit,
    message,
    assign_offsets,
    payload,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    wait_until,
    collect_rows,
)
from tillstream.operators.totals import COUNTRY_COUNT
from tillstream.plans.application.jobs import live_connector_delivery
from tillstream.plans.catalog import get_all_jobs
from tillstream.plans.ingest.jobs import enrich_reproducible, ingest_detail_table
from tillstream.schemas import RANDOMIZED_COLUMNS
from tillstream.session import inherit_thread_context
from tillstream.sinks.connectors import mongo_log, mongo_uri
from tillstream.sources.tables import MESSAGES
from tillstream.streaming.live import Deployment
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER

KAFKA_CONFIG = {"servers": "broker.test:9092", "topic": "sales"}
KAFKA_EARLIEST_CONFIG = {
    **KAFKA_CONFIG,
    "options": {"startingOffsets": "earliest", "minPartitions": "9"},
}
SERVER_CONFIGS = {
    "cassandra": {"host": "rows.test", "keyspace": "shop", "table": "sales"},
    "mongo": {"host": "documents.test", "database": "shop"},
}
SALE = json.dumps(
    payload({"username": "ann", "registered": 0, "password": "made-up"})
).encode()


def publish(folder: Path, *values: bytes) -> None:
    with open(folder / "topic", "ab") as topic_file:
        topic_file.write(b"".join(value + b"\n" for value in values))


def read_recorded_calls(folder: Path) -> list[dict]:
    return [pickle.loads(file.read_bytes()) for file in folder.glob("*.call")]


def make_fake_data_source(source_name: str, folder: Path) -> type[DataSource]:
    """Create a fake ``source_name`` data source that serves the topic in ``folder`` and records calls."""

    def record_call(options: dict, rows: list[dict]) -> None:
        call = {"source": source_name, "options": options, "rows": rows}
        (folder / f"{uuid.uuid4()}.call").write_bytes(pickle.dumps(call))

    def read_topic() -> list[bytes]:
        return (folder / "topic").read_bytes().splitlines()

    class FakeTopicReader(DataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            offset = {"earliest": 0, "latest": len(read_topic())}[
                self.options["startingoffsets"]
            ]
            (folder / "subscribed").touch()
            return {"offset": offset}

        def latestOffset(self):
            return {"offset": len(read_topic())}

        def partitions(self, start, end):
            return [InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            for offset in partition.value:
                yield b"key", read_topic()[offset], "t", 0, offset, datetime(
                    2026, 3, 8
                ), 0

    class FakeStore(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.options, self.names = options, schema.names

        def read(self, partition):
            for file in folder.glob("*.call"):
                call = pickle.loads(file.read_bytes())
                if call["options"] == self.options:
                    yield from (
                        tuple(row[name] for name in self.names) for row in call["rows"]
                    )

        def write(self, iterator):
            rows = [row.asDict() for row in iterator]
            if "keyspace" in self.options and not all(row["user_id"] for row in rows):
                raise ValueError("a primary key may not be null")
            record_call(self.options, rows)
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long,"
                " timestamp timestamp, timestampType int"
            )

        def streamReader(self, schema):
            record_call(dict(self.options), [])
            return FakeTopicReader(dict(self.options))

        def reader(self, schema):
            return FakeStore(dict(self.options), schema)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FakeStore(dict(self.options), schema)

    return FakeDataSource


@pytest.fixture
def connectors(spark, tmp_path, monkeypatch):
    """Register the three fake connectors and publish two sales and one malformed message."""
    # Spark reserves the name "kafka" even without the connector, so the fake gets a suffix.
    original_format = DataStreamReader.format
    monkeypatch.setattr(
        DataStreamReader,
        "format",
        lambda self, name: original_format(self, f"{name}_test"),
    )
    publish(tmp_path, SALE, b"{oops", SALE)
    for source in ("kafka_test", "org.apache.spark.sql.cassandra", "mongodb"):
        spark.dataSource.register(make_fake_data_source(source, tmp_path))


def test_kafka_sales_are_written_to_cassandra_and_mongodb(
    spark, connectors, tmp_path, capsys
):
    settings = {
        "work_dir": f"{tmp_path}/work",
        "kafka": KAFKA_EARLIEST_CONFIG,
        **SERVER_CONFIGS,
        "collections": {"year_count": "sales_per_year"},
        "console": True,
        "drop_secrets": True,
    }
    Deployment(spark, settings).app().run(AVAILABLE_NOW_TRIGGER)

    calls = read_recorded_calls(tmp_path)

    def get_recorded_rows(source: str, options: dict) -> list[dict]:
        source_calls = [call for call in calls if call["source"] == source]
        matching_calls = [
            call for call in source_calls if options.items() <= call["options"].items()
        ]
        assert matching_calls, source_calls
        return [row for call in matching_calls for row in call["rows"]]

    kafka_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "sales",
    }
    get_recorded_rows("kafka_test", {**kafka_options, "minpartitions": "9"})

    cassandra_options = {
        "spark.cassandra.connection.host": "rows.test",
        "keyspace": "shop",
        "table": "sales",
    }
    details = get_recorded_rows("org.apache.spark.sql.cassandra", cassandra_options)
    assert [(len(row), row["tran_date"]) for row in details] == [
        (16, "1970-01-01 00:00:00")
    ] * 2

    mongo_options = {
        "connection.uri": "mongodb://documents.test:27017/shop",
        "database": "shop",
    }
    year_options = {
        **mongo_options,
        "collection": "sales_per_year",
        "idfieldlist": "epoch_id,tran_year",
    }
    batch_metadata = {"epoch_id": 0, "written_at": ANY}
    assert get_recorded_rows("mongodb", year_options) == [
        {"tran_year": 1970, "tran_year_count": 2, **batch_metadata}
    ]
    country_rows = get_recorded_rows(
        "mongodb", {**mongo_options, "collection": "country_count"}
    )
    assert country_rows == [
        {"nationality": "IE", "tran_country_count": 2, **batch_metadata}
    ]

    assert "tran_year_country_total_sales" in capsys.readouterr().out
    archive_contents = [
        file.read_text() for file in (tmp_path / "work/archive").glob("*.json")
    ]
    assert archive_contents and "made-up" not in "".join(archive_contents)

    for summed in (False, True):
        views = Deployment(spark, settings).dashboard(summed)
        assert views.year_series.collect() == [(1970, 2)]
        assert views.country_table.collect() == [("IE", 2)]


def test_delivery_skips_backlog_and_stays_subscribed(spark, connectors, tmp_path):
    settings = {"work_dir": f"{tmp_path}/work", "kafka": KAFKA_CONFIG}
    run_delivery = inherit_thread_context(spark, live_connector_delivery)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_delivery, spark, "no tables", settings)
        try:
            wait_until((tmp_path / "subscribed").exists)
            publish(tmp_path, SALE, SALE, SALE)
            deployment = Deployment(spark, settings)
            wait_until(
                lambda: deployment.dashboard().country_table.collect() == [("IE", 3)],
                120,
            )
            for query in spark.streams.active:
                query.processAllAvailable()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    expected = [("detail", None, 3), ("year", "1970", 3), ("country", "IE", 3)]
    assert_same_rows(future.result(), expected)


@pytest.mark.parametrize("in_files", [False, True])
def test_batch_replay_is_idempotent(spark, connectors, tmp_path, in_files):
    file_stores = {
        "detail_store": {"source": "orc", "options": {"path": f"{tmp_path}/details"}},
        "log_store": {
            "source": "json",
            "options": {"path": f"{tmp_path}/{{collection}}"},
        },
    }
    settings = {"work_dir": f"{tmp_path}/work", "draws": "token"} | (
        file_stores if in_files else SERVER_CONFIGS
    )
    # Token sampling makes the first two sales identical. The third has no user id.
    messages = [message(payload(user, seed="s")) for user in ("ann", "ann", {})]
    data_dir = write_tables(tmp_path / "data", {MESSAGES: assign_offsets(messages)})

    def run_and_collect() -> list[list[tuple]]:
        live_connector_delivery(spark, data_dir, settings)
        deployment = Deployment(spark, settings)
        return [
            collect_rows(deployment.details()),
            collect_rows(deployment.log(COUNTRY_COUNT)),
        ]

    first_run = run_and_collect()
    assert list(map(len, first_run)) == [3, 1]
    remove_last_commit(tmp_path / "work")
    # The rows include ``written_at``, so this also checks that it is persisted, not set on read.
    for replayed_rows, original_rows in zip(run_and_collect(), first_run):
        assert_same_rows(replayed_rows, original_rows)

    written_rows = [
        row for call in read_recorded_calls(tmp_path) for row in call["rows"]
    ]
    sale_ids = [row["sale_id"] for row in written_rows if "sale_id" in row]
    assert (len(sale_ids), len(set(sale_ids))) == ((0, 0) if in_files else (4, 2))


def test_detail_job_writes_to_configured_store(spark, tmp_path):
    store = {
        "source": "json",
        "options": {"path": f"{tmp_path}/details", "compression": "gzip"},
    }
    data_dir = write_tables(
        tmp_path / "data", {MESSAGES: assign_offsets([message(payload("ann"))])}
    )
    details = ingest_detail_table(spark, data_dir, settings={"detail_store": store})
    assert (details.count(), len(details.columns)) == (1, 13)
    assert list(tmp_path.glob("details/*/*.json.gz"))


def test_cli_commands_run_with_only_kafka_configured(spark, connectors, run, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"work_dir": f"{tmp_path}/work", "kafka": KAFKA_EARLIEST_CONFIG})
    )
    assert "1970" not in run("dashboard", settings_path)

    run("live", settings_path, "--catch-up")
    for view_args in ([], ["--summed"]):
        output = run("dashboard", settings_path, *view_args).replace(" ", "")
        assert "|1970|2|" in output and "|IE|2|" in output

    options = read_recorded_calls(tmp_path)[0]["options"]
    assert (
        0
        < int(options["maxrecordsperpartition"])
        < int(options["maxoffsetspertrigger"])
    )


def test_jobs_run_on_data_captured_and_exported_from_live_deployment(
    spark, connectors, run, tmp_path
):
    settings_path = tmp_path / "settings.json"
    data_dir = f"{tmp_path}/data"
    settings_path.write_text(
        json.dumps({"work_dir": f"{tmp_path}/work", "kafka": KAFKA_EARLIEST_CONFIG})
    )
    run("live", settings_path, "--catch-up")
    run("capture", settings_path, "--data", data_dir, "--catch-up")
    run("export", settings_path, "--data", data_dir)
    Path(data_dir, "tran_messages.parquet/part-uncommitted.parquet").write_bytes(
        b"PAR1"
    )

    jobs = get_all_jobs()
    assert jobs["stream_country_count"](spark, data_dir).collect() == [("IE", 2)]
    assert jobs["dashboard_year_series"](spark, data_dir).collect() == [(1970, 2)]
    assert jobs["run_downtime_report"](spark, data_dir).first().country_updates == 1
    assert (
        jobs["read_raw_archive"](spark, data_dir).select("line_id").distinct().count()
        == 2
    )
    assert jobs["reconcile_archive_with_detail"](spark, data_dir).collect() == []
    assert jobs["dedupe_detail_retries"](spark, data_dir).first().written_at is not None

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("export", settings_path, "--data", data_dir)


def test_captured_topic_is_written_to_configured_stores(
    spark, connectors, awkward_dir, tmp_path
):
    settings = {
        "work_dir": f"{tmp_path}/work",
        "cassandra": {"host": "rows.test", "keyspace": "shop", "table": "sales"},
        "draws": "token",
    }
    metrics = live_connector_delivery(spark, awkward_dir, settings)
    assert_matches_sql(metrics, live_connector_delivery, awkward_dir)
    assert not (tmp_path / "work/detail").exists()

    expected_df = enrich_reproducible(spark, awkward_dir).select(*RANDOMIZED_COLUMNS)
    actual_df = Deployment(spark, settings).details().select(*RANDOMIZED_COLUMNS)
    assert_same_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ({"drop_secret": True}, "drop_secret"),
        ({"draws": "dice"}, "position, token, fresh"),
        ({"cassandra": {}, "detail_store": {}}, "only one"),
        (
            {"log_store": {"source": "json", "options": {"path": "all_logs"}}},
            "logs apart",
        ),
    ],
)
def test_invalid_settings_are_rejected(spark, tmp_path, mistake, complaint):
    with pytest.raises(ValueError, match=complaint):
        Deployment(spark, {"work_dir": str(tmp_path), "kafka": KAFKA_CONFIG, **mistake})


def test_live_app_requires_kafka_config(spark, tmp_path):
    with pytest.raises(ValueError, match="kafka is required"):
        Deployment(spark, {"work_dir": str(tmp_path)}).app()


def test_credentials_are_url_encoded_and_hidden_from_repr():
    uri = mongo_uri("documents.test", "shop", user="a@b", password="made:up/1")
    assert uri == "mongodb://a%40b:made%3Aup%2F1@documents.test:27017/shop"
    assert "made" not in repr(mongo_log(uri, "shop", "counts", ["tran_year"]))
