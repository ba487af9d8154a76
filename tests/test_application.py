"""End-to-end application tests. All hosts, users and passwords are synthetic test data."""

import json
import logging
from dataclasses import replace

import pytest
from pyspark.errors import IllegalArgumentException, StreamingQueryException

from tests.building import (
    append_parquet_file,
    remove_last_commit,
    message,
    assign_offsets,
    payload,
    topic,
    write_tables,
)
from tests.comparing import assert_same_rows, wait_until, collect_rows
from tillstream.functions.draws import RandomSampler
from tillstream.operators.enrich import with_year
from tillstream.operators.totals import ALL_TOTALS, COUNTRY_COUNT, YEAR_COUNT
from tillstream.schemas import DETAIL_COLUMNS
from tillstream.sources.replay import ChunkedReplay
from tillstream.sources.tables import MESSAGES
from tillstream.streaming.app import FileStores
from tillstream.streaming.recovery import (
    run_recovery_drill,
    crash_before_commit,
    sales_by_country,
)
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    ProgressLogger,
)


def send(data_dir, first_offset: int, *users) -> None:
    append_parquet_file(
        data_dir,
        MESSAGES,
        assign_offsets([message(payload(user)) for user in users], first_offset),
    )


@pytest.fixture
def inbox(tmp_path):
    return write_tables(
        tmp_path / "inbox", {MESSAGES: assign_offsets([message(payload("ann"))])}
    )


@pytest.fixture
def stores(spark, tmp_path):
    return FileStores(spark, f"{tmp_path}/out", totals=(COUNTRY_COUNT,))


def test_random_values_are_consistent_across_sinks_after_crash(
    spark, awkward_dir, tmp_path
):
    stores = FileStores(spark, str(tmp_path))
    app = replace(
        stores.app(MESSAGES.stream(spark, awkward_dir)), draws=RandomSampler()
    )
    app.run(AVAILABLE_NOW_TRIGGER)
    remove_last_commit(tmp_path)
    app.run(AVAILABLE_NOW_TRIGGER)

    assert_same_rows(
        stores.detail.read(), collect_rows(stores.archive().select(*DETAIL_COLUMNS))
    )
    for total in ALL_TOTALS:
        expected_df = (
            with_year(stores.archive()).groupBy(*total.keys).agg(total.figure())
        )
        assert_same_rows(stores.logs[total].current(), collect_rows(expected_df))


@pytest.mark.parametrize("drop_secrets", [False, True])
def test_archive_is_json_lines_without_null_fields(
    spark, tmp_path, stores, drop_secrets
):
    body = {"results": [{"user": {"PPS": "P1", "salt": "made-up", "dob": None}}, None]}
    inbox = write_tables(
        tmp_path / "inbox", {MESSAGES: assign_offsets([message(body)])}
    )
    replace(stores.app(MESSAGES.stream(spark, inbox)), drop_secrets=drop_secrets).run(
        AVAILABLE_NOW_TRIGGER
    )

    text = "".join(
        file.read_text() for file in (tmp_path / "out/archive").glob("*.json")
    )
    secrets = {} if drop_secrets else {"salt": "made-up"}
    assert list(map(json.loads, text.splitlines())) == [{"PPS": "P1", **secrets}, {}]


def test_restart_reprocesses_only_the_uncommitted_batch(spark, inbox, stores, tmp_path):
    written_batches = []

    def spy_write(batch_df, epoch_id):
        written_batches.append((epoch_id, batch_df.count()))
        stores.detail.write(batch_df, epoch_id)

    app = replace(stores.app(MESSAGES.stream(spark, inbox)), detail=spy_write)
    app.run(AVAILABLE_NOW_TRIGGER)
    send(inbox, 10, "bo", "cy")
    crash_before_commit(app)
    assert sales_by_country(stores).collect() == [("IE", 3, 3, 3)]
    for stream in ("detail", "totals"):
        assert not (tmp_path / f"out/checkpoints/{stream}/commits/1").exists()

    send(inbox, 20, "di", "ed", "fay")
    for _ in range(2):
        app.run(AVAILABLE_NOW_TRIGGER)
        assert sales_by_country(stores).collect() == [("IE", 6, 6, 6)]
    assert written_batches == [(0, 1), (1, 2), (1, 2), (2, 3)]


def test_live_run_consumes_new_messages_and_logs_progress(spark, inbox, stores, caplog):
    caplog.set_level(logging.INFO, "tillstream")
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    app = stores.app(MESSAGES.stream(spark, inbox))
    queries = app.start(LIVE_TRIGGER)
    try:
        with pytest.raises(IllegalArgumentException, match="already active"):
            app.start(LIVE_TRIGGER)
        wait_until(lambda: "archive batch 0: 1 rows" in caplog.text)
        send(inbox, 10, "bo", "cy")
        wait_until(lambda: sales_by_country(stores).collect() == [("IE", 3, 3, 3)])
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
        spark.streams.removeListener(listener)


def test_one_failing_stream_stops_the_others(spark, inbox, stores):
    def fail_write(batch_df, epoch_id):
        raise ConnectionError("store is down")

    app = replace(stores.app(MESSAGES.stream(spark, inbox)), detail=fail_write)
    with pytest.raises(StreamingQueryException, match="store is down"):
        app.run({"processingTime": "100 milliseconds"})
    assert spark.streams.active == []


def test_crash_injection_propagates_real_failures(spark, inbox, stores):
    def fail_write(batch_df, epoch_id):
        raise ConnectionError("store is down")

    with pytest.raises(StreamingQueryException, match="store is down"):
        crash_before_commit(
            replace(stores.app(MESSAGES.stream(spark, inbox)), detail=fail_write)
        )


@pytest.mark.parametrize(
    ("offsets", "batches"),
    [
        ([1, 2, 3, 4, 1000, 1001], [(0, 4), (0, 4), (1, 2)]),
        ([1, 2, 3], [(0, 1), (1, 1), (1, 1), (2, 1)]),
    ],
)
def test_recovery_drill_always_reprocesses_a_batch(
    spark, stores, tmp_path, monkeypatch, offsets, batches
):
    written_batches = []
    original_write = stores.detail.write

    def spy_write(batch_df, epoch_id):
        written_batches.append((epoch_id, batch_df.count()))
        original_write(batch_df, epoch_id)

    monkeypatch.setattr(stores.detail, "write", spy_write)
    messages_df = topic(
        spark, *(message(payload("ann"), offset=offset) for offset in offsets)
    )
    run_recovery_drill(messages_df, stores, f"{tmp_path}/replay")
    assert written_batches == batches
    assert sales_by_country(stores).collect() == [("IE", *[len(offsets)] * 3)]


def test_crash_injection_raises_if_never_triggered(spark, inbox, stores):
    app = stores.app(MESSAGES.stream(spark, inbox))
    app.run(AVAILABLE_NOW_TRIGGER)
    with pytest.raises(RuntimeError, match="proves nothing"):
        crash_before_commit(app)


def test_dashboard_input_file_count_does_not_grow_with_batches(spark, tmp_path):
    stores = FileStores(spark, str(tmp_path), (YEAR_COUNT, COUNTRY_COUNT))
    file_counts = []
    for epoch_id in range(8):
        batch_df = spark.createDataFrame([(2024, epoch_id)], YEAR_COUNT.schema)
        stores.logs[YEAR_COUNT].write(batch_df, epoch_id)
        file_counts.append(len(stores.dashboard().year_series.inputFiles()))
    assert file_counts[-1] == file_counts[1]
    assert stores.dashboard().year_series.collect() == [(2024, 7)]


def test_run_leaves_session_config_unchanged(spark, inbox, stores):
    original_conf = spark.conf.getAll
    stores.app(MESSAGES.stream(spark, inbox)).run(AVAILABLE_NOW_TRIGGER)
    assert spark.conf.getAll == original_conf


def test_chunked_replay_delivers_all_messages_in_offset_order(
    spark, awkward_dir, tmp_path
):
    messages_df = MESSAGES.read(spark, awkward_dir)
    replay = ChunkedReplay(messages_df, str(tmp_path), count=3)
    for _ in range(3):
        replay.deliver_next()

    delivered_df = spark.read.parquet(f"{tmp_path}/arrived")
    assert_same_rows(delivered_df.drop("instalment"), collect_rows(messages_df))
    partition_df = delivered_df.filter("msg_partition = 0").sort("msg_offset")
    chunk_ids = [row.instalment for row in partition_df.collect()]
    assert chunk_ids == sorted(chunk_ids) and set(chunk_ids) == {1, 2, 3}
