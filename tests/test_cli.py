"""Tests for the command-line interface."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import (
    append_parquet_file,
    timestamp_at,
    message,
    assign_offsets,
    payload,
    write_tables,
)
from tests.comparing import wait_until
from tillstream.plans.catalog import get_all_jobs
from tillstream.sources.tables import MESSAGES


def test_list_shows_every_job_with_description(run):
    descriptions = dict(
        line.split(None, 1) for line in run("list").splitlines() if line[0] == " "
    )
    assert descriptions.keys() == get_all_jobs().keys()


def test_describe_shows_only_supported_options(run):
    assert "--follow" in run("describe", "stream_year_count")
    assert "--follow" not in run("describe", "sales_cube")


def test_run_persists_checkpoint_and_result(spark, run, awkward_dir, tmp_path):
    path_args = [
        "--data",
        awkward_dir,
        "--output",
        tmp_path,
        "--result",
        tmp_path / "result",
    ]
    assert "tran_year_count" in run("run", "stream_year_count", *path_args)
    assert (tmp_path / "stream_year_count/checkpoint").is_dir()
    assert spark.read.parquet(f"{tmp_path}/result/v1").count() > 0


@pytest.mark.parametrize("job", ["no_such_job", "sales_cube"])
def test_rejects_unknown_job_or_unsupported_option(run, awkward_dir, tmp_path, job):
    with pytest.raises(SystemExit):
        run("run", job, "--data", awkward_dir, "--output", tmp_path)


def test_schemas_command_prints_schemas(run):
    output = run("schemas")
    assert "msg_value: binary" in output and "PPS: string" in output


def test_follow_requires_output_option(run, awkward_dir):
    with pytest.raises(SystemExit, match="needs --output"):
        run("run", "stream_year_count", "--data", awkward_dir, "--follow")


def test_follow_ingests_new_files_until_stopped(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {MESSAGES: assign_offsets([message(payload("ann"))])}
    )
    commits_dir = tmp_path / "stream_country_count/checkpoint/commits"
    path_args = ["--data", data_dir, "--output", tmp_path]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run, "run", "stream_country_count", *path_args, "--follow")
        try:
            wait_until((commits_dir / "0").exists)
            append_parquet_file(
                data_dir, MESSAGES, assign_offsets([message(payload("bo", "cy"))], 1)
            )
            wait_until((commits_dir / "1").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert "|IE|3|" in future.result().replace(" ", "")


def test_replay_start_time_is_parsed_as_utc(run, tmp_path):
    messages = [
        message(payload("ann"), timestamp_at(seconds)) for seconds in (-1, 0, 1)
    ]
    data_dir = write_tables(tmp_path, {MESSAGES: assign_offsets(messages)})
    output = run(
        "run", "stream_from_start_offsets", "--data", data_dir, "--start=2026-03-08T12"
    )
    assert "|0|1|2|2|" in output.replace(" ", "")
