"""Tests for table writer atomicity, idempotency and safe cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tillstream.operators.keyed import sum_per_key
from tillstream.schemas import DETAIL_WRITE_SCHEMA, LONG, record
from tillstream.session import configured
from tillstream.settings import REWRITE_BYTES, ROLL_UP_BATCHES
from tillstream.sinks.tables import BatchTable, MergeTable, UpsertTable, VersionedTable
from tillstream.sources.tables import DETAILS
from tillstream.storage import materialize, get_shared_dir
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, start

COUNTS_SCHEMA = record(key=LONG, count=LONG)


def counts(spark, *keys, count=1):
    return spark.createDataFrame([(key, count) for key in keys], COUNTS_SCHEMA)


def counting_table(spark, path, **options):
    return MergeTable(
        spark, str(path), COUNTS_SCHEMA, lambda df: sum_per_key(df, ["key"]), **options
    )


def list_epoch_parts(path: Path) -> list[str]:
    return sorted(part.name for part in path.glob("epochs-*"))


def test_versioned_table_can_be_replaced_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert not table.exists()
    table.replace(counts(spark, 1, 2))
    snapshot_df = table.read()

    table.replace(snapshot_df.filter("key = 2"), partition_by=["key"])

    assert table.read().collect() == [(2, 1)]
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.write(counts(spark, 1), 0)
    failing_expr = F.when(F.col("key") == 9, F.raise_error("made up")).otherwise(
        F.col("count")
    )
    with pytest.raises(PySparkException, match="made up"):
        table.write(counts(spark, *range(10)).withColumn("count", failing_expr), 1)
    assert table.read().collect() == [(1, 1)]

    table.write(counts(spark, 2), 1)
    assert sorted(table.history().drop("written_at").collect()) == [
        (1, 1, 0),
        (2, 1, 1),
    ]


@pytest.mark.parametrize(
    "open_table",
    [lambda spark, path: BatchTable(spark, str(path), COUNTS_SCHEMA), counting_table],
)
def test_batch_writes_are_idempotent(spark, tmp_path, open_table):
    assert open_table(spark, tmp_path).read().collect() == []
    for epoch_id in (0, 0, 1, 1, 0):
        open_table(spark, tmp_path).write(counts(spark, epoch_id), epoch_id)
    assert sorted(open_table(spark, tmp_path).read().collect()) == [(0, 1), (1, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_batch_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path, file_format):
    BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, file_format).write(
        counts(spark, 0, 0), 0
    )
    reopened_table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, file_format, grace_seconds=0
    )
    first_row = min(reopened_table.history().collect())
    with configured(spark, {ROLL_UP_BATCHES.key: 2}):
        for epoch_id in (1, 2, 3, 3, 4, 5, 6, 2):
            reopened_table.write(counts(spark, epoch_id, epoch_id), epoch_id)

    # Another writer created the first directory, so it is superseded but not deleted.
    epoch_dirs = sorted(part.name for part in tmp_path.glob("epoch*"))
    assert epoch_dirs == ["epoch_id=0", "epoch_id=6", "epochs-0-3", "epochs-4-5"]
    history = sorted(reopened_table.history().collect())
    assert [row[:3] for row in history] == sorted(
        [(epoch, 1, epoch) for epoch in range(7)] * 2
    )
    assert history[0] == first_row

    reopened_table.roll_up()
    assert sorted(reopened_table.history().collect()) == history
    assert len(reopened_table.read().inputFiles()) == 1


def test_table_rejects_stream_with_different_checkpoint(spark, awkward_dir, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table", DETAIL_WRITE_SCHEMA)
    details_df = DETAILS.stream(spark, awkward_dir)
    start(
        details_df, table.write, f"{tmp_path}/first", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start(
            details_df, table.write, f"{tmp_path}/second", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()


def test_upsert_keeps_row_from_latest_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.write(counts(spark, 1, None, count=9), 0)
    table.write(counts(spark, 2, None, count=3), 1)
    assert dict(table.read().collect()) == {1: 9, 2: 3, None: 3}


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = counting_table(spark, tmp_path, grace_seconds=0)
    with configured(spark, {REWRITE_BYTES.key: 0}):
        table.write(spark.range(50_000).selectExpr("id AS key", "id AS count"), 0)
        for epoch_id in range(1, 13):
            table.write(counts(spark, 7), epoch_id)

    assert (
        "epochs-0-0" in list_epoch_parts(tmp_path)
        and len(list_epoch_parts(tmp_path)) <= 5
    )
    assert table.read().count() == 50_000
    assert table.read().filter("key = 7").collect() == [(7, 19)]


def test_merge_table_deletes_only_parts_it_wrote(spark, tmp_path):
    counting_table(spark, tmp_path).write(counts(spark, 1), 0)
    reopened_table = counting_table(spark, tmp_path, grace_seconds=0)
    for epoch_id in (1, 2, 3):
        reopened_table.write(counts(spark, 1), epoch_id)

    assert list_epoch_parts(tmp_path) == ["epochs-0-0", "epochs-0-3"]
    assert reopened_table.read().collect() == [(1, 4)]


def test_merge_table_snapshot_stays_readable_after_later_writes(spark, tmp_path):
    table = counting_table(spark, tmp_path)
    table.write(counts(spark, 1), 0)
    snapshot_df = table.read()
    table.write(counts(spark, 1), 1)
    assert snapshot_df.collect() == [(1, 1)]


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(get_shared_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - paths_before and df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///work"
