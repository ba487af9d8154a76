"""Tests for fanning out a micro-batch to multiple sinks."""

from threading import Barrier

import pytest

from tillstream.sinks.routing import cached, console, fan_out


def test_fan_out_runs_sinks_concurrently_and_computes_batch_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    barrier, delivered = Barrier(3, timeout=60), []

    def sink(batch_df, epoch_id):
        barrier.wait()
        delivered.append((epoch_id, len(batch_df.collect())))

    df = spark.range(10, numPartitions=2).mapInArrow(count_rows, "id long")
    fan_out(sink, sink, sink)(df, 7)
    assert delivered == [(7, 10)] * 3 and rows_computed.value == 10 and not df.is_cached


def test_fan_out_raises_sink_error_after_other_sinks_finish(spark):
    delivered = []

    def failing_sink(batch_df, epoch_id):
        raise ConnectionError("store is down")

    with pytest.raises(ConnectionError):
        fan_out(failing_sink, lambda batch_df, _: delivered.append(batch_df.count()))(
            spark.range(3), 0
        )
    assert delivered == [3]


def test_sinks_inherit_local_properties(spark):
    sc, property_values = spark.sparkContext, []

    def sink(batch_df, epoch_id):
        property_values.append(sc.getLocalProperty("test.stream"))

    sc.setLocalProperty("test.stream", "sales")
    fan_out(sink, sink)(spark.range(1), 0)
    assert property_values == ["sales", "sales"]


def test_nested_cached_context_does_not_unpersist_batch(spark):
    with cached(spark.range(3)) as batch_df:
        with cached(batch_df):
            batch_df.count()
        assert batch_df.storageLevel.useMemory


def test_console_sink_prints_all_rows(spark, capsys):
    console(spark.range(10_001).selectExpr("id", "null AS total"), 3)
    title, header, *rows = capsys.readouterr().out.splitlines()
    assert (title, header) == ("Batch 3", "| id | total |")
    assert rows == [f"| {i} | NULL |" for i in range(10_001)]
