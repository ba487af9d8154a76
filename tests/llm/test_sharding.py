from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import documents, make_edge_case_rows
from tillstream.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tillstream.session import configured


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = dict(
        records.groupBy(shard_for_key(F.col("doc_id"), [1, 0, 2, 5])).count().collect()
    )
    assert sizes == pytest.approx({0: 2500, 2: 5000, 3: 12_500}, rel=0.06)


def test_adding_a_shard_moves_only_its_share_of_records(records):
    moves = find_moved_records(records, [1] * 9, [1] * 10).collect()
    assert {move.new_shard for move in moves} == {9}
    assert len(moves) == pytest.approx(2000, rel=0.1)


def test_draining_a_shard_moves_only_its_records(records):
    moves = find_moved_records(records, [1, 3, 1], [1, 0, 1]).collect()
    assert {move.shard for move in moves} == {1}


def test_shard_assignment_is_independent_of_key_type(records):
    shard_cols = [
        shard_for_key(F.col("doc_id").cast(dtype), [1] * 7)
        for dtype in ("int", "long", "string")
    ]
    assert records.filter(F.size(F.array_distinct(F.array(shard_cols))) > 1).isEmpty()


def test_edge_case_rows_keep_columns_and_get_contiguous_slots(spark):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs, [1, 1, 1])
    assert_same_rows(sharded_df.drop("shard", "slot"), collect_rows(docs.drop("shard")))
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert assign_shards(docs.limit(0), [1]).isEmpty()


def test_slots_are_independent_of_partitioning(spark, records):
    expected = collect_rows(assign_shards(records, [1] * 5))
    with configured(spark, {"spark.sql.shuffle.partitions": 37}):
        assert_same_rows(assign_shards(records.repartition(3), [1] * 5), expected)


def test_hot_key_slots_are_assigned_across_tasks_without_python_udfs(
    records, strained, capsys
):
    sharded_df = assign_shards(
        records.withColumn("host", F.lit("hot")), [1] * 5, key="host"
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.slot for row in rows) == list(range(20_000))
    assert max(Counter(row.task for row in rows).values()) < 14_000
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_written_shards_are_in_slot_order(records, tmp_path):
    write_shards(assign_shards(records, [1, 1]), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.lit(1), weights)
