"""Tests that skew-resistant operators match their plain, single-task equivalents."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tillstream.operators.components import connected_components
from tillstream.operators.keyed import (
    max_row_per_key,
    aggregate_grouping_sets,
    min_row_per_key,
)
from tillstream.operators.lookup import LookupTable
from tillstream.operators.ordered import (
    preceding_max,
    previous_value,
    running_sum,
    with_position,
    with_running_aggregates,
)
from tillstream.session import configured
from tillstream.settings import BLOCK_ROWS
from tillstream.storage import get_shared_dir, get_size_bytes


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(spark, block_rows, keys):
    rng = random.Random(3)
    positions = [*rng.sample(range(-100, 300), 250), 2**62]
    df = spark.createDataFrame(
        [
            (rng.choice(["a", "a", "b", None]), pos, rng.choice([None, -4, 1, 9]))
            for pos in positions
        ],
        "key string, position long, value int",
    )
    value = F.col("value")
    aggregates = {
        "sum": running_sum(value),
        "max": preceding_max(value),
        "lag": previous_value(value),
    }
    with configured(spark, {BLOCK_ROWS.key: block_rows}):
        result_df = with_running_aggregates(df, keys, "position", **aggregates)

    window = Window.partitionBy(*keys).orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum(value).over(window),
        F.max(value).over(preceding_window),
        F.lag(value).over(window),
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_running_aggregates_spread_hot_key_across_partitions(spark, strained):
    df = spark.range(3000).withColumn("key", F.lit("hot"))
    numbered_df = with_running_aggregates(
        df, ["key"], "id", number=running_sum(F.lit(1))
    )
    assert largest_partition_share(numbered_df.filter("number = id + 1")) < 0.4


def test_sparse_positions_are_aggregated_before_single_partition_shuffle(spark, capsys):
    df = spark.range(5000).select((F.col("id") * 10_000).alias("position"))
    numbered_df = with_running_aggregates(
        df, [], "position", number=running_sum(F.lit(1))
    )
    assert numbered_df.filter("number = position / 10000 + 1").count() == 5000
    numbered_df.explain()
    (exchange_child,) = re.findall(r"SinglePartition.*\n(.*)", capsys.readouterr().out)
    assert "HashAggregate(keys=[_block1" in exchange_child


def test_positions_increase_in_sort_order(spark, strained):
    df = spark.range(500).withColumn("score", F.col("id") % 2)
    rows = with_position(df, [F.desc("score"), "id"], "position").collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.score, row.id))
    assert all(prev.position < curr.position for prev, curr in pairwise(sorted_rows))


@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_matches_left_join(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("strained")
    keys = [1] * 40 + [None] * 30 + [99] * 20 + list(range(10))
    df = spark.createDataFrame([(key, "same") for key in keys], "key int, note string")
    lookup_rows = [(key, str(key)) for key in [None, *range(7)]]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")

    joined_df = LookupTable(lookup_df, ["key"]).attach(df)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_shuffle_lookup_spreads_hot_key_across_partitions(spark, strained, hot_key):
    df = spark.range(0, 3000, 1, 24).selectExpr(f"if(id < 100, id, {hot_key}) AS key")
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    joined_df = LookupTable(lookup_df, ["key"]).attach(df)
    assert largest_partition_share(joined_df.filter("value <=> key")) < 0.7


def test_shuffle_lookup_does_not_materialize_input(spark, strained):
    df = spark.range(100_000).selectExpr("id AS key", "sha2(string(id), 256) AS note")
    lookup = LookupTable(
        spark.range(100).selectExpr("id AS key", "id AS value"), ["key"]
    )
    bytes_before = get_size_bytes(spark, get_shared_dir(spark))
    joined_df = lookup.attach(df)
    assert joined_df.count() == 100_000
    assert get_size_bytes(spark, get_shared_dir(spark)) - bytes_before < 10_000


def test_min_and_max_row_per_key_return_whole_rows_and_sort_nulls_first(spark):
    df = spark.createDataFrame(
        [
            ("k", 2, None, "b"),
            ("k", 2, "x", None),
            ("k", 1, "z", "z"),
            (None, None, None, "n"),
        ],
        "key string, version int, one string, other string",
    )
    assert_same_rows(
        max_row_per_key(df, ["key"], ["version"], rows=F.count("*")),
        [("k", 2, "x", None, 3), (None, None, None, "n", 1)],
    )
    assert_same_rows(
        min_row_per_key(df, ["key"], ["one"]),
        [("k", 2, None, "b"), (None, None, None, "n")],
    )


def test_grouping_sets_distinguish_null_keys_from_subtotals(spark):
    df = spark.createDataFrame([("a", None), ("a", "x")], "one string, other string")
    grouping_sets = {"both": ["one", "other"], "first": ["one"], "none": []}
    assert_same_rows(
        aggregate_grouping_sets(df, grouping_sets, "level", F.count("*")),
        [
            ("a", None, "both", 1),
            ("a", "x", "both", 1),
            ("a", None, "first", 2),
            (None, None, "none", 2),
        ],
    )


@pytest.mark.parametrize("links_per_batch", [1, 300, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, links_per_batch):
    chain = [f"chain {i}" for i in range(3000)]
    star = [f"star {i}" for i in range(500)]
    ring = list("abcd")
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        *pairwise(ring * 2),
        ("alone", "alone"),
        ("unlinked", None),
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "node string, other string")
        )

    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == [
        ring,
        sorted(chain),
        sorted(star),
    ]
    assert all(component_id in members for component_id, members in groups)


def test_connected_components_cleans_up_intermediate_tables(spark):
    def list_table_dirs() -> set[Path]:
        shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
        return {file.parent for file in shared_dir.glob("tillstream/*/*/*.parquet")}

    dirs_before = list_table_dirs()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        components_df = connected_components(
            spark.range(40).selectExpr("id AS node", "id + 1 AS other")
        )
    assert len(list_table_dirs() - dirs_before) == 1
    assert components_df.groupBy("component").count().first()["count"] == 41
