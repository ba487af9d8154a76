"""Skew-tolerant running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails when one group holds a large share of
the table. This module splits each group into consecutive blocks, pre-aggregates each block, and
runs the window per block, seeded with the aggregate of all earlier blocks. The block aggregates
are processed the same way, so the single task per group sees one row per 67 million positions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.dates import floor_div
from tillstream.settings import BLOCK_ROWS
from tillstream.storage import materialize

_BLOCK_LEVELS = 2


class RunningAggregate(NamedTuple):
    """A running aggregate over an ordered group. Create one with the factory functions below."""

    value: Column
    summarise: Callable[[str, str], Column]
    fold: Callable[[str], Column]
    includes_own_row: bool


def running_sum(value: Column) -> RunningAggregate:
    """Define the cumulative sum of ``value``, including the current row."""
    return RunningAggregate(
        value, lambda name, _: F.sum(name), F.sum, includes_own_row=True
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Define the maximum of ``value`` over all preceding rows; null for a group's first row."""
    return RunningAggregate(
        value, lambda name, _: F.max(name), F.max, includes_own_row=False
    )


def previous_value(value: Column) -> RunningAggregate:
    """Define a one-row lag of ``value``; null for a group's first row."""
    return RunningAggregate(value, F.max_by, F.last, includes_own_row=False)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], position: str, /, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys`` and ordered by ``position``.

    ``position`` is an integer column that is unique within a group and mostly consecutive, such
    as an offset or a batch number; :func:`with_position` creates one for any other ordering.
    ``rows`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    input_cols = {name: agg.value for name, agg in columns.items()}
    return _compute_running_values(
        rows.withColumns(input_cols), keys, position, columns, _BLOCK_LEVELS
    )


def _compute_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: dict[str, RunningAggregate],
    levels: int,
) -> DataFrame:
    """Replace each of ``columns`` with its running aggregate, nesting blocks ``levels`` deep."""
    if not levels:
        # The seed row has a null position, so it sorts before the block's data rows.
        window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(position))

        def build_window_frame(agg: RunningAggregate) -> WindowSpec:
            frame_end = 0 if agg.includes_own_row else -1
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        return rows.withColumns(
            {
                name: agg.fold(name).over(build_window_frame(agg))
                for name, agg in columns.items()
            }
        )

    block_col = f"_block{levels}"
    blocks_df = rows.withColumn(
        block_col, floor_div(F.col(position), BLOCK_ROWS.get(rows.sparkSession))
    )
    block_aggs_df = blocks_df.groupBy(*keys, block_col).agg(
        *(agg.summarise(name, position).alias(name) for name, agg in columns.items())
    )
    preceding_aggs = {
        name: agg._replace(includes_own_row=False) for name, agg in columns.items()
    }
    seeds_df = _compute_running_values(
        block_aggs_df, keys, block_col, preceding_aggs, levels - 1
    )
    combined_df = blocks_df.unionByName(seeds_df, allowMissingColumns=True)
    return (
        _compute_running_values(combined_df, [*keys, block_col], position, columns, 0)
        .dropna(subset=position)
        .drop(block_col)
    )


def with_position(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add an integer column that increases monotonically with ``order``, using a distributed sort.

    ``order`` must have no ties. The IDs have gaps between partitions, and the result is
    materialized so that all downstream readers see the same IDs.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
