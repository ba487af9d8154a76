"""Run NumPy transformations over Arrow batches with a bounded amount of text in memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.arrays import lengths_to_offsets, run_offsets
from tillstream.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from a slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size unless already set.

    By default a batch of documents takes tens of megabytes, and every task holds several off-heap
    copies of it.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers to run this library, then apply ``step`` with ``mapInArrow``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(step, schema)


def map_slices(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``step`` to each slice of ``rows`` produced by :func:`slice_batches`."""
    return map_batches(
        rows, lambda batches: map(step, slice_batches(batches, slice_bytes)), schema
    )


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with at most ``slice_bytes`` of ``text`` plus one row."""
    for batch in batches:
        text_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_offsets(text_offsets // slice_bytes)):
            yield batch.slice(start, stop - start)


def map_small_groups(
    rows: DataFrame, key: str, step: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``step`` to batches of complete groups, sorted by integer ``key`` and ``doc_id``.

    Intended for millions of small groups, where the overhead of one call per group would dominate.
    The caller must bound the group size.
    """

    def process_complete_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield from step(batch.slice(0, last_group_start))
            pending = [batch.slice(last_group_start)]
        for batch in pending:
            yield from step(batch)

    sorted_df = rows.repartition(key).sortWithinPartitions(key, "doc_id")
    return map_batches(sorted_df, process_complete_groups, schema)
