"""Helpers for routing a micro-batch to multiple sinks, including the console."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame

from tillstream.session import inherit_thread_context
from tillstream.sinks import Sink
from tillstream.storage import ScratchSpace


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for the duration of the block. Lost partitions are recomputed."""
    if batch.is_cached:
        yield batch
        return
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes each batch to all ``sinks`` concurrently and fails if any fails.

    Batch latency is therefore that of the slowest sink rather than the sum of all of them.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        with cached(batch), ThreadPoolExecutor(len(sinks)) as pool:
            # Materialize the cache first so that the sinks do not each recompute the batch.
            batch.count()
            futures = [
                pool.submit(
                    inherit_thread_context(batch.sparkSession, sink), batch, epoch_id
                )
                for sink in sinks
            ]
            for future in futures:
                future.result()

    return sinks[0] if len(sinks) == 1 else write


def with_transform(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform`` to each batch before passing it to ``sink``."""
    return lambda batch, epoch_id: sink(transform(batch), epoch_id)


def with_staging(sink: Sink) -> Sink:
    """Return a sink that stages each batch in a temporary table while ``sink`` processes it.

    Use this for self-joins, where Spark would read a cached batch on only one side.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        with ScratchSpace(batch.sparkSession) as scratch:
            sink(scratch.table(batch), epoch_id)

    return write


def console(batch: DataFrame, epoch_id: int) -> None:
    """Print a full batch of aggregates, for monitoring a running stream."""
    print(f"Batch {epoch_id}")
    print_rows(batch)


def print_rows(df: DataFrame) -> None:
    """Print every row without truncation, fetching one partition at a time to the driver."""
    for row in chain([df.columns], df.toLocalIterator()):
        print(
            "|",
            " | ".join("NULL" if value is None else str(value) for value in row),
            "|",
        )
