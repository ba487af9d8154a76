"""Output sinks. A sink is a function taking a micro-batch and its id, as in ``foreachBatch``."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

Sink = Callable[[DataFrame, int], None]


class Store(Protocol):
    """Storage that supports appending micro-batches and reading them back."""

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        """Append a batch idempotently: replaying it adds no rows to :meth:`history`."""

    def history(self) -> DataFrame:
        """Return all rows, each with the ``epoch_id`` and ``written_at`` of its batch."""
