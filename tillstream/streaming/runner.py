"""Helpers to start, monitor and await streaming queries."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from tillstream.session import configured
from tillstream.sinks import Sink

log = logging.getLogger(__name__)

TRIGGER_SECONDS = 5

Trigger = Mapping[str, str | bool]
LIVE_TRIGGER: Trigger = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_QUERY_POLL_SECONDS = 0.5
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a writer named after its checkpoint, so Spark rejects a second active query on it."""
    writer = stream.writeStream.queryName(checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    conf: Mapping[str, str | int] | None = None,
) -> StreamingQuery:
    """Write each batch's new or updated rows to ``sink``. ``conf`` applies to this stream only."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The sink runs an
        # ordinary batch query, which needs AQE to size its tasks and handle skew.
        with configured(batch.sparkSession, {_AQE_ENABLED_KEY: aqe_enabled}):
            sink(batch, epoch_id)

    aqe_enabled = stream.sparkSession.conf.get(_AQE_ENABLED_KEY)
    with configured(stream.sparkSession, conf or {}):
        writer = create_stream_writer(stream, checkpoint, trigger).outputMode("update")
        return writer.foreachBatch(write_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_QUERY_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


class ProgressLogger(StreamingQueryListener):
    """Logs the progress of every micro-batch. Register it with ``spark.streams.addListener``."""

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started as %s", event.name, event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "stream %s batch %d: %d rows in %d ms",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            log.error("stream %s failed: %s", event.id, event.exception)
        else:
            log.info("stream %s ended", event.id)
