"""Replay a captured topic from a given timestamp or in chunks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.lookup import LookupTable
from tillstream.schemas import ENVELOPE_SCHEMA, INT, LONG, record
from tillstream.sinks.tables import VersionedTable
from tillstream.sources.tables import file_stream_reader
from tillstream.storage import Folder


def pin_start_offsets(
    messages: DataFrame, start_time: datetime, path: str
) -> DataFrame:
    """Return each partition's first offset at or after ``start_time``, as of the first call.

    A partition with no such message starts after its last offset. The offsets are persisted at
    ``path`` and reused by later calls, so a restart cannot change the starting position.
    """
    table = VersionedTable(
        messages.sparkSession, path, record(msg_partition=LONG, start_offset=LONG)
    )
    if not table.exists():
        first_match = F.min(
            F.when(F.col("msg_timestamp") >= start_time, F.col("msg_offset"))
        )
        start_offset = F.coalesce(first_match, F.max("msg_offset") + 1).alias(
            "start_offset"
        )
        table.replace(messages.groupBy("msg_partition").agg(start_offset))
    return table.read()


def skip_backlog(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Add each partition's ``start_offset`` as a column and keep the messages at or after it.

    A partition created later has no backlog and is read in full. Its messages use their own
    offsets as ``start_offset``, so the minimum gives the partition's start.
    """
    joined = LookupTable(start_offsets, ["msg_partition"]).attach(messages)
    joined = joined.withColumn("start_offset", F.coalesce("start_offset", "msg_offset"))
    return joined.filter(F.col("msg_offset") >= F.col("start_offset"))


class ChunkedReplay:
    """A copy of a captured topic that is replayed in ``count`` chunks, in offset order."""

    def __init__(self, messages: DataFrame, path: str, count: int):
        self._spark = messages.sparkSession
        self._folder = Folder(self._spark, path)
        self._arrived = Folder(self._spark, self._folder.child("arrived"))
        self._waiting = iter(range(1, count + 1))

        offset_ranges = messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")
        )
        position = F.col("msg_offset") - F.col("low")
        length = F.col("high") - F.col("low") + 1
        chunk_id = F.least(
            F.width_bucket(position, F.lit(0), length, count), F.lit(count)
        )
        chunks = LookupTable(offset_ranges, ["msg_partition"]).attach(messages)
        chunks = chunks.select(*ENVELOPE_SCHEMA.names, chunk_id.alias("instalment"))
        self._folder.publish(
            "waiting", chunks.write.format("parquet").partitionBy("instalment")
        )

    def stream(self) -> DataFrame:
        """Stream the messages delivered so far and any delivered later."""
        reader = file_stream_reader(
            self._spark, record(*ENVELOPE_SCHEMA, instalment=INT)
        )
        return reader.parquet(self._arrived.path).drop("instalment")

    def waiting(self, chunk_id: int) -> DataFrame:
        """Return the messages, if any, in a pending chunk. Chunk IDs start at 1."""
        chunk_dir = f"waiting/instalment={chunk_id}"
        paths = [self._folder.child(chunk_dir)] if self._folder.holds(chunk_dir) else []
        return self._spark.read.schema(ENVELOPE_SCHEMA).parquet(*paths)

    def deliver_next(self) -> None:
        chunk_dir = f"instalment={next(self._waiting)}"
        if self._folder.holds(f"waiting/{chunk_dir}"):
            self._folder.rename(f"waiting/{chunk_dir}", f"arrived/{chunk_dir}")
