"""Streams with high-cardinality state: one key per customer, sale or payload.

This state outgrows the heap, so it is stored in RocksDB, where a batch's cost scales with the keys
it accesses. That also makes the state store suitable for large lookup tables: the rows are loaded
into an aggregation once, and a batch retrieves one by sending an empty row with its key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.settings import get_keyed_state_partitions
from tillstream.sinks import Sink
from tillstream.storage import Folder
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_keyed_stream(
    stream: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Start a stream with RocksDB state that writes each batch's updated rows to ``sink``."""
    num_partitions = get_keyed_state_partitions(stream.sparkSession)
    conf = {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": num_partitions}
    return start(stream, sink, checkpoint, trigger, conf)


class InitialState:
    """The ``rows`` that seed a stream's state. ``compute`` is called only on the first start."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, compute: Callable[[], DataFrame]
    ):
        folder = Folder(spark, checkpoint)
        if not folder.holds("seeds"):
            folder.publish("seeds", compute().write.format("parquet"))
        self._path = folder.child("seeds")
        self.rows = spark.read.parquet(self._path)

    def before(self, stream: DataFrame) -> DataFrame:
        """Union the seed rows into the first batch of ``stream``. Missing columns are null."""
        seed_stream = stream.sparkSession.readStream.schema(self.rows.schema).parquet(
            self._path
        )
        return stream.unionByName(seed_stream, allowMissingColumns=True)
