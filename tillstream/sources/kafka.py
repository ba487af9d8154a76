"""Kafka source for the live sales topic. Requires ``spark-sql-kafka`` on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.settings import get_batch_bytes

_TYPICAL_MESSAGE_BYTES = 1024

# Roughly the number of messages one core can decode and archive per trigger interval.
_MESSAGES_PER_TASK = 50_000


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream ``topic`` from its latest offsets, using the same schema as a captured topic.

    High-volume partitions are split into offset ranges and read in parallel. The backlog after
    an outage is processed in batches sized to the cluster.

    ``options``, such as credentials or starting offsets, are passed through to the connector and
    override these defaults. A query with an existing checkpoint resumes from it instead.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        "maxOffsetsPerTrigger": max(
            1, get_batch_bytes(spark) // _TYPICAL_MESSAGE_BYTES
        ),
    }
    records = (
        spark.readStream.format("kafka")
        .options(**defaults)
        .options(**(options or {}))
        .load()
    )
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )
