"""Ingestion streams that write to the stores, the quarantine and the progress log."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.draws import DEFAULT_SAMPLER, Sampler
from tillstream.operators.enrich import enrich_sales
from tillstream.operators.keyed import max_row_per_key
from tillstream.operators.messages import (
    decode,
    payload_bytes,
    payload_digest,
    count_payload_sales,
    with_rejection_reason,
)
from tillstream.schemas import (
    DETAIL_COLUMNS,
    DETAIL_WRITE_SCHEMA,
    ENVELOPE_SCHEMA,
    LONG,
    RAW_SCHEMA,
    SCRUBBED_COLUMNS,
    STRING,
    record,
)
from tillstream.sinks import Sink
from tillstream.sinks.routing import fan_out, with_transform
from tillstream.sinks.tables import MergeTable
from tillstream.sources.archive import with_field_names
from tillstream.streaming.runner import (
    LIVE_TRIGGER,
    Trigger,
    start,
    create_stream_writer,
)
from tillstream.streaming.state import start_keyed_stream

QUARANTINE_SCHEMA = record(*ENVELOPE_SCHEMA, reason=STRING, payload_bytes=LONG)
DEDUPLICATED_MESSAGE_SCHEMA = record(
    *ENVELOPE_SCHEMA, payload_sha256=STRING, sale_count=LONG
)
PROGRESS_SCHEMA = record(
    msg_partition=LONG,
    first_offset=LONG,
    last_offset=LONG,
    message_count=LONG,
    payload_bytes=LONG,
)
_CONSUMPTION_SCHEMA = record(
    msg_partition=LONG, start_offset=LONG, message_count=LONG, sale_count=LONG
)


def start_archive(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    sampler: Sampler = DEFAULT_SAMPLER,
    drop_secrets: bool = False,
) -> StreamingQuery:
    """Append every enriched sale to a directory of JSON Lines files, exactly once.

    Passwords, salts and their hashes are archived in plaintext unless ``drop_secrets`` is set.
    """
    sales = enrich_sales(
        messages, SCRUBBED_COLUMNS if drop_secrets else RAW_SCHEMA.names, sampler
    )
    writer = create_stream_writer(with_field_names(sales), checkpoint, trigger).format(
        "json"
    )
    return writer.option("ignoreNullFields", True).start(path)


def start_detail(
    sales: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Write the 13 detail columns of enriched ``sales``, read from the topic or the archive."""
    return start(sales.select(*DETAIL_COLUMNS), sink, checkpoint, trigger)


def keyed_detail_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a detail store that keeps the most recently written row, in full, per user id."""
    return MergeTable(
        spark,
        path,
        DETAIL_WRITE_SCHEMA,
        lambda df: max_row_per_key(df, ["user_id"], ["written_at"]),
    )


def start_keyed_detail(
    details: DataFrame,
    sink: Sink,
    rejected_sink: Sink,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Write details to a store keyed by user id, routing null or empty ids to ``rejected_sink``."""

    def route_batch(batch: DataFrame, epoch_id: int) -> None:
        sink(batch.filter(F.col("user_id") != ""), epoch_id)
        rejected_sink(
            batch.filter(F.col("user_id").isNull() | (F.col("user_id") == "")), epoch_id
        )

    return start(details, route_batch, checkpoint, trigger)


def start_quarantine(
    messages: DataFrame,
    accepted_sink: Sink,
    rejected_sink: Sink,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Forward valid messages unchanged and quarantine invalid ones.

    Invalid messages go to ``rejected_sink`` with the columns of :data:`QUARANTINE_SCHEMA`.
    """

    def filter_valid(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("reason").isNull()).drop("reason")

    def filter_invalid(batch: DataFrame) -> DataFrame:
        return batch.dropna(subset="reason").withColumn(
            "payload_bytes", payload_bytes()
        )

    sink = fan_out(
        with_transform(filter_valid, accepted_sink),
        with_transform(filter_invalid, rejected_sink),
    )
    return start(with_rejection_reason(messages), sink, checkpoint, trigger)


def deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Add each payload's ``digest`` and drop duplicates within each Arrow batch.

    Streaming deduplication shuffles all duplicates of a payload to one task. This step prevents a
    producer stuck in a retry loop from overloading that task. Only the digests leave the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(digests: pa.Array) -> pa.Array:
        return pc.equal(
            pc.index_in(digests, digests), pa.array(range(len(digests)), pa.int32())
        )

    # Using explode stops the optimizer from duplicating the hash expression in the filter.
    hashed = messages.withColumn("digest", F.explode(F.array(payload_digest())))
    return hashed.filter(is_first_occurrence.asNondeterministic()("digest"))


def start_deduplication(
    messages: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Deduplicate messages by payload and write those that contain at least one sale.

    Output rows have the columns of :data:`DEDUPLICATED_MESSAGE_SCHEMA`.
    """
    deduplicated = deduplicate_within_arrow_batches(messages).dropDuplicates(["digest"])
    with_counts = decode(deduplicated, []).select(
        *messages.columns,
        F.lower(F.hex("digest")).alias("payload_sha256"),
        count_payload_sales().alias("sale_count"),
    )
    return start_keyed_stream(
        with_counts.filter(F.col("sale_count") > 0), sink, checkpoint, trigger
    )


def start_progress_log(
    messages: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Write one :data:`PROGRESS_SCHEMA` row for each partition that a batch consumed from."""

    def compute_progress(batch: DataFrame) -> DataFrame:
        return batch.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
        )

    message_sizes = messages.select(
        "msg_partition", "msg_offset", payload_bytes().alias("bytes")
    )
    return start(
        message_sizes, with_transform(compute_progress, sink), checkpoint, trigger
    )


def summarize_progress(progress_log: DataFrame) -> DataFrame:
    """Aggregate the progress log across all batches, per partition."""
    return progress_log.groupBy("msg_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("message_count").alias("message_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count("*").alias("batch_count"),
    )


def consumption_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table of each partition's start offset and cumulative message and sale counts."""
    agg_exprs = (
        F.min("start_offset").alias("start_offset"),
        F.sum("message_count").alias("message_count"),
        F.sum("sale_count").alias("sale_count"),
    )
    return MergeTable(
        spark,
        path,
        _CONSUMPTION_SCHEMA,
        lambda df: df.groupBy("msg_partition").agg(*agg_exprs),
    )


def start_consumption_count(
    messages: DataFrame,
    table: MergeTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a :func:`consumption_table` from ``messages`` with a ``start_offset`` column."""
    counts = {
        "message_count": F.lit(1).cast("long"),
        "sale_count": count_payload_sales(),
    }
    consumed = (
        decode(messages, []).withColumns(counts).select(*_CONSUMPTION_SCHEMA.names)
    )
    return start(consumed, table.write, checkpoint, trigger)
