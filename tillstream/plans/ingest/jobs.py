"""Jobs that decode, store, validate and track the topic's messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.draws import TokenSampler
from tillstream.operators.enrich import enrich_sales
from tillstream.operators.messages import SALE_ID_COLUMNS, decode, sales
from tillstream.schemas import DETAIL_COLUMNS, ENVELOPE_SCHEMA
from tillstream.sinks.tables import BatchTable, VersionedTable
from tillstream.sources.archive import read_archive
from tillstream.sources.replay import pin_start_offsets, skip_backlog
from tillstream.sources.tables import MESSAGES
from tillstream.storage import new_run_dir
from tillstream.streaming import ingest
from tillstream.streaming.live import Settings, detail_store
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger

DEFAULT_START = datetime(2026, 3, 9, tzinfo=UTC)


def decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all messages, including malformed ones, to a typed table with the full nested payload.

    Downstream jobs can then read columns instead of reparsing JSON. The schemas before and after
    decoding are written to ``_schemas.txt`` inside the table. Returns one row per message with its
    message-level fields and usernames.
    """
    messages = MESSAGES.read(spark, data_dir)
    decoded = decode(messages).drop("msg_value")
    table = VersionedTable(
        spark, f"{output_dir or new_run_dir(spark)}/decoded", decoded.schema
    )
    table.replace(decoded)
    table.add_note(
        "schemas",
        f"Envelope\n{messages.schema.treeString()}\nDecoded\n{decoded.schema.treeString()}",
    )
    return table.read().select(
        "msg_partition",
        "msg_offset",
        F.col("payload").isNotNull().alias("readable"),
        F.col("payload.results.user.username").alias("usernames"),
        "payload.nationality",
        "payload.seed",
        "payload.version",
        "payload.tran_detail.*",
    )


def flatten_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten messages to one row per sale, with its position in the topic and its 29 raw fields.

    No sampling or cleaning is applied, so use this to trace a value back to its source message.
    """
    return sales(MESSAGES.read(spark, data_dir)).drop("msg_timestamp")


def enrich_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales deterministically from the producer's token, so replays and resends match.

    Any other system can compute the same user id, product, card and amount from the message alone.
    Returns these four columns for every sale, with its date and year.
    """
    derived_columns = [
        "user_id",
        "product_id",
        "tran_card_type",
        "tran_amount",
        "tran_date",
        "tran_year",
    ]
    return enrich_sales(
        MESSAGES.read(spark, data_dir),
        [*SALE_ID_COLUMNS, *derived_columns],
        TokenSampler(),
    )


def ingest_raw_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream every enriched sale into the JSON archive, and return the archive.

    The archive is the source of truth from which the other stores can be rebuilt. It holds all 30
    fields, including passwords. Each sale is written exactly once, even across restarts.
    """
    run_dir = output_dir or new_run_dir(spark)
    messages = MESSAGES.stream(spark, data_dir)
    archive_path = f"{run_dir}/archive"
    ingest.start_archive(
        messages, archive_path, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return read_archive(spark, archive_path)


def ingest_detail_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    settings: Settings | None = None,
) -> DataFrame:
    """Stream every enriched sale into the 13-column detail table, and return the table.

    Loads the reporting table directly from the topic, for deployments without an archive. Writes
    are idempotent, so a batch replayed after a crash adds no rows. ``settings`` can specify the
    store, in the same format as deployment settings.
    """
    run_dir = output_dir or new_run_dir(spark)
    store = detail_store(spark, settings or {}, run_dir)
    enriched = enrich_sales(MESSAGES.stream(spark, data_dir), DETAIL_COLUMNS)
    ingest.start_detail(
        enriched, store.write, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return store.history().select(*DETAIL_COLUMNS)


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Split the stream into valid and quarantined messages, and return the rejection reasons.

    The other streams silently skip invalid messages. This job stores each one with its raw bytes
    and first validation error, so the producer can be notified and the message replayed.
    """
    run_dir = output_dir or new_run_dir(spark)
    accepted = BatchTable(spark, f"{run_dir}/accepted", ENVELOPE_SCHEMA)
    rejected = BatchTable(spark, f"{run_dir}/quarantine", ingest.QUARANTINE_SCHEMA)
    messages = MESSAGES.stream(spark, data_dir)
    ingest.start_quarantine(
        messages, accepted.write, rejected.write, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return rejected.read().select(
        "msg_partition", "msg_offset", "reason", "payload_bytes"
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Deduplicate messages by payload, with no lateness limit, and return the retained messages.

    Tills resend when they miss an acknowledgement, and every other job double-counts those sales.
    Only byte-identical payloads are duplicates. Messages without a sale are dropped.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = BatchTable(
        spark, f"{run_dir}/first_copies", ingest.DEDUPLICATED_MESSAGE_SCHEMA
    )
    messages = MESSAGES.stream(spark, data_dir)
    ingest.start_deduplication(
        messages, table.write, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read().select(
        "payload_sha256", "sale_count", "msg_partition", "msg_offset"
    )


def stream_from_start_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    start: datetime = DEFAULT_START,
) -> DataFrame:
    """Consume the topic from ``start``, skipping the backlog, and count the consumed messages.

    Each partition begins at its first offset sent at or after ``start``. The first run persists
    these offsets, so a restart cannot skip messages. Returns one row per consumed partition.
    """
    run_dir = output_dir or new_run_dir(spark)
    offsets = pin_start_offsets(
        MESSAGES.read(spark, data_dir), start, f"{run_dir}/start_offsets"
    )
    messages = skip_backlog(MESSAGES.stream(spark, data_dir), offsets)
    table = ingest.consumption_table(spark, f"{run_dir}/consumed")
    ingest.start_consumption_count(
        messages, table, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Log the offsets, message count and bytes consumed per batch and partition.

    The log can be reconciled with broker metrics. Returns the totals per partition.
    """
    run_dir = output_dir or new_run_dir(spark)
    log = BatchTable(spark, f"{run_dir}/progress", ingest.PROGRESS_SCHEMA)
    messages = MESSAGES.stream(spark, data_dir)
    ingest.start_progress_log(
        messages, log.write, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return ingest.summarize_progress(log.read())
