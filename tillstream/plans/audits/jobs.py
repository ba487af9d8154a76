"""Jobs that audit a captured topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import audits, misfits
from tillstream.sources.tables import MESSAGES
from tillstream.streaming.runner import TRIGGER_SECONDS


def field_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and silently discarded values of typed fields per producer version.

    Identifies which release of the till software sends a field with the wrong type. Returns a row
    per version and field, in which each sale is counted once.
    """
    return misfits.summarize_field_quality(MESSAGES.read(spark, data_dir))


def recover_discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover postal codes, dates, card types and amounts that were sent with the wrong type.

    These values decode to null, which excludes their sales from the totals. Returns a row for each
    sale with at least one recovered value.
    """
    return misfits.recover_mistyped_sales(MESSAGES.read(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names that occur in payloads but not in the declared schema.

    Decoding silently drops these fields, so this report is needed to detect producer schema drift.
    Returns a row per payload location and field name, with when it was first and last seen.
    """
    return audits.find_unknown_fields(MESSAGES.read(spark, data_dir))


def daily_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drop-off at each stage from raw messages to dashboard metrics.

    Explains why the dashboard shows fewer sales than the tills sent: malformed payloads,
    messages without a sale, and sales missing a date, amount or country.
    """
    return audits.daily_funnel(MESSAGES.read(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition.

    A gap may indicate messages lost during capture. The message timestamps on either side give the
    time range to request from the broker.
    """
    return audits.find_offset_gaps(MESSAGES.read(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages more than one trigger interval behind their partition's max timestamp so far.

    Use their ``late_seconds`` to choose a ``max_delay`` for a windowed stream.
    """
    return audits.find_late_messages(MESSAGES.read(spark, data_dir), TRIGGER_SECONDS)


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load and top sender to identify hot partitions.

    A single hot key, such as a shared guest account, can heavily skew load toward one broker.
    """
    return audits.summarize_partition_load(MESSAGES.read(spark, data_dir))
