"""Jobs that maintain the count logs and reconstruct history from them."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import count_logs
from tillstream.operators.totals import COUNTRY_COUNT, YEAR_COUNT
from tillstream.sinks.tables import replace_table
from tillstream.sources.tables import (
    COUNTRY_UPDATES,
    MESSAGES,
    YEAR_UPDATES,
    read_count_logs,
)
from tillstream.storage import new_run_dir
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TRIGGER_SECONDS,
    Trigger,
    start,
)
from tillstream.streaming.totals import current_totals_table


def rebuild_count_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild both count logs from a captured topic, split into 5-second batches.

    Replaces lost or corrupted logs with one batch job instead of a stream replay. Returns a row
    per log, batch and group that had a sale in the batch.
    """
    run_dir = output_dir or new_run_dir(spark)
    logs = count_logs.rebuild_logs(MESSAGES.read(spark, data_dir), TRIGGER_SECONDS)
    written_logs = (
        replace_table(log_df, f"{run_dir}/{total.name}_log")
        for total, log_df in logs.items()
    )
    return count_logs.union_logs(*written_logs)


def upsert_current_country_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the country log and upsert the latest total for each country into a table.

    Readers can query the table instead of scanning the log. An older total never overwrites a
    newer one, even if updates arrive out of order.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = current_totals_table(
        spark, f"{run_dir}/current_country_counts", COUNTRY_COUNT
    )
    updates_df = COUNTRY_UPDATES.stream(spark, data_dir)
    start(updates_df, table.write, f"{run_dir}/checkpoint", trigger).awaitTermination()
    return table.read()


def compact_year_count_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the year log with one total per run, year and day.

    The log grows with every batch. The copy keeps its daily history and every run's final totals.
    """
    compacted_df = count_logs.compact_by_day(
        YEAR_UPDATES.read(spark, data_dir), YEAR_COUNT
    )
    return replace_table(
        compacted_df, f"{output_dir or new_run_dir(spark)}/compacted_year_log"
    )


def lifetime_counts_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each group's final totals across all runs of the streaming job.

    Without a checkpoint, counts reset to zero on every restart, so no single log entry holds the
    lifetime total. Returns a row per log and group, including the null group.
    """
    return count_logs.lifetime_counts(*read_count_logs(spark, data_dir))


def hourly_sales_from_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each country's hourly sales from the deltas between its running totals.

    Once the messages are no longer available, the log is the only record of when sales happened.
    A batch written twice is counted once, and a restart resets the baseline to zero.
    """
    return count_logs.hourly_increments(
        COUNTRY_UPDATES.read(spark, data_dir), COUNTRY_COUNT
    )


def daily_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's total at the end of every UTC day, with no gaps in the series.

    Days without updates are forward-filled because charts and day-over-day comparisons need a value
    for every day. A new run of the streaming job can lower the total.
    """
    return count_logs.daily_snapshots(
        COUNTRY_UPDATES.read(spark, data_dir), COUNTRY_COUNT
    )


def run_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the streaming job's uptime from its logs: one row per run, with the preceding gap.

    A gap is a period in which no sales were counted; a negative gap means two runs overlapped.
    ``repeated_updates`` counts the duplicate updates a run wrote on retries.
    """
    return count_logs.summarize_runs(*read_count_logs(spark, data_dir))


def stale_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List log entries that duplicate a total or were inserted after a newer one.

    These entries mislead readers that treat the last inserted total as current. Each row includes
    the total that was current when the entry was inserted.
    """
    return count_logs.find_stale_updates(*read_count_logs(spark, data_dir))
