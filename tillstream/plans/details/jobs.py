"""Jobs that check, clean and repair the detail store."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import details
from tillstream.schemas import DETAIL_WRITE_SCHEMA, DETERMINISTIC_COLUMNS
from tillstream.sinks.tables import BatchTable, replace_table
from tillstream.sources.archive import parse_valid_records
from tillstream.sources.tables import ARCHIVE_LINES, DETAILS
from tillstream.storage import new_run_dir
from tillstream.streaming.ingest import keyed_detail_table, start_keyed_detail
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger


def upsert_detail_by_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert the stream of detail writes into a store keyed by user id (last write wins).

    The result matches a wide-column store with that primary key. Writes without a user id, which
    such a store would reject, are routed to the ``without_user_id`` table.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = keyed_detail_table(spark, f"{run_dir}/detail_by_user")
    rejected = BatchTable(spark, f"{run_dir}/without_user_id", DETAIL_WRITE_SCHEMA)
    start_keyed_detail(
        DETAILS.stream(spark, data_dir),
        table.write,
        rejected.write,
        f"{run_dir}/checkpoint",
        trigger,
    ).awaitTermination()
    return table.read()


def user_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user ids that were generated for more than one sale.

    A user id is a username plus a random number up to 1000, so ids collide for frequent customers.
    A store keyed by user id retains only one sale per id and loses the rest.
    """
    return details.find_user_id_collisions(DETAILS.read(spark, data_dir))


def dedupe_detail_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store without duplicates from retried writes and replayed batches.

    A replayed batch may have sampled different values, so its rows are not exact duplicates. The
    earliest row of each sale is retained, and ``copies`` holds the sale's original row count.
    """
    deduplicated = details.deduplicate_retries(DETAILS.read(spark, data_dir))
    return replace_table(
        deduplicated, f"{output_dir or new_run_dir(spark)}/cleaned_detail"
    )


def reconcile_archive_with_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the detail store and return sales whose row counts differ.

    The two were written independently, so outages and retries can make them drift apart. Sales are
    matched on the nine deterministic columns.
    """
    archived = parse_valid_records(
        ARCHIVE_LINES.read(spark, data_dir), DETERMINISTIC_COLUMNS
    )
    return details.reconcile(archived, DETAILS.read(spark, data_dir))


def repair_detail_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store with sales lost during outages backfilled from the archive.

    Existing rows are unchanged and backfilled rows are marked ``restored``. The repair is
    idempotent: running it on the result adds no rows.
    """
    repaired = details.restore_missing_sales(
        ARCHIVE_LINES.read(spark, data_dir), DETAILS.read(spark, data_dir)
    )
    return replace_table(
        repaired, f"{output_dir or new_run_dir(spark)}/repaired_detail"
    )
