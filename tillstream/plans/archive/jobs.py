"""Jobs that process the raw archive. A valid record is a line with one complete JSON object."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.archive import (
    compact_by_year,
    summarize_files,
    summarize_years,
    scrub_secrets,
)
from tillstream.operators.enrich import with_year
from tillstream.operators.totals import (
    ALL_TOTALS,
    YEAR_COUNTRY_TOTAL,
    compute_totals,
    combine_totals,
)
from tillstream.schemas import DETAIL_SCHEMA, DETAIL_COLUMNS, RAW_SCHEMA
from tillstream.sinks.tables import BatchTable, UpsertTable, replace_table
from tillstream.sources.archive import parse_valid_records, unreadable_lines
from tillstream.sources.tables import ARCHIVE_LINES
from tillstream.storage import materialize, new_run_dir
from tillstream.streaming.ingest import start_detail
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from tillstream.streaming.totals import start_totals

log = logging.getLogger(__name__)

_TOTALS_INPUT_COLUMNS = ("tran_date", "nationality", "tran_card_type", "tran_amount")


def read_raw_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archive's records into 30 typed columns, regardless of which fields are present.

    Truncated or otherwise malformed lines are quarantined in the ``skipped_lines`` table, with
    their source file, for investigation.
    """
    lines_df = ARCHIVE_LINES.read(spark, data_dir)
    replace_table(
        unreadable_lines(lines_df), f"{output_dir or new_run_dir(spark)}/skipped_lines"
    )
    return parse_valid_records(lines_df).select("line_id", *RAW_SCHEMA.names)


def scrub_archive_secrets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the archive without passwords, salts and password hashes, and return it.

    The copy still contains PII (names, addresses and contact data). Malformed lines may contain
    secrets, so they are counted but not copied. The owner is responsible for deleting the original.
    """
    path = f"{output_dir or new_run_dir(spark)}/scrubbed_archive"
    scrub_result = scrub_secrets(ARCHIVE_LINES.read(spark, data_dir), path)
    if scrub_result.skipped_lines:
        log.warning(
            "%d unreadable lines were left out of %s", scrub_result.skipped_lines, path
        )
    return scrub_result.sales


def compact_archive_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the archive into Parquet by year, and return a summary per year.

    Streaming produces many small JSON files, which are slow to list and parse. The compacted
    table lets queries read only the years and columns they need.
    """
    run_dir = output_dir or new_run_dir(spark)
    lines_df = ARCHIVE_LINES.read(spark, data_dir)
    replace_table(unreadable_lines(lines_df), f"{run_dir}/skipped_lines")
    return summarize_years(compact_by_year(lines_df, f"{run_dir}/compacted_archive"))


def backfill_aggregates_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all five totals tables in one pass over the archive.

    Use this to recover from lost streaming state or to validate the streaming results.
    Returns the five tables as one report, with a row per grouping set and key.
    """
    run_dir = output_dir or new_run_dir(spark)
    sales_df = with_year(
        parse_valid_records(ARCHIVE_LINES.read(spark, data_dir), _TOTALS_INPUT_COLUMNS)
    )
    combined_df = materialize(compute_totals(sales_df, ALL_TOTALS))
    return combine_totals(
        {
            total: replace_table(total.pick(combined_df), f"{run_dir}/{total.name}")
            for total in ALL_TOTALS
        }
    )


def stream_detail_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the archive into the detail table so that both hold the same sampled values.

    Values are not resampled, and malformed lines are skipped. Returns the detail table.
    """
    run_dir = output_dir or new_run_dir(spark)
    table = BatchTable(spark, f"{run_dir}/detail", DETAIL_SCHEMA)
    sales_df = parse_valid_records(
        ARCHIVE_LINES.stream(spark, data_dir), DETAIL_COLUMNS
    )
    start_detail(
        sales_df, table.write, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def stream_totals_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Stream the archive and upsert total sales per year and country.

    The totals sum the archived amounts, so they reconcile with the archive to the cent. Sales
    without a valid date are grouped under a null year.
    """
    run_dir = output_dir or new_run_dir(spark)
    total = YEAR_COUNTRY_TOTAL
    table = UpsertTable(spark, f"{run_dir}/{total.name}", total.schema, total.keys)
    sales_df = with_year(
        parse_valid_records(
            ARCHIVE_LINES.stream(spark, data_dir), _TOTALS_INPUT_COLUMNS
        )
    )
    start_totals(
        sales_df, {total: table.write}, f"{run_dir}/checkpoint", trigger
    ).awaitTermination()
    return table.read()


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines per archive file and detect duplicate files.

    A file copied under another name has its sales double-counted in every backfill. Returns a row
    per file; ``copy_of`` is null unless the file is a duplicate.
    """
    return summarize_files(ARCHIVE_LINES.read(spark, data_dir))
