"""Raw archive maintenance: secret scrubbing, compaction and file integrity checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstream.functions.money import exact_total
from tillstream.operators.enrich import with_year
from tillstream.operators.lookup import LookupTable
from tillstream.schemas import RAW_SCHEMA, SCRUBBED_COLUMNS
from tillstream.sinks.tables import replace_table
from tillstream.sources import archive
from tillstream.storage import materialize

_HEX_DIGITS_PER_SUM = 16


class ScrubResult(NamedTuple):
    sales: DataFrame
    skipped_lines: int


def scrub_secrets(lines: DataFrame, path: str) -> ScrubResult:
    """Write the records to ``path`` as JSON lines without secrets, and read them back.

    Only the 25 allowlisted fields are copied. Unknown fields and malformed lines could also
    contain secrets, so they are dropped. Malformed lines are counted in the same pass.
    """
    observation = Observation()
    parsed = archive.parse_lines(lines, SCRUBBED_COLUMNS)
    parsed = parsed.observe(observation, F.count_if(~F.col("readable")).alias("lines"))
    table = archive.archive_copy_table(lines.sparkSession, path, SCRUBBED_COLUMNS)
    table.replace(archive.with_field_names(parsed.filter("readable")))
    table.add_note("skipped_lines", f"{observation.get['lines']}\n")
    return ScrubResult(
        archive.with_column_names(table.read()), observation.get["lines"]
    )


def compact_by_year(lines: DataFrame, path: str) -> DataFrame:
    """Write deduplicated records to a Parquet table partitioned by year, and read it back.

    Each row has the 30 raw fields plus ``copies``, the number of identical source lines.
    """
    deduplicated = lines.groupBy("json_line").agg(F.count("*").alias("copies"))
    records = with_year(archive.parse_valid_records(deduplicated)).select(
        *RAW_SCHEMA.names, "copies", "tran_year"
    )
    # Rebalancing writes a small partition as one file but splits a large one across many tasks.
    return replace_table(
        records.hint("rebalance", "tran_year"), path, partition_by=["tran_year"]
    )


def summarize_years(compacted: DataFrame) -> DataFrame:
    """Return record and duplicate counts, date range and total sales for each archive year."""
    valid_date = F.when(
        F.col("tran_year").isNotNull(), F.col("tran_date").cast("timestamp_ntz")
    )
    return compacted.groupBy("tran_year").agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("copies") - 1).alias("copies_dropped"),
        F.min(valid_date).cast("string").alias("first_date"),
        F.max(valid_date).cast("string").alias("last_date"),
        exact_total(F.col("tran_amount")).alias("total_sales"),
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Count total and malformed lines per file, naming each duplicate's original in ``copy_of``.

    Files with the same lines in any order are duplicates of the one whose name sorts first. They
    are matched on sums of per-line SHA-256 hashes, so no file has to be collected in one place.
    """
    digest = F.sha2("json_line", 256)
    digest_chunks = (
        F.conv(F.substring(digest, start, _HEX_DIGITS_PER_SUM), 16, 10).cast(
            "decimal(20,0)"
        )
        for start in (1, 1 + _HEX_DIGITS_PER_SUM)
    )
    file_stats = materialize(
        archive.parse_lines(lines, columns=())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~F.col("readable")).alias("unreadable_lines"),
            F.concat_ws(",", *map(F.sum, digest_chunks)).alias("content"),
        )
    )
    checksum_groups = file_stats.groupBy("content").agg(
        F.min("file_name").alias("original"), F.count("*").alias("files")
    )
    originals = LookupTable(checksum_groups.filter(F.col("files") > 1), ["content"])
    copy_of = F.nullif("original", "file_name").alias("copy_of")
    return originals.attach(file_stats).select(
        "file_name", "line_count", "unreadable_lines", copy_of
    )
