"""Reconciliation and repair of the detail store.

A sale's randomized user id, card, product and amount can differ between the archive and the
store, and between retries of a batch. Sales are therefore matched on the nine deterministic
columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.keyed import min_row_per_key, sum_per_key
from tillstream.schemas import DETAIL_COLUMNS, RANDOMIZED_COLUMNS, DETERMINISTIC_COLUMNS
from tillstream.sources import archive


def reconcile(archived: DataFrame, details: DataFrame) -> DataFrame:
    """Return sales whose row counts differ between archive and store, with a ``finding``."""

    def add_source_counts(df: DataFrame, in_archive: int) -> DataFrame:
        counts = {
            "archive_rows": F.lit(in_archive),
            "detail_rows": F.lit(1 - in_archive),
        }
        return df.select(*DETERMINISTIC_COLUMNS).withColumns(counts)

    row_counts = sum_per_key(
        add_source_counts(archived, 1).unionByName(add_source_counts(details, 0)),
        DETERMINISTIC_COLUMNS,
    )
    finding = (
        F.when(F.col("detail_rows") == 0, "missing_in_detail")
        .when(F.col("archive_rows") == 0, "missing_in_archive")
        .otherwise("count_differs")
    )
    mismatches = row_counts.filter(F.col("archive_rows") != F.col("detail_rows"))
    return mismatches.withColumn("finding", finding)


def find_missing_sales(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Return a detail row for each distinct archive record whose sale is missing from the store.

    The archive is parsed once and no intermediate results are materialized. Both sides of the
    join come directly from a shuffle, which lets adaptive query execution split skewed keys.
    """
    digest = F.unhex(F.sha2("json_line", 256)).alias("line_digest")
    archived = (
        archive.parse_valid_records(lines, DETAIL_COLUMNS)
        .select(*DETAIL_COLUMNS, digest)
        .distinct()
    )
    # Wrapping the nine columns in a struct gives a single null-safe join key.
    join_key = F.struct(*DETERMINISTIC_COLUMNS).alias("sale")
    stored_keys = details.select(*DETERMINISTIC_COLUMNS).distinct().select(join_key)
    missing = archived.select(join_key, *RANDOMIZED_COLUMNS).join(
        stored_keys, "sale", "left_anti"
    )
    return missing.select("sale.*", *RANDOMIZED_COLUMNS).select(*DETAIL_COLUMNS)


def restore_missing_sales(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Backfill ``details`` with the rows from :func:`find_missing_sales`, flagged as ``restored``.

    Rows restored by an earlier backfill keep their flag.
    """
    was_restored = F.col("restored") if "restored" in details.columns else F.lit(False)
    existing = details.select(*DETAIL_COLUMNS, was_restored.alias("restored"))
    return existing.unionByName(
        find_missing_sales(lines, details).withColumn("restored", F.lit(True))
    )


def deduplicate_retries(details: DataFrame) -> DataFrame:
    """Keep the earliest row for each sale, with the original row count in ``copies``.

    If the email or date is null, the deterministic columns cannot reliably identify a sale, so
    only exact duplicates are treated as the same sale.
    """
    sort_columns = ["written_at", *RANDOMIZED_COLUMNS]
    is_ambiguous = F.col("email").isNull() | F.col("tran_date").isNull()
    keys = [
        *DETERMINISTIC_COLUMNS,
        F.when(is_ambiguous, F.struct(*sort_columns)).alias("_rest"),
    ]
    return min_row_per_key(details, keys, sort_columns, copies=F.count("*"))


def find_user_id_collisions(details: DataFrame) -> DataFrame:
    """Return user ids shared by multiple sales, identifying each sale by email and date."""
    sales = (
        details.dropna(subset="user_id")
        .groupBy("user_id", "email", "tran_date")
        .count()
    )
    user_id_counts = sales.groupBy("user_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("count").alias("row_count"),
        F.count_distinct("email").alias("email_count"),
    )
    return user_id_counts.filter(F.col("sale_count") > 1)
