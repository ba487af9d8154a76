"""Tests for the on-disk output and idempotency of the maintenance jobs."""

import json

from pyspark.sql import functions as F

from tests.comparing import run_query, assert_same_rows, collect_rows
from tillstream.operators import count_logs, details
from tillstream.operators.archive import scrub_secrets
from tillstream.operators.totals import ALL_TOTALS, YEAR_COUNT
from tillstream.plans.archive import jobs as archive
from tillstream.plans.dashboard.jobs import (
    dashboard_country_table,
    dashboard_year_series,
)
from tillstream.plans.ingest.jobs import decode_messages
from tillstream.schemas import PAYLOAD_SCHEMA, RAW_SCHEMA, SECRET_COLUMNS
from tillstream.sources.tables import ARCHIVE_LINES, DETAILS, YEAR_UPDATES

MALFORMED_LINES_SQL = "SELECT * FROM archive_lines ANTI JOIN records USING (line_id)"


def test_decode_messages_writes_nested_payload_and_reports_both_schemas(
    spark, awkward_dir, tmp_path
):
    decode_messages(spark, awkward_dir, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/decoded/v1").schema["payload"].dataType
        == PAYLOAD_SCHEMA
    )
    report = (tmp_path / "decoded/v1/_schemas.txt").read_text()
    assert "msg_value: binary" in report and "thumbnail: string" in report


def test_read_raw_archive_quarantines_malformed_lines(spark, awkward_dir, tmp_path):
    archive.read_raw_archive(spark, awkward_dir, str(tmp_path))
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_lines/v1")
    assert_same_rows(skipped_df, run_query(awkward_dir, MALFORMED_LINES_SQL))


def test_scrub_secrets_omits_secrets_and_counts_skipped_lines(
    spark, awkward_dir, tmp_path
):
    scrubbed = scrub_secrets(ARCHIVE_LINES.read(spark, awkward_dir), str(tmp_path))

    assert (
        scrubbed.skipped_lines == len(run_query(awkward_dir, MALFORMED_LINES_SQL)) > 0
    )
    assert (
        int((tmp_path / "v1/_skipped_lines.txt").read_text()) == scrubbed.skipped_lines
    )
    output_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    assert b"not-a-real-password" not in output_bytes
    lines = [
        line
        for file in tmp_path.rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    fields = {name for line in lines for name in json.loads(line)}
    assert "PPS" in fields and fields.isdisjoint({*SECRET_COLUMNS, "loader"})


def test_scrub_secrets_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = scrub_secrets(ARCHIVE_LINES.read(spark, awkward_dir), str(tmp_path))
    lines_df = spark.read.text(f"{tmp_path}/v1").select(
        F.get_json_object("value", "$.line_id").cast("long").alias("line_id"),
        F.col("value").alias("json_line"),
    )
    second_run = scrub_secrets(lines_df, str(tmp_path))
    assert second_run.skipped_lines == 0
    assert_same_rows(second_run.sales, collect_rows(first_run.sales))


def test_archive_compaction_partitions_by_year_and_keeps_all_fields(
    spark, awkward_dir, tmp_path
):
    num_years = archive.compact_archive_by_year(
        spark, awkward_dir, str(tmp_path)
    ).count()

    table_dir = tmp_path / "compacted_archive/v1"
    assert (
        len(list(table_dir.glob("tran_year=*")))
        == len(list(table_dir.rglob("*.parquet")))
        == num_years
    )
    distinct_sql = (
        f"SELECT DISTINCT ON (json_line) {', '.join(RAW_SCHEMA.names)} FROM records"
    )
    assert_same_rows(
        spark.read.parquet(str(table_dir)).select(*RAW_SCHEMA.names),
        run_query(awkward_dir, distinct_sql),
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_lines/v1")
    assert_same_rows(skipped_df, run_query(awkward_dir, MALFORMED_LINES_SQL))


def test_backfill_writes_one_table_per_aggregate(spark, awkward_dir, tmp_path):
    archive.backfill_aggregates_from_archive(spark, awkward_dir, str(tmp_path))
    for total in ALL_TOTALS:
        assert spark.read.parquet(f"{tmp_path}/{total.name}/v1").schema == total.schema


def test_restore_missing_sales_is_idempotent(spark, awkward_dir):
    lines_df = ARCHIVE_LINES.read(spark, awkward_dir)
    repaired_df = details.restore_missing_sales(
        lines_df, DETAILS.read(spark, awkward_dir)
    )
    assert repaired_df.filter("restored").count() > 0
    assert_same_rows(
        details.restore_missing_sales(lines_df, repaired_df), collect_rows(repaired_df)
    )


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = count_logs.compact_by_day(
        YEAR_UPDATES.read(spark, awkward_dir), YEAR_COUNT
    )
    assert_same_rows(
        count_logs.compact_by_day(compacted_df, YEAR_COUNT), collect_rows(compacted_df)
    )


def test_dashboard_views_are_sorted_for_display(spark, sample_dir):
    for view in (dashboard_year_series, dashboard_country_table):
        result_df = view(spark, sample_dir)
        assert result_df.columns == sorted(result_df.columns)
        assert result_df.collect() == sorted(result_df.collect())
