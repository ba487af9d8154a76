"""Tests that every deterministic job matches its reference SQL query."""

import inspect
from pathlib import Path

import pytest
from tests.comparing import assert_matches_sql
from tillstream.plans.catalog import get_all_jobs
from tillstream.plans.expected import has_expected_sql
from tillstream.sources import tables

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_expected_sql(job)]

STREAM_SOURCE_BY_JOB = {
    "sales_app_end_to_end": tables.MESSAGES,
    "quarantine_bad_messages": tables.MESSAGES,
    "stream_year_count": tables.MESSAGES,
    "stream_country_count": tables.MESSAGES,
    "stream_hourly_country_sales": tables.MESSAGES,
    "stream_trending_products": tables.MESSAGES,
    "stream_customer_profiles": tables.MESSAGES,
    "stream_customer_sessions": tables.MESSAGES,
    "stream_purchase_bursts": tables.MESSAGES,
    "stream_new_and_returning": tables.MESSAGES,
    "stream_match_refunds": tables.MESSAGES,
    "stream_detail_from_archive": tables.ARCHIVE_LINES,
    "stream_totals_from_archive": tables.ARCHIVE_LINES,
    "upsert_detail_by_user": tables.DETAILS,
    "upsert_current_country_counts": tables.COUNTRY_UPDATES,
}
LINEAGE_TRUNCATING_JOBS = [
    "customer_value_ranking",
    "customer_identity_groups",
    "archive_file_audit",
]
OVERWRITE_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "output_dir" in inspect.signature(JOBS[name]).parameters
    and name not in {*STREAM_SOURCE_BY_JOB, "stream_from_start_offsets"}
]


def documented_columns(job_name: str) -> list[str]:
    page = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    (row,) = (
        line for line in page.splitlines() if line.startswith(f"| `{job_name}` |")
    )
    return row.split("|")[-2].strip().split(", ")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_across_batches_and_blocks(
    spark, strained, awkward_dir, name
):
    result = JOBS[name](spark, awkward_dir)
    assert assert_matches_sql(result, JOBS[name], awkward_dir) > 0


@pytest.mark.parametrize("name", LINEAGE_TRUNCATING_JOBS)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, name
):
    result = JOBS[name](spark, awkward_dir)
    result.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    assert_matches_sql(result, JOBS[name], awkward_dir)


@pytest.mark.parametrize("name", OVERWRITE_JOBS)
def test_rerun_overwrites_output(spark, sample_dir, awkward_dir, tmp_path, name):
    job = JOBS[name]
    job(spark, sample_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)
