"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tillstream.operators.details import find_missing_sales
from tillstream.operators.enrich import enrich_sales
from tillstream.operators.messages import account_sales
from tillstream.operators.totals import ALL_TOTALS, get_required_columns, compute_totals
from tillstream.plans.catalog import get_all_jobs
from tillstream.session import configured
from tillstream.sources.archive import parse_valid_records
from tillstream.sources.tables import MESSAGES
from tillstream.streaming.ingest import deduplicate_within_arrow_batches


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_payload_is_parsed_once_with_pruned_schema(spark, sample_dir, plan_of):
    plan = plan_of(
        account_sales(MESSAGES.read(spark, sample_dir), ["zip"]).filter("zip > 0")
    )
    assert plan.count("from_json") == 1
    assert "zip" in plan and "password" not in plan and "city" not in plan


def test_all_totals_use_one_shuffle_and_no_python_udfs(spark, awkward_dir, plan_of):
    sales = enrich_sales(
        MESSAGES.read(spark, awkward_dir), get_required_columns(ALL_TOTALS)
    )
    plan = plan_of(compute_totals(sales, ALL_TOTALS))
    assert steps(plan, "Exchange") == 1
    assert "partial_count" in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("offset_gap_audit", "msg_value"),
        ("late_message_audit", "msg_value"),
        ("daily_ingest_funnel", "msg_key"),
        ("sales_cube", "email"),
        ("user_id_collisions", "city"),
        ("reconcile_archive_with_detail", "product_id"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, job, unread):
    schemas = re.findall(
        "ReadSchema: .*", plan_of(get_all_jobs()[job](spark, sample_dir))
    )
    assert schemas and not any(unread in schema for schema in schemas)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    jobs = get_all_jobs()
    ranking_plan = plan_of(jobs["top_products_by_country"](spark, sample_dir))
    assert steps(ranking_plan, "WindowGroupLimit") == 2
    assert (
        steps(plan_of(jobs["dashboard_year_series"](spark, sample_dir)), "Exchange")
        == 0
    )


def test_table_read_does_not_shuffle(spark, large_sample_dir, plan_of):
    assert steps(plan_of(MESSAGES.read(spark, large_sample_dir)), "Exchange") == 0


def test_arrow_batch_deduplication_uses_only_payload_digests(spark, plan_of):
    payload = F.when(F.col("id") > 0, F.col("id") % 3).cast("string").cast("binary")
    deduplicated_df = deduplicate_within_arrow_batches(
        spark.range(5000, numPartitions=1).withColumn("msg_value", payload)
    )
    assert [row.id for row in deduplicated_df.collect()] == [0, 1, 2, 3]
    plan = plan_of(deduplicated_df)
    assert plan.count("sha2") == 1 and re.search(r"comes_first\(digest#\d+\)", plan)
    assert steps(plan, "MapInArrow") == steps(plan, "Exchange") == 0


def test_find_missing_sales_uses_skew_join_without_materializing(spark, plan_of):
    first_name = F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias(
        "first_name"
    )
    record = F.to_json(
        F.struct(first_name, F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    )
    lines = spark.range(30_000).select(record.alias("json_line"))
    details = parse_valid_records(lines.limit(3000)).dropna(subset="first_name")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
    }
    with configured(spark, conf):
        missing_df = find_missing_sales(lines, details)
        assert len(missing_df.collect()) == 28_000
        plan = plan_of(missing_df)
    assert "SortMergeJoin(skew=true)" in plan and "ExistingRDD" not in plan
