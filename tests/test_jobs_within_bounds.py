"""Tests that nondeterministic and approximate jobs stay within bounds of exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.comparing import run_query, assert_same_rows
from tillstream.plans.customers.jobs import stream_heavy_customers
from tillstream.plans.dashboard.jobs import dashboard_refresh_current
from tillstream.plans.ingest import jobs as ingest
from tillstream.plans.reports.jobs import (
    approx_amount_quantiles,
    approx_distinct_customers,
)
from tillstream.plans.totals import jobs as totals
from tillstream.schemas import DETAIL_SCHEMA, RANDOMIZED_COLUMNS, RAW_SCHEMA


def get_candidate_sales_by_card(
    data_dir: str,
) -> dict[str | None, list[tuple[float, float | None]]]:
    """Map each card type to the (sampling probability, source amount) of its candidate sales."""
    candidates = defaultdict(list)
    for cards, amount in run_query(
        data_dir, "SELECT tran_card_type, tran_amount FROM sales"
    ):
        cards = cards or [None]
        for card, occurrences in Counter(cards).items():
            candidates[card].append((occurrences / len(cards), amount))
    return candidates


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (ingest.ingest_raw_archive, RAW_SCHEMA),
        (ingest.ingest_detail_table, DETAIL_SCHEMA),
    ],
    ids=["archive", "detail"],
)
def test_ingest_stores_all_sales_and_preserves_non_randomized_columns(
    spark, data_dir, job, schema
):
    stored_df = job(spark, data_dir)
    assert stored_df.schema == schema

    passthrough_cols = [name for name in schema.names if name not in RANDOMIZED_COLUMNS]
    null_checks = ["user_id IS NULL", "product_id IS NULL", "tran_amount IS NULL"]
    sales_sql = """SELECT *, "first" AS first_name, "last" AS last_name, username AS user_id,
        sold_at::VARCHAR AS tran_date FROM sales"""
    expected = run_query(
        data_dir,
        f"SELECT {', '.join(passthrough_cols + null_checks)} FROM ({sales_sql})",
    )
    assert_same_rows(stored_df.selectExpr(*passthrough_cols, *null_checks), expected)


def test_card_counts_match_sampling_probabilities(spark, data_dir):
    counts = dict(totals.stream_card_type_count(spark, data_dir).collect())
    candidates = get_candidate_sales_by_card(data_dir)

    assert counts.keys() <= candidates.keys()
    assert counts[None] == 0
    for card in candidates.keys() - {None}:
        probs = [prob for prob, _ in candidates[card]]
        assert probs.count(1) <= counts.get(card, 0) <= len(probs)
        assert abs(counts.get(card, 0) - sum(probs)) <= 4 * math.sqrt(sum(probs)) + 2


def test_card_totals_are_about_half_of_source_amounts(spark, data_dir):
    sums = dict(totals.stream_card_type_total(spark, data_dir).collect())
    candidates = get_candidate_sales_by_card(data_dir)

    assert sums.keys() <= candidates.keys()
    for card, sales in candidates.items():
        priced_sales = [(prob, amount) for prob, amount in sales if amount is not None]
        expected = sum(prob * amount for prob, amount in priced_sales) / 2
        error_scale = math.sqrt(sum(prob * amount**2 for prob, amount in priced_sales))
        assert abs((sums.get(card) or 0) - expected) <= 3 * error_scale + 0.005 * len(
            priced_sales
        )


def test_year_and_country_totals_are_about_half_of_source_amounts(spark, data_dir):
    rows = totals.stream_year_country_total(spark, data_dir).collect()
    sums = {(year, country): total for year, country, total in rows}
    source_groups = run_query(
        data_dir,
        "SELECT year(sold_at), nationality, list(tran_amount) FROM sales GROUP BY ALL",
    )

    assert len(rows) == len(source_groups)
    for year, country, amounts in source_groups:
        total, amounts = sums[year, country], [
            value for value in amounts if value is not None
        ]
        assert (total is None) == (not amounts)
        error_scale = math.sqrt(sum(amount**2 for amount in amounts))
        assert abs((total or 0) - sum(amounts) / 2) <= 1.5 * error_scale + 0.005 * len(
            amounts
        )


def test_deduplication_keeps_one_message_per_payload(spark, data_dir):
    deduplicated = ingest.stream_drop_resends(spark, data_dir).collect()
    messages = run_query(
        data_dir,
        """SELECT sha256(msg_value), sale_count, msg_partition, msg_offset
        FROM messages WHERE sale_count > 0""",
    )
    assert set(deduplicated) < set(messages)
    assert sorted(row.payload_sha256 for row in deduplicated) == sorted(
        {msg[0] for msg in messages}
    )


def test_progress_log_accounts_for_every_message(spark, data_dir):
    progress = ingest.stream_progress_log(spark, data_dir)
    expected = run_query(
        data_dir,
        """SELECT msg_partition, min(msg_offset), max(msg_offset), count(*),
        sum(coalesce(octet_length(msg_value), 0)) FROM messages GROUP BY ALL""",
    )
    assert_same_rows(progress.drop("batch_count"), expected)
    assert all(1 <= row.batch_count <= row.message_count for row in progress.collect())


def test_dashboard_refresh_returns_latest_totals_with_single_timestamp(spark, data_dir):
    metrics = dashboard_refresh_current(spark, data_dir)
    expected = run_query(
        data_dir,
        """SELECT log_name, label, arg_max(running_count, (run_id, epoch_id, update_id))
        FROM both_logs WHERE label IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(metrics.drop("refreshed_at"), expected)

    (timestamp_str,) = {row.refreshed_at for row in metrics.collect()}
    refreshed_at = datetime.strptime(timestamp_str, "%Y-%m-%d %H:%M:%S").replace(
        tzinfo=UTC
    )
    assert timedelta() <= datetime.now(UTC) - refreshed_at < timedelta(minutes=10)


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    rows = approx_distinct_customers(spark, data_dir).collect()
    estimates = {row[:3]: row[3:] for row in rows}
    exact = run_query(
        data_dir,
        """SELECT ['year_country', 'year', 'country', 'all'][1 + grouping(tran_year, nationality)],
        tran_year, nationality, count(*), count(DISTINCT customer)
        FROM details GROUP BY CUBE (tran_year, nationality)""",
    )
    assert len(rows) == len(exact)
    for *group, row_count, customer_count in exact:
        assert estimates[*group][0] == row_count
        assert abs(estimates[*group][1] - customer_count) <= 0.05 * customer_count


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    rows = approx_amount_quantiles(spark, data_dir).collect()
    groups = {row[:2]: row for row in rows}
    exact = run_query(
        data_dir,
        """SELECT nationality, tran_card_type, list(tran_amount ORDER BY tran_amount)
        FROM details WHERE tran_amount IS NOT NULL GROUP BY ALL""",
    )
    assert len(rows) == len(exact)
    for country, card, amounts in exact:
        row, count = groups[country, card], len(amounts)
        assert (row.sale_count, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_heavy_hitters_are_detected_with_bounded_count_error(spark, data_dir):
    rows = stream_heavy_customers(spark, data_dir).collect()
    exact = dict(
        run_query(data_dir, "SELECT username, count(*) FROM account_sales GROUP BY ALL")
    )
    total_sales = sum(exact.values())

    heavy_hitters = {
        name for name, count in exact.items() if count >= 0.002 * total_sales
    }
    assert heavy_hitters and heavy_hitters <= {row.username for row in rows}
    for row in rows:
        assert row.all_sales == total_sales
        assert exact[row.username] >= 0.001 * total_sales
        assert 0 <= exact[row.username] - row.estimated_sales <= 0.0002 * total_sales
